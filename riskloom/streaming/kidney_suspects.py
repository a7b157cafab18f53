"""Create, restage and delete kidney disease suspects as lab results arrive."""

from pyspark.sql import DataFrame

from riskloom.domain import MEMBER_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.operators.clinical import egfr_reports, parse_egfr_values
from riskloom.operators.staging import resolve_lab_result_codes
from riskloom.operators.suspect_rules import (
    classify_kidney_disease_stage,
    build_egfr_window,
)
from riskloom.streaming.job import StreamJob


class KidneySuspectStream(StreamJob):
    """Maintain suspects that, after each micro-batch, match the batch rule applied to all results so far.

    A state table stores each member's `build_egfr_window` output. Only members with results in the batch
    are restaged. Reprocessing the same results leaves a window unchanged, so replays are idempotent.
    """

    key = MEMBER_KEYS

    def stream(self) -> DataFrame:
        egfr_results = parse_egfr_values(
            egfr_reports(
                resolve_lab_result_codes(self.feed("lab_results")), self.values
            )
        )
        return egfr_results.filter("result_date IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reading_expr = "struct(result_date, result, code)"
        windows_table = self.keyed_table("windows", MEMBER_KEYS)
        combined_readings = windows_table.alongside(
            batch_df.selectExpr(*MEMBER_KEYS, f"array({reading_expr}) AS readings")
        )
        updated_windows = windows_table.merge(
            build_egfr_window(
                combined_readings.selectExpr(*MEMBER_KEYS, "inline(readings)")
            )
            .groupBy(*MEMBER_KEYS, "persistent")
            .agg(*aliased_columns(readings=f"collect_list({reading_expr})"))
        )
        suspects = classify_kidney_disease_stage(
            updated_windows.selectExpr(*MEMBER_KEYS, "persistent", "inline(readings)")
        )
        changes = updated_windows.selectExpr(*MEMBER_KEYS).join(
            suspects, list(MEMBER_KEYS), "left"
        )
        self.table.merge(changes, delete_where="hcc_code IS NULL", batch=batch_id)
