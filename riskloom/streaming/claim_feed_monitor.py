"""Monitor volume, resent lines and late arrivals for each claims feed."""

from pyspark.sql import DataFrame

from riskloom.domain import CLAIM_LINE_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.functions.dates import utc_date
from riskloom.operators.encounters import SERVICE_DATE
from riskloom.operators.relational import union_by_name
from riskloom.streaming.job import StreamJob, is_batch_committed

LATE_AFTER_DAYS = 90

_COUNT_COLUMNS = ("received_rows", "new_lines", "undated_rows", "late_rows")


class ClaimFeedMonitor(StreamJob):
    """Maintain claim line counts per feed and ingest month.

    A line counts as new in its earliest ingest month, which is tracked in a state table. If an older
    file is processed out of order, the line's count is reassigned to the earlier month.
    """

    key = ("data_source", "ingest_month")

    def stream(self) -> DataFrame:
        ingest_date = utc_date("ingest_datetime")
        return self.feed("medical_claims").select(
            *CLAIM_LINE_KEYS,
            *aliased_columns(
                ingest_month=f"trunc({ingest_date}, 'MM')",
                received_rows="1",
                undated_rows=f"int({SERVICE_DATE} IS NULL)",
                late_rows=f"int(datediff({ingest_date}, {SERVICE_DATE}) > {LATE_AFTER_DAYS})",
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_line_deltas = self._moved_lines(batch_df, batch_id).selectExpr(
            "data_source",
            "stack(2, first_month, 1, former_month, -1) AS (ingest_month, new_lines)",
        )
        sum_exprs = aliased_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
        )
        increments = (
            union_by_name(
                [batch_df, new_line_deltas.filter("ingest_month IS NOT NULL")]
            )
            .groupBy(*self.key)
            .agg(*sum_exprs)
        )
        self.table.merge(
            self.table.alongside(increments).groupBy(*self.key).agg(*sum_exprs),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        resent_expr = "received_rows - new_lines AS resent_rows"
        return (
            super()
            .result()
            .selectExpr(
                *self.key,
                "received_rows",
                "new_lines",
                resent_expr,
                "undated_rows",
                "late_rows",
            )
        )

    def _moved_lines(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the lines whose earliest ingest month is set or changed by this batch."""
        lines_table = self.keyed_table("lines", CLAIM_LINE_KEYS)
        if is_batch_committed(lines_table, batch_id):
            return lines_table.read().filter(f"moved_in_batch = {batch_id}")
        changed_lines = (
            lines_table.alongside(
                batch_df.selectExpr(*CLAIM_LINE_KEYS, "ingest_month AS first_month")
            )
            .groupBy(*CLAIM_LINE_KEYS)
            .agg(
                *aliased_columns(
                    first_month="min(first_month)",
                    former_month="min(if(stored, first_month, NULL))",
                )
            )
            .filter("NOT (first_month <=> former_month)")
        )
        return lines_table.merge(
            changed_lines.selectExpr("*", f"bigint({batch_id}) AS moved_in_batch"),
            batch=batch_id,
        )
