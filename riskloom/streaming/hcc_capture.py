"""Track when each risk-eligible HCC was first captured by joining the claim and diagnosis feeds."""

from pyspark.sql import DataFrame

from riskloom.domain import CLAIM_KEYS, HCC_KEYS, MEMBER_YEAR_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.operators.encounters import eligible_lines, filter_hcc_mapped_diagnoses
from riskloom.operators.relational import union_by_name
from riskloom.streaming.job import StreamJob

# Each join state row holds either a claim's eligible lines for one payment year or one of its diagnosis codes.
_JOIN_STATE_KEY = (*CLAIM_KEYS, "payment_year", "code")

_EARLIEST_DATE_AGGREGATES = {
    "first_condition_date": "min(first_condition_date)",
    "first_known_at": "min(first_known_at)",
}


class HccCaptureStream(StreamJob):
    """Track the first service date, first capture time and claim count per member, payment year and HCC.

    A claim and its diagnoses may arrive years apart, so a stream-stream join could never evict its
    state. Instead, both sides are aggregated per claim and stored in a state table, and each batch
    joins only the claims it affects.
    """

    key = (*MEMBER_YEAR_KEYS, *HCC_KEYS)
    partition_by = ("data_source", "payment_year")

    def stream(self) -> DataFrame:
        claim_lines = eligible_lines(
            self.feed("medical_claims").filter("payer IS NOT NULL"),
            self.values,
            calendar=None,
        )
        return union_by_name(
            [
                claim_lines.selectExpr(
                    *CLAIM_KEYS, "payment_year", "condition_date", "ingest_datetime"
                ),
                filter_hcc_mapped_diagnoses(self.feed("diagnoses"), self.values),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.keyed_table("halves", _JOIN_STATE_KEY)
        min_exprs = {
            name: f"min({name})"
            for name in ("condition_date", "ingest_datetime", "first_batch")
        }
        incoming_df = batch_df.selectExpr("*", f"bigint({batch_id}) AS first_batch")
        updated_state = state_table.merge(
            state_table.alongside(incoming_df, CLAIM_KEYS)
            .groupBy(*_JOIN_STATE_KEY)
            .agg(*aliased_columns(**min_exprs))
        )
        captures = self.table.alongside(self._claim_hccs(updated_state, batch_id))
        self.table.merge(
            captures.groupBy(*self.key).agg(
                *aliased_columns(**_EARLIEST_DATE_AGGREGATES, claims="sum(claims)")
            ),
            batch=batch_id,
        )

    def _claim_hccs(self, join_state: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per claim and HCC. `claims` is 1 only in the batch where both join sides first matched."""
        claim_lines = join_state.filter("code IS NULL").drop("code")
        diagnoses = join_state.filter("code IS NOT NULL").selectExpr(
            *CLAIM_KEYS,
            "code",
            "ingest_datetime AS code_ingest_datetime",
            "first_batch AS code_first_batch",
        )
        return (
            claim_lines.join(diagnoses, list(CLAIM_KEYS))
            .join(self.values.diagnosis_map, ["payment_year", "code"])
            .groupBy(*self.key, "claim_id")
            .agg(
                *aliased_columns(
                    first_condition_date="min(condition_date)",
                    first_known_at="min(greatest(ingest_datetime, code_ingest_datetime))",
                    claims=f"bigint(min(greatest(first_batch, code_first_batch)) = {batch_id})",
                )
            )
            .drop("claim_id")
        )
