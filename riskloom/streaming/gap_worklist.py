"""Maintain a recapture worklist of prior-year chronic HCCs, closing gaps as diagnoses arrive."""

from pyspark.sql import DataFrame

from riskloom.domain import CLAIM_KEYS, HCC_KEYS, MEMBER_KEYS, V28
from riskloom.functions.columns import aliased_columns
from riskloom.operators.encounters import codings
from riskloom.operators.gaps import CLOSED, OPEN
from riskloom.operators.relational import broadcast_if_small
from riskloom.plans.risk import RiskPlan
from riskloom.sources.scratch import Scratch
from riskloom.streaming.job import StreamJob

_DATE_AGGREGATES = {
    "last_prior_date": "max(last_prior_date)",
    "closed_date": "min(closed_date)",
}


class GapWorklistStream(StreamJob):
    """Track chronic V28 HCCs coded in the year before the `as_of` year, and when each was first recaptured.

    A closing diagnosis is stored even if its gap has not been opened yet, so the two may arrive in either
    order. Claims are read as a static table and reloaded whenever its files change, so a claim loaded after
    its diagnoses takes effect in the next batch. Each location holds the worklist for a single year.
    """

    key = (*MEMBER_KEYS, "hcc_code")

    def stream(self) -> DataFrame:
        year = self.options.as_of.year
        if (stored_year := self.table.notes().get("year", year)) != year:
            raise ValueError(
                f"{self.location} holds the worklist of {stored_year}; start that of {year} elsewhere"
            )
        return self.feed("diagnoses").drop(
            "recorded_date", "condition_type", "condition_rank"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        claims_table = self.keyed_table("claims", (*CLAIM_KEYS, "payment_year"))
        signature = self.inputs.signature("medical_claims")
        if claims_table.notes().get("signature") == signature:
            self._update(claims_table.read(), batch_df, batch_id)
            return
        inputs = self.inputs.reopened()
        year = self.options.as_of.year
        with Scratch(inputs.spark) as scratch:
            # Prior-year and current-year claims map to the current and next payment years, respectively.
            claims = scratch.store(
                RiskPlan(inputs, self.options, self.values)
                .for_years(year, year + 1)
                .claim_years
            )
            new_claims = (
                scratch.store(claims.subtract(claims_table.read()))
                if claims_table.latest()
                else claims
            )
            if self.table.latest():
                backfill_diagnoses = inputs["diagnoses"].join(
                    broadcast_if_small(new_claims), list(CLAIM_KEYS), "left_semi"
                )
                batch_df = batch_df.unionByName(
                    backfill_diagnoses.select(*batch_df.columns)
                )
            self._update(claims, batch_df, batch_id)
            # Commit the claims last: after an interruption they are joined again, and the date updates are idempotent.
            claims_table.merge(new_claims, signature=signature)

    def result(self) -> DataFrame:
        gaps = super().result().filter("last_prior_date IS NOT NULL")
        return gaps.selectExpr(
            "*", f"if(closed_date IS NULL, '{OPEN}', '{CLOSED}') AS status"
        )

    def _update(self, claims: DataFrame, diagnoses: DataFrame, batch_id: int) -> None:
        is_prior_year = f"payment_year = {self.options.as_of.year}"
        gap_dates = (
            codings(claims, diagnoses, self.values)
            .filter(f"model_version = '{V28}'")
            .join(
                self.values.chronic_hccs(self.options.chronic_list),
                list(HCC_KEYS),
                "left_semi",
            )
            .selectExpr(
                *self.key,
                f"if({is_prior_year}, last_date, NULL) AS last_prior_date",
                f"if({is_prior_year}, NULL, first_date) AS closed_date",
            )
        )
        changes = (
            self.table.alongside(gap_dates)
            .groupBy(*self.key)
            .agg(*aliased_columns(**_DATE_AGGREGATES))
        )
        self.table.merge(changes, batch=batch_id, year=self.options.as_of.year)
