"""The recapture mart: which of last year's chronic HCCs have been coded again."""

from datetime import date

from pyspark.sql import DataFrame

from riskloom.functions.columns import sql_literal
from riskloom.operators import encounters, evidence, gaps, recapture_rates
from riskloom.operators.relational import union_by_name
from riskloom.options import RunOptions
from riskloom.plans.base import Plan, step
from riskloom.plans.risk import RISK_INPUTS, RiskPlan
from riskloom.plans.suspecting import SuspectPlan, get_suspect_inputs

# All data the gap logic needs from the raw tables. These relations are read several times, so they are materialized.
_BASE_RELATIONS = ("billed_hccs", "suspected_evidence", "member_years")


def get_recapture_inputs(options: RunOptions) -> tuple[str, ...]:
    """Return the names of the input tables the recapture mart needs for the given options."""
    supplied_inputs = ("supplied_hccs",) if options.use_supplied_hccs else ()
    return tuple(
        dict.fromkeys((*RISK_INPUTS, *get_suspect_inputs(options), *supplied_inputs))
    )


class RecapturePlan(Plan):
    """Relations of the recapture mart, which publishes `gap_status`, `hcc_status` and the recapture rates."""

    @step
    def risk(self) -> RiskPlan:
        """The upstream plan that provides eligible claims and members."""
        return self.related(RiskPlan)

    @step
    def suspecting(self) -> SuspectPlan:
        """The upstream plan that provides mapped conditions and suspects."""
        return self.related(SuspectPlan)

    def share_with_risk(self) -> None:
        """Materialize eligible claims and demographics so they are computed once for both scores and gaps."""
        self.risk.store("claim_years", "demographics")
        self.eligible_claim_keys = self.risk.claim_years

    @step
    def eligible_claim_keys(self) -> DataFrame:
        """Keys of claims with at least one eligible line. May contain duplicates."""
        return self.risk.eligible_lines

    @step
    def billed_hccs(self) -> DataFrame:
        """The distinct billed HCCs per claim and day, flagged where the claim is eligible."""
        eligible_claims = encounters.get_eligible_claim_keys(
            self.eligible_claim_keys, self.inputs["diagnoses"]
        )
        return evidence.billed_hccs(self.suspecting.mapped_conditions, eligible_claims)

    @step
    def suspected_evidence(self) -> DataFrame:
        """HCC evidence from the suspect rules."""
        return evidence.suspected_evidence(self.suspecting.brief_findings)

    @step
    def evidence(self) -> DataFrame:
        """The union of coded, suspected and, if enabled, supplied HCCs."""
        evidence_dfs = [
            evidence.build_coded_evidence(self.billed_hccs, self.values),
            self.suspected_evidence,
        ]
        if self.options.use_supplied_hccs:
            evidence_dfs.append(
                evidence.build_supplied_evidence(self.inputs["supplied_hccs"])
            )
        return union_by_name(evidence_dfs)

    @step
    def member_years(self) -> DataFrame:
        """Segment and eligibility per member and collection year."""
        return evidence.member_years(self.risk.demographics, self.values)

    def _enriched(self, df: DataFrame) -> DataFrame:
        return evidence.enrich_evidence(
            df, self.member_years, self.values, self.options.chronic_list
        )

    @step
    def enriched_evidence(self) -> DataFrame:
        """Claim-level evidence with hierarchy group, flags, segment and provider."""
        self.store(*_BASE_RELATIONS)
        df = evidence.with_providers(
            self._enriched(self.evidence), self.inputs["medical_claims"]
        )
        return df.drop("claim_key")

    @step
    def ledger(self) -> DataFrame:
        """Evidence aggregated per member, year, HCC and evidence type, and ranked within hierarchy groups."""
        self.store(*_BASE_RELATIONS)
        return evidence.rank_ledger(
            self._enriched(evidence.summarize_evidence(self.evidence))
        )

    @step
    def recapturable_evidence(self) -> DataFrame:
        """The claim-level evidence that can open or close a gap."""
        recapturable = self.ledger.filter("recapturable_flag = 1")
        df = evidence.expand_ledger_to_claims(
            recapturable, self.evidence, self.inputs["medical_claims"]
        )
        return df.withColumnRenamed("outranked", "filtered_by_hierarchy_flag").drop(
            "claim_key", "first_recorded"
        )

    @step
    def gap_candidates(self) -> DataFrame:
        """Candidate gap statuses for each HCC. May contain duplicates."""
        return gaps.gap_candidates(self.ledger)

    @step
    def resolved_gaps(self) -> DataFrame:
        """One status per member, HCC and payment year, including HCCs superseded in the hierarchy."""
        return gaps.resolve_gaps(self.gap_candidates, self.member_years)

    @step
    def ledger_status(self) -> DataFrame:
        """The ledger joined to its gap statuses. The ledger is read twice, so it is materialized first."""
        self.store("ledger")
        return gaps.ledger_status(self.ledger, self.resolved_gaps)

    @step
    def gap_status(self) -> DataFrame:
        """The status of each chronic HCC (open, closed or new) per member and payment year."""
        return self.resolved_gaps.filter("filtered_by_hierarchy_flag = 0").selectExpr(
            *gaps.GAP_COLUMNS
        )

    def gaps_of(self, payment_year: int, model_version: str) -> DataFrame:
        """Return `gap_status` for one payment year and model version, using only the two relevant billing years."""
        version_filter = f"model_version = {sql_literal(model_version)}"
        plan = self.related(RecapturePlan)
        plan.risk = self.risk
        start_date = sql_literal(date(payment_year - 2, 1, 1))
        end_date = sql_literal(date(payment_year - 1, 12, 31))
        plan.billed_hccs = self.billed_hccs.filter(
            f"{version_filter} AND recorded_date BETWEEN {start_date} AND {end_date}"
        )
        return plan.gap_status.filter(
            f"{version_filter} AND payment_year = {payment_year:d}"
        )

    @step
    def hcc_status(self) -> DataFrame:
        """Every coded or suspected HCC with its claim, provider and gap status."""
        status = self.ledger_status
        claims = self.inputs["medical_claims"]
        return gaps.hcc_status(
            self.evidence, status, claims, may_overlap=self.options.use_supplied_hccs
        )

    @step
    def recapture_rates_monthly(self) -> DataFrame:
        """Closed and open gaps per payer and month."""
        return recapture_rates.compute_monthly_rates(self.ledger_status)

    @step
    def recapture_rates_ytd(self) -> DataFrame:
        """Year-to-date recapture rates per payer and month."""
        return recapture_rates.compute_year_to_date_rates(self.recapture_rates_monthly)

    @step
    def recapture_rates_annual(self) -> DataFrame:
        """Closed and open gaps per payer and year."""
        return recapture_rates.compute_annual_rates(self.recapture_rates_monthly)
