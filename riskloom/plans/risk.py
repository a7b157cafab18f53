"""The risk mart: risk factors and scores derived from enrollment, claims and diagnoses."""

from pyspark.sql import DataFrame

from riskloom.domain import MEMBER_KEYS, PERIOD_KEYS
from riskloom.functions.columns import column_map
from riskloom.functions.numbers import thousandths_to_double
from riskloom.operators import (
    categories,
    encounters,
    enrollment,
    factors,
    scores,
    staging,
)
from riskloom.operators.periods import Calendar, explode_to_periods
from riskloom.plans.base import Plan, step

RISK_INPUTS = (
    "patients",
    "eligibility",
    "medical_claims",
    "diagnoses",
    "model_factors",
    "code_sets",
)

COEFFICIENT = f"{thousandths_to_double('thousandths')} AS coefficient"

_FACTOR_COLUMNS = (
    *enrollment.DEFAULT_FLAGS,
    "factor_type",
    "risk_factor_description",
    COEFFICIENT,
    "model_version",
)


class RiskPlan(Plan):
    """Relations of the risk mart. Those prefixed with `risk_` are its published tables."""

    @step
    def calendar(self) -> Calendar:
        """The collection periods. Computing them scans one column of the claims table."""
        return Calendar.from_claims(self.inputs["medical_claims"])

    def _within(self, calendar: Calendar) -> "RiskPlan":
        plan = self.related(RiskPlan)
        plan.calendar = calendar
        return plan

    def for_years(self, first_year: int, last_year: int | None = None) -> "RiskPlan":
        """Return a plan for one payment year or a range of years. Other years' claims are filtered out at the scan."""
        return self._within(self.calendar.narrowed(first_year, last_year or first_year))

    def for_complete_years(
        self, first_year: int, last_year: int | None = None
    ) -> "RiskPlan":
        """Like `for_years`, but exclude a payment year whose claims don't reach December yet."""
        return self._within(
            self.calendar.completed().narrowed(first_year, last_year or first_year)
        )

    def at_year_end(self) -> "RiskPlan":
        """Return a plan with members, factors and scores limited to the last period of each payment year."""
        plan = self._within(self.calendar)
        year_end_demographics = self.demographics.filter(
            f"last_month = {self.calendar.final_month}"
        )
        plan.demographics = year_end_demographics.withColumns(
            column_map(first_month="last_month")
        )
        return plan

    @step
    def enrolled_years(self) -> DataFrame:
        """Coverage and the applicable eligibility span per member and payment year."""
        return enrollment.enrolled_years(
            staging.filter_medicare_spans(self.inputs["eligibility"]), self.calendar
        )

    @step
    def member_enrollment(self) -> DataFrame:
        """Enrollment status spells (month ranges), with age and the eligibility span's codes."""
        return enrollment.member_enrollment(
            self.enrolled_years, self.inputs["patients"], self.calendar
        )

    @step
    def demographics(self) -> DataFrame:
        """Demographic attributes used for scoring, per member and spell."""
        return enrollment.derive_member_demographics(self.member_enrollment)

    @step
    def scorable_members(self) -> DataFrame:
        """Demographic spells per model version that can score them."""
        return factors.scorable_members(self.demographics, self.values)

    @step
    def member_months(self) -> DataFrame:
        """Enrolled months per member and calendar year."""
        return enrollment.member_months_by_year(self.inputs["member_months"])

    @step
    def eligible_lines(self) -> DataFrame:
        """Claim lines eligible for risk adjustment. May contain duplicates."""
        return encounters.eligible_lines(
            self.inputs["medical_claims"], self.values, self.calendar
        )

    @step
    def claim_years(self) -> DataFrame:
        """Eligible claims per payment year."""
        return encounters.claim_years(self.eligible_lines)

    @step
    def codings(self) -> DataFrame:
        """Diagnoses on eligible claims with their HCCs."""
        return encounters.codings(
            self.claim_years, self.inputs["diagnoses"], self.values
        )

    @step
    def coded_years(self) -> DataFrame:
        """The HCCs coded in each member-year, before the hierarchy is applied."""
        return categories.collect_codings(
            categories.get_first_codings(self.codings), self.values
        )

    @step
    def year_end_hccs(self) -> DataFrame:
        """Payment HCCs per member, year and model version in the year's last period, regardless of enrollment."""
        return categories.year_end_hccs(self.coded_years, self.calendar)

    @step
    def member_spells(self) -> DataFrame:
        """Scorable members with their payment HCCs."""
        return factors.member_spells(self.demographics, self.coded_years, self.values)

    @step
    def factor_spells(self) -> DataFrame:
        """Risk factor coefficients and labels for each spell."""
        return factors.label_factors(
            factors.assign_coefficients(self.member_spells, self.values)
        )

    @step
    def type_score_spells(self) -> DataFrame:
        """Scores in thousandths per spell and factor type, with member months."""
        scores_by_type = scores.compute_scores_by_factor_type(
            self.factor_spells, self.values
        )
        return scores.with_member_months(scores_by_type, self.member_months)

    @step
    def score_spells(self) -> DataFrame:
        """Total scores in thousandths per spell."""
        return scores.compute_total_scores(self.type_score_spells)

    @step
    def risk_factors_monthly(self) -> DataFrame:
        """Risk factors per member and cumulative monthly period."""
        return explode_to_periods(self.factor_spells).selectExpr(
            *MEMBER_KEYS,
            "enrollment_status",
            "risk_model_code",
            *_FACTOR_COLUMNS,
            *PERIOD_KEYS,
        )

    @step
    def risk_factors_annual(self) -> DataFrame:
        """Risk factors that make up each member's final score for the configured payment year."""
        final_factors = scores.filter_last_scored_period(
            self.factor_spells, self.options.payment_year
        )
        return final_factors.selectExpr(*MEMBER_KEYS, *_FACTOR_COLUMNS, "payment_year")

    @step
    def risk_scores_by_factor_type(self) -> DataFrame:
        """Risk scores per member and cumulative monthly period, broken down by factor type."""
        return explode_to_periods(
            scores.finalize_scores(self.type_score_spells)
        ).selectExpr(
            *MEMBER_KEYS,
            "factor_type",
            *scores.SCORE_CONTEXT_COLUMNS,
            *scores.SCORE_COLUMNS,
            "member_months",
            *PERIOD_KEYS,
        )

    @step
    def risk_scores_monthly(self) -> DataFrame:
        """Risk scores per member and cumulative monthly period."""
        return explode_to_periods(scores.finalize_scores(self.score_spells)).selectExpr(
            *MEMBER_KEYS,
            *scores.SCORE_CONTEXT_COLUMNS,
            *PERIOD_KEYS,
            *scores.SCORE_COLUMNS,
            "member_months",
        )

    @step
    def risk_scores_annual(self) -> DataFrame:
        """Each member's final score for the configured payment year."""
        final_scores = scores.filter_last_scored_period(
            self.score_spells, self.options.payment_year
        )
        return scores.finalize_scores(final_scores).selectExpr(
            *MEMBER_KEYS, *scores.SCORE_COLUMNS, "member_months", "payment_year"
        )
