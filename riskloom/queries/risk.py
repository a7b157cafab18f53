"""Queries for the intermediate steps and published tables of the risk adjustment pipeline."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import domain
from riskloom.domain import CLAIM_LINE_KEYS, MEMBER_KEYS, PERIOD_KEYS
from riskloom.functions.segments import SCORING_ATTRIBUTES
from riskloom.operators import categories, encounters, enrollment
from riskloom.operators.factors import assign_coefficients
from riskloom.operators.periods import explode_to_periods
from riskloom.operators.relational import union_by_name
from riskloom.plans.marts import RISK
from riskloom.plans.risk import COEFFICIENT, RISK_INPUTS
from riskloom.queries.presets import (
    CODING_INPUTS,
    ENROLLMENT_INPUTS,
    publish_and_read,
    build_risk_plan,
)

_COEFFICIENT_COLUMNS = (COEFFICIENT, "model_version", *PERIOD_KEYS)


def collection_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-to-date periods (January 1 to each month end) covered by the claims."""
    return build_risk_plan(spark, folder).calendar.periods(spark)


def code_set_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service list and diagnosis map, with their latest versions forward-filled into the next year."""
    value_sets = build_risk_plan(spark, folder).values
    return union_by_name([value_sets.diagnosis_entries, value_sets.service_entries])


def coverage_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's ranges of consecutive covered months within a payment year's two-year window."""
    return enrollment.coverage_islands(
        build_risk_plan(spark, folder, "eligibility", "medical_claims").enrolled_years
    )


def member_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's age, effective enrollment span and new or continuing status per period."""
    code_columns = [
        column for column in enrollment.SPAN_CODES if column != "enrollment_status"
    ]
    return explode_to_periods(
        build_risk_plan(spark, folder, *ENROLLMENT_INPUTS).member_enrollment
    ).selectExpr(
        *MEMBER_KEYS,
        *PERIOD_KEYS,
        "sex",
        "age",
        *code_columns,
        "enrollment_status",
        "enrollment_status_default",
    )


def member_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's scoring attributes per period."""
    return explode_to_periods(
        build_risk_plan(spark, folder, *ENROLLMENT_INPUTS).demographics
    ).selectExpr(
        *MEMBER_KEYS,
        *PERIOD_KEYS,
        "enrollment_status",
        *SCORING_ATTRIBUTES,
        "institutional_snp_flag",
    )


def member_default_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the member attributes that were defaulted because they are missing from the enrollment data."""
    demographics_df = build_risk_plan(spark, folder, *ENROLLMENT_INPUTS).demographics
    return explode_to_periods(demographics_df).selectExpr(
        *MEMBER_KEYS, *PERIOD_KEYS, *enrollment.DEFAULT_FLAGS
    )


def member_months_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count each member's enrolled months per calendar year."""
    return build_risk_plan(spark, folder).member_months


def eligible_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claim lines whose diagnoses are eligible for risk adjustment."""
    claim_lines_df = build_risk_plan(
        spark, folder, "medical_claims", "code_sets"
    ).eligible_lines
    return claim_lines_df.selectExpr(
        *CLAIM_LINE_KEYS, "claim_class", "condition_date", "payment_year"
    ).distinct()


def eligible_conditions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible claim line's diagnoses for every period from the line's month through year end."""
    plan = build_risk_plan(spark, folder, *CODING_INPUTS)
    spells_df = encounters.build_eligible_condition_spells(
        plan.eligible_lines, plan.inputs["diagnoses"], plan.calendar
    )
    return explode_to_periods(spells_df).selectExpr(
        *CLAIM_LINE_KEYS, "condition_code", *PERIOD_KEYS
    )


def hcc_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each member's eligible diagnosis codes to HCCs per period, before hierarchies are applied."""
    plan = build_risk_plan(spark, folder, *CODING_INPUTS)
    first_codings_df = categories.get_first_codings(plan.codings, "code")
    return explode_to_periods(
        first_codings_df.selectExpr("*", f"{plan.calendar.final_month} AS last_month")
    ).selectExpr(
        *MEMBER_KEYS,
        "code AS condition_code",
        "hcc_code",
        "model_version",
        *PERIOD_KEYS,
    )


def hcc_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's HCCs per period, excluding those superseded by a more severe HCC."""
    plan = build_risk_plan(spark, folder, *CODING_INPUTS)
    spells_df = categories.explode_hcc_codes(
        categories.build_hcc_spells(plan.coded_years, plan.calendar)
    )
    return explode_to_periods(spells_df).selectExpr(
        *MEMBER_KEYS, "model_version", *PERIOD_KEYS, "hcc_code"
    )


def _get_member_factors(
    spark: SparkSession, folder: str, factor_type: str, *columns: str
) -> DataFrame:
    plan = build_risk_plan(spark, folder, *ENROLLMENT_INPUTS, "model_factors")
    factors_df = assign_coefficients(plan.scorable_members, plan.values, [factor_type])
    return explode_to_periods(factors_df).selectExpr(
        *MEMBER_KEYS, *columns, *_COEFFICIENT_COLUMNS
    )


def _get_condition_factors(
    spark: SparkSession, folder: str, factor_type: str, *columns: str
) -> DataFrame:
    plan = build_risk_plan(spark, folder, *RISK_INPUTS)
    factors_df = assign_coefficients(plan.member_spells, plan.values, [factor_type])
    return explode_to_periods(factors_df).selectExpr(
        *MEMBER_KEYS, *columns, *_COEFFICIENT_COLUMNS
    )


def demographic_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's risk segment and base coefficient per period and model version."""
    return _get_member_factors(
        spark, folder, domain.DEMOGRAPHIC, "enrollment_status", "risk_model_code"
    )


def enrollment_interaction_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction factors for originally disabled members and institutional members on Medicaid."""
    return _get_member_factors(
        spark, folder, domain.ENROLLMENT_INTERACTION, "description"
    )


def disease_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficient of each paid HCC in the member's segment."""
    columns = ("hcc_code", "description AS hcc_description", "risk_model_code")
    return _get_condition_factors(spark, folder, domain.DISEASE, *columns)


def disabled_interaction_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction factors for disabled members under 65 with qualifying HCCs."""
    return _get_condition_factors(
        spark, folder, domain.DISABLED_INTERACTION, "hcc_code", "description"
    )


def disease_interaction_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction factors for each member's co-occurring HCC pairs."""
    columns = ("hcc_code AS hcc_code_1", "hcc_code_2", "description")
    return _get_condition_factors(spark, folder, domain.DISEASE_INTERACTION, *columns)


def hcc_count_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the factor for each member's count of paid HCCs."""
    return _get_condition_factors(
        spark, folder, domain.HCC_COUNT, "size(hcc_codes) AS hcc_count", "description"
    )


def risk_factors_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all factors for each member and year-to-date period."""
    return publish_and_read(spark, folder, "risk_factors_monthly")


def risk_factors_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the factors that make up each member's final score for the payment year."""
    return publish_and_read(spark, folder, "risk_factors_annual")


def risk_scores_by_factor_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each factor type's blended, normalized and adjusted contribution to every monthly score."""
    return publish_and_read(spark, folder, "risk_scores_by_factor_type")


def risk_scores_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each member's score for each year-to-date period."""
    return publish_and_read(spark, folder, "risk_scores_monthly")


def risk_scores_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the whole risk mart, and return each member's final score for the payment year."""
    return publish_and_read(spark, folder, "risk_scores_annual", RISK)
