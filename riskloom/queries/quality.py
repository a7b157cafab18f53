"""Data quality queries for inputs, value sets and scores."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.risk import RISK_INPUTS
from riskloom.quality import attrition, inputs, parity, reconciliation, value_sets
from riskloom.queries.presets import (
    ENROLLMENT_INPUTS,
    open_inputs,
    build_risk_plan,
    get_settled_payment_year,
)


def input_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in claim lines and enrollment spans."""
    return inputs.find_key_violations(
        open_inputs(spark, folder).require(*inputs.DECLARED_KEYS)
    )


def column_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each not-null and accepted-values check on inputs, members and code lists."""
    return inputs.run_column_checks(
        build_risk_plan(spark, folder, *ENROLLMENT_INPUTS, "supplied_hccs", "code_sets")
    )


def unscored_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return enrolled members with no score at the end of a payment year, and the reason for each."""
    return inputs.unscored_members(
        build_risk_plan(spark, folder, *ENROLLMENT_INPUTS, "model_factors")
    )


def adjustment_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the loaded normalization, coding and blend rates with the published values."""
    return value_sets.check_rate_drift(open_inputs(spark, folder)["model_factors"])


def factor_set_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each factor set for wrong row counts, inconsistent statuses and zero new-enrollee coefficients."""
    return value_sets.factor_set_audit(open_inputs(spark, folder)["model_factors"])


def new_enrollee_grid_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, unexpected and mismatched coefficients in the grid for new enrollees under 65."""
    return value_sets.find_new_enrollee_grid_failures(
        open_inputs(spark, folder)["model_factors"]
    )


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return both versions of each year-end score that differs when the raw total is adjusted in one step."""
    plan = (
        build_risk_plan(spark, folder, *RISK_INPUTS)
        .for_complete_years(get_settled_payment_year())
        .at_year_end()
    )
    plan.store("factor_spells")
    return reconciliation.find_rounding_differences(plan.factor_spells, plan.values)


def official_score_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare segments, HCCs, interactions and raw V28 scores with the regulator's software on the same cohort."""
    return parity.check_official_parity(
        open_inputs(spark, folder), get_settled_payment_year()
    )


def diagnosis_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the diagnoses that result in a paid HCC and those dropped by each rule, per payer and data source."""
    return attrition.diagnosis_attrition(build_risk_plan(spark, folder, *RISK_INPUTS))
