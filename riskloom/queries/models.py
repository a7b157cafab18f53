"""Queries that fit models to the member population."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import (
    closure_propensity,
    coding_intensity,
    cohorts,
    cost_model,
    hcc_suggestions,
)
from riskloom.domain import V28
from riskloom.operators.evidence import get_tracked_members
from riskloom.plans.claim_lines import get_latest_claim_lines
from riskloom.plans.risk import RISK_INPUTS
from riskloom.queries.presets import (
    CODING_INPUTS,
    ENROLLMENT_INPUTS,
    build_recapture_plan,
    build_risk_plan,
    get_settled_payment_year,
    get_v28_hcc_sets,
)


def _get_last_complete_payment_year() -> int:
    """Return the latest payment year that has ended, for which spending and coding are known."""
    return get_settled_payment_year() - 1


def provider_coding_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many more or fewer HCCs each provider codes per claim than peers would for the same members."""
    plan = build_risk_plan(spark, folder, *CODING_INPUTS)
    claims_df = plan.inputs["medical_claims"]
    diagnoses_df = plan.inputs["diagnoses"]
    return coding_intensity.fit_provider_effects(
        coding_intensity.build_claim_examples(
            claims_df,
            plan.eligible_lines,
            diagnoses_df,
            plan.values,
            get_settled_payment_year(),
        )
    )


def cost_model_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the V28 demographic and HCC coefficients to members' actual spending in the following year."""
    plan = build_risk_plan(spark, folder, *RISK_INPUTS, "member_months")
    plan = plan.for_complete_years(
        _get_last_complete_payment_year() - 1, _get_last_complete_payment_year()
    ).at_year_end()
    members_df = plan.member_spells.filter(f"model_version = '{V28}'")
    claim_lines_df = get_latest_claim_lines(plan.inputs["medical_claims"])
    return cost_model.fit_cost_model(
        cost_model.cost_examples(members_df, plan.member_months, claim_lines_df)
    )


def gap_closure_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the recoding probability of each chronic HCC from two years ago, training on the year before that."""
    plan = build_recapture_plan(spark, folder, *ENROLLMENT_INPUTS, *CODING_INPUTS)
    cases_df = closure_propensity.recoding_cases(
        plan.billed_hccs,
        plan.values.chronic_hccs(plan.options.chronic_list),
        get_tracked_members(plan.risk.demographics),
    )
    collection_year = _get_last_complete_payment_year() - 1
    return closure_propensity.predict_recoding_probabilities(
        cases_df, training_year=collection_year - 1, scored_year=collection_year
    )


def next_hcc_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest each member's three most likely new V28 HCCs, based on the last two complete payment years."""
    hcc_sets_df = get_v28_hcc_sets(
        spark,
        folder,
        _get_last_complete_payment_year() - 1,
        _get_last_complete_payment_year(),
    )
    return hcc_suggestions.suggest_hccs(
        hcc_sets_df, payment_year=_get_last_complete_payment_year()
    )


def member_condition_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster members into up to eight cohorts by their V28 HCCs in the last complete collection year."""
    return cohorts.cluster_condition_cohorts(
        get_v28_hcc_sets(spark, folder, get_settled_payment_year())
    )
