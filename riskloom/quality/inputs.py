"""Find data quality issues in the input tables and the members left unscored as a result."""

from pyspark.sql import DataFrame

from riskloom.domain import CLAIM_LINE_KEYS, MEMBER_KEYS, MEMBER_YEAR_KEYS, PERSON_KEYS
from riskloom.operators.checks import (
    WARN,
    accepted_values,
    check_columns,
    not_null,
    find_duplicate_keys,
)
from riskloom.operators.evidence import HCC_SOURCES, HCC_TYPES
from riskloom.operators.factors import scorable_members
from riskloom.operators.periods import explode_to_periods
from riskloom.operators.relational import union_by_name
from riskloom.operators.staging import stage_table
from riskloom.plans.risk import RiskPlan
from riskloom.sources.inputs import Inputs

_SPAN_DATES = ("enrollment_start_date", "enrollment_end_date")

DECLARED_KEYS = {
    "medical_claims": CLAIM_LINE_KEYS,
    "eligibility": (*MEMBER_KEYS, *_SPAN_DATES),
}

PATIENT_RULES = (not_null("birth_date", WARN),)
CHRONIC_LIST_RULES = (
    *map(not_null, ("hcc_code", "model_version", "chronic_flag")),
    accepted_values("chronic_flag", [1]),
)


def find_key_violations(inputs: Inputs) -> DataFrame:
    """Return duplicate keys in staged claim lines and enrollment spans, with total and distinct row counts."""
    violations_df = union_by_name(
        find_duplicate_keys(stage_table(name, inputs[name]), key_columns).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, key_columns in DECLARED_KEYS.items()
    )
    return violations_df.selectExpr(
        "table_name", *CLAIM_LINE_KEYS, *_SPAN_DATES, "row_count", "distinct_rows"
    )


def run_column_checks(plan: RiskPlan) -> DataFrame:
    """Run the column checks. A missing birth date or age group only warns, as it affects just one member's score."""
    checks_by_table = {
        "patients": (plan.inputs["patients"], PATIENT_RULES),
        "member_demographics": (
            explode_to_periods(plan.demographics),
            [not_null("person_id"), not_null("age_group", WARN)],
        ),
        "chronic_hccs": (
            plan.values.code_set(plan.options.chronic_list),
            CHRONIC_LIST_RULES,
        ),
        "supplied_hccs": (
            plan.inputs["supplied_hccs"],
            [
                accepted_values("hcc_type", HCC_TYPES),
                accepted_values("hcc_source", HCC_SOURCES),
            ],
        ),
    }
    return union_by_name(
        check_columns(df, name, rules) for name, (df, rules) in checks_by_table.items()
    )


def unscored_members(plan: RiskPlan) -> DataFrame:
    """Return enrolled members with no score in a payment year's last period, and the first applicable `reason`."""
    patients_df = plan.inputs["patients"].selectExpr(
        *PERSON_KEYS, "birth_date", "true AS is_known"
    )
    missing_birth_date_df = (
        plan.enrolled_years.join(patients_df, list(PERSON_KEYS), "left")
        .filter("birth_date IS NULL")
        .selectExpr(
            *MEMBER_YEAR_KEYS, "if(is_known, 'no_birth_date', 'no_patient') AS reason"
        )
    )
    reason_expr = """
        CASE
            WHEN enrollment_status NOT IN ('New', 'Continuing', 'Institutional') THEN 'unsupported_status'
            WHEN gender IS NULL THEN 'no_gender'
            WHEN age_group IS NULL THEN 'no_age_group'
            WHEN enrollment_status = 'Continuing' AND orec IS NULL THEN 'no_orec'
            WHEN enrollment_status = 'Continuing' AND institutional_status = 'Yes' THEN 'continuing_institutional'
            ELSE 'no_factor'
        END"""
    missing_factor_df = (
        scorable_members(
            plan.at_year_end().demographics, plan.values, keep_unscored=True
        )
        .filter("model_version IS NULL")
        .selectExpr(*MEMBER_YEAR_KEYS, f"{reason_expr} AS reason")
    )
    return missing_birth_date_df.unionByName(missing_factor_df)
