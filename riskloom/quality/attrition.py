"""Diagnosis attrition: report whether each input diagnosis results in a payment HCC, or which rule excludes it."""

from pyspark.sql import DataFrame

from riskloom.domain import (
    CLAIM_KEYS,
    DEMOGRAPHIC,
    DISEASE,
    ICD_10_CM,
    MEMBER_YEAR_KEYS,
    V24,
    V28,
)
from riskloom.functions.columns import aliased_columns
from riskloom.operators.factors import assign_coefficients
from riskloom.operators.relational import union_by_name
from riskloom.plans.risk import RiskPlan

_VERSION_YEAR_KEY = (*MEMBER_YEAR_KEYS, "model_version")

_EXCLUSION_REASON_EXPR = """
    CASE
        WHEN NOT is_icd THEN 'not_icd'
        WHEN code IS NULL THEN 'no_code'
        WHEN has_line IS NULL THEN 'no_claim'
        WHEN payment_year IS NULL THEN 'ineligible_claim'
        WHEN mapped IS NULL THEN 'unmapped'
    END"""

_OUTCOME_EXPR = """
    CASE
        WHEN lost IS NOT NULL THEN lost
        WHEN surviving IS NULL THEN 'unscored_member'
        WHEN NOT arrays_overlap(mapped, surviving) THEN 'overridden'
        WHEN NOT arrays_overlap(mapped, priced) THEN 'no_factor'
        ELSE 'paid'
    END"""


def diagnosis_attrition(plan: RiskPlan) -> DataFrame:
    """Count diagnosis rows and persons by `outcome`, payer, data source, recorded year and model version.

    Every row, including duplicates, counts once per model version. A diagnosis on an eligible claim is evaluated at
    the end of that claim's earliest payment year. To avoid join skew, rows are pre-aggregated by claim and code
    before joining to claims, and by member and HCC set before joining to members.
    """
    diagnosis_columns = aliased_columns(
        code="normalized_code",
        is_icd=f"code_system <=> '{ICD_10_CM}'",
        recorded_year="year(recorded_date)",
    )
    diagnosis_counts = (
        plan.inputs["diagnoses"].groupBy(*CLAIM_KEYS, *diagnosis_columns).count()
    )
    claim_lines = union_by_name(
        [
            plan.inputs["medical_claims"].select(*CLAIM_KEYS),
            plan.eligible_lines.select(*CLAIM_KEYS, "payment_year"),
        ]
    )
    claims = claim_lines.groupBy(*CLAIM_KEYS).agg(
        *aliased_columns(has_line="true", payment_year="min(payment_year)")
    )
    mapping_keys = ["payment_year", "code", "model_version"]
    hcc_mapping = plan.values.diagnosis_entries.groupBy(*mapping_keys).agg(
        *aliased_columns(mapped="sort_array(collect_set(hcc_code))")
    )
    member_hccs = (
        assign_coefficients(
            plan.at_year_end().member_spells, plan.values, [DEMOGRAPHIC, DISEASE]
        )
        .groupBy(*_VERSION_YEAR_KEY)
        .agg(
            *aliased_columns(
                surviving="any_value(hcc_codes)", priced="collect_set(hcc_code)"
            )
        )
    )
    return (
        diagnosis_counts.join(claims, list(CLAIM_KEYS), "left")
        .selectExpr("*", f"explode(array('{V24}', '{V28}')) AS model_version")
        .join(plan.values.lookup(hcc_mapping, "code_sets"), mapping_keys, "left")
        .groupBy(
            *_VERSION_YEAR_KEY,
            "recorded_year",
            "mapped",
            *aliased_columns(lost=_EXCLUSION_REASON_EXPR),
        )
        .agg(*aliased_columns(count="sum(count)"))
        .join(member_hccs, list(_VERSION_YEAR_KEY), "left")
        .groupBy(
            "payer",
            "data_source",
            "recorded_year",
            "model_version",
            *aliased_columns(outcome=_OUTCOME_EXPR),
        )
        .agg(
            *aliased_columns(
                diagnosis_rows="sum(count)", persons="count(DISTINCT person_id)"
            )
        )
    )
