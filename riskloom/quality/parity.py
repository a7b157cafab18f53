"""Score a cohort already processed by the official CMS software and reconcile the two results."""

from pyspark.sql import DataFrame

from riskloom.domain import (
    DISEASE_INTERACTION,
    HCC_KEYS,
    MEMBER_YEAR_KEYS,
    SEGMENTS,
    V28,
)
from riskloom.functions.columns import sql_literal, aliased_columns
from riskloom.functions.dates import age_on
from riskloom.functions.numbers import thousandths_to_decimal
from riskloom.functions.segments import FACTOR_SEGMENT_CODE_EXPR
from riskloom.operators import categories, enrollment, factors
from riskloom.sources.inputs import Inputs
from riskloom.sources.value_sets import ValueSets

# SQL expressions for the disease interaction label formats the official output may use.
BY_PAIR = "concat(hcc_code, '+', hcc_code_2)"
BY_DESCRIPTION = "description"

_PARITY_STATUS_EXPR = """
    CASE
        WHEN in_cohort IS NULL THEN 'not_in_cohort'
        WHEN in_output IS NULL THEN 'not_in_official_output'
        WHEN mart_segment IS NULL THEN 'not_scored'
        WHEN mart_segment != official_segment THEN 'different_segment'
        WHEN NOT (mart_hccs <=> official_hccs) THEN 'different_hccs'
        WHEN mart_interactions != official_interactions THEN 'different_interactions'
        WHEN official_raw_score IS NULL THEN 'no_official_score'
        WHEN NOT (mart_raw_score <=> official_raw_score) THEN 'different_raw_score'
        ELSE 'match'
    END"""


def check_official_parity(
    inputs: Inputs, payment_year: int, version: str = V28, interaction: str = BY_PAIR
) -> DataFrame:
    """Compare each beneficiary's segment, HCCs, disease interactions and raw score with the official output.

    Mart results are computed from `official_beneficiaries` and `official_diagnoses` only; official results come from
    `official_scores`. Returns one row per beneficiary on either side, with `verdict` set to 'match' or the first
    mismatch found. The official software flags interactions in every segment, so only those payable in the mart's
    segment are compared. The segment and interaction checks are skipped where the official value is null.
    """
    value_sets = ValueSets(inputs)
    version_filter = f"model_version = {sql_literal(version)}"
    paid_interaction_expr = (
        f"if(factor_type = '{DISEASE_INTERACTION}', {interaction}, NULL)"
    )
    mart_scores_df = (
        factors.assign_coefficients(
            _build_cohort_spells(inputs, value_sets, payment_year).filter(
                version_filter
            ),
            value_sets,
        )
        .groupBy(
            *aliased_columns(
                beneficiary_id="bigint(person_id)", mart_segment="risk_model_code"
            )
        )
        .agg(
            *aliased_columns(
                mart_hccs=_sorted_array_join_expr("any_value(hcc_codes)"),
                mart_interactions=_sorted_array_join_expr(
                    f"collect_set({paid_interaction_expr})"
                ),
                mart_raw_score=thousandths_to_decimal("sum(thousandths)"),
            )
        )
    )
    payable_interactions_df = (
        value_sets.factor_set(DISEASE_INTERACTION)
        .filter(version_filter)
        .groupBy(*aliased_columns(mart_segment=FACTOR_SEGMENT_CODE_EXPR))
        .agg(*aliased_columns(payable=f"collect_set({interaction})"))
    )
    score_when_clauses = " ".join(
        f"WHEN '{segment}' THEN score_{segment.lower()}" for segment in SEGMENTS
    )
    official_columns = aliased_columns(
        official_segment="risk_model_code",
        official_hccs=_sorted_array_join_expr("array_distinct(hcc_codes)"),
        official_interactions=_sorted_array_join_expr(
            "array_intersect(interactions, coalesce(payable, array()))"
        ),
        official_raw_score=f"cast(CASE coalesce(risk_model_code, mart_segment) {score_when_clauses} END AS decimal(18,3))",
    )
    compared_fields = ("segment", "hccs", "interactions", "raw_score")
    return (
        inputs["official_beneficiaries"]
        .selectExpr("beneficiary_id", "true AS in_cohort")
        .join(mart_scores_df, "beneficiary_id", "left")
        .join(
            inputs["official_scores"].selectExpr("*", "true AS in_output"),
            "beneficiary_id",
            "full",
        )
        .join(
            value_sets.lookup(payable_interactions_df, "model_factors"),
            "mart_segment",
            "left",
        )
        .select("*", *official_columns)
        .selectExpr(
            "beneficiary_id",
            f"{_PARITY_STATUS_EXPR} AS verdict",
            *(
                f"{side}_{field}"
                for field in compared_fields
                for side in ("mart", "official")
            ),
        )
    )


def _sorted_array_join_expr(array_expr: str) -> str:
    return f"array_join(sort_array({array_expr}), '; ')"


def _build_cohort_spells(
    inputs: Inputs, value_sets: ValueSets, payment_year: int
) -> DataFrame:
    """Build member spells, treating the cohort as one plan. Diagnoses are pre-filtered, so they apply all year."""
    common_columns = aliased_columns(
        person_id="string(beneficiary_id)",
        payer="'cohort'",
        data_source="'cohort'",
        payment_year=f"{payment_year:d}",
        first_month="1",
    )
    enrollment_columns = aliased_columns(
        last_month="12",
        age=age_on(f"make_date({payment_year:d}, 2, 1)", "birth_date"),
        medicare_status_code="string(NULL)",
        long_term_institutional_flag="int(NULL)",
        enrollment_status_default="false",
    )
    members_df = enrollment.derive_member_demographics(
        inputs["official_beneficiaries"].select(
            "*", *common_columns, *enrollment_columns
        )
    )
    member_hccs_df = (
        inputs["official_diagnoses"]
        .select(*common_columns, *aliased_columns(code="diagnosis_code"))
        .join(value_sets.diagnosis_map, ["payment_year", "code"])
        .select(*MEMBER_YEAR_KEYS, *HCC_KEYS, "first_month")
        .distinct()
    )
    codings_df = categories.collect_codings(
        categories.apply_heart_sibling_rule(member_hccs_df, MEMBER_YEAR_KEYS),
        value_sets,
    )
    return factors.member_spells(members_df, codings_df, value_sets)
