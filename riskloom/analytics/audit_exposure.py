"""Measure how much of a member's payment score depends on each paid HCC."""

from pyspark.sql import DataFrame

from riskloom.domain import DISEASE, MEMBER_YEAR_KEYS, V28
from riskloom.functions.columns import column_map, sql_literals, aliased_columns
from riskloom.functions.numbers import thousandths_to_decimal
from riskloom.operators.categories import (
    DEPENDENT_HEART_HCC,
    HEART_SIBLING_HCCS,
    apply_hierarchy,
)
from riskloom.operators.factors import assign_coefficients, scorable_members
from riskloom.operators.scores import apply_adjustment_rates, with_member_months
from riskloom.sources.value_sets import ValueSets

_REJECTION_KEYS = (*MEMBER_YEAR_KEYS, "rejected_version", "rejected_hcc")


def compute_audit_exposure(
    year_end_demographics: DataFrame,
    coded_years: DataFrame,
    months_by_year: DataFrame,
    value_sets: ValueSets,
) -> DataFrame:
    """For each paid HCC, compute the member's payment score before and after an audit rejects only that HCC.

    The member is fully rescored: a heart HCC may lose its required sibling, less severe HCCs may be reinstated as
    `replacement_hccs`, and interactions and the count factor may change, so `score_at_risk` can be zero or negative.
    Each scenario copies a single member-year row, whose size is bounded by the model's HCC list.
    """
    members = year_end_demographics.join(
        coded_years, list(MEMBER_YEAR_KEYS)
    ).selectExpr("*", "coded AS all_coded")
    paid_hccs = assign_coefficients(
        apply_hierarchy(scorable_members(members, value_sets)), value_sets, [DISEASE]
    ).select(
        *year_end_demographics.columns,
        *aliased_columns(
            rejected_version="model_version",
            rejected_hcc="hcc_code",
            paid_before="hcc_codes",
            coded="all_coded",
        ),
    )
    is_upheld = "hcc -> NOT (audited AND hcc.model_version = rejected_version AND hcc.hcc_code = rejected_hcc)"
    is_sibling = f"hcc -> hcc.model_version = '{V28}' AND hcc.hcc_code IN ({sql_literals(HEART_SIBLING_HCCS)})"
    is_independent = f"hcc -> NOT (hcc.model_version = '{V28}' AND hcc.hcc_code = '{DEPENDENT_HEART_HCC}')"
    scenarios = (
        paid_hccs.selectExpr("*", "explode(array(false, true)) AS audited")
        .withColumns(column_map(coded=f"filter(coded, {is_upheld})"))
        .withColumns(
            column_map(
                coded=f"if(exists(coded, {is_sibling}), coded, filter(coded, {is_independent}))"
            )
        )
    )
    replacements_expr = (
        "array_join(sort_array(array_except(hcc_codes, paid_before)), ',')"
    )
    post_hierarchy = apply_hierarchy(
        scorable_members(scenarios, value_sets)
    ).selectExpr(
        "*",
        f"if(model_version = rejected_version, {replacements_expr}, '') AS replacements",
    )
    raw_scores = (
        assign_coefficients(post_hierarchy, value_sets)
        .groupBy(
            *_REJECTION_KEYS, "audited", "replacements", "factor_type", "model_version"
        )
        .agg(*aliased_columns(raw="sum(thousandths)"))
    )
    score_comparison = (
        apply_adjustment_rates(raw_scores, value_sets, keep_unrated=True)
        .groupBy(*_REJECTION_KEYS)
        .agg(
            *aliased_columns(
                replacements="max(replacements)",
                before="sum(if(audited, NULL, payment))",
                after="sum(if(audited, payment, NULL))",
                is_scored="bool_or(rated)",
            )
        )
    )
    return with_member_months(score_comparison, months_by_year).select(
        *MEMBER_YEAR_KEYS,
        *aliased_columns(
            model_version="rejected_version",
            hcc_code="rejected_hcc",
            replacement_hccs="replacements",
            payment_risk_score=thousandths_to_decimal("before"),
            audited_risk_score=thousandths_to_decimal("after"),
            score_at_risk=thousandths_to_decimal("before - after"),
            member_months="if(is_scored, member_months, NULL)",
        ),
    )
