"""Reconcile the mart's year-end scores against the calculation method used by the regulator's software."""

from pyspark.sql import DataFrame

from riskloom.domain import MEMBER_KEYS, MEMBER_YEAR_KEYS, V28
from riskloom.functions.columns import sql_literal, aliased_columns
from riskloom.functions.numbers import MILLION, thousandths_to_double, rounded_quotient
from riskloom.operators import scores
from riskloom.operators.relational import symmetric_difference
from riskloom.sources.value_sets import ValueSets

_COMPARED_SCORES = ("blended_risk_score", "normalized_risk_score", "payment_risk_score")


def find_rounding_differences(
    factors_df: DataFrame, value_sets: ValueSets, model_version: str = V28
) -> DataFrame:
    """Find members whose scores differ when adjustments are applied to the raw total instead of per factor type.

    `factors_df` holds the labelled factors for one period. Each affected member appears with the scores from
    the adjusted total as 'missing_or_changed' and with the mart's scores as 'unexpected'.
    """
    raw_totals_df = (
        factors_df.filter(f"model_version = {sql_literal(model_version)}")
        .groupBy(*MEMBER_YEAR_KEYS, "risk_model_code", "model_version")
        .agg(*aliased_columns(raw="sum(thousandths)"))
    )
    expected_df = scores.apply_adjustment_rates(raw_totals_df, value_sets).select(
        "*",
        *aliased_columns(
            blended_risk_score=rounded_quotient("weighted", MILLION),
            normalized_risk_score="normalized",
            payment_risk_score="payment",
        ),
    )
    actual_df = scores.compute_total_scores(
        scores.compute_scores_by_factor_type(factors_df, value_sets)
    )
    compared_columns = (*MEMBER_KEYS, "risk_model_code", *_COMPARED_SCORES)
    return symmetric_difference(
        expected_df.selectExpr(*compared_columns),
        actual_df.selectExpr(*compared_columns),
    ).selectExpr(
        "if(is_expected, 'missing_or_changed', 'unexpected') AS failure",
        *MEMBER_KEYS,
        "risk_model_code",
        *(f"{thousandths_to_double(name)} AS {name}" for name in _COMPARED_SCORES),
    )
