"""Compute risk scores from risk factors and their coefficients.

Scores are integer thousandths until `finalize_scores`. Every aggregation includes the member-year
in its grouping key, so all of them reuse the partitioning of the input factors.
"""

from pyspark.sql import DataFrame

from riskloom.domain import MEMBER_YEAR_KEYS, V24, V28
from riskloom.functions.columns import column_map, aliased_columns, over_clause
from riskloom.functions.numbers import MILLION, thousandths_to_double, rounded_quotient
from riskloom.operators.periods import SPELL_COLUMNS
from riskloom.operators.relational import repartition_by_keys
from riskloom.sources.value_sets import ValueSets

SCORE_CONTEXT_COLUMNS = (
    "risk_model_code",
    "enrollment_status",
    "enrollment_status_default",
    "orec_default",
)

_SUMMED_SCORES = (
    "v24_risk_score",
    "v28_risk_score",
    "blended_risk_score",
    "normalized_risk_score",
    "payment_risk_score",
)

SCORE_COLUMNS = (*_SUMMED_SCORES, "payment_risk_score_weighted_by_months")

_SCORE_SPELL_KEY = (*MEMBER_YEAR_KEYS, *SPELL_COLUMNS, *SCORE_CONTEXT_COLUMNS)


def apply_adjustment_rates(
    raw_scores: DataFrame, value_sets: ValueSets, keep_unrated: bool = False
) -> DataFrame:
    """Apply the adjustment rates for each row's model version and payment year to its `raw` thousandths.

    Adds `weighted`, the version's exact contribution to the blend in billionths, then `normalized` and
    `payment`, each rounded to thousandths as the payment rules require. Rows without matching rates are
    dropped unless `keep_unrated` is set, in which case their `rated` column is null.
    """
    payment_expr = rounded_quotient(
        f"normalized * ({MILLION} - coding_adjustment)", MILLION
    )
    rates = value_sets.adjustment_rates.selectExpr("*", "true AS rated")
    return (
        raw_scores.join(
            rates,
            ["model_version", "payment_year"],
            "left" if keep_unrated else "inner",
        )
        .selectExpr("*", "raw * blend_weight AS weighted")
        .selectExpr(
            "*", f"{rounded_quotient('weighted', 'normalization_factor')} AS normalized"
        )
        .selectExpr("*", f"{payment_expr} AS payment")
    )


def compute_scores_by_factor_type(
    factors: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Compute scores per spell and factor type, blending the model versions."""
    partitioned = repartition_by_keys(factors, MEMBER_YEAR_KEYS)
    raw_scores = partitioned.groupBy(
        *_SCORE_SPELL_KEY, "factor_type", "model_version"
    ).agg(*aliased_columns(raw="sum(thousandths)"))

    def weighted_score_expr(version: str) -> str:
        return rounded_quotient(
            f"sum(if(model_version = '{version}', weighted, NULL))", MILLION
        )

    return (
        apply_adjustment_rates(raw_scores, value_sets)
        .groupBy(*_SCORE_SPELL_KEY, "factor_type")
        .agg(
            *aliased_columns(
                v24_risk_score=weighted_score_expr(V24),
                v28_risk_score=weighted_score_expr(V28),
                blended_risk_score=rounded_quotient("sum(weighted)", MILLION),
                normalized_risk_score="sum(normalized)",
                payment_risk_score="sum(payment)",
            )
        )
    )


def with_member_months(scores: DataFrame, months_by_year: DataFrame) -> DataFrame:
    """Add `member_months`, the number of months enrolled in the payment year, or null if there are none."""
    member_months = months_by_year.withColumnRenamed("calendar_year", "payment_year")
    return scores.join(member_months, list(MEMBER_YEAR_KEYS), "left")


def compute_total_scores(type_scores: DataFrame) -> DataFrame:
    """Sum the already rounded factor type scores for each spell."""
    group_columns = [
        name
        for name in type_scores.columns
        if name not in (*_SUMMED_SCORES, "factor_type")
    ]
    return type_scores.groupBy(*group_columns).agg(
        *aliased_columns(**{name: f"sum({name})" for name in _SUMMED_SCORES})
    )


def finalize_scores(scores: DataFrame) -> DataFrame:
    """Convert the scores to doubles and add the payment score weighted by member months."""
    return scores.withColumns(
        column_map(
            **{name: thousandths_to_double(name) for name in _SUMMED_SCORES},
            payment_risk_score_weighted_by_months=thousandths_to_double(
                "payment_risk_score * member_months"
            ),
        )
    )


def filter_last_scored_period(spells: DataFrame, payment_year: int) -> DataFrame:
    """Filter to each member's last scored period in the given payment year."""
    return (
        spells.filter(f"payment_year = {payment_year:d}")
        .selectExpr(
            "*", f"max(last_month) {over_clause(*MEMBER_YEAR_KEYS)} AS _final_month"
        )
        .filter("last_month = _final_month")
        .drop("_final_month")
    )
