"""Reports on risk score trends, distributions, and differences between model versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.domain import (
    ADJUSTMENT,
    DISEASE,
    MEMBER_KEYS,
    MEMBER_YEAR_KEYS,
    PAYER_YEAR_KEYS,
    V24,
    V28,
)
from riskloom.functions.columns import column_map, aliased_columns, over_clause
from riskloom.functions.numbers import (
    thousandths_to_decimal,
    thousandths_to_double,
    mean_as_double,
)
from riskloom.operators.periods import SPELL_COLUMNS, explode_to_periods
from riskloom.sources.value_sets import ValueSets

_PAYER_PERIOD_KEYS = (*PAYER_YEAR_KEYS, "collection_end_date")
_IS_SCORED = "payer IS NOT NULL AND payment_risk_score IS NOT NULL"


def compute_payer_trend(score_spells: DataFrame) -> DataFrame:
    """Compute unweighted and month-weighted mean payment scores per payer, period and segment, with an 'ALL' rollup.

    Members are pre-aggregated per spell, so only the totals are exploded to monthly rows.
    """
    measures = {
        "members": "1",
        "score": "payment_risk_score",
        "months": "member_months",
        "weighted": "payment_risk_score * member_months",
    }
    spell_totals = (
        score_spells.filter(_IS_SCORED)
        .groupBy(
            *PAYER_YEAR_KEYS,
            *SPELL_COLUMNS,
            *aliased_columns(segment="risk_model_code"),
        )
        .agg(
            *aliased_columns(
                **{name: f"sum({expr})" for name, expr in measures.items()}
            )
        )
    )
    return (
        explode_to_periods(spell_totals)
        .selectExpr("*", "explode(array(segment, 'ALL')) AS risk_model_code")
        .groupBy(*_PAYER_PERIOD_KEYS, "risk_model_code")
        .agg(
            *aliased_columns(
                members="sum(members)",
                mean_score=mean_as_double("sum(score)", "sum(members)"),
                member_months="coalesce(sum(months), 0)",
                weighted_mean_score=mean_as_double("sum(weighted)", "sum(months)"),
            )
        )
    )


def compute_score_percentiles(
    score_spells: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute payment score percentiles per payer and period.

    Scores have three decimal places, so their histogram stays small for any number of members. It
    merges across tasks like a sketch, but gives exact results.
    """
    histogram = (
        explode_to_periods(
            score_spells.filter(_IS_SCORED)
            .groupBy(*PAYER_YEAR_KEYS, *SPELL_COLUMNS, "payment_risk_score")
            .count()
        )
        .groupBy(*_PAYER_PERIOD_KEYS, "payment_risk_score")
        .agg(*aliased_columns(scored="sum(count)"))
    )
    percentile_exprs = {
        f"p{percentile}": thousandths_to_double(
            f"min(if(100 * at_or_below >= {percentile} * members, payment_risk_score, NULL))"
        )
        for percentile in percentiles
    }
    return (
        histogram.select(
            "*",
            *aliased_columns(
                at_or_below=f"sum(scored) {over_clause(*_PAYER_PERIOD_KEYS, order='payment_risk_score')}",
                members=f"sum(scored) {over_clause(*_PAYER_PERIOD_KEYS)}",
            ),
        )
        .groupBy(*_PAYER_PERIOD_KEYS, "members")
        .agg(*aliased_columns(**percentile_exprs))
    )


def get_blend_year_range(value_sets: ValueSets) -> tuple[int, int]:
    """Return the first and last payment years with rates for both V24 and V28, or (0, 0) if there are none."""
    v24_rates, v28_rates = (
        value_sets.factor_set(ADJUSTMENT).filter(f"model_version = '{version}'")
        for version in (V24, V28)
    )
    blend_years = v24_rates.join(v28_rates, "payment_year", "left_semi")
    return tuple(
        blend_years.selectExpr(
            "coalesce(min(payment_year), 0)", "coalesce(max(payment_year), 0)"
        ).collect()[0]
    )


def compare_model_versions(
    year_end_factors: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Compare raw V24 and V28 scores per payer and segment, for the years that blend the two."""
    return (
        year_end_factors.filter("payer IS NOT NULL")
        .join(
            value_sets.adjustment_rates, ["model_version", "payment_year"], "left_semi"
        )
        .groupBy(*MEMBER_YEAR_KEYS, "risk_model_code")
        .agg(
            *aliased_columns(
                v24=f"sum(thousandths) FILTER (WHERE model_version = '{V24}')",
                v28=f"sum(thousandths) FILTER (WHERE model_version = '{V28}')",
            )
        )
        .filter("v24 IS NOT NULL AND v28 IS NOT NULL")
        .groupBy(*PAYER_YEAR_KEYS, "risk_model_code")
        .agg(
            *aliased_columns(
                members="count(*)",
                mean_v24=mean_as_double("sum(v24)", "count(*)"),
                mean_v28=mean_as_double("sum(v28)", "count(*)"),
                members_up="count_if(v28 > v24)",
                members_down="count_if(v28 < v24)",
            )
        )
    )


def decompose_score_changes(year_end_factors: DataFrame) -> DataFrame:
    """Decompose each member's year-over-year raw score change into added HCCs, dropped HCCs and other changes."""

    def build_difference_expr(left: str, right: str) -> str:
        return f"sort_array(filter({left}, hcc -> NOT array_contains({right}.hcc_code, hcc.hcc_code)))"

    def build_sum_expr(factors_column: str) -> str:
        return f"aggregate({factors_column}.thousandths, 0L, (total, amount) -> total + amount)"

    member_window = over_clause(*MEMBER_KEYS, "model_version", order="payment_year")
    return (
        year_end_factors.filter("payer IS NOT NULL")
        .withColumns(column_map(thousandths="coalesce(thousandths, 0)"))
        .groupBy(*MEMBER_YEAR_KEYS, "model_version")
        .agg(
            *aliased_columns(
                raw="sum(thousandths)",
                diseases=f"collect_list(if(factor_type = '{DISEASE}', struct(hcc_code, thousandths), NULL))",
            )
        )
        .selectExpr(
            "*", f"lag(struct(payment_year, raw, diseases)) {member_window} AS before"
        )
        .filter("before.payment_year = payment_year - 1")
        .select(
            "*",
            *aliased_columns(
                change="raw - before.raw",
                added=build_difference_expr("diseases", "before.diseases"),
                dropped=build_difference_expr("before.diseases", "diseases"),
            ),
        )
        .select(
            *MEMBER_KEYS,
            "model_version",
            "payment_year",
            *aliased_columns(
                raw_change=thousandths_to_decimal("change"),
                added_hccs="array_join(added.hcc_code, ',')",
                dropped_hccs="array_join(dropped.hcc_code, ',')",
                added_value=thousandths_to_decimal(build_sum_expr("added")),
                dropped_value=thousandths_to_decimal(build_sum_expr("dropped")),
                other_change=thousandths_to_decimal(
                    f"change - {build_sum_expr('added')} + {build_sum_expr('dropped')}"
                ),
            ),
        )
    )
