"""Derive payment HCCs from coded diagnoses.

Once coded, an HCC applies for the rest of the year, so only the month it first appears matters.
After that aggregation a member-year has at most one entry per HCC in the model, regardless of claim
volume. The hierarchy is then applied within a single row, with no self-joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.domain import HCC_KEYS, MEMBER_YEAR_KEYS, V28
from riskloom.functions.columns import (
    column_map,
    sql_literals,
    aliased_columns,
    over_clause,
)
from riskloom.operators.periods import SPELL_COLUMNS, Calendar
from riskloom.operators.relational import repartition_by_keys
from riskloom.sources.value_sets import ValueSets

# In V28 this heart-failure HCC only counts when a sibling HCC is also coded.
DEPENDENT_HEART_HCC = "223"
HEART_SIBLING_HCCS = ("221", "222", "224", "225", "226")


def get_first_codings(codings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the `first_month` each HCC applies in a member-year, optionally also grouped by `extra_keys`."""
    first_codings = codings.groupBy(*MEMBER_YEAR_KEYS, *HCC_KEYS, *extra_keys).agg(
        *aliased_columns(first_month="month(min(first_date))")
    )
    return apply_heart_sibling_rule(
        repartition_by_keys(first_codings, MEMBER_YEAR_KEYS), MEMBER_YEAR_KEYS
    )


def apply_heart_sibling_rule(
    first_codings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delay the dependent heart-failure HCC until a sibling is coded, or drop it if there is no sibling."""
    is_sibling = (
        f"model_version = '{V28}' AND hcc_code IN ({sql_literals(HEART_SIBLING_HCCS)})"
    )
    is_dependent = f"model_version = '{V28}' AND hcc_code = '{DEPENDENT_HEART_HCC}'"
    sibling_month = f"min(if({is_sibling}, first_month, NULL)) {over_clause(*keys)}"
    return (
        first_codings.selectExpr(
            "*", f"if({is_dependent}, {sibling_month}, 1) AS allowed_from"
        )
        .filter("allowed_from IS NOT NULL")
        .withColumns(column_map(first_month="greatest(first_month, allowed_from)"))
        .drop("allowed_from")
    )


def collect_codings(
    first_codings: DataFrame,
    value_sets: ValueSets,
    keys: Sequence[str] = MEMBER_YEAR_KEYS,
) -> DataFrame:
    """Aggregate to one row per key, collecting each HCC, its first month and its superior HCCs into `coded`."""
    return (
        first_codings.join(value_sets.superiors, list(HCC_KEYS), "left")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                coded="collect_list(struct(model_version, hcc_code, first_month AS since, superiors))"
            )
        )
    )


def split_at_codings(spells: DataFrame) -> DataFrame:
    """Split spells wherever `coded` gains an HCC in any model version, so each spell has a constant HCC set."""
    split_months = (
        "filter(coded.since, since -> since > first_month AND since <= last_month)"
    )
    start_months = f"sort_array(array_distinct(concat(array(first_month), coalesce({split_months}, array()))))"
    return (
        spells.selectExpr("*", f"{start_months} AS starts")
        .selectExpr("*", "posexplode_outer(starts) AS (piece, piece_start)")
        .withColumns(
            column_map(
                first_month="piece_start",
                last_month="coalesce(get(starts, piece + 1) - 1, last_month)",
            )
        )
        .drop("starts", "piece", "piece_start")
    )


def apply_hierarchy(spells: DataFrame) -> DataFrame:
    """Replace `coded` with `hcc_codes`, the payment HCCs for the row's spell and model version.

    Each HCC is superseded by its lowest-numbered superior that is also coded. This is not recursive: if
    the hierarchy is not transitive, a superseded HCC can reappear as the replacement for a less severe one.
    """
    active_hccs = "filter(coded, hcc -> hcc.model_version = model_version AND hcc.since <= first_month)"
    active_superiors = (
        "filter(hcc.superiors, superior -> array_contains(present.hcc_code, superior))"
    )
    payment_hccs = (
        f"transform(present, hcc -> coalesce(get({active_superiors}, 0), hcc.hcc_code))"
    )
    return (
        spells.selectExpr("*", f"{active_hccs} AS present")
        .selectExpr(
            "*", f"coalesce(array_distinct({payment_hccs}), array()) AS hcc_codes"
        )
        .drop("coded", "present")
    )


def build_hcc_spells(coded_years: DataFrame, calendar: Calendar) -> DataFrame:
    """Build spells per model version with their `hcc_codes` (possibly empty), regardless of enrollment."""
    year_spells = coded_years.select(
        "*", *aliased_columns(first_month="1", last_month=calendar.final_month)
    )
    return _apply_hierarchy_per_version(split_at_codings(year_spells))


def year_end_hccs(coded_years: DataFrame, calendar: Calendar) -> DataFrame:
    """Return `hcc_codes` (never empty) per member, year and model version for the year's last period."""
    return _apply_hierarchy_per_version(
        coded_years.select(
            "*", *aliased_columns(**dict.fromkeys(SPELL_COLUMNS, calendar.final_month))
        )
    )


def explode_hcc_codes(df: DataFrame) -> DataFrame:
    """Explode `hcc_codes` into one row per `hcc_code`."""
    # A plain explode makes Spark check for an empty array first, which evaluates the hierarchy twice.
    exploded = df.selectExpr("*", "explode_outer(hcc_codes) AS hcc_code")
    return exploded.filter("hcc_code IS NOT NULL").drop("hcc_codes")


def _apply_hierarchy_per_version(spells: DataFrame) -> DataFrame:
    return apply_hierarchy(
        spells.selectExpr(
            "*", "explode(array_distinct(coded.model_version)) AS model_version"
        )
    )
