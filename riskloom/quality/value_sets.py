"""Validate loaded value sets against the regulator's published values. One bad value affects many members' scores."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from riskloom import domain
from riskloom.domain import V24, V28
from riskloom.functions.columns import sql_literals, aliased_columns
from riskloom.operators.relational import (
    create_literal_df,
    join_null_safe,
    union_by_name,
)

TOLERANCE = 0.000001

# The published (normalization factor, coding adjustment, blend weight) per model version and payment year.
PINNED_RATES = {
    (V24, 2018): (1.015, 0.059, 1.0),
    (V24, 2019): (1.038, 0.059, 1.0),
    (V24, 2020): (1.069, 0.059, 1.0),
    (V24, 2021): (1.097, 0.059, 1.0),
    (V24, 2022): (1.118, 0.059, 1.0),
    (V24, 2023): (1.127, 0.059, 1.0),
    (V24, 2024): (1.146, 0.059, 0.67),
    (V24, 2025): (1.153, 0.059, 0.33),
    (V28, 2024): (1.015, 0.059, 0.33),
    (V28, 2025): (1.045, 0.059, 0.67),
    (V28, 2026): (1.067, 0.059, 1.0),
    (V28, 2027): (1.079, 0.059, 1.0),
}
_RATE_COLUMNS = ("normalization_factor", "coding_adjustment", "blend_weight")

# Expected (row count, institutional row count) for each complete coefficient set.
PINNED_SET_SIZES = {
    domain.DEMOGRAPHIC: (848, 48),
    domain.DISABLED_INTERACTION: (40, 40),
    domain.DISEASE: (1369, 178),
    domain.DISEASE_INTERACTION: (961, 103),
    domain.ENROLLMENT_INTERACTION: (14, 2),
    domain.HCC_COUNT: (73, 1),
}

# Dimensions of the demographic cells for new enrollees under 65.
_NEW_ENROLLEE_GRID = {
    "model_version": (V24, V28),
    "plan_segment": (None, "C-SNP"),
    "gender": ("Female", "Male"),
    "age_group": ("0-34", "35-44", "45-54", "55-59", "60-64"),
    "medicaid_status": ("No", "Yes"),
}
_IS_YOUNG_NEW_ENROLLEE = (
    f"factor_type = '{domain.DEMOGRAPHIC}' AND enrollment_status = 'New' "
    f"AND age_group IN ({sql_literals(_NEW_ENROLLEE_GRID['age_group'])})"
)


def check_rate_drift(model_factors_df: DataFrame) -> DataFrame:
    """Compare pinned and loaded adjustment rates, returning every rate with a `status` of 'ok' where they match."""
    expected_df = create_literal_df(
        model_factors_df.sparkSession,
        "model_version string, payment_year int, "
        + ", ".join(f"pinned_{rate} double" for rate in _RATE_COLUMNS),
        [(*key, *rates) for key, rates in PINNED_RATES.items()],
    )
    actual_df = (
        model_factors_df.filter(f"factor_type = '{domain.ADJUSTMENT}'")
        .groupBy("model_version", "payment_year")
        .agg(
            *aliased_columns(
                copies="count(*)",
                **{
                    rate: f"if(count(*) = 1, max({rate}), NULL)"
                    for rate in _RATE_COLUMNS
                },
            )
        )
    )
    stack_args = ", ".join(f"'{rate}', pinned_{rate}, {rate}" for rate in _RATE_COLUMNS)
    status_expr = f"""
        CASE
            WHEN copies > 1 THEN 'duplicate'
            WHEN expected IS NULL THEN 'unexpected'
            WHEN copies IS NULL THEN 'missing'
            WHEN abs(actual - expected) <= {TOLERANCE} THEN 'ok'
            ELSE 'changed'
        END"""
    return (
        expected_df.join(actual_df, ["model_version", "payment_year"], "full")
        .selectExpr(
            "*",
            f"stack({len(_RATE_COLUMNS)}, {stack_args}) AS (measure, expected, actual)",
        )
        .selectExpr(
            "model_version",
            "payment_year",
            "measure",
            "expected",
            "actual",
            f"{status_expr} AS status",
        )
    )


def factor_set_audit(model_factors_df: DataFrame) -> DataFrame:
    """Check each factor set for wrong row counts, inconsistent statuses and zero new-enrollee coefficients."""
    expected_df = create_literal_df(
        model_factors_df.sparkSession,
        "factor_type string, expected_rows bigint, expected_institutional_rows bigint",
        [(factor_type, *sizes) for factor_type, sizes in PINNED_SET_SIZES.items()],
    )
    is_institutional = "institutional_status = 'Yes'"
    has_zero_coefficient = f"{_IS_YOUNG_NEW_ENROLLEE} AND orec = 'Disabled' AND coalesce(coefficient, 0) = 0"
    return (
        expected_df.join(
            model_factors_df.selectExpr("*", "true AS loaded"), "factor_type", "left"
        )
        .groupBy(*expected_df.columns)
        .agg(
            *aliased_columns(
                row_count="count(loaded)",
                institutional_rows=f"count_if({is_institutional})",
                inventory_ok=(
                    f"count(loaded) = expected_rows AND count_if({is_institutional}) = expected_institutional_rows"
                ),
                inconsistent_rows=f"count_if({is_institutional} AND NOT (enrollment_status <=> 'Institutional'))",
                zero_coefficient_rows=f"count_if({has_zero_coefficient})",
            )
        )
    )


def find_new_enrollee_grid_failures(model_factors_df: DataFrame) -> DataFrame:
    """Return validation failures in the coefficient grid for new enrollees under 65, or no rows if it is valid.

    Members under 65 are never "originally disabled", so they are looked up under 'Aged'. Each cell
    must therefore have an 'Aged' row with the same coefficient as its 'Disabled' row.
    """
    cell_keys = tuple(_NEW_ENROLLEE_GRID)
    grid_rows = list(product(*_NEW_ENROLLEE_GRID.values()))
    grid_df = create_literal_df(
        model_factors_df.sparkSession,
        ", ".join(f"{name} string" for name in cell_keys),
        grid_rows,
    )
    grid_df = grid_df.selectExpr("*", "true AS well_filed")
    candidates_df = model_factors_df.filter(
        f"{_IS_YOUNG_NEW_ENROLLEE} AND orec IN ('Disabled', 'Aged')"
    ).selectExpr(
        *cell_keys,
        "coalesce(dual_status, institutional_status) IS NULL AS well_filed",
        "orec = 'Disabled' AS is_disabled",
        "coefficient",
    )
    disabled_coef, aged_coef = (
        f"max(coefficient) FILTER (WHERE {predicate})"
        for predicate in ("is_disabled", "NOT is_disabled")
    )
    cell_failure_expr = f"""
        CASE
            WHEN count_if(is_disabled) = 0 THEN 'missing_disabled_row'
            WHEN count_if(NOT is_disabled) = 0 THEN 'missing_aged_counterpart'
            WHEN {disabled_coef} IS NULL THEN 'null_disabled_coefficient'
            WHEN {aged_coef} IS NULL THEN 'null_aged_coefficient'
            WHEN {disabled_coef} = 0 THEN 'zero_disabled_coefficient'
            WHEN abs({disabled_coef} - {aged_coef}) > {TOLERANCE} THEN 'coefficient_mismatch'
        END"""
    cardinality_failure_expr = f"""
        explode(array(
            if(disabled_rows != {len(grid_rows)}, 'disabled_row_cardinality_not_{len(grid_rows)}', NULL),
            if(aged_rows != {len(grid_rows)}, 'aged_counterpart_cardinality_not_{len(grid_rows)}', NULL)))"""
    grouped_by_cell = join_null_safe(
        grid_df, candidates_df, grid_df.columns, "left"
    ).groupBy(*cell_keys)
    unmatched_df = join_null_safe(candidates_df, grid_df, grid_df.columns, "left_anti")
    counts_df = candidates_df.agg(
        *aliased_columns(
            disabled_rows="count_if(is_disabled)", aged_rows="count_if(NOT is_disabled)"
        )
    )
    failure_dfs = [
        grouped_by_cell.agg(*aliased_columns(failure_type=cell_failure_expr)),
        unmatched_df.selectExpr(
            *cell_keys,
            "if(is_disabled, 'unexpected_disabled_row', 'unexpected_aged_counterpart') AS failure_type",
        ),
        counts_df.select(*aliased_columns(failure_type=cardinality_failure_expr)),
    ]
    return (
        union_by_name(failure_dfs)
        .filter("failure_type IS NOT NULL")
        .selectExpr("failure_type", *cell_keys)
    )


def profile_columns(df: DataFrame, set_column: str) -> DataFrame:
    """Compute counts and checksums per value set and column for comparing loads, omitting all-null columns."""
    stack_args = ", ".join(
        (
            f"'{field.name}', {field.name}, double(NULL)"
            if isinstance(field.dataType, StringType)
            else f"'{field.name}', string(NULL), double({field.name})"
        )
        for field in df.schema
        if field.name != set_column
    )
    return (
        df.selectExpr(
            f"{set_column} AS set_name",
            f"stack({len(df.columns) - 1}, {stack_args}) AS (column_name, text, number)",
        )
        .groupBy("set_name", "column_name")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                null_count="count_if(text IS NULL AND number IS NULL)",
                distinct_count="count(DISTINCT coalesce(text, string(number + 0)))",
                total_chars="sum(length(text))",
                value_sum="sum(number)",
            )
        )
        .filter("null_count < row_count")
    )
