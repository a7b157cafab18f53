"""Data tests that work on any table: unique keys, required columns and accepted values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.columns import sql_literals, aliased_columns

PASS = "pass"
WARN = "warn"
ERROR = "error"


@dataclass(frozen=True)
class ColumnRule:
    """A test of one column. `failure` is the SQL condition that a bad row meets."""

    name: str
    column: str
    failure: str
    severity: str = ERROR


def not_null(column: str, severity: str = ERROR) -> ColumnRule:
    """The column must have a value."""
    return ColumnRule("not_null", column, f"{column} IS NULL", severity)


def accepted_values(
    column: str, values: Sequence[str | int], severity: str = ERROR
) -> ColumnRule:
    """The column must be null or exactly one of `values`."""
    return ColumnRule(
        "accepted_values", column, f"{column} NOT IN ({sql_literals(values)})", severity
    )


def check_columns(
    rows: DataFrame, relation_name: str, rules: Sequence[ColumnRule]
) -> DataFrame:
    """One row per rule with its counts and `outcome`. All rules share a single pass over the rows."""
    failures = {
        f"failing_{index}": f"count_if({rule.failure})"
        for index, rule in enumerate(rules)
    }
    results = ", ".join(
        f"{sql_literals([relation_name, rule.column, rule.name, rule.severity])}, {count}"
        for rule, count in zip(rules, failures)
    )
    return (
        rows.agg(*aliased_columns(checked_rows="count(*)", **failures))
        .selectExpr(
            "checked_rows",
            f"stack({len(rules)}, {results}) AS (relation_name, column_name, rule_name, severity, failing_rows)",
        )
        .selectExpr(
            "relation_name",
            "column_name",
            "rule_name",
            "checked_rows",
            "failing_rows",
            f"if(failing_rows = 0, '{PASS}', severity) AS outcome",
        )
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys that several rows share, nulls equal, with their `row_count` and `distinct_rows`."""
    return (
        rows.groupBy(*rows.columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .groupBy(*key)
        .agg(*aliased_columns(row_count="sum(_copies)", distinct_rows="count(*)"))
        .filter("row_count > 1")
    )


def count_duplicates(rows: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """How many keys occur more than once, nulls equal, and how many rows have such a key. Runs the counts.

    A sound table is cleared by shuffling hashes. If the key has a date, its month is kept as one bit beside
    the hash, so a year of month-end rows travels as one. The keys themselves are compared only where a hash
    has more rows than months, so the answer is exact either way.
    """
    day = next(
        (name for name, kind in rows.dtypes if name in key and kind == "date"), None
    )
    parts = (
        f"year({day}), datediff(last_day({day}), {day})" if name == day else name
        for name in key
    )
    months = (
        f"bit_count(bit_or(shiftleft(1, coalesce(month({day}), 0))))" if day else "1"
    )
    hashed = rows.selectExpr(*key, f"xxhash64({', '.join(parts)}) AS _hash")
    repeated_hashes = (
        hashed.groupBy("_hash")
        .agg(*aliased_columns(_repeats=f"count(*) > {months}"))
        .filter("_repeats")
    )
    if not repeated_hashes.count():
        return 0, 0
    repeated = find_duplicate_keys(
        hashed.join(repeated_hashes, "_hash", "left_semi"), key
    )
    return tuple(repeated.selectExpr("count(*)", "coalesce(sum(row_count), 0)").first())


def count_duplicate_key_rows(rows: DataFrame, key: Sequence[str]) -> int:
    """How many rows have the same key as another row."""
    return count_duplicates(rows, key)[1]
