"""Helpers for building columns from SQL expression strings."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for `withColumns`, which replaces existing columns of the same name."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def sql_literal(value: str | int | float | date | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def sql_literals(values: Iterable[str | int | float | date | None]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)`, `array(...)` or `struct(...)`."""
    return ", ".join(sql_literal(value) for value in values)


def over_clause(*partition_keys: str, order: str | None = None) -> str:
    """Build an OVER clause. The frame spans the whole partition, or ends at the current row if `order` is set."""
    order_by_clause = f" ORDER BY {order}" if order else ""
    return f"OVER (PARTITION BY {', '.join(partition_keys)}{order_by_clause})"
