"""A CSV dialect that round-trips strings exactly, except that empty strings are read as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from riskloom.functions.columns import sql_literal

_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}

WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Headers must match the schema, and a malformed row fails the read instead of being parsed as nulls.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": "false", "mode": "FAILFAST"}

# Percent-encodings that keep a value on one line, in the order they are applied on write.
_PERCENT_CODES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def read_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names of the CSV files under `location`."""
    return (
        spark.read.options(**_READ_OPTIONS, recursiveFileLookup="true")
        .csv(location)
        .columns
    )


def read_csv(
    spark: SparkSession,
    location: str,
    fields: Sequence[StructField],
    multi_line: bool = False,
) -> DataFrame:
    """Read the CSV files under `location` with an explicit schema.

    Large files are split across tasks unless `multi_line` is set to allow line breaks inside values.
    """
    return (
        spark.read.schema(StructType(list(fields)))
        .options(**_READ_OPTIONS, multiLine=multi_line)
        .csv(location)
    )


def encode_line_breaks(expr: str) -> str:
    """Build a SQL expression that percent-encodes line breaks and percent signs in `expr`."""
    for character, code in _PERCENT_CODES.items():
        expr = f"replace({expr}, {sql_literal(character)}, '{code}')"
    return expr


def decode_line_breaks(expr: str) -> str:
    """Build a SQL expression that reverses `encode_line_breaks`."""
    for character, code in reversed(_PERCENT_CODES.items()):
        expr = f"replace({expr}, '{code}', {sql_literal(character)})"
    return expr
