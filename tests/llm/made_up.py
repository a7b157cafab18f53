"""Synthetic test texts and helpers for building DataFrames from them."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÄÖ Ü\x0bTab\tend\x0c",
    "no\xa0break 😀 \x00 nul\x1f",
    "12 34",
    "x" * 70_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "count row key size words score weight spans turn toxic kept stratum shard n_words starts".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random words. With the default vocabulary size, different seeds share no phrases."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=length)
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_corpus(
    spark: SparkSession,
    texts: list,
    langs: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with sequential IDs starting at 0."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    rows = zip(texts, langs or ["en"] * len(texts), sources or ["web"] * len(texts))
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, *row, len(row[0] or "")) for doc_id, row in enumerate(rows)],
    )


def with_dirty_data(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with null IDs and extra columns with conflicting names."""
    duplicates = docs.where("doc_id % 3 = 0")
    df = docs.unionByName(duplicates).unionByName(
        duplicates.withColumn("doc_id", lit(None).cast("long"))
    )
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def index_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(statement: str, documents: pa.Table) -> pa.Table:
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(statement).to_arrow_table()
