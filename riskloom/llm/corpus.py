"""DataFrame helpers shared by the text operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from riskloom.functions.columns import aliased_columns, over_clause
from riskloom.operators.relational import estimate_size_in_bytes
from riskloom.session import configured
from riskloom.sources.scratch import Scratch

# SQL regex literal that matches a word: a run of characters delimited by ASCII whitespace.
WORD_PATTERN = r"r'\S+'"

_BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024
_SMALL_CORPUS_BYTES_PER_CORE = 4 * 1024 * 1024
_TASKS_PER_CORE = 4

# Results do not depend on these settings.
_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide shared scratch storage for an operator's intermediate results and delete it on exit.

    Within this context, Spark deletes each step's shuffle files as soon as its result is stored, so
    peak disk usage is that of the largest step rather than the sum of all steps. Spark also sends
    texts to Python in smaller Arrow batches.
    """
    with configured(spark, _WORKSPACE_SETTINGS), Scratch(spark) as scratch:
        yield scratch


def deduplicate_by_doc_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return `doc_id`, `text` and the given columns, with one row per non-null `doc_id`.

    Among duplicates, the row with the greatest text is kept, with ties broken by the greatest other values.
    Deduplication shuffles texts only if there are duplicate ids. A corpus of a few megabytes, which would
    otherwise be read by a single task, is repartitioned across all cores.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL").select(
        *aliased_columns(doc_id="bigint(doc_id)", text="string(text)"), *columns
    )
    if not valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return (
            valid_docs.groupBy("doc_id")
            .agg(F.max(struct("text", *columns)).alias("row"))
            .select("doc_id", "row.*")
        )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        valid_docs.repartition(n_cores, "doc_id")
        if estimate_size_in_bytes(valid_docs) <= n_cores * _SMALL_CORPUS_BYTES_PER_CORE
        else valid_docs
    )


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id`, `text` coerced to non-null, valid UTF-8, and the given columns or expressions."""
    return docs.selectExpr(
        "doc_id", "make_valid_utf8(coalesce(text, '')) AS text", *columns
    )


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's files total at most 4 MiB. Larger ones use a shuffle join."""
    return (
        broadcast(stored_df)
        if estimate_size_in_bytes(stored_df) <= _BROADCAST_LIMIT_BYTES
        else stored_df
    )


def sample_ids(labelled_docs: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by a hash of `doc_id` and add a broadcast hint."""
    candidates = labelled_docs.filter(
        sampling_prefilter(max_rows, f"{labelled_docs.count()}L", seed)
    )
    return broadcast(candidates.orderBy(expr(sampling_hash(seed))).limit(max_rows))


def sampling_hash(seed: int) -> str:
    """Return SQL for a seeded hash of `doc_id` in [0, 2**63). Sampling keeps the lowest hashes."""
    return f"shiftrightunsigned(xxhash64({seed}, doc_id), 1)"


def sampling_prefilter(sample_size: int, row_count_expr: str, seed: int) -> str:
    """Return a SQL predicate that keeps roughly the 2 * `sample_size` lowest hashes, so no task has to rank all rows."""
    return f"{sampling_hash(seed)} / pow(2, 63) * {row_count_expr} <= {2 * sample_size + 100}"


def compute_task_count(spark: SparkSession, amount: int, amount_per_task: int) -> int:
    """Return a task count that bounds the work per task and keeps all cores busy."""
    return max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        -(-amount // amount_per_task),
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open intervals [`start`, `end`) for each key."""
    ordered_window = over_clause(*keys, order="start, end")
    preceding_window = over_clause(
        *keys, order="start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        spans.selectExpr(
            *keys,
            "start",
            "end",
            f"coalesce(start > max(end) {preceding_window}, true) AS opens",
        )
        .selectExpr("*", f"count_if(opens) {ordered_window} AS island")
        .groupBy(*keys, "island")
        .agg(*aliased_columns(start="min(start)", end="max(end)"))
        .drop("island")
    )
