"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels` and `benchmark`
tables. All stages but the last return the `documents` schema and drop any extra columns, regardless of name.
Every stage drops rows with a null `doc_id`, deduplicates on `doc_id`, treats null text as empty, treats a null
language or source as a separate group, and returns an empty output for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import broadcast_if_small, deduplicate_by_doc_id, workspace
from riskloom.llm.decontamination import find_benchmark_overlaps
from riskloom.llm.mixing import materialize_mix, plan_mix
from riskloom.llm.perplexity_filter import classify_by_perplexity
from riskloom.llm.queries import (
    read_table,
    assign_round_robin_weights,
    read_trusted_ids,
)
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_spans
from riskloom.sources.scratch import checkpoint_df

_RECOMPUTED_DOC_COLUMNS = (
    "doc_id",
    "text",
    "lang",
    "source",
    "bigint(length(text)) AS n_chars",
)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = checkpoint_df(excluded_docs.select("doc_id").distinct())
    return deduplicate_by_doc_id(docs, "lang", "source", "n_chars").join(
        broadcast_if_small(excluded_ids), "doc_id", "left_anti"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words, and those whose perplexity is above their language's threshold."""
    return _exclude_documents(
        docs,
        classify_by_perplexity(docs, read_trusted_ids(spark, sf_dir)).filter(
            "NOT kept"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest `doc_id` in each SimHash cluster."""
    return _exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words=4, distance=4).filter(
            "doc_id != component_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated span of 35 or more words, and drop documents left without words."""
    cleaned = remove_repeated_spans(docs, window=35, carried=("lang", "source"))
    return cleaned.filter("n_removed < n_words").selectExpr(*_RECOMPUTED_DOC_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its `shard`, `position` in the shard, `epoch` and `words`."""
    mixed = materialize_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs)), "lang", "source"
    )
    return mixed.selectExpr(
        *_RECOMPUTED_DOC_COLUMNS, "shard", "position", "epoch", "words"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for name, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir), name)
            scratch.release(previous_docs)
        return checkpoint_df(final_stage(spark, docs, sf_dir))
