"""Predefined queries that run each text operator over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import sql_literals, aliased_columns
from riskloom.llm.decontamination import detect_contamination
from riskloom.llm.language_id import identify_languages, train_language_id
from riskloom.llm.lm_scoring import compute_attention_scores
from riskloom.llm.mixing import plan_mix
from riskloom.llm.perplexity_filter import classify_by_perplexity
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_spans
from riskloom.llm.toxicity import score_toxicity, train_toxicity
from riskloom.llm.unigram import compute_unigram_scores
from riskloom.sources.files import join_path

_TOXICITY_THRESHOLD = 0.7
_SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table from Parquet."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 5, 2, 1 round-robin to the distinct sources, in code point order with nulls last."""
    index_expr = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(_SOURCE_WEIGHTS)}"
    )
    weight_expr = f"array({sql_literals(_SOURCE_WEIGHTS)})[{index_expr}] AS weight"
    return docs.select("source").distinct().selectExpr("source", weight_expr)


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {num_folds} = {fold})"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that share 11 of 13 consecutive words with a benchmark item."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate cluster (Hamming distance <= 4)."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, distance=4
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a trigram model trained on documents labelled as good."""
    return classify_by_perplexity(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and attention models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 5)
    scores = compute_unigram_scores(docs, f"NOT {is_held_out}").join(
        compute_attention_scores(docs, f"NOT {is_held_out}"), "doc_id"
    )
    return scores.selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules calibrated for its language."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained on the labels of two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        *aliased_columns(
            held_out=is_held_out,
            score="score",
            predicted=f"int(score >= {_TOXICITY_THRESHOLD})",
            n_passages="size(passages)",
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs)).usage()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = train_language_id(docs.filter(f"NOT {is_held_out}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows and a SHA-256 digest of the remaining words."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"), window=35)
    normalized_text_expr = r"trim(regexp_replace(text, r'\s(?:\s+|(?<! ))', ' '))"
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )
