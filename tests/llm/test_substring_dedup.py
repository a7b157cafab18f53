import random
from collections import Counter

import pytest

from riskloom.llm import corpus as shared_steps
from riskloom.llm import repeated_kmers, substring_dedup
from riskloom.llm.queries import read_table, repeated_passage_removal
from riskloom.llm.statements import REPEATED_PASSAGE_REMOVAL_SQL
from riskloom.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from riskloom.session import configured
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted

REPETITIVE_DOCS = [
    generate_words(seed, random.Random(seed).randrange(70), 3) for seed in range(60)
] + [["w0"] * 40, ["a", "b"] * 9]


def brute_force_duplicate_positions(texts, k):
    windows = [
        (doc_id, i, tuple(words[i : i + k]))
        for doc_id, words in enumerate(texts)
        for i in range(len(words) - k + 1)
    ]
    counts = Counter(window for *_, window in windows)
    return sorted(
        {
            (doc_id, i + offset)
            for doc_id, i, window in windows
            if counts[window] > 1
            for offset in range(k)
        }
    )


def get_covered_positions(spans):
    return [
        (doc_id, position)
        for doc_id, start, end in collect_sorted(spans)
        for position in range(start, end)
    ]


def test_sample_corpus_with_edge_cases_matches_reference_sql(
    spark, tiny_tables, tmp_path
):
    edge_case_docs = make_corpus(spark, EDGE_CASE_TEXTS).selectExpr(
        "-1 - doc_id AS doc_id", "* EXCEPT (doc_id)"
    )
    docs = read_table(spark, tiny_tables, "documents").unionByName(edge_case_docs)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_sql(REPEATED_PASSAGE_REMOVAL_SQL, docs.toArrow())
    assert_same_rows(repeated_passage_removal(spark, str(tmp_path)), expected)


def test_spans_match_brute_force_on_kmer_graph_with_branches_and_cycles(spark):
    assert get_covered_positions(
        find_repeated_spans(make_corpus(spark, REPETITIVE_DOCS), 8, shard_bytes=64)
    ) == brute_force_duplicate_positions(REPETITIVE_DOCS, 8)


def test_spans_match_brute_force_with_large_corpus_plan(spark, monkeypatch):
    monkeypatch.setattr(repeated_kmers, "_MOST_DIRECT_SHARDS", 4)
    monkeypatch.setattr(shared_steps, "_BROADCAST_LIMIT_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_covered_positions(
            find_repeated_spans(make_corpus(spark, REPETITIVE_DOCS), 8, shard_bytes=64)
        ) == brute_force_duplicate_positions(REPETITIVE_DOCS, 8)


def test_verification_removes_all_false_positive_candidates(spark, monkeypatch):
    def select_all_kmers(texts, k, shard_bytes):
        kmer_counts_df = texts.selectExpr(
            "doc_id", f"size(split(text, ' ')) - {k - 1} AS kmers"
        ).filter("kmers > 0")
        return kmer_counts_df.selectExpr(
            "doc_id", "array(0) AS starts", "array(kmers) AS ends"
        )

    monkeypatch.setattr(substring_dedup, "candidate_runs", select_all_kmers)
    assert get_covered_positions(
        find_repeated_spans(make_corpus(spark, REPETITIVE_DOCS), 8)
    ) == brute_force_duplicate_positions(REPETITIVE_DOCS, 8)


def test_removes_only_repeated_spans_regardless_of_document_frequency(spark):
    long_doc = generate_words(0, 30_000)
    hot_key_texts = [f"own{i} a b c d" for i in range(300)]
    texts = [
        "Keep\tthis.\na b\nc  d\nAnd  this. ",
        "a b c D",
        long_doc + list("abcd"),
        "a b c d",
        *EDGE_CASE_TEXTS,
        *hot_key_texts,
    ]
    actual = index_by_id(
        remove_repeated_spans(
            with_dirty_data(make_corpus(spark, texts)), window=4, carried=["lang"]
        )
    )
    assert [actual[doc_id].text for doc_id in range(len(actual))] == [
        "Keep\tthis.\nAnd  this. ",
        "a b c D",
        " ".join(long_doc),
        "",
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(f"own{i}" for i in range(300)),
    ]
    assert (
        actual[0].spans,
        actual[0].n_words,
        actual[0].n_removed,
        actual[0].lang,
    ) == ([(2, 6)], 8, 4, "en")


def test_rejects_window_shorter_than_two_words(spark):
    with pytest.raises(ValueError, match="two words"):
        find_repeated_spans(make_corpus(spark, []), window=1)
