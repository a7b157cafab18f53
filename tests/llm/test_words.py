import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.corpus import deduplicate_by_doc_id, sample_ids
from riskloom.llm.lookup import KeyIndex, build_bloom_filter, may_contain
from riskloom.llm.words import TokenizedTexts, iter_blocks, normalize_texts
from tests.llm.made_up import DOCUMENT_SCHEMA, table, split_words
from tests.support import collect_sorted


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00é \t\n\x0b\x1c", max_size=60), max_size=6),
    st.integers(1, 4),
)
def test_token_and_ngram_hashes_match_iff_values_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected_tokens = [split_words(text) for text in texts]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected_tokens]
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for tokens in expected_tokens
        for start in range(len(tokens) - ngram_size + 1)
    ]
    for values, hashes in (
        (sum(expected_tokens, []), tokenized.hashes()),
        (ngrams, tokenized.windows(ngram_size)[1]),
    ):
        assert (
            len(set(zip(values, hashes, strict=True)))
            == len(set(values))
            == len(set(hashes))
        )


def test_normalization_lowercases_and_strips_unicode_punctuation():
    assert normalize_texts(pa.array(["“Über”, l’ÉTÉ—no.1"]))[0].decode().split() == [
        "über",
        "l",
        "été",
        "no",
        "1",
    ]


def test_iter_blocks_preserves_rows_and_order():
    texts = ["a" * length for length in (3, 0, 50, 2, 2, 0)]
    blocks = [
        block["text"].to_pylist()
        for block in iter_blocks([pa.record_batch({"text": texts})], size=5)
    ]
    assert len(blocks) > 1 and sum(blocks, []) == texts


def test_key_index_finds_only_indexed_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, 2000, dtype=np.uint64)
    keys[[0, -1]] = 0, 2**64 - 1
    assert KeyIndex(keys[:1000]).find(keys).tolist() == [*range(1000), *[-1] * 1000]
    assert set(KeyIndex(keys[:0]).find(keys)) == {-1}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, dtype=np.uint64)
    matches = may_contain(
        build_bloom_filter(
            spark.createDataFrame(pa.table({"key": keys[:100_000].view(np.int64)}))
        ),
        keys,
    )
    assert matches[:100_000].all() and matches[100_000:].mean() < 0.01


def test_deduplicate_by_doc_id_removes_duplicate_and_null_ids(spark):
    rows = [
        (1, "a", "de"),
        (1, "b", "en"),
        (1, None, "fr"),
        (2, None, None),
        (2, None, None),
        (None, "c", "en"),
    ]
    assert collect_sorted(
        deduplicate_by_doc_id(table(spark, DOCUMENT_SCHEMA, rows), "lang")
    ) == [(1, "b", "en"), (2, None, None)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted(
            sample_ids(spark.range(5000, numPartitions=n).toDF("doc_id"), 40, 0),
            "doc_id",
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
