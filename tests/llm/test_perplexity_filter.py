import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import ngram_counts
from riskloom.llm.corpus import select_texts
from riskloom.llm.kneser_ney import (
    _compute_partial_totals,
    _count_of_counts,
    _make_weight_fn,
    estimate_discounts,
    train_kneser_ney,
)
from riskloom.llm.ngram_layout import NgramLayout
from riskloom.llm.perplexity_filter import classify_by_perplexity
from riskloom.llm.queries import perplexity_verdicts
from riskloom.llm.words import mix64
from riskloom.sources.scratch import Scratch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    table,
    split_words,
)

BEGIN, END = " begin", " end"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter()
        self.followers = defaultdict(dict)
        for tokens in ([BEGIN, *split_words(text), END] for text in texts):
            raw_counts.update(
                tuple(tokens[i - n : i + 1])
                for n in range(order)
                for i in range(max(n, 1), len(tokens))
            )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        counts = {
            ngram: continuation_counts.get(ngram, count)
            for ngram, count in raw_counts.items()
        }
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        self.discounts = [
            (0, *estimate_discounts([count_of_counts[n + 1, c] for c in range(1, 5)]))
            for n in range(order)
        ]
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (next_word_counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = next_word_counts.get(word, 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def log_probability(self, text):
        tokens = (BEGIN, *split_words(text), END)
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return sum(map(math.log, map(self.probability, contexts, tokens[1:])))


def generate_zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(80)))


def test_estimates_discounts_from_count_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([9, 0, 1, 1])
        == estimate_discounts([10, 1, 50, 1])
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order", [3, 4])
def test_log_probabilities_match_reference_model(spark, order):
    train_texts = [generate_zipf_text(seed) for seed in range(60)] + ["", "one"]
    texts = (
        train_texts[:5]
        + [generate_zipf_text(seed) for seed in range(60, 75)]
        + EDGE_CASE_TEXTS
    )
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert sum(
        reference.probability(("w1", "w2"), word)
        for word in [*reference.followers[()], "?"]
    ) == pytest.approx(1)
    with Scratch(spark) as scratch:
        model = train_kneser_ney(
            select_texts(make_corpus(spark, train_texts)), order, scratch
        )
        actual = index_by_id(
            model.log_probabilities(select_texts(make_corpus(spark, texts)))
        )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_tokens == len(split_words(text)) + 1
        assert actual[doc_id].log_probability == pytest.approx(
            reference.log_probability(text), abs=1e-6
        )


def test_hot_key_splitting_shard_replication_and_multiple_passes_preserve_probabilities(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "_TOKENS_PER_PART", 40)
    monkeypatch.setattr(ngram_counts, "_TOKENS_PER_LANE", 300)
    monkeypatch.setattr(ngram_counts, "_FEWEST_TOKENS_PER_PASS", 100)
    train_texts = [generate_zipf_text(seed) for seed in range(60)] + ["", "one"]
    texts = (
        train_texts[:5]
        + [generate_zipf_text(seed) for seed in range(60, 75)]
        + ["w1 w1 " * 40] * 12
        + ["", "one", "new"]
    )
    reference = ReferenceKneserNeyModel(train_texts, 4)
    with Scratch(spark) as scratch:
        model = train_kneser_ney(
            select_texts(make_corpus(spark, train_texts)), 4, scratch
        )
        assert len(model.counts.layout.value.parts) > 3
        actual = index_by_id(
            model.log_probabilities(select_texts(make_corpus(spark, texts)))
        )
    expected = {
        doc_id: reference.log_probability(text) for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: row.log_probability for doc_id, row in actual.items()
    } == pytest.approx(expected, abs=1e-6)


def test_small_chunk_sizes_preserve_probabilities(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_TOKENS_PER_PART", 40)
    monkeypatch.setattr(ngram_counts, "_NGRAMS_PER_SECTION", 7)
    monkeypatch.setattr(ngram_counts, "_MOST_PENDING", 30)
    train_texts = [generate_zipf_text(seed) for seed in range(60)] + ["", "one"]
    texts = (
        train_texts[:5]
        + [generate_zipf_text(seed) for seed in range(60, 75)]
        + ["w1 w1 " * 40, "", "one", "new"]
    )
    reference = ReferenceKneserNeyModel(train_texts, 4)
    with Scratch(spark) as scratch:
        model = train_kneser_ney(
            select_texts(make_corpus(spark, train_texts)), 4, scratch
        )
        actual = index_by_id(
            model.log_probabilities(select_texts(make_corpus(spark, texts)))
        )
    expected = {
        doc_id: reference.log_probability(text) for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: row.log_probability for doc_id, row in actual.items()
    } == pytest.approx(expected, abs=1e-6)


def test_peak_memory_is_a_small_multiple_of_shard_size():
    word_hashes = mix64(np.arange(1, 100_000, dtype=np.uint64))
    discounts = dict.fromkeys((2, 3), (0.5, 1.0, 1.5))
    layout = NgramLayout(
        3, 1, word_hashes, parts=np.empty(0, np.uint64), rare=np.zeros(2, np.uint64)
    )
    counts = np.insert(
        np.random.default_rng(0).choice(word_hashes, (3, 500_000)), 0, 1, axis=0
    )
    shared_totals = pa.table(
        {
            "key": word_hashes.view(np.int64),
            "total": np.ones(len(word_hashes), int),
            "weight": np.ones(len(word_hashes)),
        }
    )

    def measure_peak_memory_ratio(fn):
        tracemalloc.start()
        try:
            fn()
            return tracemalloc.get_traced_memory()[1] / counts.nbytes
        finally:
            tracemalloc.stop()

    assert (
        measure_peak_memory_ratio(
            lambda: _make_weight_fn(counts, shared_totals, layout, discounts, 1e-6)
        )
        < 5
    )
    assert measure_peak_memory_ratio(lambda: list(_count_of_counts(counts, layout))) < 2
    assert (
        measure_peak_memory_ratio(
            lambda: list(_compute_partial_totals(counts, layout, discounts))
        )
        < 4
    )


def test_applies_per_language_thresholds(spark):
    small_vocab_texts = [generate_words(seed, 60, 5) for seed in range(90)]
    large_vocab_texts = [generate_words(seed, 60, 400) for seed in range(90, 180)]
    texts = (
        small_vocab_texts
        + large_vocab_texts
        + [generate_words(200, 60, 100)] * 3
        + [generate_words(201, 30_000), None, ""]
    )
    langs = (
        ["plain"] * 90
        + [None] * 90
        + ["plain", None, "unknown", None, "plain", "unknown"]
    )
    trusted_df = table(
        spark, "doc_id long", [(doc_id,) for doc_id in [*range(180), 0, None, 999]]
    )
    actual = index_by_id(
        classify_by_perplexity(
            with_dirty_data(make_corpus(spark, texts, langs)),
            trusted_df,
            order=2,
            quantile=0.9,
        )
    )
    assert [actual[doc_id].kept for doc_id in range(180, len(actual))] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        actual[180].perplexity == actual[181].perplexity
        and actual[182].threshold is None
    )
    assert 170 <= sum(actual[doc_id].kept for doc_id in range(180)) < 180


def test_trains_on_all_trusted_documents_except_calibration_holdout(spark):
    docs = make_corpus(spark, [f"own{doc_id}" for doc_id in range(9000)])
    actual = index_by_id(classify_by_perplexity(docs, docs.select("doc_id"), order=1))
    oov_perplexity = max(row.perplexity for row in actual.values())
    held_out = index_by_id(docs.filter("pmod(xxhash64(doc_id, 0), 3) = 0"))
    assert {
        doc_id for doc_id, row in actual.items() if row.perplexity == oov_perplexity
    } == set(held_out)


def test_drops_only_empty_documents_when_trusted_set_is_empty(spark):
    empty_trusted_df = table(spark, "doc_id long", [])
    actual = index_by_id(
        classify_by_perplexity(
            make_corpus(spark, ["a b", None]), empty_trusted_df, order=2
        )
    )
    assert [(row.perplexity, row.kept) for _, row in sorted(actual.items())] == [
        (1, True),
        (1, False),
    ]


def test_keeps_high_quality_and_drops_most_low_quality_sample_documents(
    spark, small_tables, sample_labels
):
    actual = index_by_id(perplexity_verdicts(spark, small_tables))
    good_kept_flags, bad_kept_flags = (
        [actual[n].kept for n, row in sample_labels.items() if row["quality"] == label]
        for label in (1, 0)
    )
    assert sum(good_kept_flags) > 0.97 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) < 0.5 * len(bad_kept_flags)
