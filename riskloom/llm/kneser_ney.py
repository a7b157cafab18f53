"""An interpolated modified Kneser-Ney word-level language model (Chen and Goodman, 1998), stored as sharded tables."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from riskloom.functions.columns import sql_literal, sql_literals, aliased_columns
from riskloom.llm.lookup import WEIGHT_SCALE, KeyIndex, sum_weights_by_document
from riskloom.llm.ngram_counts import (
    NgramCounts,
    count_ngrams,
    distinct,
    extract_ngrams,
    iter_count_chunks,
)
from riskloom.llm.ngram_layout import NgramLayout
from riskloom.llm.words import BEGIN_MARK, END_MARK, combine_hashes
from riskloom.sources.scratch import Scratch

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Discounts keyed by n-gram order, from 2 up to the model's order.
Discounts = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney model represented as additive log weights.

    An n-gram's weight is its gain in log probability over backing off to the next lower order, and a context's
    weight is its log backoff weight. A text's log probability is then the sum of the weights of all its
    known n-grams and contexts, plus `unknown_log_probability` for each token.

    Most weights depend only on one shard's `counts` and are computed there on demand. The `shared` table holds
    those that depend on several shards: unigrams, and contexts that end in a high-frequency word. These are
    also summed in a single `home` shard, unless the n-grams that use them span multiple shards.
    """

    order: int
    counts: NgramCounts
    shared: DataFrame
    discounts: Discounts
    unknown_log_probability: float

    def log_probabilities(self, texts: DataFrame) -> DataFrame:
        """Return each text's `n_tokens` (its words plus an end marker) and `log_probability` (natural log)."""
        layout = self.counts.layout
        unknown_log_prob = self.unknown_log_probability
        weight_sums = sum_weights_by_document(
            texts,
            self.shared.filter("home IS NULL"),
            lambda block: _make_word_keys(block, layout.value),
        )
        log_prob_expr = f"weight + n_tokens * {sql_literal(unknown_log_prob)}"
        if self.order > 1:
            shards_expr = "if(home IS NULL OR array_contains(shards, home), shards, concat(shards, array(home)))"
            shared_by_shard = self.shared.selectExpr(
                f"explode({shards_expr}) AS shard", "key", "total", "weight"
            )
            weight_fn_factory = partial(
                _make_weight_fn,
                discounts=self.discounts,
                unknown=math.exp(unknown_log_prob),
            )
            weight_sums = weight_sums.join(
                self.counts.summed_by_text(texts, shared_by_shard, weight_fn_factory),
                "doc_id",
                "left",
            )
            log_prob_expr += f" + coalesce(subtotal, 0) / {WEIGHT_SCALE}"
        return weight_sums.selectExpr(
            "doc_id", "n_tokens", f"{log_prob_expr} AS log_probability"
        )


def train_kneser_ney(texts: DataFrame, order: int, scratch: Scratch) -> KneserNeyModel:
    """Train a model on `texts` and store it in `scratch`. Each text is one sequence of unnormalized words.

    N-grams are identified by 64-bit hashes. If the corpus is empty, every token has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    counts = count_ngrams(texts, max(order, 2), scratch)
    discounts = _estimate_discounts_by_order(counts, order)
    partial_totals = counts.map_shards(
        partial(_compute_partial_totals, discounts=discounts),
        "key long, frequency long, total long, withheld double, home long",
    )
    sum_exprs = aliased_columns(
        frequency="sum(frequency)", total="sum(total)", withheld="sum(withheld)"
    )
    totals = scratch.store(
        partial_totals.groupBy("key").agg(
            *sum_exprs, *aliased_columns(home="max(home)", shards="collect_list(shard)")
        )
    )
    is_unigram = "withheld IS NULL"
    count_of_counts_expr = f"array({', '.join(f'count_if(total = {count})' for count in range(1, 5))}) AS spectrum"
    unigram_stats = (
        totals.filter(is_unigram)
        .selectExpr(count_of_counts_expr, "count(*) AS types", "sum(total) AS total")
        .first()
    )
    unigram_discounts = estimate_discounts(unigram_stats.spectrum)
    unknown_prob = _unknown_probability(unigram_stats, unigram_discounts)
    discounted_prob = f"(total - array({sql_literals(unigram_discounts)})[int(least(total, 3)) - 1]) / {sql_literal(unigram_stats.total)}"
    weight_expr = f"if({is_unigram}, log1p({discounted_prob} / {sql_literal(unknown_prob)}), ln(withheld / total)) AS weight"
    return KneserNeyModel(
        order,
        counts,
        totals.selectExpr("*", weight_expr),
        discounts,
        math.log(unknown_prob),
    )


def _estimate_discounts_by_order(counts: NgramCounts, order: int) -> Discounts:
    count_of_counts = (
        counts.map_shards(_count_of_counts, "n long, adjusted long, types long")
        .groupBy("n", "adjusted")
        .sum("types")
    )
    type_counts = {
        (n, adjusted): n_types for n, adjusted, n_types in count_of_counts.collect()
    }
    return {
        n: estimate_discounts([type_counts.get((n, count), 0) for count in range(1, 5)])
        for n in range(2, order + 1)
    }


def _unknown_probability(unigram_stats: Row, discounts: Sequence[float]) -> float:
    """Return the mass discounted from unigrams, divided evenly over the vocabulary plus one unknown token."""
    n1, n2 = unigram_stats.spectrum[:2]
    total_discount = float(np.dot(discounts, [n1, n2, unigram_stats.types - n1 - n2]))
    return (
        total_discount / unigram_stats.total / (unigram_stats.types + 1)
        if unigram_stats.types
        else 1.0
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one order, each with the index of its `suffix` in the next lower order.

    `adjusted` is the continuation count: the number of distinct words that precede an n-gram. Highest-order
    n-grams and those at the start of a text have no preceding words and use their raw frequency instead.
    """

    ngrams: np.ndarray
    frequency: np.ndarray
    adjusted: np.ndarray
    suffix: np.ndarray | None = None

    def withheld(self, discounts: Sequence[float]) -> np.ndarray:
        return np.take(discounts, np.minimum(self.adjusted, 3).astype(np.int64) - 1)


def _build_levels(counts: np.ndarray) -> dict[int, _NgramLevel]:
    """Return a shard's n-grams keyed by order. Unigram counts are partial; all higher-order counts are complete."""
    ngrams, levels = counts[1:], {}
    frequency = adjusted = counts[0].astype(np.float64)
    for n in range(len(ngrams), 1, -1):
        suffixes, suffix_idx = distinct(ngrams[1:])
        is_full = _is_full_ngram(ngrams)
        positions = np.cumsum(_is_full_ngram(suffixes)) - 1
        levels[n] = _NgramLevel(
            ngrams.compress(is_full, axis=1),
            frequency[is_full],
            adjusted[is_full],
            positions[suffix_idx[is_full]],
        )
        frequency = np.bincount(suffix_idx, frequency)
        adjusted = np.bincount(suffix_idx, np.where(is_full, 1, adjusted))
        ngrams = suffixes
    return levels | {1: _NgramLevel(ngrams, frequency, adjusted)}


def _is_full_ngram(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask that is False for shorter n-grams padded with extra begin markers."""
    return (ngrams[1:2] != BEGIN_MARK).all(axis=0)


def _count_of_counts(
    counts: np.ndarray, layout: NgramLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the number of n-grams in a shard for each order and each adjusted count from 1 to 4."""
    for levels in map(_build_levels, iter_count_chunks(counts)):
        for n in range(2, layout.order + 1):
            type_counts = [
                np.count_nonzero(levels[n].adjusted == count) for count in range(1, 5)
            ]
            yield pa.record_batch(
                {"n": [n] * 4, "adjusted": range(1, 5), "types": type_counts}
            )


def _compute_partial_totals(
    counts: np.ndarray, layout: NgramLayout, discounts: Discounts
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's partial aggregates for unigrams and for contexts that are split across shards."""

    def to_record_batch(
        keys: np.ndarray,
        frequency: np.ndarray,
        total: np.ndarray,
        discount_mass: pa.Array,
        home_shard: pa.Array,
    ) -> pa.RecordBatch:
        columns = [
            keys.view(np.int64),
            frequency.astype(np.int64),
            total.astype(np.int64),
            discount_mass,
            home_shard,
        ]
        return pa.record_batch(
            columns, ["key", "frequency", "total", "withheld", "home"]
        )

    unigram_chunks = []
    for levels in map(_build_levels, iter_count_chunks(counts)):
        unigram_chunks.append(levels[1][:3])
        for n in discounts:
            level = levels[n]
            split_idx = np.flatnonzero(layout.is_split(level.ngrams[-2]))
            contexts, context_idx = distinct(level.ngrams[:-1, split_idx])
            measures = level.frequency, level.adjusted, level.withheld(discounts[n])
            context_frequency, total, discount_mass = (
                np.bincount(context_idx, measure[split_idx]) for measure in measures
            )
            home_shard = (
                pa.array(layout.shard_of(contexts))
                if n > 2
                else pa.nulls(len(total), pa.int64())
            )
            yield to_record_batch(
                combine_hashes(*contexts),
                context_frequency,
                total,
                pa.array(discount_mass, pa.float64()),
                home_shard,
            )
    words, *measures = map(np.hstack, zip(*unigram_chunks))
    (words,), word_idx = distinct(words)
    frequency, adjusted = (np.bincount(word_idx, measure) for measure in measures)
    has_home_shard = ~layout.is_split(words) & (words != END_MARK) & bool(discounts)
    home_shard = pa.array(
        layout.shard_of(np.stack([words, words])), mask=~has_home_shard
    )
    yield to_record_batch(
        words,
        frequency,
        adjusted if discounts else frequency,
        pa.nulls(len(words), pa.float64()),
        home_shard,
    )


def _make_word_keys(
    texts: pa.Array, layout: NgramLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of all tokens, then the context keys of high-frequency words, each with per-text bounds."""
    (previous_tokens, tokens), bounds = extract_ngrams(texts, 2)
    yield tokens, bounds
    split_idx = np.flatnonzero(layout.is_split(previous_tokens))
    yield combine_hashes(previous_tokens[split_idx]), np.searchsorted(split_idx, bounds)


def _make_weight_fn(
    counts: np.ndarray,
    shared: pa.Table,
    layout: NgramLayout,
    discounts: Discounts,
    unknown: float,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that sums this shard's weights for each highest-order n-gram."""
    shared_index = KeyIndex(shared["key"].to_numpy().view(np.uint64))
    shared_totals = shared["total"].to_numpy()
    shared_weights = np.append(shared["weight"].to_numpy(), 0)
    weights_by_span = defaultdict(list)

    def add_weights(span: slice, keys: np.ndarray, weights: np.ndarray) -> None:
        weights_by_span[span].append(
            (keys, np.rint(weights * WEIGHT_SCALE).astype(np.int64))
        )

    def add_chunk_weights(levels: dict[int, _NgramLevel]) -> None:
        probability = unknown * np.exp(
            shared_weights[shared_index.find(levels[1].ngrams[0])]
        )
        for n in discounts:
            level = levels[n]
            contexts, context_idx = distinct(level.ngrams[:-1])
            discount_mass = level.withheld(discounts[n])
            total = np.bincount(context_idx, level.adjusted)
            backoff = np.bincount(context_idx, discount_mass) / total
            context_keys = combine_hashes(*contexts)
            is_split = layout.is_split(contexts[-1])
            shared_rows = shared_index.find(context_keys[is_split])
            total[is_split], backoff[is_split] = shared_totals[shared_rows], np.exp(
                shared_weights[shared_rows]
            )
            discounted_prob = (level.adjusted - discount_mass) / total[context_idx]
            backoff_prob = backoff[context_idx] * probability[level.suffix]
            probability = discounted_prob + backoff_prob
            unigram_weights = (
                shared_weights[shared_index.find(contexts[0][~is_split])]
                if n == 2
                else 0
            )
            add_weights(
                slice(-n, -1),
                context_keys[~is_split],
                np.log(backoff[~is_split]) + unigram_weights,
            )
            ngram_keys = combine_hashes(*level.ngrams)
            context_weights = (
                shared_weights[shared_index.find(ngram_keys)] if n < layout.order else 0
            )
            add_weights(
                slice(-n, None),
                ngram_keys,
                np.log1p(discounted_prob / backoff_prob) + context_weights,
            )

    def build_lookup_table(span: slice) -> tuple[slice, KeyIndex, np.ndarray]:
        keys, weights = zip(*weights_by_span.pop(span))
        keys = np.hstack(keys)
        weights = np.hstack([*weights, 0])
        return span, KeyIndex(keys), weights

    for chunk in iter_count_chunks(counts):
        add_chunk_weights(_build_levels(chunk))
    lookup_tables = [
        build_lookup_table(span) for span in reversed(list(weights_by_span))
    ]
    return lambda ngrams: sum(
        weights[index.find(combine_hashes(*ngrams[span]))]
        for span, index, weights in lookup_tables
    )
