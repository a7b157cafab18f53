"""Build a sharded table of exact n-gram counts for a corpus, and join other texts against it."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.columns import aliased_columns
from riskloom.llm.corpus import compute_task_count
from riskloom.llm.lookup import MAX_REPLICATED_KEYS, build_bloom_filter
from riskloom.llm.ngram_layout import NGRAM_SHUFFLE_BLOCK_SCHEMA, NgramLayout
from riskloom.llm.parcels import stable_argsort
from riskloom.llm.words import (
    BEGIN_MARK,
    END_MARK,
    TokenizedTexts,
    iter_blocks,
    lengths_to_bounds,
    combine_hashes,
    encode_utf8,
    run_bounds,
    mix64,
    segment_sums,
)
from riskloom.operators.relational import union_by_name
from riskloom.sources.scratch import Scratch

# Results do not depend on these sizes.
_TOKENS_PER_SHARD = 1 << 19
_TOKENS_PER_PART = 1 << 17
_TOKENS_PER_LANE = 1 << 22
_MOST_PENDING = 1 << 19
_NGRAMS_PER_SECTION = 1 << 16
_BYTES_PER_WORD = 6
_FEWEST_TOKENS_PER_PASS = 1 << 22
_MAX_PASSES = 4

# Takes a shard's counts and its side input rows, and returns a function that maps n-grams to integer weights.
WeightFnFactory = Callable[
    [np.ndarray, pa.Table, NgramLayout], Callable[[np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class NgramCounts:
    """The distinct n-grams of one order and their frequencies, stored as one shuffle block per shard."""

    parcels: DataFrame
    layout: Broadcast
    scratch: Scratch

    def map_shards(
        self,
        summarize: Callable[[np.ndarray, NgramLayout], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `summarize` to each shard's counts and append a `shard` column to the resulting rows."""
        layout = self.layout

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, counts in zip(
                    batch["address"], layout.value.unpacked([batch])
                ):
                    for rows in summarize(counts, layout.value):
                        yield rows.append_column("shard", pa.repeat(shard, len(rows)))

        return self.parcels.mapInArrow(summarize_partition, f"{schema}, shard long")

    def summed_by_text(
        self, texts: DataFrame, side_input: DataFrame, make_weight_fn: WeightFnFactory
    ) -> DataFrame:
        """Sum n-gram weights by document. Each shard computes weights from its counts and its `side_input` rows.

        Returns `doc_id` and `subtotal`. Side input rows are routed by their `shard` column. Shards are processed in a
        few passes over the texts, so only one pass's n-grams are on disk at a time. To handle skew, a hot shard is
        copied to several replicas (lanes), and the texts are distributed across them.
        """
        spark, layout = texts.sparkSession, self.layout

        def compute_subtotals(held: pa.Table, replica_requests: pa.Table) -> pa.Table:
            return _compute_weight_subtotals(
                held, replica_requests, layout.value, make_weight_fn
            )

        request_counts = self._demand(texts)
        replica_counts = -(-request_counts // _TOKENS_PER_LANE)
        shard_by_replica = np.repeat(np.arange(len(replica_counts)), replica_counts)
        num_passes = int(
            np.clip(request_counts.sum() // _FEWEST_TOKENS_PER_PASS, 1, _MAX_PASSES)
        )
        table = union_by_name(
            [self.parcels.withColumnRenamed("address", "shard"), side_input]
        )
        subtotals = []
        for active_replicas in np.array_split(
            np.arange(len(shard_by_replica)), num_passes
        ):
            replicas = spark.createDataFrame(
                pa.table(
                    {
                        "shard": shard_by_replica[active_replicas],
                        "address": active_replicas,
                    }
                )
            )
            requests = texts.mapInArrow(
                partial(
                    _build_lookup_requests,
                    layout=layout,
                    lanes=replica_counts,
                    turn=active_replicas,
                ),
                NGRAM_SHUFFLE_BLOCK_SCHEMA,
            )
            grouped_shards, grouped_requests = (
                df.repartition(max(len(active_replicas), 1), "address").groupBy(
                    "address"
                )
                for df in (
                    table.join(broadcast(replicas), "shard").drop("shard"),
                    requests,
                )
            )
            partial_sums = grouped_shards.cogroup(grouped_requests).applyInArrow(
                compute_subtotals, "doc_id long, subtotal long"
            )
            subtotals.append(
                self.scratch.store(
                    partial_sums.groupBy("doc_id").agg(
                        *aliased_columns(subtotal="sum(subtotal)")
                    )
                )
            )
        return (
            union_by_name(subtotals)
            .groupBy("doc_id")
            .agg(*aliased_columns(subtotal="sum(subtotal)"))
        )

    def _demand(self, texts: DataFrame) -> np.ndarray:
        """Count the n-grams in `texts` that map to each shard."""
        partial_counts = texts.mapInArrow(
            partial(_count_tokens_per_shard, layout=self.layout),
            "shard long, tokens long",
        )
        shard_totals = (
            partial_counts.groupBy("shard")
            .agg(*aliased_columns(tokens="sum(tokens)"))
            .toArrow()
        )
        request_counts = np.zeros(self.layout.value.shards, np.int64)
        request_counts[shard_totals["shard"].to_numpy()] = shard_totals[
            "tokens"
        ].to_numpy()
        return request_counts


def count_ngrams(texts: DataFrame, order: int, scratch: Scratch) -> NgramCounts:
    """Count the n-grams of `order` tokens (at least two) that end at each word and at each text's end marker."""
    texts = scratch.store(texts)
    layout = texts.sparkSession.sparkContext.broadcast(
        _plan_layout(texts, order, scratch)
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_counts(batches, layout.value)

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_shard_counts(key[0].as_py(), batches, layout.value)

    by_shard = (
        texts.mapInArrow(count_partition, NGRAM_SHUFFLE_BLOCK_SCHEMA)
        .repartition(layout.value.shards, "address")
        .groupBy("address")
    )
    shard_blocks = scratch.store(
        by_shard.applyInArrow(merge_shard, NGRAM_SHUFFLE_BLOCK_SCHEMA)
    )
    scratch.release(texts)
    return NgramCounts(shard_blocks, layout, scratch)


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each word and end marker, padded with begin markers, and each text's bounds."""
    words = TokenizedTexts(encode_utf8(texts))
    bounds = lengths_to_bounds(words.counts + 1)
    ngrams = np.empty((order, bounds[-1]), np.uint64)
    ngrams[-1] = np.insert(words.hashes(), words.bounds[1:], END_MARK)
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, bounds[:-1]] = BEGIN_MARK
    return ngrams, bounds


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams and the inverse indices that map each input n-gram to them."""
    unique_indices, inverse = _unique_indices(combine_hashes(*ngrams))
    return ngrams.take(unique_indices, axis=1), inverse


def iter_count_chunks(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the counts in small chunks. Like shards, chunks are partitioned by the second-to-last word."""
    chunk_ids = mix64(counts[-2]) % max(-(-counts.shape[1] // _NGRAMS_PER_SECTION), 1)
    sort_indices = stable_argsort(chunk_ids)
    return (
        counts.take(sort_indices[start:end], axis=1)
        for start, end in pairwise(run_bounds(chunk_ids[sort_indices]))
    )


def _partition_counts(
    batches: Iterable[pa.RecordBatch], layout: NgramLayout
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts map-side and pack them into shuffle blocks by shard."""

    def aggregate_and_pack(occurrences: np.ndarray) -> pa.RecordBatch:
        counts = _sum_counts_in_place(occurrences)
        return layout.packed(layout.shard_of(counts[1:]), counts)

    occurrences = (
        np.insert(extract_ngrams(block["text"], layout.order)[0], 0, 1, axis=0)
        for block in _iter_small_blocks(batches)
    )
    return map(aggregate_and_pack, _rebatch_arrays(occurrences, _MOST_PENDING))


def _merge_shard_counts(
    shard: int, batches: Iterable[pa.RecordBatch], layout: NgramLayout
) -> pa.RecordBatch:
    """Merge all partial counts for a shard into a single shuffle block."""
    counts = np.empty((layout.order + 1, 0), np.uint64)
    for partial_counts in _rebatch_arrays(layout.unpacked(batches), _MOST_PENDING):
        counts = np.hstack([counts, partial_counts]) if counts.size else partial_counts
        counts = _sum_counts_in_place(counts)
    return layout.packed(np.broadcast_to(shard, counts.shape[1]), counts)


def _compute_weight_subtotals(
    held: pa.Table,
    requests: pa.Table,
    layout: NgramLayout,
    make_weight_fn: WeightFnFactory,
) -> pa.Table:
    """Compute per-document subtotals for a replica's `requests`. `held` contains its shard's counts and side input."""
    sums = [np.empty((2, 0), np.int64)]
    side_input = held.filter(held["records"].is_null())
    shard_counts = layout.unpacked(held.filter(held["records"].is_valid()).to_batches())
    for weight_fn in map(
        lambda counts: make_weight_fn(counts, side_input, layout), shard_counts
    ):
        for records in _rebatch_arrays(
            layout.unpacked(requests.to_batches()), _NGRAMS_PER_SECTION
        ):
            bounds = run_bounds(records[0])
            sums.append(
                [
                    records[0][bounds[:-1]].view(np.int64),
                    segment_sums(weight_fn(records[1:]), bounds),
                ]
            )
    return pa.table(list(np.hstack(sums)), ["doc_id", "subtotal"])


def _plan_layout(texts: DataFrame, order: int, scratch: Scratch) -> NgramLayout:
    partial_counts = texts.mapInArrow(_count_words, "key long, frequency long")
    word_counts = scratch.store(
        partial_counts.groupBy("key").agg(*aliased_columns(frequency="sum(frequency)"))
    )
    total_tokens = word_counts.selectExpr("coalesce(sum(frequency), 0)").first()[0]
    is_frequent = f"frequency > {max(1, total_tokens // MAX_REPLICATED_KEYS)}"
    frequent_words = (
        word_counts.where(is_frequent)
        .toArrow()
        .sort_by([("frequency", "descending"), ("key", "ascending")])
    )
    rare_word_filter = build_bloom_filter(word_counts.where(f"NOT {is_frequent}"))
    scratch.release(word_counts)
    num_shards = compute_task_count(texts.sparkSession, total_tokens, _TOKENS_PER_SHARD)
    split_counts = (
        -(-frequent_words["frequency"].to_numpy() // _TOKENS_PER_PART)
    ).astype(np.uint64)
    return NgramLayout(
        order,
        num_shards,
        frequent_words["key"].to_numpy().view(np.uint64),
        split_counts[split_counts > 1],
        rare_word_filter,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_arrays = (
        np.append(extract_ngrams(block["text"], 1)[0], np.full(len(block), BEGIN_MARK))
        for block in iter_blocks(batches)
    )
    for tokens in _rebatch_arrays(token_arrays, _MOST_PENDING):
        keys, frequency = np.unique(tokens, return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "frequency": frequency})


def _count_tokens_per_shard(
    batches: Iterable[pa.RecordBatch], layout: Broadcast
) -> Iterator[pa.RecordBatch]:
    token_counts = np.zeros(layout.value.shards, np.int64)
    for block in iter_blocks(batches):
        token_counts += np.bincount(
            layout.value.shard_of(extract_ngrams(block["text"], 2)[0]),
            minlength=len(token_counts),
        )
    yield pa.record_batch(
        {
            "shard": np.flatnonzero(token_counts),
            "tokens": token_counts[token_counts > 0],
        }
    )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch],
    layout: Broadcast,
    lanes: np.ndarray,
    turn: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack n-gram lookups into shuffle blocks for the replicas in the current pass, whose IDs are in `turn`.

    `lanes` holds the replica count of each shard. Replica IDs are consecutive across shards.
    """
    replica_bounds = lengths_to_bounds(lanes)
    is_active = np.isin(np.arange(replica_bounds[-1]), turn)
    has_active_replica = segment_sums(is_active, replica_bounds) > 0

    def route_ngrams(block: pa.RecordBatch) -> np.ndarray:
        ngrams, bounds = extract_ngrams(block["text"], layout.value.order)
        shards = layout.value.shard_of(ngrams)
        active_indices = np.flatnonzero(has_active_replica[shards])
        shards = shards[active_indices]
        ngrams_per_doc = np.diff(np.searchsorted(active_indices, bounds))
        doc_ids = block["doc_id"].to_numpy().view(np.uint64)
        replica_ids = (
            replica_bounds[shards]
            + np.repeat(mix64(doc_ids).view(np.int64), ngrams_per_doc) % lanes[shards]
        )
        records = np.vstack(
            [
                replica_ids.view(np.uint64),
                np.repeat(doc_ids, ngrams_per_doc),
                ngrams.take(active_indices, axis=1),
            ]
        )
        return records.compress(is_active[replica_ids], axis=1)

    def pack_requests(records: np.ndarray) -> pa.RecordBatch:
        return layout.value.packed(records[0].view(np.int64), records[1:])

    return map(
        pack_requests,
        _rebatch_arrays(map(route_ngrams, _iter_small_blocks(batches)), _MOST_PENDING),
    )


def _iter_small_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over blocks of texts with about `_NGRAMS_PER_SECTION` n-grams each."""
    return iter_blocks(batches, size=_NGRAMS_PER_SECTION * _BYTES_PER_WORD)


def _sum_counts_in_place(counts: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate n-grams in place and return a view of the aggregated columns."""
    keep_mask = np.zeros(counts.shape[1], bool)
    keys = combine_hashes(*counts[1:])
    chunk_ids = (keys % max(-(-len(keys) // _NGRAMS_PER_SECTION), 1)).astype(np.uint32)
    sort_indices = stable_argsort(chunk_ids)
    for start, end in pairwise(run_bounds(chunk_ids[sort_indices])):
        chunk = sort_indices[start:end]
        unique_indices, inverse = _unique_indices(keys[chunk])
        counts[0, chunk[unique_indices]], keep_mask[chunk[unique_indices]] = (
            np.bincount(inverse, counts[0, chunk]),
            True,
        )
    num_unique = np.count_nonzero(keep_mask)
    for row in counts:
        row[:num_unique] = row[keep_mask]
    return counts[:, :num_unique]


def _unique_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each unique key, and the inverse index of each input key."""
    inverse, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the arrays' columns in batches of at most `batch_size`. Each batch is freed once the caller releases it."""
    pending, remaining_capacity = [], batch_size

    def flush() -> np.ndarray:
        batch = np.hstack(pending)
        pending.clear()
        return batch

    for array in arrays:
        while array.shape[-1] >= remaining_capacity:
            pending.append(array[..., :remaining_capacity])
            array = array[..., remaining_capacity:]
            remaining_capacity = batch_size
            yield flush()
        pending.append(array)
        remaining_capacity -= array.shape[-1]
    if remaining_capacity < batch_size:
        yield flush()
