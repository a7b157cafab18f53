"""A word unigram model with exact corpus counts, used as the baseline for other language models."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.llm.corpus import deduplicate_by_doc_id, select_texts, workspace
from riskloom.llm.lookup import sum_weights_by_document
from riskloom.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleBlockPacker
from riskloom.llm.words import (
    END_MARK,
    TokenizedTexts,
    iter_blocks,
    encode_utf8,
    run_bounds,
    segment_sums,
)
from riskloom.sources.scratch import checkpoint_df

_TOKENS_PER_BATCH = 1 << 22

# Counts are packed into shuffle blocks, sharded by the leading bits of the key.
_SHARD_BITS = 12
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("frequency", "<i8")])
_COUNT_PACKER = ShuffleBlockPacker(
    _COUNT_DTYPE,
    shards=1 << _SHARD_BITS,
    most_pending=1 << 16,
    most_direct=1 << _SHARD_BITS,
)


def compute_unigram_scores(docs: DataFrame, is_training: Column | str) -> DataFrame:
    """Score every document with a unigram model fit on those whose `doc_id` satisfies `is_training`.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, followed by one end-of-sequence (EOS) token.
    A token seen `c` times among `N` training tokens with vocabulary size `V` has probability
    `(c + 0.5) / (N + 0.5 * (V + 1))`. Returns `doc_id`, `n_tokens`, `n_known`, `train_tokens` and the log10
    probability `base_score`. A null text contains only the EOS token. Rows with a null id are dropped and
    ids are deduplicated.
    """
    with workspace(docs.sparkSession) as scratch:
        texts = select_texts(deduplicate_by_doc_id(docs))
        shuffle_blocks = texts.filter(is_training).mapInArrow(
            _count_tokens, SHUFFLE_BLOCK_SCHEMA
        )
        by_shard = shuffle_blocks.repartition("shard").sortWithinPartitions("shard")
        counts = scratch.store(
            by_shard.mapInArrow(_merge_counts, "key long, frequency long")
        )
        vocab_size, total_tokens = counts.selectExpr(
            "count(*)", "coalesce(sum(frequency), 0)"
        ).first()
        weights = counts.selectExpr("*", "log10(2 * frequency + 1) AS weight")
        doc_weights = sum_weights_by_document(
            texts, weights, lambda block: [_tokenize(block)]
        )
        base_score = f"weight - n_tokens * log10({2 * total_tokens + vocab_size + 1})"
        score_cols = aliased_columns(
            n_known="n_found", train_tokens=f"{total_tokens}L", base_score=base_score
        )
        return checkpoint_df(doc_weights.select("doc_id", "n_tokens", *score_cols))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts([text.lower() for text in encode_utf8(texts)])
    return np.insert(
        words.hashes(), words.bounds[1:], END_MARK
    ), words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_and_pack(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys, frequency = np.unique(np.concatenate(token_arrays), return_counts=True)
        return _COUNT_PACKER.packed(
            _get_shard_ids(keys), _records(keys, frequency), sender=0
        )

    buffer = []
    for block in iter_blocks(batches):
        buffer.append(_tokenize(block["text"])[0])
        if sum(map(len, buffer)) >= _TOKENS_PER_BATCH:
            yield count_and_pack(buffer)
            buffer = []
    if buffer:
        yield count_and_pack(buffer)


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts per key from shuffle blocks sorted by shard, buffering only the current shard's totals."""

    def to_record_batch(counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {name: counts[name].astype(np.int64) for name in _COUNT_DTYPE.names}
        )

    pending = np.empty(0, _COUNT_DTYPE)
    for _, incoming in _COUNT_PACKER.unpacked(batches):
        counts = np.concatenate([pending, incoming])
        counts = counts.take(np.argsort(counts["key"]))
        bounds = run_bounds(counts["key"])
        sums = _records(
            counts["key"][bounds[:-1]], segment_sums(counts["frequency"], bounds)
        )
        completed, pending = np.split(
            sums, [run_bounds(_get_shard_ids(sums["key"]))[-2]]
        )
        yield to_record_batch(completed)
    yield to_record_batch(pending)


def _get_shard_ids(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _SHARD_BITS)).view(np.int64)


def _records(keys: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    records = np.empty(len(keys), _COUNT_DTYPE)
    records["key"], records["frequency"] = keys, frequency
    return records
