"""Find candidate duplicate k-mers (sequences of k words) in a corpus.

A corpus has about one k-mer per word, too many to shuffle as rows. Each k-mer is packed into a binary shuffle
block as a 16-byte record and partitioned by hash. Records with duplicate hashes are then repartitioned by document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.corpus import compute_task_count
from riskloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlockPacker,
    stable_argsort,
)
from riskloom.llm.words import (
    TokenizedTexts,
    iter_blocks,
    lengths_to_bounds,
    encode_utf8,
    concat_ranges,
    run_bounds,
    mix64,
)

# The high bits of a hash determine the shard, and `tag` stores the low 32.
_RECORD_DTYPE = np.dtype([("tag", "<u4"), ("start", "<i4"), ("doc_id", "<i8")])
_BLOCK_BYTES = 1 << 21

# At this shard count, an input block has about ten k-mers per shard. Above it, a two-stage shuffle is used.
_MOST_DIRECT_SHARDS = 1 << 15


def candidate_runs(texts: DataFrame, k: int, shard_bytes: int) -> DataFrame:
    """Return half-open ranges (`starts`, `ends`) of candidate k-mer start positions for each document that has any.

    Every occurrence of every repeated k-mer is a candidate. Hash collisions make about one in a few thousand
    unique k-mers a false positive. Each shard holds the k-mers of about `shard_bytes` of text.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_shards = compute_task_count(texts.sparkSession, total_bytes, shard_bytes)
    packer = ShuffleBlockPacker(
        _RECORD_DTYPE, num_shards, max(shard_bytes // 4, 1), _MOST_DIRECT_SHARDS
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeated_tags(batches, packer)

    kmer_blocks = texts.mapInArrow(
        lambda batches: _partition_kmers(batches, k, packer), SHUFFLE_BLOCK_SCHEMA
    )
    candidate_blocks = packer.by_shard(kmer_blocks).applyInArrow(
        find_candidates, SHUFFLE_BLOCK_SCHEMA
    )
    return packer.by_shard(candidate_blocks).applyInArrow(
        _candidates_to_ranges, "doc_id long, starts array<int>, ends array<int>"
    )


def _partition_kmers(
    batches: Iterable[pa.RecordBatch], k: int, parcels: ShuffleBlockPacker
) -> Iterator[pa.RecordBatch]:
    """Partition k-mers by hash, deduplicating within each input block so that hot keys do not skew a shard.

    K-mers repeated within a block are already candidates. They are partitioned by document into negative
    shard ids, which act as pass-through shards.
    """
    for block in iter_blocks(batches, size=_BLOCK_BYTES):
        counts, hashes = TokenizedTexts(encode_utf8(block["text"])).windows(k)
        records = np.empty(len(hashes), _RECORD_DTYPE)
        records["tag"], records["start"] = hashes, concat_ranges(0, counts)
        records["doc_id"] = np.repeat(block["doc_id"].to_numpy(), counts)
        order = stable_argsort(hashes >> 32)
        hashes = hashes[order]
        records = records.take(order)
        is_first, is_duplicate = _flag_duplicate_runs(hashes)
        shard_ids = ((hashes[is_first] >> 32) * parcels.shards >> 32).view(np.int64)
        sender = int(mix64(block["doc_id"].to_numpy()[:1].view(np.uint64))[0])
        yield parcels.packed(shard_ids, records.compress(is_first), sender)
        doc_shard_ids, local_duplicates = _partition_by_document(
            records.compress(is_duplicate), parcels.shards
        )
        yield parcels.packed(-1 - doc_shard_ids, local_duplicates, sender)


def _find_repeated_tags(
    batches: Iterable[pa.RecordBatch], parcels: ShuffleBlockPacker
) -> Iterator[pa.RecordBatch]:
    """Repartition a shard's records with duplicate tags by document, keeping one record per tag in memory."""
    seen = np.empty(0, _RECORD_DTYPE)
    for shard_id, new_records in parcels.unpacked(batches):
        if shard_id < 0:
            yield parcels.packed(
                np.full(len(new_records), -1 - shard_id), new_records, shard_id
            )
            continue
        records = np.concatenate([seen, new_records]) if len(seen) else new_records
        order = stable_argsort(records["tag"])
        is_first, is_duplicate = _flag_duplicate_runs(records["tag"][order])
        yield parcels.packed(
            *_partition_by_document(records.take(order[is_duplicate]), parcels.shards),
            shard_id
        )
        seen = records.take(order[is_first])


def _candidates_to_ranges(parcels: pa.Table) -> pa.Table:
    """Merge candidate positions, which may contain duplicates, into contiguous ranges per document."""
    records = np.frombuffer(b"".join(parcels["records"].to_pylist()), _RECORD_DTYPE)
    records = records.take(np.lexsort([records["start"], records["doc_id"]]))
    doc_ids = records["doc_id"]
    starts = records["start"]
    range_bounds = run_bounds(
        lengths_to_bounds(
            (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > starts[:-1] + 1)
        )
    )
    range_doc_ids = doc_ids[range_bounds[:-1]]
    doc_bounds = run_bounds(range_doc_ids)
    return pa.table(
        {
            "doc_id": range_doc_ids[doc_bounds[:-1]],
            "starts": pa.ListArray.from_arrays(doc_bounds, starts[range_bounds[:-1]]),
            "ends": pa.ListArray.from_arrays(
                doc_bounds, starts[range_bounds[1:] - 1] + 1
            ),
        }
    )


def _flag_duplicate_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first element of each run of equal values, and all elements in runs of two or more."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    return is_run_start[:-1], ~(is_run_start[:-1] & is_run_start[1:])


def _partition_by_document(
    records: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition records by `doc_id`. Return the sorted shard ids and the records in that order, with tags zeroed."""
    shard_ids = mix64(records["doc_id"].view(np.uint64)) % shards
    order = stable_argsort(shard_ids)
    records = records.take(order)
    records["tag"] = 0
    return shard_ids[order].view(np.int64), records
