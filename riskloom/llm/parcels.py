"""Shuffle large numbers of small records as binary blocks, which is several times cheaper than one Spark row per record."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from riskloom.llm.words import iter_blocks, run_bounds

SHUFFLE_BLOCK_SCHEMA = "shard long, lane long, records binary"


@dataclass(frozen=True)
class ShuffleBlockPacker:
    """Packs records of one dtype into shuffle blocks for shard ids in the range [`-shards`, `shards`).

    With more than `most_direct` shards, a sender would have only a record or two per shard, so the shuffle
    runs in two stages. Records are tagged with their target shard and sent to a hub, an intermediate partition
    that repacks them for about sqrt(`shards`) shards. Each hub is salted by `lane`, with as many lanes as it
    has target shards. A task processes one lane, so its load is no larger than that of a single shard.
    """

    record: np.dtype
    shards: int
    most_pending: int
    most_direct: int

    @property
    def _per_hub(self) -> int:
        return isqrt(self.shards) if self.shards > self.most_direct else 1

    @property
    def _addressed(self) -> np.dtype:
        return np.dtype([("shard", "<i4"), ("record", self.record)])

    def packed(
        self, shard_ids: np.ndarray, records: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Pack records, already sorted by `shard_ids`, into shuffle blocks. `sender` determines the lane."""
        if self._per_hub == 1:
            return _pack_shuffle_blocks(shard_ids, records)
        keyed_records = np.empty(len(records), self._addressed)
        keyed_records["shard"], keyed_records["record"] = shard_ids, records
        return _pack_shuffle_blocks(
            shard_ids // self._per_hub, keyed_records, sender % self._per_hub
        )

    def by_shard(self, blocks_df: DataFrame) -> GroupedData:
        """Group the shuffle blocks produced by `packed` by target shard."""

        def repack_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, keyed_records in _rebatch_by_shard(
                batches, self._addressed, self.most_pending
            ):
                keyed_records = keyed_records.take(
                    stable_argsort(keyed_records["shard"].view(np.uint32))
                )
                yield _pack_shuffle_blocks(
                    keyed_records["shard"].astype(np.int64),
                    keyed_records["record"].copy(),
                )

        if self._per_hub > 1:
            blocks_df = blocks_df.groupBy("shard", "lane").applyInArrow(
                repack_by_shard, SHUFFLE_BLOCK_SCHEMA
            )
        return blocks_df.groupBy("shard")

    def unpacked(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(shard_id, records)` for one group, in batches of about `most_pending` records."""
        return _rebatch_by_shard(batches, self.record, self.most_pending)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for 32-bit keys. Sorting key and index as one integer is much faster than `argsort`."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def _pack_shuffle_blocks(
    shard_ids: np.ndarray, records: np.ndarray, lane: int = 0
) -> pa.RecordBatch:
    """Build one shuffle block for each run of consecutive records with the same shard id."""
    bounds = run_bounds(shard_ids)
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
    block_shard_ids = shard_ids[bounds[:-1]]
    return pa.record_batch(
        {
            "shard": block_shard_ids,
            "lane": np.full_like(block_shard_ids, lane),
            "records": blocks,
        }
    )


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    buffer = bytearray()
    for batch in iter_blocks(batches, "records"):
        shard_id = batch["shard"][0].as_py()
        buffer += b"".join(batch["records"].to_pylist())
        if len(buffer) >= batch_size * dtype.itemsize:
            yield shard_id, np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield shard_id, np.frombuffer(buffer, dtype)
