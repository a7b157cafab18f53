"""N-gram partitioning and compact serialization for the shuffle.

N-grams are stored as the columns of a 2D array of word hashes. A records array prepends a row of counts or document ids.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskloom.llm.lookup import KeyIndex, may_contain
from riskloom.llm.parcels import stable_argsort
from riskloom.llm.words import run_bounds

NGRAM_SHUFFLE_BLOCK_SCHEMA = "address long, size long, records binary"

# Sentinel hash for out-of-vocabulary words.
_UNKNOWN_MARK = np.uint64(1)


@dataclass(frozen=True)
class NgramLayout:
    """Partitions n-grams by their second-to-last word, which co-locates them with their contexts and suffixes.

    `frequent` lists the most common words by descending frequency, and `rare` is a Bloom filter of all others
    (see `build_bloom_filter`). The first few words are hot keys, too frequent for one shard, so their n-grams
    are salted by the last word. `parts` holds the number of salt buckets for each hot key.
    """

    order: int
    shards: int
    frequent: np.ndarray
    parts: np.ndarray
    rare: np.ndarray

    def is_split(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are hot keys, whose n-grams span multiple shards."""
        return self._split_ranks.find(words) >= 0

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        ranks = self._split_ranks.find(ngrams[-2])
        partition_keys = ngrams[-2] >> 1
        hot_indices = np.flatnonzero(ranks >= 0)
        partition_keys[hot_indices] += (
            ngrams[-1][hot_indices] % self.parts[ranks[hot_indices]]
        )
        return (partition_keys % self.shards).view(np.int64)

    def packed(self, addresses: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one compressed shuffle block per address, preserving their order within each block.

        Records whose second-to-last word is out of vocabulary are dropped, since no shard has data for them.
        """
        encoded_rows = [records[0], *map(self._coded, records[1:])]
        indices = np.flatnonzero(encoded_rows[-2])
        indices = indices[stable_argsort(addresses[indices])]
        addresses = addresses[indices]
        bounds = run_bounds(addresses)
        blocks = [
            _compress_rows(encoded_rows, indices[start:end])
            for start, end in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "address": addresses[bounds[:-1]],
                "size": np.diff(bounds),
                "records": pa.array(blocks, pa.binary()),
            }
        )

    def unpacked(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the deserialized records of each shuffle block."""
        for batch in batches:
            yield from map(self._records, batch["size"].to_pylist(), batch["records"])

    def _records(self, num_records: int, block: pa.Scalar) -> np.ndarray:
        records = np.empty((self.order + 1, num_records), np.uint64)
        words = self._words_by_code
        byte_planes = np.frombuffer(
            pa.decompress(block.as_buffer(), records.nbytes, "zstd", asbytes=True),
            np.uint8,
        )
        np.stack(
            byte_planes.reshape(8, -1),
            axis=1,
            out=records.view(np.uint8).reshape(-1, 8),
        )
        for codes in records[1:]:
            codes[:] = np.where(
                codes < len(words), words.take(codes.view(np.int64), mode="clip"), codes
            )
        return records

    def _coded(self, words: np.ndarray) -> np.ndarray:
        """Encode each word as its 1-based rank if frequent, its hash if rare, or 0 if definitely out of vocabulary."""
        codes = (self._ranks.find(words) + 1).view(np.uint64)
        rare_indices = np.flatnonzero(codes == 0)
        rare_indices = rare_indices[may_contain(self.rare, words[rare_indices])]
        codes[rare_indices] = words[rare_indices]
        return codes

    @cached_property
    def _ranks(self) -> KeyIndex:
        return KeyIndex(self.frequent)

    @cached_property
    def _split_ranks(self) -> KeyIndex:
        return KeyIndex(self.frequent[: len(self.parts)])

    @cached_property
    def _words_by_code(self) -> np.ndarray:
        return np.append(_UNKNOWN_MARK, self.frequent)


def _compress_rows(rows: Sequence[np.ndarray], indices: np.ndarray) -> bytes:
    # Group bytes by significance so that the zero high bytes of small values compress well.
    byte_planes = np.empty((8, len(rows), len(indices)), np.uint8)
    for row_index, row in enumerate(rows):
        byte_planes[:, row_index] = row[indices].view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes, "zstd", asbytes=True)
