"""Join each document's hashed tokens against a table of 64-bit keys that may be too large for a single task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.llm.words import iter_blocks, mix64, segment_sums

# Weights are integer multiples of 1 / WEIGHT_SCALE, so their sums are independent of summation order.
WEIGHT_SCALE = 1 << 30

# Maximum number of keys to broadcast (64 MiB including their weights).
MAX_REPLICATED_KEYS = 1 << 22

# A Bloom filter has between 2**16 and 2**22 cells of 8 bytes, and each key sets four bits in its cell.
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 16, 22
_PROBE_SHIFTS = (0, 6, 12, 18)

# Extracts join keys from a block of texts as one or more (keys, per-text bounds) groups.
KeyMaker = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]


def build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter on `key`, capped at 32 MiB. The false positive rate grows with the key count."""
    cell_bits = min(
        max((table.count() // 4).bit_length(), _FEWEST_CELL_BITS), _MOST_CELL_BITS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    by_cell = table.groupBy(
        *aliased_columns(cell=f"shiftrightunsigned(key, {64 - cell_bits})")
    )
    cell_masks = by_cell.agg(*aliased_columns(probes=f"bit_or({mask_expr})")).toArrow()
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["probes"].to_numpy()
    return cells.view(np.uint64)


def may_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test keys against a filter from `build_bloom_filter`. False positives are possible; false negatives are not."""
    cell = bloom_filter[(keys >> (65 - len(bloom_filter).bit_length())).view(np.int64)]
    present = np.ones(len(keys), np.uint64)
    for shift in _PROBE_SHIFTS:
        present &= cell >> ((keys >> shift) & 63)
    return present.astype(bool)


class KeyIndex:
    """An index with constant-time lookups into an array of uniformly distributed 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        bucket_bits = len(keys).bit_length() + 1
        self._shift = 64 - bucket_bits
        self._positions = np.append(np.argsort(keys), -1)
        self._keys = np.append(keys[self._positions[:-1]], np.iinfo(np.uint64).max)
        self._first = np.zeros((1 << bucket_bits) + 1, np.int32)
        np.add.at(
            self._first[1:],
            (self._keys[:-1] >> self._shift).view(np.int64),
            np.int32(1),
        )
        np.cumsum(self._first, dtype=np.int32, out=self._first)

    def find(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in the original array, or -1 if it is not found."""
        slots = self._first[(lookup_keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        unresolved = np.flatnonzero(self._keys[slots] < lookup_keys)
        while len(unresolved):
            slots[unresolved] += 1
            unresolved = unresolved[
                self._keys[slots[unresolved]] < lookup_keys[unresolved]
            ]
        return np.where(self._keys[slots] == lookup_keys, self._positions[slots], -1)


def sum_weights_by_document(
    texts: DataFrame, table: DataFrame, extract_keys: KeyMaker
) -> DataFrame:
    """Join every key of every text with `table` (`key`, `weight`, `frequency`) and aggregate by document.

    Returns `doc_id`, `n_tokens` (the number of keys in the first group), `n_found` and the total `weight`.

    The table stays sharded by key. Only its hot keys, each with more than 1 / MAX_REPLICATED_KEYS of the
    total frequency and thus bounded in number, are broadcast for a map-side join. Other keys are
    shuffled to their shard, unless a Bloom filter shows that they are not in the table.
    """
    total_frequency = table.selectExpr("coalesce(sum(frequency), 0)").first()[0]
    is_hot = f"frequency > {max(1, total_frequency // MAX_REPLICATED_KEYS)}"
    table = table.selectExpr(
        "key", "frequency", f"bigint(rint(weight * {WEIGHT_SCALE})) AS weight"
    )
    hot_entries = table.filter(is_hot).select("key", "weight").toArrow()
    cold_entries = table.filter(f"NOT {is_hot}")
    lookup_data = (
        hot_entries["key"].to_numpy().view(np.uint64),
        hot_entries["weight"].to_numpy(),
        build_bloom_filter(cold_entries),
    )
    lookup_bc = texts.sparkSession.sparkContext.broadcast(lookup_data)
    requests = texts.mapInArrow(
        lambda batches: _build_lookup_requests(batches, extract_keys, *lookup_bc.value),
        "doc_id long, key long, subtotal struct<n_tokens: long, n_found: long, weight: long>",
    )
    return (
        requests.join(cold_entries, "key", "left")
        .filter("subtotal IS NOT NULL OR weight IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                n_tokens="max(subtotal.n_tokens)",
                n_found="sum(coalesce(subtotal.n_found, 1))",
                weight=f"sum(coalesce(subtotal.weight, weight)) / {WEIGHT_SCALE}",
            )
        )
    )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch],
    extract_keys: KeyMaker,
    hot_keys: np.ndarray,
    hot_weights: np.ndarray,
    bloom_filter: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """For each text, emit one row with its hot-key subtotal and one row per cold key that passes the Bloom filter."""
    index = KeyIndex(hot_keys)
    hot_weights = np.append(hot_weights, 0)
    for block in iter_blocks(batches):
        doc_ids = block["doc_id"].to_numpy()
        key_groups = list(extract_keys(block["text"]))
        n_found, weight = np.zeros((2, len(block)), np.int64)
        request_doc_ids, request_keys = [], []
        for lookup_keys, bounds in key_groups:
            positions = index.find(lookup_keys)
            n_found += segment_sums(positions >= 0, bounds)
            weight += segment_sums(hot_weights[positions], bounds)
            cold_indices = np.flatnonzero(positions < 0)
            cold_indices = cold_indices[
                may_contain(bloom_filter, lookup_keys[cold_indices])
            ]
            request_doc_ids.append(
                np.repeat(doc_ids, np.diff(np.searchsorted(cold_indices, bounds)))
            )
            request_keys.append(lookup_keys[cold_indices].view(np.int64))
        n_tokens = np.diff(key_groups[0][1])
        subtotal = pa.StructArray.from_arrays(
            [n_tokens, n_found, weight], ["n_tokens", "n_found", "weight"]
        )
        placeholder_keys = mix64(doc_ids.view(np.uint64)).view(np.int64)
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": placeholder_keys, "subtotal": subtotal}
        )
        null_subtotals = pa.nulls(sum(map(len, request_keys)), subtotal.type)
        yield pa.record_batch(
            {
                "doc_id": np.concatenate(request_doc_ids),
                "key": np.concatenate(request_keys),
                "subtotal": null_subtotals,
            }
        )
