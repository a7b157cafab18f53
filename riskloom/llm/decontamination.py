"""Benchmark decontamination using spaced seeds.

A seed hashes the words at the `1` positions of a mask and ignores those at its `0` positions, so it
tolerates substitutions there. Seeds of training documents are joined with seeds of benchmark items, and
the words around each hit are compared to verify the overlap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    merge_spans,
    select_texts,
    workspace,
)
from riskloom.llm.lookup import build_bloom_filter, may_contain
from riskloom.llm.words import (
    TokenizedTexts,
    iter_blocks,
    combine_hashes,
    normalize_texts,
    concat_ranges,
)
from riskloom.sources.scratch import checkpoint_df

_SEED_SCHEMA = "doc_id long, n_words long, position long, key long, context array<long>"
_SEEDS_PER_BATCH = 1 << 15

# Padding for out-of-bounds positions. The values differ so that document and item padding never match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks for finding overlaps: `window` aligned words with at most `substitutions` mismatches.

    The masks must be lossless: for any set of substituted positions, some mask placement avoids all of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask.startswith("1") and mask.endswith("1")
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatch_positions}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the `1` positions in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words between the start of an overlap and a seed hit within it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Find every passage that a document shares with an item of `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `item_id`, the half-open word range [`start`, `end`) and `item_start`; offsets are zero-based.
    Words are runs of letters and digits, compared case-insensitively by their 64-bit hashes.

    An item with fewer words than an overlap requires must match in full. Texts shorter than the shortest
    mask, including null and empty ones, never match. A passage shared by several items, including duplicate
    rows, is reported under the smallest `item_id`. Items with a null `item_id` are still matched.
    """
    return _find_overlaps(deduplicate_by_doc_id(docs), benchmark, family)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Summarize `find_benchmark_overlaps` per document: a `contaminated` flag, overlap count and maximum length."""
    docs = deduplicate_by_doc_id(docs)
    overlap_stats = (
        _find_overlaps(docs, benchmark, family)
        .groupBy("doc_id")
        .agg(*aliased_columns(n="count(*)", longest="max(end - start)"))
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .select(
            "doc_id",
            *aliased_columns(
                contaminated="n IS NOT NULL",
                n_overlaps="coalesce(n, 0)",
                longest_overlap="coalesce(longest, 0)",
            ),
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        items = select_texts(
            benchmark.selectExpr("bigint(item_id) AS doc_id", "string(text) AS text")
        )
        item_seeds = scratch.store(
            items.mapInArrow(
                lambda batches: _extract_seeds(batches, family, _BEYOND_ITEM),
                _SEED_SCHEMA,
            )
            .selectExpr(
                "*", f"least(n_words, {family.window - family.substitutions}) AS needed"
            )
            .groupBy("key", "needed", *aliased_columns(item_context="context"))
            .agg(*aliased_columns(item="min(struct(doc_id AS id, position))"))
        )
        # Almost no document seeds match a benchmark item, so prefilter with a Bloom filter to reduce the shuffle.
        bloom_filter = spark.sparkContext.broadcast(build_bloom_filter(item_seeds))
        doc_seeds = select_texts(docs).mapInArrow(
            lambda batches: _extract_seeds(
                batches, family, _BEYOND_DOCUMENT, bloom_filter.value
            ),
            _SEED_SCHEMA,
        )
        verified_spans = _verify_seed_hits(
            doc_seeds.join(broadcast_if_small(item_seeds), "key"), family
        ).distinct()
        passages = merge_spans(verified_spans, ["doc_id", "item_id", "shift"])
        return checkpoint_df(
            passages.selectExpr(
                "doc_id", "item_id", "start", "end", "start - shift AS item_start"
            )
        )


def _extract_seeds(
    batches: Iterable[pa.RecordBatch],
    family: SeedFamily,
    pad_value: int,
    bloom_filter: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the optional Bloom filter, with the surrounding word hashes an overlap could span."""
    context_offsets = np.arange(-family.lead, family.window)
    for block in iter_blocks(batches):
        words = TokenizedTexts(normalize_texts(block["text"]))
        hashes, word_to_doc = words.hashes(), words.owners()
        for mask_idx, offsets in enumerate(family.offsets):
            n_placements = max(len(hashes) - offsets[-1], 0)
            keys = (
                combine_hashes(
                    *(hashes[offset : offset + n_placements] for offset in offsets)
                )
                + mask_idx
            )
            seed_starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - offsets[-1], 0)
            )
            if bloom_filter is not None:
                seed_starts = seed_starts[may_contain(bloom_filter, keys[seed_starts])]
            for batch_offset in range(0, len(seed_starts), _SEEDS_PER_BATCH):
                starts = seed_starts[batch_offset : batch_offset + _SEEDS_PER_BATCH]
                doc_idx = word_to_doc[starts]
                context_idx = starts[:, None] + context_offsets
                in_bounds = (context_idx >= words.bounds[doc_idx, None]) & (
                    context_idx < words.bounds[doc_idx + 1, None]
                )
                context = np.where(
                    in_bounds,
                    hashes.view(np.int64).take(context_idx, mode="clip"),
                    pad_value,
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(doc_idx),
                        "n_words": words.counts[doc_idx],
                        "position": starts - words.bounds[doc_idx],
                        "key": keys[starts].view(np.int64),
                        "context": pa.ListArray.from_arrays(
                            np.arange(len(starts) + 1) * len(context_offsets),
                            context.ravel(),
                        ),
                    }
                )


def _verify_seed_hits(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the word ranges around each hit that contain the required number of matches within one window."""
    match_positions = (
        "filter(sequence(0, size(context) - 1), i -> context[i] = item_context[i])"
    )
    candidate_spans = "transform(agreeing, (first, i) -> struct(first, get(agreeing, int(i + needed - 1)) AS last))"
    return (
        hits.selectExpr(
            "doc_id", "item", "position", "needed", f"{match_positions} AS agreeing"
        )
        .selectExpr(
            "doc_id", "item", "position", f"inline({candidate_spans}) AS (first, last)"
        )
        .filter(f"last - first < {family.window}")
        .select(
            "doc_id",
            *aliased_columns(
                item_id="item.id",
                shift="position - item.position",
                start=f"position - {family.lead} + first",
                end=f"position - {family.lead} + last + 1",
            ),
        )
    )
