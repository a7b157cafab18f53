"""Substring deduplication: remove long repeated passages using a compacted De Bruijn graph.

Edges are word k-mers, and nodes are the (k - 1)-word overlaps between consecutive k-mers. The graph contains
only candidate duplicate k-mers, and consecutive candidates in a document form a walk. Joining against the
junction nodes, where walks merge, branch, start or end, splits every walk into maximal nonbranching paths.
A walk that enters such a path always traverses all of it, so comparing the source words once per path
occurrence verifies every k-mer on the path.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import LongType

from riskloom.functions.columns import aliased_columns
from riskloom.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    merge_spans,
    select_texts,
    workspace,
)
from riskloom.llm.repeated_kmers import candidate_runs
from riskloom.llm.words import (
    TokenizedTexts,
    iter_blocks,
    lengths_to_bounds,
    encode_utf8,
    concat_ranges,
)
from riskloom.sources.scratch import Scratch, checkpoint_df

_SHARD_BYTES = 1 << 23
_DIGEST_BYTES = 16
_NO_WORD = 0


def find_repeated_spans(
    docs: DataFrame, window: int = 35, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Find the maximal spans covered by sequences of `window` words that occur more than once in the corpus.

    Returns `doc_id` and the 0-based, half-open word range `start`, `end`. Words are compared without normalization.
    All occurrences are reported, including the first, as are repeats within one document, even overlapping ones.
    Rows with a null id are dropped and ids are deduplicated. `shard_bytes` does not affect the result.
    """
    with workspace(docs.sparkSession) as scratch:
        return checkpoint_df(
            _find_verified_spans(
                select_texts(deduplicate_by_doc_id(docs)), window, shard_bytes, scratch
            )
        )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    carried: Sequence[str] = (),
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Remove repeated spans (see `find_repeated_spans`) from each document.

    Returns the cleaned `text`, the removed `spans`, `n_words` and `n_removed`. Each span is removed with its
    trailing whitespace, plus its leading whitespace if it ends the text; everything else is preserved.
    Null texts become empty strings, and texts with fewer than `window` words are never changed.
    The `carried` columns are passed through.
    """
    with workspace(docs.sparkSession) as scratch:
        texts = select_texts(deduplicate_by_doc_id(docs, *carried), *carried)
        spans = _find_verified_spans(
            texts.select("doc_id", "text"), window, shard_bytes, scratch
        )
        spans_by_doc = checkpoint_df(
            spans.groupBy("doc_id").agg(
                *aliased_columns(spans="sort_array(collect_list(struct(start, end)))")
            )
        )
    joined = texts.join(broadcast_if_small(spans_by_doc), "doc_id", "left")
    joined = joined.withColumn("spans", expr("coalesce(spans, array())"))
    return joined.mapInArrow(
        _remove_spans_from_batches,
        joined.schema[:].add("n_words", LongType()).add("n_removed", LongType()),
    )


def _find_verified_spans(
    texts: DataFrame, k: int, shard_bytes: int, scratch: Scratch
) -> DataFrame:
    if k < 2:
        raise ValueError("a window must have at least two words")
    runs = scratch.store(candidate_runs(texts, k, shard_bytes))
    occurrences = scratch.store(
        texts.join(broadcast_if_small(runs), "doc_id").mapInArrow(
            lambda batches: _extract_candidate_passages(batches, k),
            "doc_id long, offset int, edges int, digest binary, text binary",
        )
    )
    # Deduplicate passages so that each becomes a single walk, however often it occurs.
    distinct_passages = occurrences.groupBy("digest", "text").agg(
        *aliased_columns(copies="count(*)")
    )
    walks = scratch.store(
        distinct_passages.withColumn("walk", monotonically_increasing_id())
    )
    false_positives = (
        _paths(walks, k, scratch)
        .groupBy("spelling")
        .agg(
            *aliased_columns(
                copies="sum(copies)",
                walk="min(walk)",
                start="min(start)",
                end="min(end)",
            )
        )
        .filter("copies = 1")
        .groupBy("walk")
        .agg(*aliased_columns(gaps="sort_array(collect_list(struct(start, end)))"))
    )
    gaps = scratch.store(walks.join(false_positives, "walk").select("digest", "gaps"))
    verified_ranges_expr = "arrays_zip(concat(array(0), coalesce(gaps.end, array())), concat(coalesce(gaps.start, array()), array(edges)))"
    verified_spans = (
        occurrences.join(broadcast_if_small(gaps), "digest", "left")
        .selectExpr(
            "doc_id",
            "offset",
            f"inline({verified_ranges_expr}) AS (first_edge, end_edge)",
        )
        .filter("first_edge < end_edge")
        .selectExpr(
            "doc_id",
            "offset + first_edge AS start",
            f"offset + end_edge + {k - 1} AS end",
        )
    )
    return merge_spans(verified_spans, ["doc_id"])


def _paths(walks: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Split walks into nonbranching paths, returning each path's edge range (`start`, `end`) and a digest of its words."""
    visits = walks.select("walk", "text").mapInArrow(
        lambda batches: _emit_node_visits(batches, k),
        "walk long, step int, node long, entering long, leaving long",
    )
    is_junction = "min(entering) != max(entering) OR min(leaving) != max(leaving)"
    junctions = scratch.store(
        visits.groupBy("node")
        .agg(*aliased_columns(branches=is_junction))
        .filter("branches")
        .select("node")
    )
    split_points = (
        visits.filter(f"entering != {_NO_WORD} AND leaving != {_NO_WORD}")
        .join(broadcast_if_small(junctions), "node", "left_semi")
        .groupBy("walk")
        .agg(*aliased_columns(cuts="sort_array(collect_list(step))"))
    )
    return (
        walks.select("walk", "text", "copies")
        .join(split_points, "walk", "left")
        .mapInArrow(
            lambda batches: _split_walks_at_cuts(batches, k),
            "walk long, copies long, start int, end int, spelling binary",
        )
    )


def _digest(words: bytes) -> bytes:
    return blake2b(words, digest_size=_DIGEST_BYTES).digest()


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Extract the words covered by each run of candidate k-mers, joined with single spaces."""
    for block in iter_blocks(batches):
        passages = []
        for text, starts, ends in zip(
            encode_utf8(block["text"]),
            block["starts"].to_pylist(),
            block["ends"].to_pylist(),
        ):
            words = text.split()
            passages += [
                b" ".join(words[start : end + k - 1])
                for start, end in zip(starts, ends)
            ]
        starts, ends = (
            block["starts"].flatten().to_numpy(),
            block["ends"].flatten().to_numpy(),
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(
                    block["doc_id"].to_numpy(), block["starts"].value_lengths()
                ),
                "offset": starts,
                "edges": ends - starts,
                "digest": pa.array(map(_digest, passages), pa.binary()),
                "text": pa.array(passages, pa.binary()),
            }
        )


def _emit_node_visits(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node on each walk, with the hashes of the words added by its incoming and outgoing edges."""
    for block in iter_blocks(batches):
        words = TokenizedTexts(encode_utf8(block["text"]))
        counts, nodes = words.windows(k - 1)
        hashes = words.hashes().view(np.int64)
        start_indices = concat_ranges(words.bounds[:-1], counts)
        bounds = lengths_to_bounds(counts)
        incoming = hashes[start_indices - 1]
        outgoing = hashes.take(start_indices + k - 1, mode="clip")
        incoming[bounds[:-1]] = outgoing[bounds[1:] - 1] = _NO_WORD
        yield pa.record_batch(
            {
                "walk": np.repeat(block["walk"].to_numpy(), counts),
                "step": concat_ranges(0, counts).astype(np.int32),
                "node": nodes.view(np.int64),
                "entering": incoming,
                "leaving": outgoing,
            }
        )


def _split_walks_at_cuts(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Split each walk at its `cuts` and emit the resulting paths, each with a digest of the source words it covers."""
    for block in iter_blocks(batches):
        words = TokenizedTexts(encode_utf8(block["text"]))
        paths = [
            (row_index, start, end)
            for row_index, (split_points, word_count) in enumerate(
                zip(block["cuts"].to_pylist(), words.counts.tolist())
            )
            for start, end in pairwise([0, *(split_points or ()), word_count - k + 1])
        ]
        row_indices, starts, ends = np.array(paths, np.int32).T
        first_word_indices = words.bounds[row_indices] + starts
        last_word_indices = words.bounds[row_indices] + ends + k - 2
        byte_ranges = zip(
            words.starts[first_word_indices].tolist(),
            words.ends[last_word_indices].tolist(),
        )
        yield pa.record_batch(
            {
                "walk": block["walk"].take(row_indices),
                "copies": block["copies"].take(row_indices),
                "start": starts,
                "end": ends,
                "spelling": pa.array(
                    [
                        _digest(words.data[byte_start:byte_end])
                        for byte_start, byte_end in byte_ranges
                    ],
                    pa.binary(),
                ),
            }
        )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = encode_utf8(block["text"])
        words = TokenizedTexts(texts)
        removed_counts = np.zeros(len(block), np.int64)
        for row_index, spans in enumerate(block["spans"].to_pylist()):
            if spans:
                offsets = (
                    words.starts[words.bounds[row_index] : words.bounds[row_index + 1]]
                    - words.text_starts[row_index]
                )
                texts[row_index] = _remove_spans_from_text(
                    texts[row_index], offsets, spans
                )
                removed_counts[row_index] = sum(
                    span["end"] - span["start"] for span in spans
                )
        cleaned_texts = pa.array(texts, pa.large_binary()).cast(block["text"].type)
        columns = {name: block[name] for name in block.column_names}
        yield pa.record_batch(
            {
                **columns,
                "text": cleaned_texts,
                "n_words": words.counts,
                "n_removed": removed_counts,
            }
        )


def _remove_spans_from_text(
    text: bytes, word_offsets: np.ndarray, spans: list[dict[str, int]]
) -> bytes:
    offsets = np.append(word_offsets, len(text))
    bounds = [
        0,
        *(offsets[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
    )
    return (
        cleaned_text.rstrip() if spans[-1]["end"] == len(word_offsets) else cleaned_text
    )
