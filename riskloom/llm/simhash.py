"""Near-duplicate detection using SimHash fingerprints."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from riskloom.functions.columns import aliased_columns
from riskloom.llm.components import find_connected_components
from riskloom.llm.corpus import deduplicate_by_doc_id, select_texts, workspace
from riskloom.llm.hamming_trie import find_spanning_edges
from riskloom.llm.words import TokenizedTexts, iter_blocks, encode_utf8, concat_ranges
from riskloom.sources.scratch import checkpoint_df

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    distance: int = 4,
    max_task_rows: int = 50_000,
) -> DataFrame:
    """Return each document's signed 64-bit `fingerprint` and `component_id`, the smallest `doc_id` in its cluster.

    ASCII letters are lowercased. Each shingle of `shingle_words` words is joined with spaces and hashed with
    XXH64. A fingerprint bit is set if it is set in more than half of the hashes; ties give 0. Documents are linked
    if the Hamming distance between their fingerprints is at most `distance`, and clusters are the connected components.

    A text with fewer than `shingle_words` words is a single shingle. Texts with no words, including nulls, have
    fingerprint 0 and are linked like any others. Rows with a null id are dropped and ids are deduplicated.
    `max_task_rows` limits how many fingerprints of a trie node pair one task compares; it does not affect the result.
    """
    with workspace(docs.sparkSession) as scratch:
        texts = select_texts(deduplicate_by_doc_id(docs))
        fingerprints = scratch.store(
            texts.mapInArrow(
                lambda batches: _compute_fingerprints(batches, shingle_words),
                "doc_id long, fingerprint long",
            )
        )
        nodes = scratch.store(
            fingerprints.groupBy("fingerprint").agg(
                *aliased_columns(node="min(doc_id)")
            )
        )
        components = find_connected_components(
            find_spanning_edges(nodes, distance, max_task_rows, scratch), scratch
        )
        doc_components = fingerprints.join(nodes, "fingerprint").join(
            components, "node", "left"
        )
        return checkpoint_df(
            doc_components.selectExpr(
                "doc_id", "fingerprint", "coalesce(root, node) AS component_id"
            )
        )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = TokenizedTexts(
            [b" ".join(text.lower().split()) for text in encode_utf8(block["text"])]
        )
        widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        start_indices = concat_ranges(words.bounds[:-1], shingle_counts)
        spans = zip(
            words.starts[start_indices].tolist(),
            words.ends[start_indices + np.repeat(widths, shingle_counts) - 1].tolist(),
        )
        data = words.data
        hashes = np.array(
            [xxh64_intdigest(data[start:end], _SEED) for start, end in spans], "<u8"
        )

        # Build a per-text histogram of each hash byte to count eight bit positions in one pass.
        bin_offsets = np.repeat(np.arange(len(block)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte_values, minlength=256 * len(block)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )
