"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of all lengths up to a limit that two texts
share, normalized to 1 for identical texts. One-versus-rest kernel ridge regression is solved in the span of a set
of landmark texts (the Nystrom method): tasks compute kernel rows against the landmarks, and Spark sums their
products. The landmark coefficients are then folded into one weight per n-gram and language, so scoring a
batch of texts is a single matrix product.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.columns import aliased_columns, over_clause
from riskloom.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    sampling_prefilter,
    sampling_hash,
    select_texts,
    workspace,
)
from riskloom.llm.words import iter_blocks

UNDETERMINED = "und"

# N-grams are hashed into 2**16 features using the Fibonacci hashing multiplier.
_FEATURE_HASH_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_HASH_MULTIPLIER = 0x9E3779B1

_TEXTS_PER_PRODUCT = 32
_SPACE = 32

# Kernel products are summed as integer multiples of this unit, so the result is independent of summation order.
_PRODUCT_UNIT = 2.0**-36


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained model: the language labels, the maximum n-gram length, and a feature-by-language weight matrix."""

    languages: tuple[str, ...]
    longest: int
    weights: np.ndarray


def train_language_id(
    docs: DataFrame,
    longest: int = 4,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_docs_per_language: int = 1_000,
    max_training_docs: int = 100_000,
    seed: int = 0,
) -> LanguageIdModel:
    """Fit a model on the `text` and non-null `lang` of a sample capped by the two `max_` parameters.

    The sample and the `landmarks` are selected round-robin by language, so rare languages are represented; allow
    several landmarks per language. Texts without letters and rows with a null ID are ignored, and documents are
    deduplicated by ID.
    """
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        labelled = deduplicate_by_doc_id(docs, "lang").filter(
            r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
        )
        language_counts = broadcast_if_small(
            scratch.store(labelled.groupBy("lang").count())
        )
        candidates = labelled.join(language_counts, "lang").filter(
            sampling_prefilter(max_docs_per_language, "count", seed)
        )
        rank_expr = (
            f"row_number() {over_clause('lang', order=sampling_hash(seed))} AS turn"
        )
        ranked = candidates.selectExpr("doc_id", rank_expr).filter(
            f"turn <= {max_docs_per_language}"
        )
        sample = broadcast(ranked.orderBy("turn", "doc_id").limit(max_training_docs))
        examples = scratch.store(
            select_texts(
                labelled.join(sample, "doc_id"), "string(lang) AS lang", "turn"
            )
        )
        languages = tuple(
            sorted(row.lang for row in examples.select("lang").distinct().collect())
        )
        if not languages:
            return LanguageIdModel(
                (), longest, np.zeros((_NUM_FEATURES, 0), np.float32)
            )

        landmark_docs = examples.orderBy("turn", "doc_id").limit(landmarks)
        packed = landmark_docs.mapInArrow(
            lambda batches: _pack_features(batches, longest), "features binary"
        ).collect()
        presence = np.unpackbits(
            np.array([np.frombuffer(row.features, np.uint8) for row in packed]), axis=1
        )
        active_features = np.flatnonzero(presence.any(axis=0))
        presence = presence[:, active_features]
        landmarks_bc = spark.sparkContext.broadcast((active_features, presence))
        products = examples.mapInArrow(
            lambda batches: _compute_kernel_products(
                batches, longest, languages, *landmarks_bc.value
            ),
            "cell long, amount long",
        )
        sums = (
            products.groupBy("cell")
            .agg(*aliased_columns(amount="sum(amount)"))
            .toArrow()
            .sort_by("cell")
        )
    gram, moments = np.hsplit(
        sums["amount"].to_numpy().reshape(len(presence), -1) * _PRODUCT_UNIT,
        [len(presence)],
    )
    basis = presence.astype(np.float32)
    norms = np.sqrt(presence.sum(axis=1))
    landmark_kernel = basis @ basis.T / np.outer(norms, norms)
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, moments, rcond=1e-10
    )[0]
    weights = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    weights[active_features] = basis.T @ (coefficients / norms[:, None]).astype(
        np.float32
    )
    return LanguageIdModel(languages, longest, weights)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict `lang_pred` from each document's full text alone, with its share of the positive outputs as `score`.

    Case is ignored, and non-letter ASCII characters act only as word separators. Ties resolve to the language
    that sorts first. Null texts and texts without letters get `und` with score 0, as do all texts if
    the model has no languages. Rows with a null ID are ignored, and documents are deduplicated by ID.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    longest = model.longest
    return select_texts(deduplicate_by_doc_id(docs)).mapInArrow(
        lambda batches: _predict(batches, longest, languages, weights_bc.value),
        "doc_id long, lang_pred string, score double",
    )


def _extract_binary_features(
    batches: Iterable[pa.RecordBatch], longest: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of rows with their binary feature matrix. Texts without letters have no features set."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    normalization_table = np.where(
        is_letter, np.arange(len(is_letter), dtype=np.uint32), _SPACE
    )
    normalization_table[128:] = np.arange(128, len(normalization_table))
    for block in iter_blocks(batches):
        for start in range(0, len(block), _TEXTS_PER_PRODUCT):
            rows = block.slice(start, _TEXTS_PER_PRODUCT)
            matrix = np.zeros((len(rows), _NUM_FEATURES), bool)
            for features, text in zip(matrix, pc.utf8_lower(rows["text"]).to_pylist()):
                code_points = np.frombuffer(
                    f" {text} ".encode("utf-32-le"), "<u4"
                ).astype(np.intp)
                if is_letter[code_points].any():
                    _set_ngram_features(
                        features, normalization_table[code_points], longest
                    )
            yield rows, matrix


def _set_ngram_features(
    features: np.ndarray, code_points: np.ndarray, longest: int
) -> None:
    is_space = code_points == _SPACE
    code_points = code_points.compress(
        np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(longest):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        features[(hashes >> (32 - _FEATURE_HASH_BITS)).astype(np.intp)] = True


def _pack_features(
    batches: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for _, matrix in _extract_binary_features(batches, longest):
        yield pa.record_batch(
            {"features": [row.tobytes() for row in np.packbits(matrix, axis=1)]}
        )


def _compute_kernel_products(
    batches: Iterable[pa.RecordBatch],
    longest: int,
    languages: tuple[str, ...],
    active_features: np.ndarray,
    presence: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial [K'K | K'Y], for kernel rows K against the landmarks and one-hot targets Y."""
    basis = presence.astype(np.float32)
    landmark_sizes = presence.sum(axis=1)
    total = np.zeros((len(basis), len(basis) + len(languages)), np.int64)
    for rows, matrix in _extract_binary_features(batches, longest):
        size_products = np.outer(np.count_nonzero(matrix, axis=1), landmark_sizes)
        kernel = (
            matrix.take(active_features, axis=1).astype(np.float32)
            @ basis.T
            / np.sqrt(np.maximum(size_products, 1))
        )
        targets = np.array(rows["lang"].to_pylist())[:, None] == np.array(languages)
        total += np.rint(
            kernel.T @ np.hstack([kernel, targets]) / _PRODUCT_UNIT
        ).astype(np.int64)
    yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})


def _predict(
    batches: Iterable[pa.RecordBatch],
    longest: int,
    languages: tuple[str, ...],
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    labels = np.array([*languages, UNDETERMINED])
    for rows, matrix in _extract_binary_features(batches, longest):
        label_indices = np.full(len(rows), -1)
        score = np.zeros(len(rows))
        if languages:
            # Skip dividing by the text's norm: it affects neither the predicted language nor its score.
            active_features = np.flatnonzero(matrix.any(axis=0))
            outputs = (
                matrix.take(active_features, axis=1).astype(float)
                @ weights[active_features]
            )
            positive = np.maximum(outputs, 0)
            label_indices = np.where(matrix.any(axis=1), outputs.argmax(axis=1), -1)
            np.divide(
                positive.max(axis=1),
                positive.sum(axis=1),
                out=score,
                where=positive.any(axis=1),
            )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "lang_pred": labels[label_indices],
                "score": score,
            }
        )
