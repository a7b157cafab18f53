"""Toxicity detection using maximal-scoring segments.

Each word is scored by its log-odds of coming from a toxic rather than a clean document, under a Dirichlet prior;
rare words back off to their stem. A linear scan finds all maximal-scoring segments.
In clean text of `n` words, about `K * n * exp(-rate * s)` segments reach a score `s` (Karlin and Altschul,
1990). This E-value identifies significant passages and keeps long documents from looking toxic by chance.
A document's evidence is the sum of their negative log E-values, which logistic calibration maps to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.columns import sql_literal, aliased_columns
from riskloom.llm.corpus import (
    deduplicate_by_doc_id,
    sample_ids,
    select_texts,
    workspace,
)
from riskloom.llm.lookup import KeyIndex
from riskloom.llm.segments import find_maximal_segments
from riskloom.llm.words import (
    TokenizedTexts,
    iter_blocks,
    lengths_to_bounds,
    normalize_texts,
)
from riskloom.operators.relational import union_by_name
from riskloom.session import map_concurrently
from riskloom.sources.scratch import Scratch

_SEGMENTS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)

# A word or stem is a marker if a likelihood ratio test puts its log-odds this many standard errors above the
# minimum effect size. Unlike a Wald test, it retains power for terms that appear in no clean document.
_STANDARD_ERRORS, _LEAST_EFFECT = 4.0, 0.5

# A marker must account for at least 1 / _MAX_MARKERS of the toxic word count, capping word and stem markers separately.
_MAX_MARKERS = 1 << 21

_STEM_BYTES = 6
_SIGNATURE_WORDS = 5
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Lexicon:
    """Hashed marker words and stems with their positive log-odds, plus pooled background log-odds for other words."""

    keys: np.ndarray
    log_odds: np.ndarray
    background: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores in clean text, and the calibration coefficients."""

    lexicon: Lexicon
    segments_per_word: float
    rate: float
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 50_000,
    prior_docs: float = 4.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on at most `max_training_docs` of the documents in `labels` (`doc_id`, `toxic` 1 or 0).

    The prior adds `prior_docs` pseudocounts per word, split in proportion to class size. Exact and near
    duplicates are removed so that a heavily duplicated toxic page does not bias all of its words.
    The final lexicon is fit on all examples. Calibration uses out-of-fold scores from four-fold
    cross-validation.

    Null labels are ignored, and conflicting labels resolve to toxic. If either class is missing there are no
    markers and every document gets the same score. Rows with a null id are dropped and ids are deduplicated.
    """
    with workspace(docs.sparkSession) as scratch:
        labels_by_doc = labels.filter("toxic IS NOT NULL").groupBy(
            *aliased_columns(doc_id="bigint(doc_id)")
        )
        sample = sample_ids(
            scratch.store(
                labels_by_doc.agg(*aliased_columns(toxic="max(int(toxic)) = 1"))
            ),
            max_training_docs,
            seed,
        )
        examples = scratch.store(
            select_texts(deduplicate_by_doc_id(docs).join(sample, "doc_id"), "toxic")
        )
        signatures = examples.mapInArrow(
            _signatures, "doc_id long, toxic boolean, signature long"
        )
        deduplicated = signatures.groupBy("signature", "toxic").agg(
            *aliased_columns(doc_id="min(doc_id)")
        )
        folds = deduplicated.selectExpr(
            "doc_id", f"pmod(xxhash64(signature), {_CALIBRATION_FOLDS}) AS fold"
        )
        examples = examples.join(broadcast(scratch.store(folds)), "doc_id")

        *fold_lexicons, lexicon = _fit_lexicons(examples, prior_docs, scratch)
        out_of_fold = (
            _with_segments(examples.filter(f"fold = {fold}"), fold_lexicon)
            for fold, fold_lexicon in enumerate(fold_lexicons)
        )
        segmented = scratch.store(union_by_name(out_of_fold))
        totals = (
            "sum(n_words)",
            "sum(size(segments))",
            "sum(aggregate(segments.score, 0D, (a, b) -> a + b))",
        )
        n_words, n_segments, total_score = (
            total or 0
            for total in segmented.filter("NOT toxic").selectExpr(*totals).first()
        )
        # Smooth with one pseudo-segment at the theoretical mean score for log-odds, in case clean text has no segments.
        null_params = (n_segments + 1) / (n_words + 1), (n_segments + 1) / (
            total_score + 1
        )
        histogram = (
            _with_evidence(segmented, *null_params)
            .groupBy("toxic", *aliased_columns(strength="round(log1p(evidence), 2)"))
            .count()
        )
        return ToxicityModel(
            lexicon, *null_params, *_fit_calibration_curve(histogram.toArrow())
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return each document's `n_words`, `evidence`, toxicity probability (`score`) and toxic `passages`.

    A passage has a half-open word range `start`, `end`, a `score` and an `e_value` of at most `significance`.
    Words are case-insensitive runs of letters and digits. A null or empty text has no evidence and gets the
    lowest score. Rows with a null id are dropped and ids are deduplicated.
    """
    segmented = _with_segments(select_texts(deduplicate_by_doc_id(docs)), model.lexicon)
    logit = (
        f"{sql_literal(model.intercept)} + {sql_literal(model.slope)} * log1p(evidence)"
    )
    passage = "named_struct('start', s.start, 'end', s.end, 'score', s.score, 'e_value', exp(-surprise))"
    passages = f"filter(zip_with(segments, surprises, (s, surprise) -> {passage}), s -> s.e_value <= {significance})"
    return _with_evidence(segmented, model.segments_per_word, model.rate).select(
        "doc_id",
        "n_words",
        "evidence",
        *aliased_columns(score=f"1 / (1 + exp(-({logit})))", passages=passages),
    )


def _fit_lexicons(
    examples: DataFrame, prior_docs: float, scratch: Scratch
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all examples. Terms are counted in a single pass."""
    partial_counts = examples.mapInArrow(
        _count_document_frequencies,
        "key long, is_word boolean, fold long, toxic boolean, n long",
    )
    held_out_folds = range(_CALIBRATION_FOLDS + 1)
    sums = {
        f"{name}_{fold}": f"sum(if({has_label} AND fold != {fold}, n, 0))"
        for fold in held_out_folds
        for name, has_label in (("toxic", "toxic"), ("clean", "NOT toxic"))
    }
    counts = scratch.store(
        partial_counts.groupBy("key", "is_word").agg(*aliased_columns(**sums))
    )
    training_counts = (
        counts.select(
            "key",
            "is_word",
            *aliased_columns(toxic=f"toxic_{fold}", clean=f"clean_{fold}"),
        )
        for fold in held_out_folds
    )
    return map_concurrently(
        examples.sparkSession, lambda df: _fit_lexicon(df, prior_docs), training_counts
    )


def _fit_lexicon(counts: DataFrame, prior_docs: float) -> Lexicon:
    n_toxic, n_clean = (
        counts.filter("is_word").selectExpr("sum(toxic)", "sum(clean)").first()
    )
    if not (n_toxic and n_clean):
        return Lexicon(np.empty(0, np.uint64), np.empty(0), -1.0)
    smoothed_toxic = (
        f"(toxic + {sql_literal(prior_docs * n_toxic / (n_toxic + n_clean))})"
    )
    smoothed_clean = (
        f"(clean + {sql_literal(prior_docs * n_clean / (n_toxic + n_clean))})"
    )
    min_toxic_share = 1 / (1 + n_clean / n_toxic * math.exp(-_LEAST_EFFECT))
    deviance = " + ".join(
        f"if({count_col} = 0, 0, 2 * {count_col} * ln({count_col} / (toxic + clean) / {sql_literal(share)}))"
        for count_col, share in (
            ("toxic", min_toxic_share),
            ("clean", 1 - min_toxic_share),
        )
    )
    markers = (
        counts.filter(
            f"toxic * {_MAX_MARKERS} >= {n_toxic} AND toxic > {sql_literal(min_toxic_share)} * (toxic + clean)"
        )
        .filter(f"{deviance} > {_STANDARD_ERRORS**2}")
        .selectExpr(
            "*",
            f"ln({smoothed_toxic} / {smoothed_clean}) - ln({n_toxic} / {n_clean}) AS log_odds",
        )
        .toArrow()
    )
    marker_words = markers.filter(markers["is_word"])
    other_toxic = n_toxic - marker_words["toxic"].to_numpy().sum()
    other_clean = n_clean - marker_words["clean"].to_numpy().sum()
    background = math.log((other_toxic + 1) / (n_toxic + 2)) - math.log(
        (other_clean + 1) / (n_clean + 1)
    )
    return Lexicon(
        markers["key"].to_numpy().view(np.uint64),
        markers["log_odds"].to_numpy(),
        background,
    )


def _with_segments(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the `text` column with `n_words` and all maximal-scoring `segments`."""
    lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(
        (lexicon.keys, lexicon.log_odds, lexicon.background)
    )
    added_fields = (
        "n_words long, segments array<struct<start: int, end: int, score: double>>"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {added_fields}"
    return texts.mapInArrow(
        lambda batches: _scan(batches, *lexicon_broadcast.value), schema
    )


def _with_evidence(
    segmented: DataFrame, segments_per_word: float, rate: float
) -> DataFrame:
    """Add each segment's negative log E-value as `surprises`, and the sum of the positive values as `evidence`."""
    neg_log_e_values = f"transform(segments, s -> {sql_literal(rate)} * s.score - ln({sql_literal(segments_per_word)} * n_words))"
    evidence = (
        "aggregate(surprises, 0D, (total, surprise) -> total + greatest(surprise, 0D))"
    )
    return segmented.selectExpr("*", f"{neg_log_e_values} AS surprises").selectExpr(
        "*", f"{evidence} AS evidence"
    )


def _fit_calibration_curve(histogram: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression with a weak Gaussian prior and return its intercept and non-negative slope."""
    strength = histogram["strength"].to_numpy()
    count = histogram["count"].to_numpy()
    labels = histogram["toxic"].to_numpy().astype(float)
    features = np.stack([np.ones(len(strength)), strength], axis=1)
    prior_mean = np.array([0.0, 1.0])
    precision = 0.05
    weights = np.zeros(2)
    while True:
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (count * (predicted - labels)) + precision * (
            weights - prior_mean
        )
        hessian = (
            features.T * (count * predicted * (1 - predicted))
        ) @ features + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        # Damp the Newton step by the largest logit change so it converges from any starting point.
        weights -= step / (1 + np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < 1e-8:
            return round(float(weights[0]), 6), max(round(float(weights[1]), 6), 0.0)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one MinHash per text for near-duplicate detection, falling back to `doc_id` if the text is too short."""
    for block in iter_blocks(batches):
        counts, hashes = TokenizedTexts(normalize_texts(block["text"])).windows(
            _SIGNATURE_WORDS
        )
        signatures = block["doc_id"].to_numpy().copy()
        signatures[counts > 0] = np.minimum.reduceat(
            hashes.view(np.int64), lengths_to_bounds(counts)[:-1][counts > 0]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "toxic": block["toxic"],
                "signature": signatures,
            }
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-block document frequencies of each word and stem, grouped by fold and label."""
    for block in iter_blocks(batches):
        words = TokenizedTexts(normalize_texts(block["text"]))
        text_indices, (stemmed_indices, stems) = words.owners(), words.stems(
            _STEM_BYTES
        )
        for is_word, keys, row_indices in (
            (True, words.hashes(), text_indices),
            (False, stems, text_indices[stemmed_indices]),
        ):
            occurrences = pa.table({"key": keys.view(np.int64), "row": row_indices})
            distinct_pairs = occurrences.group_by(
                ["key", "row"], use_threads=False
            ).aggregate([])
            labeled_terms = (
                pa.table(block.select(["fold", "toxic"]))
                .take(distinct_pairs["row"])
                .add_column(0, "key", distinct_pairs["key"])
            )
            counts = labeled_terms.group_by(
                labeled_terms.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            counts = counts.rename_columns({"count_all": "n"}).add_column(
                1, "is_word", pa.repeat(is_word, len(counts))
            )
            yield from counts.to_batches()


def _scan(
    batches: Iterable[pa.RecordBatch],
    keys: np.ndarray,
    log_odds: np.ndarray,
    background: float,
) -> Iterator[pa.RecordBatch]:
    index = KeyIndex(keys)
    log_odds = np.append(log_odds, 0)
    for block in iter_blocks(batches):
        words = TokenizedTexts(normalize_texts(block["text"]))
        scores, (stemmed_indices, stems) = log_odds[
            index.find(words.hashes())
        ], words.stems(_STEM_BYTES)
        scores[stemmed_indices] = np.where(
            scores[stemmed_indices] > 0,
            scores[stemmed_indices],
            log_odds[index.find(stems)],
        )
        hits = np.flatnonzero(scores)
        segments = [
            find_maximal_segments(
                zip((text_hits - text_start).tolist(), scores[text_hits].tolist()),
                background,
            )
            for text_start, text_hits in zip(
                words.bounds, np.split(hits, np.searchsorted(hits, words.bounds[1:-1]))
            )
        ]
        with_word_counts = block.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_word_counts.append_column(
            "segments", pa.array(segments, _SEGMENTS_TYPE)
        )
