import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.queries import read_table, toxicity_scores
from riskloom.llm.segments import find_maximal_segments
from riskloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["blargh", "snerk", "grot"]


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on the scores to its left and right."""
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best_segment,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=40))
def test_maximal_segments_match_reference(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, -2) == reference_maximal_segments(
        scores
    )


def test_finds_all_toxic_passages_without_bias_from_duplicate_training_documents(spark):
    train_texts = [
        generate_words(seed, 60, 500) + (TOXIC_WORDS if seed % 4 == 0 else [])
        for seed in range(400)
    ]
    duplicated_doc = [
        "harmless",
        "rare",
        "words",
        *generate_words(400, 60, 500),
        *TOXIC_WORDS,
    ]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(600)
    ] + [(1, None), (None, 1), (0, 0)]
    model = train_toxicity(
        with_dirty_data(make_corpus(spark, train_texts + [duplicated_doc] * 200)),
        table(spark, LABELS_SCHEMA, labels),
    )
    filler = generate_words(401, 20_000, 500)
    texts = [
        ["Blargh,", "SNERK!"] + filler + TOXIC_WORDS,
        filler,
        duplicated_doc[:-3],
        *EDGE_CASE_TEXTS,
    ]
    actual = index_by_id(
        score_toxicity(with_dirty_data(make_corpus(spark, texts)), model)
    )
    assert [(passage.start, passage.end) for passage in actual[0].passages] == [
        (0, 2),
        (20_002, 20_005),
    ]
    assert actual[0].score > 0.9 and all(
        actual[n].score < 0.1 and not actual[n].passages for n in range(1, len(texts))
    )


def test_detects_unseen_toxic_word_forms_by_stem(spark):
    train_texts = [
        generate_words(seed, 60, 500)
        + ([f"blargh{seed}", f"blargh{seed}s"] * (seed % 4 == 0))
        for seed in range(400)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    filler = generate_words(400, 60, 500)
    texts = [filler + ["Blarghing", "blarghers"], filler + ["blarney", "blargo"]]
    actual = index_by_id(
        score_toxicity(
            make_corpus(spark, texts),
            train_toxicity(make_corpus(spark, train_texts), labels),
        )
    )
    assert [(passage.start, passage.end) for passage in actual[0].passages] == [
        (60, 62)
    ]
    assert actual[0].score > 0.9 and actual[1].score < 0.1


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_scores_are_constant_when_training_data_is_missing_a_class(spark, texts):
    docs = make_corpus(spark, texts)
    scores = [
        row.score
        for row in score_toxicity(
            docs, train_toxicity(docs, table(spark, LABELS_SCHEMA, [(0, 0)]))
        ).collect()
    ]
    assert len(scores) == len(texts) and all(
        0 < score == scores[0] <= 0.5 for score in scores
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, medium_tables):
    labels = read_table(spark, medium_tables, "labels")
    predictions_df = (
        toxicity_scores(spark, medium_tables).filter("held_out").join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives > 0.95 * predicted_positives
        and true_positives > 0.9 * actual_positives
    )
