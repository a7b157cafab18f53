import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.attention import (
    AttentionShape,
    ForwardPass,
    ScoringPass,
    ContextWindows,
    build_huffman_tree,
    initialize_parameters,
)
from riskloom.llm.lm_scoring import (
    AttentionModel,
    _sum_sparse_vectors,
    compute_attention_scores,
    score_ids,
)
from riskloom.llm.queries import language_model_scores
from riskloom.llm.statements import UNIGRAM_SCORES_SQL
from riskloom.llm.subwords import encode_texts, get_eos_id, read_vocabulary
from riskloom.llm.unigram import _merge_counts, _count_tokens, compute_unigram_scores
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    with_dirty_data,
    run_sql,
    table,
)

SHAPE = AttentionShape(width=4, hidden=6, window=6, overlap=2)
VOCABULARY = 300
COUNTS = 10_000 // np.arange(1, VOCABULARY + 1) ** 2


@pytest.fixture
def model():
    tree, log_probs = build_huffman_tree(COUNTS)
    rng = np.random.default_rng(1)
    initial_params = initialize_parameters(SHAPE, VOCABULARY, log_probs, seed=0)
    perturbed_params = {
        name: values + rng.normal(0, 0.4, values.shape)
        for name, values in initial_params.items()
    }
    return AttentionModel(SHAPE, tree, perturbed_params)


def get_next_token_log_probs(model, context, targets):
    """Return the log probability of each target token, conditioned only on the given context."""
    inputs = np.tile(context, (len(targets), 1))
    last_positions = np.arange(1, len(targets) + 1) * len(context) - 1
    return ForwardPass(
        model.parameters, model.tree, inputs, last_positions, np.array(targets)
    ).log_probabilities


def test_model_initializes_to_unigram_distribution_and_stays_normalized(model):
    initial_model = AttentionModel(
        SHAPE,
        model.tree,
        initialize_parameters(SHAPE, VOCABULARY, build_huffman_tree(COUNTS)[1], seed=0),
    )
    unigram_probs = (COUNTS + 0.5) / (COUNTS + 0.5).sum()
    assert np.exp(
        get_next_token_log_probs(initial_model, [5, 7], range(VOCABULARY))
    ) == pytest.approx(unigram_probs, rel=1e-4)
    assert np.exp(
        get_next_token_log_probs(model, [5, 7, 0], range(VOCABULARY))
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(2)
    batch = ContextWindows(
        rng.integers(0, 40, 30), np.array([1, 20, 9]), SHAPE.window, SHAPE.overlap
    ).batch(slice(None))
    for name, (rows, gradient) in (
        ForwardPass(model.parameters, model.tree, *batch).gradients().items()
    ):
        delta = 1e-6 * rng.normal(size=model.parameters[name].shape)
        perturbed_params = (
            {**model.parameters, name: model.parameters[name] + sign * delta}
            for sign in (-1, 1)
        )
        lower, upper = (
            ForwardPass(params, model.tree, *batch).log_probabilities.sum()
            for params in perturbed_params
        )
        assert (gradient * delta[rows]).sum() == pytest.approx(
            (lower - upper) / 2, rel=1e-4
        )


@pytest.mark.parametrize("name", ["query", "output"])
def test_gradients_match_finite_differences_with_saturated_logits(model, name):
    rng = np.random.default_rng(2)
    batch = ContextWindows(
        rng.integers(0, 40, 30), np.array([1, 20, 9]), SHAPE.window, SHAPE.overlap
    ).batch(slice(None))
    saturated_params = {**model.parameters, name: 100 * model.parameters[name]}
    rows, gradient = ForwardPass(saturated_params, model.tree, *batch).gradients()[name]
    delta = 1e-6 * saturated_params[name]
    perturbed_params = (
        {**saturated_params, name: saturated_params[name] + sign * delta}
        for sign in (-1, 1)
    )
    lower, upper = (
        ForwardPass(params, model.tree, *batch).log_probabilities.sum()
        for params in perturbed_params
    )
    assert (gradient * delta[rows]).sum() == pytest.approx(
        (lower - upper) / 2, rel=1e-4
    )


def test_sparse_vector_sum_does_not_overflow_int64(spark):
    updates = table(
        spark, "position long, amount long", [(0, 1 << 62)] * 8 + [(2, -5), (2, 3)]
    )
    assert _sum_sparse_vectors(updates, 3).tolist() == [1 << 65, 0, -2]


def test_overlapping_windows_score_each_token_once_with_causal_context(spark, model):
    rng = np.random.default_rng(3)
    eos_id = VOCABULARY - 1
    sequences = [
        [*rng.integers(0, eos_id, length).tolist(), eos_id]
        for length in (0, 1, 5, 6, 9, 10, 47)
    ]
    ids_df = table(
        spark,
        "doc_id long, ids binary",
        enumerate(np.array(tokens, np.uint16).tobytes() for tokens in sequences),
    )
    actual = index_by_id(score_ids(ids_df.coalesce(1), model))
    stride = SHAPE.window - SHAPE.overlap
    for doc_id, tokens in enumerate(sequences):
        starts = [
            max(position - SHAPE.overlap, 0) // stride * stride
            for position in range(len(tokens))
        ]
        expected = sum(
            get_next_token_log_probs(
                model, [eos_id, *tokens][start : i + 1], [tokens[i]]
            )[0]
            for i, start in enumerate(starts)
        )
        assert (actual[doc_id].n_subwords, actual[doc_id].score) == (
            len(tokens),
            pytest.approx(expected / math.log(10)),
        )


def test_chunked_scoring_pass_matches_small_forward_passes(model):
    tokens = np.random.default_rng(4).integers(0, VOCABULARY, 30_000)
    windows = ContextWindows(
        tokens, np.array([1, 20_000, 9_999]), SHAPE.window, SHAPE.overlap
    )
    batches = map(windows.batch, np.array_split(np.arange(len(windows)), 100))
    expected = np.concatenate(
        [
            ForwardPass(model.parameters, model.tree, *batch).log_probabilities
            for batch in batches
        ]
    )
    actual = ScoringPass(
        model.parameters, model.tree, *windows.batch(slice(None))
    ).log_probabilities
    assert len(actual) == len(tokens) and actual == pytest.approx(expected, rel=1e-10)


def test_partial_word_counts_shuffle_few_rows_and_merge_exactly():
    texts = [
        " ".join(f"w{i}" for i in range(num_words))
        for num_words in (50_000, 70_000, 90_000)
    ]
    partial_counts = pa.Table.from_batches(
        [
            batch
            for text in texts
            for batch in _count_tokens([pa.record_batch({"text": [text]})])
        ]
    )
    assert len(partial_counts) < 13_000
    totals = pa.Table.from_batches(
        _merge_counts(partial_counts.sort_by("shard").to_batches(100))
    )
    assert Counter(totals["frequency"].to_pylist()) == {3: 50_001, 2: 20_000, 1: 20_000}


def test_subword_ids_decode_to_lowercased_words():
    ranks = read_vocabulary()
    id_to_subword = {rank: subword for subword, rank in ranks.items()} | {
        get_eos_id(ranks): b"<end>"
    }
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS[:-1]] + ["  The  the\nTHE "],
        [""],
    ):
        (batch,) = encode_texts(
            [pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})], ranks
        )
        for text, packed_ids in zip(texts, batch["ids"].to_pylist(), strict=True):
            decoded = b"".join(
                id_to_subword[rank] for rank in np.frombuffer(packed_ids, np.uint16)
            )
            assert (
                decoded
                == b"".join(b" " + word for word in text.encode().lower().split())
                + b"<end>"
            )


def test_learns_word_order_from_training_split_only(spark):
    forward_text = "one two three four five " * 40
    reversed_text = "five four three two one " * 40
    docs = with_dirty_data(
        make_corpus(
            spark,
            [forward_text] * 300
            + [reversed_text] * 600
            + [forward_text, forward_text * 200, *EDGE_CASE_TEXTS],
        )
    )
    actual = index_by_id(compute_attention_scores(docs, "doc_id < 300"))
    assert len(actual) == 902 + len(EDGE_CASE_TEXTS) and all(
        -math.inf < row.score < 0 for row in actual.values()
    )
    assert (
        actual[899].score < 5 * actual[900].score and actual[901].n_subwords == 40_001
    )


def test_handles_empty_corpus_and_empty_training_split(spark):
    assert compute_attention_scores(make_corpus(spark, []), "true").collect() == []
    assert compute_unigram_scores(make_corpus(spark, []), "true").collect() == []
    docs = with_dirty_data(make_corpus(spark, [None]))
    assert compute_attention_scores(docs, "false").first().score == pytest.approx(
        -math.log10(get_eos_id(read_vocabulary()) + 1)
    )
    assert [tuple(row) for row in compute_unigram_scores(docs, "false").collect()] == [
        (0, 1, 0, 0, 0.0)
    ]


def test_sample_corpus_baseline_matches_sql_and_model_scores_comparably(
    spark, small_tables, sample_documents
):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in sample_documents["doc_id"].to_pylist()
    ]
    expected = run_sql(
        UNIGRAM_SCORES_SQL,
        sample_documents.append_column("held_out", pa.array(held_out)),
    ).to_pylist()
    actual = index_by_id(language_model_scores(spark, small_tables))
    assert len(actual) == len(expected)
    for row in expected:
        assert {name: actual[row["doc_id"]][name] for name in row} == pytest.approx(
            row, rel=1e-8
        )
    held_out_rows = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > 1.25 * sum(
        row.base_score for row in held_out_rows
    )
