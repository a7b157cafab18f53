"""Train a self-attention language model on a corpus and use it to score the corpus.

Training uses local gradient descent with model averaging. Documents are hash-partitioned into phases of increasing
size. In each phase, every task starts from the global model and trains on its own partition, and Spark averages
the deltas. Every token of every training document is trained on once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.llm.attention import (
    AttentionShape,
    ForwardPass,
    Parameters,
    ScoringPass,
    Tree,
    ContextWindows,
    build_huffman_tree,
    initialize_parameters,
)
from riskloom.llm.corpus import deduplicate_by_doc_id, select_texts, workspace
from riskloom.llm.subwords import encode_texts, get_eos_id, read_vocabulary
from riskloom.llm.words import iter_blocks
from riskloom.sources.scratch import checkpoint_df

# Training phase boundaries, in 64ths of the documents.
_PHASE_BOUNDS = (0, 1, 8, 64)
_MIN_TOKENS_PER_TASK = 1 << 21
_SCORED_TOKENS_PER_BATCH = 1 << 14

# The batch size grows with the step count, so a small corpus still gets many updates.
_FIRST_BATCH_TOKENS = 512
_BATCH_GROWTH = 16
_BATCH_TOKENS = 8192
_LEARNING_RATES = {
    "embedding": 0.4,
    "query": 0.04,
    "distance": 0.4,
    "hidden": 0.1,
    "output": 0.2,
}

# Deltas are quantized to integer multiples of this step, so their average is independent of summation order.
_DELTA_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class AttentionModel:
    """A trained model. Its size depends on the vocabulary and the shape, not on the corpus."""

    shape: AttentionShape
    tree: Tree
    parameters: Parameters


def compute_attention_scores(
    docs: DataFrame,
    is_training: Column | str,
    vocabulary_path: str | None = None,
    shape: AttentionShape = AttentionShape(),
    seed: int = 0,
) -> DataFrame:
    """Train a model on the documents whose `doc_id` satisfies `is_training`, and score all documents with it.

    Returns `doc_id`, `n_subwords` and `score`, the log10 probability of the text's words (with A-Z lowercased)
    followed by the EOS token. Overlapping windows score each subword exactly once, regardless of text length.
    A null text is encoded as EOS only. Without training documents, all token IDs are equally likely.
    Rows with a null ID are ignored, and documents are deduplicated by ID. Results are deterministic for a
    given input partitioning.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )
    with workspace(docs.sparkSession) as scratch:
        texts = select_texts(deduplicate_by_doc_id(docs))
        encoded_docs = scratch.store(
            texts.mapInArrow(
                lambda batches: encode_texts(batches, ranks_bc.value),
                "doc_id long, ids binary",
            )
        )
        model = train_attention(
            encoded_docs.filter(is_training),
            get_eos_id(ranks_bc.value) + 1,
            shape,
            seed,
        )
        return checkpoint_df(score_ids(encoded_docs, model))


def train_attention(
    encoded_docs: DataFrame, vocab_size: int, shape: AttentionShape, seed: int
) -> AttentionModel:
    """Fit a model on all `encoded_docs` (the output of `encode_texts`), starting from their exact unigram model."""
    partial_counts = encoded_docs.mapInArrow(
        lambda batches: _count_tokens(batches, vocab_size), "position long, amount long"
    )
    counts = _sum_sparse_vectors(partial_counts, vocab_size)
    tree, log_priors = build_huffman_tree(counts)
    parameters = initialize_parameters(shape, vocab_size, log_priors, seed)
    accumulators = {
        f"{name}_squares": np.ones(len(values), np.float32)
        for name, values in parameters.items()
    }
    state = {**parameters, **accumulators, "steps": np.zeros(1, np.float32)}
    for start, end in pairwise(_PHASE_BOUNDS):
        phase_docs = encoded_docs.filter(
            f"pmod(xxhash64({seed}, doc_id), {_PHASE_BOUNDS[-1]}) BETWEEN {start} AND {end - 1}"
        )
        num_tasks = (
            int(counts.sum())
            * (end - start)
            // _PHASE_BOUNDS[-1]
            // _MIN_TOKENS_PER_TASK
        )
        state = _run_training_phase(
            phase_docs.coalesce(max(num_tasks, 1)), state, tree, shape, seed
        )
    return AttentionModel(shape, tree, {name: state[name] for name in parameters})


def score_ids(encoded_docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return `doc_id`, `n_subwords` and the log10 probability `score` for documents encoded by `encode_texts`."""
    model_bc = encoded_docs.sparkSession.sparkContext.broadcast(
        (model.parameters, model.tree)
    )
    shape = model.shape
    return encoded_docs.mapInArrow(
        lambda batches: _score_partition(batches, *model_bc.value, shape),
        "doc_id long, n_subwords long, score double",
    )


def _run_training_phase(
    encoded_docs: DataFrame,
    state: Parameters,
    tree: Tree,
    shape: AttentionShape,
    seed: int,
) -> Parameters:
    """Train on each partition independently, starting from `state`, and average the resulting states."""
    state_bc = encoded_docs.sparkSession.sparkContext.broadcast((state, tree))
    deltas = encoded_docs.mapInArrow(
        lambda batches: _train_partition(batches, *state_bc.value, shape, seed),
        "position long, amount long",
    )
    sizes = [values.size for values in state.values()]
    *delta_sums, (num_tasks,) = np.split(
        _sum_sparse_vectors(deltas, sum(sizes) + 1), np.cumsum(sizes)
    )
    state_bc.destroy()
    return {
        name: (
            values
            + delta_sum.reshape(values.shape)
            * (_DELTA_QUANTIZATION_STEP / max(num_tasks, 1))
        ).astype(np.float32)
        for (name, values), delta_sum in zip(state.items(), delta_sums)
    }


def _sum_sparse_vectors(sparse_vectors: DataFrame, size: int) -> np.ndarray:
    """Sum per-task sparse vectors into a dense one. High and low bits are summed separately to avoid overflow."""
    sum_expr = (
        f"sum(shiftright(amount, 32)) * pow(2, 32) + sum(amount & {(1 << 32) - 1})"
    )
    sums = (
        sparse_vectors.groupBy("position")
        .agg(*aliased_columns(amount=sum_expr))
        .toArrow()
    )
    vector = np.zeros(size)
    vector[sums["position"].to_numpy()] = sums["amount"].to_numpy()
    return vector


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    positions = np.flatnonzero(vector)
    return pa.record_batch(
        {"position": positions, "amount": vector[positions].astype(np.int64)}
    )


def _unpack_token_ids(
    block: pa.RecordBatch, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated token IDs and the token count of each text."""
    packed = block["ids"].to_pylist()
    dtype = np.min_scalar_type(vocab_size - 1)
    return np.frombuffer(b"".join(packed), dtype), np.array(
        [len(buffer) // dtype.itemsize for buffer in packed]
    )


def _count_tokens(
    batches: Iterable[pa.RecordBatch], vocab_size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocab_size, np.int64)
    for block in iter_blocks(batches, "ids"):
        counts += np.bincount(
            _unpack_token_ids(block, vocab_size)[0], minlength=vocab_size
        )
    yield _to_sparse_batch(counts)


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    initial_state: Parameters,
    tree: Tree,
    shape: AttentionShape,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over a partition and yield the state deltas, followed by a 1 to count non-empty tasks."""
    state = {name: values.copy() for name, values in initial_state.items()}
    rng = np.random.default_rng(seed)
    for block in iter_blocks(batches, "ids"):
        windows = ContextWindows(
            *_unpack_token_ids(block, len(state["embedding"])), shape.window, overlap=0
        )
        remaining = rng.permutation(len(windows))
        while len(remaining):
            batch_tokens = min(
                _FIRST_BATCH_TOKENS + _BATCH_GROWTH * int(state["steps"][0]),
                _BATCH_TOKENS,
            )
            batch_indices, remaining = np.split(
                remaining, [max(batch_tokens // shape.window, 1)]
            )
            _adagrad_step(
                state,
                ForwardPass(state, tree, *windows.batch(batch_indices)).gradients(),
            )
    if state["steps"][0] > initial_state["steps"][0]:
        deltas = [
            np.rint(
                (state[name] - initial_state[name]).ravel() / _DELTA_QUANTIZATION_STEP
            )
            for name in initial_state
        ]
        yield _to_sparse_batch(np.concatenate([*deltas, np.ones(1, np.float32)]))


def _adagrad_step(
    state: Parameters, gradients: dict[str, tuple[np.ndarray, np.ndarray]]
) -> None:
    """Apply one row-wise AdaGrad update in place, with one step size per parameter row."""
    state["steps"] += 1
    for name, (rows, gradient) in gradients.items():
        flat_grad = gradient.reshape(len(rows), -1)
        accumulator = state[f"{name}_squares"]
        accumulator[rows] = sum_squares = (
            accumulator.take(rows)
            + np.vecdot(flat_grad, flat_grad) / flat_grad.shape[1]
        )
        flat_grad *= (_LEARNING_RATES[name] / np.sqrt(sum_squares))[:, None]
        state[name][rows] = state[name].take(rows, axis=0) - flat_grad.reshape(
            gradient.shape
        )


def _score_partition(
    batches: Iterable[pa.RecordBatch],
    parameters: Parameters,
    tree: Tree,
    shape: AttentionShape,
) -> Iterator[pa.RecordBatch]:
    batch_size = max(_SCORED_TOKENS_PER_BATCH // shape.window, 1)
    for block in iter_blocks(batches, "ids"):
        tokens, lengths = _unpack_token_ids(block, len(parameters["embedding"]))
        windows = ContextWindows(tokens, lengths, shape.window, shape.overlap)
        totals = np.zeros(len(block))
        # Batch continuation windows separately to avoid computing attention for their overlapping prefix.
        for prefix_length in sorted({0, shape.overlap}):
            window_indices = np.flatnonzero(windows.scored_from == prefix_length)
            for start in range(0, len(window_indices), batch_size):
                batch_indices = window_indices[start : start + batch_size]
                inputs, scored_positions, targets = windows.batch(
                    batch_indices, prefix_length
                )
                log_probs = ScoringPass(
                    parameters, tree, inputs, scored_positions, targets, prefix_length
                ).log_probabilities
                totals += np.bincount(
                    windows.owners[batch_indices].take(
                        scored_positions // (shape.window - prefix_length)
                    ),
                    log_probs,
                    len(block),
                )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_subwords": lengths,
                "score": totals / np.log(10),
            }
        )
