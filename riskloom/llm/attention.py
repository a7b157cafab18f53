"""NumPy kernels that each task runs for a small causal self-attention language model over subword ids.

A single attention head with a learned relative position bias feeds a ReLU layer. The next token is predicted by a
hierarchical softmax over a Huffman tree, which is normalized over the whole vocabulary but costs only
two or three small softmaxes per token. Every softmax approximates `exp(x)` with `(1 + x / 64) ** 64`: the six
squarings vectorize on any CPU, and the normalization and gradients are exact for that approximation.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskloom.llm.words import lengths_to_bounds, concat_ranges, run_bounds

Parameters = dict[str, np.ndarray]

# The left-to-right leaf position of each token id, and the leaf range boundaries of each node's branches.
Tree = tuple[np.ndarray, np.ndarray]

ARITY = 16
_LOGIT_LIMIT = 30.0
_SQUARINGS = 6
_POWER = 1 << _SQUARINGS

# Attention and softmax are computed in slices of this many values so their arrays fit in the CPU cache.
_VALUES_PER_SLICE = 1 << 15


@dataclass(frozen=True)
class AttentionShape:
    """Model dimensions: embedding width, hidden size, and context window length and overlap in tokens."""

    width: int = 16
    hidden: int = 16
    window: int = 16
    overlap: int = 4

    def __post_init__(self):
        if not 0 <= self.overlap < self.window:
            raise ValueError("the overlap must be smaller than the window")


def build_huffman_tree(counts: np.ndarray) -> tuple[Tree, np.ndarray]:
    """Build a Huffman tree from token counts and return it with the log priors of each node's branches."""
    weights = (counts + 0.5).tolist() + [0.0] * (-(len(counts) - 1) % (ARITY - 1))
    num_leaves = len(weights)
    heap = [(weight, leaf) for leaf, weight in enumerate(weights)]
    heapq.heapify(heap)
    num_nodes = (num_leaves - 1) // (ARITY - 1)
    children = np.empty((num_nodes, ARITY), int)
    child_weights = np.empty((num_nodes, ARITY))
    subtree_sizes = np.ones(num_leaves + num_nodes, int)
    leaf_positions = np.zeros(num_leaves + num_nodes, int)
    for node in range(num_nodes):
        child_weights[node], children[node] = zip(
            *(heapq.heappop(heap) for _ in range(ARITY))
        )
        subtree_sizes[num_leaves + node] = subtree_sizes[children[node]].sum()
        heapq.heappush(heap, (float(child_weights[node].sum()), num_leaves + node))
    cuts = np.empty((num_nodes, ARITY + 1), np.min_scalar_type(num_leaves))
    for node in reversed(range(num_nodes)):
        cuts[node] = leaf_positions[num_leaves + node] + lengths_to_bounds(
            subtree_sizes[children[node]]
        )
        leaf_positions[children[node]] = cuts[node, :-1]
    log_priors = np.log(
        child_weights / child_weights.sum(axis=1, keepdims=True) + np.exp(-_LOGIT_LIMIT)
    )
    return (leaf_positions[: len(counts)].astype(cuts.dtype), cuts), log_priors


def initialize_parameters(
    shape: AttentionShape, vocab_size: int, log_priors: np.ndarray, seed: int
) -> Parameters:
    """Initialize the parameters so the model predicts the corpus unigram distribution."""
    rng = np.random.default_rng(seed)
    output_weights = np.zeros((len(log_priors), shape.hidden, ARITY))
    output_weights[:, -1] = _POWER * np.expm1(log_priors / _POWER)
    parameters = {
        "embedding": rng.normal(0, 0.3, (vocab_size, shape.width)),
        "query": np.zeros((1, shape.width, shape.width)),
        "distance": -np.log1p(np.arange(shape.window))[None],
        "hidden": rng.normal(0, shape.width**-0.5, (1, 2 * shape.width, shape.hidden)),
        "output": output_weights,
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


class ContextWindows:
    """Sliding context windows over concatenated documents, each terminated by the end-of-sequence (EOS) token.

    A window's targets are its inputs shifted by one token; EOS also precedes each document's first token.
    Except in a document's first window, the first `overlap` targets are already scored and only provide context.
    """

    def __init__(
        self, tokens: np.ndarray, lengths: np.ndarray, window: int, overlap: int
    ):
        doc_bounds = lengths_to_bounds(lengths)
        stride = window - overlap
        window_counts = np.maximum(-((overlap - lengths) // stride), 1)
        window_indices = concat_ranges(0, window_counts)
        self.owners = np.repeat(np.arange(len(lengths)), window_counts)
        self.scored_from = np.where(window_indices > 0, overlap, 0)
        self._starts = doc_bounds[self.owners] + window_indices * stride
        self._scored_until = doc_bounds[self.owners + 1] - self._starts
        self._columns = np.arange(window)
        padded_tokens = np.concatenate(
            [tokens[-1:], tokens, np.repeat(tokens[-1:], window)]
        )
        self._frames = np.lib.stride_tricks.sliding_window_view(
            padded_tokens, window + 1
        )

    def __len__(self) -> int:
        return len(self._starts)

    def batch(
        self, indices: np.ndarray | slice, prefix_len: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected windows' inputs, the flat indices of their scored positions, and the matching targets.

        Flat indices exclude the first `prefix_len` columns, which must be context-only in every selected window.
        """
        frames = self._frames[self._starts[indices]]
        columns = self._columns[prefix_len:]
        loss_mask = np.ones((len(frames), len(columns)), bool)
        starts = self.scored_from[indices]
        ends = self._scored_until[indices]
        partial_rows = np.flatnonzero((starts > prefix_len) | (ends <= columns[-1]))
        loss_mask[partial_rows] = (columns >= starts[partial_rows, None]) & (
            columns < ends[partial_rows, None]
        )
        scored = np.flatnonzero(loss_mask)
        return (
            frames[:, :-1].astype(np.intp),
            scored,
            _take_rows(frames[:, prefix_len + 1 :].ravel(), scored),
        )


class _MaskedAttention:
    """Causal attention over a slice of windows. Adds the trailing positions' context vectors to `hidden` in place."""

    def __init__(
        self,
        qkv: list[np.ndarray],
        causal_gate: np.ndarray,
        inputs: np.ndarray,
        hidden: np.ndarray,
    ):
        queries, keys, values = qkv
        self._queries = _take_rows(queries, inputs[:, -causal_gate.shape[1] :])
        self.keys = _take_rows(keys, inputs)
        self._values = _take_rows(values, inputs)
        self._bases = self._queries @ self.keys.mT
        self._bases += 1
        self._weights = weights = _approximate_exp(self._bases)
        weights *= causal_gate
        weights /= _broadcast_row_sums(weights)
        hidden += weights @ self._values

    def backward(self, grad_hidden: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the gradients with respect to each token's query, key and value, and to the log of the gate."""
        grad_scores = grad_hidden @ self._values.mT
        grad_scores -= _broadcast_row_sums(grad_scores * self._weights)
        grad_scores *= self._weights
        grad_log_gate = grad_scores.sum(axis=0)
        grad_scores /= self._bases
        grad_scores *= _POWER
        return [
            grad_scores @ self.keys,
            grad_scores.mT @ self._queries,
            self._weights.mT @ grad_hidden,
        ], grad_log_gate


class _HuffmanPaths:
    """The targets' paths through the Huffman tree, grouped by node and split into slices.

    Targets are sorted by leaf position, so each subtree maps to a contiguous row range. `nodes` holds the visited
    nodes. Each entry of `slices` pairs a list of segments, given as (index into `nodes`, target rows, slice rows),
    with the flat indices of the target branches within the slice.
    """

    def __init__(self, sorted_leaf_positions: np.ndarray, cuts: np.ndarray):
        run_offsets = run_bounds(sorted_leaf_positions).astype(np.int32)
        leaves = sorted_leaf_positions[run_offsets[:-1]]
        target_offsets = np.repeat(
            run_offsets, np.diff(leaves.astype(int), prepend=-1, append=cuts[-1, -1])
        )
        self.nodes = np.flatnonzero(
            _take_rows(target_offsets, cuts[:, -1])
            > _take_rows(target_offsets, cuts[:, 0])
        )
        branches = _take_rows(target_offsets, _take_rows(cuts, self.nodes))
        bounds = lengths_to_bounds(branches[:, -1] - branches[:, 0])
        slice_size = _VALUES_PER_SLICE // ARITY
        labels = np.repeat(
            np.tile(np.arange(ARITY, dtype=np.uint8), len(branches)),
            np.diff(branches).ravel(),
        )
        row_offsets = np.arange(0, slice_size * ARITY, ARITY)
        slice_starts = np.arange(0, bounds[-1], slice_size)
        edges = np.sort(np.concatenate([bounds, slice_starts]))
        edges = edges[run_bounds(edges)[:-1]]
        nodes = np.searchsorted(bounds, edges[:-1], "right") - 1
        rows = branches[nodes, 0] + edges[:-1] - bounds[nodes]
        slice_rows = edges[:-1] % slice_size
        counts = np.diff(edges)
        spans = (
            map(slice, starts.tolist(), (starts + counts).tolist())
            for starts in (rows, slice_rows)
        )
        segments = list(zip(nodes.tolist(), *spans))
        ends = np.searchsorted(edges, [*slice_starts, bounds[-1]]).tolist()
        self.slices = [
            (
                segments[start:end],
                row_offsets[: edges[end] - edges[start]]
                + labels[edges[start] : edges[end]],
            )
            for start, end in pairwise(ends)
        ]


class ForwardPass:
    """Forward pass over a `ContextWindows.batch`, giving `log_probabilities` and, if `prefix_len` is 0, `gradients`.

    With a single head, the key projection is fused into `query`, and the value projection into the context half
    of `hidden`. All projections then depend only on the token id, and are computed once per distinct id.
    """

    def __init__(
        self,
        parameters: Parameters,
        tree: Tree,
        inputs: np.ndarray,
        scored: np.ndarray,
        targets: np.ndarray,
        prefix_len: int = 0,
    ):
        (leaf_positions, cuts), window = tree, inputs.shape[1]
        self._ids, self._inputs = _unique_with_inverse(
            inputs, len(parameters["embedding"])
        )
        embeddings = parameters["embedding"].take(self._ids, axis=0)
        self._projections = [
            parameters["query"][0] / _POWER,
            *np.split(parameters["hidden"][0], 2),
        ]
        queries, residuals, values = (
            embeddings @ projection for projection in self._projections
        )
        self._distances = np.subtract.outer(
            np.arange(prefix_len, window), np.arange(window)
        )
        causal_gate = np.exp(parameters["distance"][0, self._distances]) * (
            self._distances >= 0
        )
        hidden = np.empty(
            (len(inputs), window - prefix_len, values.shape[1]), values.dtype
        )
        self._slices = []
        slice_size = max(_VALUES_PER_SLICE // window**2, 1)
        zeros = np.zeros_like(hidden[:slice_size])
        gates = np.tile(causal_gate, (len(zeros), 1, 1))
        qkv = [queries, embeddings, values]
        for start in range(0, len(inputs), slice_size):
            window_slice = slice(start, start + slice_size)
            pre_relu = _take_rows(residuals, self._inputs[window_slice, prefix_len:])
            self._keep(
                window_slice,
                _MaskedAttention(
                    qkv, gates[: len(pre_relu)], self._inputs[window_slice], pre_relu
                ),
            )
            # Fix the last hidden unit at 1 so its output weights act as biases.
            pre_relu[:, :, -1] = 1
            np.maximum(pre_relu, zeros[: len(pre_relu)], out=hidden[window_slice])
        leaf_positions = _take_rows(leaf_positions, targets)
        self._order = np.argsort(leaf_positions, kind="stable")
        self._rows = _take_rows(scored, self._order)
        self._hidden = _take_rows(_flatten_to_2d(hidden), self._rows)
        self._paths = _HuffmanPaths(_take_rows(leaf_positions, self._order), cuts)
        self._outputs = parameters["output"].take(self._paths.nodes, axis=0)

    @property
    def log_probabilities(self) -> np.ndarray:
        """The natural log probability of each target."""
        path_probs = np.ones(len(self._order))
        log_probs = np.empty(len(self._order))
        for segments, label_indices, _, exps in self._softmaxes():
            branch_probs = (
                _take_rows(exps.ravel(), label_indices)
                / (exps @ np.ones(ARITY, exps.dtype))
            ).astype(float)
            for _, rows, slice_rows in segments:
                path_probs[rows] *= branch_probs[slice_rows]
        log_probs[self._order] = np.log(path_probs)
        return log_probs

    def gradients(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return sparse gradients of the batch's negative log likelihood as (row indices, values) per parameter."""
        hidden = self._hidden
        # The extra last row stays zero and supplies the gradient for unscored positions.
        grad_hidden = np.zeros((len(hidden) + 1, hidden.shape[1]), hidden.dtype)
        grad_output = np.zeros_like(self._outputs)
        output_weights_t = self._outputs.mT.copy()
        output_weights_t[:, :, -1] = 0
        for segments, label_indices, bases, grad_logits in self._softmaxes():
            denominators = _broadcast_row_sums(grad_logits)
            np.subtract.at(
                grad_logits.ravel(),
                label_indices,
                _take_rows(denominators.ravel(), label_indices),
            )
            denominators *= bases
            grad_logits /= denominators
            # Only a slice's first node can have a partial gradient from an earlier slice.
            partial_grad = grad_output[segments[0][0]].copy()
            for node, rows, slice_rows in segments:
                grad = grad_logits[slice_rows]
                acc = grad_hidden[rows]
                hidden[rows].T.dot(grad, grad_output[node])
                acc += grad.dot(output_weights_t[node])
            grad_output[segments[0][0]] += partial_grad
        grad_hidden[:-1] *= hidden > 0

        row_map = np.full(self._inputs.size, len(hidden))
        row_map[self._rows] = np.arange(len(hidden))
        attention_grads = self._attention_gradients(
            grad_hidden, row_map.reshape(self._inputs.shape)
        )
        return {**attention_grads, "output": (self._paths.nodes, grad_output)}

    def _keep(self, window_slice: slice, attention: _MaskedAttention) -> None:
        self._slices.append((window_slice, attention))

    def _softmaxes(self) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each path slice with the bases and exponentials of all branch logits, using one matmul per segment."""
        hidden = self._hidden
        scaled_weights = self._outputs / _POWER
        scaled_weights[:, -1] += 1
        for segments, label_indices in self._paths.slices:
            bases = np.empty((len(label_indices), ARITY), hidden.dtype)
            for node, rows, slice_rows in segments:
                hidden[rows].dot(scaled_weights[node], bases[slice_rows])
            yield segments, label_indices, bases, _approximate_exp(bases)

    def _attention_gradients(
        self, grad_hidden: np.ndarray, row_map: np.ndarray
    ) -> dict[str, tuple[np.ndarray, ...]]:
        """Backpropagate the pre-ReLU gradient to the embeddings. `row_map` maps positions to rows of `grad_hidden`."""
        projections_t = [projection.T.copy() for projection in self._projections]
        weight_grads = grad_w_query, grad_w_residual, grad_w_value = [
            np.zeros_like(w) for w in self._projections
        ]
        grad_embedding = np.zeros(
            (len(self._ids), len(grad_w_query)), grad_hidden.dtype
        )
        grad_log_gate = np.zeros(self._distances.shape)
        for window_slice, attention in self._slices:
            grad_residual = _take_rows(grad_hidden, row_map[window_slice])
            (grad_query, grad_key, grad_value), slice_grad_log_gate = (
                attention.backward(grad_residual)
            )
            embeddings = _flatten_to_2d(attention.keys)
            grad_tokens = _flatten_to_2d(grad_key)
            for grad, projection_t, acc in zip(
                map(_flatten_to_2d, (grad_query, grad_residual, grad_value)),
                projections_t,
                weight_grads,
            ):
                acc += embeddings.T @ grad
                grad_tokens += grad @ projection_t
            _scatter_add_rows(grad_embedding, self._inputs[window_slice], grad_tokens)
            grad_log_gate += slice_grad_log_gate
        grad_bias = np.bincount(
            np.maximum(self._distances, 0).ravel(), grad_log_gate.ravel()
        ).astype(grad_hidden.dtype)
        first_row = np.zeros(1, np.intp)
        return {
            "embedding": (self._ids, grad_embedding),
            "query": (first_row, grad_w_query[None] / _POWER),
            "distance": (first_row, grad_bias[None]),
            "hidden": (
                first_row,
                np.concatenate([grad_w_residual, grad_w_value])[None],
            ),
        }


class ScoringPass(ForwardPass):
    """Inference-only forward pass. Discards each slice's activations so the next slice can reuse the memory."""

    def _keep(self, window_slice: slice, attention: _MaskedAttention) -> None:
        pass


def _take_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather rows by index. Indices must be in range; clip mode is used because it is faster than bounds checking."""
    return values.take(indices, axis=0, mode="clip")


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _broadcast_row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums in the input's shape. For short rows, a matmul with ones is faster than broadcasting `sum`."""
    row_length = values.shape[-1]
    return (
        _flatten_to_2d(values) @ np.ones((row_length, row_length), values.dtype)
    ).reshape(values.shape)


def _approximate_exp(bases: np.ndarray) -> np.ndarray:
    """Approximate `exp(logit)` from bases of the form `1 + logit / _POWER`, clipping at the logit limit.

    Gradients are divided by the bases, so out-of-range bases are set to infinity in place to zero their gradients.
    Otherwise, a clipped logit would grow in magnitude at every step until training diverges.
    """
    min_base = 1 - _LOGIT_LIMIT / _POWER
    max_base = 1 + _LOGIT_LIMIT / _POWER
    clipped = bases
    if bases.min() < min_base or bases.max() > max_base:
        clipped = bases.clip(min_base, max_base)
        np.copyto(bases, np.inf, where=clipped != bases)
    exps = np.square(clipped)
    for _ in range(_SQUARINGS - 1):
        np.square(exps, exps)
    return exps


def _unique_with_inverse(
    ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the inverse indices that reconstruct `ids` from them."""
    is_present = np.zeros(vocab_size, bool)
    is_present[ids.ravel()] = True
    unique_ids = np.flatnonzero(is_present)
    id_to_index = np.empty(vocab_size, np.intp)
    id_to_index[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, _take_rows(id_to_index, ids)


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add `rows` to `totals` in place at the given row indices.

    If the row width is even, pairs of elements are viewed as complex numbers to halve the `np.add.at` iterations.
    """
    view_dtype = (
        totals.dtype if totals.shape[1] % 2 else np.result_type(totals.dtype, 1j)
    )
    flat_indices = (
        np.arange(totals.view(view_dtype).size)
        .reshape(len(totals), -1)
        .take(indices, axis=0)
    )
    np.add.at(
        totals.ravel().view(view_dtype),
        flat_indices.ravel(),
        rows.ravel().view(view_dtype),
    )
