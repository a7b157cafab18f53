"""Self-join 64-bit fingerprints on Hamming distance by traversing pairs of binary trie nodes.

The traversal descends two nodes at a time, counts the mismatched bits in their paths, and prunes the pair once
it exceeds the mismatch budget. The budget grows with depth: split the bits into `distance + 1` blocks. If two
fingerprints differ in at most `distance` bits, then in some cyclic rotation of the blocks, the first `j` blocks
contain fewer than `j` mismatches, for every `j`. One trie per rotation therefore finds all pairs, while the
dense upper levels of each trie allow very few mismatches.

Spark expands node pairs until they fit in a single task; each task then finishes the traversal locally.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.llm.corpus import compute_task_count
from riskloom.llm.words import lengths_to_bounds, run_bounds, segment_sums
from riskloom.operators.relational import union_by_name
from riskloom.sources.scratch import Scratch

_FINGERPRINT_BITS = 64
_BITS_PER_SHUFFLE = 4
_PAIRS_PER_STEP = 1 << 16

# A node pair is keyed by its trie, its depth, the path of its lower node, and the XOR of the two paths.
_NODE_PAIR_KEYS = ["trie", "depth", "path", "flips"]


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, rows_per_task: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`node` > `root`) with the same connected components as all pairs within `distance` bits.

    `fingerprints` has one row per distinct `fingerprint`, with a unique `node`. Each task returns a spanning
    forest of the pairs it finds, so the edge count of a dense cluster is linear in its size.
    """
    if not 0 <= distance < _FINGERPRINT_BITS or rows_per_task < 2:
        raise ValueError(
            f"the distance must be below {_FINGERPRINT_BITS}, and a task must take at least two fingerprints"
        )
    shifts = [
        _FINGERPRINT_BITS * block // (distance + 1) for block in range(distance + 1)
    ]
    rotations = (
        f"shiftleft(fingerprint, {shift}) | shiftrightunsigned(fingerprint, {_FINGERPRINT_BITS - shift})"
        for shift in shifts
    )
    members = fingerprints.selectExpr(
        "node",
        f"posexplode(array({', '.join(rotations)})) AS (trie, key)",
        "0L AS flips",
    )
    depth = _FINGERPRINT_BITS // (distance + 1)
    levels = []
    while True:
        levels.append(_prune_node_pairs(members, depth, scratch))
        oversized_pairs = levels[-1].filter(f"pair_rows > {rows_per_task}")
        if oversized_pairs.isEmpty():
            break
        stride = min(_BITS_PER_SHUFFLE, _FINGERPRINT_BITS - depth)
        depth += stride
        child_flips = f"sequence(shiftleft(flips, {stride}), shiftleft(flips, {stride}) + {2**stride - 1})"
        members = oversized_pairs.selectExpr(
            "node", "trie", "key", f"explode({child_flips}) AS flips"
        )
        members = members.filter(
            f"bit_count(flips) <= {_mismatch_budget(depth, distance)}"
        )

    def build_task_edges(table: pa.Table) -> pa.Table:
        return _build_spanning_forest(table, distance)

    task_sized_pairs = (
        union_by_name(levels).filter(f"pair_rows <= {rows_per_task}").drop("pair_rows")
    )
    n_tasks = compute_task_count(
        task_sized_pairs.sparkSession, task_sized_pairs.count(), rows_per_task
    )
    by_task = task_sized_pairs.selectExpr(
        "*", f"pmod(xxhash64({', '.join(_NODE_PAIR_KEYS)}), {n_tasks}) AS task"
    ).groupBy("task")
    return by_task.applyInArrow(build_task_edges, "node long, root long")


def _mismatch_budget(depth: int, distance: int) -> int:
    """Return the number of mismatches allowed in the first `depth` bits of two paths."""
    return (depth * (distance + 1) - 1) // _FINGERPRINT_BITS


def _prune_node_pairs(members: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Keep the rows whose node pair at `depth` has fingerprints to compare, adding its row count as `pair_rows`."""
    key_prefix = f"shiftrightunsigned(key, {_FINGERPRINT_BITS - depth})"
    keyed_members = members.selectExpr(
        "*",
        f"{depth} AS depth",
        f"least({key_prefix}, {key_prefix} ^ flips) AS path",
        f"{key_prefix} > ({key_prefix} ^ flips) AS is_upper",
    )
    pair_sizes = keyed_members.groupBy(*_NODE_PAIR_KEYS).agg(
        *aliased_columns(pair_rows="count(*)", upper_rows="count_if(is_upper)")
    )
    candidate_pairs = pair_sizes.filter(
        "if(flips = 0, pair_rows > 1, upper_rows BETWEEN 1 AND pair_rows - 1)"
    ).drop("upper_rows")
    return scratch.store(
        keyed_members.join(scratch.store(candidate_pairs), _NODE_PAIR_KEYS)
    )


def _build_spanning_forest(table: pa.Table, distance: int) -> pa.Table:
    """Build a spanning forest from one task's node pairs. Sorting by key makes each trie node a row range."""
    pair_columns = np.stack([table[name].to_numpy() for name in _NODE_PAIR_KEYS])
    keys = table["key"].to_numpy().view(np.uint64)
    is_upper = table["is_upper"].to_numpy()
    order = np.lexsort([keys, is_upper, *pair_columns])
    pair_columns = pair_columns[:, order]
    bounds = run_bounds(
        lengths_to_bounds((pair_columns[:, 1:] != pair_columns[:, :-1]).any(axis=0))
    )
    starts, ends = bounds[:-1], bounds[1:]
    split_points = ends - segment_sums(is_upper[order], bounds)
    _, depths, _, flips = pair_columns[:, starts]
    mismatches = np.bitwise_count(flips.view(np.uint64))
    pairs = np.stack(
        [
            starts,
            split_points,
            np.where(flips == 0, starts, split_points),
            ends,
            mismatches,
        ]
    ).astype(np.int32)
    components = _traverse(
        keys[order],
        [(int(depth), pairs[:, depths == depth]) for depth in np.unique(depths)],
        distance,
    )

    nodes = table["node"].to_numpy()[order]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, components, nodes)
    is_non_root = nodes != min_nodes[components]
    return pa.table(
        {"node": nodes[is_non_root], "root": min_nodes[components][is_non_root]}
    )


def _traverse(
    keys: np.ndarray, stack: list[tuple[int, np.ndarray]], distance: int
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component.

    `stack` holds node pairs by depth, one per array column: both nodes' row ranges and the mismatch count so
    far. Traversing depth-first in bounded batches limits memory use and allows pruning of pairs whose
    fingerprints are already all connected by earlier edges.
    """
    components = run_ids = np.arange(len(keys))
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack.append((depth, pairs[:, _PAIRS_PER_STEP:]))
            pairs = pairs[:, :_PAIRS_PER_STEP]
        low, low_end, high, high_end, _ = pairs
        is_disconnected = components[low] != components[high]
        spans_components = (run_ids[low] != run_ids[low_end - 1]) | (
            run_ids[high] != run_ids[high_end - 1]
        )
        is_leaf_pair = (low_end - low == 1) & (high_end - high == 1)
        is_new_edge = (
            is_disconnected
            & is_leaf_pair
            & (np.bitwise_count(keys[low] ^ keys[high]) <= distance)
        )
        if is_new_edge.any():
            components = _union_components(
                components, low[is_new_edge], high[is_new_edge]
            )
            run_ids = lengths_to_bounds(components[1:] != components[:-1])
        pairs_to_expand = pairs[:, (is_disconnected | spans_components) & ~is_leaf_pair]
        if pairs_to_expand.size:
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        keys,
                        pairs_to_expand,
                        depth,
                        _mismatch_budget(depth + 1, distance),
                    ),
                )
            )
    return components


def _expand_child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes within the mismatch budget, excluding symmetric duplicates."""
    cumulative_ones = lengths_to_bounds(
        (keys >> (_FINGERPRINT_BITS - 1 - depth)) & 1 == 1
    ).astype(np.int32)
    low, low_end, high, high_end, mismatches = pairs
    low_bounds = (
        low,
        low_end - (cumulative_ones[low_end] - cumulative_ones[low]),
        low_end,
    )
    high_bounds = (
        high,
        high_end - (cumulative_ones[high_end] - cumulative_ones[high]),
        high_end,
    )
    child_pairs = []
    for low_bit in (0, 1):
        for high_bit in (0, 1):
            ranges = (
                *low_bounds[low_bit : low_bit + 2],
                *high_bounds[high_bit : high_bit + 2],
            )
            child = np.stack([*ranges, mismatches + (low_bit ^ high_bit)])
            is_duplicate = (low == high) & (low_bit > high_bit)
            child_pairs.append(
                child[
                    :,
                    (child[0] < child[1])
                    & (child[2] < child[3])
                    & (child[4] <= budget)
                    & ~is_duplicate,
                ]
            )
    return np.concatenate(child_pairs, axis=1)


def _union_components(
    components: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each `src`, `dst` row pair, labelling components by their smallest row index."""
    components = components.copy()
    while (components[src] != components[dst]).any():
        np.minimum.at(
            components,
            np.maximum(components[src], components[dst]),
            np.minimum(components[src], components[dst]),
        )
        while (components != components[components]).any():
            components = components[components]
    return components
