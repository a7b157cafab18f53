import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.components import find_connected_components
from riskloom.llm.hamming_trie import find_spanning_edges
from riskloom.llm.queries import read_table, simhash_groups
from riskloom.llm.simhash import find_near_duplicates
from riskloom.sources.scratch import Scratch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    with_dirty_data,
    table,
)
from tests.support import collect_sorted


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def smallest_reachable(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def cluster_by_brute_force(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return smallest_reachable(len(fingerprints), edges)


def test_sample_corpus_clusters_match_brute_force(spark, tiny_tables):
    fingerprints = [
        reference_simhash(text)
        for _, text in collect_sorted(
            read_table(spark, tiny_tables, "documents"), "doc_id", "text"
        )
    ]
    expected = zip(
        range(len(fingerprints)),
        (f"{value:016x}" for value in fingerprints),
        cluster_by_brute_force(fingerprints, 4),
    )
    assert collect_sorted(simhash_groups(spark, tiny_tables)) == list(expected)


def test_handles_edge_case_texts_and_dirty_data(spark):
    long_doc = generate_words(0, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        " A\tb\n\nC d e ",
        " ".join(long_doc),
        " ".join(long_doc[1:]),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            map(signed, fingerprints),
            cluster_by_brute_force(fingerprints, 4),
        )
    )
    assert (
        collect_sorted(find_near_duplicates(with_dirty_data(make_corpus(spark, texts))))
        == expected
    )
    assert [group for _, _, group in expected] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        3,
        9,
        9,
        11,
        11,
    ]
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "task_rows"),
    [(4, 10_000), (4, 60), (7, 10_000), (1, 10_000), (0, 10_000)],
)
def test_trie_clusters_match_brute_force_even_when_oversized_nodes_are_split(
    spark, distance, task_rows
):
    rng, fingerprints = random.Random(distance), set()
    for i in range(300):
        # A third of the fingerprints share their first 28 bits.
        base = rng.getrandbits(64) if i % 3 else 0xFEDCBA9 << 36 | rng.getrandbits(36)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), distance + i % 2)),
        }
    fingerprints = sorted(fingerprints)
    nodes_df = table(
        spark, "node long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    with Scratch(spark) as scratch:
        edges = collect_sorted(
            find_spanning_edges(nodes_df, distance, task_rows, scratch)
        )
    assert smallest_reachable(len(fingerprints), edges) == cluster_by_brute_force(
        fingerprints, distance
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    nodes_df = spark.range(4096).selectExpr("id AS node", "id AS fingerprint")
    with Scratch(spark) as scratch:
        edges = collect_sorted(find_spanning_edges(nodes_df, 4, 5000, scratch))
    assert set(smallest_reachable(4096, edges)) == {0} and len(edges) < 5 * 4096


def test_connected_components_merge_transitively(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (40, 35),
        (40, 36),
        (40, 35),
    ]
    with Scratch(spark) as scratch:
        roots = collect_sorted(
            find_connected_components(
                table(spark, "node long, root long", edges), scratch
            )
        )
    assert roots == [(node, 0) for node in range(1, 30)] + [(36, 35), (40, 35)]
