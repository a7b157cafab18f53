import math
import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm.hypergeometric import (
    sample_multivariate_hypergeometric,
    split_among_shards,
)
from riskloom.llm.mixing import MixOptions, materialize_mix, plan_mix
from riskloom.llm.queries import assign_round_robin_weights, source_mix
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    table,
    split_words,
)
from tests.support import collect_sorted


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source])
                for source in sources
            }
        capped |= newly_capped


def assert_meets_targets(usage, texts, sources):
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    assert len(usage) == len(texts)
    for doc_id, row in usage.items():
        source = sources[doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(texts[doc_id])),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )
        sampled_words[source] += row.taken
        truncated_docs[source] += row.taken % max(row.size, 1) > 0
    assert all(
        abs(sampled_words[source] - target) <= 1 and truncated_docs[source] <= 1
        for source, target in targets.items()
    )


def test_sample_corpus_mix_meets_source_targets(spark, small_tables, sample_documents):
    columns = sample_documents.sort_by("doc_id").to_pydict()
    assert_meets_targets(
        index_by_id(source_mix(spark, small_tables)), columns["text"], columns["source"]
    )


def test_skewed_dirty_corpus_mixes_deterministically_into_balanced_shards(spark):
    rng = random.Random(0)
    options = MixOptions(block_words=40, blocks_per_shard=50)
    texts = (
        [" ".join(generate_words(seed, rng.randrange(1, 20))) for seed in range(1500)]
        + EDGE_CASE_TEXTS
        + [""]
    )
    sources = rng.choices(
        ["big", "Tiny", "é", "mid", None], [60, 1, 5, 25, 9], k=len(texts) - 1
    ) + ["hollow"]
    docs = make_corpus(spark, texts, sources=sources)
    mix = plan_mix(with_dirty_data(docs), assign_round_robin_weights(docs), options)
    assert_meets_targets(index_by_id(mix.usage()), texts, sources)
    assert collect_sorted(mix.draws) == collect_sorted(
        plan_mix(docs.repartition(3), assign_round_robin_weights(docs), options).draws
    )

    shards = defaultdict(list)
    for row in materialize_mix(with_dirty_data(docs), mix, "source").collect():
        assert split_words(row.text) == split_words(texts[row.doc_id])[: row.words]
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(8))
    for rows in (shards[shard] for shard in range(7)):
        assert [row.position for row in rows] == list(range(len(rows)))
        assert sum(row.words for row in rows) == pytest.approx(2000, rel=0.1)
        assert (
            sum(
                previous.source != current.source
                for previous, current in zip(rows, rows[1:])
            )
            > len(rows) / 2
        )


def test_excludes_zero_or_missing_weight_sources_even_when_others_are_exhausted(spark):
    docs = make_corpus(
        spark,
        [generate_words(0, 10), generate_words(1, 30_000), generate_words(2, 10)],
        sources=["a", "unlisted", "zero"],
    )
    weights = table(
        spark,
        "source string, weight double",
        [("a", 1.0), ("a", None), ("zero", 0.0), ("absent", 9.0)],
    )
    assert collect_sorted(
        plan_mix(docs, weights).usage(), "doc_id", "target", "taken"
    ) == [(0, 30, 30), (1, 0, 0), (2, 0, 0)]


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    quotas, trials = (3, 0, 5, 4), 6000
    draws = (
        spark.range(trials)
        .selectExpr(
            sample_multivariate_hypergeometric("array(3L, 0L, 5L, 4L)", "6L", "id")
        )
        .collect()
    )
    for counts, observed in Counter(tuple(counts) for (counts,) in draws).items():
        expected = trials * math.prod(map(math.comb, quotas, counts)) / math.comb(12, 6)
        assert sum(counts) == 6 and abs(observed - expected) < 4 * math.sqrt(expected)
    large_draw_expr = sample_multivariate_hypergeometric(
        "array(30000L, 70000L)", "50000L", "id"
    )
    mean, variance = (
        spark.range(400)
        .selectExpr(f"{large_draw_expr}[0] AS x")
        .selectExpr("avg(x)", "variance(x)")
        .first()
    )
    assert mean == pytest.approx(15_000, abs=15) and variance == pytest.approx(
        50_000 * 0.3 * 0.7 / 2, rel=0.25
    )


def test_split_fills_shards_and_meets_quotas_with_disjoint_ranges(spark):
    root_df = spark.sql("SELECT array(700L, 1L, 302L) AS quotas")
    shards = collect_sorted(split_among_shards(root_df, 1003, 10, 0))
    expected_offsets = [0, 0, 0]
    assert [(shard, sum(quotas)) for shard, quotas, _ in shards] == [
        *((shard, 10) for shard in range(100)),
        (100, 3),
    ]
    for _, quotas, offsets in shards:
        assert offsets == expected_offsets
        expected_offsets = [offset + quota for offset, quota in zip(offsets, quotas)]
    assert expected_offsets == [700, 1, 302]
