import math
import random

import pytest

from riskloom.llm.binomial import clopper_pearson_upper_bound
from riskloom.llm.quality_rules import RiskControl, apply_quality_rules
from riskloom.llm.queries import quality_rule_verdicts
from riskloom.llm.statements import TEXT_STATISTICS_SQL
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    run_sql,
    table,
)
from tests.support import assert_same_rows, collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"


def binomial_cdf(events, trials, rate):
    log_p, log_q = math.log(rate), math.log1p(-rate)
    return sum(
        math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
        for k in range(events + 1)
    )


def test_binomial_cdf_at_clopper_pearson_bound_equals_alpha(spark):
    cases = [
        (0, 1),
        (0, 300),
        (3, 19),
        (20, 41),
        (21, 1000),
        (700, 9000),
        (5, 5),
        (0, 0),
    ]
    bounds = collect_sorted(
        table(spark, "k long, n long", cases),
        "k",
        "n",
        clopper_pearson_upper_bound("k", "n", "0.0125D"),
    )
    for events, trials, bound in bounds:
        assert (
            bound == 1
            if events == trials
            else binomial_cdf(events, trials, bound) == pytest.approx(0.0125, rel=1e-6)
        )


def test_sample_corpus_statistics_match_reference_sql(
    spark, small_tables, sample_documents
):
    verdicts = quality_rule_verdicts(spark, small_tables)
    assert_same_rows(
        verdicts.drop("kept", "broken_rules"),
        run_sql(TEXT_STATISTICS_SQL, sample_documents),
    )
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_base_rules_handle_boundaries_and_edge_cases_without_labels(spark):
    phrase = generate_words(0, 5)
    boundary_texts = [
        generate_words(1, 9),
        generate_words(1, 10),
        phrase + generate_words(2, 40) + phrase,
        phrase + generate_words(2, 39) + phrase,
    ]
    docs = make_corpus(
        spark,
        [
            *boundary_texts,
            "a a a a a a",
            "x|y\n \nx|y\n \nx|y\r\nx|y",
            generate_words(3, 3000) * 2,
            *EDGE_CASE_TEXTS,
        ],
    )
    verdicts = apply_quality_rules(
        with_dirty_data(docs), table(spark, LABELS_SCHEMA, [])
    ).verdicts
    expected = run_sql(TEXT_STATISTICS_SQL, docs.toArrow())
    assert_same_rows(verdicts.select(expected.column_names), expected)
    actual = index_by_id(verdicts)
    assert [doc_id for doc_id, row in sorted(actual.items()) if row.kept] == [1, 2]
    assert (actual[4].n_repeat_words, actual[5].n_dup_lines, actual[5].n_symbols) == (
        6,
        2,
        4,
    )
    assert (
        apply_quality_rules(
            make_corpus(spark, []), table(spark, LABELS_SCHEMA, [])
        ).verdicts.collect()
        == []
    )


def test_per_stratum_cutoffs_bound_false_rejection_rate_on_unlabelled_documents(spark):
    rng = random.Random(0)
    doc_profiles = (
        [("prose", 1, 1)] * 8 + [("prose", 0, 14), (None, 0, 75)] + [(None, 1, 14)] * 8
    )
    rows = (
        rng.choices(doc_profiles, k=3000)
        + [("rare", 1, 1)] * 12
        + [("rare", 0, 75)] * 4
    )
    symbol_runs = [
        "#" * rng.randint(num_symbols * 2 // 3, num_symbols * 4 // 3)
        for *_, num_symbols in rows
    ]
    texts = [
        [*generate_words(doc_id, 30), symbol_run]
        for doc_id, symbol_run in enumerate(symbol_runs)
    ]
    labels = [(n, quality) for n, (_, quality, _) in enumerate(rows) if n >= 1500] + [
        (0, None),
        (None, 1),
    ]
    control = RiskControl(max_false_rejection=0.05)
    docs = make_corpus(spark, texts, [stratum for stratum, *_ in rows])
    results = apply_quality_rules(
        docs, table(spark, LABELS_SCHEMA, labels * 2), control=control
    )
    actual = index_by_id(results.verdicts)
    cutoffs = {row.stratum: row for row in results.cutoffs.collect()}
    assert set(cutoffs) == {"prose", None} and all(
        actual[doc_id].kept for doc_id in range(3000, len(rows))
    )
    for stratum, cutoff in cutoffs.items():
        good_kept_flags, bad_kept_flags = (
            [actual[n].kept for n in range(1500) if rows[n][:2] == (stratum, label)]
            for label in (1, 0)
        )
        assert (
            sum(good_kept_flags) >= 0.95 * len(good_kept_flags)
            and not any(bad_kept_flags)
            and cutoff.risk_bound <= 0.05
        )
        assert binomial_cdf(
            cutoff.good_rejected, cutoff.good_docs, cutoff.risk_bound
        ) == pytest.approx(0.05 / 3)
