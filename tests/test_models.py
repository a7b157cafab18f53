"""Validate estimates and fitted models against closed-form solutions and held-out years."""

import numpy as np
import pandas as pd
import pytest

from riskloom.analytics.closure_propensity import predict_recoding_probabilities
from riskloom.analytics.coding_intensity import fit_provider_effects
from riskloom.analytics.cohorts import cluster_condition_cohorts
from riskloom.analytics.hcc_suggestions import suggest_hccs
from riskloom.operators.relational import create_literal_df
from riskloom.queries import models
from tests.support import collect_by_person, collect_sorted

MEMBER_KEY = ["person_id", "payer", "data_source"]


def make_single_plan_df(spark, schema: str, rows):
    return create_literal_df(spark, schema, rows).selectExpr(
        "*", "'plan' AS payer", "'feed' AS data_source"
    )


def make_hcc_sets(spark, rows):
    """Build a DataFrame of HCC sets from (person ID, payment year, space-separated HCCs) tuples."""
    df = make_single_plan_df(
        spark, "person_id string, payment_year int, text string", rows
    )
    return df.selectExpr("*", "split(text, ' ') AS hcc_codes")


def get_year_end_hcc_sets(engine, collection_year: int) -> dict[tuple, set[str]]:
    year_end_hccs = (
        engine.result("december_v28_hccs")
        .to_pandas()
        .query(f"collection_year == {collection_year}")
    )
    return year_end_hccs.groupby(MEMBER_KEY).hcc_code.agg(set).to_dict()


def solve_exact_provider_effects(examples: pd.DataFrame) -> pd.Series:
    provider_dummies = pd.get_dummies(examples.rendering_npi, dtype=float)
    design_matrix = np.hstack(
        [
            provider_dummies,
            pd.get_dummies(examples.groupby(MEMBER_KEY).ngroup(), dtype=float),
        ]
    )
    centered_target = (examples.hccs - examples.hccs.mean()).to_numpy()
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ centered_target,
    )
    return pd.Series(effects[: provider_dummies.shape[1]], provider_dummies.columns)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_provider_effects_match_exact_ridge_solution(spark, sql_engine, small_tables):
    examples = sql_engine(small_tables).result("provider_examples").to_pandas()
    fitted = (
        models.provider_coding_intensity(spark, small_tables)
        .toPandas()
        .set_index("rendering_npi")
        .sort_index()
    )
    assert fitted.claims.to_dict() == examples.rendering_npi.value_counts().to_dict()
    assert np.allclose(fitted.mean_hccs, examples.groupby("rendering_npi").hccs.mean())
    assert np.allclose(
        fitted.effect, solve_exact_provider_effects(examples), rtol=0, atol=0.005
    )


def test_provider_effects_converge_with_nearly_collinear_member_and_provider(spark):
    visits = [
        ("hot", "only", 6, 3000),
        ("hot", "other", 5, 2),
        ("b", "other", 0, 2000),
        ("c", "rare", 1, 1),
    ]
    examples_df = make_single_plan_df(
        spark, "person_id string, rendering_npi string, hccs int, copies int", visits
    )
    examples_df = examples_df.selectExpr("*", "explode(sequence(1, copies))")
    fitted = (
        fit_provider_effects(examples_df)
        .toPandas()
        .set_index("rendering_npi")
        .sort_index()
    )
    assert np.allclose(
        fitted.effect,
        solve_exact_provider_effects(examples_df.toPandas()),
        rtol=0,
        atol=0.005,
    )


def test_cost_coefficients_match_exact_ridge_solution(spark, sql_engine, small_tables):
    examples = sql_engine(small_tables).result("cost_examples").to_pandas()
    design_matrix = examples.terms.str.join("|").str.get_dummies()
    weighted_transpose = design_matrix.to_numpy().T * examples.weight.to_numpy()
    target = examples.cost / np.average(examples.cost, weights=examples.weight)
    expected = np.linalg.solve(
        weighted_transpose @ design_matrix.to_numpy() + np.eye(design_matrix.shape[1]),
        weighted_transpose @ target,
    )
    fitted = (
        models.cost_model_recalibration(spark, small_tables)
        .toPandas()
        .set_index("term")
    )
    assert fitted.examples.to_dict() == design_matrix.sum().to_dict()
    assert np.allclose(fitted.coefficient[design_matrix.columns], expected)


def test_closure_propensity_auc_and_calibration_on_held_out_year(
    spark, sql_engine, small_tables
):
    cases = sql_engine(small_tables).result("recoding_cases").to_pandas()
    held_out = cases.query("collection_year == 2024")
    scored = (
        models.gap_closure_propensity(spark, small_tables)
        .toPandas()
        .merge(held_out, how="outer")
    )
    assert len(scored) == len(held_out) >= 400
    assert scored.probability.between(0, 1).all()
    baseline_auc = compute_roc_auc(scored.visits, scored.recoded)
    assert compute_roc_auc(scored.probability, scored.recoded) >= baseline_auc - 0.03
    assert scored.probability.mean() == pytest.approx(
        cases.query("collection_year == 2023").recoded.mean(), abs=0.1
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], 0.5), ([("a", 2023, True)], 1.0)]
)
def test_closure_propensity_falls_back_to_constant_without_both_classes(
    spark, training, expected
):
    rows = [*training, ("b", 2024, False)]
    cases_df = make_single_plan_df(
        spark, "person_id string, collection_year int, recoded boolean", rows
    )
    cases_df = cases_df.selectExpr(
        "*", "'1' AS hcc_code", "0D AS log_visits", "0D AS share_of_year"
    )
    assert collect_sorted(
        predict_recoding_probabilities(cases_df, 2023, 2024), "person_id", "probability"
    ) == [("b", expected)]


def test_suggestions_outperform_popularity_baseline_on_held_out_year(
    spark, sql_engine, medium_tables
):
    known_hccs, held_out_hccs = (
        get_year_end_hcc_sets(sql_engine(medium_tables), year) for year in (2024, 2025)
    )
    member_counts = pd.Series(
        [hcc for hccs in known_hccs.values() for hcc in hccs]
    ).value_counts()
    ranked_hccs = sorted(
        member_counts.index, key=lambda hcc: (-member_counts[hcc], hcc)
    )
    baseline = {
        member: [hcc for hcc in ranked_hccs if hcc not in member_hccs][:3]
        for member, member_hccs in known_hccs.items()
    }

    member_groups = (
        models.next_hcc_suggestions(spark, medium_tables)
        .toPandas()
        .sort_values("list_rank")
        .groupby(MEMBER_KEY)
    )
    suggested_hccs = member_groups.hcc_code.agg(set).to_dict()
    assert suggested_hccs.keys() == known_hccs.keys()
    assert all(
        len(hccs) == 3 and hccs <= set(ranked_hccs) - known_hccs[member]
        for member, hccs in suggested_hccs.items()
    )
    assert set(member_groups.list_rank.agg(tuple)) == {(1, 2, 3)}
    assert member_groups.score.is_monotonic_decreasing.all()

    def count_hits(suggestions: dict) -> int:
        return sum(
            len(held_out_hccs.get(member, set()).intersection(hccs))
            for member, hccs in suggestions.items()
        )

    assert count_hits(suggested_hccs) > 1.5 * count_hits(baseline)


def test_suggestions_are_limited_to_available_candidates(spark):
    hcc_sets_df = make_hcc_sets(
        spark,
        [
            ("all", 2025, "1 2"),
            ("one", 2025, "1"),
            ("one", 2024, "9"),
            ("gone", 2024, "2 8"),
        ],
    )
    assert collect_by_person(
        suggest_hccs(hcc_sets_df, 2025), "list_rank", "hcc_code"
    ) == {"one": [(1, "2")]}


def test_cohorts_converge_with_lower_inertia_than_single_cluster(
    spark, sql_engine, small_tables
):
    hcc_sets = get_year_end_hcc_sets(sql_engine(small_tables), 2025)
    cohorts = (
        models.member_condition_cohorts(spark, small_tables)
        .toPandas()
        .set_index(MEMBER_KEY)
    )
    assert sorted(cohorts.index) == sorted(hcc_sets)
    vectors = pd.Series(
        ["|".join(hcc_sets[member]) for member in cohorts.index]
    ).str.get_dummies()
    centroids = vectors.groupby(cohorts.cohort.to_numpy()).mean()
    sq_distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(vectors)), centroids.index.get_indexer(cohorts.cohort)
    ]
    assert set(centroids.index) <= set(range(8))
    assert list(cohorts.hcc_count) == list(vectors.sum(axis=1))
    assert np.allclose(cohorts.squared_distance, assigned_sq_distances)
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.92 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("texts", [["1"], ["1 2", "2 1", "3"]])
def test_one_cohort_per_distinct_hcc_set_when_fewer_sets_than_clusters(spark, texts):
    cohorts_df = cluster_condition_cohorts(
        make_hcc_sets(
            spark, [(f"p{index}", 2026, text) for index, text in enumerate(texts)]
        )
    )
    assignments = collect_sorted(cohorts_df, "cohort", "squared_distance")
    assert len({cohort for cohort, _ in assignments}) == len(
        {frozenset(text.split()) for text in texts}
    )
    assert [distance for _, distance in assignments] == [0] * len(texts)
