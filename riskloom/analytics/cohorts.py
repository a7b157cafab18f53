"""Cluster members with similar HCCs into cohorts for care programs.

Uses k-means on binary vectors. Centroids are initialized from the highest-variance HCCs rather than
from random members, so results are deterministic and no cohort is wasted on a single outlier.
Each centroid update is one aggregation that collects only a count per cohort and HCC to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from riskloom.analytics.terms import collect_vocabulary
from riskloom.domain import MEMBER_KEYS
from riskloom.functions.columns import sql_literal, sql_literals, aliased_columns
from riskloom.sources.scratch import checkpoint_df

# Treat distances within this tolerance as tied, so floating-point error cannot prevent convergence.
_TIE_TOLERANCE = 1e-9


def cluster_condition_cohorts(
    hcc_sets: DataFrame, num_cohorts: int = 8, tolerance: float = 0.002
) -> DataFrame:
    """Return each member's `cohort` and the `squared_distance` from their HCC vector to its centroid.

    Iterates until the fraction of members closer to another cohort's centroid is at most `tolerance`.
    Every iteration until then reduces the total distance, so convergence is guaranteed.
    """
    members = checkpoint_df(hcc_sets.selectExpr(*MEMBER_KEYS, "hcc_codes"))
    vocabulary = collect_vocabulary(members, "hcc_codes")
    if not vocabulary:
        return members.selectExpr(
            *MEMBER_KEYS, "0 AS hcc_count", "0 AS cohort", "0D AS squared_distance"
        )

    hcc_indices = f"transform(hcc_codes, code -> int(array_position(array({sql_literals(vocabulary)}), code)) - 1)"
    members = members.selectExpr(*MEMBER_KEYS, f"sort_array({hcc_indices}) AS held")
    profiles = checkpoint_df(
        members.groupBy("held").agg(*aliased_columns(weight="count(*)"))
    )

    (prevalence,) = _compute_centroids(
        profiles.selectExpr("*", "0 AS cohort"), np.zeros((1, len(vocabulary)))
    )
    seed_indices = [
        index
        for index in np.argsort(-prevalence * (1 - prevalence), kind="stable")
        if prevalence[index] < 1
    ]
    centroids = np.vstack(
        [
            np.zeros(len(vocabulary)),
            np.eye(len(vocabulary))[seed_indices[: num_cohorts - 1][::-1]],
        ]
    )
    reassignment_rate = f"sum(if(array_min(distances) < distances[cohort] - {sql_literal(_TIE_TOLERANCE)}, weight, 0)) / sum(weight)"
    while True:
        previous_centroids = centroids
        centroids = _compute_centroids(
            _with_nearest_centroid(profiles, centroids), centroids
        )
        if (
            _with_centroid_distances(
                _with_nearest_centroid(profiles, previous_centroids), centroids
            )
            .selectExpr(reassignment_rate)
            .first()[0]
            <= tolerance
        ):
            return _with_centroid_distances(
                _with_nearest_centroid(members, previous_centroids), centroids
            ).selectExpr(
                *MEMBER_KEYS,
                "size(held) AS hcc_count",
                "cohort",
                "greatest(distances[cohort], 0D) AS squared_distance",
            )


def _with_centroid_distances(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the squared distance to each centroid: its squared norm, plus 1 - 2 * centroid[hcc] for each HCC present."""
    distance_exprs = ", ".join(
        f"aggregate(held, {sql_literal(float(centroid @ centroid))}, "
        f"(total, hcc) -> total + array({sql_literals((1 - 2 * centroid).tolist())})[hcc])"
        for centroid in centroids
    )
    return df.selectExpr("*", f"array({distance_exprs}) AS distances")


def _with_nearest_centroid(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    cohort_expr = "int(array_position(distances, array_min(distances))) - 1 AS cohort"
    return _with_centroid_distances(df, centroids).selectExpr(*df.columns, cohort_expr)


def _compute_centroids(
    profiles: DataFrame, previous_centroids: np.ndarray
) -> np.ndarray:
    """Compute the prevalence of each HCC within each cohort. An empty cohort keeps its previous centroid."""
    num_cohorts, num_hccs = previous_centroids.shape
    count_rows = (
        profiles.selectExpr(
            "cohort", "weight", f"explode_outer(array_append(held, {num_hccs})) AS hcc"
        )
        .groupBy("cohort", "hcc")
        .sum("weight")
        .collect()
    )
    # A sentinel index is appended to every profile, so the last column holds the cohort size.
    counts = np.zeros((num_cohorts, num_hccs + 1))
    for cohort, hcc_index, member_count in count_rows:
        counts[cohort, hcc_index] = member_count
    return np.divide(
        counts[:, :-1],
        counts[:, -1:],
        out=previous_centroids.copy(),
        where=counts[:, -1:] > 0,
    )
