"""Suggest the HCCs that a member is most likely to gain, based on the coding histories of all members.

A score has two components. The first predicts an HCC from the member's other HCCs, using item-item
ridge regression (the closed form of Steck's "Embarrassingly Shallow Autoencoders"). The second is
the HCC's persistence rate, added only if the member had the HCC in the prior year and no longer does.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.analytics.terms import compute_cooccurrence_matrix, collect_vocabulary
from riskloom.domain import MEMBER_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.operators.relational import create_literal_df
from riskloom.sources.scratch import checkpoint_df

_L2_PENALTY = 20.0
_RESULT_SCHEMA = "person_id string, payer string, data_source string, list_rank int, hcc_code string, score double"


def suggest_hccs(
    year_end_hccs: DataFrame, payment_year: int, top_k: int = 3
) -> DataFrame:
    """For each member with HCCs in `payment_year`, return the `top_k` most likely HCCs that they lack and others have.

    `year_end_hccs` must contain a single model version. Only `payment_year` and the prior year are used.
    """

    def build_codes_expr(year: int) -> str:
        return f"flatten(collect_list(if(payment_year = {year:d}, hcc_codes, NULL)))"

    histories = checkpoint_df(
        year_end_hccs.filter(
            f"payment_year IN ({payment_year - 1:d}, {payment_year:d})"
        )
        .groupBy(*MEMBER_KEYS)
        .agg(
            *aliased_columns(
                earlier=build_codes_expr(payment_year - 1),
                latest=build_codes_expr(payment_year),
            )
        )
        .selectExpr("*", "array_union(earlier, latest) AS known", "1 AS weight")
    )
    vocabulary = collect_vocabulary(histories, "known")
    if not vocabulary:
        return create_literal_df(histories.sparkSession, _RESULT_SCHEMA, [])
    members = histories.filter("size(latest) > 0")
    weights, intercepts = _fit_item_item_regression(
        compute_cooccurrence_matrix(histories, "known", vocabulary), histories.count()
    )
    persistence_rates, is_candidate = _estimate_persistence_rates(members, vocabulary)
    key_columns = list(MEMBER_KEYS)

    def rank_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = pa.array(vocabulary)

        def encode_multi_hot(hcc_sets: pa.Array) -> np.ndarray:
            matrix = np.zeros((len(hcc_sets), len(codes)), dtype=bool)
            row_indices = np.repeat(
                np.arange(len(hcc_sets)), pc.list_value_length(hcc_sets).to_numpy()
            )
            matrix[row_indices, pc.index_in(hcc_sets.flatten(), codes).to_numpy()] = (
                True
            )
            return matrix

        for batch in batches:
            prior_mask = encode_multi_hot(batch["earlier"])
            current_mask = encode_multi_hot(batch["latest"])
            scores = (
                intercepts
                + (prior_mask | current_mask) @ weights
                + prior_mask * persistence_rates
            )
            scores[current_mask | ~is_candidate] = -np.inf
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
            member_indices, ranks = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
            )
            hcc_indices = top_indices[member_indices, ranks]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(member_indices) for name in key_columns},
                    "list_rank": pa.array(ranks + 1, pa.int32()),
                    "hcc_code": codes.take(hcc_indices),
                    "score": scores[member_indices, hcc_indices],
                }
            )

    return members.selectExpr(*MEMBER_KEYS, "earlier", "latest").mapInArrow(
        rank_candidates, _RESULT_SCHEMA
    )


def _fit_item_item_regression(
    cooccurrences: np.ndarray, num_members: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and intercepts that predict each HCC from the others, using their co-occurrence counts."""
    prevalence = np.diag(cooccurrences) / num_members
    precision = np.linalg.inv(
        cooccurrences
        - num_members * np.outer(prevalence, prevalence)
        + _L2_PENALTY * np.eye(len(prevalence))
    )
    weights = np.eye(len(prevalence)) - precision / np.diag(precision)
    return weights, prevalence - prevalence @ weights


def _estimate_persistence_rates(
    members: DataFrame, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each HCC's Laplace-smoothed year-over-year persistence rate, and whether any member currently has it."""
    in_prior = "array_contains(earlier, hcc_code)"
    in_current = "array_contains(latest, hcc_code)"
    rates_df = (
        members.selectExpr("explode(known) AS hcc_code", "earlier", "latest")
        .groupBy("hcc_code")
        .agg(
            *aliased_columns(
                kept=f"(count_if({in_prior} AND {in_current}) + 1) / (count_if({in_prior}) + 2)",
                is_held=f"bool_or({in_current})",
            )
        )
        .filter("is_held")
    )
    rates_by_hcc = {row.hcc_code: row.kept for row in rates_df.collect()}
    return np.array([rates_by_hcc.get(hcc, 0.0) for hcc in vocabulary]), np.array(
        [hcc in rates_by_hcc for hcc in vocabulary]
    )
