"""Refit the demographic and HCC coefficients to the population's actual payment-year costs."""

import numpy as np
from pyspark.sql import DataFrame

from riskloom.analytics.terms import compute_cooccurrence_matrix, collect_vocabulary
from riskloom.domain import MEMBER_KEYS, MEMBER_YEAR_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.operators.relational import create_literal_df
from riskloom.operators.scores import with_member_months
from riskloom.sources.scratch import checkpoint_df

# Cap annualized costs so that a few catastrophic cases don't dominate the coefficients.
COST_CEILING = 100_000

_RESULT_SCHEMA = "term string, examples bigint, coefficient double"


def cost_examples(
    year_end_members: DataFrame, months_by_year: DataFrame, claim_lines: DataFrame
) -> DataFrame:
    """Return the `terms`, annualized `cost` and sample `weight` of each continuing member per payment year."""
    annual_spend = claim_lines.groupBy(
        *MEMBER_KEYS, *aliased_columns(payment_year="year(claim_end_date)")
    ).agg(*aliased_columns(paid="sum(paid_amount)"))
    return (
        with_member_months(
            year_end_members.filter("enrollment_status = 'Continuing'"), months_by_year
        )
        .filter("member_months IS NOT NULL")
        .join(annual_spend, list(MEMBER_YEAR_KEYS), "left")
        .select(
            *aliased_columns(
                terms="array_append(transform(hcc_codes, code -> 'HCC ' || code), gender || ' ' || age_group)",
                weight="member_months / 12D",
                cost=f"least(greatest(double(paid) * 12 / member_months, 0D), {COST_CEILING}D)",
            )
        )
    )


def fit_cost_model(examples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a weighted ridge regression of cost relative to the mean, with no intercept. Return one row per term.

    The normal equations are aggregated over all examples in Spark, then solved exactly on the driver.
    """
    examples = checkpoint_df(examples)
    vocabulary = collect_vocabulary(examples, "terms")
    if not vocabulary:
        return create_literal_df(examples.sparkSession, _RESULT_SCHEMA, [])
    term_totals = (
        examples.selectExpr(
            "explode(array_append(terms, string(NULL))) AS term", "weight", "cost"
        )
        .groupBy("term")
        .agg(
            *aliased_columns(
                examples="count(*)", weight="sum(weight)", cost="sum(weight * cost)"
            )
        )
    )
    totals_by_term = {row.term: row for row in term_totals.collect()}
    mean_cost = totals_by_term[None].cost / totals_by_term[None].weight
    moments = np.array([totals_by_term[term].cost for term in vocabulary]) / (
        mean_cost or 1.0
    )
    coefficients = np.linalg.solve(
        compute_cooccurrence_matrix(examples, "terms", vocabulary)
        + penalty * np.eye(len(vocabulary)),
        moments,
    )
    result_rows = [
        (term, totals_by_term[term].examples, float(value))
        for term, value in zip(vocabulary, coefficients)
    ]
    return create_literal_df(examples.sparkSession, _RESULT_SCHEMA, result_rows)
