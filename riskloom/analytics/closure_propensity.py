"""Predict which chronic HCCs will be recoded without intervention, so that outreach can target the rest."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from riskloom.analytics.terms import collect_vocabulary, with_indicators
from riskloom.domain import HCC_KEYS, MEMBER_KEYS, V28
from riskloom.functions.columns import sql_literal, aliased_columns, over_clause
from riskloom.operators.evidence import COLLECTION_YEAR_KEY
from riskloom.sources.scratch import checkpoint_df

_NUMERIC_FEATURES = ("log_visits", "share_of_year")

# L2 penalty, relative to the summed log loss. It shrinks the coefficients of HCCs with few cases toward zero.
_L2_PENALTY = 20.0


def recoding_cases(
    billed_hccs: DataFrame, chronic_hccs: DataFrame, tracked_members: DataFrame
) -> DataFrame:
    """Return chronic V28 HCCs of members tracked the next year, labeled by whether they were `recoded` in that year.

    Features use only the case's own year: the log of the number of days on which the HCC was coded,
    and the fraction of the year between its first and last coded month.
    """
    next_coded_year = f"lead(collection_year) {over_clause(*MEMBER_KEYS, 'hcc_code', order='collection_year')}"
    retained_members = tracked_members.selectExpr(
        *MEMBER_KEYS, "collection_year - 1 AS collection_year"
    )
    return (
        billed_hccs.filter(f"model_version = '{V28}' AND eligible_claim_flag = 1")
        .join(chronic_hccs, list(HCC_KEYS), "left_semi")
        .groupBy(*COLLECTION_YEAR_KEY, "hcc_code")
        .agg(
            *aliased_columns(
                log_visits="ln(count(DISTINCT recorded_date))",
                share_of_year="(month(max(recorded_date)) - month(min(recorded_date))) / 12D",
            )
        )
        .selectExpr("*", f"{next_coded_year} <=> collection_year + 1 AS recoded")
        .join(retained_members, list(COLLECTION_YEAR_KEY))
    )


def predict_recoding_probabilities(
    cases: DataFrame, training_year: int, scored_year: int
) -> DataFrame:
    """Fit a logistic regression on `training_year` cases and predict a `probability` for each `scored_year` case."""
    cases = checkpoint_df(
        cases.filter(f"collection_year IN ({training_year:d}, {scored_year:d})")
    )
    scoring_df = cases.filter(f"collection_year = {scored_year:d}")
    passthrough_columns = (*MEMBER_KEYS, "hcc_code", "recoded")

    # Aggregate identical cases into one weighted row, so the cost per iteration doesn't grow with the population.
    training_df = cases.filter(f"collection_year = {training_year:d}")
    weighted_df = checkpoint_df(
        training_df.groupBy(
            "hcc_code", *_NUMERIC_FEATURES, *aliased_columns(label="double(recoded)")
        ).count()
    )
    ((num_cases, num_recoded),) = weighted_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).collect()
    if num_recoded in (0, num_cases):
        return scoring_df.selectExpr(
            *passthrough_columns,
            f"{sql_literal(num_recoded / num_cases if num_cases else 0.5)} AS probability",
        )

    vocabulary = collect_vocabulary(weighted_df, "array(hcc_code)")
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "indicators"], outputCol="features"
    )

    def assemble_features(df: DataFrame) -> DataFrame:
        return assembler.transform(
            with_indicators(
                df.selectExpr("*", "array(hcc_code) AS hccs"), "hccs", vocabulary
            )
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY / num_cases,
        standardization=False,
        tol=1e-4,
    )
    predictions = estimator.fit(assemble_features(weighted_df)).transform(
        assemble_features(scoring_df)
    )
    return predictions.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )
