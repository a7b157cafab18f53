"""Encode sets of model terms, such as HCCs, as multi-hot vectors.

Terms come from the value sets, so the vocabulary does not grow with the population. Spark aggregates
all members into a term co-occurrence matrix, and only that matrix is collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def collect_vocabulary(df: DataFrame, terms_expr: str) -> list[str]:
    """Return the sorted, distinct terms in an array expression."""
    return sorted(
        term for (term,) in df.selectExpr(f"explode({terms_expr})").distinct().collect()
    )


def with_indicators(df: DataFrame, column: str, vocabulary: Sequence[str]) -> DataFrame:
    """Add `indicators`, a sparse vector with 1 for each `vocabulary` term present in the array `column`."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), column, "indicators", binary=True
    )
    return vectorizer.transform(df)


def compute_cooccurrence_matrix(
    df: DataFrame, column: str, vocabulary: Sequence[str]
) -> np.ndarray:
    """Return the matrix whose entry (i, j) is the sum of `weight` over rows containing both term i and term j."""
    term_sums = (
        with_indicators(df, column, vocabulary)
        .selectExpr(
            f"explode({column}) AS term", "indicators", "double(weight) AS weight"
        )
        .groupBy("term")
        .agg(Summarizer.sum(col("indicators"), col("weight")))
    )
    sums_by_term = dict(term_sums.collect())
    return np.array([sums_by_term[term].toArray() for term in vocabulary])
