"""Assign HCCs from CMS flat files when no claims or enrollment data is available."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import HCC_KEYS, PERSON_KEYS, V28
from riskloom.functions.columns import sql_literal
from riskloom.operators import categories
from riskloom.sources.flat_files import read_beneficiaries, read_diagnosis_codes
from riskloom.sources.value_sets import ValueSets


def assign_hccs(
    spark: SparkSession,
    root: str,
    value_sets: ValueSets,
    payment_year: int,
    model_version: str = V28,
) -> DataFrame:
    """Return one row per beneficiary and payment HCC. Beneficiaries without any get one row with a null HCC.

    The diagnoses in the files are already screened, so each one applies to the full year.
    """
    full_year_columns = (
        f"{sql_literal(model_version)} AS model_version",
        "1 AS first_month",
    )
    mapped_hccs = (
        read_diagnosis_codes(spark, root)
        .selectExpr("*", f"{payment_year:d} AS payment_year", *full_year_columns)
        .join(value_sets.diagnosis_map, ["payment_year", "code", "model_version"])
        .selectExpr(*PERSON_KEYS, *HCC_KEYS, "first_month")
        .distinct()
    )
    codings = categories.collect_codings(
        categories.apply_heart_sibling_rule(mapped_hccs, PERSON_KEYS),
        value_sets,
        PERSON_KEYS,
    )
    beneficiaries = read_beneficiaries(spark, root).join(
        codings, list(PERSON_KEYS), "left"
    )
    return categories.apply_hierarchy(
        beneficiaries.selectExpr("*", *full_year_columns)
    ).selectExpr(
        *PERSON_KEYS, "sex", "birth_date", "explode_outer(hcc_codes) AS hcc_code"
    )
