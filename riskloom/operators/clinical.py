"""Normalize lab results, observations and medications for rule evaluation."""

from pyspark.sql import DataFrame

from riskloom.domain import CLINICAL_PAYER, MEMBER_KEYS
from riskloom.functions.columns import column_map
from riskloom.functions.dates import utc_date
from riskloom.functions.numbers import parse_plain_number
from riskloom.sources.value_sets import ValueSets

CODE_COLUMNS = ("code_type", "code")

_EGFR_CONCEPT = "estimated glomerular filtration rate"
_EGFR_UNIT = "mL/min/1.73m2"


def numeric_observations(coded_observations: DataFrame) -> DataFrame:
    """Parse `result` as a plain number and drop observations that fail to parse."""
    return coded_observations.withColumns(
        column_map(result=parse_plain_number("result"))
    ).filter("result IS NOT NULL")


def egfr_reports(coded_labs: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Select eGFR results that were not cancelled or entered in error, without parsing or deduplicating them."""
    return (
        coded_labs.filter("lower(status) NOT IN ('cancelled', 'entered-in-error')")
        .join(value_sets.concepts(_EGFR_CONCEPT), list(CODE_COLUMNS), "left_semi")
        .selectExpr(*MEMBER_KEYS, *CODE_COLUMNS, "result_datetime", "result")
    )


def parse_egfr_values(reports: DataFrame) -> DataFrame:
    """Parse eGFR results as numbers after stripping '@' if present, or the unit otherwise.

    Non-numeric results are dropped, including bounds such as '>60' and notes such as 'unsatisfactory specimen'.
    """
    stripped = f"trim(replace(result, if(contains(result, '@'), '@', '{_EGFR_UNIT}')))"
    result_text = f"if(contains(result, '@') OR contains(result, '{_EGFR_UNIT}'), {stripped}, result)"
    return (
        reports.selectExpr(
            *MEMBER_KEYS,
            *CODE_COLUMNS,
            f"{utc_date('result_datetime')} AS result_date",
            f"{result_text} AS result",
        )
        .withColumns(column_map(result=parse_plain_number("result")))
        .filter("result IS NOT NULL")
    )


def combine_medications(
    pharmacy_claims: DataFrame, medications: DataFrame
) -> DataFrame:
    """Union pharmacy claims with clinical medications, unpivoting the latter to one row per NDC or RxNorm code."""
    claim_medications = pharmacy_claims.selectExpr(
        *MEMBER_KEYS,
        "coalesce(dispensing_date, paid_date) AS dispensing_date",
        "ndc_code AS drug_code",
        "'ndc' AS code_system",
    )
    unpivoted_codes = """
        stack(3,
            ndc_code, if(ndc_code IS NULL, NULL, 'ndc'),
            rxnorm_code, if(rxnorm_code IS NULL, NULL, 'rxnorm'),
            source_code, lower(source_code_type))"""
    clinical_medications = medications.selectExpr(
        "person_id",
        f"'{CLINICAL_PAYER}' AS payer",
        "data_source",
        "dispensing_date",
        f"{unpivoted_codes} AS (drug_code, code_system)",
    ).filter("code_system IN ('ndc', 'rxnorm')")
    return claim_medications.unionByName(clinical_medications)
