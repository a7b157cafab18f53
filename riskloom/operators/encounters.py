"""Select risk-adjustment-eligible claims and their diagnoses."""

from pyspark.sql import DataFrame

from riskloom.domain import CLAIM_KEYS, CLAIM_LINE_KEYS, ICD_10_CM
from riskloom.functions.columns import sql_literals, aliased_columns
from riskloom.operators.periods import Calendar
from riskloom.sources.value_sets import ValueSets

# First two digits of the facility bill types that are accepted for risk adjustment.
INPATIENT_BILL_TYPES = ("11", "41")
OUTPATIENT_BILL_TYPES = ("12", "13", "43", "71", "73", "76", "77", "85")

SERVICE_DATE = "coalesce(claim_end_date, claim_start_date)"

_CLAIM_CLASS = f"""
    CASE claim_type
        WHEN 'professional' THEN 'professional'
        WHEN 'institutional' THEN
            CASE
                WHEN left(bill_type_code, 2) IN ({sql_literals(INPATIENT_BILL_TYPES)}) THEN 'inpatient'
                WHEN left(bill_type_code, 2) IN ({sql_literals(OUTPATIENT_BILL_TYPES)}) THEN 'outpatient'
            END
    END"""


def eligible_lines(
    medical_claims: DataFrame, value_sets: ValueSets, calendar: Calendar | None
) -> DataFrame:
    """Return inpatient lines, plus professional and outpatient lines with a HCPCS code eligible that year.

    Preserves input columns and duplicates, and adds `claim_class`, `condition_date` and
    `payment_year`. If `calendar` is None, the date filter only requires a non-null service date.
    """
    if calendar is None:
        date_filter = f"{SERVICE_DATE} IS NOT NULL"
    else:
        # Filter each date column separately to allow Parquet predicate pushdown.
        end_in_range = calendar.covers("claim_end_date")
        start_in_range = calendar.covers("claim_start_date")
        date_filter = f"{end_in_range} OR (claim_end_date IS NULL AND {start_in_range})"
    return (
        medical_claims.filter(date_filter)
        .select(
            "*",
            *aliased_columns(
                claim_class=_CLAIM_CLASS,
                condition_date=SERVICE_DATE,
                service_year=f"year({SERVICE_DATE})",
            ),
        )
        .join(value_sets.services, ["service_year", "hcpcs_code"], "left")
        .filter("if(listed, claim_class IS NOT NULL, claim_class = 'inpatient')")
        .selectExpr("*", "service_year + 1 AS payment_year")
        .drop("service_year", "listed")
    )


def prepare_claim_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return ICD-10-CM diagnoses that have a payer, claim ID and normalized code (aliased as `code`)."""
    return diagnoses.filter(
        f"code_system = '{ICD_10_CM}' AND normalized_code IS NOT NULL AND payer IS NOT NULL "
        "AND claim_id IS NOT NULL"
    ).selectExpr(*CLAIM_KEYS, "normalized_code AS code", "ingest_datetime")


def filter_hcc_mapped_diagnoses(
    diagnoses: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Keep claim diagnoses that map to an HCC in any year. Most don't, so this reduces shuffle volume."""
    return prepare_claim_diagnoses(diagnoses).join(
        value_sets.mapped_codes, "code", "left_semi"
    )


def claim_years(claim_lines: DataFrame) -> DataFrame:
    """Aggregate eligible lines to one row per claim and payment year, with `first_date` and `last_date`.

    Joining diagnoses at this grain avoids fan-out on claims with many lines.
    """
    return claim_lines.groupBy(*CLAIM_KEYS, "payment_year").agg(
        *aliased_columns(
            first_date="min(condition_date)", last_date="max(condition_date)"
        )
    )


def codings(
    claims: DataFrame, diagnoses: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Return one row per `claim_years` row, diagnosis code and HCC it maps to in that payment year.

    Joining on the claim key avoids skew from members with many claims. Diagnoses are deduplicated
    before the join, so the size of the diagnosis map bounds the rows one claim sends to a task.
    """
    return (
        filter_hcc_mapped_diagnoses(diagnoses, value_sets)
        .selectExpr(*CLAIM_KEYS, "code")
        .distinct()
        .join(claims, list(CLAIM_KEYS))
        .join(value_sets.diagnosis_map, ["payment_year", "code"])
    )


def build_eligible_condition_spells(
    claim_lines: DataFrame, diagnoses: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build a spell per eligible line and diagnosis, from the service month through the year's last period."""
    line_years = claim_lines.groupBy(*CLAIM_LINE_KEYS, "payment_year").agg(
        *aliased_columns(first_month="month(min(condition_date))")
    )
    diagnosis_codes = (
        prepare_claim_diagnoses(diagnoses)
        .selectExpr(*CLAIM_KEYS, "code AS condition_code")
        .distinct()
    )
    return line_years.join(diagnosis_codes, list(CLAIM_KEYS)).selectExpr(
        "*", f"{calendar.final_month} AS last_month"
    )


def get_eligible_claim_keys(claim_lines: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the keys of claims that have both an eligible line and an ICD-10-CM diagnosis."""
    tagged_keys = claim_lines.selectExpr(*CLAIM_KEYS, "true AS is_line").unionByName(
        prepare_claim_diagnoses(diagnoses).selectExpr(*CLAIM_KEYS, "false AS is_line")
    )
    return (
        tagged_keys.groupBy(*CLAIM_KEYS)
        .agg(*aliased_columns(has_both="min(is_line) != max(is_line)"))
        .filter("has_both")
        .drop("has_both")
    )
