"""Combine coding history and rule findings into suspect lists for outreach teams."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.domain import HCC_KEYS, MEMBER_KEYS, PERSON_KEYS, V28
from riskloom.functions.columns import sql_literal, sql_literals, aliased_columns
from riskloom.functions.dates import age_on
from riskloom.operators.conditions import history_by_code
from riskloom.operators.relational import top_n_per_key, union_by_name
from riskloom.operators.suspect_rules import SUSPECTED_HCCS
from riskloom.sources.value_sets import ValueSets

PRIOR_CODING = "Prior coding history"
COMORBIDITY = "Comorbidity suspect"
OBSERVATION = "Observation suspect"
LAB_RESULT = "Lab result suspect"
MEDICATION = "Medication suspect"

_SUSPECT_COLUMNS = (
    *MEMBER_KEYS,
    *HCC_KEYS,
    "hcc_description",
    "reason",
    "contributing_factor",
    "suspect_date",
)


def combine_rule_findings(
    findings_by_reason: Mapping[str, DataFrame], value_sets: ValueSets
) -> DataFrame:
    """Union rule findings, labeling each with its `reason`. HCCs without a model description are dropped."""
    findings = union_by_name(
        df.selectExpr(
            *MEMBER_KEYS,
            "hcc_code",
            f"'{reason}' AS reason",
            "contributing_factor",
            "suspect_date",
        )
        for reason, df in findings_by_reason.items()
    )
    return findings.join(value_sets.descriptions, "hcc_code").selectExpr(
        *_SUSPECT_COLUMNS
    )


def _with_billed_flag(findings: DataFrame, history: DataFrame) -> DataFrame:
    """Add `current_year_billed` from the member's history for the HCC, or null if there is none.

    Observations apply to the person rather than the plan, so they get one row per distinct flag value
    across all of the person's payers.
    """
    billed_flags = (
        history.filter(
            f"model_version = '{V28}' AND hcc_code IN ({sql_literals(SUSPECTED_HCCS)})"
        )
        .selectExpr(
            "person_id AS billed_person",
            "data_source AS billed_source",
            "hcc_code AS billed_hcc",
            "stack(2, false, payer, true, '') AS (any_payer, billed_payer)",
            "current_year_billed",
        )
        .distinct()
    )
    join_condition = f"""
        person_id = billed_person AND data_source = billed_source AND hcc_code = billed_hcc
        AND (reason = '{OBSERVATION}') = any_payer AND if(reason = '{OBSERVATION}', '', payer) = billed_payer"""
    return findings.join(billed_flags, expr(join_condition), "left").selectExpr(
        *_SUSPECT_COLUMNS, "current_year_billed"
    )


def combine_suspects(
    history: DataFrame, findings: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Union all HCC evidence from `coding_history` and `combine_rule_findings`, regardless of billing status."""
    prior_coding = history_by_code(history, value_sets).selectExpr(
        "*", f"'{PRIOR_CODING}' AS reason"
    )
    return prior_coding.selectExpr(
        *_SUSPECT_COLUMNS, "current_year_billed"
    ).unionByName(_with_billed_flag(findings, history))


def filter_open_suspects(suspects: DataFrame) -> DataFrame:
    """Filter to suspects whose `current_year_billed` is false or null."""
    return suspects.filter("current_year_billed IS NOT TRUE").selectExpr(
        *_SUSPECT_COLUMNS
    )


def get_latest_evidence(suspects: DataFrame) -> DataFrame:
    """Return the latest evidence per member and HCC, breaking ties by reason, then contributing factor."""
    order = "suspect_date DESC NULLS LAST, reason, contributing_factor NULLS LAST"
    return top_n_per_key(suspects, [*MEMBER_KEYS, *HCC_KEYS], order).withColumnRenamed(
        "suspect_date", "latest_suspect_date"
    )


def count_suspects_per_member(
    suspects: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Count the open suspect records for each living member."""
    return (
        suspects.groupBy(*MEMBER_KEYS)
        .agg(*aliased_columns(suspecting_gaps="int(count(*))"))
        .join(patients.filter("death_date IS NULL"), list(PERSON_KEYS))
        .selectExpr(
            *MEMBER_KEYS,
            "sex AS patient_sex",
            "birth_date AS patient_birth_date",
            f"{age_on(sql_literal(as_of), 'birth_date')} AS patient_age",
            "suspecting_gaps",
        )
    )
