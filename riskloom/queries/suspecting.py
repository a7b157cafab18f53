"""Queries for the intermediate steps and published tables of HCC suspecting."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import clinical, conditions
from riskloom.plans.marts import SUSPECT
from riskloom.queries.presets import publish_and_read, build_suspect_plan

_CONDITION_INPUTS = ("diagnoses", "code_sets")


def prepared_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct conditions, with SNOMED codes mapped to ICD-10-CM."""
    return build_suspect_plan(
        spark, folder, *_CONDITION_INPUTS
    ).prepared_conditions.distinct()


def condition_hccs(spark: SparkSession, folder: str) -> DataFrame:
    """Map distinct ICD-10-CM conditions to HCCs, keeping unmapped conditions."""
    plan = build_suspect_plan(spark, folder, *_CONDITION_INPUTS)
    mapped_df = conditions.map_conditions_to_hccs(
        plan.prepared_conditions, plan.values, keep_unmapped=True
    )
    return conditions.with_hcc_descriptions(mapped_df.distinct(), plan.values)


def hcc_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first recorded, last recorded and last billed dates per member, HCC and diagnosis code."""
    plan = build_suspect_plan(spark, folder, *_CONDITION_INPUTS)
    return conditions.history_by_code(plan.coding_history, plan.values)


def numeric_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations whose result is a plain number."""
    return build_suspect_plan(spark, folder).numeric_observations.drop("payer")


def egfr_results(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate eGFR reports and parse their results as numbers."""
    return clinical.parse_egfr_values(
        build_suspect_plan(
            spark, folder, "lab_results", "code_sets"
        ).egfr_reports.distinct()
    )


def all_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined medication history from pharmacy claims and clinical records."""
    return build_suspect_plan(
        spark, folder, "medications", "pharmacy_claims"
    ).medications


def comorbidity_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return members whose diabetes and early-stage kidney disease suggest diabetes with complications."""
    return build_suspect_plan(spark, folder, *_CONDITION_INPUTS).comorbidity_suspects


def obesity_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return BMI readings that suggest morbid obesity, alone or with a comorbidity in the same year."""
    return build_suspect_plan(
        spark, folder, *_CONDITION_INPUTS, "observations"
    ).obesity_suspects


def depression_screen_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons who scored 15 or more on any of their last three PHQ-9 screenings."""
    return build_suspect_plan(
        spark, folder, "observations", "code_sets"
    ).depression_screen_suspects


def kidney_lab_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return persons whose eGFR has stayed low for at least 90 days, with the suspected CKD stage."""
    return build_suspect_plan(
        spark, folder, "lab_results", "code_sets"
    ).kidney_lab_suspects


def medication_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return major depression suspects based on antidepressants dispensed in the last five years."""
    return build_suspect_plan(
        spark, folder, "medications", "pharmacy_claims", "code_sets"
    ).medication_suspects


def suspect_list_all(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all evidence of each member's HCCs, and whether each HCC was billed this year."""
    return publish_and_read(spark, folder, "suspect_list_all")


def suspect_list_open(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the evidence for HCCs that have not been billed this year."""
    return publish_and_read(spark, folder, "suspect_list_open")


def suspect_list_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one row per member and open HCC, with the latest evidence."""
    return publish_and_read(spark, folder, "suspect_list_rollup")


def suspect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full suspect mart and return the open suspect count per living member."""
    return publish_and_read(spark, folder, "suspect_summary", SUSPECT)


def suspects_claims_only(spark: SparkSession, folder: str) -> DataFrame:
    """Publish open suspects for a health plan that has no lab, observation or medication feeds."""
    return publish_and_read(spark, folder, "suspect_list_open", clinical=False)


def suspects_clinical_only(spark: SparkSession, folder: str) -> DataFrame:
    """Publish open suspects for a provider group that has no claims feeds."""
    return publish_and_read(spark, folder, "suspect_list_open", claims=False)
