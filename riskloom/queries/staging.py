"""Queries for the staged input tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.staging import stage_table
from riskloom.plans.staging import stage_core_tables
from riskloom.queries.presets import open_inputs
from riskloom.sources.scratch import get_deterministic_location


def _load_and_stage(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return stage_table(table, open_inputs(spark, folder)[table])


def stage_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine staged tables and return their row and person counts per data source."""
    return stage_core_tables(
        open_inputs(spark, folder), get_deterministic_location(spark, "staging", folder)
    )


def staged_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Return Medicare enrollment spans, deduplicated across plans."""
    return _load_and_stage(spark, folder, "eligibility")


def staged_member_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return member months, deduplicated across plans."""
    return _load_and_stage(spark, folder, "member_months")


def staged_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated diagnoses, ignoring position on the claim and ingestion time."""
    return _load_and_stage(spark, folder, "diagnoses")


def staged_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated lab results, using the component code and falling back to the order code."""
    return _load_and_stage(spark, folder, "lab_results")


def staged_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all observations, using the normalized code and falling back to the source code."""
    return _load_and_stage(spark, folder, "observations")
