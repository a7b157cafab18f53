"""Default parameters and shared helpers for the predefined queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import V28
from riskloom.options import RunOptions
from riskloom.plans.build import RUN_TIMESTAMP_COLUMN, Warehouse, build_marts
from riskloom.plans.recapture import RecapturePlan, get_recapture_inputs
from riskloom.plans.risk import RiskPlan
from riskloom.plans.suspecting import SuspectPlan
from riskloom.sources.inputs import Inputs
from riskloom.sources.scratch import get_deterministic_location

DEFAULT_OPTIONS = RunOptions(payment_year=2025, as_of=date(2026, 6, 30))

ENROLLMENT_INPUTS = ("patients", "eligibility", "medical_claims")
CODING_INPUTS = ("medical_claims", "diagnoses", "code_sets")

_ACTIVE_OVERRIDES: ContextVar[tuple[RunOptions, Mapping[str, DataFrame]]] = ContextVar(
    "chosen", default=(DEFAULT_OPTIONS, {})
)


@contextmanager
def running_with(options: RunOptions, **tables: DataFrame) -> Iterator[None]:
    """Override the run options and input tables, such as loaded value sets, for queries called within the block."""
    token = _ACTIVE_OVERRIDES.set((options, tables))
    try:
        yield
    finally:
        _ACTIVE_OVERRIDES.reset(token)


def get_run_options() -> RunOptions:
    """Return the active run options: `DEFAULT_OPTIONS`, unless overridden by `running_with`."""
    return _ACTIVE_OVERRIDES.get()[0]


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open the input tables in `folder`, applying any table overrides from `running_with`."""
    return Inputs(spark, folder, **_ACTIVE_OVERRIDES.get()[1])


def get_settled_payment_year() -> int:
    """Return the payment year for the last complete collection year. Collection for the next is still in progress."""
    return get_run_options().as_of.year


def build_risk_plan(spark: SparkSession, folder: str, *required: str) -> RiskPlan:
    """Build the risk mart plan, opening and validating the `required` inputs."""
    return RiskPlan(open_inputs(spark, folder).require(*required), get_run_options())


def build_suspect_plan(spark: SparkSession, folder: str, *required: str) -> SuspectPlan:
    """Build the suspect mart plan, opening and validating the `required` inputs."""
    return SuspectPlan(open_inputs(spark, folder).require(*required), get_run_options())


def build_recapture_plan(
    spark: SparkSession, folder: str, *required: str
) -> RecapturePlan:
    """Build the recapture mart plan, opening and validating the `required` inputs (all of its inputs by default)."""
    options = get_run_options()
    return RecapturePlan(
        open_inputs(spark, folder).require(
            *(required or get_recapture_inputs(options))
        ),
        options,
    )


def get_v28_hcc_sets(
    spark: SparkSession, folder: str, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Return each member's paid V28 HCCs as of December 31, for one payment year or a range of years."""
    plan = build_risk_plan(spark, folder, *CODING_INPUTS).for_complete_years(
        first_year, last_year
    )
    plan.codings = plan.codings.filter(f"model_version = '{V28}'")
    return plan.year_end_hccs


def get_shared_warehouse(spark: SparkSession, *key_parts: object) -> Warehouse:
    """Return a warehouse in the shared folder. A build overwrites the previous one with the same `key_parts`."""
    return Warehouse(spark, get_deterministic_location(spark, "marts", *key_parts))


def publish_and_read(
    spark: SparkSession,
    folder: str,
    table: str,
    mart: str | None = None,
    **option_overrides,
) -> DataFrame:
    """Publish one table or its entire `mart`, and return the table without the run timestamp column."""
    options = replace(get_run_options(), **option_overrides)
    targets = [mart or table]
    warehouse = get_shared_warehouse(spark, folder, targets, options)
    build_marts(open_inputs(spark, folder), warehouse, options, targets, audit=False)
    return warehouse.read(table).drop(RUN_TIMESTAMP_COLUMN)
