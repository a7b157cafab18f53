"""Build, validate and publish the marts."""

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from enum import StrEnum
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import PERSON_KEYS
from riskloom.functions.columns import sql_literal, aliased_columns
from riskloom.operators.checks import count_duplicates
from riskloom.operators.relational import create_literal_df, union_by_name
from riskloom.options import RunOptions
from riskloom.plans.base import Plan
from riskloom.plans.marts import (
    ANNUAL_RISK_TABLES,
    INPUT_CHECKS,
    MARTS,
    MEMBER_HISTORY_TABLES,
    RECAPTURE,
    RISK,
    STATUS_GRAIN,
    SUSPECT,
    TABLES,
    MartTable,
    select_tables,
)
from riskloom.plans.publishing import (
    CHECK_RESULT_SCHEMA,
    CheckResult,
    publish,
    run_checks,
)
from riskloom.plans.recapture import RecapturePlan
from riskloom.quality.audit import (
    FINDING_SCHEMA,
    Finding,
    report_findings,
    audit_inputs,
    make_finding,
)
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.files import join_path
from riskloom.sources.inputs import Inputs
from riskloom.sources.tables import Table

RUN_TIMESTAMP_COLUMN = "run_time"

_FACTOR_TABLES = ("risk_factors_monthly", "risk_factors_annual")
_SCORE_TABLES = (
    "risk_scores_by_factor_type",
    "risk_scores_monthly",
    "risk_scores_annual",
)
_GAP_TABLES = ("gap_status", "hcc_status", "recapture_rates_monthly")
_YEARLY_RATE_TABLES = ("recapture_rates_ytd", "recapture_rates_annual")
_OPEN_SUSPECT_TABLES = ("suspect_list_open", "suspect_list_rollup", "suspect_summary")

# Downstream tables of each shared step. An unpublished step is materialized if two or more of them are pending.
_DOWNSTREAM_TABLES = {
    "factor_spells": (*_FACTOR_TABLES, *_SCORE_TABLES),
    "member_months": _SCORE_TABLES,
    "type_score_spells": _SCORE_TABLES,
    "ledger": _GAP_TABLES,
    "resolved_gaps": _GAP_TABLES,
    "recapture_rates_monthly": _YEARLY_RATE_TABLES,
    "suspect_list_all": _OPEN_SUSPECT_TABLES,
}

# Ordered build stages for each mart. Steps within a stage run concurrently.
_BUILD_STAGES = {
    RISK: (
        ("factor_spells", "member_months"),
        ("type_score_spells", *_FACTOR_TABLES),
        _SCORE_TABLES,
    ),
    RECAPTURE: (
        ("ledger",),
        ("resolved_gaps",),
        _GAP_TABLES,
        _YEARLY_RATE_TABLES,
    ),
    SUSPECT: (
        ("suspect_list_all",),
        _OPEN_SUSPECT_TABLES,
    ),
}

# Mart order for sequential builds. Recapture runs last because it depends on steps from both other marts.
_MART_BUILD_ORDER = ((RISK,), (SUSPECT,), (RECAPTURE,))


class Strictness(StrEnum):
    """Controls which data quality failures block publishing."""

    # Publish every table and only report failures.
    LENIENT = "lenient"
    # Block a table that fails its own checks, and all tables if there are duplicate patients or factors.
    STANDARD = "standard"
    # Also block all tables if the audit of inputs and value sets finds an error.
    STRICT = "strict"


@dataclass(frozen=True)
class Warehouse:
    """Storage layout of the marts: table `t` of mart `m` is at `<root>/<prefix>_m/t`, or `<root>/m/t`.

    With `partition_by_year`, multi-year member-level tables are partitioned by payment year.
    This enables partition pruning for single-year queries, at the cost of a sort during the build.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    partition_by_year: bool = False

    def table(self, name: str) -> Table:
        """Return a handle to a mart table, whether or not it has been published."""
        partition_by = (
            ["payment_year"]
            if self.partition_by_year and name in MEMBER_HISTORY_TABLES
            else []
        )
        return Table(
            self.spark, join_path(self._folder(TABLES[name].mart), name), partition_by
        )

    def test_report(self) -> Table:
        """Return the findings table of the last audited build, partitioned into passes, warnings and errors."""
        return Table(
            self.spark, join_path(self._folder("quality"), "test_report"), ["outcome"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a published mart table."""
        return self.table(name).read()

    def create_views(self) -> None:
        """Register the current snapshot of each published table as a temporary view with the same name."""
        for name in TABLES:
            if self.table(name).latest():
                self.read(name).createOrReplaceTempView(name)

    def _folder(self, mart: str) -> str:
        return join_path(self.root, f"{self.prefix}_{mart}" if self.prefix else mart)


@dataclass(frozen=True)
class Build:
    """The result of a `build_marts` run."""

    warehouse: Warehouse
    run_id: str
    built: tuple[str, ...]
    kept: tuple[str, ...]
    input_checks: tuple[CheckResult, ...]

    @property
    def tables(self) -> list[str]:
        """Names of all tables that the run built or reused."""
        return [name for name in TABLES if name in self.built or name in self.kept]

    def summary(self) -> DataFrame:
        """Return row and distinct person counts per table. Tables without `person_id` have a null person count."""
        tables = {name: self.warehouse.table(name) for name in self.tables}
        dfs = {name: table.read() for name, table in tables.items()}
        person_tables = [name for name in dfs if "person_id" in dfs[name].columns]
        row_counts = create_literal_df(
            self.warehouse.spark,
            "table_name string, mart string, row_count bigint, person_count bigint",
            [
                (
                    name,
                    TABLES[name].mart,
                    table.notes()["row_count"],
                    0 if name in person_tables else None,
                )
                for name, table in tables.items()
            ],
        )
        if not person_tables:
            return row_counts
        persons = union_by_name(
            dfs[name].selectExpr(f"{sql_literal(name)} AS table_name", *PERSON_KEYS)
            for name in person_tables
        )
        person_counts = (
            persons.distinct()
            .groupBy("table_name")
            .agg(*aliased_columns(persons="count(*)"))
        )
        return row_counts.join(person_counts, "table_name", "left").selectExpr(
            "table_name",
            "mart",
            "row_count",
            "coalesce(persons, person_count) AS person_count",
        )

    def check_report(self) -> DataFrame:
        """Return the results of all data quality checks on the inputs and mart tables."""
        table_checks = [
            check
            for name in self.tables
            for check in self.warehouse.table(name).notes()["checks"]
        ]
        results = [
            *self.input_checks,
            *(CheckResult(**check) for check in table_checks),
        ]
        return create_literal_df(
            self.warehouse.spark, CHECK_RESULT_SCHEMA, map(astuple, results)
        )


def build_marts(
    inputs: Inputs,
    warehouse: Warehouse,
    options: RunOptions | None = None,
    only: Sequence[str] = (),
    resume: bool = False,
    strictness: Strictness = Strictness.STANDARD,
    audit: bool = True,
    before_commit: Callable[[str], None] | None = None,
    sequential: bool = False,
) -> Build:
    """Build and publish mart tables, replacing those from earlier runs.

    Args:
        inputs: The raw tables and value sets. Required inputs are checked before any work starts.
        warehouse: The warehouse to publish to.
        options: Payment year, as-of date, feed flags and list overrides.
        only: Names of the marts or tables to build. Defaults to all tables that the enabled feeds support.
        resume: Reuse tables that an earlier run completed with the same inputs and relevant options.
        strictness: Which data quality failures block publishing.
        audit: Also check the grain of the inputs and value sets, and write `warehouse.test_report()`.
            Always enabled for strict builds.
        before_commit: Called with each table's name after it is written and validated. If it raises, the
            build aborts without committing that table, and can be resumed.
        sequential: Build one mart at a time, and audit last unless the build is strict. An interruption then loses
            only one mart's unfinished work. By default everything runs concurrently for better core utilization.
    """
    options = options or RunOptions()
    selected = select_tables(only, options)
    run = _RunContext(inputs, warehouse, options, selected, strictness, before_commit)
    reused = [table for table in selected if resume and run.is_finished(table)]
    pending = [table for table in selected if table not in reused]
    actions = [run.check_inputs, lambda: run.build(pending, reused, sequential)]
    if strictness == Strictness.STRICT:
        run.audit_inputs()
    elif audit:
        actions.append(run.audit_inputs)
    input_checks, *_ = (
        [action() for action in actions]
        if sequential
        else run_concurrently(inputs.spark, *actions)
    )
    if audit or strictness == Strictness.STRICT:
        run.write_report(selected)
    return Build(
        warehouse,
        run.run_id,
        built=tuple(table.name for table in pending),
        kept=tuple(table.name for table in reused),
        input_checks=tuple(input_checks),
    )


class _RunContext:
    """The plans for a single run and the metadata recorded with each table."""

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        options: RunOptions,
        tables: Sequence[MartTable],
        strictness: Strictness,
        before_commit: Callable[[str], None] | None,
    ):
        required_inputs = sorted(
            {name for table in tables for name in table.inputs(options)}
        )
        self.run_id = uuid.uuid4().hex
        self._started = datetime.now(timezone.utc).isoformat()
        self._inputs = inputs.require(*required_inputs)
        self._signatures = {name: inputs.signature(name) for name in required_inputs}
        self._warehouse = warehouse
        self._options = options
        self._strictness = strictness
        self._enforce = strictness != Strictness.LENIENT
        self._before_commit = before_commit
        self._findings: list[Finding] = []
        self._checking_inputs = threading.Lock()
        self._input_checks: list[CheckResult] | None = None
        recapture = RecapturePlan(inputs, options)
        self._plans = {
            RISK: recapture.risk,
            RECAPTURE: recapture,
            SUSPECT: recapture.suspecting,
        }
        if any(table.mart == RECAPTURE for table in tables):
            # Fail fast on an unknown list, before anything is published.
            recapture.values.chronic_hccs(options.chronic_list)

    def is_finished(self, table: MartTable) -> bool:
        return self._warehouse.table(table.name).notes().get(
            "parameters"
        ) == self._parameters(table)

    def check_inputs(self) -> list[CheckResult]:
        """Validate the inputs once, raising `CheckFailed` on an error. Publishing blocks until this completes."""

        def check(name: str) -> list[CheckResult]:
            return run_checks(
                self._inputs[name], name, *INPUT_CHECKS[name], self._enforce
            )

        with self._checking_inputs:
            if self._input_checks is None:
                input_names = [
                    name for name in INPUT_CHECKS if name in self._signatures
                ]
                self._input_checks = list(
                    chain.from_iterable(
                        map_concurrently(self._inputs.spark, check, input_names)
                    )
                )
        return self._input_checks

    def audit_inputs(self) -> None:
        self._findings = audit_inputs(
            self._inputs, self._signatures, self._options.chronic_list
        )
        report_findings(self._findings, self._strictness == Strictness.STRICT)

    def write_report(self, tables: Sequence[MartTable]) -> None:
        """Write a report of the input audit findings and the grain checks on the published tables."""
        keyed_tables = [
            table for table in tables if table.key or table.name == "hcc_status"
        ]
        grain_findings = map_concurrently(
            self._inputs.spark, self._grain_finding, keyed_tables
        )
        report_findings(grain_findings)
        report = create_literal_df(
            self._inputs.spark,
            FINDING_SCHEMA,
            map(astuple, [*self._findings, *grain_findings]),
        )
        self._warehouse.test_report().replace(report, run_id=self.run_id)

    def _grain_finding(self, table: MartTable) -> Finding:
        published_table = self._warehouse.table(table.name)
        metadata = published_table.notes()
        passed_unique_check = any(
            check["rule_name"] == "unique" and not check["failing_rows"]
            for check in metadata["checks"]
        )
        duplicate_key_count = (
            0
            if passed_unique_check
            else count_duplicates(published_table.read(), table.key or STATUS_GRAIN)[0]
        )
        return make_finding(
            table.name, "unique", metadata["row_count"], duplicate_key_count
        )

    def build(
        self,
        pending: Sequence[MartTable],
        reused: Sequence[MartTable],
        sequential: bool,
    ) -> None:
        """Build the pending tables on top of the reused ones, then clean up intermediate results."""
        for table in reused:
            self._plans[table.mart].use_stored(
                table.name, self._warehouse.read(table.name).drop(RUN_TIMESTAMP_COLUMN)
            )
        pending_names = {table.name for table in pending}
        with self._plans[RECAPTURE].scratch:
            for marts in _MART_BUILD_ORDER if sequential else [MARTS]:
                map_concurrently(
                    self._inputs.spark,
                    lambda mart: self._build_mart(mart, pending_names),
                    marts,
                )

    def _build_mart(self, mart: str, pending_names: set[str]) -> None:
        pending_by_mart = {
            mart_name: {
                name for name in pending_names if TABLES[name].mart == mart_name
            }
            for mart_name in MARTS
        }
        plan, table_names = self._plans[mart], pending_by_mart[mart]
        if not table_names:
            return
        if (
            mart != SUSPECT
            and pending_by_mart[RECAPTURE]
            and pending_by_mart[RISK] - set(ANNUAL_RISK_TABLES)
        ):
            self._plans[RECAPTURE].share_with_risk()
        if table_names <= set(ANNUAL_RISK_TABLES):
            plan = plan.for_years(self._options.payment_year)
        shared_steps = {
            name
            for name, downstream in _DOWNSTREAM_TABLES.items()
            if len(table_names.intersection(downstream)) > 1
        }

        def run_step(name: str) -> None:
            if name in table_names:
                self._publish(plan, TABLES[name])
            else:
                plan.store(name)

        for stage in _BUILD_STAGES[mart]:
            map_concurrently(
                self._inputs.spark,
                run_step,
                [name for name in stage if name in table_names | shared_steps],
            )

    def _publish(self, plan: Plan, table: MartTable) -> None:
        """Publish a table and point its downstream tables at the published data."""
        df = getattr(plan, table.name)
        if table.stamped:
            df = df.selectExpr(
                "*", f"TIMESTAMP_LTZ'{self._started}' AS {RUN_TIMESTAMP_COLUMN}"
            )
        self.check_inputs()
        published_df = publish(
            self._warehouse.table(table.name),
            df,
            table.name,
            table.rules_under(self._options),
            table.key,
            self._enforce,
            self._before_commit,
            run_id=self.run_id,
            run_time=self._started,
            parameters=self._parameters(table),
        )
        plan.use_stored(table.name, published_df.drop(RUN_TIMESTAMP_COLUMN))

    def _parameters(self, table: MartTable) -> dict:
        inputs = {name: self._signatures[name] for name in table.inputs(self._options)}
        return {"options": table.used_options(self._options), "inputs": inputs}
