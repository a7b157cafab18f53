"""Incrementally refresh published monthly scores as claims arrive, avoiding a full recompute."""

from dataclasses import astuple
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import MEMBER_KEYS, PERSON_KEYS
from riskloom.functions.columns import sql_literals, aliased_columns
from riskloom.operators.encounters import SERVICE_DATE
from riskloom.operators.periods import Calendar
from riskloom.operators.relational import (
    broadcast_if_small,
    join_null_safe,
    union_by_name,
)
from riskloom.plans.loads import FEEDS, detect_feed_changes, summarize_loads
from riskloom.plans.risk import RISK_INPUTS, RiskPlan
from riskloom.sources.files import join_path
from riskloom.sources.inputs import Inputs
from riskloom.sources.tables import KeyedTable, Table

_OTHER_INPUTS = tuple(
    name for name in (*RISK_INPUTS, "member_months") if name not in FEEDS
)
_PERSON_LEVEL_INPUTS = (*FEEDS, "patients", "eligibility", "member_months")
_SCORE_KEY = (*MEMBER_KEYS, "payment_year", "collection_end_date")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class MonthlyScoreTable:
    """A stored table of monthly risk scores, with a change log for each refresh.

    A refresh rescores persons whose claims or diagnoses changed since the previous run, regardless of
    load time, and payment years that gained or lost months. A change to any other input triggers a
    full recompute. In both cases, only changed rows are written.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self.scores = KeyedTable(
            spark,
            join_path(location, "scores"),
            _SCORE_KEY,
            ["data_source", "payment_year"],
        )

    def publish(self, inputs: Inputs, cutoff: datetime | None = None) -> None:
        """Score all members from the rows loaded before `cutoff`, or from all rows if omitted. Naive datetimes are UTC."""
        plan, metadata = _build_plan_before_cutoff(
            inputs, _to_epoch_micros(cutoff) if cutoff else None
        )
        latest_commit = self.scores.latest()
        commit_number = latest_commit.number + 1 if latest_commit else 1
        self._loads(commit_number).replace(summarize_loads(plan.inputs))
        self.scores.replace(plan.risk_scores_monthly, loads=commit_number, **metadata)

    def refresh(self, inputs: Inputs, cutoff: datetime | None = None) -> DataFrame:
        """Apply input changes and return the change log. New rows are included only if loaded before `cutoff`.

        The log is committed before the scores, so an interrupted refresh is safe to retry.
        Rerunning a completed refresh is a no-op and returns the same log.
        """
        current_commit = self.scores.current()
        previous_metadata = current_commit.notes
        commit_number = current_commit.number + 1
        previous_loads = self._loads(previous_metadata["loads"]).read()
        plan, metadata = _build_plan_before_cutoff(
            inputs, _clamp_cutoff(cutoff, previous_loads) if cutoff else None
        )
        with plan.scratch as scratch:
            feed_changes = detect_feed_changes(plan.inputs, previous_loads, scratch)
            if previous_metadata["inputs"] != metadata["inputs"]:
                changes = _differences(self.scores.read(), plan.risk_scores_monthly)
            elif feed_changes.persons is not None:
                changes = self.restatements(
                    plan, feed_changes.persons, Calendar(*previous_metadata["calendar"])
                )
            elif "refresh" in previous_metadata:
                return self.change_log(previous_metadata["refresh"]).read()
            else:
                changes = _differences(
                    self.scores.read().limit(0), plan.risk_scores_monthly.limit(0)
                )
            changes = scratch.store(changes)
            change_log = self.change_log(commit_number).replace(
                _build_change_log(changes)
            )
            self._loads(commit_number).replace(feed_changes.loads)
            columns = (
                name if name in _SCORE_KEY else f"new.{name}"
                for name in self.scores.read().columns
            )
            metadata.update(refresh=commit_number, loads=commit_number)
            self.scores.merge(
                changes.selectExpr(*columns),
                delete_where="collection_start_date IS NULL",
                **metadata,
            )
        return change_log

    def restatements(
        self, plan: RiskPlan, persons: DataFrame, before: Calendar
    ) -> DataFrame:
        """Return score changes for the materialized `persons`, and for all members in years whose months changed.

        If `persons` has a `payment_year` column, only those person-years are rescored. Each large table is filtered
        as it is read, before any aggregation or other join, by a semi join on a hash of the person key. If that join
        shuffles, no downstream step relies on its partitioning, so a partition skewed by one person's claims can be split.
        """
        years = {*before.payment_years, *plan.calendar.payment_years}
        changed_years = sorted(
            year
            for year in years
            if before.months_of(year) != plan.calendar.months_of(year)
        )
        # Calendars differ only at the start or end, so the unchanged years form a contiguous range.
        first_year = min(years.difference(changed_years), default=1)
        last_year = max(years.difference(changed_years), default=0)
        is_unchanged_year = f"payment_year BETWEEN {first_year} AND {last_year}"
        has_payment_year = "payment_year" in persons.columns
        affected_persons = broadcast_if_small(persons).filter(
            is_unchanged_year if has_payment_year else "true"
        )
        person_hash = f"xxhash64({', '.join(PERSON_KEYS)}) AS _person"

        def filter_to_affected(
            df: DataFrame, year_expr: str | None = None
        ) -> DataFrame:
            if not (has_payment_year and year_expr):
                affected_keys = affected_persons.selectExpr(person_hash)
                keyed_df = df.selectExpr("*", person_hash)
            else:
                affected_keys = affected_persons.selectExpr(
                    person_hash, "payment_year AS _year"
                )
                keyed_df = df.selectExpr("*", person_hash, f"{year_expr} AS _year")
            # A hash collision is harmless: it only rescores an extra person.
            return keyed_df.join(
                affected_keys, affected_keys.columns, "left_semi"
            ).drop(*affected_keys.columns)

        year_exprs = {"medical_claims": f"year({SERVICE_DATE}) + 1"}
        filtered_inputs = {
            name: filter_to_affected(plan.inputs[name], year_exprs.get(name))
            for name in _PERSON_LEVEL_INPUTS
        }
        incremental_plan = RiskPlan(
            plan.inputs.replacing(**filtered_inputs), values=plan.values
        )
        incremental_plan.calendar = plan.calendar.narrowed(first_year, last_year)
        if has_payment_year:
            incremental_plan.demographics = filter_to_affected(
                incremental_plan.demographics, "payment_year"
            )
        published_scores = self.scores.read(
            lambda df: filter_to_affected(df.filter(is_unchanged_year), "payment_year")
        )
        changes = _differences(published_scores, incremental_plan.risk_scores_monthly)
        if not changed_years:
            return changes
        is_changed_year = f"payment_year IN ({sql_literals(changed_years)})"
        full_year_changes = _differences(
            self.scores.read(lambda df: df.filter(is_changed_year)),
            plan.for_years(
                changed_years[0], changed_years[-1]
            ).risk_scores_monthly.filter(is_changed_year),
        )
        return union_by_name(
            [changes.filter(f"NOT {is_changed_year}"), full_year_changes]
        )

    def change_log(self, refresh: int) -> Table:
        """Return the change log for commit number `refresh` of the scores table."""
        return Table(
            self._spark, join_path(self._location, "change_logs", str(refresh))
        )

    def _loads(self, commit_number: int) -> Table:
        return Table(
            self._spark, join_path(self._location, "loads", str(commit_number))
        )


def _to_epoch_micros(timestamp: datetime) -> int:
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - _EPOCH
    ) // timedelta(microseconds=1)


def _clamp_cutoff(cutoff: datetime, previous_loads: DataFrame) -> int:
    """Return the cutoff in epoch microseconds, advanced if needed to include all previously processed rows."""
    return previous_loads.selectExpr(
        f"greatest({_to_epoch_micros(cutoff)}L, unix_micros(max(last_loaded)) + 1)"
    ).first()[0]


def _build_plan_before_cutoff(
    inputs: Inputs, cutoff_micros: int | None
) -> tuple[RiskPlan, dict]:
    """Return a risk plan over the rows loaded before the cutoff, and metadata with its calendar and input signatures."""
    inputs.require(*FEEDS, *_OTHER_INPUTS)
    cutoff_filter = (
        "true"
        if cutoff_micros is None
        else f"ingest_datetime < timestamp_micros({cutoff_micros})"
    )
    plan = RiskPlan(
        inputs.replacing(**{name: inputs[name].filter(cutoff_filter) for name in FEEDS})
    )
    signatures = {name: inputs.signature(name) for name in _OTHER_INPUTS}
    return plan, {"calendar": list(astuple(plan.calendar)), "inputs": signatures}


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose rows differ, with non-key columns in `old` and `new` structs (null for a missing row)."""
    value_struct = (
        f"struct({', '.join(name for name in new.columns if name not in _SCORE_KEY)})"
    )
    old, new = old.selectExpr(*_SCORE_KEY, f"{value_struct} AS old"), new.selectExpr(
        *_SCORE_KEY, f"{value_struct} AS new"
    )
    return join_null_safe(old, new, _SCORE_KEY, "full").filter("NOT (old <=> new)")


def _build_change_log(changes: DataFrame) -> DataFrame:
    return changes.select(
        *_SCORE_KEY,
        *aliased_columns(
            change_type="CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END",
            old_payment_risk_score="old.payment_risk_score",
            new_payment_risk_score="new.payment_risk_score",
        ),
    )
