"""Write-audit-publish: write a table, validate the written data, and only then commit it."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.operators.checks import (
    ERROR,
    PASS,
    ColumnRule,
    check_columns,
    count_duplicate_key_rows,
)
from riskloom.session import run_concurrently
from riskloom.sources.tables import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of one data quality check."""

    relation_name: str
    column_name: str
    rule_name: str
    checked_rows: int
    failing_rows: int
    outcome: str

    def __str__(self) -> str:
        return (
            f"{self.rule_name} on {self.relation_name} ({self.column_name}): "
            f"{self.failing_rows} of {self.checked_rows} rows fail"
        )


CHECK_RESULT_SCHEMA = (
    "relation_name string, column_name string, rule_name string, "
    "checked_rows bigint, failing_rows bigint, outcome string"
)


class CheckFailed(RuntimeError):
    """Raised when a table fails a data quality check. Nothing that depends on it is published."""

    def __init__(self, failures: Sequence[CheckResult]):
        super().__init__("; ".join(map(str, failures)))
        self.failures = list(failures)


def run_checks(
    df: DataFrame,
    name: str,
    rules: Sequence[ColumnRule],
    unique_key: Sequence[str] = (),
    enforce: bool = True,
) -> list[CheckResult]:
    """Validate a DataFrame against at least one column rule and an optional unique key.

    Failures are logged. If `enforce` is set, error-level failures raise `CheckFailed` after all checks have run.
    """
    rule_counts, duplicate_count = run_concurrently(
        df.sparkSession,
        lambda: check_columns(df, name, rules).collect(),
        lambda: count_duplicate_key_rows(df, unique_key) if unique_key else 0,
    )
    results = [CheckResult(*row) for row in rule_counts]
    if unique_key:
        outcome = ERROR if duplicate_count else PASS
        results.append(
            CheckResult(
                name,
                ", ".join(unique_key),
                "unique",
                results[0].checked_rows,
                duplicate_count,
                outcome,
            )
        )
    for result in results:
        if result.outcome != PASS:
            _log.warning("%s", result)
    if enforce and (
        errors := [result for result in results if result.outcome == ERROR]
    ):
        raise CheckFailed(errors)
    return results


def publish(
    table: Table,
    df: DataFrame,
    name: str,
    rules: Sequence[ColumnRule],
    unique_key: Sequence[str] = (),
    enforce: bool = True,
    before_commit: Callable[[str], None] | None = None,
    **metadata,
) -> DataFrame:
    """Overwrite a table with `df` if it passes validation, and return the stored rows.

    The row count and check results are saved in the commit metadata. If `enforce` is set, an error-level
    failure raises `CheckFailed` and readers continue to see the previous version. The commit is also skipped
    if the `before_commit` hook, which is called with `name`, raises.
    """
    draft = table.draft(df)
    results = run_checks(draft.rows, name, rules, unique_key, enforce)
    row_count = results[0].checked_rows
    if before_commit:
        before_commit(name)
    table.commit(
        draft,
        row_count=row_count,
        checks=[asdict(result) for result in results],
        **metadata,
    )
    _log.info("published %s: %d rows at %s", name, row_count, table.location)
    return draft.rows
