"""Data quality checks on inputs and value sets, run during a build or load and reported as failure counts."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.domain import HCC_KEYS
from riskloom.operators.checks import ERROR, PASS, WARN, ColumnRule, check_columns
from riskloom.operators.staging import stage_table
from riskloom.quality.inputs import CHRONIC_LIST_RULES, DECLARED_KEYS, PATIENT_RULES
from riskloom.quality.value_sets import (
    factor_set_audit,
    find_new_enrollee_grid_failures,
    check_rate_drift,
)
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.inputs import Inputs
from riskloom.sources.value_sets import ValueSets

_log = logging.getLogger(__name__)

FINDING_SCHEMA = "relation_name string, test_name string, relation_rows bigint, failures bigint, outcome string"


@dataclass(frozen=True)
class Finding:
    """The result of one data quality check on a table or value set."""

    relation_name: str
    test_name: str
    relation_rows: int
    failures: int
    outcome: str

    def __str__(self) -> str:
        return f"{self.test_name} on {self.relation_name}: {self.failures} failures in {self.relation_rows} rows"


class AuditFailed(ValueError):
    """Raised when a strict run finds an error in its inputs or value sets. Nothing is published."""


def make_finding(
    relation_name: str,
    test_name: str,
    row_count: int,
    failures: int,
    severity: str = ERROR,
) -> Finding:
    """Create a finding whose outcome is `severity` if there are failures and `PASS` otherwise."""
    return Finding(
        relation_name, test_name, row_count, failures, severity if failures else PASS
    )


def audit_inputs(
    inputs: Inputs, tables: Collection[str], chronic_list: str = "chronic_hccs"
) -> list[Finding]:
    """Audit claims, eligibility, patients, the chronic HCC list and model factors, skipping inputs not in `tables`."""

    def audit_grain(name: str) -> list[Finding]:
        return _findings(
            name,
            inputs[name],
            unique=_count_duplicate_keys(
                stage_table(name, inputs[name]), DECLARED_KEYS[name]
            ),
        )

    def audit_patients(name: str) -> list[Finding]:
        return _findings(
            name,
            inputs[name],
            WARN,
            column_rules=_count_rule_failures(inputs[name], PATIENT_RULES),
        )

    def audit_chronic_list(_: str) -> list[Finding]:
        chronic_df = ValueSets(inputs).code_set(chronic_list)
        rule_failures = _count_rule_failures(chronic_df, CHRONIC_LIST_RULES)
        return _findings(
            chronic_list,
            chronic_df,
            unique=_count_duplicate_keys(chronic_df, HCC_KEYS),
            column_rules=rule_failures,
        )

    def audit_model_factors(name: str) -> list[Finding]:
        return _findings(name, inputs[name], **_count_factor_failures(inputs[name]))

    audits: dict[str, Callable[[str], list[Finding]]] = {
        "medical_claims": audit_grain,
        "eligibility": audit_grain,
        "patients": audit_patients,
        "code_sets": audit_chronic_list,
        "model_factors": audit_model_factors,
    }
    table_findings = map_concurrently(
        inputs.spark,
        lambda name: audits[name](name),
        [name for name in audits if name in tables],
    )
    return [finding for findings in table_findings for finding in findings]


def report_findings(findings: Iterable[Finding], strict: bool = False) -> None:
    """Log failed checks. With `strict`, raise `AuditFailed` if any of them is an error."""
    failed = [finding for finding in findings if finding.outcome != PASS]
    for finding in failed:
        _log.warning("%s (%s)", finding, finding.outcome)
    if strict and (
        errors := [finding for finding in failed if finding.outcome == ERROR]
    ):
        raise AuditFailed("; ".join(map(str, errors)))


def _findings(
    relation_name: str, df: DataFrame, severity: str = ERROR, **failures: int
) -> list[Finding]:
    row_count = df.count()
    return [
        make_finding(relation_name, test_name, row_count, count, severity)
        for test_name, count in failures.items()
    ]


def _count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> int:
    return df.groupBy(*key_columns).count().filter("count > 1").count()


def _count_rule_failures(df: DataFrame, rules: Sequence[ColumnRule]) -> int:
    return sum(result.failing_rows for result in check_columns(df, "", rules).collect())


def _count_factor_failures(model_factors_df: DataFrame) -> dict[str, int]:
    rate_failures, set_audits, grid_failures = run_concurrently(
        model_factors_df.sparkSession,
        lambda: check_rate_drift(model_factors_df).filter("status != 'ok'").count(),
        lambda: factor_set_audit(model_factors_df).collect(),
        lambda: find_new_enrollee_grid_failures(model_factors_df).count(),
    )
    return {
        "rates": rate_failures,
        "inventory": sum(not row.inventory_ok for row in set_audits),
        "institutional": sum(row.inconsistent_rows for row in set_audits),
        "zero_coefficient": sum(row.zero_coefficient_rows for row in set_audits),
        "new_enrollee_grid": grid_failures,
    }
