"""Reference SQL for validating the queries on another engine.

Each file in `sql` contains one DuckDB SELECT over the input tables. A file that reads the results of other
files declares those dependencies on a line starting with `-- uses:`. A query that runs with different options
or inputs is defined as a `SqlVariant` of one of these files.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from riskloom.sources.schemas import SCHEMAS

_SQL_DIR = Path(__file__).parent / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


@dataclass(frozen=True)
class SqlVariant:
    """A variant of the SQL file `of` that overrides input tables or dependencies with a SELECT over `{original}`."""

    of: str
    exchanged: Mapping[str, str]


_NO_ROWS = "SELECT * FROM {original} WHERE false"
_LOADED_BEFORE_2026 = "SELECT * FROM {original} WHERE ingest_datetime < TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_CUSTOM_CHRONIC_LIST = """
    SELECT * REPLACE (if(set_name = 'custom_chronic_hccs', 'chronic_hccs', set_name) AS set_name)
    FROM (SELECT * FROM {original} WHERE set_name <> 'chronic_hccs')"""
_WITH_SUPPLIED_HCCS = """
    SELECT * FROM {original}
    UNION BY NAME
    SELECT *, year(recorded_date)::INT AS collection_year FROM supplied_hccs
    WHERE hcc_code IS NOT NULL AND (model_version = 'V24' AND year(recorded_date) >= 2025) IS NOT TRUE"""

VARIANTS = {
    "gap_status_with_supplied_hccs": SqlVariant(
        "gap_status", {"hcc_evidence": _WITH_SUPPLIED_HCCS}
    ),
    "hcc_status_with_supplied_hccs": SqlVariant(
        "hcc_status", {"hcc_evidence": _WITH_SUPPLIED_HCCS}
    ),
    "recapture_rates_custom_chronic": SqlVariant(
        "recapture_rates_annual", {"code_sets": _CUSTOM_CHRONIC_LIST}
    ),
    "suspects_claims_only": SqlVariant(
        "suspect_list_open",
        dict.fromkeys(("lab_results", "observations", "medications"), _NO_ROWS),
    ),
    "suspects_clinical_only": SqlVariant(
        "suspect_list_open", {"pharmacy_claims": _NO_ROWS}
    ),
    "scores_before_2026": SqlVariant(
        "risk_scores_monthly",
        dict.fromkeys(("medical_claims", "diagnoses"), _LOADED_BEFORE_2026),
    ),
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL files and variants."""
    return sorted([*(path.stem for path in _SQL_DIR.glob("*.sql")), *VARIANTS])


def get_select_sql(name: str) -> str:
    """Return the SELECT statement for the named SQL file or variant."""
    if name in VARIANTS:
        return build_standalone_sql(
            get_select_sql(VARIANTS[name].of), VARIANTS[name].exchanged
        )
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    dependencies: dict[str, None] = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for name in line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
                dependencies.update(
                    dict.fromkeys([*resolve_dependencies(get_select_sql(name)), name])
                )
    return list(dependencies)


def build_standalone_sql(sql: str, overrides: Mapping[str, str] | None = None) -> str:
    """Inline a statement's dependencies and `overrides` as CTEs so that it reads only the input tables."""
    overrides = overrides or {}
    ctes = {name: f"SELECT * FROM main.{name}" for name in overrides if name in SCHEMAS}
    ctes.update({name: get_select_sql(name) for name in resolve_dependencies(sql)})
    ctes.update(
        {
            name: template.replace("{original}", f"(\n{ctes[name]})")
            for name, template in overrides.items()
        }
    )
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})".replace(
        _DEPENDENCY_PREFIX, "-- reads:"
    )
