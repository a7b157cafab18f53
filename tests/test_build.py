import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from riskloom import Inputs, Strictness, Warehouse, build_marts
from riskloom.plans.build import RUN_TIMESTAMP_COLUMN
from riskloom.plans.marts import RECAPTURE, TABLES
from riskloom.plans.publishing import CheckFailed
from riskloom.quality.audit import AuditFailed
from riskloom.queries.presets import DEFAULT_OPTIONS
from riskloom.sources.files import Folder
from riskloom.sources.schemas import SchemaError
from riskloom.sources.scratch import shared_folder
from riskloom.sources.tables import Table
from tests.support import assert_same_rows, collect_sorted


def copy_tables(source_dir: str, target_dir: Path, *names: str) -> str:
    target_dir.mkdir(exist_ok=True)
    for name in names:
        shutil.copyfile(
            Path(source_dir) / f"{name}.parquet", target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def build(spark, tiny_tables, tmp_path_factory):
    warehouse = Warehouse(
        spark,
        str(tmp_path_factory.mktemp("warehouse")),
        prefix="dev",
        partition_by_year=True,
    )
    return build_marts(Inputs(spark, tiny_tables), warehouse, DEFAULT_OPTIONS)


def test_risk_and_suspect_tables_share_run_timestamp(build):
    timestamped_tables = {
        name: df
        for name in TABLES
        if RUN_TIMESTAMP_COLUMN in (df := build.warehouse.read(name)).columns
    }
    assert set(timestamped_tables) == {
        name for name, table in TABLES.items() if table.mart != RECAPTURE
    }
    assert (
        len(
            {
                timestamp
                for df in timestamped_tables.values()
                for timestamp in collect_sorted(
                    df.select(RUN_TIMESTAMP_COLUMN).distinct()
                )
            }
        )
        == 1
    )


def test_check_report_covers_every_table(build):
    report = collect_sorted(
        build.check_report().where("column_name != 'birth_date'"),
        "relation_name",
        "rule_name",
        "outcome",
    )
    assert {name for name, _, _ in report} == {*TABLES, "patients", "model_factors"}
    assert {rule for _, rule, _ in report} == {"unique", "not_null", "accepted_values"}
    assert {outcome for _, _, outcome in report} == {"pass"}


def test_audit_counts_input_value_set_and_grain_violations(
    build, sql_engine, tiny_tables
):
    report = {
        (name, test): counts
        for name, test, *counts in collect_sorted(build.warehouse.test_report().read())
    }
    expected = {
        ("medical_claims", "unique"): (
            "input_grain_violations",
            "count_if(table_name = 'medical_claims')",
        ),
        ("eligibility", "unique"): (
            "input_grain_violations",
            "count_if(table_name = 'eligibility')",
        ),
        ("patients", "column_rules"): (
            "column_rule_checks",
            "sum(failing_rows) FILTER (relation_name = 'patients')",
        ),
        ("model_factors", "rates"): (
            "adjustment_rate_drift",
            "count_if(status <> 'ok')",
        ),
        ("model_factors", "inventory"): (
            "factor_set_audit",
            "count_if(NOT inventory_ok)",
        ),
        ("model_factors", "institutional"): (
            "factor_set_audit",
            "sum(inconsistent_rows)",
        ),
        ("model_factors", "zero_coefficient"): (
            "factor_set_audit",
            "sum(zero_coefficient_rows)",
        ),
        ("model_factors", "new_enrollee_grid"): ("new_enrollee_grid_check", "count(*)"),
    }
    for (name, test), (source, failure_expr) in expected.items():
        query = f"-- uses: {source}\nSELECT (SELECT count(*) FROM {name}), {failure_expr} FROM {source}"
        row_count, failure_count = (
            sql_engine(tiny_tables).run(query).to_pylist()[0].values()
        )
        assert report[name, test] == [
            row_count,
            failure_count,
            ("warn" if name == "patients" else "error") if failure_count else "pass",
        ]
    chronic_hccs = (
        sql_engine(tiny_tables)
        .run("FROM code_sets WHERE set_name = 'chronic_hccs'")
        .to_pandas()
    )
    key_counts = chronic_hccs.value_counts(["model_version", "hcc_code"], dropna=False)
    assert len(report) == 20 and report["chronic_hccs", "unique"][:2] == [
        len(chronic_hccs),
        sum(key_counts > 1),
    ]
    assert [counts[1:] for (name, _), counts in report.items() if name in TABLES] == [
        [0, "pass"]
    ] * 10


def test_resume_on_next_day_reuses_risk_tables(spark, build, tiny_tables):
    next_day_options = replace(DEFAULT_OPTIONS, as_of=date(2026, 7, 1))
    resumed = build_marts(
        Inputs(spark, tiny_tables),
        build.warehouse,
        next_day_options,
        ["risk"],
        resume=True,
        audit=False,
    )
    assert (len(resumed.kept), resumed.built) == (5, ())


def test_published_tables_can_be_queried_in_sql(spark, build):
    build.warehouse.create_views()
    assert collect_sorted(
        spark.sql("SELECT DISTINCT payment_year FROM risk_scores_annual")
    ) == [(2025,)]


def test_rerun_overwrites_table_and_warns_on_null_birth_dates(
    spark, tiny_tables, tmp_path
):
    inputs = Inputs(spark, tiny_tables)
    warehouse = Warehouse(spark, tmp_path)
    build_marts(inputs, warehouse, DEFAULT_OPTIONS, only=["risk_factors_annual"])
    null_birth_date_df = (
        inputs["patients"]
        .drop("birth_date")
        .selectExpr("*", "date(NULL) AS birth_date")
    )
    rerun = build_marts(
        inputs.replacing(patients=null_birth_date_df),
        warehouse,
        DEFAULT_OPTIONS,
        only=["risk_factors_annual"],
    )
    assert [
        check.column_name for check in rerun.input_checks if check.outcome == "warn"
    ] == ["birth_date"]
    assert collect_sorted(rerun.summary()) == [("risk_factors_annual", "risk", 0, 0)]


def test_resume_rebuilds_table_when_options_or_inputs_change(
    spark, tiny_tables, small_tables, tmp_path
):
    folder = copy_tables(
        tiny_tables, tmp_path / "input", "diagnoses", "pharmacy_claims", "code_sets"
    )

    def triggers_build(**overrides) -> bool:
        options = replace(DEFAULT_OPTIONS, clinical=False, **overrides)
        warehouse = Warehouse(spark, tmp_path / "output")
        return bool(
            build_marts(
                Inputs(spark, folder),
                warehouse,
                options,
                ["suspect_list_all"],
                resume=True,
            ).built
        )

    assert triggers_build()
    assert not triggers_build(payment_year=2024)
    assert triggers_build(as_of=date(2026, 7, 1))
    copy_tables(small_tables, tmp_path / "input", "pharmacy_claims")
    assert triggers_build(as_of=date(2026, 7, 1))


def test_disabling_claims_builds_only_suspects_and_requires_no_claims_tables(
    spark, sql_engine, tiny_tables, tmp_path
):
    clinical_tables = (
        "patients",
        "diagnoses",
        "lab_results",
        "observations",
        "medications",
        "code_sets",
    )
    inputs = Inputs(
        spark, copy_tables(tiny_tables, tmp_path / "input", *clinical_tables)
    )
    scratch_folder = Folder(spark, shared_folder(spark))
    entries_before = scratch_folder.names()
    build = build_marts(
        inputs,
        Warehouse(spark, tmp_path / "output"),
        replace(DEFAULT_OPTIONS, claims=False),
    )
    assert scratch_folder.names() == entries_before
    assert {TABLES[name].mart for name in build.tables} == {"suspect"}
    open_suspects_df = build.warehouse.read("suspect_list_open").drop(
        RUN_TIMESTAMP_COLUMN
    )
    assert_same_rows(
        open_suspects_df, sql_engine(tiny_tables).result("suspects_clinical_only")
    )


def test_schema_mismatch_fails_build_before_writing(spark, tiny_tables, tmp_path):
    folder = copy_tables(tiny_tables, tmp_path / "input", "diagnoses", "code_sets")
    invalid_df = Inputs(spark, tiny_tables)["pharmacy_claims"].drop(
        "paid_date", "ndc_code"
    )
    invalid_df.selectExpr("*", "7 AS ndc_code").write.parquet(
        f"{folder}/pharmacy_claims.parquet"
    )
    warehouse = Warehouse(spark, tmp_path / "output")
    with pytest.raises(
        SchemaError, match="paid_date is missing; ndc_code is int, not string"
    ):
        build_marts(
            Inputs(spark, folder),
            warehouse,
            replace(DEFAULT_OPTIONS, clinical=False),
            ["suspect_list_all"],
        )
    assert not (tmp_path / "output").exists()


def test_duplicate_factor_fails_build_before_writing(spark, tiny_tables, tmp_path):
    inputs = Inputs(spark, tiny_tables)
    duplicated_df = inputs["model_factors"].union(
        inputs["model_factors"].where("factor_type = 'HCC Count'")
    )
    with pytest.raises(CheckFailed, match="unique on model_factors"):
        build_marts(
            inputs.replacing(model_factors=duplicated_df),
            Warehouse(spark, tmp_path / "output"),
            DEFAULT_OPTIONS,
        )
    assert not (tmp_path / "output").exists()


def test_lenient_build_reports_errors_without_failing(spark, tiny_tables, tmp_path):
    inputs = Inputs(spark, tiny_tables)
    duplicated_inputs = inputs.replacing(
        patients=inputs["patients"].union(inputs["patients"])
    )
    build = build_marts(
        duplicated_inputs,
        Warehouse(spark, tmp_path),
        DEFAULT_OPTIONS,
        ["suspect_summary"],
        False,
        Strictness.LENIENT,
    )
    assert build.built == ("suspect_summary",) and "error" in {
        check.outcome for check in build.input_checks
    }


def test_strict_audit_failure_or_unknown_chronic_list_publishes_nothing(
    spark, tiny_tables, tmp_path
):
    inputs = Inputs(spark, tiny_tables)
    warehouse = Warehouse(spark, tmp_path / "output")
    with pytest.raises(AuditFailed, match="unique on medical_claims"):
        build_marts(inputs, warehouse, DEFAULT_OPTIONS, strictness=Strictness.STRICT)
    with pytest.raises(ValueError, match="no chronic list named cronic_hccs"):
        build_marts(
            inputs, warehouse, replace(DEFAULT_OPTIONS, chronic_list="cronic_hccs")
        )
    assert not (tmp_path / "output").exists()


def test_build_with_supplied_hccs_succeeds_and_warns_on_unexpected_values(
    spark, small_tables, tmp_path
):
    options = replace(DEFAULT_OPTIONS, use_supplied_hccs=True)
    build = build_marts(
        Inputs(spark, small_tables), Warehouse(spark, tmp_path), options
    )
    violations = collect_sorted(
        build.check_report().where("outcome != 'pass' AND relation_name != 'patients'")
    )
    assert len(build.built) == 14
    assert [(column, outcome) for _, column, *_, outcome in violations] == [
        ("hcc_source", "warn"),
        ("hcc_type", "warn"),
    ]
