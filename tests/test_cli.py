import pytest

from riskloom import Warehouse
from riskloom.cli import main
from riskloom.sources.tables import Table
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture
def run(spark, tiny_tables, tmp_path):
    """Return a function that runs a CLI command on `tiny_tables`, writing to a folder named after the command."""

    def run_command(command: str, *args) -> int:
        return main(
            [
                command,
                "--input",
                tiny_tables,
                "--output",
                str(tmp_path / command),
                *map(str, args),
            ]
        )

    return run_command


def test_build_can_use_released_value_sets(spark, run, tmp_path, capsys):
    assert run("release-value-sets", "--version", "2.1") == 0
    assert (
        run(
            "load-value-sets",
            "--input",
            tmp_path / "release-value-sets",
            "--version",
            "2.1",
        )
        == 0
    )
    value_set_args = ("--value-sets", tmp_path / "load-value-sets", "--version", "2.1")
    assert (
        run(
            "build",
            *value_set_args,
            "--payment-year",
            2024,
            "--prefix",
            "test",
            "--only",
            "risk_scores_annual"
        )
        == 0
    )
    assert "risk_scores_annual" in capsys.readouterr().out
    scores_df = Warehouse(spark, tmp_path / "build", "test").read("risk_scores_annual")
    assert set(collect_sorted(scores_df, "payment_year")) == {2024}


def test_building_disabled_mart_prints_error_and_exits_nonzero(run, capsys):
    assert run("build", "--no-claims", "--only", "risk") == 1
    assert "switched off" in capsys.readouterr().err


def test_assigns_hccs_from_exported_flat_files(spark, run, tmp_path):
    assert run("export-flat-files") == 0
    assert (
        run(
            "assign-hccs",
            "--files",
            tmp_path / "export-flat-files",
            "--payment-year",
            2026,
        )
        == 0
    )
    assert (
        not Table(spark, tmp_path / "assign-hccs")
        .read()
        .filter("hcc_code IS NOT NULL")
        .isEmpty()
    )


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    assert run("stream", "claim-feed-monitor") == 0
    assert Table(spark, tmp_path / "stream" / "result").notes() == {"batch": 0}


def test_query_writes_result_as_parquet(spark, run, sql_engine, tiny_tables, tmp_path):
    assert run("query", "member_months_by_year") == 0
    output_df = spark.read.parquet(str(tmp_path / "query"))
    assert_same_rows(output_df, sql_engine(tiny_tables).result("member_months_by_year"))


def test_query_respects_payment_year_option(spark, run, tmp_path):
    assert run("query", "risk_factors_annual", "--payment-year", 2024) == 0
    assert set(
        collect_sorted(spark.read.parquet(str(tmp_path / "query")), "payment_year")
    ) == {2024}
