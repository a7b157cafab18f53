"""Tests for deduplicating staged tables with a bounded number of rows per task."""

import pyarrow.parquet as pq
import pytest

from riskloom import Inputs
from riskloom.operators import relational
from riskloom.plans.staging import stage_core_tables
from riskloom.queries.staging import staged_diagnoses, staged_lab_results
from tests.support import collect_sorted, write_tables
from tests.test_scalability import get_physical_plan


@pytest.fixture
def large_tables(tmp_path, monkeypatch) -> str:
    """Write 1,000 diagnoses and 1,000 lab results, each appearing twice, and set the limit to 100 rows per task."""
    monkeypatch.setattr(relational, "_DISTINCT_ROWS_PER_TASK", 100, raising=False)
    diagnoses = [{"claim_id": str(i // 2)} for i in range(2000)]
    lab_results = [{"lab_result_id": str(i // 2)} for i in range(2000)]
    return write_tables(
        tmp_path / "input", diagnoses=diagnoses, lab_results=lab_results
    )


def test_staging_scales_partition_count_with_row_count(spark, large_tables, tmp_path):
    counts_df = stage_core_tables(Inputs(spark, large_tables), str(tmp_path / "staged"))
    assert collect_sorted(counts_df) == [
        ("diagnoses", "feed", 2000, 1000, 1),
        ("lab_results", "feed", 2000, 1000, 1),
    ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "staged/diagnoses").rglob("*.parquet")
        )
        <= 100
    )


@pytest.mark.parametrize("query", [staged_diagnoses, staged_lab_results])
def test_large_table_deduplication_skips_map_side_aggregation(
    spark, large_tables, query
):
    staged_df = query(spark, large_tables)
    after_shuffle, before_shuffle = get_physical_plan(staged_df).split("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
    assert staged_df.count() == 1000


@pytest.mark.parametrize("rows_per_task, tasks", [(5, 200), (1, 250)])
def test_partition_size_grows_up_to_8x_to_avoid_map_side_sort(
    spark, large_tables, monkeypatch, rows_per_task, tasks
):
    monkeypatch.setattr(relational, "_DISTINCT_ROWS_PER_TASK", rows_per_task)
    staged_df = staged_diagnoses(spark, large_tables)
    assert staged_df.rdd.getNumPartitions() == tasks
    assert collect_sorted(staged_df, "claim_id") == sorted(map(str, range(1000)))
