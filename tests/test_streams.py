"""Tests that each streaming job matches its batch result regardless of batching, row order and restarts."""

import os
import random
import shutil
from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from riskloom import Inputs
from riskloom.queries.presets import DEFAULT_OPTIONS
from riskloom.sources.tables import KeyedTable
from riskloom.streaming.claim_feed_monitor import ClaimFeedMonitor
from riskloom.streaming.gap_worklist import GapWorklistStream
from riskloom.streaming.hcc_capture import HccCaptureStream
from riskloom.streaming.hcc_history import HccHistoryStream
from riskloom.streaming.job import StreamJob
from riskloom.streaming.kidney_suspects import KidneySuspectStream
from tests.made_up import (
    CLINICAL_CONCEPTS,
    make_diagnosis,
    make_code_set_entry,
    make_lab_result,
    make_diagnosis_mappings,
    make_inpatient_claim,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    computed_ahead,
    collect_sorted,
)

DELIVERIES = 3
SECONDS_PER_YEAR = 365 * 86_400

JOBS = {
    "stream_hcc_history": (HccHistoryStream, ["diagnoses"]),
    "stream_hcc_capture": (HccCaptureStream, ["diagnoses", "medical_claims"]),
    "stream_gap_worklist": (GapWorklistStream, ["diagnoses"]),
    "stream_kidney_suspects": (KidneySuspectStream, ["lab_results"]),
    "stream_claim_feed_monitor": (ClaimFeedMonitor, ["medical_claims"]),
}


def write_feed_file(
    base_dir: Path, feed: str, batch_index: int, arrow_table: pa.Table
) -> None:
    """Write a Parquet file to a feed, backdating its mtime by one year per batch to simulate late-arriving data."""
    path = base_dir / f"{feed}.parquet" / f"delivery-{batch_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table, path)
    os.utime(path, (path.stat().st_mtime - batch_index * SECONDS_PER_YEAR,) * 2)


def split_into_random_batches(path: Path) -> list[pa.Table]:
    arrow_table = pq.read_table(path)
    shuffled_indices = random.Random(path.name).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[batch_index::DELIVERIES])
        for batch_index in range(DELIVERIES)
    ]


def with_failure_after_commit(
    job_cls: type[StreamJob], failed_locations: set[str]
) -> type[StreamJob]:
    """Return a subclass of the job that fails once per table, right after the next commit to that table."""

    class FailingTable(KeyedTable):
        def merge(self, *args, **kwargs):
            merged = super().merge(*args, **kwargs)
            if self.location not in failed_locations:
                failed_locations.add(self.location)
                raise ConnectionError("stopped")
            return merged

    class FailingJob(job_cls):
        def keyed_table(self, *args):
            table = super().keyed_table(*args)
            return FailingTable(
                table.spark, table.location, table.key, table.partition_by
            )

    return FailingJob


def run_with_interruptions(
    spark: SparkSession, job_name: str, source_dir: Path, work_dir: Path
) -> DataFrame:
    job_cls, feeds = JOBS[job_name]
    batches = {
        feed: split_into_random_batches(source_dir / f"{feed}.parquet")
        for feed in feeds
    }
    for static_table in {"code_sets", "medical_claims"} - set(feeds):
        shutil.copyfile(
            source_dir / f"{static_table}.parquet", work_dir / f"{static_table}.parquet"
        )

    def create_job(cls: type[StreamJob]) -> StreamJob:
        return cls(
            Inputs(spark, work_dir),
            work_dir / "job",
            DEFAULT_OPTIONS,
            files_per_batch=1,
        )

    for feed in feeds:
        write_feed_file(work_dir, feed, 0, batches[feed][0])
    create_job(job_cls).catch_up()
    for feed, batch_index in product(feeds, range(1, DELIVERIES)):
        write_feed_file(work_dir, feed, batch_index, batches[feed][batch_index])

    failed_locations: set[str] = set()
    while create_job(job_cls).table.location not in failed_locations:
        with pytest.raises(StreamingQueryException, match="stopped"):
            create_job(with_failure_after_commit(job_cls, failed_locations)).catch_up()
    return create_job(job_cls).catch_up()


@pytest.fixture(scope="module")
def results(request, spark, tiny_tables, tmp_path_factory):
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with computed_ahead(
        request,
        lambda name: run_with_interruptions(
            spark, name, Path(tiny_tables), work_dirs[name]
        ),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failure_after_any_commit(
    name, results, sql_engine, tiny_tables
):
    assert_same_rows(results[name].result(), sql_engine(tiny_tables).result(name))


def test_kidney_suspect_is_created_by_late_result_then_restaged_and_retracted(
    spark, tmp_path
):
    pq.write_table(
        make_arrow_table("code_sets", CLINICAL_CONCEPTS), tmp_path / "code_sets.parquet"
    )
    batches = [
        ("2024-06-01", "20", []),
        ("2024-01-01", "40", ["328"]),
        ("2024-02-01", "10", ["327"]),
        ("2024-06-02", "90", []),
    ]
    for batch_index, (result_date, result, expected) in enumerate(batches):
        write_feed_file(
            tmp_path,
            "lab_results",
            batch_index,
            make_arrow_table(
                "lab_results", [make_lab_result("p", result_date, result)]
            ),
        )
        assert (
            collect_sorted(
                KidneySuspectStream(
                    Inputs(spark, tmp_path), tmp_path / "job"
                ).catch_up(),
                "hcc_code",
            )
            == expected
        )


def test_history_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, tiny_tables, tmp_path
):
    session = spark.newSession()
    HccHistoryStream(Inputs(session, tiny_tables), tmp_path).catch_up()
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_claim_arriving_after_its_diagnosis_closes_worklist_item(spark, tmp_path):
    code_sets = [
        *make_diagnosis_mappings("1", years=(2026, 2027)),
        make_code_set_entry("chronic_hccs", "1", chronic_flag=1),
    ]
    pq.write_table(
        make_arrow_table("code_sets", code_sets), tmp_path / "code_sets.parquet"
    )
    batches = [
        (
            make_inpatient_claim("opens", "2025-03-01"),
            [make_diagnosis("opens", "D1"), make_diagnosis("closes", "D1")],
            (None, "open"),
        ),
        (
            make_inpatient_claim("closes", "2026-02-01"),
            [make_diagnosis("another", "D1", person="q")],
            ("2026-02-01", "closed"),
        ),
    ]
    job = GapWorklistStream(Inputs(spark, tmp_path), tmp_path / "job", DEFAULT_OPTIONS)
    for batch_index, (claim, diagnoses, expected) in enumerate(batches):
        write_feed_file(
            tmp_path,
            "medical_claims",
            batch_index,
            make_arrow_table("medical_claims", [claim]),
        )
        write_feed_file(
            tmp_path, "diagnoses", batch_index, make_arrow_table("diagnoses", diagnoses)
        )
        assert collect_sorted(
            job.catch_up(), "last_prior_date", "closed_date", "status"
        ) == [("2025-03-01", *expected)]


def test_worklist_cannot_resume_in_different_year(spark, tiny_tables, tmp_path):
    GapWorklistStream(Inputs(spark, tiny_tables), tmp_path, DEFAULT_OPTIONS).catch_up()
    with pytest.raises(ValueError, match="worklist of 2026"):
        GapWorklistStream(
            Inputs(spark, tiny_tables),
            tmp_path,
            replace(DEFAULT_OPTIONS, as_of=date(2027, 1, 1)),
        ).start()
