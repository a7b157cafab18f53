"""Tests for table storage and publishing."""

import pytest
from pyspark.errors import PySparkException

from riskloom.operators.checks import (
    WARN,
    accepted_values,
    count_duplicate_key_rows,
    not_null,
)
from riskloom.operators.relational import create_literal_df
from riskloom.plans.claim_lines import ClaimLineTable
from riskloom.plans.publishing import CheckFailed, publish
from riskloom.sources.files import Folder
from riskloom.sources.tables import KeyedTable, Table
from tests.support import make_arrow_table, collect_sorted


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, "key string, value int", values)


def test_read_returns_only_latest_commit(spark, rows, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)), author="second")
    table.draft(rows(("c", 3)))
    assert collect_sorted(Table(spark, tmp_path).read()) == [("b", 2)]
    assert table.notes() == {"author": "second"}
    assert len(table.superseded()) == 2


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(1).selectExpr(
                "string(raise_error('lost')) AS key", "2 AS value"
            )
        )
    assert collect_sorted(table.read()) == [("a", 1)]


def test_commit_record_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.add_text("record", "first é")
    with pytest.raises(FileExistsError):
        folder.add_text("record", "second")
    assert folder.names() == ["record"]
    assert folder.read_text("record") == "first é"


def test_merge_inserts_updates_and_deletes(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.merge(rows(("a", 1), ("b", 1), (None, 1), ("", 1)))
    table.merge(
        rows((None, 2), ("b", None), ("c", 2), ("never", None)),
        delete_where="value IS NULL",
    )
    table.merge(rows(("c", 3)))
    assert collect_sorted(table.read()) == [(None, 2), ("", 1), ("a", 1), ("c", 3)]
    assert collect_sorted(table.alongside(rows((None, 9), ("b", 9)))) == [
        (None, 2, True),
        (None, 9, False),
        ("b", 9, False),
    ]


def test_upsert_keeps_top_ranked_row_across_deletes_and_compaction(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(rows(("a", 1), ("a", 2), ("b", 5)), "value DESC")
    table.upsert(rows(("a", 3), ("b", 4), ("c", 7), (None, 1)), "value DESC")
    table.merge(rows(("c", None)), delete_where="true")
    table.upsert(rows(("c", 1), (None, 2), ("d", 1)), "value DESC")
    expected = [(None, 2), ("a", 3), ("b", 5), ("c", 1), ("d", 1)]
    assert collect_sorted(table.read()) == expected
    table.compact()
    assert (
        collect_sorted(table.read()) == expected and len(table.current().folders) == 1
    )


def test_insert_only_claim_line_batches_are_read_without_shuffle(spark, tmp_path):
    table = ClaimLineTable(spark, tmp_path)
    for claim_id in ("first", "second"):
        table.apply(
            spark.createDataFrame(
                make_arrow_table("medical_claims", [{"claim_id": claim_id}])
            )
        )
    assert collect_sorted(table.read(), "claim_id") == ["first", "second"]
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_table_is_compacted_after_max_changes(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_changes=2)
    for batch in range(4):
        table.merge(
            rows(("latest", batch), (f"own {batch}", batch or None)),
            "value IS NULL",
            batch=batch,
        )
    assert len(table.current().folders) == 2
    assert table.notes() == {"batch": 3}
    assert collect_sorted(table.read()) == [
        ("latest", 3),
        ("own 1", 1),
        ("own 2", 2),
        ("own 3", 3),
    ]


def test_duplicate_key_count_ignores_hash_collisions(spark):
    # Spark's hashes skip nulls, so the first two keys collide.
    keys = [("a", None), (None, "a"), ("b", None), ("b", None), ("b", None)]
    assert (
        count_duplicate_key_rows(
            create_literal_df(spark, "one string, two string", keys[:2]), ["one", "two"]
        )
        == 0
    )
    assert (
        count_duplicate_key_rows(
            create_literal_df(spark, "one string, two string", keys), ["one", "two"]
        )
        == 3
    )


def test_publish_records_warnings_and_aborts_on_errors(spark, rows, tmp_path):
    table = Table(spark, tmp_path)
    rules = [not_null("value", WARN), accepted_values("value", [1, 2])]
    publish(table, rows(("a", 1), ("b", None)), "things", rules, ["key"])
    assert [check["outcome"] for check in table.notes()["checks"]] == [
        "warn",
        "pass",
        "pass",
    ]

    with pytest.raises(CheckFailed) as exc_info:
        publish(table, rows(("a", 1), ("a", 7)), "things", rules, ["key"])
    failures = [
        (failure.rule_name, failure.failing_rows) for failure in exc_info.value.failures
    ]
    assert failures == [("accepted_values", 1), ("unique", 2)]
    assert collect_sorted(table.read()) == [("a", 1), ("b", None)]


@pytest.mark.parametrize("partition_by", [(), ["key"]])
@pytest.mark.parametrize(
    ("wanted", "counts"), [("true", (100, 10)), ("false", (0, 0)), ("id < 0", (0, 0))]
)
def test_column_rules_count_each_written_row_once(
    spark, tmp_path, partition_by, wanted, counts
):
    ids_df = (
        spark.range(100)
        .filter(wanted)
        .join(spark.range(200).repartition(3), "id")
        .sort("id")
    )
    table = Table(spark, tmp_path, partition_by)
    publish(
        table,
        ids_df.selectExpr("id % 2 AS key", "nullif(id % 10, 0) AS value"),
        "",
        [not_null("value", WARN)],
    )
    (check,) = table.notes()["checks"]
    assert (
        check["checked_rows"],
        check["failing_rows"],
    ) == counts and table.read().count() == counts[0]


def test_batch_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    def make_df(*values):
        return create_literal_df(spark, "key string, feed string, value int", values)

    table = KeyedTable(spark, tmp_path, ["key", "feed"], ["feed"], max_changes=2)
    table.merge(make_df(("a", "quiet", 1), ("a", "busy", 1), ("b", "busy", 1)))
    (unaffected_file,) = collect_sorted(
        table.read().filter("feed = 'quiet'"), "input_file_name()"
    )
    for value in (2, 3):
        affected_df = table.alongside(make_df(("a", "busy", value)))
        assert (
            collect_sorted(affected_df, "value") == [value - 1, value]
            and unaffected_file not in affected_df.inputFiles()
        )
        assert (
            "EqualTo(key,a)"
            in affected_df._jdf.queryExecution().executedPlan().toString()
        )
        table.merge(affected_df.filter("NOT stored").drop("stored"))
    assert (
        len(table.current().folders) == 2
        and unaffected_file in table.read().inputFiles()
    )
    assert collect_sorted(table.read()) == [
        ("a", "busy", 3),
        ("a", "quiet", 1),
        ("b", "busy", 1),
    ]
    assert len(table.superseded()) == 3
