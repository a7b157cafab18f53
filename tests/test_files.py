"""Tests for value-set snapshots and CMS flat files."""

import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from riskloom import Inputs
from riskloom.plans.flat_file_scoring import assign_hccs
from riskloom.quality.audit import AuditFailed
from riskloom.sources.flat_files import read_diagnosis_codes, write_flat_files
from riskloom.sources.schemas import SchemaError
from riskloom.sources.snapshots import SET_COLUMNS, ValueSetStore, write_snapshot
from riskloom.sources.value_sets import ValueSets
from tests.made_up import (
    make_diagnosis,
    make_code_set_entry,
    make_model_factor,
    make_diagnosis_mappings,
    make_hierarchy_pairs,
    patient,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_sorted,
    make_inputs,
)

# Edge cases for CSV quoting, escaping, encoding and null handling.
EDGE_CASE_STRINGS = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    "\\N",
    "a\nb",
    "a\r\nb",
    "cr\r",
    "#α😀",
    "null",
]


def test_snapshot_round_trips_value_sets_with_one_file_per_set(
    spark, tiny_tables, tmp_path
):
    inputs = Inputs(spark, tiny_tables)
    write_snapshot(inputs, tmp_path / "snapshots")
    loaded = ValueSetStore(spark, tmp_path / "store").load(tmp_path / "snapshots")
    assert len(list((tmp_path / "snapshots" / "1.0.0").rglob("*.csv.gz"))) == 16
    for table in SET_COLUMNS:
        assert_same_rows(loaded[table], inputs[table].replace("", None))


def test_edge_case_strings_round_trip_and_empty_strings_become_null(spark, tmp_path):
    rows = [
        make_code_set_entry("odd: set/name", text, map_target=text)
        for text in (*EDGE_CASE_STRINGS, "", None)
    ]
    inputs = make_inputs(
        spark, code_sets=rows, model_factors=[make_model_factor("Disease", 1e-5)] * 2
    )
    write_snapshot(inputs, tmp_path / "snapshots")
    loaded = ValueSetStore(spark, tmp_path / "store").load(tmp_path / "snapshots")
    for table in SET_COLUMNS:
        assert_same_rows(loaded[table], inputs[table].replace("", None))


def test_loading_another_version_replaces_value_sets(spark, tmp_path):
    versions = {
        "1": [
            make_code_set_entry("kept", "old"),
            make_code_set_entry("retired", "old"),
        ],
        "2": [make_code_set_entry("kept", "new")],
    }
    store = ValueSetStore(spark, tmp_path / "store")
    for version, rows in versions.items():
        inputs = make_inputs(
            spark, code_sets=rows, model_factors=[make_model_factor("Disease", 0.1)]
        )
        write_snapshot(inputs, tmp_path / "snapshots", version)
        store.load(tmp_path / "snapshots", version)
    assert collect_sorted(store.read("2")["code_sets"], "set_name", "hcc_code") == [
        ("kept", "new")
    ]
    with pytest.raises(FileNotFoundError):
        store.read("1")
    with pytest.raises(AnalysisException, match="already exists"):
        write_snapshot(inputs, tmp_path / "snapshots", "2")


def test_strict_load_rejects_invalid_value_sets(spark, tiny_tables, tmp_path):
    write_snapshot(Inputs(spark, tiny_tables), tmp_path / "snapshots")
    store = ValueSetStore(spark, tmp_path / "store")
    with pytest.raises(AuditFailed, match="rates on model_factors"):
        store.load(tmp_path / "snapshots", strict=True)
    assert store.table("code_sets", "chronic_hccs").latest() is None


def write_value_set(root: Path, partition_dir: str, csv_text: str) -> None:
    path = root / "1.0.0" / partition_dir / "set.csv.gz"
    path.parent.mkdir(parents=True)
    path.write_bytes(gzip.compress(csv_text.encode()))


def test_snapshot_file_can_omit_unused_columns(spark, tmp_path):
    write_value_set(
        tmp_path, "code_sets/set_name=chronic_hccs", "chronic_flag,hcc_code\n1,007\n"
    )
    write_value_set(
        tmp_path,
        "model_factors/factor_type=Adjustment",
        "model_version,blend_weight\nV28,0.33\n",
    )
    loaded = ValueSetStore(spark, tmp_path / "store").load(tmp_path)
    expected_entry = make_code_set_entry(
        "chronic_hccs", "007", model_version=None, chronic_flag=1
    )
    assert_same_rows(
        loaded["code_sets"], make_arrow_table("code_sets", [expected_entry])
    )
    assert collect_sorted(loaded["model_factors"], "factor_type", "blend_weight") == [
        ("Adjustment", 0.33)
    ]


@pytest.mark.parametrize(
    ("text", "refusal", "message"),
    [
        ("hcc,chronic_flag\n1,1\n", SchemaError, "no column hcc"),
        ("chronic_flag\nyes\n", Py4JJavaError, "MALFORMED"),
    ],
)
def test_load_rejects_unknown_column_or_malformed_value(
    spark, tmp_path, text, refusal, message
):
    write_value_set(tmp_path, "code_sets/set_name=chronic_hccs", text)
    with pytest.raises(refusal, match=message):
        ValueSetStore(spark, tmp_path / "store").load(tmp_path)


@pytest.fixture(scope="module")
def values(spark):
    return ValueSets(
        make_inputs(
            spark,
            code_sets=[
                *make_diagnosis_mappings("1", "2", "223"),
                *make_hierarchy_pairs("1", "2"),
            ],
        )
    )


def test_assigns_payment_hccs_from_exported_files(spark, values, tmp_path):
    codes = [
        ("007", "D1"),
        ("007", "D2"),
        ("007", "D2"),
        ("heart", "D223"),
        ("heart", " D1"),
        ("nobody", "D1"),
    ]
    inputs = make_inputs(
        spark,
        patients=[
            patient("007", "1950-12-03"),
            patient("007", None, "M", data_source="01"),
            patient("heart", sex="male"),
        ],
        diagnoses=[
            make_diagnosis(None, code, person=person_id)
            for person_id, code in [*codes, ("007", None)]
        ],
    )
    write_flat_files(inputs["patients"], inputs["diagnoses"], tmp_path)
    assert collect_sorted(assign_hccs(spark, tmp_path, values, 2026)) == [
        ("007", "01", None, None, None),
        ("007", "feed", "female", "1950-12-03", "1"),
        ("heart", "feed", "male", "1950-01-01", None),
    ]


def test_reads_flat_files_with_extra_columns_and_crlf_line_endings(
    spark, values, tmp_path
):
    files = {
        "beneficiaries": "ID,DOB,SEX,OREC,LTIMCAID,NEMCAID\r\nA,1/2/1950,2,0,0,0\r\nB,02/30/1975,1,1,0,0\r\n",
        "diagnoses": "ID,ICD10\r\nA,D2\r\n",
    }
    for name, csv_text in files.items():
        (tmp_path / name / "data_source=feed").mkdir(parents=True)
        (tmp_path / name / "data_source=feed" / "file.csv").write_bytes(
            csv_text.encode()
        )
    assert collect_sorted(assign_hccs(spark, tmp_path, values, 2026)) == [
        ("A", "feed", "female", "1950-01-02", "2"),
        ("B", "feed", "male", None, None),
    ]


def test_large_file_splits_across_partitions_and_preserves_edge_case_ids(
    spark, tmp_path
):
    session = spark.newSession()
    ids = [*EDGE_CASE_STRINGS, "%0A", "100%", "%25\n"] * 100
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    inputs = make_inputs(
        session, diagnoses=[make_diagnosis(None, value, person=value) for value in ids]
    )
    write_flat_files(inputs["patients"], inputs["diagnoses"].coalesce(1), tmp_path)
    codes_df = read_diagnosis_codes(session, tmp_path)
    assert (
        len(codes_df.inputFiles()) == 1
        and len(set(collect_sorted(codes_df, "spark_partition_id()"))) > 3
    )
    assert collect_sorted(codes_df, "person_id", "code") == sorted(zip(ids, ids))
