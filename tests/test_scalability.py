"""Query plan properties that affect cluster performance but do not show up in small test results."""

import re
from collections import Counter

import pytest
from pyspark import SparkContext

from riskloom import Inputs, RecapturePlan, RiskPlan
from riskloom.analytics.coding_intensity import fit_provider_effects
from riskloom.plans import refresh
from riskloom.plans.loads import FEEDS
from riskloom.plans.refresh import MonthlyScoreTable
from riskloom.queries.presets import DEFAULT_OPTIONS
from riskloom.session import configured
from riskloom.sources.scratch import Scratch, checkpoint_df, shared_folder
from riskloom.sources.value_sets import ValueSets
from tests.made_up import (
    make_claims_and_diagnoses,
    make_code_set_entry,
    make_diagnosis_mappings,
    patient,
    span,
)
from tests.support import collect_sorted, make_inputs, write_tables


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """A session with automatic broadcast joins disabled, so Spark treats every table as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_scoring_scans_each_large_table_once_and_uses_only_equi_joins(
    large, tiny_tables
):
    physical_plan = get_physical_plan(
        RiskPlan(Inputs(large, tiny_tables), DEFAULT_OPTIONS).risk_scores_monthly
    )
    for table in (
        "medical_claims",
        "diagnoses",
        "eligibility",
        "member_months",
        "patients",
    ):
        assert physical_plan.count(f"/{table}.parquet") == 1
    assert not re.search(
        "Cartesian|NestedLoop|Python|Exchange SinglePartition", physical_plan
    )


def test_gaps_and_suspects_use_only_equi_joins(large, tiny_tables):
    plan = RecapturePlan(Inputs(large, tiny_tables), DEFAULT_OPTIONS)
    for df in (plan.billed_hccs, plan.suspecting.suspect_list_all, plan.hcc_status):
        assert not re.search(
            "Cartesian|NestedLoop|Python|Exchange SinglePartition",
            get_physical_plan(df),
        )


def test_scores_and_gaps_share_materialized_claims_and_enrollment(large, tiny_tables):
    plan = RecapturePlan(Inputs(large, tiny_tables), DEFAULT_OPTIONS)
    plan.share_with_risk()
    for df in (plan.risk.factor_spells, plan.billed_hccs, plan.member_years):
        assert not re.search(
            "/(medical_claims|eligibility|patients).parquet", get_physical_plan(df)
        )


def test_ledger_is_not_reshuffled_after_gap_join(large, tiny_tables):
    status_df = RecapturePlan(Inputs(large, tiny_tables), DEFAULT_OPTIONS).ledger_status
    yearly_counts_df = status_df.groupBy(
        "person_id", "payer", "data_source", "payment_year", "model_version"
    ).count()
    assert get_physical_plan(yearly_counts_df).count("Exchange") == get_physical_plan(
        status_df
    ).count("Exchange")


def test_no_broadcast_above_size_limit(large, tiny_tables):
    inputs = Inputs(large, tiny_tables)
    assert "Broadcast" in get_physical_plan(RiskPlan(inputs).risk_scores_monthly)
    over_limit_plan = RiskPlan(inputs, values=ValueSets(inputs, broadcast_limit=1000))
    assert not re.search(
        "Broadcast|Coalesce 1", get_physical_plan(over_limit_plan.risk_scores_monthly)
    )


def test_single_payment_year_pushes_down_claim_date_filter_and_prunes_columns(
    large, tiny_tables
):
    physical_plan = get_physical_plan(
        RiskPlan(Inputs(large, tiny_tables), DEFAULT_OPTIONS)
        .for_years(2025)
        .risk_scores_annual
    )
    (scan,) = [
        line for line in physical_plan.splitlines() if "/medical_claims.parquet" in line
    ]
    assert "GreaterThanOrEqual(claim_end_date,2024-01-01)" in scan
    assert "paid_amount" not in scan


def test_duplicates_and_hot_key_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    visits = make_claims_and_diagnoses(*[("hot", "2024-05-01", "1")] * 800)
    visits["diagnoses"] += visits["diagnoses"][:1] * 5000
    visits["medical_claims"] += visits["medical_claims"][:1] * 5000
    plan = RiskPlan(
        make_inputs(session, code_sets=make_diagnosis_mappings("1"), **visits)
    )
    rows_per_partition = Counter(collect_sorted(plan.codings, "spark_partition_id()"))
    assert rows_per_partition.total() == 800
    assert max(rows_per_partition.values()) < 200
    assert collect_sorted(plan.coded_years, "size(coded)") == [1]


def count_shuffled_rows(df) -> int:
    """Run the query and return the total shuffle records written. Requires adaptive execution to be disabled."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def test_refresh_shuffles_only_rows_of_affected_persons(spark, small_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = RiskPlan(Inputs(session, small_tables))
    score_table = MonthlyScoreTable(session, tmp_path)
    score_table.publish(plan.inputs)
    affected_df = checkpoint_df(
        plan.inputs["patients"]
        .select("person_id", "data_source")
        .sort("person_id")
        .offset(9)
        .limit(5)
    )
    assert (
        0
        < count_shuffled_rows(
            score_table.restatements(plan, affected_df, plan.calendar)
        )
        < count_shuffled_rows(plan.score_spells) / 20
    )


@pytest.fixture(scope="module")
def skew_sensitive(spark):
    """A session in which AQE treats a partition of a few thousand rows as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


@pytest.fixture(scope="module")
def hot_member_tables(tmp_path_factory) -> str:
    """Skewed tables in which one member has 90% of the claims, each from a different provider."""
    person_ids = ["hot"] * 9000 + [f"p{i}" for i in range(1000)]
    feeds = make_claims_and_diagnoses(
        *((person_id, "2024-05-01", "1") for person_id in person_ids),
        ("p0", "2025-12-01", "1"),
    )
    for i, claim in enumerate(feeds["medical_claims"]):
        claim["rendering_npi"] = str(i)
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        patients=map(patient, set(person_ids)),
        eligibility=map(span, set(person_ids)),
        code_sets=[
            *make_diagnosis_mappings("1"),
            make_code_set_entry("chronic_hccs", "1", chronic_flag=1),
        ],
        **feeds,
    )


def test_refresh_too_large_to_broadcast_uses_skew_join_for_hot_key(
    skew_sensitive, hot_member_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "broadcast_if_small", lambda df: df)
    inputs = Inputs(skew_sensitive, hot_member_tables)
    repartitioned_inputs = inputs.replacing(
        **{name: checkpoint_df(inputs[name].repartition(8)) for name in FEEDS}
    )
    plan = RiskPlan(repartitioned_inputs)
    score_table = MonthlyScoreTable(skew_sensitive, tmp_path)
    score_table.publish(plan.inputs)
    all_persons_df = checkpoint_df(
        plan.inputs["patients"].select("person_id", "data_source")
    )
    changes_df = score_table.restatements(plan, all_persons_df, plan.calendar)
    # Exclude this rule because it replaces the whole plan, including the joins, when the result is empty.
    empty_relation_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    with configured(
        skew_sensitive,
        {"spark.sql.adaptive.optimizer.excludedRules": empty_relation_rule},
    ):
        assert changes_df.collect() == []
    # One join for the claims and one for the diagnoses.
    assert (
        len(re.findall(r"Join\(skew=true\) .*LeftSemi", get_physical_plan(changes_df)))
        >= 2
    )


def test_provider_effects_use_skew_joins_and_release_intermediate_storage(
    skew_sensitive, monkeypatch
):
    session = skew_sensitive
    original_store = Scratch.store
    physical_plans = []
    stored_counts = []

    def spy_store(scratch, df, *args):
        if "margin" in df.columns:
            df.toArrow()
            physical_plans.append(get_physical_plan(df))
            stored_counts.append(len(scratch._made))
        return original_store(scratch, df, *args)

    monkeypatch.setattr(Scratch, "store", spy_store)
    member_exprs = (
        "if(id < 9000, 'hot', string(id % 300)) AS person_id",
        "'plan' AS payer",
        "'feed' AS data_source",
    )
    fit_provider_effects(
        session.range(10_000).selectExpr(
            *member_exprs, "string(id % 9000) AS rendering_npi", "id % 7 AS hccs"
        )
    )
    assert (
        len(physical_plans) > 1
        and all("skew=true" in plan for plan in physical_plans)
        and max(stored_counts) <= 3
    )


def test_checkpoint_writes_to_configured_directory(spark):
    files = checkpoint_df(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_directory_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
