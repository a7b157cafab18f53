"""Tests for claim batch upserts and incremental score refreshes."""

from datetime import datetime

import pytest

from riskloom import Inputs, RiskPlan
from riskloom.functions.columns import column_map
from riskloom.plans import refresh
from riskloom.plans.claim_lines import ClaimLineTable
from riskloom.plans.refresh import MonthlyScoreTable
from tests.made_up import make_inpatient_claim
from tests.support import assert_same_rows, collect_sorted, make_inputs

FIRST_DELIVERY = [
    make_inpatient_claim(
        "corrected", "2024-01-01", paid_amount="90.00", ingest_datetime="2024-02-01"
    ),
    make_inpatient_claim(
        "tied", "2024-01-01", paid_amount="5.00", ingest_datetime="2024-02-01"
    ),
    make_inpatient_claim("corrected", "2024-01-01", paid_amount="7.00", payer=None),
]
SECOND_DELIVERY = [
    make_inpatient_claim(
        "corrected", "2024-01-01", paid_amount=None, ingest_datetime="2025-02-01"
    ),
    make_inpatient_claim(
        "tied", "2024-01-01", paid_amount=None, ingest_datetime="2024-02-01"
    ),
    make_inpatient_claim(
        "tied", "2024-01-01", paid_amount="4.00", ingest_datetime="2024-02-01"
    ),
]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 0)])
def test_upsert_keeps_latest_line_in_any_order_and_replay_is_noop(
    spark, tmp_path, order
):
    batches = [
        make_inputs(spark, medical_claims=rows)
        for rows in (FIRST_DELIVERY, SECOND_DELIVERY)
    ]
    claim_table = ClaimLineTable(spark, tmp_path)
    folder_history = []
    for index in order:
        claim_table.apply(batches[index]["medical_claims"])
        folder_history.append(claim_table.current().folders)
    assert collect_sorted(claim_table.read(), "claim_id", "payer", "paid_amount") == [
        ("corrected", None, "7.00"),
        ("corrected", "plan", None),
        ("tied", "plan", "5.00"),
    ]
    assert folder_history[-1] == folder_history[-2]


def test_late_arriving_diagnoses_rescore_only_affected_years(
    spark, sql_engine, tiny_tables, tmp_path, monkeypatch
):
    inputs = Inputs(spark, tiny_tables)
    score_table = MonthlyScoreTable(spark, tmp_path)
    claim_years_df = inputs["medical_claims"].selectExpr(
        "claim_id", "year(coalesce(claim_end_date, claim_start_date)) AS year"
    )
    claims_2024_df = (
        claim_years_df.filter("year = 2024")
        .join(claim_years_df.filter("year != 2024"), "claim_id", "left_anti")
        .distinct()
    )
    ingest_override = column_map(
        ingest_datetime="if(year = 2024, TIMESTAMP'2041-01-01', ingest_datetime)"
    )
    inputs = inputs.replacing(
        diagnoses=inputs["diagnoses"]
        .join(claims_2024_df, "claim_id", "left")
        .withColumns(ingest_override)
    )
    score_table.publish(inputs, datetime(2040, 1, 1))
    original_differences = refresh._differences
    compared_years = []

    def spy_on_differences(old_df, new_df):
        compared_years.extend(
            collect_sorted(old_df.unionByName(new_df), "payment_year")
        )
        return original_differences(old_df, new_df)

    monkeypatch.setattr(refresh, "_differences", spy_on_differences)
    assert (
        set(collect_sorted(score_table.refresh(inputs), "payment_year"))
        == set(compared_years)
        == {2025}
    )
    assert_same_rows(
        score_table.scores.read(), sql_engine(tiny_tables).result("risk_scores_monthly")
    )


def test_refresh_deletes_scores_for_removed_members(spark, tiny_tables, tmp_path):
    inputs = Inputs(spark, tiny_tables)
    score_table = MonthlyScoreTable(spark, tmp_path)
    score_table.publish(inputs)
    filtered_inputs = inputs.replacing(
        patients=inputs["patients"].filter("sex = 'female'")
    )
    assert set(
        collect_sorted(
            score_table.refresh(filtered_inputs),
            "change_type",
            "new_payment_risk_score",
        )
    ) == {("delete", None)}
    assert_same_rows(
        score_table.scores.read(), RiskPlan(filtered_inputs).risk_scores_monthly
    )


@pytest.mark.parametrize(
    "held_back", ["year(ingest_datetime) = 2025", "hash(claim_id) % 2 = 0"]
)
def test_out_of_order_or_deleted_rows_restate_scores(
    spark, sql_engine, tiny_tables, tmp_path, held_back
):
    inputs = Inputs(spark, tiny_tables)
    score_table = MonthlyScoreTable(spark, tmp_path)
    (data_source,) = collect_sorted(inputs["diagnoses"], "mode(data_source)")
    partial_inputs = inputs.replacing(
        diagnoses=inputs["diagnoses"].filter(
            f"NOT (data_source = '{data_source}' AND {held_back})"
        )
    )
    score_table.publish(partial_inputs)
    initial_scores_df = score_table.scores.read()
    assert not score_table.refresh(inputs).isEmpty()
    assert_same_rows(
        score_table.scores.read(), sql_engine(tiny_tables).result("risk_scores_monthly")
    )
    score_table.refresh(partial_inputs)
    assert_same_rows(score_table.scores.read(), initial_scores_df)
