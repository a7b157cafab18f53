"""Tests for reports, staging and input audits, using synthetic rows and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from riskloom import RiskPlan
from riskloom.analytics import hcc_reports, score_reports
from riskloom.operators.evidence import get_segment_coefficients
from riskloom.operators.relational import create_literal_df
from riskloom.operators.staging import stage_table
from riskloom.plans.staging import stage_core_tables
from riskloom.quality.inputs import run_column_checks, find_key_violations
from riskloom.sources.value_sets import ValueSets
from tests.made_up import (
    make_diagnosis,
    make_code_set_entry,
    make_model_factor,
    make_lab_result,
    make_observation,
    make_hierarchy_pairs,
    patient,
    make_adjustment_rates,
    span,
    make_inpatient_claim,
)
from tests.support import collect_sorted, make_inputs

DEFAULT_COLUMN_EXPRS = {
    "person_id": "'p'",
    "payer": "'plan'",
    "data_source": "'feed'",
    "payment_year": 2025,
    "model_version": "'V28'",
}
DAY = date(2024, 1, 1)


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory that adds default member, year and version columns when the schema omits them.

    A space-separated `hccs` column, if present, is split into an `hcc_codes` array.
    """

    def make_df(schema: str, *values: tuple):
        df = create_literal_df(spark, schema, values)
        extra_exprs = [
            f"{value} AS {name}"
            for name, value in DEFAULT_COLUMN_EXPRS.items()
            if name not in df.columns
        ]
        if "hccs" in df.columns:
            extra_exprs.append("array_remove(split(hccs, ' '), '') AS hcc_codes")
        return df.selectExpr("*", *extra_exprs)

    return make_df


def make_value_sets(spark, **tables) -> ValueSets:
    return ValueSets(make_inputs(spark, **tables))


def test_trends_and_percentiles_exclude_null_payers_and_scores(rows):
    schema = "payer string, risk_model_code string, payment_risk_score long, member_months int"
    scores = [
        ("a", "CNA", 1000, 12),
        ("a", "CNA", 2000, 4),
        ("a", "E", 600, None),
        ("a", "E", 400, None),
    ]
    score_intervals_df = rows(schema, *scores, ("a", "E", None, 9), (None, "E", 9, 9))
    score_intervals_df = score_intervals_df.selectExpr(
        "*", "3 AS first_month", "3 AS last_month"
    )
    columns = (
        "risk_model_code",
        "members",
        "mean_score",
        "member_months",
        "weighted_mean_score",
    )
    assert collect_sorted(
        score_reports.compute_payer_trend(score_intervals_df), *columns
    ) == [
        ("ALL", 4, 1.0, 16, 1.25),
        ("CNA", 2, 1.5, 16, 1.25),
        ("E", 2, 0.5, 0, None),
    ]
    percentiles_df = score_reports.compute_score_percentiles(
        score_intervals_df, (25, 26, 99)
    )
    assert collect_sorted(
        percentiles_df, "collection_end_date", "p25", "p26", "p99"
    ) == [("2024-03-31", 0.4, 0.6, 2.0)]


def test_version_comparison_requires_both_versions_and_treats_ties_as_unchanged(
    spark, rows
):
    paired_rows = [
        ("up", "V24", 100),
        ("up", "V28", 100),
        ("up", "V28", 300),
        ("tie", "V24", 500),
        ("tie", "V28", 500),
    ]
    factors_df = rows(
        "person_id string, model_version string, thousandths long",
        *paired_rows,
        ("one", "V28", 900),
    )
    value_sets = make_value_sets(
        spark,
        model_factors=[
            make_adjustment_rates(version, 2025, 1.0, 0.0, 0.5)
            for version in ("V24", "V28")
        ],
    )
    report_df = score_reports.compare_model_versions(
        factors_df.selectExpr("*", "'CNA' AS risk_model_code"), value_sets
    )
    assert collect_sorted(
        report_df, "members", "mean_v24", "mean_v28", "members_up", "members_down"
    ) == [(2, 0.3, 0.45, 1, 0)]


def test_decomposes_score_changes_only_for_consecutive_years(rows):
    prior_year_rows = [
        (2024, "Demographic", None, 400),
        (2024, "Disease", "1", 100),
        (2024, "Disease", "2", 200),
    ]
    current_year_rows = [
        (2025, "Demographic", None, 450),
        (2025, "Disease", "2", 230),
        (2025, "Disease", "3", 700),
    ]
    schema = "payment_year int, factor_type string, hcc_code string, thousandths long"
    factors_df = rows(
        schema,
        *prior_year_rows,
        *current_year_rows,
        (2025, "Disease", "10", None),
        (2027, "Demographic", None, 1),
    )
    (change,) = collect_sorted(score_reports.decompose_score_changes(factors_df))
    assert change[4:] == (2025, "0.680", "10,3", "1", "0.700", "0.100", "0.080")


def test_prevalence_includes_members_without_hccs_and_excludes_null_payers(rows):
    members_df = rows(
        "payer string, hccs string",
        ("a", "1 2"),
        ("a", ""),
        ("b", "1"),
        ("b", "1"),
        (None, "2"),
    )
    report = collect_sorted(
        hcc_reports.compute_prevalence(members_df),
        "payer",
        "hcc_code",
        "prevalence",
        "overall_prevalence",
    )
    assert report == [
        ("a", "1", 0.5, 0.75),
        ("a", "2", 0.5, 0.25),
        ("b", "1", 1.0, 0.75),
    ]


def test_audit_trail_breaks_date_ties_by_lowest_claim_id(rows):
    next_day = DAY + timedelta(1)
    diagnoses = [
        ("1", "c", "A", next_day),
        ("1", "b", "A", next_day),
        ("1", "a", "B", DAY),
        ("2", "a", "C", DAY),
    ]
    diagnoses_df = rows(
        "hcc_code string, claim_id string, code string, last_date date",
        *diagnoses,
        ("2", "a", "D", DAY),
    )
    support_df = hcc_reports.collect_claim_support(
        diagnoses_df.selectExpr("*", "last_date AS first_date")
    )
    audit_trail_df = hcc_reports.build_audit_trail(
        rows("hcc_code string, thousandths long", ("1", 250), ("2", None)), support_df
    )
    assert [row[5:] for row in collect_sorted(audit_trail_df)] == [
        ("1", 0.25, 3, 2, "2024-01-01", "2024-01-02", "b", False),
        ("2", None, 1, 2, "2024-01-01", "2024-01-01", "a", True),
    ]


def test_frequent_combinations_min_support_is_inclusive(rows):
    members_df = rows(
        "hccs string", *[("1 2 3",)] * 2, ("1 2 4",), ("4",), *[("5",)] * 4
    )
    assert collect_sorted(
        hcc_reports.find_frequent_combinations(members_df, 0.25),
        "hcc_codes",
        "members",
        "round(lift, 3)",
    ) == [
        ("1,2", 3, 2.667),
        ("1,2,3", 2, 7.111),
        ("1,3", 2, 2.667),
        ("2,3", 2, 2.667),
    ]
    assert collect_sorted(
        hcc_reports.find_frequent_combinations(members_df, 0.251), "hcc_codes"
    ) == ["1,2"]
    assert hcc_reports.find_frequent_combinations(
        members_df.filter("false"), 0.25
    ).isEmpty()


def test_unmapped_codes_are_deduplicated_per_day_and_threshold_is_inclusive(rows):
    unmapped_rows = [
        *((None, "A", DAY + timedelta(offset)) for offset in (0, 0, 1, 2)),
        (None, "B", DAY),
    ]
    excluded_rows = [("1", "M", DAY), (None, None, DAY), (None, "B", None)]
    conditions_df = rows(
        "hcc_code string, icd_10_cm_code string, recorded_date date",
        *unmapped_rows,
        *excluded_rows,
    )
    assert collect_sorted(
        hcc_reports.find_frequent_unmapped_codes(conditions_df, 0.25)
    ) == [("feed", "A", 3, 4), ("feed", "B", 1, 4)]
    assert collect_sorted(
        hcc_reports.find_frequent_unmapped_codes(conditions_df, 0.26), "icd_10_cm_code"
    ) == ["A"]


def test_transitive_override_counts_member_years_paid_for_both_hccs(spark, rows):
    closure_df = hcc_reports.compute_hierarchy_closure(
        make_value_sets(
            spark,
            code_sets=[
                *make_hierarchy_pairs("1", "2"),
                *make_hierarchy_pairs("2", "3"),
            ],
        )
    )
    missed_overrides_df = hcc_reports.count_missed_overrides(
        closure_df, rows("hccs string", ("1 3",), ("3 1 9",), ("3",))
    )
    assert [row[1:] for row in collect_sorted(missed_overrides_df)] == [
        ("1", "2", 1, 0),
        ("1", "3", 2, 2),
        ("2", "3", 1, 0),
    ]


def test_coefficient_equivalence_requires_same_group_and_non_null_values(spark):
    coefficient_by_hcc = {
        "1": 0.1,
        "2": 0.1,
        "3": 0.2,
        "4": None,
        "5": None,
        "outside": 0.1,
    }
    group_entries = [
        make_code_set_entry("hierarchy_flat", hcc, hcc_hierarchy_group="group")
        for hcc in "12345"
    ]
    factors = [
        make_model_factor("Disease", coefficient, hcc_code=hcc)
        for hcc, coefficient in coefficient_by_hcc.items()
    ]
    coefficients_df = get_segment_coefficients(
        make_value_sets(spark, code_sets=group_entries, model_factors=factors)
    )
    assert collect_sorted(coefficients_df.filter("has_equivalent"), "hcc_code") == [
        "1",
        "2",
    ]


@pytest.fixture(scope="module")
def dirty(spark):
    return make_inputs(
        spark,
        patients=[patient(), patient("ageless", None)],
        eligibility=[
            span(plan_name="a"),
            span(plan_name="b", payer_type="Medicare"),
            span(dual_status_code="02"),
            span("other", payer_type="commercial"),
        ],
        member_months=[{"year_month": "202401", "plan_name": plan} for plan in "ab"],
        medical_claims=[
            make_inpatient_claim("c", "2024-01-01", payer=None, paid_amount=amount)
            for amount in ("1.00", "1.00", "2.00")
        ],
        diagnoses=[make_diagnosis("c", "A", condition_rank=rank) for rank in (1, 2)],
        lab_results=[
            make_lab_result("p", None, "1"),
            make_lab_result("p", None, "1"),
            make_lab_result("p", None, "1", source_component_code="part"),
        ],
        observations=[
            make_observation("p", "own", None, "1"),
            make_observation("p", "own", None, "1", normalized_code="common"),
        ],
        code_sets=[
            make_code_set_entry("chronic_hccs", "1", chronic_flag=0),
            make_code_set_entry("chronic_hccs", "2"),
        ],
        supplied_hccs=[{"hcc_type": "Suspect", "hcc_source": None}],
    )


def test_staging_drops_non_medicare_rows_and_deduplicates_after_projection(
    dirty, tmp_path
):
    assert collect_sorted(
        stage_core_tables(dirty, tmp_path),
        "table_name",
        "raw_rows",
        "staged_rows",
        "staged_persons",
    ) == [
        ("diagnoses", 2, 1, 1),
        ("eligibility", 4, 2, 1),
        ("lab_results", 3, 2, 1),
        ("medical_claims", 3, 3, 1),
        ("member_months", 2, 1, 1),
        ("observations", 2, 2, 1),
        ("patients", 2, 2, 2),
    ]
    labs_df, observations_df = (
        stage_table(name, dirty[name]) for name in ("lab_results", "observations")
    )
    assert collect_sorted(labs_df, "code_type", "code") == [
        (None, "part"),
        ("loinc", "egfr"),
    ]
    assert collect_sorted(observations_df, "code") == ["common", "own"]


def test_counts_duplicate_keys_and_column_check_failures(dirty):
    violations = collect_sorted(
        find_key_violations(dirty), "table_name", "payer", "row_count", "distinct_rows"
    )
    assert violations == [("eligibility", "plan", 2, 2), ("medical_claims", None, 3, 2)]
    assert collect_sorted(
        run_column_checks(RiskPlan(dirty)).filter("outcome != 'pass'")
    ) == [
        ("chronic_hccs", "chronic_flag", "accepted_values", 2, 1, "error"),
        ("chronic_hccs", "chronic_flag", "not_null", 2, 1, "error"),
        ("patients", "birth_date", "not_null", 2, 1, "warn"),
        ("supplied_hccs", "hcc_type", "accepted_values", 1, 1, "error"),
    ]
