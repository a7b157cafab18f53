"""Tests for value set audits, using synthetic factors with deliberate errors."""

from itertools import product

from riskloom.analytics.hcc_reports import compute_hierarchy_closure
from riskloom.quality.value_sets import (
    factor_set_audit,
    find_new_enrollee_grid_failures,
    check_rate_drift,
)
from riskloom.sources.value_sets import ValueSets
from tests.made_up import make_model_factor, make_hierarchy_pairs, make_adjustment_rates
from tests.support import collect_sorted, make_inputs

DEMOGRAPHIC_CELL_COLUMNS = (
    "model_version",
    "plan_segment",
    "gender",
    "medicaid_status",
    "age_group",
    "orec",
)
AGE_GROUPS = ("0-34", "35-44", "45-54", "55-59", "60-64")


def make_factors_df(spark, rows):
    return make_inputs(spark, model_factors=rows)["model_factors"]


def make_valid_demographic_grid() -> list[dict]:
    cells = product(
        ("V24", "V28"),
        (None, "C-SNP"),
        ("Female", "Male"),
        ("No", "Yes"),
        AGE_GROUPS,
        ("Disabled", "Aged"),
    )
    new_enrollee_fields = {
        "enrollment_status": "New",
        "dual_status": None,
        "institutional_status": None,
    }
    return [
        make_model_factor(
            "Demographic",
            0.5,
            **new_enrollee_fields,
            **dict(zip(DEMOGRAPHIC_CELL_COLUMNS, cell))
        )
        for cell in cells
    ]


def test_rate_drift_compares_loaded_rates_with_published_rates(spark):
    loaded_rates = [
        make_adjustment_rates("V28", 2024, 1.0150005, 0.059, 0.33),
        make_adjustment_rates("V28", 2025, 1.046, 0.059, 0.67),
        *[make_adjustment_rates("V28", 2026, 1.067, 0.059, 1.0)] * 2,
        make_adjustment_rates("V28", None, 1.0, 0.059, 1.0),
    ]
    drift_df = check_rate_drift(make_factors_df(spark, loaded_rates)).filter(
        "model_version = 'V28' AND measure = 'normalization_factor'"
    )
    assert collect_sorted(drift_df, "payment_year", "actual", "status") == [
        (None, 1.0, "unexpected"),
        (2024, 1.0150005, "ok"),
        (2025, 1.046, "changed"),
        (2026, None, "duplicate"),
        (2027, None, "missing"),
    ]


def test_audit_reports_missing_and_inconsistent_factor_sets(spark):
    audit_df = factor_set_audit(
        make_factors_df(
            spark, [make_model_factor("Disease", 0.1, institutional_status="Yes")]
        )
    )
    counts = collect_sorted(audit_df, "row_count", "inconsistent_rows", "inventory_ok")
    assert counts == [*[(0, 0, False)] * 5, (1, 1, False)]


def test_valid_new_enrollee_grid_has_no_failures(spark):
    assert find_new_enrollee_grid_failures(
        make_factors_df(spark, make_valid_demographic_grid())
    ).isEmpty()


def test_invalid_new_enrollee_grid_reports_each_failure_type(spark):
    rows = make_valid_demographic_grid()
    rows[0]["plan_segment"] = "X-SNP"
    rows[2]["coefficient"] = 0.0
    rows[5]["coefficient"] = None
    rows[6]["coefficient"] = 0.501
    del rows[9]
    assert collect_sorted(
        find_new_enrollee_grid_failures(make_factors_df(spark, rows)),
        "age_group",
        "failure_type",
    ) == [
        (None, "aged_counterpart_cardinality_not_80"),
        ("0-34", "missing_disabled_row"),
        ("0-34", "unexpected_disabled_row"),
        ("35-44", "zero_disabled_coefficient"),
        ("45-54", "null_aged_coefficient"),
        ("55-59", "coefficient_mismatch"),
        ("60-64", "missing_aged_counterpart"),
    ]


def test_cyclic_hierarchy_closure_has_shortest_distances_and_no_self_pairs(spark):
    cycle_length = 7
    cycle_edges = [
        edge
        for code in range(cycle_length)
        for edge in make_hierarchy_pairs(
            str(code), str((code + 1) % cycle_length), None
        )
    ]
    closure_df = compute_hierarchy_closure(
        ValueSets(make_inputs(spark, code_sets=cycle_edges))
    )
    expected = [
        (str(upper), str(lower), (lower - upper) % cycle_length)
        for upper, lower in product(range(cycle_length), repeat=2)
        if upper != lower
    ]
    assert collect_sorted(closure_df, "upper_hcc", "lower_hcc", "distance") == expected
