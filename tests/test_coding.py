"""Tests for deriving payment HCCs from claims and diagnoses."""

import pytest

from riskloom import RiskPlan
from riskloom.operators.categories import build_hcc_spells
from riskloom.operators.encounters import build_eligible_condition_spells
from tests.made_up import (
    make_claims_and_diagnoses,
    make_diagnosis,
    make_diagnosis_mappings,
    make_hierarchy_pairs,
    make_inpatient_claim,
)
from tests.support import collect_by_person, collect_sorted, make_inputs


def make_service_code_entry(year: int | None, code: str) -> dict:
    return {
        "set_name": "cpt_hcpcs",
        "payment_year": year,
        "hcpcs_cpt_code": code,
        "included_flag": "No",
    }


def make_professional_claim(claim_id: str, service_date: str, code: str) -> dict:
    return make_inpatient_claim(
        claim_id,
        service_date,
        claim_type="professional",
        bill_type_code=None,
        hcpcs_code=code,
    )


def test_line_eligibility_depends_on_claim_type_bill_type_and_service_code(spark):
    claims = [
        make_inpatient_claim("inpatient", "2024-03-01"),
        make_inpatient_claim(
            "outpatient", "2024-03-01", bill_type_code="131", hcpcs_code="S"
        ),
        make_inpatient_claim(
            "unlisted outpatient",
            "2024-03-01",
            bill_type_code="131",
            hcpcs_code="other",
        ),
        make_inpatient_claim(
            "nursing home", "2024-03-01", bill_type_code="211", hcpcs_code="S"
        ),
        make_inpatient_claim("padded bill type", "2024-03-01", bill_type_code="0111"),
        make_inpatient_claim("only started", None, claim_start_date="2024-03-31"),
        make_inpatient_claim("started too late", None, claim_start_date="2024-04-01"),
        make_professional_claim("professional", "2024-03-01", "S"),
    ]
    plan = RiskPlan(
        make_inputs(
            spark,
            medical_claims=claims,
            code_sets=[make_service_code_entry(2024, "S")] * 2,
        )
    )
    assert collect_sorted(
        plan.eligible_lines, "claim_id", "claim_class", "payment_year"
    ) == [
        ("inpatient", "inpatient", 2025),
        ("only started", "inpatient", 2025),
        ("outpatient", "outpatient", 2025),
        ("professional", "professional", 2025),
    ]


def test_only_latest_service_code_list_is_carried_forward_one_year(spark):
    service_codes = [
        make_service_code_entry(2022, "old"),
        make_service_code_entry(2024, "new"),
        make_service_code_entry(None, "undated"),
    ]
    claims = [
        make_professional_claim(f"{code} {year}", f"{year}-06-01", code)
        for code in ("old", "new", "undated")
        for year in range(2022, 2027)
    ]
    plan = RiskPlan(make_inputs(spark, medical_claims=claims, code_sets=service_codes))
    assert collect_sorted(plan.eligible_lines, "claim_id") == [
        "new 2024",
        "new 2025",
        "old 2022",
    ]


def test_eligible_diagnosis_requires_claim_for_same_member(spark):
    claims = [
        make_inpatient_claim("c", "2024-11-20"),
        make_inpatient_claim("c", "2024-12-01", data_source="other"),
        make_inpatient_claim("c", "2024-01-01", payer=None),
    ]
    diagnoses = [
        make_diagnosis("c", "kept"),
        make_diagnosis("c", "kept", condition_rank=2),
        make_diagnosis("c", None),
        make_diagnosis("c", "wrong case", code_system="ICD-10-CM"),
        make_diagnosis("c", "no payer", payer=None),
        make_diagnosis("c", "other person", person="q"),
    ]
    plan = RiskPlan(make_inputs(spark, medical_claims=claims, diagnoses=diagnoses))
    spells_df = build_eligible_condition_spells(
        plan.eligible_lines, plan.inputs["diagnoses"], plan.calendar
    )
    assert collect_sorted(
        spells_df, "data_source", "condition_code", "first_month", "last_month"
    ) == [("feed", "kept", 11, 12)]


@pytest.fixture(scope="module")
def paid(spark):
    """Return each person's 2024 spells as (first month, last month, payment HCCs) tuples."""
    visits = make_claims_and_diagnoses(
        ("lone heart", "2024-02-01", "223"),
        ("late sibling", "2024-02-01", "223"),
        ("late sibling", "2024-09-01", "226"),
        ("worsening", "2024-03-01", "11"),
        ("worsening", "2024-07-01", "10"),
        ("worsening", "2024-12-31", "9"),
        ("two superiors", "2024-01-01", "9"),
        ("two superiors", "2024-01-01", "10"),
        ("two superiors", "2024-01-01", "50"),
        ("lettered", "2024-01-01", "X"),
        ("lettered", "2024-01-01", "50"),
    )
    hierarchy = [
        *make_hierarchy_pairs("9", "10", "50"),
        *make_hierarchy_pairs("10", "11", "11", "50"),
        *make_hierarchy_pairs("X", "50"),
    ]
    code_sets = [
        *make_diagnosis_mappings("9", "10", "11", "50", "X", "223", "226"),
        *hierarchy,
        *make_hierarchy_pairs("223", "226"),
    ]
    plan = RiskPlan(make_inputs(spark, code_sets=code_sets, **visits))
    spells_df = build_hcc_spells(plan.coded_years, plan.calendar).filter(
        "size(hcc_codes) > 0"
    )
    return collect_by_person(
        spells_df, "first_month", "last_month", "sort_array(hcc_codes)"
    )


def test_hcc_223_requires_and_overrides_another_heart_failure_hcc(paid):
    assert "lone heart" not in paid
    assert paid["late sibling"] == [(9, 12, ["223"])]


def test_non_transitive_hierarchy_can_reinstate_overridden_hcc(paid):
    assert paid["worsening"] == [(3, 6, ["11"]), (7, 11, ["10"]), (12, 12, ["10", "9"])]


def test_parent_hccs_are_compared_numerically(paid):
    assert paid["two superiors"] == [(1, 12, ["9"])]
    assert paid["lettered"] == [(1, 12, ["50", "X"])]
