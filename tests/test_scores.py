"""Tests for risk factors and scores. All coefficients are synthetic."""

import pytest

from riskloom import RiskPlan, RunOptions
from riskloom.operators import scores
from riskloom.operators.relational import create_literal_df
from riskloom.quality.inputs import unscored_members
from riskloom.quality.reconciliation import find_rounding_differences
from riskloom.sources.value_sets import ValueSets
from tests.made_up import (
    make_claims_and_diagnoses,
    make_model_factor,
    make_diagnosis_mappings,
    patient,
    make_adjustment_rates,
    span,
)
from tests.support import collect_by_person, collect_sorted, make_inputs

INSTITUTIONAL = {
    "enrollment_status": "Institutional",
    "institutional_status": "Yes",
    **dict.fromkeys(("medicaid_status", "dual_status", "orec")),
}
NEW_ENROLLEE = {
    "enrollment_status": "New",
    "institutional_status": None,
    "dual_status": None,
}
MALE_45_54 = {"gender": "Male", "age_group": "45-54"}

FACTORS = [
    make_adjustment_rates("V28", 2026, 1.067, 0.059, 1.0),
    make_model_factor("Demographic", 0.465, gender="Female", age_group="75-79"),
    make_model_factor(
        "Demographic", 0.4, gender="Female", age_group="75-79", model_version="V24"
    ),
    make_model_factor("Demographic", 0.906, **NEW_ENROLLEE, **MALE_45_54),
    make_model_factor(
        "Demographic", 1.5, **NEW_ENROLLEE, **MALE_45_54, plan_segment="C-SNP"
    ),
    make_model_factor("Demographic", 1.0, **INSTITUTIONAL, **MALE_45_54),
    make_model_factor("Disease", 0.166, hcc_code="37", description="Diabetes"),
    make_model_factor("Disease", 0.36, hcc_code="226", description="Heart"),
    make_model_factor("Disease", 0.319, hcc_code="280", description="Lung"),
    make_model_factor("Disease", 0.815, hcc_code="326", description="Kidney"),
    make_model_factor(
        "Disease", 0.2, hcc_code="226", description="Heart", **INSTITUTIONAL
    ),
    make_model_factor(
        "Disease Interaction",
        0.112,
        hcc_code="37",
        hcc_code_2="226",
        description="Diabetes and heart",
    ),
    make_model_factor(
        "Disease Interaction",
        0.078,
        hcc_code="226",
        hcc_code_2="280",
        description="Heart and lung",
    ),
    make_model_factor(
        "Disease Interaction",
        0.176,
        hcc_code="226",
        hcc_code_2="326",
        description="Heart and kidney",
    ),
    make_model_factor(
        "Disabled Interaction",
        0.3,
        hcc_code="226",
        description="Disabled, heart",
        **INSTITUTIONAL,
    ),
    make_model_factor("HCC Count", 0.0, payment_hcc_count="4", description="Four HCCs"),
    make_model_factor(
        "HCC Count", 0.7, payment_hcc_count=">=10", description="Many HCCs"
    ),
    make_model_factor(
        "Enrollment Interaction",
        0.25,
        gender="Female",
        orec=None,
        description="Once disabled",
    ),
    make_model_factor(
        "Enrollment Interaction",
        0.06,
        **{**INSTITUTIONAL, "medicaid_status": "Yes"},
        description="Medicaid",
    ),
]

UNPRICED_HCCS = [str(code) for code in range(100, 110)]
DISABLED = {"original_reason_entitlement_code": "1"}


@pytest.fixture(scope="module")
def plan(spark):
    eligibility_spans = [
        span("sick", "2024-01-01", "2025-12-31", original_reason_entitlement_code="0"),
        span("newcomer", "2025-07-01", "2025-12-31", **DISABLED),
        span("special needs", enrollment_status="New", institutional_snp_flag=1),
        span(
            "resident",
            enrollment_status="Institutional",
            dual_status_code="02",
            **DISABLED,
        ),
        span("frail", **DISABLED),
        span("leaver", "2025-01-01", "2025-04-30"),
        span("no payer", payer=None),
        span("dialysis", enrollment_status="ESRD"),
        span("in a home", long_term_institutional_flag=1),
        span("stranger"),
    ]
    female_patients = [
        patient(person_id)
        for person_id in ("sick", "frail", "leaver", "dialysis", "in a home")
    ]
    male_patients = [
        patient(person_id, "1975-01-01", "male")
        for person_id in ("newcomer", "special needs", "resident", "no payer")
    ]
    visits = make_claims_and_diagnoses(
        *(("sick", "2025-12-15", hcc) for hcc in ("37", "226", "280", "326")),
        *(("frail", "2025-01-15", hcc) for hcc in UNPRICED_HCCS),
        ("newcomer", "2025-12-15", "37"),
        ("resident", "2025-02-01", "226"),
        ("leaver", "2025-03-01", "37"),
        ("leaver", "2025-08-01", "326"),
    )
    inputs = make_inputs(
        spark,
        patients=female_patients + male_patients,
        eligibility=eligibility_spans,
        member_months=[
            {"person_id": "sick", "year_month": month}
            for month in ("202512", "202601", "202602")
        ],
        model_factors=FACTORS,
        code_sets=make_diagnosis_mappings("37", "226", "280", "326", *UNPRICED_HCCS),
        **visits,
    )
    plan = RiskPlan(inputs, RunOptions(payment_year=2026))
    plan.store("factor_spells")
    return plan


@pytest.fixture(scope="module")
def final_factors(plan):
    return collect_by_person(
        plan.risk_factors_annual, "coefficient", "risk_factor_description"
    )


def test_continuing_member_gets_hcc_interaction_and_count_factors(final_factors):
    assert final_factors["sick"] == [
        (0.0, "Four HCCs"),
        (0.078, "Heart and lung"),
        (0.112, "Diabetes and heart"),
        (0.166, "Diabetes (HCC 37)"),
        (0.176, "Heart and kidney"),
        (0.319, "Lung (HCC 280)"),
        (0.36, "Heart (HCC 226)"),
        (
            0.465,
            "Female, 75-79 Years, Continuing Enrollee, Non-Medicaid, Non Dual, Aged, Non-Institutional",
        ),
        (0.815, "Kidney (HCC 326)"),
    ]


def test_factors_match_member_segment(final_factors):
    coefficients = {
        person_id: [coefficient for coefficient, _ in rows]
        for person_id, rows in final_factors.items()
    }
    assert coefficients["newcomer"] == [0.906]
    assert coefficients["special needs"] == [1.5]
    assert coefficients["resident"] == [0.06, 0.2, 0.3, 1.0]
    assert coefficients["frail"] == [0.25, 0.465, 0.7]


def test_annual_factors_use_last_scored_period_per_member(final_factors):
    assert [coefficient for coefficient, _ in final_factors["leaver"]] == [0.166, 0.465]


def test_v24_is_retired_from_payment_year_2026(plan):
    assert set(collect_sorted(plan.risk_factors_monthly, "model_version")) == {"V28"}


def test_member_with_null_payer_is_scored_with_null_context_columns(plan):
    rows = collect_by_person(
        plan.risk_factors_monthly,
        "enrollment_status",
        "risk_model_code",
        "orec_default",
        "coefficient",
    )
    assert rows["no payer"] == [(None, None, None, 0.906)] * 12


def test_final_scores_are_normalized_adjusted_and_weighted(plan):
    final_scores = collect_by_person(
        plan.risk_scores_annual, *scores.SCORE_COLUMNS, "member_months"
    )
    assert final_scores["sick"] == [(None, 2.491, 2.491, 2.335, 2.197, 4.394, 2)]
    assert final_scores["newcomer"] == [(None, 0.906, 0.906, 0.849, 0.799, None, None)]


def test_unscored_members_are_reported_with_reason(plan):
    assert collect_by_person(unscored_members(plan), "reason") == {
        "dialysis": ["unsupported_status"],
        "in a home": ["continuing_institutional"],
        "leaver": ["no_factor"],
        "stranger": ["no_patient"],
    }


def make_member_factors(spark, *factors: tuple[str, str, int | None]):
    """Build one member's factors for December of payment year 2024 from (factor type, version, thousandths) tuples."""
    return create_literal_df(
        spark, "factor_type string, model_version string, thousandths bigint", factors
    ).selectExpr(
        "*",
        *(
            f"'x' AS {column}"
            for column in (
                "person_id",
                "payer",
                "data_source",
                *scores.SCORE_CONTEXT_COLUMNS,
            )
        ),
        "2024 AS payment_year",
        "12 AS first_month",
        "12 AS last_month",
    )


@pytest.mark.parametrize(
    ("factors", "year_rates", "expected"),
    [
        pytest.param(
            [("Disease", "V24", 450), ("Disease", "V24", 350), ("Disease", "V28", 999)],
            {"V24": (1.0, 0.04, 1.0)},
            (0.8, None, 0.8, 0.8, 0.768, 2.304),
            id="a version without rates is left out",
        ),
        pytest.param(
            [("Disease", "V24", 1000), ("Disease", "V28", 1000)],
            {"V24": (1.146, 0.059, 0.67), "V28": (1.015, 0.059, 0.33)},
            (0.67, 0.33, 1.0, 0.91, 0.856, 2.568),
            id="two versions are blended",
        ),
        pytest.param(
            [("Disease", "V28", 1005)],
            {"V28": (1.0, 0.5, 0.5)},
            (None, 0.503, 0.503, 0.503, 0.252, 0.756),
            id="halves go away from zero at each step",
        ),
        pytest.param(
            [("Disease", "V28", 1000), ("Disease", "V28", None)],
            {"V28": (0.0, 0.059, 1.0)},
            (None, 1.0, 1.0, None, None, None),
            id="nulls are skipped and division by zero gives null",
        ),
    ],
)
def test_score_arithmetic(spark, factors, year_rates, expected):
    value_sets = ValueSets(
        make_inputs(
            spark,
            model_factors=[
                make_adjustment_rates(version, 2024, *rates)
                for version, rates in year_rates.items()
            ],
        )
    )
    scores_by_type_df = scores.compute_scores_by_factor_type(
        make_member_factors(spark, *factors), value_sets
    ).selectExpr("*", "3 AS member_months")
    assert collect_sorted(
        scores.finalize_scores(scores_by_type_df), *scores.SCORE_COLUMNS
    ) == [expected]


def test_rounding_per_factor_type_can_differ_from_rounding_the_total(spark):
    value_sets = ValueSets(
        make_inputs(
            spark, model_factors=[make_adjustment_rates("V28", 2024, 2.0, 0.0, 1.0)]
        )
    )
    differences_df = find_rounding_differences(
        make_member_factors(
            spark, ("Demographic", "V28", 101), ("Disease", "V28", 101)
        ),
        value_sets,
    )
    assert collect_sorted(differences_df, "failure", "payment_risk_score") == [
        ("missing_or_changed", 0.101),
        ("unexpected", 0.102),
    ]
