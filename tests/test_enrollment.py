import pytest

from riskloom import RiskPlan
from riskloom.operators.enrollment import DEFAULT_FLAGS, coverage_islands
from riskloom.operators.periods import Calendar
from tests.made_up import patient, span, make_inpatient_claim
from tests.support import collect_by_person, collect_sorted, make_inputs

# Birth dates that give these ages on 2024-02-01.
AGED_64, AGED_67 = "1959-06-01", "1956-06-01"

ENTITLEMENT_COLUMN = "original_reason_entitlement_code"

ENROLLMENT_SPANS = [
    span("open", "2023-01-01"),
    span("overlapping", "2023-01-01", "2023-06-30"),
    span("overlapping", "2023-06-01", "2023-11-30"),
    span("broken", "2023-01-15", "2023-02-01"),
    span("broken", "2023-03-31", "2023-03-31"),
    span("broken", "2024-11-01", "2199-12-31"),
    span("cancelled", "2023-05-01", "2023-04-30"),
    span("no payer", payer=None),
    span("commercial", payer_type="commercial"),
    span("no start", None),
    span("long ago", "2020-01-01", "2022-12-31"),
    span("unborn"),
    span("two feeds", enrollment_status="Continuing"),
    span("two feeds", enrollment_status="New", data_source="other"),
    span("recoded", "2023-01-01", "2024-12-31", dual_status_code="01"),
    span("recoded", "2022-01-01", None, dual_status_code=None),
    span("recoded", "2022-01-01", None, dual_status_code="04"),
    span("recoded", "2022-01-01", None, dual_status_code="02"),
    span("ageing in", enrollment_status="New", **{ENTITLEMENT_COLUMN: "0"}),
    span("new disabled", enrollment_status="New", **{ENTITLEMENT_COLUMN: "1"}),
    span("new at 67", enrollment_status="New", medicare_status_code="20"),
    span("under 65"),
    span("kidney failure", long_term_institutional_flag=1, **{ENTITLEMENT_COLUMN: "2"}),
    span(
        "unknown code",
        dual_status_code="",
        long_term_institutional_flag=0,
        **{ENTITLEMENT_COLUMN: "9"}
    ),
]

BIRTH_DATES = {
    "unborn": None,
    "ageing in": AGED_64,
    "new disabled": AGED_64,
    "under 65": AGED_64,
    "new at 67": AGED_67,
}


@pytest.fixture(scope="module")
def plan(spark):
    person_ids = {row["person_id"] for row in ENROLLMENT_SPANS}
    patients = [
        patient(person_id, BIRTH_DATES.get(person_id, "1950-01-01"))
        for person_id in person_ids
    ]
    patients.append(patient("two feeds", sex="male", data_source="other"))
    plan = RiskPlan(
        make_inputs(
            spark,
            eligibility=ENROLLMENT_SPANS,
            patients=patients,
            medical_claims=[make_inpatient_claim("c", "2023-12-05")],
        )
    )
    plan.store("demographics")
    return plan


@pytest.fixture(scope="module")
def statuses(plan):
    return collect_by_person(
        plan.demographics, "enrollment_status", "first_month", "last_month"
    )


def test_periods_run_from_january_through_last_claim(spark):
    claims = [
        make_inpatient_claim("a", "2023-11-15"),
        make_inpatient_claim("b", "2024-02-01"),
        make_inpatient_claim("c", None, claim_start_date="2030-01-01"),
    ]
    periods = collect_sorted(
        RiskPlan(make_inputs(spark, medical_claims=claims)).calendar.periods(spark)
    )
    assert len(periods) == 14
    assert periods[0] == ("2023-01-01", "2023-01-31", 2023, 2024)
    assert periods[-1] == ("2024-01-01", "2024-02-29", 2024, 2025)


def test_no_periods_or_scores_without_dated_claims(spark):
    plan = RiskPlan(
        make_inputs(
            spark,
            medical_claims=[make_inpatient_claim("c", None)],
            eligibility=[span()],
            patients=[patient()],
        )
    )
    assert plan.calendar.periods(spark).isEmpty()
    assert plan.risk_scores_monthly.isEmpty()


def test_calendar_narrows_to_year_range_or_completed_years():
    calendar = Calendar(2023, 2027, 6)
    assert calendar.narrowed(2025, 2030) == Calendar(2025, 2027, 6)
    assert calendar.completed() == Calendar(2023, 2026, 12)
    assert not calendar.narrowed(2030, 2030).payment_years


def test_adjacent_and_overlapping_spans_merge_into_islands(plan):
    islands = collect_by_person(
        coverage_islands(plan.enrolled_years),
        "start_month",
        "end_month",
        "coverage_months",
    )
    assert islands["open"] == [("2023-01-01", "2024-12-01", 24)]
    assert islands["overlapping"] == [("2023-01-01", "2023-11-01", 11)]
    assert islands["broken"] == [
        ("2023-01-01", "2023-03-01", 3),
        ("2024-11-01", "2024-12-01", 2),
    ]
    assert "cancelled" not in islands


def test_continuing_status_duration_matches_covered_months(statuses):
    assert statuses["open"] == [("Continuing", 1, 12)]
    assert statuses["overlapping"] == [("Continuing", 1, 11), ("New", 12, 12)]
    assert statuses["cancelled"] == [("New", 1, 12)]
    assert statuses["no payer"] == [("New", 1, 12)]


def test_excludes_ineligible_spans_and_members_without_birth_date(statuses):
    assert not {"commercial", "no start", "long ago", "unborn"} & set(statuses)


def test_same_person_id_in_two_data_sources_yields_two_members(plan):
    members = collect_by_person(
        plan.demographics, "data_source", "enrollment_status", "gender"
    )
    assert members["two feeds"] == [
        ("feed", "Continuing", "Female"),
        ("other", "New", "Male"),
    ]


def test_open_span_takes_precedence_and_lowest_code_breaks_ties(plan):
    assert collect_by_person(plan.member_enrollment, "dual_status_code")["recoded"] == [
        "02"
    ]
    assert collect_by_person(plan.demographics, "medicaid_status", "dual_status")[
        "recoded"
    ] == [("Yes", "Full")]


def test_age_band_and_entitlement(plan):
    members = collect_by_person(
        plan.demographics, "age_group", "orec", "originally_disabled_flag"
    )
    assert members["ageing in"] == [("65", "Aged", "No")]
    assert members["new disabled"] == [("60-64", "Disabled", "No")]
    assert members["new at 67"] == [("67", "Aged", "Yes")]
    assert members["under 65"] == [("60-64", "Disabled", "No")]
    assert members["kidney failure"] == [("70-74", "Aged", "No")]
    assert members["unknown code"] == [("70-74", None, "No")]


def test_default_flags_are_set_only_for_missing_attributes(plan):
    flags = collect_by_person(plan.demographics, *DEFAULT_FLAGS)
    assert flags["open"] == [(False, True, True, True)]
    assert flags["no payer"] == [(True, True, True, True)]
    assert flags["kidney failure"] == [(False, True, True, False)]
    assert flags["unknown code"] == [(False, False, False, False)]


def test_member_months_count_distinct_year_month_strings(spark):
    year_months = [
        "202401",
        "202401",
        "202412",
        "2024-01",
        "202413",
        "2024",
        "202501",
        "24-01",
        " 202402",
        "+20241",
    ]
    plan = RiskPlan(
        make_inputs(
            spark,
            member_months=[{"year_month": year_month} for year_month in year_months],
        )
    )
    assert collect_sorted(plan.member_months, "calendar_year", "member_months") == [
        (2024, 5),
        (2025, 1),
    ]
