from datetime import date

import pytest

from riskloom import RunOptions, SuspectPlan
from riskloom.operators.clinical import parse_egfr_values
from tests.made_up import (
    CLINICAL_CONCEPTS,
    make_diagnosis,
    make_code_set_entry,
    make_lab_result,
    make_diagnosis_mappings,
    make_observation,
    patient,
)
from tests.support import collect_by_person, collect_sorted, make_inputs

OPTIONS = RunOptions(as_of=date(2026, 6, 30))


def make_suspect_plan(spark, code_sets=(), **tables) -> SuspectPlan:
    return SuspectPlan(
        make_inputs(spark, code_sets=[*CLINICAL_CONCEPTS, *code_sets], **tables),
        OPTIONS,
    )


def test_snomed_conditions_use_only_default_map_rules(spark):
    rules = [
        ("1", "TRUE", "A"),
        ("1", "Otherwise True", "B"),
        ("2", "TRUE", "C"),
        ("1", "IFA male", "D"),
    ]
    base_entry = {"set_name": "snomed_map", "referenced_component_id": "s"}
    snomed_map = [
        {**base_entry, "map_group": group, "map_rule": rule, "map_target": target}
        for group, rule, target in rules
    ]
    diagnoses = [
        make_diagnosis(None, "s", code_system="SNOMED-CT"),
        make_diagnosis(None, "unknown", code_system="snomed-ct"),
        make_diagnosis(None, "s", code_system="ICD-9-CM"),
        make_diagnosis(None, "s", code_system=None),
    ]
    conditions_df = make_suspect_plan(
        spark, snomed_map, diagnoses=diagnoses
    ).prepared_conditions
    assert collect_sorted(conditions_df, "code_type", "code") == [
        ("icd-10-cm", "A"),
        ("icd-10-cm", "B"),
        ("icd-9-cm", "s"),
    ]


def test_egfr_results_are_parsed_to_numeric_values(spark):
    # The malformed results are synthetic.
    raw_results = [
        "60",
        ".5",
        "-1",
        "@45",
        "42 mL/min/1.73m2",
        "@7 mL/min/1.73m2",
        " 61",
        ">60",
        "1.",
        "abc.def",
        None,
    ]
    invalid_status_labs = [
        make_lab_result("p", None, "20", status=status)
        for status in ("Cancelled", "entered-in-error", None)
    ]
    non_egfr_lab = make_lab_result(
        "p", None, "33", source_component_type="loinc", source_component_code="sodium"
    )
    plan = make_suspect_plan(
        spark,
        lab_results=[
            *(make_lab_result("p", None, result) for result in raw_results),
            *invalid_status_labs,
            non_egfr_lab,
        ],
    )
    assert collect_sorted(parse_egfr_values(plan.egfr_reports), "double(result)") == [
        -1,
        0.5,
        42,
        45,
        60,
    ]


def test_kidney_disease_stage_uses_highest_egfr_over_at_least_90_days(spark):
    results_by_person = {
        "steady": [
            ("2023-06-01", "95"),
            ("2024-01-01", "20"),
            ("2024-02-01", "31"),
            ("2024-03-31", "12"),
        ],
        "too brief": [("2024-01-02", "20"), ("2024-03-31", "12"), (None, "10")],
        "recovered": [("2024-01-01", "20"), ("2024-06-01", "60")],
        "between bands": [("2024-01-01", "14.5"), ("2024-06-01", "3")],
        "tied": [("2024-01-01", "14"), ("2024-06-01", "14.0")],
    }
    labs = [
        make_lab_result(person_id, *result)
        for person_id, rows in results_by_person.items()
        for result in rows
    ]
    assert collect_by_person(
        make_suspect_plan(spark, lab_results=labs).kidney_lab_suspects,
        "hcc_code",
        "contributing_factor",
    ) == {
        "steady": [("328", "eGFR (egfr) result 31.000000 on 2024-02-01")],
        "tied": [("326", "eGFR (egfr) result 14.000000 on 2024-06-01")],
    }


def test_depression_suspects_use_only_latest_three_screenings(spark):
    results_by_person = {
        "recent": [
            ("2024-01-01", "15"),
            ("2024-02-01", "3"),
            ("2024-03-01", "4"),
            (None, "27"),
        ],
        "pushed out": [("2024-01-01", "25"), *[("2024-02-01", "3")] * 3],
        "undated": [(None, "20")],
    }
    observations = [
        make_observation(person_id, "phq", *result)
        for person_id, rows in results_by_person.items()
        for result in rows
    ]
    assert collect_by_person(
        make_suspect_plan(spark, observations=observations).depression_screen_suspects,
        "contributing_factor",
    ) == {
        "recent": ["PHQ-9 result 15.000000 on 2024-01-01"],
        "undated": [None],
    }


def test_obesity_suspect_requires_same_year_comorbidity_below_bmi_40(spark):
    bmi_by_person = {"apnea": "30", "light": "34.9", "last year": "36", "heavy": "40"}
    diagnoses = [
        make_diagnosis(None, "APNEA", "2024-01-05", "apnea", data_source="claims feed"),
        make_diagnosis(None, "HTN", "2024-01-05", "light"),
        make_diagnosis(None, "D37", "2023-12-31", "last year"),
    ]
    observations = [
        make_observation(person_id, "bmi", "2024-07-01", bmi)
        for person_id, bmi in bmi_by_person.items()
    ] * 2
    suspects_df = make_suspect_plan(
        spark, diagnoses=diagnoses, observations=observations
    ).obesity_suspects
    assert collect_by_person(
        suspects_df, "payer", "data_source", "contributing_factor"
    ) == {
        "apnea": [
            (
                "plan",
                "feed",
                "BMI result 30.000000 with Obstructive Sleep Apnea(APNEA on 2024-01-05)",
            )
        ],
        "heavy": [("clinical source", "feed", "BMI result 40.000000")],
    }


def test_comorbidity_suspect_requires_latest_diabetes_and_ckd_in_same_year(spark):
    diagnoses_by_person = {
        "same year": [
            ("D37", "2024-03-01"),
            ("K1", "2024-05-01"),
            ("K2", "2024-05-01"),
        ],
        "moved on": [
            ("D37", "2024-03-01"),
            ("K1", "2024-05-01"),
            ("D37", "2025-01-01"),
        ],
    }
    diagnoses = [
        make_diagnosis(None, code, diagnosis_date, person_id)
        for person_id, rows in diagnoses_by_person.items()
        for code, diagnosis_date in rows
    ]
    assert collect_by_person(
        make_suspect_plan(spark, diagnoses=diagnoses).comorbidity_suspects,
        "contributing_factor",
    ) == {
        "same year": [
            "Diabetes (D37) on 2024-03-01 and Chronic Kidney Disease, Stage 2 (K2) on 2024-05-01"
        ]
    }


def test_antidepressant_suspects_use_five_year_lookback(spark):
    pharmacy_claims = [
        {"ndc_code": "007", "dispensing_date": "2021-06-29"},
        {"ndc_code": "007", "paid_date": "2021-06-30"},
        {"ndc_code": "7", "dispensing_date": "2025-01-01"},
    ]
    medications = [
        {
            "ndc_code": "007",
            "source_code": "007",
            "source_code_type": "NDC",
            "dispensing_date": "2027-01-01",
        }
    ]
    plan = make_suspect_plan(
        spark, pharmacy_claims=pharmacy_claims, medications=medications
    )
    assert plan.medications.count() == 5
    assert collect_sorted(plan.medication_suspects, "payer", "suspect_date") == [
        ("clinical source", "2027-01-01"),
        ("plan", "2021-06-30"),
    ]


@pytest.fixture(scope="module")
def lists(spark):
    plan = make_suspect_plan(
        spark,
        [
            *make_diagnosis_mappings("48", "155"),
            *(
                make_code_set_entry("hcc_descriptions", hcc, hcc_description=hcc)
                for hcc in ("48", "155")
            ),
        ],
        patients=[
            patient("billed"),
            patient("lapsed", "1950-07-01"),
            patient("listed", death_date="2026-02-01"),
        ],
        diagnoses=[
            make_diagnosis("a", "D155", "2026-01-05", "billed"),
            make_diagnosis("b", "D155", "2024-01-05", "lapsed"),
            make_diagnosis(
                None, "D155", "2026-01-05", "lapsed", condition_type="Problem"
            ),
            make_diagnosis(
                None, "D48", "2026-01-05", "listed", condition_type="problem"
            ),
            make_diagnosis("c", "D48", "2026-01-05", "no payer", payer=None),
        ],
        observations=[make_observation("billed", "phq", "2026-02-01", "20")],
        medications=[
            {"person_id": "billed", "ndc_code": "007", "dispensing_date": "2026-03-01"}
        ],
        pharmacy_claims=[
            {"person_id": "lapsed", "ndc_code": "007", "dispensing_date": "2025-03-01"}
        ],
        lab_results=[
            make_lab_result("undescribed", "2024-01-01", "10"),
            make_lab_result("undescribed", "2024-12-01", "10"),
        ],
    )
    plan.store("suspect_list_all")
    return plan


def test_history_distinguishes_billed_diagnoses_from_problem_list_entries(lists):
    history_df = lists.suspect_list_all.filter("reason = 'Prior coding history'")
    assert collect_by_person(
        history_df, "contributing_factor", "current_year_billed"
    ) == {
        "billed": [("D155 last billed on 2026-01-05", True)],
        "lapsed": [("D155 last billed on 2024-01-05", False)],
        "listed": [("D48 last recorded on 2026-01-05", False)],
        "no payer": [("D48 (missing recorded and billing dates) ", None)],
    }


def test_only_observation_suspects_match_billing_across_payers(lists):
    assert collect_by_person(lists.suspect_list_all, "reason", "current_year_billed")[
        "billed"
    ] == [
        ("Medication suspect", None),
        ("Observation suspect", True),
        ("Prior coding history", True),
    ]


def test_suspect_list_excludes_hccs_without_description(lists):
    assert lists.kidney_lab_suspects.count() == 1
    assert "undescribed" not in collect_by_person(lists.suspect_list_all, "hcc_code")


def test_rollup_keeps_latest_open_evidence(lists):
    rollup = collect_by_person(
        lists.suspect_list_rollup, "reason", "latest_suspect_date"
    )
    assert rollup["lapsed"] == [("Medication suspect", "2025-03-01")]


def test_summary_counts_open_evidence_for_living_patients(lists):
    assert collect_by_person(
        lists.suspect_summary, "payer", "patient_age", "suspecting_gaps"
    ) == {
        "billed": [("clinical source", 76, 1)],
        "lapsed": [("plan", 75, 2)],
    }
