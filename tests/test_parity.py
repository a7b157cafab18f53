"""End-to-end parity tests from diagnosis codes to verdicts. The official software's output is mocked by hand."""

import pytest

from riskloom.cli import main
from riskloom.quality.parity import check_official_parity
from riskloom.queries.quality import official_score_parity
from riskloom.sources.tables import Table
from tests.made_up import (
    make_model_factor,
    make_diagnosis_mappings,
    make_hierarchy_pairs,
)
from tests.support import collect_sorted, make_inputs, write_tables

SAMPLE_OUTPUT_CSV = """ID,HCC37,HCC38,HCC226,DIABETES_HF,SCORE_COMMUNITY_NA,SCORE_NE
5000000001,1,0,1,1,1.103,0.7
2,0,0,0,0,0.465,0.906
"""


def beneficiary(number: int, status: str = "Continuing", **others) -> dict:
    return {
        "beneficiary_id": number,
        "sex": "female",
        "birth_date": "1950-06-01",
        "enrollment_status": status,
    } | others


def value_sets(heart_coefficient: float = 0.36) -> dict[str, list[dict]]:
    demographics = {"gender": "Female", "age_group": "75-79"}
    factors = [
        make_model_factor("Demographic", 0.465, **demographics),
        make_model_factor(
            "Demographic", 0.906, **demographics, enrollment_status="New"
        ),
        make_model_factor("Disease", 0.166, hcc_code="37"),
        make_model_factor("Disease", heart_coefficient, hcc_code="226"),
        make_model_factor(
            "Disease Interaction",
            0.112,
            hcc_code="37",
            hcc_code_2="226",
            description="Diabetes and heart",
        ),
    ]
    return {
        "model_factors": factors,
        "code_sets": [
            *make_diagnosis_mappings("37", "38", "226"),
            *make_hierarchy_pairs("37", "38"),
        ],
    }


@pytest.mark.parametrize(
    ("heart", "verdict"), [(0.36, "match"), (0.361, "different_raw_score")]
)
def test_parity_cli_detects_changed_coefficient(spark, tmp_path, heart, verdict):
    input_dir = write_tables(
        tmp_path / "input",
        official_beneficiaries=[beneficiary(5_000_000_001), beneficiary(2, "New")],
        official_diagnoses=[
            {"beneficiary_id": 5_000_000_001, "diagnosis_code": f"D{hcc}"}
            for hcc in (37, 38, 226, 9)
        ],
        **value_sets(heart),
    )
    (tmp_path / "scores.csv").write_text(SAMPLE_OUTPUT_CSV)
    path_args = [
        "--input",
        input_dir,
        "--output",
        f"{tmp_path}/verdicts",
        "--scores",
        f"{tmp_path}/scores.csv",
    ]
    assert (
        main(
            [
                "check-parity",
                *path_args,
                "--payment-year=2026",
                "--interaction=DIABETES_HF=Diabetes and heart",
            ]
        )
        == 0
    )
    verdicts = collect_sorted(
        Table(spark, tmp_path / "verdicts").read(),
        "beneficiary_id",
        "verdict",
        "mart_hccs",
    )
    assert verdicts == [(2, "match", ""), (5_000_000_001, verdict, "226; 37")]


def test_verdict_reports_first_mismatch(spark):
    matching_output = {
        "risk_model_code": "CNA",
        "hcc_codes": [],
        "interactions": ["1+2"],
        "score_cna": 0.465,
    }
    overrides_by_verdict = {
        "match": {},
        "different_segment": {"risk_model_code": "CFA", "hcc_codes": ["37"]},
        "different_hccs": {"hcc_codes": ["37"], "score_cna": 0.631},
        "different_interactions": {"interactions": ["37+226"]},
        "no_official_score": {"score_cna": None},
        "different_raw_score": {"score_cna": 0.466},
        "not_scored": {},
        "not_in_cohort": {},
    }
    inputs = make_inputs(
        spark,
        official_beneficiaries=[
            *map(beneficiary, range(6)),
            beneficiary(6, sex=None),
            beneficiary(8),
        ],
        official_scores=[
            {"beneficiary_id": n, **matching_output, **overrides}
            for n, overrides in enumerate(overrides_by_verdict.values())
        ],
        **value_sets(),
    )
    verdicts = collect_sorted(
        check_official_parity(inputs, 2026), "beneficiary_id", "verdict"
    )
    assert verdicts == list(
        enumerate([*overrides_by_verdict, "not_in_official_output"])
    )


def test_most_of_sample_cohort_matches_official_scores(spark, small_tables):
    verdicts = collect_sorted(official_score_parity(spark, small_tables), "verdict")
    assert 0.7 < verdicts.count("match") / len(verdicts) < 1
