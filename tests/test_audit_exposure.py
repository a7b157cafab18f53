"""Tests for diagnosis attrition and the score impact of rejecting each HCC. All coefficients are synthetic."""

import pytest

from riskloom.queries.quality import diagnosis_attrition
from tests.made_up import (
    make_claims_and_diagnoses,
    make_diagnosis,
    make_model_factor,
    make_diagnosis_mappings,
    make_hierarchy_pairs,
    patient,
    make_adjustment_rates,
    span,
    make_inpatient_claim,
)
from tests.support import collect_sorted, write_tables

# Model each HCC rejection as a separate person so that the standard scoring queries can rescore it.
TRIALS = """(
    SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version AS rejected_version,
           hcc_code AS rejected, concat_ws('/', person_id, model_version, hcc_code) AS trial
    FROM main.disease_factors JOIN main.year_ends USING (payment_year, collection_end_date))"""
PERIOD = "payer, data_source, payment_year, collection_end_date"
CLONED_TABLE_QUERIES = {
    "scored_members": f"""
        SELECT m.* REPLACE (trial AS person_id) FROM main.scored_members m JOIN {TRIALS} USING (person_id, {PERIOD})""",
    "hcc_mapping": f"""
        SELECT m.* REPLACE (trial AS person_id) FROM main.hcc_mapping m JOIN {TRIALS} USING (person_id, {PERIOD})
        WHERE (model_version, hcc_code) <> (rejected_version, rejected)
        QUALIFY (model_version, hcc_code) <> ('V28', '223') OR bool_or(hcc_code IN ('221', '222', '224', '225', '226'))
            OVER (PARTITION BY trial, {PERIOD}, model_version)""",
}
RESCORE_QUERY = f"""-- uses: hcc_hierarchy, risk_scores_monthly
SELECT person_id, payer, data_source, payment_year, rejected_version AS model_version, rejected AS hcc_code,
       coalesce(array_to_string(list_sort([h FOR h IN afterwards IF h NOT IN held]), ','), '') AS replacement_hccs,
       paid::DECIMAL(18, 3) AS payment_risk_score, audited::DECIMAL(18, 3) AS audited_risk_score,
       (paid - audited)::DECIMAL(18, 3) AS score_at_risk, member_months
FROM {TRIALS}
NATURAL LEFT JOIN (SELECT person_id, {PERIOD}, payment_risk_score AS paid, member_months FROM main.risk_scores_monthly)
NATURAL LEFT JOIN (SELECT person_id AS trial, {PERIOD}, payment_risk_score AS audited FROM risk_scores_monthly)
NATURAL LEFT JOIN (SELECT person_id, {PERIOD}, model_version AS rejected_version, list(hcc_code) AS held
                   FROM main.hcc_hierarchy GROUP BY ALL)
NATURAL LEFT JOIN (SELECT person_id AS trial, {PERIOD}, model_version AS rejected_version, list(hcc_code) AS afterwards
                   FROM hcc_hierarchy GROUP BY ALL)"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hccs = ("37", "38", "223", "226", "9")
    visits = make_claims_and_diagnoses(
        *(("p", "2025-12-01", hcc) for hcc in (*hccs, "unknown")),
        ("stranger", "2025-12-01", "37"),
    )
    visits["medical_claims"].append(
        make_inpatient_claim("dental", "2025-12-01", claim_type="dental")
    )
    visits["diagnoses"] += [
        make_diagnosis("dental", "D37"),
        make_diagnosis("c0", None),
        make_diagnosis("c0", "1", code_system=None),
    ]
    visits["diagnoses"] += [
        make_diagnosis(None, "D37"),
        make_diagnosis("c0", "D37", payer=None),
        make_diagnosis("c0", "D37"),
    ]
    coefficients = {"37": 0.2, "38": 0.25, "223": 1.0, "226": 0.4}
    factors = [
        make_adjustment_rates("V28", 2026, 1.0, 0.0, 1.0),
        make_model_factor("Demographic", 0.5, gender="Female", age_group="75-79"),
        *(
            make_model_factor("Disease", coefficient, hcc_code=hcc)
            for hcc, coefficient in coefficients.items()
        ),
        make_model_factor("Disease Interaction", 0.01, hcc_code="37", hcc_code_2="226"),
        make_model_factor("HCC Count", 0.003, payment_hcc_count="4"),
    ]
    value_sets = {
        "code_sets": [
            *make_diagnosis_mappings(*hccs),
            *make_hierarchy_pairs("37", "38"),
        ],
        "model_factors": factors,
    }
    return write_tables(
        tmp_path_factory.mktemp("audit"),
        patients=[patient()],
        eligibility=[span()],
        **value_sets,
        **visits,
    )


def test_attrition_labels_each_diagnosis_with_first_failed_rule(spark, folder):
    totals_df = (
        diagnosis_attrition(spark, folder)
        .filter("model_version = 'V28'")
        .groupBy("outcome")
        .sum("diagnosis_rows")
    )
    single_row_outcomes = (
        "not_icd",
        "no_code",
        "ineligible_claim",
        "unmapped",
        "unscored_member",
        "overridden",
        "no_factor",
    )
    assert dict(collect_sorted(totals_df)) == {
        **dict.fromkeys(single_row_outcomes, 1),
        "no_claim": 2,
        "paid": 4,
    }
