"""Builders for synthetic input rows. All persons, codes and coefficients are fictional."""

import random
from datetime import date, timedelta
from itertools import product


def patient(
    person: str = "p",
    born: str | None = "1950-01-01",
    sex: str | None = "female",
    **others,
) -> dict:
    return {"person_id": person, "birth_date": born, "sex": sex, **others}


def span(
    person: str = "p",
    start: str | None = "2020-01-01",
    end: str | None = None,
    **others,
) -> dict:
    return {
        "person_id": person,
        "enrollment_start_date": start,
        "enrollment_end_date": end,
        **others,
    }


def make_inpatient_claim(
    claim: str, service_date: str | None, person: str = "p", **others
) -> dict:
    """Build an inpatient claim line, which is eligible regardless of its service code."""
    type_fields = {"claim_type": "institutional", "bill_type_code": "111"}
    return {
        "claim_id": claim,
        "person_id": person,
        "claim_end_date": service_date,
        **type_fields,
        **others,
    }


def make_diagnosis(
    claim: str | None,
    code: str | None,
    diagnosis_date: str | None = None,
    person: str = "p",
    **others,
) -> dict:
    type_fields = {"code_system": "icd-10-cm", "condition_type": "billing_diagnosis"}
    return {
        "claim_id": claim,
        "person_id": person,
        "normalized_code": code,
        "recorded_date": diagnosis_date,
        **type_fields,
        **others,
    }


def make_claims_and_diagnoses(*visits: tuple[str, str, str]) -> dict[str, list[dict]]:
    """Build claims and diagnoses for (person, date, HCC) visits, using the codes from `make_diagnosis_mappings`."""
    visits_with_ids = [(f"c{index}", *visit) for index, visit in enumerate(visits)]
    return {
        "medical_claims": [
            make_inpatient_claim(claim_id, service_date, person)
            for claim_id, person, service_date, _ in visits_with_ids
        ],
        "diagnoses": [
            make_diagnosis(claim_id, f"D{hcc}", service_date, person)
            for claim_id, person, service_date, hcc in visits_with_ids
        ],
    }


def make_diagnosis_mappings(
    *hccs: str, years=range(2023, 2027), versions=("v28",)
) -> list[dict]:
    """Build rows that map diagnosis code 'D<hcc>' to each HCC."""
    return [
        {
            "set_name": "icd_mappings",
            "payment_year": year,
            "diagnosis_code": f"D{hcc}",
            f"hcc_{version}": hcc,
            f"hcc_{version}_flag": "Yes",
        }
        for hcc, year, version in product(hccs, years, versions)
    ]


def make_code_set_entry(set_name: str, hcc: str | None, **others) -> dict:
    return {"set_name": set_name, "model_version": "V28", "hcc_code": hcc, **others}


def make_hierarchy_pairs(parent_hcc: str, *excluded_hccs: str) -> list[dict]:
    return [
        make_code_set_entry("hierarchy_pairs", parent_hcc, hccs_to_exclude=hcc)
        for hcc in excluded_hccs
    ]


def make_clinical_concept(name: str, code_system: str, code: str) -> dict:
    return {
        "set_name": "clinical_concepts",
        "concept_name": name,
        "code_system": code_system,
        "code": code,
    }


def make_model_factor(factor_type: str, coefficient: float | None, **others) -> dict:
    """Build a V28 factor row for the community, aged, non-Medicaid segment."""
    segment = {
        "enrollment_status": "Continuing",
        "institutional_status": "No",
        "orec": "Aged",
    }
    no_medicaid = {"medicaid_status": "No", "dual_status": "Non"}
    factor_fields = {
        "factor_type": factor_type,
        "model_version": "V28",
        "coefficient": coefficient,
    }
    return {**factor_fields, **segment, **no_medicaid, **others}


def make_adjustment_rates(
    version: str,
    year: int,
    normalization: float | None,
    coding_adjustment: float,
    blend_weight: float,
) -> dict:
    return {
        "factor_type": "Adjustment",
        "model_version": version,
        "payment_year": year,
        "normalization_factor": normalization,
        "coding_adjustment": coding_adjustment,
        "blend_weight": blend_weight,
    }


def make_lab_result(
    person: str, resulted_at: str | None, result: str | None, **others
) -> dict:
    order_fields = {
        "normalized_order_type": "LOINC",
        "normalized_order_code": "egfr",
        "status": "final",
    }
    return {
        "lab_result_id": "r",
        "person_id": person,
        "result_datetime": resulted_at,
        "result": result,
        **order_fields,
        **others,
    }


def make_observation(
    person: str, code: str, observed_date: str | None, result: str | None, **others
) -> dict:
    code_fields = {"source_code_type": "loinc", "source_code": code}
    return {
        "person_id": person,
        "observation_date": observed_date,
        "result": result,
        **code_fields,
        **others,
    }


CLINICAL_CONCEPTS = [
    make_clinical_concept("Diabetes", "icd-10-cm", "D37"),
    make_clinical_concept("Chronic Kidney Disease, Stage 1", "icd-10-cm", "K1"),
    make_clinical_concept("Chronic Kidney Disease, Stage 2", "icd-10-cm", "K2"),
    make_clinical_concept("Obstructive Sleep Apnea", "icd-10-cm", "APNEA"),
    make_clinical_concept("Essential Hypertension", "icd-10-cm", "HTN"),
    make_clinical_concept("BMI", "loinc", "bmi"),
    make_clinical_concept("Depression Assessment (PHQ-9)", "loinc", "phq"),
    make_clinical_concept("Estimated Glomerular Filtration Rate", "loinc", "egfr"),
    make_clinical_concept("Antidepressant Medication", "ndc", "007"),
]

_HCCS = (
    "9",
    "10",
    "37",
    "48",
    "155",
    "221",
    "223",
    "226",
    "326",
    "328",
    "60",
    "61",
    "62",
    "63",
    "64",
    "X1",
)
_DIAGNOSIS_CODES = (
    *(f"D{hcc}" for hcc in _HCCS),
    "K1",
    "K2",
    "APNEA",
    "HTN",
    "unknown",
    "d37",
    "",
    None,
)
_MODEL_VERSIONS = ("V24", "V28")
_AGE_GROUPS = (
    "0-34",
    "35-44",
    "45-54",
    "55-59",
    "60-64",
    "65-69",
    "70-74",
    ">=95",
    "65",
    "66",
    "67",
    "68",
    "69",
)
_DUAL_STATUSES = (("No", "Non"), ("Yes", "Full"), ("Yes", "Partial"))


class FuzzTableGenerator:
    """Generates random low-cardinality tables, so that ties, duplicates, nulls and conflicting records are common."""

    def __init__(self, seed: int, persons: int = 40):
        self._random = random.Random(seed)
        self._persons = persons

    def tables(self) -> dict[str, list[dict]]:
        table_specs = {
            "eligibility": (6, self._span),
            "member_months": (20, self._month),
            "medical_claims": (50, self._claim_line),
            "diagnoses": (120, self._diagnosis),
            "lab_results": (12, self._lab),
            "observations": (14, self._observation),
            "medications": (3, self._medication),
            "pharmacy_claims": (3, self._pharmacy_claim),
            "supplied_hccs": (25, self._supplied),
        }
        tables = {
            name: [make_row() for _ in range(rows_per_person * self._persons)]
            for name, (rows_per_person, make_row) in table_specs.items()
        }
        tables["code_sets"] = self._code_sets()
        with_duplicates = {
            name: rows + self._random.sample(rows, len(rows) // 8)
            for name, rows in tables.items()
        }
        return {
            **with_duplicates,
            "patients": self._patients(),
            "model_factors": self._factors(),
        }

    def _any(self, *values):
        return self._random.choice(values)

    def _mostly(self, common_value, *rare_values):
        return common_value if self._random.random() < 0.85 else self._any(*rare_values)

    def _day(self) -> str:
        return str(date(2022, 11, 1) + timedelta(days=15 * self._random.randrange(85)))

    def _person(self) -> dict:
        index = int(self._persons * self._random.random() ** 2)
        return {"person_id": f"p{index}", "data_source": self._mostly("a", "b")}

    def _member(self) -> dict:
        return {
            **self._person(),
            "payer": self._mostly("plan", "PLAN", "clinical source", "", None),
        }

    def _claim(self) -> dict:
        ingested_at = f"{self._day()}T{self._any('00:00', '23:30')}"
        return {
            **self._member(),
            "claim_id": self._any(*"123456789", ""),
            "ingest_datetime": ingested_at,
        }

    def _patients(self) -> list[dict]:
        birth_dates = (
            "1959-02-01",
            "1959-02-02",
            "1960-02-01",
            "1955-06-06",
            "1975-01-01",
            "1920-01-01",
        )
        return [
            patient(
                f"p{index}",
                self._mostly(self._any(*birth_dates), "2050-01-01", None),
                self._mostly(self._any("female", "male"), "Female", None),
                data_source=source,
                death_date=self._mostly(None, "2024-01-01"),
            )
            for index, source in product(range(self._persons - 2), "ab")
        ]

    def _span(self) -> dict:
        return {
            **self._member(),
            "payer_type": self._mostly(
                "medicare", "MEDICARE", "medicare ", "commercial", None
            ),
            "plan_name": self._any("gold", "silver"),
            "enrollment_start_date": self._any(
                self._day(), self._day(), "2021-01-01", None
            ),
            "enrollment_end_date": self._any(
                self._day(), self._day(), self._day(), "2199-12-31", None
            ),
            "original_reason_entitlement_code": self._any(
                "0", "1", "1", "2", "3", "9", None, None
            ),
            "dual_status_code": self._any("01", "02", "08", "09", "", None),
            "medicare_status_code": self._any("10", "20", "21", "31", "40", None),
            "enrollment_status": self._mostly(
                self._any(None, None, "Institutional"), "New", "Continuing", "ESRD", ""
            ),
            "long_term_institutional_flag": self._mostly(0, 1, None),
            "institutional_snp_flag": self._any(0, 1, None),
        }

    def _month(self) -> dict:
        month = self._mostly(
            self._day()[:7].replace("-", ""),
            "2024-01",
            "202413",
            "2024",
            "20x401",
            " 202401",
            "",
        )
        return {
            **self._member(),
            "plan_name": self._any("gold", "silver"),
            "year_month": month,
        }

    def _claim_line(self) -> dict:
        return {
            **self._claim(),
            "claim_line_number": self._any("1", "2", "01"),
            "claim_type": self._mostly(
                self._any("professional", "institutional"), "Professional", None
            ),
            "claim_start_date": self._mostly(
                self._day(), "2030-01-01", "2019-01-01", None
            ),
            "claim_end_date": self._mostly(self._day(), None),
            "bill_type_code": self._any(
                "111", "41", "131", "851", "0111", "211", "1", None
            ),
            "hcpcs_code": self._any("S1", "S2", "S3", None),
            "rendering_npi": self._any("n1", "n2", "n3", "n4", None),
            "paid_amount": self._any("0.00", "-20.00", "150.25", "99000.00", None),
        }

    def _diagnosis(self) -> dict:
        claim = self._claim()
        return {
            **claim,
            "claim_id": self._mostly(claim["claim_id"], None, "lost"),
            "recorded_date": self._mostly(self._day(), None),
            "condition_type": self._mostly(
                "billing_diagnosis", "Discharge_Diagnosis", "PROBLEM", "other", None
            ),
            "condition_rank": self._any(1, 2),
            "code_system": self._any(
                "icd-10-cm", "icd-10-cm", "ICD-10-CM", "Snomed-CT", "icd-9-cm", None
            ),
            "normalized_code": self._any(*_DIAGNOSIS_CODES),
        }

    def _lab(self) -> dict:
        edge_cases = (
            "@45",
            " 30 mL/min/1.73m2",
            "@20 mL/min/1.73m2",
            ">60",
            " 40",
            "1.",
            "40\n",
            "-1",
            "",
            None,
        )
        return {
            **make_lab_result(
                "",
                self._mostly(f"{self._day()}T{self._any('00:00', '23:59')}", None),
                None,
            ),
            **self._person(),
            "result": self._mostly(
                self._any("0", "14", "14.5", "15", "29.0", "44", "45", "59", "60"),
                *edge_cases,
            ),
            "status": self._mostly("final", "Cancelled", "entered-in-error", None),
            "source_component_code": self._mostly(None, "egfr2", ""),
            "normalized_component_type": self._any("Loinc", None),
        }

    def _observation(self) -> dict:
        result = self._mostly(
            self._any("14", "15", "30", "34.9999995", "35", "+40"),
            "40 ",
            "4e1",
            "9" * 22,
            None,
        )
        return {
            **make_observation(
                "", self._any("bmi", "phq"), self._mostly(self._day(), None), result
            ),
            **self._person(),
        }

    def _medication(self) -> dict:
        codes = {
            name: self._any("007", "7", None)
            for name in ("source_code", "ndc_code", "rxnorm_code")
        }
        dispensing_date = self._mostly(self._day(), "2021-06-29", "2021-06-30", None)
        code_type = self._any("NDC", "rxnorm", "local", None)
        return {
            **self._person(),
            **codes,
            "dispensing_date": dispensing_date,
            "source_code_type": code_type,
        }

    def _pharmacy_claim(self) -> dict:
        dates = {
            name: self._any(self._day(), None)
            for name in ("dispensing_date", "paid_date")
        }
        return {**self._member(), **dates, "ndc_code": self._any("007", "7", None)}

    def _supplied(self) -> dict:
        return {
            **self._member(),
            "recorded_date": self._mostly(self._day(), None),
            "model_version": self._mostly("V28", "V24", None),
            "claim_id": self._any("1", "2", "lost", "", None),
            "hcc_code": self._mostly(self._any(*_HCCS), None),
            "suspect_hcc_flag": self._mostly(self._any(0, 1), 2, None),
            "eligible_claim_flag": self._mostly(1, 0, None),
            "reason": self._any("chart review", "prior coding history", None),
            "hcc_type": self._any("suspect", "captured", "coded", "Coded", None),
            "hcc_source": self._any("payer", "clinical", "vendor", None),
        }

    def _code_sets(self) -> list[dict]:
        rows = [
            *CLINICAL_CONCEPTS,
            make_clinical_concept("diabetes", "icd-10-cm", "D37"),
            make_clinical_concept("DIABETES", "icd-9-cm", "D37"),
        ]
        rows += [
            make_clinical_concept("Diabetes", "icd-10-cm", "K1"),
            make_clinical_concept(
                CLINICAL_CONCEPTS[7]["concept_name"], "loinc", "egfr2"
            ),
        ]
        for row in make_diagnosis_mappings(
            *_HCCS, years=(2023, 2024, 2025, 2026, None), versions=("v24", "v28")
        ):
            rows.append(
                {
                    **row,
                    **self._mostly(
                        {},
                        {"hcc_v28_flag": "yes"},
                        {"diagnosis_code": self._any(*_DIAGNOSIS_CODES)},
                    ),
                }
            )
        for year, code in product((2022, 2024, 2025, None), ("S1", "S2", None)):
            rows.append(
                {"set_name": "cpt_hcpcs", "payment_year": year, "hcpcs_cpt_code": code}
            )
        for code in _DIAGNOSIS_CODES * 2:
            rule = {
                "map_group": self._mostly("1", "2"),
                "map_rule": self._any("TRUE", "otherwise true", "if male"),
            }
            mapping = {
                "referenced_component_id": code,
                "map_target": self._any(*_DIAGNOSIS_CODES),
            }
            rows.append({"set_name": "snomed_map", **rule, **mapping})
        for version, hcc in product(_MODEL_VERSIONS, _HCCS):
            version_field = {"model_version": self._mostly(version, version, None)}
            for _ in range(self._any(0, 1, 1, 2, 3)):
                group = self._any("heart", "kidney", "mood", "no hierarchy", None)
                hierarchy_fields = {
                    "hcc_hierarchy_group": group,
                    "hcc_hierarchy_group_rank": self._any(1, 2, 3, None),
                }
                rows.append(
                    make_code_set_entry(
                        "hierarchy_flat", hcc, **version_field, **hierarchy_fields
                    )
                )
            for _ in range(self._any(0, 0, 1, 2)):
                rows.append(
                    make_code_set_entry(
                        "hierarchy_pairs",
                        hcc,
                        **version_field,
                        hccs_to_exclude=self._any(*_HCCS[:9], None),
                    )
                )
            for name in ("chronic_hccs", "custom_chronic_hccs"):
                rows.append(
                    make_code_set_entry(
                        name,
                        hcc,
                        **version_field,
                        chronic_flag=self._mostly(1, 0, None),
                    )
                )
            if hcc != "326":
                rows.append(
                    make_code_set_entry(
                        "hcc_descriptions",
                        hcc,
                        hcc_description=self._any(f"{version} {hcc}", None),
                    )
                )
        return rows

    def _factors(self) -> list[dict]:
        unsegmented = dict.fromkeys(
            ("medicaid_status", "dual_status", "orec", "institutional_status")
        )
        institutional = {
            **unsegmented,
            "enrollment_status": "Institutional",
            "institutional_status": "Yes",
        }
        community = [
            {"medicaid_status": medicaid, "dual_status": dual, "orec": orec}
            for (medicaid, dual), orec in product(_DUAL_STATUSES, ("Aged", "Disabled"))
        ]
        new_enrollee = [
            {
                **unsegmented,
                "enrollment_status": "New",
                "plan_segment": plan,
                "medicaid_status": medicaid,
                "orec": orec,
            }
            for plan, medicaid, orec in product(
                (None, "C-SNP"), ("No", "Yes"), ("Aged", "Disabled")
            )
        ]
        segments = [*community, institutional]
        demographics = [
            {"gender": gender, "age_group": age_group}
            for gender, age_group in product(("Female", "Male"), _AGE_GROUPS)
        ]
        single_hccs = [{"hcc_code": hcc} for hcc in _HCCS]
        hcc_pairs = [
            {"hcc_code": hcc_1, "hcc_code_2": hcc_2}
            for hcc_1, hcc_2 in product(("37", "60", "61"), ("60", "62", "226"))
        ]
        criteria_by_type = {
            "Demographic": product([*segments, *new_enrollee], demographics),
            "Disease": product(segments, single_hccs),
            "Disease Interaction": product(segments, hcc_pairs),
            "Disabled Interaction": product(
                [institutional, {**unsegmented, "institutional_status": "No"}],
                single_hccs,
            ),
            "HCC Count": product(
                segments, [{"payment_hcc_count": count} for count in (*"01459", ">=10")]
            ),
            "Enrollment Interaction": [
                *product(
                    community[::2],
                    [
                        {"orec": None, "gender": "Female"},
                        {"orec": None, "gender": "Male"},
                    ],
                ),
                (institutional, {"medicaid_status": "Yes"}),
            ],
        }
        rows = []
        for factor_type, combinations in criteria_by_type.items():
            for (segment, criteria), version in product(
                list(combinations), _MODEL_VERSIONS
            ):
                coefficient = self._mostly(
                    self._random.randrange(-100, 900) / 1000, 0.0, 0.005, None
                )
                row = {
                    **make_model_factor(factor_type, coefficient),
                    **segment,
                    **criteria,
                    "model_version": version,
                }
                if self._random.random() < 0.95:
                    rows.append({**row, "description": self._any("one", "two", None)})
        for version, year in product(_MODEL_VERSIONS, range(2023, 2028)):
            if (version, year) != ("V28", 2023):
                normalization = self._mostly(self._any(2.0, 1.067, 0.4), 0.0, None)
                rows.append(
                    make_adjustment_rates(
                        version,
                        year,
                        normalization,
                        self._any(0.5, 0.059),
                        self._any(0.5, 0.33, 1.0),
                    )
                )
        return rows
