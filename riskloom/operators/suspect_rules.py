"""Clinical rules that identify suspected, potentially uncoded HCCs.

Every rule returns the member keys, a V28 `hcc_code`, a `suspect_date`, and a `contributing_factor`
that describes the evidence for a clinician.
"""

from datetime import date

from pyspark.sql import DataFrame

from riskloom.domain import CLINICAL_PAYER, MEMBER_KEYS, PERSON_KEYS
from riskloom.functions.columns import (
    sql_literal,
    sql_literals,
    aliased_columns,
    over_clause,
)
from riskloom.operators.clinical import CODE_COLUMNS
from riskloom.operators.relational import top_n_per_key, join_salted, union_by_name
from riskloom.sources.value_sets import ValueSets

COMPLICATED_DIABETES_HCC = "37"
MORBID_OBESITY_HCC = "48"
MAJOR_DEPRESSION_HCC = "155"

# Inclusive eGFR range for each chronic kidney disease HCC. Values between two ranges match neither.
KIDNEY_STAGE_BANDS = {"326": (0, 14), "327": (15, 29), "328": (30, 44), "329": (45, 59)}
KIDNEY_PERSISTENCE_DAYS = 90

SUSPECTED_HCCS = (
    COMPLICATED_DIABETES_HCC,
    MORBID_OBESITY_HCC,
    MAJOR_DEPRESSION_HCC,
    *KIDNEY_STAGE_BANDS,
)

# Lower-case names of clinical concepts.
DIABETES = "diabetes"
EARLY_KIDNEY_DISEASE = (
    "chronic kidney disease, stage 1",
    "chronic kidney disease, stage 2",
)
BODY_MASS_INDEX = "bmi"
DEPRESSION_SCREENING = "depression assessment (phq-9)"
ANTIDEPRESSANT = "antidepressant medication"

# Minimum BMI for morbid obesity, with and without a comorbidity.
MORBID_BMI_THRESHOLD_BY_COMORBIDITY = {
    "obstructive sleep apnea": 30,
    DIABETES: 35,
    "essential hypertension": 35,
}
MORBID_BMI_THRESHOLD = 40

RECENT_SCREENING_COUNT = 3
POSITIVE_SCREENING_SCORE = 15
ANTIDEPRESSANT_LOOKBACK_YEARS = 5

_READINGS_PER_SALT_BUCKET = 100


def comorbidities(conditions: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Return the distinct dated conditions used by the rules, with `concept` and `concept_name`."""
    return (
        conditions.filter("recorded_date IS NOT NULL")
        .join(
            value_sets.concepts(
                *EARLY_KIDNEY_DISEASE, *MORBID_BMI_THRESHOLD_BY_COMORBIDITY
            ),
            list(CODE_COLUMNS),
        )
        .selectExpr(*MEMBER_KEYS, "recorded_date", "code", "concept", "concept_name")
        .distinct()
    )


def find_diabetes_with_kidney_disease(comorbid_conditions: DataFrame) -> DataFrame:
    """Flag complicated diabetes when the latest diabetes and early kidney disease records are in the same year."""
    relevant = comorbid_conditions.filter(
        f"payer IS NOT NULL AND concept IN ({sql_literals([DIABETES, *EARLY_KIDNEY_DISEASE])})"
    ).selectExpr("*", f"concept = '{DIABETES}' AS is_diabetes")
    latest = top_n_per_key(
        relevant,
        [*MEMBER_KEYS, "is_diabetes"],
        "recorded_date DESC, code DESC, concept_name",
    )
    finding_expr = "struct(recorded_date, code, concat(concept_name, ' (', code, ') on ', recorded_date) AS text)"
    return (
        latest.groupBy(*MEMBER_KEYS)
        .agg(
            *aliased_columns(
                diabetes=f"max({finding_expr}) FILTER (WHERE is_diabetes)",
                kidney=f"max({finding_expr}) FILTER (WHERE NOT is_diabetes)",
            )
        )
        .filter("year(diabetes.recorded_date) = year(kidney.recorded_date)")
        .selectExpr(
            *MEMBER_KEYS,
            f"'{COMPLICATED_DIABETES_HCC}' AS hcc_code",
            "diabetes.code AS diabetes_code",
            "kidney.code AS kidney_code",
            "kidney.recorded_date AS kidney_date",
            "concat(diabetes.text, ' and ', kidney.text) AS contributing_factor",
            "diabetes.recorded_date AS suspect_date",
        )
    )


def get_latest_comorbidities_per_year(comorbid_conditions: DataFrame) -> DataFrame:
    """Reduce `comorbidities` to the latest date per member, concept and year.

    The rules still find the same members and dates, but their evidence text differs.
    """
    return (
        comorbid_conditions.groupBy(
            *MEMBER_KEYS, "concept", *aliased_columns(year="year(recorded_date)")
        )
        .agg(*aliased_columns(recorded_date="max(recorded_date)"))
        .selectExpr(
            *MEMBER_KEYS,
            "recorded_date",
            "'' AS code",
            "concept",
            "concept AS concept_name",
        )
    )


def high_body_mass(observations: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Return the distinct BMI readings that meet the lowest threshold used by `find_morbid_obesity`."""
    return (
        observations.join(
            value_sets.concepts(BODY_MASS_INDEX), list(CODE_COLUMNS), "left_semi"
        )
        .filter(f"result >= {min(MORBID_BMI_THRESHOLD_BY_COMORBIDITY.values())}")
        .selectExpr(
            *PERSON_KEYS, "result", "observation_date", "year(observation_date) AS year"
        )
        .distinct()
    )


def find_morbid_obesity(
    readings: DataFrame, comorbid_conditions: DataFrame
) -> DataFrame:
    """Flag morbid obesity from a very high BMI, or from a high BMI with a comorbidity in the same year.

    Clinical data and claims usually come from different feeds, so this rule alone matches people on just
    `person_id`. The result includes every qualifying reading-condition pair. Both sides are deduplicated
    before the join, which is salted to handle skew from people with many readings.
    """
    threshold_cases = " ".join(
        f"WHEN '{concept}' THEN {bmi}"
        for concept, bmi in MORBID_BMI_THRESHOLD_BY_COMORBIDITY.items()
    )
    conditions = (
        comorbid_conditions.filter(
            f"concept IN ({sql_literals(MORBID_BMI_THRESHOLD_BY_COMORBIDITY)})"
        )
        .selectExpr(
            "person_id",
            "payer",
            "code AS condition_code",
            "recorded_date AS condition_date",
            "year(recorded_date) AS year",
            "concat(' with ', concept_name, '(', code, ' on ', recorded_date, ')') AS condition_text",
            f"CASE concept {threshold_cases} END AS threshold",
        )
        .distinct()
    )
    pairs = join_salted(
        readings, conditions, ["person_id", "year"], _READINGS_PER_SALT_BUCKET
    )
    with_comorbidity = pairs.filter("result >= threshold")
    bmi_only = readings.filter(f"result >= {MORBID_BMI_THRESHOLD}").selectExpr(
        "*", f"'{CLINICAL_PAYER}' AS payer"
    )
    return union_by_name([with_comorbidity, bmi_only]).selectExpr(
        *MEMBER_KEYS,
        f"'{MORBID_OBESITY_HCC}' AS hcc_code",
        "result",
        "condition_code",
        "condition_date",
        "concat_ws('', 'BMI result ', string(result), condition_text) AS contributing_factor",
        "observation_date AS suspect_date",
    )


def find_positive_depression_screens(
    observations: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Flag major depression when the highest of a person's most recent PHQ-9 scores is a positive screen."""
    screenings = observations.join(
        value_sets.concepts(DEPRESSION_SCREENING), list(CODE_COLUMNS), "left_semi"
    )
    recent = top_n_per_key(
        screenings,
        MEMBER_KEYS,
        "observation_date DESC NULLS LAST, result DESC",
        RECENT_SCREENING_COUNT,
    )
    return (
        recent.filter(f"result >= {POSITIVE_SCREENING_SCORE}")
        .groupBy(*MEMBER_KEYS)
        .agg(*aliased_columns(worst="max(struct(result, observation_date))"))
        .selectExpr(
            *MEMBER_KEYS,
            f"'{MAJOR_DEPRESSION_HCC}' AS hcc_code",
            "worst.result",
            "concat('PHQ-9 result ', worst.result, ' on ', worst.observation_date) AS contributing_factor",
            "worst.observation_date AS suspect_date",
        )
    )


def build_egfr_window(egfr: DataFrame) -> DataFrame:
    """Return each member's highest eGFR per day, from the latest result at least 90 days before their newest.

    `persistent` indicates whether such a result exists. New results can only move the window start
    forward, so these rows (at most 91) are the only state that must be retained per member.
    """
    dated_results = egfr.filter("result_date IS NOT NULL").selectExpr(
        *MEMBER_KEYS, "result_date", "result", "code"
    )
    is_old_enough = f"datediff(newest, result_date) >= {KIDNEY_PERSISTENCE_DAYS}"
    return (
        top_n_per_key(dated_results, [*MEMBER_KEYS, "result_date"], "result DESC, code")
        .selectExpr("*", f"max(result_date) {over_clause(*MEMBER_KEYS)} AS newest")
        .selectExpr(
            "*",
            f"max(if({is_old_enough}, result_date, NULL)) {over_clause(*MEMBER_KEYS)} AS window_start",
        )
        .filter("window_start IS NULL OR result_date >= window_start")
        .selectExpr(*dated_results.columns, "window_start IS NOT NULL AS persistent")
    )


def classify_kidney_disease_stage(egfr_window: DataFrame) -> DataFrame:
    """Assign a chronic kidney disease stage when the highest result from `build_egfr_window` is still low."""
    stage_cases = " ".join(
        f"WHEN result >= {low} AND result <= {high} THEN '{hcc}'"
        for hcc, (low, high) in KIDNEY_STAGE_BANDS.items()
    )
    return (
        top_n_per_key(
            egfr_window.filter("persistent"),
            MEMBER_KEYS,
            "result DESC, result_date DESC",
        )
        .selectExpr(
            *MEMBER_KEYS,
            f"CASE {stage_cases} END AS hcc_code",
            "code AS lab_code",
            "result",
            "concat('eGFR (', code, ') result ', result, ' on ', result_date) AS contributing_factor",
            "result_date AS suspect_date",
        )
        .filter("hcc_code IS NOT NULL")
    )


def find_antidepressant_use(
    medications: DataFrame, value_sets: ValueSets, as_of: date
) -> DataFrame:
    """Flag major depression for each antidepressant dispensed no earlier than five years before `as_of`."""
    lookback_start = (
        f"add_months({sql_literal(as_of)}, {-12 * ANTIDEPRESSANT_LOOKBACK_YEARS})"
    )
    return (
        medications.filter(f"dispensing_date >= {lookback_start}")
        .selectExpr(
            *MEMBER_KEYS,
            "dispensing_date",
            "code_system AS code_type",
            "drug_code AS code",
        )
        .join(value_sets.concepts(ANTIDEPRESSANT), list(CODE_COLUMNS))
        .selectExpr(*MEMBER_KEYS, "dispensing_date", "code", "concept_name")
        .distinct()
        .selectExpr(
            *MEMBER_KEYS,
            f"'{MAJOR_DEPRESSION_HCC}' AS hcc_code",
            "code AS drug_code",
            "concat(concept_name, code, ') dispensed on ', dispensing_date) AS contributing_factor",
            "dispensing_date AS suspect_date",
        )
    )
