"""Map conditions from claims and clinical records to HCCs without applying payment rules.

These transformations do not deduplicate. Downstream steps aggregate anyway, so this avoids an extra
shuffle of the largest input.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import CLAIM_KEYS, HCC_KEYS, ICD_10_CM, MEMBER_KEYS
from riskloom.functions.columns import column_map, aliased_columns
from riskloom.sources.value_sets import ValueSets

# Aggregates over mapped conditions. Problem-list entries count as recorded but not billed.
HISTORY_DATE_AGGREGATES = {
    "first_recorded": "min(recorded_date)",
    "last_recorded": "max(recorded_date)",
    "last_billed": "max(if(lower(condition_type) != 'problem', recorded_date, NULL))",
}


def prepare_conditions(diagnoses: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Derive each condition's `code_type` and `code`. SNOMED codes are mapped to ICD-10-CM, or dropped if unmapped."""
    return (
        diagnoses.filter("code_system IS NOT NULL")
        .selectExpr("*", "lower(code_system) AS stated_type")
        .join(
            value_sets.snomed_map,
            F.expr(
                "if(stated_type = 'snomed-ct', normalized_code, NULL) = snomed_code"
            ),
            "left",
        )
        .filter("stated_type != 'snomed-ct' OR snomed_code IS NOT NULL")
        .selectExpr(
            *CLAIM_KEYS,
            "recorded_date",
            "condition_type",
            f"if(snomed_code IS NULL, stated_type, '{ICD_10_CM}') AS code_type",
            "if(snomed_code IS NULL, normalized_code, map_target) AS code",
        )
    )


def map_conditions_to_hccs(
    conditions: DataFrame, value_sets: ValueSets, keep_unmapped: bool = False
) -> DataFrame:
    """Return one row per ICD-10-CM condition and HCC, using the mapping for the payment year after it was recorded."""
    return (
        conditions.filter(f"code_type = '{ICD_10_CM}'")
        .selectExpr("*", "year(recorded_date) + 1 AS payment_year")
        .join(
            value_sets.diagnosis_map,
            ["payment_year", "code"],
            "left" if keep_unmapped else "inner",
        )
        .selectExpr(
            *CLAIM_KEYS,
            "recorded_date",
            "condition_type",
            "code AS icd_10_cm_code",
            *HCC_KEYS,
        )
    )


def with_hcc_descriptions(df: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Add an `hcc_description` column, which is null for HCCs without a description."""
    return df.join(value_sets.descriptions, list(HCC_KEYS), "left").selectExpr(
        *df.columns, "hcc_description"
    )


def billed_in_year_of(as_of: date) -> str:
    """Return a null-safe SQL predicate that checks whether `last_billed` falls in the year of `as_of`."""
    return f"year(last_billed) <=> {as_of.year}"


def coding_history(mapped_conditions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per member and HCC with `HISTORY_DATE_AGGREGATES`, `current_year_billed` and `icd_codes`.

    The size of `icd_codes` is bounded by the diagnosis map. Conditions with a null payer are not part of
    any plan's history, so their dates and flag are null.
    """
    history_exprs = {
        **{name: name for name in HISTORY_DATE_AGGREGATES},
        "current_year_billed": billed_in_year_of(as_of),
    }
    return (
        mapped_conditions.groupBy(*MEMBER_KEYS, *HCC_KEYS)
        .agg(
            *aliased_columns(
                **HISTORY_DATE_AGGREGATES, icd_codes="collect_set(icd_10_cm_code)"
            )
        )
        .withColumns(
            column_map(
                **{
                    name: f"if(payer IS NULL, NULL, {expr})"
                    for name, expr in history_exprs.items()
                }
            )
        )
    )


def history_by_code(history: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Explode `coding_history` to one row per diagnosis code, noting when its HCC was last billed or recorded."""
    last_seen = """
        coalesce(
            concat(' last billed on ', last_billed),
            concat(' last recorded on ', last_recorded),
            ' (missing recorded and billing dates) ')"""
    return (
        with_hcc_descriptions(history, value_sets)
        .selectExpr("*", "explode(icd_codes) AS icd_10_cm_code")
        .selectExpr(
            *MEMBER_KEYS,
            *HCC_KEYS,
            "icd_10_cm_code",
            "hcc_description",
            *HISTORY_DATE_AGGREGATES,
            "current_year_billed",
            f"concat(icd_10_cm_code, {last_seen}) AS contributing_factor",
            "coalesce(last_billed, last_recorded) AS suspect_date",
        )
    )
