"""Filter and project the raw inputs to the rows and columns that the marts need.

The marts use the projections without deduplication, because their aggregations already remove
duplicates. `stage_table` provides the deduplicated tables for direct querying.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.domain import CLINICAL_PAYER
from riskloom.operators.relational import deduplicate

_CLINICAL_MEMBER = ("person_id", f"'{CLINICAL_PAYER}' AS payer", "data_source")


def filter_medicare_spans(eligibility: DataFrame) -> DataFrame:
    """Filter to enrollment spans with a Medicare or null payer type, dropping the payer type and plan name."""
    medicare = eligibility.filter(
        "payer_type IS NULL OR lower(payer_type) = 'medicare'"
    )
    return medicare.drop("payer_type", "plan_name")


def resolve_lab_result_codes(lab_results: DataFrame) -> DataFrame:
    """Resolve each lab result to its component code, falling back to the order code."""
    has_component_code = (
        "coalesce(normalized_component_code, source_component_code) IS NOT NULL"
    )

    def resolve_field(field: str) -> str:
        component_expr, order_expr = (
            f"coalesce(normalized_{level}_{field}, source_{level}_{field})"
            for level in ("component", "order")
        )
        return f"if({has_component_code}, {component_expr}, {order_expr})"

    return lab_results.selectExpr(
        "lab_result_id",
        *_CLINICAL_MEMBER,
        f"lower({resolve_field('type')}) AS code_type",
        f"{resolve_field('code')} AS code",
        "status",
        "result",
        "result_datetime",
    )


def coded_observations(observations: DataFrame) -> DataFrame:
    """Resolve each observation to its normalized code, falling back to the source code."""
    return observations.selectExpr(
        *_CLINICAL_MEMBER,
        "observation_date",
        "lower(coalesce(normalized_code_type, source_code_type)) AS code_type",
        "coalesce(normalized_code, source_code) AS code",
        "result",
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


_STAGING_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "patients": _identity,
    "eligibility": lambda rows: deduplicate(filter_medicare_spans(rows)),
    "member_months": lambda rows: deduplicate(rows.drop("plan_name")),
    "medical_claims": _identity,
    "diagnoses": lambda rows: deduplicate(
        rows.drop("condition_rank", "ingest_datetime")
    ),
    "lab_results": lambda rows: deduplicate(resolve_lab_result_codes(rows)),
    "observations": coded_observations,
    "medications": _identity,
    "pharmacy_claims": _identity,
}

CORE_TABLES = tuple(_STAGING_TRANSFORMS)


def stage_table(name: str, raw_df: DataFrame) -> DataFrame:
    """Apply the staging transform for one of the `CORE_TABLES`."""
    return _STAGING_TRANSFORMS[name](raw_df)
