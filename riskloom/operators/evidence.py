"""Build HCC evidence per member and year from claims, suspect rules and user-supplied lists.

Evidence has one row per claim or finding, so it can be heavily skewed by member. Business rules
therefore run on the *ledger*, an aggregate with one row per member, year, HCC and evidence type that
stays small for every member. Results are joined back only where claim-level output is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.domain import CLAIM_KEYS, DISEASE, HCC_KEYS, MEMBER_KEYS, MEMBER_YEAR_KEYS
from riskloom.functions.columns import (
    column_map,
    sql_literals,
    aliased_columns,
    over_clause,
)
from riskloom.functions.segments import FACTOR_SEGMENT_CODE_EXPR, is_version_active
from riskloom.operators.conditions import with_hcc_descriptions
from riskloom.operators.factors import scorable_members
from riskloom.operators.relational import join_null_safe
from riskloom.sources.value_sets import NO_HIERARCHY, ValueSets

HCC_TYPES = ("coded", "captured", "suspect")
HCC_SOURCES = ("payer", "clinical")
BILLED_CONDITION_TYPES = ("billing_diagnosis", "discharge_diagnosis")

COLLECTION_YEAR_KEY = (*MEMBER_KEYS, "collection_year")
HIERARCHY_COLUMNS = ("hcc_hierarchy_group", "hcc_hierarchy_group_rank")
LEDGER_KEY = (
    *COLLECTION_YEAR_KEY,
    *HCC_KEYS,
    "hcc_type",
    "hcc_source",
    "suspect_hcc_flag",
    "eligible_claim_flag",
)

EVIDENCE_COLUMNS = (
    *COLLECTION_YEAR_KEY,
    "recorded_date",
    "model_version",
    "claim_id",
    "hcc_code",
    "hcc_description",
    "suspect_hcc_flag",
    "eligible_claim_flag",
    "reason",
    "hcc_type",
    "hcc_source",
)

# Window partition key for hierarchy ranking. Coded and suspected HCCs are ranked separately.
_RANK_PARTITION_KEY = (
    *COLLECTION_YEAR_KEY,
    "model_version",
    "hcc_hierarchy_group",
    "suspect_hcc_flag",
)

_IS_TRACKED = "age_group IS NOT NULL AND enrollment_status != 'ESRD'"


def _filter_active_model_versions(df: DataFrame) -> DataFrame:
    df_with_year = df.selectExpr("*", "year(recorded_date) AS collection_year")
    return df_with_year.filter(is_version_active("collection_year + 1"))


def billed_hccs(
    mapped_conditions: DataFrame, eligible_claim_keys: DataFrame
) -> DataFrame:
    """Return distinct billed HCCs per claim and recorded date, flagging those on eligible claims."""
    return (
        _filter_active_model_versions(
            mapped_conditions.filter(
                f"lower(condition_type) IN ({sql_literals(BILLED_CONDITION_TYPES)})"
            )
        )
        .selectExpr(*CLAIM_KEYS, "collection_year", "recorded_date", *HCC_KEYS)
        .distinct()
        .join(
            eligible_claim_keys.selectExpr("*", "1 AS eligible_claim_flag"),
            list(CLAIM_KEYS),
            "left",
        )
        .fillna({"eligible_claim_flag": 0})
    )


def build_coded_evidence(claim_hccs: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Convert the `billed_hccs` output to the evidence schema."""
    literal_columns = aliased_columns(
        suspect_hcc_flag="0",
        reason="'prior coding history'",
        hcc_type="'coded'",
        hcc_source="'payer'",
    )
    return (
        with_hcc_descriptions(claim_hccs, value_sets)
        .select("*", *literal_columns)
        .selectExpr(*EVIDENCE_COLUMNS)
    )


def suspected_evidence(findings: DataFrame) -> DataFrame:
    """Convert suspect rule findings to the evidence schema. They have no claim but are flagged as eligible."""
    suspect_hccs = findings.selectExpr(
        *MEMBER_KEYS,
        *HCC_KEYS,
        "hcc_description",
        "reason",
        "suspect_date AS recorded_date",
    )
    literal_columns = aliased_columns(
        claim_id="string(NULL)",
        eligible_claim_flag="1",
        suspect_hcc_flag="1",
        hcc_type="'suspect'",
        hcc_source="'payer'",
    )
    return (
        _filter_active_model_versions(suspect_hccs.distinct())
        .select("*", *literal_columns)
        .selectExpr(*EVIDENCE_COLUMNS)
    )


def build_supplied_evidence(supplied_hccs: DataFrame) -> DataFrame:
    """Convert user-supplied HCCs to the evidence schema, using their attributes as provided."""
    return _filter_active_model_versions(
        supplied_hccs.filter("hcc_code IS NOT NULL").distinct()
    ).selectExpr(*EVIDENCE_COLUMNS)


def get_tracked_members(demographics: DataFrame) -> DataFrame:
    """Return the distinct members and collection years eligible for gap tracking."""
    tracked_members = demographics.filter(_IS_TRACKED)
    return tracked_members.selectExpr(
        *MEMBER_KEYS, "payment_year - 1 AS collection_year"
    ).distinct()


def member_years(demographics: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Return one row per member and collection year, with a `tracked` flag and `segments` sorted latest first."""
    segments_expr = "sort_array(collect_list(struct(last_month, model_version, risk_model_code)), false)"
    return (
        scorable_members(demographics, value_sets, keep_unscored=True)
        .groupBy(*MEMBER_YEAR_KEYS)
        .agg(
            *aliased_columns(
                collection_year="payment_year - 1",
                tracked=f"bool_or({_IS_TRACKED})",
                segments=segments_expr,
            )
        )
        .drop("payment_year")
    )


def with_hierarchy(df: DataFrame, value_sets: ValueSets) -> DataFrame:
    """Join each row to every hierarchy group of its HCC. Ungrouped HCCs default to `NO_HIERARCHY`, rank 1."""
    return df.join(value_sets.hierarchy_groups, list(HCC_KEYS), "left").withColumns(
        column_map(
            hcc_hierarchy_group=f"coalesce(hcc_hierarchy_group, '{NO_HIERARCHY}')",
            hcc_hierarchy_group_rank="coalesce(hcc_hierarchy_group_rank, 1)",
        )
    )


def get_segment_coefficients(value_sets: ValueSets) -> DataFrame:
    """Return disease coefficients per segment and hierarchy group.

    `has_equivalent` is true if another HCC in the same segment and group has the same coefficient.
    """
    coefficients = value_sets.factor_set(DISEASE).selectExpr(
        *HCC_KEYS, f"{FACTOR_SEGMENT_CODE_EXPR} AS risk_model_code", "coefficient"
    )
    coefficient_window = over_clause(
        "model_version", "hcc_hierarchy_group", "risk_model_code", "coefficient"
    )
    is_comparable = "hcc_code IS NOT NULL AND risk_model_code IS NOT NULL AND coefficient IS NOT NULL"
    return (
        with_hierarchy(coefficients, value_sets)
        .selectExpr(
            *HCC_KEYS,
            *HIERARCHY_COLUMNS,
            "risk_model_code",
            "coefficient",
            f"{is_comparable} AND min(hcc_code) {coefficient_window} != max(hcc_code) {coefficient_window} AS has_equivalent",
        )
        .distinct()
    )


def enrich_evidence(
    evidence: DataFrame,
    member_years_df: DataFrame,
    value_sets: ValueSets,
    chronic_list: str,
) -> DataFrame:
    """Add hierarchy group, chronic and recapturable flags, and the member's segment and eligibility."""
    latest_segment_index = (
        "int(array_position(segments.model_version, model_version)) - 1"
    )
    return (
        with_hierarchy(
            evidence.join(member_years_df, list(COLLECTION_YEAR_KEY), "left"),
            value_sets,
        )
        .join(value_sets.chronic_hccs(chronic_list), list(HCC_KEYS), "left")
        .select(
            "*",
            *aliased_columns(
                recapturable_flag="if(hcc_chronic_flag = 1 AND eligible_claim_flag = 1, 1, 0)",
                risk_model_code=f"get(segments.risk_model_code, {latest_segment_index})",
                eligible_bene_flag="if(tracked, 1, 0)",
            ),
        )
        .drop("tracked", "segments")
    )


def with_providers(df: DataFrame, medical_claims: DataFrame) -> DataFrame:
    """Join each row to every distinct `rendering_npi` on its claim and add `claim_key` (claim ID, or '' if null)."""
    providers = medical_claims.selectExpr(
        *(f"{key} AS line_{key}" for key in CLAIM_KEYS), "rendering_npi"
    ).distinct()
    member_condition = " AND ".join(f"{key} = line_{key}" for key in MEMBER_KEYS)
    return (
        df.selectExpr("*", "coalesce(claim_id, '') AS claim_key")
        .join(
            providers,
            expr(
                f"claim_key = line_claim_id AND {member_condition} AND claim_id IS NOT NULL"
            ),
            "left",
        )
        .drop(*(f"line_{key}" for key in CLAIM_KEYS))
    )


def summarize_evidence(evidence: DataFrame) -> DataFrame:
    """Aggregate evidence to one row per `LEDGER_KEY`, with the earliest date as `first_recorded`."""
    return evidence.groupBy(*LEDGER_KEY).agg(
        *aliased_columns(first_recorded="min(recorded_date)")
    )


def rank_ledger(enriched_summary: DataFrame) -> DataFrame:
    """Add `outranked` to recapturable rows: 0 for the most severe HCCs in their group and year, otherwise 1."""
    min_rank_expr = f"min(if(recapturable_flag = 1, hcc_hierarchy_group_rank, NULL)) {over_clause(*_RANK_PARTITION_KEY)}"
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in _RANK_PARTITION_KEY
    )
    outranked_expr = (
        f"if({keys_not_null} AND hcc_hierarchy_group_rank = {min_rank_expr}, 0, 1)"
    )
    return enriched_summary.selectExpr(
        "*", f"if(recapturable_flag = 1, {outranked_expr}, NULL) AS outranked"
    )


def expand_ledger_to_claims(
    ledger: DataFrame, evidence: DataFrame, medical_claims: DataFrame
) -> DataFrame:
    """Join the ledger back to claim-level evidence and add rendering providers."""
    return with_providers(join_null_safe(evidence, ledger, LEDGER_KEY), medical_claims)
