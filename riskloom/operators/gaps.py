"""Identify chronic HCC recapture gaps and determine their status.

A chronic HCC must be recaptured every year to count toward payment. An HCC coded last year or suspected
this year is a *gap* until closing evidence (a coded or captured HCC) appears. The two are compared with
window functions within each member-year of the ledger, so the comparison needs only one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.domain import HCC_KEYS, MEMBER_KEYS
from riskloom.functions.columns import (
    column_map,
    sql_literals,
    aliased_columns,
    over_clause,
)
from riskloom.functions.segments import is_version_active
from riskloom.operators.evidence import (
    COLLECTION_YEAR_KEY,
    HIERARCHY_COLUMNS,
    expand_ledger_to_claims,
)
from riskloom.operators.relational import top_n_per_key, repartition_by_keys
from riskloom.sources.value_sets import NO_HIERARCHY

CLOSED_BY_HIGHER = "closed - higher coefficient hcc in hierarchy group"
CLOSED = "closed"
CLOSED_BY_LOWER = "closed - lower coefficient hcc in hierarchy group"
NEW = "new"
OPEN = "open"
INELIGIBLE = "ineligible for recapture"

# Priority order used when an HCC has multiple candidate statuses.
GAP_STATUSES = (CLOSED_BY_HIGHER, CLOSED, CLOSED_BY_LOWER, NEW, OPEN)

GAP_COLUMNS = (
    *MEMBER_KEYS,
    "hcc_code",
    "closing_hcc_code",
    "gap_hcc_code",
    "best_current_year_hcc_code",
    "risk_model_code",
    "model_version",
    "payment_year",
    "recapturable_flag",
    "hcc_type",
    "hcc_source",
    "gap_status",
    "suspect_hcc_flag",
)

STATUS_COLUMNS = (
    *MEMBER_KEYS,
    "payment_year",
    "recorded_date",
    "claim_id",
    "rendering_npi",
    *HCC_KEYS,
    "hcc_description",
    *HIERARCHY_COLUMNS,
    "suspect_hcc_flag",
    "reason",
    "risk_model_code",
    "hcc_type",
    "hcc_source",
    "gap_status",
    "hcc_chronic_flag",
    "recapturable_flag",
    "eligible_claim_flag",
    "eligible_bene_flag",
    "filtered_by_hierarchy_flag",
)

_HCC_KEY = (*COLLECTION_YEAR_KEY, *HCC_KEYS)
_HIERARCHY_GROUP_KEY = (*COLLECTION_YEAR_KEY, "model_version", "hcc_hierarchy_group")

# For matched rows, these columns take the closing record's value and fall back to the gap's if it is null.
_CLOSING_PRECEDENCE_COLUMNS = (
    "risk_model_code",
    "hcc_type",
    "hcc_source",
    *HIERARCHY_COLUMNS,
)


def _assign_gap_roles(ledger: DataFrame) -> DataFrame:
    """Explode top-ranked ledger rows by role. A coded HCC closes gaps in its own year and opens one the next."""
    roles_expr = """
        CASE
            WHEN hcc_type = 'coded' THEN array('closer', 'gap')
            WHEN hcc_type = 'captured' THEN array('closer')
            WHEN hcc_type = 'suspect' THEN array('gap')
            WHEN hcc_type IS NULL THEN array('untyped')
        END"""
    ledger_with_roles = (
        ledger.filter("outranked = 0")
        .selectExpr(
            *_HCC_KEY,
            *_CLOSING_PRECEDENCE_COLUMNS,
            "suspect_hcc_flag",
            f"explode({roles_expr}) AS role",
        )
        .withColumns(
            column_map(
                collection_year="collection_year + if(role = 'gap' AND hcc_type = 'coded', 1, 0)"
            )
        )
    )
    return repartition_by_keys(ledger_with_roles, COLLECTION_YEAR_KEY)


def gap_candidates(ledger: DataFrame) -> DataFrame:
    """Return all candidate statuses per member, HCC and collection year. May contain duplicates.

    Each gap is matched to every closing record for the same HCC and compared with the most severe
    closing records in its hierarchy group. A closing record with no matching gap gets the status `NEW`.
    """
    closing_struct = (
        f"struct({', '.join(_CLOSING_PRECEDENCE_COLUMNS)}, suspect_hcc_flag)"
    )
    closing_rank = f"if(role = 'closer' AND hcc_hierarchy_group != '{NO_HIERARCHY}', hcc_hierarchy_group_rank, NULL)"
    status_expr = f"""
        CASE
            WHEN role != 'gap' THEN '{NEW}'
            WHEN hcc_hierarchy_group_rank > best_rank THEN '{CLOSED_BY_HIGHER}'
            WHEN closer IS NOT NULL THEN '{CLOSED}'
            WHEN hcc_hierarchy_group_rank < best_rank THEN '{CLOSED_BY_LOWER}'
            ELSE '{OPEN}'
        END"""
    return (
        _assign_gap_roles(ledger)
        .selectExpr(
            "*",
            f"min({closing_rank}) {over_clause(*_HIERARCHY_GROUP_KEY)} AS best_rank",
        )
        .selectExpr(
            "*",
            f"collect_set(if({closing_rank} = best_rank, hcc_code, NULL)) {over_clause(*_HIERARCHY_GROUP_KEY)} AS best_codes",
        )
        .select(
            "*",
            *aliased_columns(
                closers=f"collect_list(if(role = 'closer', {closing_struct}, NULL)) {over_clause(*_HCC_KEY)}",
                is_due=f"bool_or(role = 'gap') {over_clause(*_HCC_KEY)}",
            ),
        )
        .filter("NOT (role = 'closer' AND is_due)")
        .selectExpr("*", "explode_outer(if(role = 'gap', closers, NULL)) AS closer")
        .selectExpr(
            "*",
            "explode_outer(if(role = 'gap', best_codes, NULL)) AS best_current_year_hcc_code",
        )
        .select(
            *_HCC_KEY,
            "best_current_year_hcc_code",
            *aliased_columns(
                closing_hcc_code="if(role != 'gap' OR closer IS NOT NULL, hcc_code, NULL)",
                gap_hcc_code="if(role = 'gap', hcc_code, NULL)",
                gap_status=status_expr,
                recapturable_flag="1",
                suspect_hcc_flag="greatest(suspect_hcc_flag, closer.suspect_hcc_flag)",
                **{
                    name: f"coalesce(closer.{name}, {name})"
                    for name in _CLOSING_PRECEDENCE_COLUMNS
                },
            ),
        )
    )


def resolve_gaps(candidates: DataFrame, member_years: DataFrame) -> DataFrame:
    """Select one status per tracked member, HCC and payment year.

    Coded evidence takes priority, then captured, with tie-breakers to keep the result deterministic.
    The hierarchy is reapplied because prior-year gaps and current-year closing records have not yet
    been ranked together.
    """
    tie_breakers = (
        *HIERARCHY_COLUMNS,
        "best_current_year_hcc_code",
        "gap_hcc_code",
        "hcc_source",
        "risk_model_code",
    )
    sort_keys = [
        "CASE hcc_type WHEN 'coded' THEN 1 WHEN 'captured' THEN 2 ELSE 3 END",
        "suspect_hcc_flag",
        f"array_position(array({sql_literals(GAP_STATUSES)}), gap_status)",
        *(f"{column} NULLS LAST" for column in tie_breakers),
    ]
    min_rank_expr = (
        f"min(hcc_hierarchy_group_rank) {over_clause(*_HIERARCHY_GROUP_KEY)}"
    )
    return (
        top_n_per_key(candidates, _HCC_KEY, ", ".join(sort_keys))
        .select(
            "*",
            *aliased_columns(
                payment_year="collection_year + 1",
                filtered_by_hierarchy_flag=f"int(hcc_hierarchy_group_rank > {min_rank_expr})",
            ),
        )
        .filter(is_version_active("payment_year"))
        .join(member_years.filter("tracked"), list(COLLECTION_YEAR_KEY))
        .selectExpr(*GAP_COLUMNS, *HIERARCHY_COLUMNS, "filtered_by_hierarchy_flag")
    )


def ledger_status(ledger: DataFrame, resolved_gaps: DataFrame) -> DataFrame:
    """Left join tracked members' ledger rows to the resolved gaps they support.

    Evidence matches the status for its own payment year, except that coded evidence matches an open
    gap in the following year. The gap's flags are added as `gap_suspect` and `gap_filtered`.
    """
    gaps = resolved_gaps.selectExpr(
        *(f"{key} AS due_{key}" for key in (*MEMBER_KEYS, *HCC_KEYS, "payment_year")),
        "gap_status",
        "suspect_hcc_flag AS gap_suspect",
        "filtered_by_hierarchy_flag AS gap_filtered",
    )
    # Use a range predicate to keep the HCC code out of the equi-join key. Each member's few rows then stay
    # in one partition, so downstream per-member steps avoid another shuffle.
    member_condition = " AND ".join(
        f"{key} = due_{key}" for key in (*MEMBER_KEYS, "model_version")
    )
    hcc_condition = (
        f"{member_condition} AND hcc_code >= due_hcc_code AND hcc_code <= due_hcc_code"
    )
    year_condition = f"due_payment_year - collection_year = if(gap_status = '{OPEN}' AND hcc_type = 'coded', 2, 1)"
    return (
        ledger.filter("eligible_bene_flag = 1")
        .join(gaps, expr(f"{hcc_condition} AND {year_condition}"), "left")
        .selectExpr(
            *ledger.columns,
            "coalesce(due_payment_year, collection_year + 1) AS payment_year",
            f"coalesce(gap_status, '{INELIGIBLE}') AS gap_status",
            "gap_suspect",
            "gap_filtered",
        )
    )


def hcc_status(
    evidence: DataFrame,
    status_df: DataFrame,
    medical_claims: DataFrame,
    may_overlap: bool,
) -> DataFrame:
    """Return distinct claim-level evidence with its provider and its status from `ledger_status`.

    All rows for a member, payment year and model version use the segment of the latest evidence. A row
    with no matching gap is emitted once per hierarchy flag value for its HCC on the same claim.
    Set `may_overlap` to deduplicate when evidence includes user-supplied HCCs, the only source of duplicates.
    """
    latest_segment_expr = f"max_by(risk_model_code, collection_year) {over_clause(*MEMBER_KEYS, 'payment_year', 'model_version')}"
    status_with_segment = status_df.withColumns(
        column_map(risk_model_code=latest_segment_expr)
    )
    claim_window = over_clause(
        "claim_key", *MEMBER_KEYS, "collection_year", *HCC_KEYS, "hcc_hierarchy_group"
    )
    claim_status = (
        expand_ledger_to_claims(status_with_segment, evidence, medical_claims)
        .select(
            "*",
            *aliased_columns(
                lowest_verdict=f"coalesce(gap_filtered, min(outranked) {claim_window}, 0)",
                highest_verdict=f"coalesce(gap_filtered, max(outranked) {claim_window}, 0)",
            ),
        )
        .selectExpr(
            "*",
            "explode_outer(sequence(lowest_verdict, highest_verdict)) AS filtered_by_hierarchy_flag",
        )
        .withColumns(
            column_map(suspect_hcc_flag="coalesce(gap_suspect, suspect_hcc_flag)")
        )
        .selectExpr(*STATUS_COLUMNS)
    )
    return claim_status.distinct() if may_overlap else claim_status
