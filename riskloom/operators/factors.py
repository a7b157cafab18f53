"""Assign risk model coefficients to member spells.

The demographic coefficient comes from the member's matching demographic cell. All other coefficients
are keyed by segment and one model *term*: an HCC, the HCC count, or enrollment. Exploding each spell's
terms and joining them to the factor table resolves all factor types in a single pass, without
shuffling the spells.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import (
    DEMOGRAPHIC,
    DISABLED_INTERACTION,
    DISEASE,
    DISEASE_INTERACTION,
    ENROLLMENT_INTERACTION,
    HCC_COUNT,
    MEMBER_YEAR_KEYS,
)
from riskloom.functions.columns import sql_literals, aliased_columns
from riskloom.functions.segments import MEMBER_SEGMENT_CODE_EXPR, is_version_active
from riskloom.operators.categories import apply_hierarchy, split_at_codings
from riskloom.operators.enrollment import DEFAULT_FLAGS
from riskloom.operators.periods import SPELL_COLUMNS
from riskloom.sources.value_sets import ValueSets


def _segment_key_expr(
    medicaid: str = "medicaid_status", dual: str = "dual_status", orec: str = "orec"
) -> str:
    """Return SQL for the segment join key, null if any part is null. Institutional segments aren't subdivided."""
    community_key = f"concat({medicaid}, '/', {dual}, '/', {orec})"
    return f"concat(enrollment_status, '/', institutional_status, if(institutional_status = 'Yes', '', {community_key}))"


@dataclass(frozen=True)
class _FactorRule:
    """SQL expressions that match a factor to a spell by segment, term and an additional join condition."""

    spell_terms: str = "hcc_codes"
    factor_term: str = "hcc_code"
    factor_segments: tuple[str, ...] = (_segment_key_expr(),)
    condition: str = "true"


_FACTOR_RULES = {
    DISEASE: _FactorRule(condition="enrollment_status != 'New'"),
    DISEASE_INTERACTION: _FactorRule(condition="array_contains(hcc_codes, hcc_code_2)"),
    DISABLED_INTERACTION: _FactorRule(
        factor_segments=(
            _segment_key_expr("'No'", "'Non'", "'Disabled'"),
            _segment_key_expr("'Yes'", "'Full'", "'Disabled'"),
            _segment_key_expr("'Yes'", "'Partial'", "'Disabled'"),
        ),
        condition="orec = 'Disabled'",
    ),
    HCC_COUNT: _FactorRule(
        spell_terms="array(concat('count ', if(size(hcc_codes) < 10, string(size(hcc_codes)), '>=10')))",
        factor_term="concat('count ', nullif(payment_hcc_count, '0'))",
    ),
    # Originally disabled members are 65 or older, so they belong to an 'Aged' segment.
    ENROLLMENT_INTERACTION: _FactorRule(
        spell_terms="array('enrollment')",
        factor_term="'enrollment'",
        factor_segments=(_segment_key_expr(orec="'Aged'"),),
        condition="""
            if(institutional_status = 'Yes',
               medicaid_status = 'Yes',
               originally_disabled_flag = 'Yes' AND gender = factor_gender)""",
    ),
}

FACTOR_TYPES = (DEMOGRAPHIC, *_FACTOR_RULES)

_CELL_ATTRIBUTES = (
    "enrollment_status",
    "gender",
    "age_group",
    "medicaid_status",
    "dual_status",
    "orec",
    "institutional_status",
)


def _cell_match_expr(*attributes: str) -> str:
    return " AND ".join(f"cell_{attribute} = {attribute}" for attribute in attributes)


_CELL_MATCH_CONDITION = f"""
    {_cell_match_expr('enrollment_status', 'gender', 'age_group')}
    AND plan_segment <=> if(enrollment_status = 'New' AND institutional_snp_flag = 1, 'C-SNP', NULL)
    AND CASE enrollment_status
        WHEN 'Continuing' THEN {_cell_match_expr('dual_status', 'orec', 'medicaid_status', 'institutional_status')}
        WHEN 'New' THEN {_cell_match_expr('medicaid_status')}
            AND cell_orec = if(originally_disabled_flag = 'Yes', 'Disabled', 'Aged')
        ELSE enrollment_status = 'Institutional'
    END
    AND {is_version_active('payment_year')}"""

_LABEL_EXPR = f"""
    CASE factor_type
        WHEN '{DEMOGRAPHIC}' THEN concat(
            gender, ', ', age_group, ' Years, ', enrollment_status, ' Enrollee, ',
            if(medicaid_status = 'Yes', 'Medicaid', 'Non-Medicaid'), ', ', dual_status, ' Dual, ', orec, ', ',
            if(institutional_status = 'Yes', 'Institutional', 'Non-Institutional'))
        WHEN '{DISEASE}' THEN concat(description, ' (HCC ', hcc_code, ')')
        ELSE description
    END"""


def scorable_members(
    demographics: DataFrame, value_sets: ValueSets, keep_unscored: bool = False
) -> DataFrame:
    """Join each demographics row to its matching demographic cell in each `model_version`.

    Adds `risk_model_code` and the cell's coefficient as `cell_thousandths`. Members with no matching
    cell, such as those with ESRD status, cannot be scored. Their rows are dropped unless
    `keep_unscored` is set, in which case each is kept once with a null `model_version`.
    """
    demographic_cells = value_sets.coefficients.filter(
        f"factor_type = '{DEMOGRAPHIC}'"
    ).selectExpr(
        "model_version",
        "plan_segment",
        *(f"{name} AS cell_{name}" for name in (*_CELL_ATTRIBUTES, "thousandths")),
    )
    joined_df = demographics.join(
        value_sets.lookup(demographic_cells, "model_factors"),
        F.expr(_CELL_MATCH_CONDITION),
        "left" if keep_unscored else "inner",
    )
    return joined_df.selectExpr(
        *demographics.columns,
        "model_version",
        f"{MEMBER_SEGMENT_CODE_EXPR} AS risk_model_code",
        "cell_thousandths",
    )


def member_spells(
    demographics: DataFrame, coded_years: DataFrame, value_sets: ValueSets
) -> DataFrame:
    """Build spells with constant scoring attributes and `hcc_codes` for scorable members.

    Both model versions are split at the same months, so their spells align for blending.
    """
    members = demographics.join(coded_years, list(MEMBER_YEAR_KEYS), "left")
    return apply_hierarchy(split_at_codings(scorable_members(members, value_sets)))


def _case_by_factor_type(exprs_by_type: dict[str, str]) -> str:
    return (
        "CASE factor_type "
        + " ".join(f"WHEN '{name}' THEN {expr}" for name, expr in exprs_by_type.items())
        + " END"
    )


def _build_coefficient_lookup(
    value_sets: ValueSets, factor_types: Sequence[str]
) -> DataFrame:
    """Build a coefficient lookup table keyed by model version, segment and term."""
    segments_expr = _case_by_factor_type(
        {
            name: f"array({', '.join(rule.factor_segments)})"
            for name, rule in _FACTOR_RULES.items()
        }
    )
    coefficients = value_sets.coefficients.filter(
        f"factor_type IN ({sql_literals(factor_types)})"
    ).selectExpr(
        "model_version AS factor_version",
        f"explode_outer(array_distinct({segments_expr})) AS factor_segment",
        f"{_case_by_factor_type({name: rule.factor_term for name, rule in _FACTOR_RULES.items()})} AS factor_term",
        "gender AS factor_gender",
        "factor_type",
        "hcc_code",
        "hcc_code_2",
        "description",
        "thousandths",
    )
    return value_sets.lookup(coefficients, "model_factors")


def assign_coefficients(
    spells: DataFrame, value_sets: ValueSets, factor_types: Sequence[str] = FACTOR_TYPES
) -> DataFrame:
    """Return one row per spell and applicable coefficient of the given factor types.

    Adds `factor_type`, `description`, the coefficient in `thousandths`, and the factor's `hcc_code`
    and `hcc_code_2`. The `hcc_codes` column is only required for diagnosis-based factor types.
    """
    rules = {name: _FACTOR_RULES[name] for name in factor_types if name != DEMOGRAPHIC}
    term_exprs = list(dict.fromkeys(rule.spell_terms for rule in rules.values()))
    if DEMOGRAPHIC in factor_types:
        # A null term never matches. The left join keeps its row, which holds the demographic coefficient.
        term_exprs.append("array(string(NULL))")
    rule_condition = (
        _case_by_factor_type({name: rule.condition for name, rule in rules.items()})
        if rules
        else "false"
    )
    join_condition = f"model_version = factor_version AND segment = factor_segment AND term = factor_term AND {rule_condition}"
    return (
        spells.selectExpr("*", f"{_segment_key_expr()} AS segment")
        .selectExpr("*", f"explode_outer(concat({', '.join(term_exprs)})) AS term")
        .join(
            _build_coefficient_lookup(value_sets, factor_types),
            F.expr(join_condition),
            "left" if DEMOGRAPHIC in factor_types else "inner",
        )
        .filter("term IS NULL OR factor_type IS NOT NULL")
        .selectExpr(
            *spells.columns,
            f"coalesce(factor_type, '{DEMOGRAPHIC}') AS factor_type",
            "hcc_code",
            "hcc_code_2",
            "description",
            "if(term IS NULL, cell_thousandths, thousandths) AS thousandths",
        )
    )


def label_factors(risk_factors: DataFrame) -> DataFrame:
    """Format risk factors for output, with a readable label and the member's scoring context.

    The context columns are specific to a plan's member, so they are null when the payer is unknown.
    """
    context_columns = ("enrollment_status", "risk_model_code", *DEFAULT_FLAGS)
    return risk_factors.select(
        *MEMBER_YEAR_KEYS,
        *SPELL_COLUMNS,
        *aliased_columns(
            **{name: f"if(payer IS NULL, NULL, {name})" for name in context_columns}
        ),
        "factor_type",
        *aliased_columns(risk_factor_description=_LABEL_EXPR),
        "thousandths",
        "model_version",
    )
