"""Expressions that map a member's enrollment codes to the risk model's scoring attributes.

Each expression reads the columns of `operators.enrollment.member_enrollment` or of the factor table.
"""

from riskloom.domain import LAST_V24_PAYMENT_YEAR, V24
from riskloom.functions.columns import sql_literals

# Medicaid dual-eligibility codes for full and partial benefits.
FULL_DUAL_CODES = ("02", "04", "08")
PARTIAL_DUAL_CODES = ("01", "03", "05", "06")

# Medicare status codes for aged and disabled beneficiaries.
AGED_STATUS_CODES = ("10", "11", "31")
DISABLED_STATUS_CODES = ("20", "21")

_ENTITLEMENT_COLUMN = "original_reason_entitlement_code"
_STATUS_BY_AGE_EXPR = "if(age >= 65, 'Aged', 'Disabled')"


def _yes_no_flag(condition: str) -> str:
    return f"if({condition}, 'Yes', 'No')"


# New enrollees use single-year age bands from 65 to 69, and are treated as 65 when they age in at 64.
_AGE_GROUP_EXPR = f"""
    CASE
        WHEN age < 0 THEN NULL
        WHEN age < 35 THEN '0-34'
        WHEN age < 45 THEN '35-44'
        WHEN age < 55 THEN '45-54'
        WHEN age >= 95 THEN '>=95'
        WHEN enrollment_status = 'New' AND age >= 65 AND age < 70 THEN string(age)
        WHEN enrollment_status = 'New' AND age = 64 AND coalesce({_ENTITLEMENT_COLUMN}, '0') = '0' THEN '65'
        ELSE concat(age - age % 5, '-', age - age % 5 + 4)
    END"""

# The entitlement code takes precedence; fall back to the Medicare status only when it is null.
_OREC_EXPR = f"""
    CASE
        WHEN {_ENTITLEMENT_COLUMN} = '0' THEN 'Aged'
        WHEN {_ENTITLEMENT_COLUMN} IN ('1', '2', '3') THEN {_STATUS_BY_AGE_EXPR}
        WHEN {_ENTITLEMENT_COLUMN} IS NOT NULL THEN NULL
        WHEN medicare_status_code IN ({sql_literals(AGED_STATUS_CODES)}) THEN 'Aged'
        WHEN coalesce(medicare_status_code IN ({sql_literals(DISABLED_STATUS_CODES)}), true) THEN {_STATUS_BY_AGE_EXPR}
    END"""

SCORING_ATTRIBUTES = {
    "gender": "CASE sex WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' END",
    "age_group": _AGE_GROUP_EXPR,
    "medicaid_status": _yes_no_flag(
        f"dual_status_code IN ({sql_literals(FULL_DUAL_CODES + PARTIAL_DUAL_CODES)})"
    ),
    "dual_status": f"""
        CASE
            WHEN dual_status_code IN ({sql_literals(FULL_DUAL_CODES)}) THEN 'Full'
            WHEN dual_status_code IN ({sql_literals(PARTIAL_DUAL_CODES)}) THEN 'Partial'
            ELSE 'Non'
        END""",
    "orec": _OREC_EXPR,
    "institutional_status": _yes_no_flag(
        "long_term_institutional_flag = 1 OR enrollment_status = 'Institutional'"
    ),
    "originally_disabled_flag": _yes_no_flag(
        f"age >= 65 AND coalesce({_ENTITLEMENT_COLUMN} = '1', "
        f"medicare_status_code IN ({sql_literals(DISABLED_STATUS_CODES)}))"
    ),
}

# True where the enrollment feed does not determine an attribute, so a default value was used.
DEFAULTED_ATTRIBUTE_FLAGS = {
    "medicaid_dual_status_default": "dual_status_code IS NULL",
    "orec_default": f"coalesce({_ENTITLEMENT_COLUMN} = '2', medicare_status_code = '31', true)",
    "institutional_status_default": (
        "long_term_institutional_flag IS NULL AND enrollment_status != 'Institutional'"
    ),
}

# Segment code for a scored member: special-needs or standard new enrollee, institutional, or community by
# dual status (Non, Full, Partial) and entitlement (Aged, Disabled).
MEMBER_SEGMENT_CODE_EXPR = """
    CASE
        WHEN enrollment_status = 'New' THEN if(institutional_snp_flag = 1, 'SNPNE', 'E')
        WHEN institutional_status = 'Yes' THEN 'INS'
        ELSE concat('C', left(dual_status, 1), left(orec, 1))
    END"""

# Segment code for a factor table row; null if the row matches no segment.
FACTOR_SEGMENT_CODE_EXPR = """
    CASE
        WHEN enrollment_status = 'ESRD' THEN 'ESRD'
        WHEN enrollment_status = 'New' THEN 'E'
        WHEN institutional_status = 'Yes' THEN 'INS'
        WHEN orec IN ('Aged', 'Disabled') THEN concat(
            'C',
            CASE
                WHEN medicaid_status = 'No' THEN 'N'
                WHEN dual_status IN ('Full', 'Partial') THEN left(dual_status, 1)
            END,
            left(orec, 1))
    END"""


def is_version_active(payment_year: str) -> str:
    """Build a predicate that is false only for V24 after its last payment year; a null year or version passes."""
    return f"coalesce(model_version != '{V24}' OR {payment_year} <= {LAST_V24_PAYMENT_YEAR}, true)"
