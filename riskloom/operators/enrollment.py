"""Derive member scoring attributes from enrollment spans.

Each payment year uses a 24-month window: the collection year followed by the payment year. A span's
coverage is encoded as a 24-bit mask, so overlapping spans can be merged with a bitwise OR. This lets
Spark partially aggregate before the shuffle, regardless of how many spans a member has.
"""

from pyspark.sql import DataFrame

from riskloom.domain import MEMBER_KEYS, MEMBER_YEAR_KEYS, PERSON_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.functions.dates import age_on, months_since_january
from riskloom.functions.segments import DEFAULTED_ATTRIBUTE_FLAGS, SCORING_ATTRIBUTES
from riskloom.operators.periods import SPELL_COLUMNS, Calendar

# Member attributes on an enrollment span, in tie-breaking order for spans with identical dates.
SPAN_CODES = (
    "original_reason_entitlement_code",
    "dual_status_code",
    "medicare_status_code",
    "enrollment_status",
    "long_term_institutional_flag",
    "institutional_snp_flag",
)

DEFAULT_FLAGS = ("enrollment_status_default", *DEFAULTED_ATTRIBUTE_FLAGS)

_LAST_WINDOW_MONTH = 23


def enrolled_years(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per member and payment year whose 24-month window overlaps an enrollment span.

    Bit n of `covered` is set if month n of the window is covered. Attribute codes come from the
    highest-priority span: open-ended spans first, then latest end date, then latest start date.
    """
    first_bit = f"greatest({months_since_january('payment_year - 1', 'enrollment_start_date')}, 0)"
    last_bit = f"least({months_since_january('payment_year - 1', 'enrollment_end_date')}, {_LAST_WINDOW_MONTH})"
    sort_keys = [
        "enrollment_end_date IS NOT NULL",
        "-unix_date(enrollment_end_date)",
        "-unix_date(enrollment_start_date)",
        *(f"{column} IS NULL, {column}" for column in SPAN_CODES),
    ]
    return (
        spans.select(
            "*",
            *aliased_columns(
                first_year=f"greatest(year(enrollment_start_date), {calendar.first_payment_year})",
                last_year=f"least(year(enrollment_end_date) + 1, {calendar.last_payment_year})",
            ),
        )
        .filter("enrollment_start_date IS NOT NULL AND first_year <= last_year")
        .selectExpr("*", "explode(sequence(first_year, last_year)) AS payment_year")
        .groupBy(*MEMBER_YEAR_KEYS)
        .agg(
            *aliased_columns(
                covered=f"bit_or(greatest(shiftleft(2, {last_bit}) - shiftleft(1, {first_bit}), 0))",
                governing=f"min(struct({', '.join(sort_keys)}))",
            )
        )
        .selectExpr(
            *MEMBER_YEAR_KEYS,
            "covered",
            *(f"governing.{column}" for column in SPAN_CODES),
        )
    )


def coverage_islands(enrollment_years: DataFrame) -> DataFrame:
    """Return one row per run of consecutive covered months in the `enrolled_years` output."""
    return (
        enrollment_years.selectExpr(
            *MEMBER_YEAR_KEYS,
            "covered",
            f"explode(sequence(0, {_LAST_WINDOW_MONTH})) AS month_index",
        )
        .filter("getbit(covered & ~shiftleft(covered, 1), month_index) = 1")
        .select(
            "*",
            *aliased_columns(
                start_month="add_months(make_date(payment_year - 1, 1, 1), month_index)",
                # Adding 1 at a run's lowest bit carries through the run, clearing only that run's bits.
                coverage_months="bit_count(covered & ~(covered + shiftleft(1, month_index)))",
            ),
        )
        .selectExpr(
            *MEMBER_YEAR_KEYS,
            "start_month",
            "add_months(start_month, coverage_months - 1) AS end_month",
            "coverage_months",
        )
    )


def member_enrollment(
    enrollment_years: DataFrame, patients: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build spells of constant enrollment status for members with a known birth date.

    An explicit status on the highest-priority span applies to the whole year. Otherwise, a member is
    'Continuing' for as many months as they have coverage and 'New' afterwards, giving at most two
    spells per year. Continuity cannot be established without a payer, so those members default to 'New'.
    """
    final_month = calendar.final_month
    first_spell_end = f"""
        CASE
            WHEN stated_status IS NOT NULL THEN {final_month}
            WHEN payer IS NULL THEN 0
            ELSE least(bit_count(covered), {final_month})
        END"""
    spells_expr = f"""
        stack(2,
            coalesce(stated_status, 'Continuing'), 1, first_spell_end,
            'New', first_spell_end + 1, {final_month})"""
    patients_with_dob = patients.filter("birth_date IS NOT NULL").selectExpr(
        *PERSON_KEYS, "sex", "birth_date"
    )
    return (
        enrollment_years.withColumnRenamed("enrollment_status", "stated_status")
        .join(patients_with_dob, list(PERSON_KEYS))
        .select(
            "*",
            *aliased_columns(
                age=age_on("make_date(payment_year, 2, 1)", "birth_date"),
                enrollment_status_default="stated_status IS NULL AND payer IS NULL",
                first_spell_end=first_spell_end,
            ),
        )
        .selectExpr(
            "*", f"{spells_expr} AS (enrollment_status, first_month, last_month)"
        )
        .filter("first_month <= last_month")
        .drop("stated_status", "covered", "birth_date", "first_spell_end")
    )


def derive_member_demographics(enrollment: DataFrame) -> DataFrame:
    """Derive scoring attributes for `member_enrollment` spells and flag any defaulted values."""
    return enrollment.select(
        *MEMBER_YEAR_KEYS,
        *SPELL_COLUMNS,
        "enrollment_status",
        *aliased_columns(**SCORING_ATTRIBUTES),
        "institutional_snp_flag",
        "enrollment_status_default",
        *aliased_columns(**DEFAULTED_ATTRIBUTE_FLAGS),
    )


def member_months_by_year(member_months: DataFrame) -> DataFrame:
    """Count distinct enrolled months per member and calendar year.

    Valid months are aggregated into a bitmask, so each member-year shuffles one row instead of
    twelve. Only malformed `year_month` strings need a distinct count.
    """
    is_valid_month = "octet_length(year_month) = 6 AND number >= 100000 AND number % 100 BETWEEN 1 AND 12"
    month_count_expr = "int(bit_count(bit_or(month_bit)) + count(DISTINCT if(month_bit = 0, year_month, NULL)))"
    return (
        member_months.filter(r"year_month RLIKE r'\A[0-9]{4}'")
        .select(
            "*",
            *aliased_columns(
                calendar_year="try_cast(left(year_month, 4) AS int)",
                number="try_cast(year_month AS int)",
            ),
        )
        .selectExpr(
            "*", f"if({is_valid_month}, shiftleft(1, number % 100), 0) AS month_bit"
        )
        .groupBy(*MEMBER_KEYS, "calendar_year")
        .agg(*aliased_columns(member_months=month_count_expr))
    )
