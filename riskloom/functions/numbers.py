"""Number parsing and exact fixed-point arithmetic.

Scores are rounded to three decimals at several steps, and binary floating point rounds some ties
incorrectly. Coefficients are therefore stored as integer thousandths and rates as integer millionths,
which is as exact as decimal arithmetic but uses only 64-bit integers.
"""

THOUSAND = 1_000
MILLION = 1_000_000

# An optional sign followed by digits, digits.digits or .digits, with no trailing characters.
_PLAIN_NUMBER_PATTERN = r"\A[+-]?([0-9]{1,21}(\.[0-9]+)?|\.[0-9]+)\z"


def parse_plain_number(text: str) -> str:
    """Parse plain decimal notation, returning null otherwise. A cast alone would also accept '1e2' or '1.'."""
    return f"if({text} RLIKE r'{_PLAIN_NUMBER_PATTERN}', try_cast({text} AS decimal(28,6)), NULL)"


def to_thousandths(value: str) -> str:
    """Convert a number to integer thousandths, rounding half away from zero."""
    return f"bigint(cast({value} AS decimal(15,3)) * {THOUSAND})"


def to_millionths(value: str) -> str:
    """Convert a number to integer millionths, rounding half away from zero."""
    return f"bigint(cast({value} AS decimal(15,6)) * {MILLION})"


def thousandths_to_double(thousandths: str) -> str:
    """Convert integer thousandths to the nearest double."""
    return f"(({thousandths}) / {THOUSAND}D)"


def mean_as_double(total: str, count: str) -> str:
    """Compute the mean as the nearest double from a total in thousandths; null if the count is zero."""
    return f"try_divide({total}, ({count}) * {THOUSAND}D)"


def thousandths_to_decimal(thousandths: str) -> str:
    """Convert integer thousandths to an exact decimal."""
    return f"cast(({thousandths}) * 0.001BD AS decimal(18,3))"


def rounded_quotient(dividend: str, divisor: str | int) -> str:
    """Divide two integers, rounding half away from zero; null if the divisor is zero."""
    rounding_offset = f"if(({dividend}) < 0, -1, 1) * abs({divisor})"
    return f"((2 * ({dividend}) + {rounding_offset}) div if(({divisor}) = 0, NULL, 2 * ({divisor})))"
