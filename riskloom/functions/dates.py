"""Date expressions that are independent of the session time zone."""

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"


def age_on(as_of_date: str, birth_date: str) -> str:
    """Compute the age on `as_of_date` in whole 365.25-day years; negative if `birth_date` is later."""
    return f"int(floor(datediff({as_of_date}, {birth_date}) / 365.25D))"


def months_since_january(year: str, as_of_date: str) -> str:
    """Compute the month offset of `as_of_date` from January of `year`."""
    return f"((year({as_of_date}) - ({year})) * 12 + month({as_of_date}) - 1)"
