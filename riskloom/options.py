"""Options that control what a run computes."""

from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone


def _today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class RunOptions:
    """Run configuration. Set `payment_year` and `as_of` to make a run reproducible.

    Attributes:
        payment_year: The year reported in the annual risk tables. Defaults to the current year.
        as_of: The reference date for the current year and the five-year lookback. Defaults to today.
        claims: Whether claims feeds are available. Without them only the suspect mart can be built.
        clinical: Whether lab, observation and medication feeds are available.
        chronic_list: The name of the set in `code_sets` that lists the chronic HCCs.
        use_supplied_hccs: Whether to include the `supplied_hccs` table as evidence for gaps.
    """

    payment_year: int = field(default_factory=lambda: _today().year)
    as_of: date = field(default_factory=_today)
    claims: bool = True
    clinical: bool = True
    chronic_list: str = "chronic_hccs"
    use_supplied_hccs: bool = False

    def as_record(self) -> dict:
        """Return the options as a JSON-serializable dict for a published table's metadata."""
        return {**asdict(self), "as_of": self.as_of.isoformat()}
