"""Definitions of the published tables: each table's mart, unique key and data quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from riskloom.domain import (
    HCC_KEYS,
    MEMBER_KEYS,
    MEMBER_YEAR_KEYS,
    PAYER_YEAR_KEYS,
    PERSON_KEYS,
)
from riskloom.operators.checks import WARN, ColumnRule, accepted_values, not_null
from riskloom.operators.evidence import HCC_SOURCES, HCC_TYPES
from riskloom.operators.factors import FACTOR_TYPES
from riskloom.operators.gaps import GAP_STATUSES, INELIGIBLE, STATUS_COLUMNS
from riskloom.options import RunOptions
from riskloom.plans.recapture import get_recapture_inputs
from riskloom.plans.risk import RISK_INPUTS
from riskloom.plans.suspecting import get_suspect_inputs
from riskloom.sources.schemas import SCHEMAS

RISK = "risk"
RECAPTURE = "recapture"
SUSPECT = "suspect"

MARTS = (RISK, RECAPTURE, SUSPECT)

ANNUAL_RISK_TABLES = ("risk_factors_annual", "risk_scores_annual")


@dataclass(frozen=True)
class MartTable:
    """A published table. Its DataFrame is the property of the same name on its mart's plan."""

    name: str
    mart: str
    key: tuple[str, ...] = ()
    rules: tuple[ColumnRule, ...] = ()
    further_inputs: tuple[str, ...] = ()

    @property
    def stamped(self) -> bool:
        """Whether the table includes the run timestamp."""
        return self.mart != RECAPTURE

    def inputs(self, options: RunOptions) -> tuple[str, ...]:
        """Return the names of the input tables this table depends on."""
        inputs_by_mart = {
            RISK: RISK_INPUTS,
            RECAPTURE: get_recapture_inputs(options),
            SUSPECT: get_suspect_inputs(options),
        }
        return (*inputs_by_mart[self.mart], *self.further_inputs)

    def used_options(self, options: RunOptions) -> dict:
        """Return the options this table depends on, as JSON-serializable values."""
        common_options = ("as_of", "claims", "clinical")
        options_by_mart = {
            RISK: ("payment_year",) if self.name in ANNUAL_RISK_TABLES else (),
            RECAPTURE: (*common_options, "chronic_list", "use_supplied_hccs"),
            SUSPECT: common_options,
        }
        return {
            name: value
            for name, value in options.as_record().items()
            if name in options_by_mart[self.mart]
        }

    def rules_under(self, options: RunOptions) -> list[ColumnRule]:
        """Return the column rules. Type and source rules only warn with supplied HCCs, which may use custom values."""
        warn_only_columns = (
            ("hcc_type", "hcc_source") if options.use_supplied_hccs else ()
        )
        return [
            replace(rule, severity=WARN) if rule.column in warn_only_columns else rule
            for rule in self.rules
        ]

    def is_allowed(self, options: RunOptions) -> bool:
        """Return whether the required feeds are enabled: claims or clinical for suspects, claims for scores and gaps."""
        return options.claims or (self.mart == SUSPECT and options.clinical)


_PERSON_RULES = (not_null("person_id"), not_null("data_source"))
_FACTOR_RULES = (*_PERSON_RULES, accepted_values("factor_type", FACTOR_TYPES))
_PERSON_HCC_RULES = (*_PERSON_RULES, not_null("hcc_code"))
_PAYER_RULES = (not_null("payer"), not_null("payment_year"))
_MEMBER_PERIOD_KEY = (*MEMBER_KEYS, "collection_end_date")
_PAYER_MONTH_KEY = (*PAYER_YEAR_KEYS, "payment_year_month")
_MONTHS = ("member_months",)

TABLES = {
    table.name: table
    for table in (
        MartTable("risk_factors_monthly", RISK, rules=_FACTOR_RULES),
        MartTable("risk_factors_annual", RISK, rules=_FACTOR_RULES),
        MartTable(
            "risk_scores_by_factor_type",
            RISK,
            (*_MEMBER_PERIOD_KEY, "factor_type"),
            _FACTOR_RULES,
            _MONTHS,
        ),
        MartTable(
            "risk_scores_monthly", RISK, _MEMBER_PERIOD_KEY, _PERSON_RULES, _MONTHS
        ),
        MartTable("risk_scores_annual", RISK, MEMBER_KEYS, _PERSON_RULES, _MONTHS),
        MartTable(
            "gap_status",
            RECAPTURE,
            (*MEMBER_YEAR_KEYS, *HCC_KEYS),
            (
                *_PERSON_HCC_RULES,
                *_PAYER_RULES,
                accepted_values("gap_status", GAP_STATUSES),
            ),
        ),
        MartTable(
            "hcc_status",
            RECAPTURE,
            rules=(
                *_PERSON_HCC_RULES,
                accepted_values("hcc_type", HCC_TYPES),
                accepted_values("hcc_source", HCC_SOURCES),
                accepted_values("gap_status", (*GAP_STATUSES, INELIGIBLE)),
            ),
        ),
        MartTable("recapture_rates_monthly", RECAPTURE, _PAYER_MONTH_KEY, _PAYER_RULES),
        MartTable("recapture_rates_ytd", RECAPTURE, _PAYER_MONTH_KEY, _PAYER_RULES),
        MartTable("recapture_rates_annual", RECAPTURE, PAYER_YEAR_KEYS, _PAYER_RULES),
        MartTable("suspect_list_all", SUSPECT, rules=_PERSON_HCC_RULES),
        MartTable("suspect_list_open", SUSPECT, rules=_PERSON_HCC_RULES),
        MartTable(
            "suspect_list_rollup", SUSPECT, (*MEMBER_KEYS, *HCC_KEYS), _PERSON_HCC_RULES
        ),
        MartTable(
            "suspect_summary", SUSPECT, MEMBER_KEYS, _PERSON_RULES, ("patients",)
        ),
    )
}

# The large tables, which hold every member for every payment year.
MEMBER_HISTORY_TABLES = (
    "risk_factors_monthly",
    "risk_scores_by_factor_type",
    "risk_scores_monthly",
    "gap_status",
    "hcc_status",
)

_STATUS_ATTRIBUTES = (
    "hcc_description",
    "risk_model_code",
    "gap_status",
    "hcc_chronic_flag",
    "recapturable_flag",
    "eligible_claim_flag",
    "eligible_bene_flag",
)

# Expected grain of hcc_status. Conflicting evidence can produce duplicate keys, so uniqueness is reported, not enforced.
STATUS_GRAIN = tuple(name for name in STATUS_COLUMNS if name not in _STATUS_ATTRIBUTES)

_FACTOR_VALUES = (
    "description",
    "coefficient",
    "normalization_factor",
    "coding_adjustment",
    "blend_weight",
)

# The (rules, unique key) used to validate each input before a build. A missing birth date only leaves
# the patient unscored, whereas a duplicate factor would be paid twice.
INPUT_CHECKS = {
    "patients": ((not_null("birth_date", WARN),), PERSON_KEYS),
    "model_factors": (
        (not_null("factor_type"), not_null("model_version")),
        tuple(
            name
            for name in SCHEMAS["model_factors"].names
            if name not in _FACTOR_VALUES
        ),
    ),
}


def select_tables(names: Sequence[str], options: RunOptions) -> list[MartTable]:
    """Resolve table and mart names to tables. An empty list selects all tables that `options` allow."""
    if unknown := [name for name in names if name not in TABLES and name not in MARTS]:
        raise ValueError(f"unknown tables or marts: {', '.join(unknown)}")
    if not names:
        return [table for table in TABLES.values() if table.is_allowed(options)]
    selected = [
        table for table in TABLES.values() if table.name in names or table.mart in names
    ]
    if disallowed := [
        table.name for table in selected if not table.is_allowed(options)
    ]:
        raise ValueError(
            f"the feeds needed for {', '.join(disallowed)} are switched off"
        )
    return selected
