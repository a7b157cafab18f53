"""Compute chronic HCC recapture rates (closed gaps divided by total gaps) per payer."""

from pyspark.sql import DataFrame

from riskloom.domain import HCC_KEYS, MEMBER_YEAR_KEYS, PAYER_YEAR_KEYS
from riskloom.functions.columns import aliased_columns, over_clause
from riskloom.operators.gaps import INELIGIBLE, NEW, OPEN

# Each measure is computed twice: excluding suspect gaps, and across all gaps.
_POPULATION_FILTERS = {"no_suspects_": "gap_suspect = 0", "": "true"}
_COUNT_EXPRS = {
    "closed_hccs": f"int(gap_status != '{OPEN}')",
    "open_hccs": f"int(gap_status = '{OPEN}')",
    "total_hccs": "1",
}


def _with_rates(counts: DataFrame, *keys: str) -> DataFrame:
    measures = []
    for prefix in _POPULATION_FILTERS:
        measures += [prefix + name for name in _COUNT_EXPRS]
        measures.append(
            f"{prefix}closed_hccs / {prefix}total_hccs AS {prefix}recapture_rate"
        )
    return counts.selectExpr(*keys, *measures)


def compute_monthly_rates(status_df: DataFrame) -> DataFrame:
    """Compute gap counts and recapture rates per payer and month from `gaps.ledger_status`.

    Each gap is counted once, in the calendar month in which its HCC was first coded.
    """
    gaps = (
        status_df.filter(
            "hcc_type IN ('coded', 'captured') AND recapturable_flag = 1 AND gap_filtered = 0 "
            f"AND gap_status NOT IN ('{NEW}', '{INELIGIBLE}')"
        )
        .groupBy(*MEMBER_YEAR_KEYS, *HCC_KEYS, "gap_status", "gap_suspect")
        .agg(
            *aliased_columns(
                payment_year_month="make_date(payment_year, month(min(first_recorded)), 1)"
            )
        )
    )
    agg_exprs = {
        prefix + name: f"sum({expr}) FILTER (WHERE {predicate})"
        for prefix, predicate in _POPULATION_FILTERS.items()
        for name, expr in _COUNT_EXPRS.items()
    }
    keys = (*PAYER_YEAR_KEYS, "payment_year_month")
    return _with_rates(gaps.groupBy(*keys).agg(*aliased_columns(**agg_exprs)), *keys)


def compute_annual_rates(monthly_rates: DataFrame) -> DataFrame:
    """Sum monthly counts per payer and year, and compute rates from those totals rather than the monthly rates."""
    agg_exprs = {
        prefix + name: f"sum({prefix}{name})"
        for prefix in _POPULATION_FILTERS
        for name in _COUNT_EXPRS
    }
    return _with_rates(
        monthly_rates.groupBy(*PAYER_YEAR_KEYS).agg(*aliased_columns(**agg_exprs)),
        *PAYER_YEAR_KEYS,
    )


def compute_year_to_date_rates(monthly_rates: DataFrame) -> DataFrame:
    """Compute year-to-date counts and recapture rates, using the full year's gap count as the denominator."""
    ytd_window = over_clause(*PAYER_YEAR_KEYS, order="payment_year_month")
    return monthly_rates.select(
        *PAYER_YEAR_KEYS,
        "payment_year_month",
        *aliased_columns(
            **{f"monthly_{name}": name for name in (*_COUNT_EXPRS, "recapture_rate")},
            ytd_closed_hccs=f"sum(closed_hccs) {ytd_window}",
            ytd_open_hccs=f"sum(open_hccs) {ytd_window}",
            yearly_total_hccs=f"sum(total_hccs) {over_clause(*PAYER_YEAR_KEYS)}",
        ),
    ).selectExpr("*", "ytd_closed_hccs / yearly_total_hccs AS ytd_recapture_rate")
