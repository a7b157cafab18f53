"""Cumulative monthly collection periods and their compact representation as spells.

Diagnoses collected in one year determine the next year's payment. Results are reported year-to-date at
each month end, but rarely change between months. Risk scoring therefore operates on *spells*: rows that
are valid from `first_month` through `last_month` of a `payment_year`. `explode_to_periods` expands
spells into monthly rows after all joins and aggregations are done.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import aliased_columns

SPELL_COLUMNS = ("first_month", "last_month")


@dataclass(frozen=True)
class Calendar:
    """The range of payment years covered by the claims, and the number of months available in the last year."""

    first_payment_year: int = 1
    last_payment_year: int = 0
    last_month: int = 12

    @classmethod
    def from_claims(cls, medical_claims: DataFrame) -> "Calendar":
        """Build a calendar from January of the earliest claim's year through the month of the latest claim."""
        (bounds,) = medical_claims.selectExpr(
            "year(min(claim_end_date)) + 1",
            "year(max(claim_end_date)) + 1",
            "month(max(claim_end_date))",
        ).collect()
        return cls() if bounds[0] is None else cls(*bounds)

    @property
    def payment_years(self) -> range:
        """All payment years in ascending order; empty if no claim has an end date."""
        return range(self.first_payment_year, self.last_payment_year + 1)

    def months_of(self, payment_year: int) -> int:
        """Return the number of monthly periods in a payment year."""
        if payment_year not in self.payment_years:
            return 0
        return self.last_month if payment_year == self.last_payment_year else 12

    def narrowed(self, first_year: int, last_year: int) -> "Calendar":
        """Return this calendar restricted to an inclusive range of payment years."""
        first_year = max(self.first_payment_year, first_year)
        last_year = min(self.last_payment_year, last_year)
        return (
            Calendar(first_year, last_year, self.months_of(last_year))
            if first_year <= last_year
            else Calendar()
        )

    def completed(self) -> "Calendar":
        """Return this calendar restricted to payment years with all twelve periods."""
        return (
            self
            if self.last_month == 12
            else self.narrowed(self.first_payment_year, self.last_payment_year - 1)
        )

    @property
    def final_month(self) -> str:
        """SQL expression for the month number of the last period in a row's `payment_year`."""
        return f"if(payment_year = {self.last_payment_year}, {self.last_month}, 12)"

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` falls within a collection month."""
        if not self.payment_years:
            return "false"
        start_date = f"make_date({self.first_payment_year - 1}, 1, 1)"
        end_date = (
            f"last_day(make_date({self.last_payment_year - 1}, {self.last_month}, 1))"
        )
        return f"({date_expr} >= {start_date} AND {date_expr} <= {end_date})"

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return one row per collection period."""
        years = spark.range(
            self.first_payment_year, self.last_payment_year + 1, numPartitions=1
        )
        spells = years.selectExpr("int(id) AS payment_year").select(
            "*", *aliased_columns(first_month="1", last_month=self.final_month)
        )
        return explode_to_periods(spells).selectExpr(
            "collection_start_date",
            "collection_end_date",
            "payment_year - 1 AS collection_year",
            "payment_year",
        )


def explode_to_periods(spells: DataFrame) -> DataFrame:
    """Explode each spell into one row per month, adding the collection period's start and end dates."""
    return (
        spells.selectExpr(
            "*", "make_date(payment_year - 1, 1, 1) AS collection_start_date"
        )
        .selectExpr("*", "explode(sequence(first_month, last_month)) AS _month")
        .selectExpr(
            "*",
            "last_day(make_date(payment_year - 1, _month, 1)) AS collection_end_date",
        )
        .drop("_month", *SPELL_COLUMNS)
    )
