"""Deduplicate claim lines to their latest version, since feeds send duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import CLAIM_LINE_KEYS
from riskloom.functions.dates import utc_date
from riskloom.operators.relational import top_n_per_key
from riskloom.sources.schemas import SCHEMAS, conform_to_schema
from riskloom.sources.tables import KeyedTable

# Prefer the latest ingest time. The other columns break ties, so the result doesn't depend on batch order.
_CONTENT_COLUMNS = [
    name
    for name in SCHEMAS["medical_claims"].names
    if name not in (*CLAIM_LINE_KEYS, "ingest_datetime")
]
_NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("ingest_datetime", *_CONTENT_COLUMNS)
)


def get_latest_claim_lines(medical_claims: DataFrame) -> DataFrame:
    """Return the latest version of each claim line."""
    return top_n_per_key(medical_claims, CLAIM_LINE_KEYS, _NEWEST_FIRST)


class ClaimLineTable(KeyedTable):
    """A persisted table of the latest claim lines, maintained by upserting batches."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, CLAIM_LINE_KEYS, ["data_source"])

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new claim lines and replacing older versions. This is idempotent."""
        self.upsert(conform_to_schema(batch, "medical_claims"), _NEWEST_FIRST)

    def backfill(self, medical_claims: DataFrame) -> None:
        """Upsert historical claims one UTC ingest year at a time, to limit the work lost if interrupted."""
        ingest_years = (
            medical_claims.selectExpr(f"year({utc_date('ingest_datetime')})")
            .distinct()
            .collect()
        )
        for (year,) in sorted(ingest_years):
            start, end = (
                f"make_timestamp({boundary_year}, 1, 1, 0, 0, 0, 'UTC')"
                for boundary_year in (year, year + 1)
            )
            self.apply(
                medical_claims.filter(
                    f"ingest_datetime >= {start} AND ingest_datetime < {end}"
                )
            )
        if not ingest_years:
            self.apply(medical_claims)
