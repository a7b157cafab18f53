"""Track which rows of the claim and diagnosis feeds a job has processed.

Feeds are delivered independently, so a row can arrive after others with a later load time. Processed rows are
therefore tracked per table, data source and load date, as a row count, a checksum and a load time watermark.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.domain import PERSON_KEYS
from riskloom.functions.columns import sql_literal, sql_literals, aliased_columns
from riskloom.functions.dates import utc_date
from riskloom.operators.encounters import SERVICE_DATE
from riskloom.operators.relational import broadcast_if_small, union_by_name
from riskloom.sources.inputs import Inputs
from riskloom.sources.scratch import Scratch

FEEDS = ("medical_claims", "diagnoses")

_LOAD_KEY = ["table_name", "data_source", "load_day"]

# Exact sum of 56-bit hashes. The high and low 28 bits are summed as integers, which is cheaper than summing decimals.
_CHECKSUM = "cast(sum(shiftright({0}, 28)) * 268435456BD + sum({0} & 268435455) AS decimal(28,0))"
_LOAD_AGGREGATES = {
    "row_count": "count(*)",
    "checksum": _CHECKSUM.format("row_hash"),
    "last_loaded": "max(ingest_datetime)",
}


@dataclass(frozen=True)
class FeedChanges:
    """The current load summary (`loads`) and the `persons` whose rows may have changed (None if there are none).

    If the changes are append-only, `persons` has one row per person and affected `payment_year`.
    """

    loads: DataFrame
    persons: DataFrame | None


def summarize_loads(inputs: Inputs) -> DataFrame:
    """Return the row count, checksum and latest load time per table, data source and load date."""
    return (
        _union_feed_rows(inputs)
        .groupBy(*_LOAD_KEY)
        .agg(*aliased_columns(**_LOAD_AGGREGATES))
    )


def detect_feed_changes(
    inputs: Inputs, previous_loads: DataFrame, scratch: Scratch
) -> FeedChanges:
    """Compare the feeds with a previous `summarize_loads` result, without shuffling the feed rows.

    Rows with a new load date, or past the watermark of a known one, are new and mark their persons as affected.
    If the remaining rows no longer match the summary, some were backfilled, updated or deleted. Those rows
    cannot be identified individually, so every patient in that data source is treated as affected.
    """
    watermarks = broadcast_if_small(
        previous_loads.selectExpr(*_LOAD_KEY, "last_loaded AS read_until")
    )
    feed_rows = _union_feed_rows(inputs).join(watermarks, _LOAD_KEY, "left")
    feed_rows = feed_rows.selectExpr(
        "*", "coalesce(ingest_datetime <= read_until, false) AS was_read"
    )
    comparison_aggs = aliased_columns(
        read_rows="nullif(count_if(was_read), 0)",
        read_checksum=_CHECKSUM.format("if(was_read, row_hash, NULL)"),
        first_arrival="min(if(was_read, NULL, ingest_datetime))",
    )
    loads = scratch.store(
        feed_rows.groupBy(*_LOAD_KEY).agg(
            *aliased_columns(**_LOAD_AGGREGATES), *comparison_aggs
        )
    )
    is_unchanged = "read_rows <=> row_count AND read_checksum <=> checksum"
    modified_sources, first_arrival_micros = (
        loads.drop(*_LOAD_AGGREGATES)
        .join(previous_loads, _LOAD_KEY, "full")
        .selectExpr(
            f"collect_set(if({is_unchanged}, NULL, data_source))",
            "unix_micros(min(first_arrival))",
        )
        .first()
    )
    affected_dfs = []
    if first_arrival_micros is not None:
        affected_dfs.append(
            feed_rows.filter(
                f"ingest_datetime >= timestamp_micros({first_arrival_micros}) AND NOT was_read"
            )
        )
    if modified_sources:
        affected_dfs.append(
            inputs["patients"].filter(
                f"data_source IN ({sql_literals(modified_sources)})"
            )
        )
        persons = scratch.store(
            union_by_name(df.select(*PERSON_KEYS) for df in affected_dfs).distinct()
        )
    else:
        persons = (
            scratch.store(
                _get_affected_person_years(
                    union_by_name(affected_dfs), inputs["medical_claims"], scratch
                )
            )
            if affected_dfs
            else None
        )
    return FeedChanges(loads.select(*_LOAD_KEY, *_LOAD_AGGREGATES), persons)


def _get_affected_person_years(
    new_rows: DataFrame, medical_claims: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the persons and payment years affected by new rows. A diagnosis counts in the years of its claim's lines."""
    claim_hash = f"xxhash64({', '.join(PERSON_KEYS)}, claim_id) AS _claim"
    affected_claims = broadcast_if_small(
        scratch.store(new_rows.selectExpr(claim_hash).distinct())
    )
    claim_lines = medical_claims.selectExpr(
        *PERSON_KEYS, f"year({SERVICE_DATE}) + 1 AS payment_year", claim_hash
    )
    return (
        claim_lines.join(affected_claims, "_claim", "left_semi")
        .drop("_claim")
        .distinct()
    )


def _union_feed_rows(inputs: Inputs) -> DataFrame:
    return union_by_name(
        inputs[name].select(
            *PERSON_KEYS,
            "claim_id",
            "ingest_datetime",
            *aliased_columns(
                table_name=sql_literal(name),
                load_day=utc_date("ingest_datetime"),
                row_hash=f"shiftright(xxhash64({', '.join(inputs[name].columns)}), 8)",
            ),
        )
        for name in FEEDS
    )
