"""Incrementally update each member's HCC coding history from the diagnosis feed."""

from pyspark.sql import DataFrame

from riskloom.domain import HCC_KEYS, MEMBER_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.operators.conditions import (
    HISTORY_DATE_AGGREGATES,
    billed_in_year_of,
    map_conditions_to_hccs,
    prepare_conditions,
)
from riskloom.streaming.job import StreamJob

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


class HccHistoryStream(StreamJob):
    """Track the first recorded, last recorded and last billed dates per HCC for each member with a payer.

    The state holds three dates per result row. It is stored in RocksDB on the executors' disks, and each
    batch checkpoints only its changelog. `current_year_billed` is computed at read time, so a year rollover
    requires no rewrite.
    """

    key = (*MEMBER_KEYS, *HCC_KEYS)
    output_mode = "update"
    settings = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def stream(self) -> DataFrame:
        conditions = prepare_conditions(
            self.feed("diagnoses").filter("payer IS NOT NULL"), self.values
        )
        return (
            map_conditions_to_hccs(conditions, self.values)
            .groupBy(*self.key)
            .agg(*aliased_columns(**HISTORY_DATE_AGGREGATES))
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select(
                "*",
                *aliased_columns(
                    current_year_billed=billed_in_year_of(self.options.as_of)
                ),
            )
        )
