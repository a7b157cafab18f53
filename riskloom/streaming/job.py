"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.options import RunOptions
from riskloom.session import configured
from riskloom.sources.files import join_path
from riskloom.sources.inputs import Inputs
from riskloom.sources.tables import KeyedTable
from riskloom.sources.value_sets import ValueSets


class StreamJob(ABC):
    """Base class for jobs that stream feed files and merge the resulting changes into `table`.

    Health data can arrive years late and still be valid, so no watermarks are used and no late rows are
    dropped. The checkpoint and the tables are stored together under `location`. Each micro-batch ends by
    recording its ID in the commit metadata of `table`, so a batch replayed after a restart is not applied twice.
    """

    key: Sequence[str]
    partition_by: Sequence[str] = ("data_source",)
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(
        self,
        inputs: Inputs,
        location: str,
        options: RunOptions | None = None,
        files_per_batch: int | None = None,
    ):
        self.inputs = inputs
        self.location = location
        self.options = options or RunOptions()
        self.values = ValueSets(inputs)
        self.table = self.keyed_table("result", self.key, self.partition_by)
        self._files_per_batch = files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame to process in micro-batches."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to `table`. By default, its rows are merged directly."""
        self.table.merge(batch_df, batch=batch_id)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as '10 minutes'. Without one, process the available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", join_path(self.location, "checkpoint"))
            .trigger(**trigger)
        )
        with configured(self.inputs.spark, self.settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()

    def feed(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.inputs.stream(name, self._files_per_batch)

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        partition_by: Sequence[str] = ("data_source",),
    ) -> KeyedTable:
        """Return a keyed table stored under this job's location."""
        return KeyedTable(
            self.inputs.spark, join_path(self.location, name), key, partition_by
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            # The batch is already committed, but Spark only checkpoints its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the table's latest commit already includes the batch."""
    return table.notes().get("batch", -1) >= batch_id
