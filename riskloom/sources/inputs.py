"""The input tables of a run."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import map_concurrently
from riskloom.sources.files import Folder, join_path
from riskloom.sources.schemas import SCHEMAS, conform_to_schema

# By default, a file stream ignores files over a week older than the latest one. Late files must still be processed.
_MAX_FILE_AGE = "36500d"

# Process a backlog in micro-batches of about this size, so an interruption loses at most one batch of work.
_BYTES_PER_BATCH = 64 * 1024**3


class Inputs:
    """Input tables by name, each loaded lazily and validated against its declared schema.

    A table is read from `<folder>/<name>.parquet`, a file or a directory, unless it is passed
    as a DataFrame, as in `Inputs(spark, folder, diagnoses=spark.table("core.diagnoses"))`. Tables
    that a run never accesses do not have to exist.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown_tables := sorted(set(tables) - set(SCHEMAS)):
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._given = {name: conform_to_schema(df, name) for name, df in tables.items()}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self.spark.read.parquet(self.path(name)), name
            )
        return self._opened[name]

    def path(self, name: str) -> str:
        """Return the path to a table's Parquet data."""
        if self._folder is None:
            raise KeyError(
                f"input {name} was not given, and there is no folder to read it from"
            )
        return join_path(self._folder, f"{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first. Existing files are validated against the schema."""
        self.require(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        # A file stream requires a directory or a glob pattern; a glob can also match a single file.
        return reader.parquet(self.path(name).removesuffix("parquet") + "{parquet}")

    def require(self, *names: str) -> "Inputs":
        """Load and validate tables up front, so a job fails fast on invalid input."""
        unloaded_tables = set(names) - set(self._given) - set(self._opened)
        map_concurrently(self.spark, self.__getitem__, sorted(unloaded_tables))
        return self

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        new_inputs = Inputs(self.spark, self._folder, **{**self._given, **tables})
        new_inputs._opened = self._opened
        return new_inputs

    def reopened(self) -> "Inputs":
        """Return a copy of these inputs that picks up files added since the tables were loaded."""
        return Inputs(self.spark, self._folder, **self._given)

    def signature(self, name: str) -> str:
        """Return a fingerprint to detect table changes between runs. For a supplied DataFrame, it is session-scoped."""
        if name in self._given:
            return f"{self.spark.sparkContext.applicationId} plan={self._given[name].semanticHash()}"
        return Folder(self.spark, self.path(name)).signature()

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema. Spark prunes every plan branch that reads it."""
        columns = (
            f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[name]
        )
        return self.spark.range(0).filter("false").selectExpr(*columns)
