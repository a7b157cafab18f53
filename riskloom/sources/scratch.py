"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Folder, join_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CHECKPOINT_DIR_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it if needed.

    A local session without the setting falls back to a temporary directory. On a cluster the
    setting is required, because executors cannot access a directory local to the driver.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            Folder(spark, configured_dir).url
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
        return sc.getCheckpointDir()


def get_unique_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def get_deterministic_location(
    spark: SparkSession, purpose: str, *identity: object
) -> str:
    """Return a deterministic path under the checkpoint directory, derived from `purpose` and `identity`."""
    return join_path(
        shared_folder(spark),
        f"{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, repr(identity)).hex[:12]}",
    )


class Scratch:
    """Intermediate results stored in the checkpoint directory, so they survive executor loss.

    They are written as Parquet, so downstream plans get accurate size statistics and scan only what they need.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[str, DataFrame | None] = {}

    def store(self, df: DataFrame, purpose: str = "rows") -> DataFrame:
        """Materialize `df` as Parquet and read it back to truncate its lineage."""
        location = get_unique_location(self._spark, purpose)
        self._made[location] = None
        df.write.parquet(location)
        self._made[location] = df.sparkSession.read.schema(df.schema).parquet(location)
        return self._made[location]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing the given `store` results, which must not be reused. Other DataFrames are ignored."""
        for location, stored_df in list(self._made.items()):
            if any(stored_df is df for df in dfs):
                Folder(self._spark, location).remove()
                del self._made[location]

    def clear(self) -> None:
        """Delete all directories created by `store`, invalidating the DataFrames it returned."""
        while self._made:
            Folder(self._spark, self._made.popitem()[0]).remove()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.clear()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize `df` in the checkpoint directory. The files are retained so lazy results can still read them."""
    return Scratch(df.sparkSession).store(df)
