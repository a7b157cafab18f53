"""Versioned snapshots of the value sets, stored as portable compressed CSV files.

The layout is `<root>/<version>/<table>/<set column>=<set>/` with one gzip file per set. A file may
omit columns that its set doesn't use. Value sets change on the CMS release schedule, so
they are versioned independently of the code.
"""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import sql_literal
from riskloom.operators.relational import union_by_name
from riskloom.quality.audit import report_findings, audit_inputs
from riskloom.session import map_concurrently
from riskloom.sources.csv_format import WRITE_OPTIONS, read_csv, read_header
from riskloom.sources.files import Folder, join_path
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import SCHEMAS, SchemaError
from riskloom.sources.tables import PendingWrite, Table

DEFAULT_VERSION = "1.0.0"

# Maps each combined value-set table to the column that identifies a row's set.
SET_COLUMNS = {"code_sets": "set_name", "model_factors": "factor_type"}


def write_snapshot(inputs: Inputs, root: str, version: str = DEFAULT_VERSION) -> None:
    """Write the current value sets as a new snapshot version. An existing version is never overwritten."""

    def write_table(table: str) -> None:
        writer = (
            inputs[table]
            .repartition(SET_COLUMNS[table])
            .write.partitionBy(SET_COLUMNS[table])
        )
        writer.options(**WRITE_OPTIONS, compression="gzip").csv(
            join_path(root, version, table)
        )

    map_concurrently(inputs.spark, write_table, SET_COLUMNS)


def _read_set(
    spark: SparkSession, location: str, table: str, set_name: str
) -> DataFrame:
    """Read one value set into its combined table's schema. Codes stay strings to preserve leading zeros."""
    schema = SCHEMAS[table]
    header = read_header(spark, location)
    if unknown_columns := [name for name in header if name not in schema.names]:
        raise SchemaError(
            f"set {set_name}: {table} has no column {', '.join(unknown_columns)}"
        )
    exprs = {
        **{name: name for name in header},
        SET_COLUMNS[table]: sql_literal(set_name),
    }
    return read_csv(
        spark, location, [schema[name] for name in header], multi_line=True
    ).selectExpr(
        *(
            f"{field.dataType.simpleString()}({exprs.get(field.name, 'NULL')}) AS {field.name}"
            for field in schema
        )
    )


class ValueSetStore:
    """Typed tables loaded from snapshots, one per value set."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def table(self, combined_table: str, set_name: str) -> Table:
        """Return the table for a single value set."""
        return Table(
            self._spark,
            join_path(
                self._location, combined_table, "set-" + quote(set_name, safe=" ")
            ),
        )

    def load(
        self, root: str, version: str = DEFAULT_VERSION, strict: bool = False
    ) -> dict[str, DataFrame]:
        """Overwrite the table for each set in a snapshot, and return the loaded sets as `read` does.

        The sets are audited before commit, and failures are logged. With `strict`, an error raises
        `AuditFailed` and leaves all tables unchanged.
        """

        def stage_set(partition: tuple[str, str]) -> tuple[str, Table, PendingWrite]:
            table, folder = partition
            set_name = unquote(folder.removeprefix(f"{SET_COLUMNS[table]}="))
            set_df = _read_set(
                self._spark, join_path(root, version, table, folder), table, set_name
            )
            set_table = self.table(table, set_name)
            return table, set_table, set_table.draft(set_df)

        folders = {
            table: Folder(self._spark, join_path(root, version, table)).names()
            for table in SET_COLUMNS
        }
        pending_writes = map_concurrently(
            self._spark,
            stage_set,
            [(table, name) for table in folders for name in folders[table]],
        )
        if missing_tables := [table for table, names in folders.items() if not names]:
            raise FileNotFoundError(
                f"no {', '.join(missing_tables)} of version {version} at {root}"
            )
        staged_dfs = {
            name: union_by_name(
                write.rows for table, _, write in pending_writes if table == name
            )
            for name in SET_COLUMNS
        }
        report_findings(
            audit_inputs(Inputs(self._spark, **staged_dfs), staged_dfs), strict
        )
        for _, set_table, write in pending_writes:
            set_table.commit(write, version=version)
        return self.read(version)

    def read(self, version: str = DEFAULT_VERSION) -> dict[str, DataFrame]:
        """Return the sets last loaded from `version`, unioned per table for `Inputs(spark, folder, **sets)`."""
        combined_dfs = {}
        for table in SET_COLUMNS:
            folder = join_path(self._location, table)
            set_tables = [
                Table(self._spark, join_path(folder, name))
                for name in Folder(self._spark, folder).names()
            ]
            set_dfs = [
                set_table.read()
                for set_table in set_tables
                if set_table.notes().get("version") == version
            ]
            if not set_dfs:
                raise FileNotFoundError(
                    f"no {table} of version {version} at {self._location}"
                )
            combined_dfs[table] = union_by_name(set_dfs)
        return combined_dfs
