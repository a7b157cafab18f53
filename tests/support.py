"""Helpers shared by the tests."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom import Inputs
from riskloom.queries.statements import resolve_dependencies, get_select_sql
from riskloom.sources.schemas import SCHEMAS

# Defaults for columns that a test row omits. Any other omitted column is null.
_DEFAULT_VALUES = {
    "person_id": "p",
    "payer": "plan",
    "data_source": "feed",
    "claim_line_number": "1",
    "ingest_datetime": "2020-01-01",
}

_PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc),
    "decimal": Decimal,
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial row dicts. Dates, timestamps and decimals are parsed from strings."""
    parsers = {
        field.name: _PARSERS_BY_TYPE.get(field.dataType.typeName(), lambda x: x)
        for field in SCHEMAS[table_name]
    }
    defaults = {
        column: value for column, value in _DEFAULT_VALUES.items() if column in parsers
    }
    parsed_rows = [
        {
            column: None if value is None else parsers[column](value)
            for column, value in {**defaults, **row}.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(SCHEMAS[table_name]))


def make_inputs(spark: SparkSession, **tables: Iterable[Mapping]) -> Inputs:
    """Build `Inputs` from the given rows. Unspecified tables are empty."""
    return Inputs(
        spark,
        **{
            name: spark.createDataFrame(make_arrow_table(name, tables.get(name, [])))
            for name in SCHEMAS
        },
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect expressions as sorted tuples, or scalars if only one is given. Dates and decimals become strings."""
    rows = [
        tuple(
            str(value) if isinstance(value, (date, Decimal)) else value for value in row
        )
        for row in df.selectExpr(*(columns or ["*"])).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_person(df: DataFrame, *columns: str) -> dict[str, list]:
    """Return the result of `collect_sorted`, grouped by `person_id`."""
    rows_by_person: dict[str, list] = {}
    for person_id, *values in collect_sorted(df, "person_id", *columns):
        rows_by_person.setdefault(person_id, []).append(
            tuple(values) if len(values) > 1 else values[0]
        )
    return rows_by_person


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, rows_of: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Prefetch results in parallel for each `name` in the module's selected tests; small queries leave cores idle."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(
        item.callspec.params["name"] for item in cases if "name" in item.callspec.params
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda name=name: rows_of(name).toArrow())
            for name in names
        }
        pool.shutdown(cancel_futures=True)


class SqlEngine:
    """Runs DuckDB queries on a folder of input tables. Each library SQL file is materialized once, on demand."""

    def __init__(self, folder: str):
        self._connection = duckdb.connect()
        self._ready: set[str] = set()
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                self._connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def run(self, query: str) -> pa.Table:
        """Run a SELECT after materializing the SQL files declared in its `-- uses:` lines."""
        for name in resolve_dependencies(query):
            if name not in self._ready:
                self._connection.execute(
                    f"CREATE TABLE {name} AS\n{get_select_sql(name)}"
                )
                self._ready.add(name)
        return self._connection.sql(query).to_arrow_table()

    def result(self, name: str) -> pa.Table:
        """Return the result of the named SQL file."""
        return self.run(f"-- uses: {name}\nFROM {name}")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, counting duplicates and ignoring row order. Doubles are rounded to 9 decimals."""
    connection = duckdb.connect()
    schemas = []
    for name, table in (("actual", actual), ("expected", expected)):
        connection.register(
            name, table.toArrow() if isinstance(table, DataFrame) else table
        )
        schemas.append(
            [row[:2] for row in connection.sql(f"DESCRIBE {name}").fetchall()]
        )
    assert schemas[0] == schemas[1]
    columns = ", ".join(
        f'round("{name}", 9)' if data_type == "DOUBLE" else f'"{name}"::VARCHAR'
        for name, data_type in schemas[0]
    )

    def except_all(left: str, right: str) -> list[tuple]:
        query = f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
        return connection.sql(query).fetchall()

    unexpected = except_all("actual", "expected")
    missing = except_all("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows, first {unexpected[:3]}; {len(missing)} missing rows, first {missing[:3]}"
