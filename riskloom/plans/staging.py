"""Write the staging tables and report raw and staged row counts for reconciliation."""

from pyspark.sql import DataFrame

from riskloom.domain import PERSON_KEYS
from riskloom.functions.columns import aliased_columns
from riskloom.operators.relational import union_by_name
from riskloom.operators.staging import CORE_TABLES, stage_table
from riskloom.session import map_concurrently
from riskloom.sources.files import join_path
from riskloom.sources.inputs import Inputs
from riskloom.sources.tables import Table


def stage_core_tables(inputs: Inputs, location: str) -> DataFrame:
    """Write each staged table to `<location>/<table>`; return raw and staged counts per table and data source."""
    inputs.require(*CORE_TABLES)

    def write_staged_table(name: str) -> DataFrame:
        staged_df = Table(inputs.spark, join_path(location, name)).replace(
            stage_table(name, inputs[name])
        )
        raw_df = inputs[name].selectExpr(
            "string(NULL) AS person_id", "data_source", "false AS is_staged"
        )
        return raw_df.union(staged_df.selectExpr(*PERSON_KEYS, "true")).selectExpr(
            "*", f"'{name}' AS table_name"
        )

    return (
        union_by_name(map_concurrently(inputs.spark, write_staged_table, CORE_TABLES))
        .groupBy("table_name", "data_source")
        .agg(
            *aliased_columns(
                raw_rows="count_if(NOT is_staged)",
                staged_rows="count_if(is_staged)",
                staged_persons="count(DISTINCT person_id)",
            )
        )
    )
