"""Beneficiary and diagnosis CSV files in the layout of the CMS scoring software.

That layout has no data source column, so the files are partitioned by `data_source`:
`<root>/beneficiaries/data_source=<feed>/` and `<root>/diagnoses/data_source=<feed>/`. A partition may
contain any number of files. Every row is one line, with line breaks inside values encoded as `%0A` and `%0D`
and percent signs as `%25`, so even a single large file can be read in parallel.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from riskloom.domain import ICD_10_CM
from riskloom.functions.columns import sql_literal
from riskloom.session import map_concurrently
from riskloom.sources.csv_format import (
    WRITE_OPTIONS,
    encode_line_breaks,
    read_csv,
    read_header,
    decode_line_breaks,
)
from riskloom.sources.files import Folder, join_path
from riskloom.sources.schemas import SchemaError

# CMS beneficiary sex codes.
_SEX_TO_CODE = {"male": "1", "female": "2"}
_CODE_TO_SEX = {code: sex for sex, code in _SEX_TO_CODE.items()}

# Raw score column for each segment in the CMS software's output.
_SCORE_COLUMNS = {
    "CNA": "SCORE_COMMUNITY_NA",
    "CND": "SCORE_COMMUNITY_ND",
    "CFA": "SCORE_COMMUNITY_FBA",
    "CFD": "SCORE_COMMUNITY_FBD",
    "CPA": "SCORE_COMMUNITY_PBA",
    "CPD": "SCORE_COMMUNITY_PBD",
    "INS": "SCORE_INSTITUTIONAL",
    "E": "SCORE_NE",
    "SNPNE": "SCORE_SNP_NE",
}


def _recode_expr(column: str, mapping: Mapping[str, str]) -> str:
    return (
        f"CASE {column} "
        + " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
        + " END"
    )


def write_flat_files(
    patients_df: DataFrame, diagnoses_df: DataFrame, root: str
) -> None:
    """Export patients and their ICD-10-CM diagnoses to `root`, which must not already contain an export."""
    export_dfs = {
        "beneficiaries": patients_df.selectExpr(
            f"{encode_line_breaks('person_id')} AS ID",
            "date_format(birth_date, 'MM/dd/yyyy') AS DOB",
            f"{_recode_expr('sex', _SEX_TO_CODE)} AS SEX",
            "data_source",
        ),
        "diagnoses": diagnoses_df.filter(f"code_system = '{ICD_10_CM}'").selectExpr(
            f"{encode_line_breaks('person_id')} AS ID",
            f"{encode_line_breaks('normalized_code')} AS ICD10",
            "data_source",
        ),
    }

    def write_table(name: str) -> None:
        export_dfs[name].write.partitionBy("data_source").options(**WRITE_OPTIONS).csv(
            join_path(root, name)
        )

    map_concurrently(patients_df.sparkSession, write_table, export_dfs)


def _read_csv_as_strings(
    spark: SparkSession, location: str, *required_columns: str
) -> DataFrame:
    """Read all CSV columns as strings. The header must include `required_columns` and may have others."""
    header = (
        read_header(spark, location)
        if Folder(spark, location).names()
        else required_columns
    )
    if missing_columns := [name for name in required_columns if name not in header]:
        raise SchemaError(f"files in {location} lack {', '.join(missing_columns)}")
    return read_csv(
        spark,
        location,
        [StructField(name, StringType()) for name in (*header, "data_source")],
    )


def read_beneficiaries(spark: SparkSession, root: str) -> DataFrame:
    """Read beneficiaries into the `patients` schema. Invalid dates and sex codes become null."""
    return _read_csv_as_strings(
        spark, join_path(root, "beneficiaries"), "ID", "DOB", "SEX"
    ).selectExpr(
        f"{decode_line_breaks('ID')} AS person_id",
        "data_source",
        f"{_recode_expr('SEX', _CODE_TO_SEX)} AS sex",
        "date(try_to_timestamp(DOB, 'M/d/yyyy')) AS birth_date",
        "date(NULL) AS death_date",
    )


def read_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """Read diagnoses as (person_id, data_source, code), without normalizing the codes."""
    diagnoses_df = _read_csv_as_strings(
        spark, join_path(root, "diagnoses"), "ID", "ICD10"
    )
    return diagnoses_df.selectExpr(
        f"{decode_line_breaks('ID')} AS person_id",
        "data_source",
        f"{decode_line_breaks('ICD10')} AS code",
    )


def read_official_scores(
    spark: SparkSession, location: str, interaction_labels: Mapping[str, str]
) -> DataFrame:
    """Read CMS output into the `official_scores` schema. It has no assigned segment, so `risk_model_code` is null.

    The files have a numeric `ID`, a 0/1 column `HCC<code>` per HCC, and a raw score per segment.
    `interaction_labels` maps each 0/1 interaction column to its label; if it is empty, `interactions` is null.
    """
    header = read_header(spark, str(location))
    if "ID" not in header:
        raise SchemaError(f"files in {location} lack ID")

    def build_label_array_expr(labels: Mapping[str, str]) -> str:
        elements_sql = ", ".join(
            f"if(double(`{column}`) = 1, {sql_literal(label)}, NULL)"
            for column, label in labels.items()
        )
        return f"array_compact(cast(array({elements_sql}) AS array<string>))"

    hcc_labels = {
        name: name.removeprefix("HCC")
        for name in header
        if re.fullmatch(r"HCC\d+", name)
    }
    score_columns = {
        segment: name if name in header else "NULL"
        for segment, name in _SCORE_COLUMNS.items()
    }
    return read_csv(
        spark, str(location), [StructField(name, StringType()) for name in header]
    ).selectExpr(
        "bigint(ID) AS beneficiary_id",
        "string(NULL) AS risk_model_code",
        f"{build_label_array_expr(hcc_labels)} AS hcc_codes",
        f"{build_label_array_expr(interaction_labels) if interaction_labels else 'cast(NULL AS array<string>)'} AS interactions",
        *(
            f"double({column}) AS score_{segment.lower()}"
            for segment, column in score_columns.items()
        ),
    )
