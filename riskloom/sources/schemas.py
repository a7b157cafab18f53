"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.domain import SEGMENTS

_TEXT = StringType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "patients": _build_schema(
        person_id=_TEXT,
        data_source=_TEXT,
        sex=_TEXT,
        birth_date=_DATE,
        death_date=_DATE,
    ),
    "eligibility": _build_schema(
        person_id=_TEXT,
        payer=_TEXT,
        data_source=_TEXT,
        payer_type=_TEXT,
        plan_name=_TEXT,
        enrollment_start_date=_DATE,
        enrollment_end_date=_DATE,
        original_reason_entitlement_code=_TEXT,
        dual_status_code=_TEXT,
        medicare_status_code=_TEXT,
        enrollment_status=_TEXT,
        long_term_institutional_flag=_INT,
        institutional_snp_flag=_INT,
    ),
    "member_months": _build_schema(
        person_id=_TEXT,
        payer=_TEXT,
        data_source=_TEXT,
        plan_name=_TEXT,
        year_month=_TEXT,
    ),
    "medical_claims": _build_schema(
        claim_id=_TEXT,
        claim_line_number=_TEXT,
        claim_type=_TEXT,
        person_id=_TEXT,
        payer=_TEXT,
        data_source=_TEXT,
        claim_start_date=_DATE,
        claim_end_date=_DATE,
        bill_type_code=_TEXT,
        hcpcs_code=_TEXT,
        rendering_npi=_TEXT,
        paid_amount=DecimalType(12, 2),
        ingest_datetime=_TIMESTAMP,
    ),
    "diagnoses": _build_schema(
        person_id=_TEXT,
        payer=_TEXT,
        data_source=_TEXT,
        claim_id=_TEXT,
        recorded_date=_DATE,
        condition_type=_TEXT,
        condition_rank=_INT,
        code_system=_TEXT,
        normalized_code=_TEXT,
        ingest_datetime=_TIMESTAMP,
    ),
    "lab_results": _build_schema(
        lab_result_id=_TEXT,
        person_id=_TEXT,
        data_source=_TEXT,
        source_order_type=_TEXT,
        source_order_code=_TEXT,
        normalized_order_type=_TEXT,
        normalized_order_code=_TEXT,
        source_component_type=_TEXT,
        source_component_code=_TEXT,
        normalized_component_type=_TEXT,
        normalized_component_code=_TEXT,
        status=_TEXT,
        result=_TEXT,
        result_datetime=_TIMESTAMP,
        ingest_datetime=_TIMESTAMP,
    ),
    "observations": _build_schema(
        person_id=_TEXT,
        data_source=_TEXT,
        observation_date=_DATE,
        source_code_type=_TEXT,
        source_code=_TEXT,
        normalized_code_type=_TEXT,
        normalized_code=_TEXT,
        result=_TEXT,
    ),
    "medications": _build_schema(
        person_id=_TEXT,
        data_source=_TEXT,
        dispensing_date=_DATE,
        source_code_type=_TEXT,
        source_code=_TEXT,
        ndc_code=_TEXT,
        rxnorm_code=_TEXT,
    ),
    "pharmacy_claims": _build_schema(
        person_id=_TEXT,
        payer=_TEXT,
        data_source=_TEXT,
        dispensing_date=_DATE,
        paid_date=_DATE,
        ndc_code=_TEXT,
    ),
    "supplied_hccs": _build_schema(
        person_id=_TEXT,
        payer=_TEXT,
        data_source=_TEXT,
        recorded_date=_DATE,
        model_version=_TEXT,
        claim_id=_TEXT,
        hcc_code=_TEXT,
        hcc_description=_TEXT,
        suspect_hcc_flag=_INT,
        eligible_claim_flag=_INT,
        reason=_TEXT,
        hcc_type=_TEXT,
        hcc_source=_TEXT,
    ),
    "model_factors": _build_schema(
        factor_type=_TEXT,
        model_version=_TEXT,
        enrollment_status=_TEXT,
        plan_segment=_TEXT,
        gender=_TEXT,
        age_group=_TEXT,
        medicaid_status=_TEXT,
        dual_status=_TEXT,
        orec=_TEXT,
        institutional_status=_TEXT,
        hcc_code=_TEXT,
        hcc_code_2=_TEXT,
        payment_hcc_count=_TEXT,
        payment_year=_INT,
        description=_TEXT,
        coefficient=_DOUBLE,
        normalization_factor=_DOUBLE,
        coding_adjustment=_DOUBLE,
        blend_weight=_DOUBLE,
    ),
    "code_sets": _build_schema(
        set_name=_TEXT,
        model_version=_TEXT,
        payment_year=_INT,
        diagnosis_code=_TEXT,
        hcc_v24=_TEXT,
        hcc_v24_flag=_TEXT,
        hcc_v28=_TEXT,
        hcc_v28_flag=_TEXT,
        hcpcs_cpt_code=_TEXT,
        included_flag=_TEXT,
        hcc_code=_TEXT,
        hccs_to_exclude=_TEXT,
        hcc_hierarchy_group=_TEXT,
        hcc_hierarchy_group_rank=_INT,
        chronic_flag=_INT,
        hcc_description=_TEXT,
        concept_name=_TEXT,
        code_system=_TEXT,
        code=_TEXT,
        referenced_component_id=_TEXT,
        map_group=_TEXT,
        map_rule=_TEXT,
        map_target=_TEXT,
    ),
    "official_beneficiaries": _build_schema(
        beneficiary_id=LongType(),
        sex=_TEXT,
        birth_date=_DATE,
        original_reason_entitlement_code=_TEXT,
        dual_status_code=_TEXT,
        enrollment_status=_TEXT,
        institutional_snp_flag=_INT,
    ),
    "official_diagnoses": _build_schema(
        beneficiary_id=LongType(), diagnosis_code=_TEXT
    ),
    "official_scores": _build_schema(
        beneficiary_id=LongType(),
        risk_model_code=_TEXT,
        hcc_codes=ArrayType(_TEXT),
        interactions=ArrayType(_TEXT),
        **{f"score_{segment.lower()}": _DOUBLE for segment in SEGMENTS},
    ),
}


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or a column has the wrong type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against the schema of input `name` and select the declared columns in order.

    Extra columns are dropped. Type mismatches are rejected rather than cast, because a code stored
    as a number has already lost its leading zeros.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name].simpleString() != field.dataType.simpleString():
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"input {name}: " + "; ".join(errors))
    return df if df.columns == SCHEMAS[name].names else df.select(*SCHEMAS[name].names)
