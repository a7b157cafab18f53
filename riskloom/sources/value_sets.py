"""Lookup tables derived from the two stacked value-set tables, `code_sets` and `model_factors`."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.domain import ADJUSTMENT, HCC_KEYS, V24, V28
from riskloom.functions.columns import sql_literal, sql_literals, aliased_columns
from riskloom.functions.numbers import to_millionths, to_thousandths
from riskloom.operators.relational import BROADCAST_LIMIT_BYTES, estimate_size_in_bytes
from riskloom.sources.inputs import Inputs

NO_HIERARCHY = "no hierarchy"

_DEFAULT_CHRONIC_LISTS = ("chronic_hccs", "custom_chronic_hccs")


class ValueSets:
    """Deduplicated code set and coefficient lookups for use in joins.

    A lookup gets a broadcast hint if its source table is within the broadcast size limit. Otherwise
    the hint is omitted and the same joins run as shuffle joins.
    """

    def __init__(self, inputs: Inputs, broadcast_limit: int = BROADCAST_LIMIT_BYTES):
        self._inputs = inputs
        self._broadcast_limit = broadcast_limit
        self._small: dict[str, bool] = {}

    def _is_small(self, source: str) -> bool:
        if source not in self._small:
            self._small[source] = (
                estimate_size_in_bytes(self._inputs[source]) <= self._broadcast_limit
            )
        return self._small[source]

    def _rows(self, source: str, condition: str) -> DataFrame:
        """Filter a value-set table, coalescing small tables to one partition so deduplication needs no shuffle."""
        df = self._inputs[source].filter(condition)
        return df.coalesce(1) if self._is_small(source) else df

    def lookup(self, df: DataFrame, source: str) -> DataFrame:
        """Add a broadcast hint to `df` if `source`, the value-set table it derives from, is small enough."""
        return broadcast(df) if self._is_small(source) else df

    def code_set(self, name: str) -> DataFrame:
        """Return the raw rows of the named code set."""
        return self._rows("code_sets", f"set_name = {sql_literal(name)}")

    def factor_set(self, factor_type: str) -> DataFrame:
        """Return the raw coefficient rows for a factor type."""
        return self._rows("model_factors", f"factor_type = {sql_literal(factor_type)}")

    def _forward_filled(self, name: str) -> DataFrame:
        """Forward-fill a yearly code set by one year, so the latest release applies until the next is available."""
        yearly_codes = self.code_set(name).filter("payment_year IS NOT NULL")
        return (
            yearly_codes.withColumn(
                "newest", yearly_codes.selectExpr("max(payment_year)").scalar()
            )
            .selectExpr(
                "*",
                "explode(if(payment_year = newest, array(false, true), array(false))) AS carried_forward",
            )
            .withColumn("payment_year", expr("payment_year + int(carried_forward)"))
        )

    @cached_property
    def service_entries(self) -> DataFrame:
        """Forward-filled eligible CPT/HCPCS codes. Here, `payment_year` holds the service year."""
        return (
            self._forward_filled("cpt_hcpcs")
            .selectExpr(
                "set_name", "payment_year", "hcpcs_cpt_code AS code", "carried_forward"
            )
            .filter("code IS NOT NULL")
            .distinct()
        )

    @cached_property
    def diagnosis_entries(self) -> DataFrame:
        """Forward-filled diagnosis mappings, with one row per code, year and payment HCC."""
        unpivot_expr = (
            f"stack(2, '{V24}', hcc_v24, hcc_v24_flag, '{V28}', hcc_v28, hcc_v28_flag)"
        )
        return (
            self._forward_filled("icd_mappings")
            .selectExpr(
                "set_name",
                "payment_year",
                "diagnosis_code AS code",
                f"{unpivot_expr} AS (model_version, hcc_code, paid)",
                "carried_forward",
            )
            .filter("paid = 'Yes' AND code IS NOT NULL AND hcc_code IS NOT NULL")
            .drop("paid")
            .distinct()
        )

    @cached_property
    def services(self) -> DataFrame:
        """Eligible service lookup: (service_year, hcpcs_code, listed)."""
        df = self.service_entries.selectExpr(
            "payment_year AS service_year", "code AS hcpcs_code", "true AS listed"
        )
        return self.lookup(df, "code_sets")

    @cached_property
    def diagnosis_map(self) -> DataFrame:
        """Diagnosis-to-HCC lookup: (payment_year, code, model_version, hcc_code)."""
        return self.lookup(
            self.diagnosis_entries.drop("set_name", "carried_forward"), "code_sets"
        )

    @cached_property
    def mapped_codes(self) -> DataFrame:
        """Diagnosis codes that map to a payment HCC in any year: (code)."""
        df = self.code_set("icd_mappings").filter(
            "hcc_v24_flag = 'Yes' OR hcc_v28_flag = 'Yes'"
        )
        return self.lookup(
            df.selectExpr("diagnosis_code AS code").distinct(), "code_sets"
        )

    @cached_property
    def superiors(self) -> DataFrame:
        """HCCs that supersede each HCC, in ascending numeric order: (model_version, hcc_code, superiors)."""
        sorted_superiors_expr = "sort_array(collect_set(struct(try_cast(superior AS decimal(38,0)) AS number, superior)))"
        df = (
            self.code_set("hierarchy_pairs")
            .selectExpr(
                "model_version", "hccs_to_exclude AS hcc_code", "hcc_code AS superior"
            )
            .filter(r"superior RLIKE r'\A[0-9]+\z'")
            .groupBy(*HCC_KEYS)
            .agg(*aliased_columns(superiors=f"{sorted_superiors_expr}.superior"))
        )
        return self.lookup(df, "code_sets")

    @cached_property
    def hierarchy_groups(self) -> DataFrame:
        """Lookup of (model_version, hcc_code, hcc_hierarchy_group, hcc_hierarchy_group_rank); rank 1 is most severe."""
        df = self.code_set("hierarchy_flat").selectExpr(
            *HCC_KEYS,
            f"coalesce(hcc_hierarchy_group, '{NO_HIERARCHY}') AS hcc_hierarchy_group",
            "coalesce(hcc_hierarchy_group_rank, 1) AS hcc_hierarchy_group_rank",
        )
        return self.lookup(df.distinct(), "code_sets")

    def chronic_hccs(self, list_name: str) -> DataFrame:
        """Return (model_version, hcc_code, hcc_chronic_flag) for HCCs flagged as chronic in the named list."""
        if (
            list_name not in _DEFAULT_CHRONIC_LISTS
            and self.code_set(list_name).isEmpty()
        ):
            raise ValueError(f"code_sets has no chronic list named {list_name}")
        df = (
            self.code_set(list_name)
            .filter("chronic_flag = 1")
            .selectExpr(*HCC_KEYS, "1 AS hcc_chronic_flag")
        )
        return self.lookup(df.distinct(), "code_sets")

    @cached_property
    def descriptions(self) -> DataFrame:
        """HCC description lookup: (model_version, hcc_code, hcc_description). Only V28 has descriptions."""
        df = (
            self.code_set("hcc_descriptions")
            .groupBy("hcc_code")
            .agg(*aliased_columns(hcc_description="min(hcc_description)"))
            .selectExpr(f"'{V28}' AS model_version", "*")
        )
        return self.lookup(df, "code_sets")

    @cached_property
    def snomed_map(self) -> DataFrame:
        """Default SNOMED mappings, which require no patient context: (snomed_code, map_target)."""
        df = (
            self.code_set("snomed_map")
            .filter("map_group = '1' AND lower(map_rule) IN ('true', 'otherwise true')")
            .selectExpr("referenced_component_id AS snomed_code", "map_target")
        )
        return self.lookup(df.distinct(), "code_sets")

    def concepts(self, *names: str) -> DataFrame:
        """Return (code_type, code, concept, concept_name) for the given lowercase clinical concept names."""
        df = (
            self.code_set("clinical_concepts")
            .selectExpr(
                "code_system AS code_type",
                "code",
                "lower(concept_name) AS concept",
                "concept_name",
            )
            .filter(f"concept IN ({sql_literals(names)})")
        )
        return self.lookup(df.distinct(), "code_sets")

    @cached_property
    def coefficients(self) -> DataFrame:
        """Model factors with each coefficient scaled into a `thousandths` column. Pass derived lookups to `lookup`."""
        return self._inputs["model_factors"].selectExpr(
            "*", f"{to_thousandths('coefficient')} AS thousandths"
        )

    @cached_property
    def adjustment_rates(self) -> DataFrame:
        """Blend weight, normalization factor and coding adjustment per version and year, in millionths."""
        rate_columns = ("blend_weight", "normalization_factor", "coding_adjustment")
        df = self.factor_set(ADJUSTMENT).selectExpr(
            "model_version",
            "payment_year",
            *(f"{to_millionths(column)} AS {column}" for column in rate_columns),
        )
        return self.lookup(df, "model_factors")
