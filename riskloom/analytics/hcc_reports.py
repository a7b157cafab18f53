"""Reports on HCC prevalence, supporting claims, and gaps in the code sets."""

from itertools import chain

from pyspark.sql import DataFrame

from riskloom.domain import HCC_KEYS, MEMBER_YEAR_KEYS, PAYER_YEAR_KEYS, PERSON_KEYS
from riskloom.functions.columns import sql_literals, aliased_columns, over_clause
from riskloom.functions.numbers import thousandths_to_double
from riskloom.operators.relational import broadcast_if_small
from riskloom.sources.scratch import Scratch, checkpoint_df
from riskloom.sources.value_sets import ValueSets

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and use at most 16 KiB per row.
_HLL_PRECISION = 14

_OVERRIDE_KEYS = ("model_version", "upper_hcc", "lower_hcc")


def compute_prevalence(year_end_members: DataFrame) -> DataFrame:
    """Compute each HCC's prevalence among each payer's scored members and across all payers."""
    population = "if(hcc_code IS NULL, members_with_hcc, 0)"
    total_population = (
        f"sum({population}) {over_clause('payment_year', 'model_version')}"
    )
    # Also count every member under a null HCC, so the denominator is computed in the same aggregation.
    return (
        year_end_members.filter("payer IS NOT NULL")
        .selectExpr(
            *PAYER_YEAR_KEYS,
            "model_version",
            "explode_outer(concat(hcc_codes, array(NULL))) AS hcc_code",
        )
        .groupBy(*PAYER_YEAR_KEYS, *HCC_KEYS)
        .agg(*aliased_columns(members_with_hcc="count(*)"))
        .selectExpr("*", f"{total_population} AS everyone")
        .select(
            "*",
            *aliased_columns(
                members=f"sum({population}) {over_clause(*PAYER_YEAR_KEYS, 'model_version')}",
                overall_prevalence=f"sum(members_with_hcc) {over_clause('payment_year', *HCC_KEYS)} / everyone",
            ),
        )
        .filter("hcc_code IS NOT NULL")
        .selectExpr(
            *PAYER_YEAR_KEYS,
            *HCC_KEYS,
            "members_with_hcc",
            "members",
            "members_with_hcc / members AS prevalence",
            "overall_prevalence",
        )
    )


def collect_claim_support(coded_diagnoses: DataFrame) -> DataFrame:
    """Summarize the claims and diagnosis codes supporting each coded HCC per member-year, for audit review."""
    return (
        coded_diagnoses.groupBy(*MEMBER_YEAR_KEYS, *HCC_KEYS)
        .agg(
            *aliased_columns(
                supporting_claims="count(DISTINCT claim_id)",
                supporting_codes="bigint(size(collect_set(code)))",
                first_date="min(first_date)",
                last_date="max(last_date)",
                latest_claim_id="min(struct(-unix_date(last_date), claim_id)).claim_id",
            )
        )
        .selectExpr("*", "supporting_claims = 1 AS single_claim")
    )


def build_audit_trail(
    disease_factors: DataFrame, claim_support: DataFrame
) -> DataFrame:
    """Join each paid disease factor and its coefficient to the output of `collect_claim_support`."""
    paid_hccs = disease_factors.selectExpr(
        *MEMBER_YEAR_KEYS,
        *HCC_KEYS,
        f"{thousandths_to_double('thousandths')} AS coefficient",
    )
    return paid_hccs.join(claim_support, [*MEMBER_YEAR_KEYS, *HCC_KEYS])


def estimate_person_counts(mapped_conditions: DataFrame) -> DataFrame:
    """Estimate distinct persons per HCC and `recorded_year`; year 0 is the union of the yearly sketches."""
    person_hash = f"xxhash64({', '.join(PERSON_KEYS)})"
    return (
        mapped_conditions.groupBy(
            *HCC_KEYS, *aliased_columns(year="year(recorded_date)")
        )
        .agg(
            *aliased_columns(persons=f"hll_sketch_agg({person_hash}, {_HLL_PRECISION})")
        )
        .selectExpr(*HCC_KEYS, "explode(array(year, 0)) AS recorded_year", "persons")
        .groupBy(*HCC_KEYS, "recorded_year")
        .agg(
            *aliased_columns(
                approx_persons="hll_sketch_estimate(hll_union_agg(persons))"
            )
        )
    )


def find_frequent_unmapped_codes(
    conditions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find codes that make up at least `min_share` of a data source's distinct, dated conditions with no HCC.

    The counts are exact, because counting per code is cheap after deduplication.
    """
    counts = (
        conditions.filter(
            "hcc_code IS NULL AND icd_10_cm_code IS NOT NULL AND recorded_date IS NOT NULL"
        )
        .drop(*HCC_KEYS)
        .distinct()
        .groupBy("data_source", "icd_10_cm_code")
        .agg(*aliased_columns(approx_rows="count(*)"))
    )
    totals = counts.groupBy("data_source").agg(
        *aliased_columns(total_rows="sum(approx_rows)")
    )
    return counts.join(totals, "data_source").filter(
        f"approx_rows >= {min_share}BD * total_rows"
    )


def find_frequent_combinations(
    hcc_sets: DataFrame, min_support: float, min_members: int = 2
) -> DataFrame:
    """Find HCC pairs and triples that meet `min_support` and `min_members`, with their support and lift.

    Members with identical HCC sets are pre-aggregated. As in Apriori, only frequent HCCs are paired, and only
    frequent pairs are extended to triples. FP-growth would also enumerate all longer frequent itemsets.
    """

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        candidates = itemsets.selectExpr(
            "*", "explode(filter(held, hcc -> hcc > element_at(codes, -1))) AS next"
        )
        return candidates.selectExpr(
            "held", "count", "array_append(codes, next) AS codes"
        )

    with Scratch(hcc_sets.sparkSession) as scratch:
        profiles = scratch.store(
            hcc_sets.groupBy(*aliased_columns(held="sort_array(hcc_codes)")).count()
        )
        num_members = profiles.selectExpr("coalesce(sum(count), 0)").first()[0]

        def find_frequent_itemsets(itemsets: DataFrame) -> DataFrame:
            counts = itemsets.groupBy("codes").agg(
                *aliased_columns(members="sum(count)")
            )
            return checkpoint_df(
                counts.filter(
                    f"members >= greatest({min_members:d}, {min_support}BD * {num_members})"
                )
            )

        singletons_expr = "explode(transform(held, hcc -> array(hcc))) AS codes"
        counts_by_hcc = {
            codes[0]: count
            for codes, count in find_frequent_itemsets(
                profiles.selectExpr("*", singletons_expr)
            ).collect()
        }
        count_map_expr = f"cast(map({sql_literals(chain.from_iterable(counts_by_hcc.items()))}) AS map<string, bigint>)"
        pruned_profiles = profiles.selectExpr(
            f"array_intersect(held, map_keys({count_map_expr})) AS held", "count"
        )
        candidate_pairs = extend_itemsets(
            pruned_profiles.selectExpr("*", singletons_expr)
        )
        pairs = find_frequent_itemsets(candidate_pairs)
        triples = find_frequent_itemsets(
            extend_itemsets(
                candidate_pairs.join(broadcast_if_small(pairs), "codes", "left_semi")
            )
        )
    expected_support = f"aggregate(codes, 1D, (share, code) -> share * {count_map_expr}[code] / {max(num_members, 1)})"
    return pairs.unionByName(triples).select(
        *aliased_columns(
            hcc_codes="array_join(codes, ',')",
            set_size="size(codes)",
            members="members",
            support=f"members / {max(num_members, 1)}",
            lift=f"members / {max(num_members, 1)} / {expected_support}",
        )
    )


def compute_hierarchy_closure(value_sets: ValueSets) -> DataFrame:
    """Compute the transitive closure of HCC overrides, with each pair's shortest `distance` in edges.

    Each self-join doubles the maximum path length, so few iterations are needed.
    """
    paths = (
        value_sets.code_set("hierarchy_pairs")
        .filter("model_version IS NOT NULL AND hcc_code != hccs_to_exclude")
        .selectExpr(
            "model_version",
            "hcc_code AS upper_hcc",
            "hccs_to_exclude AS lower_hcc",
            "1 AS distance",
        )
        .distinct()
    )
    max_distance = 1
    scratch = Scratch(paths.sparkSession)
    while True:
        prefixes = paths.selectExpr(
            "model_version", "upper_hcc", "lower_hcc AS via", "distance AS head"
        )
        suffixes = paths.selectExpr(
            "model_version", "upper_hcc AS via", "lower_hcc", "distance AS tail"
        )
        extended_paths = prefixes.join(suffixes, ["model_version", "via"]).filter(
            "upper_hcc != lower_hcc"
        )
        all_paths = paths.unionByName(
            extended_paths.selectExpr(*_OVERRIDE_KEYS, "head + tail AS distance")
        )
        stale_paths = paths
        paths = scratch.store(
            all_paths.groupBy(*_OVERRIDE_KEYS).agg(
                *aliased_columns(distance="min(distance)")
            )
        )
        scratch.release(stale_paths)
        max_distance *= 2
        if paths.filter(f"distance = {max_distance}").isEmpty():
            return paths


def count_missed_overrides(closure: DataFrame, year_end_hccs: DataFrame) -> DataFrame:
    """For each pair from `compute_hierarchy_closure`, count the `member_years` in which both HCCs are still paid."""
    cooccurrences = (
        year_end_hccs.groupBy(
            "model_version", *aliased_columns(codes="sort_array(hcc_codes)")
        )
        .count()
        .selectExpr("*", "explode_outer(codes) AS upper_hcc")
        .join(closure, ["model_version", "upper_hcc"])
        .filter("array_contains(codes, lower_hcc)")
        .selectExpr(*closure.columns, "count")
    )
    return (
        cooccurrences.unionByName(closure.selectExpr("*", "0L AS count"))
        .groupBy(*closure.columns)
        .agg(*aliased_columns(member_years="sum(count)"))
    )
