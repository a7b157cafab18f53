"""Generic DataFrame operations with no healthcare-specific logic."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from riskloom.functions.columns import sql_literals, aliased_columns, over_clause

# Maximum total source file size for which a DataFrame gets a broadcast hint.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

_SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024
_DISTINCT_ROWS_PER_TASK = 200_000
_MAX_MERGED_TASKS = 8


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows`, or a very large value if it is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source files are within the size limit. Larger inputs use a shuffle join."""
    return broadcast(df) if estimate_size_in_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals, such as expected values, without using a Python worker."""
    structs = ", ".join(f"struct({sql_literals(row)})" for row in rows)
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(cast(array({structs}) AS array<struct<{schema}>>))"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe key equality. Key types must match.

    Spark would expand each null-safe comparison into two sort keys. Joining on a hash of the keys lets it
    sort by a single value, and the actual keys are compared only for rows with matching hashes.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    same_hash = f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(aliases.values())})"
    # Use an inequality so that Spark doesn't extract the comparisons as additional join keys.
    mismatch_count = " + ".join(
        f"int({key} IS DISTINCT FROM {alias})" for key, alias in aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        expr(f"{same_hash} AND {mismatch_count} < 1"),
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {key: expr(f"coalesce({key}, {alias})") for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame:
    """Inner join with salting, splitting each skewed key into buckets of about `slice_rows` left rows.

    Use this when the output is much larger than the input: AQE only splits keys whose input is large.
    """
    bucket_counts = (
        left.groupBy(*keys)
        .agg(*aliased_columns(_slices=f"int(ceil(count(*) / {slice_rows}))"))
        .filter("_slices > 1")
    )

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return rows.join(bucket_counts, list(keys), "left").selectExpr(
            *rows.columns, f"{salt_expr} AS _salt"
        )

    salted_left = add_salt(
        left, f"pmod(hash({', '.join(left.columns)}), coalesce(_slices, 1))"
    )
    replicated_right = add_salt(
        right, "explode_outer(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return (
        repartition_by_keys(salted_left, [*keys, "_salt"])
        .join(replicated_right, [*keys, "_salt"])
        .drop("_salt")
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, sorted by the SQL expression `order`.

    Spark limits each key to `count` rows per task before the shuffle, so skewed keys are safe.
    """
    row_number = f"row_number() {over_clause(*keys, order=order)}"
    return (
        rows.selectExpr("*", f"{row_number} AS _position")
        .filter(f"_position <= {count}")
        .drop("_position")
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` before a computation that is expensive relative to its input size.

    AQE coalesces partitions by size, which would leave too few tasks. It respects an explicit partition
    count, so use the session's shuffle partition count, or one partition per core if the input is small.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_cores = spark.sparkContext.defaultParallelism
    if (
        num_cores < num_partitions
        and estimate_size_in_bytes(rows) <= num_cores * _SMALL_INPUT_BYTES_PER_CORE
    ):
        num_partitions = num_cores
    return rows.repartition(num_partitions, *keys)


def deduplicate(rows: DataFrame) -> DataFrame:
    """Remove duplicates from mostly unique rows, with bounded memory per task. Triggers a count.

    A plain `distinct()` would pre-aggregate each task's entire input in memory, at many times its compressed
    size, and remove almost nothing. Instead, repartition first, scaling the partition count with the table.

    Above the shuffle bypass merge threshold, each map task sorts its input in memory instead of streaming it.
    To stay within that threshold, shuffle partitions may grow to eight times their target size.
    """
    num_partitions = -(-rows.count() // _DISTINCT_ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.distinct()
    sc = rows.sparkSession.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = max(
        min(num_partitions, bypass_threshold), -(-num_partitions // _MAX_MERGED_TASKS)
    )
    # Repartitioning by the columns directly would shuffle twice if one of them is constant.
    hashed = rows.selectExpr("*", "hash(*) AS _hash")
    num_cores = sc.defaultParallelism
    return (
        hashed.repartition(max(num_partitions, num_cores), "_hash")
        .distinct()
        .drop("_hash")
    )


def symmetric_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct rows found on only one side, indicated by `is_expected`. Nulls compare as equal.

    A single aggregation scans each side once, whereas two EXCEPTs would compute both sides twice.
    """
    combined = expected.selectExpr("*", "true AS _side").unionByName(
        actual.selectExpr("*", "false AS _side")
    )
    return (
        combined.groupBy(*expected.columns)
        .agg(
            *aliased_columns(
                is_expected="max(_side)", _one_sided="min(_side) = max(_side)"
            )
        )
        .filter("_one_sided")
        .drop("_one_sided")
    )
