"""Allocate quotas to shards using a tree of multivariate hypergeometric draws, in pure Spark SQL."""

from pyspark.sql import DataFrame

# Number of tree levels between shuffles. Each level doubles the rows per task.
_LEVELS_PER_STAGE = 5

# By Hoeffding's inequality, less than 1e-21 of the mass lies more than this many times sqrt(n) from the mean.
_TAIL_CUTOFF = 5


def sample_multivariate_hypergeometric(quotas: str, sample_size: str, salt: str) -> str:
    """Return SQL for the per-category counts of `sample_size` items drawn from `quotas` without replacement.

    Counts are sampled sequentially, each from a hypergeometric distribution conditioned on the earlier ones.
    Sampling uses the Gumbel-max trick, so probabilities need no normalization. `salt` seeds the noise.
    """
    mean = "urn.wanted * (quota / greatest(urn.items, 1))"
    max_deviation = f"{_TAIL_CUTOFF} * sqrt(least(quota, urn.wanted))"
    lower_bound = f"greatest(0L, urn.wanted - (urn.items - quota), floor({mean} - {max_deviation}))"
    upper_bound = f"least(quota, urn.wanted, ceil({mean} + {max_deviation}))"
    uniform = f"(shiftrightunsigned(xxhash64({salt}, size(urn.counts), x), 12) + 0.5D) / pow(2, 52)"
    pmf_ratio = "(quota - x) / (x + 1) * (urn.wanted - x) / (urn.items - quota - urn.wanted + x + 1)"
    draw_expr = f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_mass', 0D, 'best', named_struct('score', double('-inf'), 'x', 0L)),
        (scan, x) -> named_struct(
            'log_mass', scan.log_mass + ln({pmf_ratio}),
            'best', greatest(scan.best, named_struct('score', scan.log_mass - ln(-ln({uniform})), 'x', x))),
        scan -> named_struct(
            'items', urn.items - quota,
            'wanted', urn.wanted - scan.best.x,
            'counts', concat(urn.counts, array(scan.best.x))))"""
    initial_state = f"named_struct('items', {_array_sum(quotas)}, 'wanted', {sample_size}, 'counts', cast(array() AS array<long>))"
    return f"aggregate({quotas}, {initial_state}, (urn, quota) -> {draw_expr}).counts"


def split_among_shards(
    root: DataFrame, total_items: int, shard_size: int, seed: int
) -> DataFrame:
    """Split the `quotas` in the single row of `root`, which sum to `total_items`, into shards of `shard_size` items.

    Returns each `shard` with its `quotas` and `offsets`, the per-category counts allocated to earlier shards.
    Every shard but the last is full and every quota is met exactly. Shard compositions follow the same
    distribution as under a random permutation of all items, although only counts are processed.
    """
    nodes = root.selectExpr(
        "0L AS shard", "quotas", "transform(quotas, quota -> 0L) AS offsets"
    )
    for height in reversed(range((max(total_items - 1, 0) // shard_size).bit_length())):
        left_size = f"least({shard_size << height}L, {_array_sum('quotas')})"
        children = (
            "named_struct('shard', 2 * shard, 'quotas', drawn, 'offsets', offsets)",
            "named_struct('shard', 2 * shard + 1, 'quotas', zip_with(quotas, drawn, (a, b) -> a - b),"
            " 'offsets', zip_with(offsets, drawn, (a, b) -> a + b))",
        )
        nodes = (
            nodes.selectExpr(
                "*",
                f"{sample_multivariate_hypergeometric('quotas', left_size, f'{seed}, {height}, shard')} AS drawn",
            )
            .selectExpr(f"inline(array({', '.join(children)}))")
            .filter("array_max(quotas) > 0")
        )
        if height and height % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                root.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes


def _array_sum(counts: str) -> str:
    return f"aggregate({counts}, 0L, (total, count) -> total + count)"
