"""Mix sources by target weight into shuffled shards of equal size. All steps run in Spark SQL.

Each source's documents are permuted and concatenated, repeating as needed to reach its target, and the resulting
word stream is split into blocks. A hypergeometric tree distributes each source's exact block quota across shards.
The shards then take disjoint ranges of the source's permuted blocks and shuffle their documents locally.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.columns import sql_literal, aliased_columns, over_clause
from riskloom.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    deduplicate_by_doc_id,
    workspace,
)
from riskloom.llm.hypergeometric import split_among_shards
from riskloom.sources.scratch import Scratch, checkpoint_df


@dataclass(frozen=True)
class MixOptions:
    """Mix settings. The word budget is `share` times the corpus size, with at most `max_epochs` epochs per source."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 4096
    blocks_per_shard: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.share, self.max_epochs) < 0
            or min(self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "the share and epochs must not be negative, and blocks and shards not empty"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document texts.

    - `sizes`: one row per document, with `doc_id`, `source` and its `size` in words
    - `targets`: one row per source, with `source`, `source_size`, `weight` and its `target` in words
    - `draws`: one row per sampled document copy, with `shard`, `position`, `doc_id`, `epoch` and the `words` used
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, its source's `source_size` and `target`, and words `taken` across epochs."""
        sampled_words = self.draws.groupBy("doc_id").agg(
            *aliased_columns(taken="sum(words)")
        )
        joined = _join_source_targets(self.sizes, self.targets).join(
            sampled_words, "doc_id", "left"
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> MixPlan:
    """Plan a mix of `docs` by `weights` (`source`, `weight`). The plan is deterministic for any input partitioning.

    The word budget is allocated to sources by weight. Each target is capped at `max_epochs` times the source size,
    and the excess is redistributed to the other sources. Each source contributes its target, rounded down: whole
    documents, all sampled about equally often, plus a prefix of one more. A document belongs to the block in
    which it starts.

    A null source is treated as a separate source. Sources without a positive weight are excluded, and a source
    with multiple weights uses the largest. Documents without words, including null texts, are never sampled. Rows
    with a null ID are ignored, and documents are deduplicated by ID. One number per source must fit in a task.
    """
    with workspace(docs.sparkSession) as scratch:
        size_expr = f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS size"
        sizes = checkpoint_df(
            deduplicate_by_doc_id(docs, "source").selectExpr(
                "doc_id", "source", size_expr
            )
        )
        targets = checkpoint_df(_compute_source_targets(sizes, weights, options))
        num_docs, num_blocks = targets.selectExpr(
            "coalesce(sum(documents), 0)", "coalesce(sum(quota), 0)"
        ).first()
        doc_copies = _expand_epochs(
            _join_source_targets(sizes, targets), num_docs, options, scratch
        )
        shard_assignments = _assign_blocks_to_shards(
            targets.filter("quota > 0"), num_blocks, options, scratch
        )
        shuffle_window = over_clause(
            "shard", order=f"xxhash64({options.seed}, epoch, doc_id), doc_id, epoch"
        )
        draws = doc_copies.join(shard_assignments, ["source_id", "block"]).selectExpr(
            "shard",
            f"row_number() {shuffle_window} - 1 AS position",
            "doc_id",
            "epoch",
            "words",
        )
        return MixPlan(
            sizes,
            targets.select("source", "source_size", "weight", "target"),
            checkpoint_df(draws),
        )


def materialize_mix(
    docs: DataFrame, plan: MixPlan, *passthrough_cols: str
) -> DataFrame:
    """Join the plan's `draws` to their `text` and `passthrough_cols`, partitioned by shard and sorted by position."""
    prefix_expr = r"array_join(slice(split(text, r'(?<=\S)(?=\s)'), 1, int(words)), '')"
    joined = deduplicate_by_doc_id(docs, *passthrough_cols).join(
        plan.draws.join(plan.sizes.select("doc_id", "size"), "doc_id"), "doc_id"
    )
    truncated = joined.selectExpr(
        "doc_id",
        f"if(words < size, {prefix_expr}, text) AS text",
        *passthrough_cols,
        "shard",
        "position",
        "epoch",
        "words",
    )
    return truncated.repartition("shard").sortWithinPartitions("shard", "position")


def _join_source_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    source_targets = broadcast_if_small(
        targets.withColumnRenamed("source", "listed_source")
    )
    return sizes.join(source_targets, expr("source <=> listed_source")).drop(
        "listed_source"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute each source's `target`, block `quota` and zero-based `source_id`, numbering those with a quota first.

    Uses water-filling: sources reach their ceiling in order of ceiling / weight. Assuming the first k sources are
    capped gives a candidate level (words per unit of weight) for the rest; the actual level is the maximum over k.
    """
    source_weights = weights.groupBy(*aliased_columns(listed_source="source")).agg(
        *aliased_columns(listed_weight="max(double(weight))")
    )
    sources = (
        sizes.groupBy("source")
        .agg(*aliased_columns(source_size="sum(size)", documents="count(*)"))
        .join(source_weights, expr("source <=> listed_source"), "left")
        .selectExpr(
            "source",
            "source_size",
            "documents",
            "greatest(listed_weight, 0D) AS weight",
        )
        .selectExpr(
            "*",
            f"if(weight > 0, {sql_literal(float(options.max_epochs))} * source_size, 0D) AS ceiling",
        )
    )
    order_by = "ORDER BY try_divide(ceiling, weight), source"
    budget = f"{sql_literal(float(options.share))} * sum(source_size) OVER ()"
    allocated = f"sum(ceiling) OVER ({order_by}) - ceiling"
    remaining_weight = f"sum(weight) OVER ({order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return (
        sources.selectExpr(
            "*", f"try_divide({budget} - ({allocated}), {remaining_weight}) AS level"
        )
        .selectExpr("*", "least(ceiling, weight * max(level) OVER ()) AS target")
        .selectExpr("*", f"ceil(floor(target) / {options.block_words}) AS quota")
        .selectExpr(
            "*", "row_number() OVER (ORDER BY quota = 0, source) - 1 AS source_id"
        )
    )


def _with_shuffled_offsets(
    df: DataFrame,
    id_col: str,
    size_expr: str,
    num_rows: int,
    seed: int,
    scratch: Scratch,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size_expr` over a random permutation of each source's rows.

    The prefix sum is computed within hash buckets and then across buckets, so a task handles about
    sqrt(`num_rows`) rows regardless of source size.
    """
    hash_expr = f"xxhash64({seed}, source_id, {id_col})"
    bucketed = df.selectExpr(
        "*",
        f"{hash_expr} AS draw",
        f"shiftright({hash_expr}, {63 - num_rows.bit_length() // 2}) AS bucket",
    )
    bucket_totals = bucketed.groupBy("source_id", "bucket").agg(
        *aliased_columns(total=f"sum({size_expr})")
    )
    bucket_offsets = bucket_totals.selectExpr(
        "source_id",
        "bucket",
        f"sum(total) {over_clause('source_id', order='bucket')} - total AS base",
    )
    local_offset_expr = f"sum({size_expr}) {over_clause('source_id', 'bucket', order=f'draw, {id_col}')} - {size_expr}"
    joined = bucketed.join(
        broadcast_if_small(scratch.store(bucket_offsets)), ["source_id", "bucket"]
    )
    return joined.selectExpr(*df.columns, f"base + {local_offset_expr} AS offset")


def _expand_epochs(
    sizes: DataFrame, num_docs: int, options: MixOptions, scratch: Scratch
) -> DataFrame:
    """Explode each document into one row per `epoch`, with its `block` and the `words` that fit within the target."""
    eligible_docs = sizes.filter("size > 0 AND quota > 0")
    eligible_docs = eligible_docs.selectExpr(
        "doc_id", "source_id", "size", "source_size", "floor(target) AS wanted"
    )
    start_expr = "(epoch * source_size + offset)"
    return (
        _with_shuffled_offsets(
            eligible_docs, "doc_id", "size", num_docs, options.seed, scratch
        )
        .filter("offset < wanted")
        .selectExpr(
            "*",
            "explode(sequence(0, int((wanted - offset - 1) div source_size))) AS epoch",
        )
        .select(
            "doc_id",
            "source_id",
            "epoch",
            *aliased_columns(
                words=f"least(size, wanted - {start_expr})",
                block=f"{start_expr} div {options.block_words}",
            ),
        )
    )


def _assign_blocks_to_shards(
    targets: DataFrame, num_blocks: int, options: MixOptions, scratch: Scratch
) -> DataFrame:
    """Assign each `block` of each source to a `shard`."""
    root = targets.agg(
        *aliased_columns(
            quotas="sort_array(collect_list(struct(source_id, quota))).quota"
        )
    )
    slots = scratch.store(
        split_among_shards(root, num_blocks, options.blocks_per_shard, options.seed)
        .selectExpr("shard", "offsets", "posexplode(quotas) AS (source_id, quota)")
        .filter("quota > 0")
        .selectExpr("shard", "source_id", "quota", "offsets[source_id] AS first")
        .selectExpr(
            "shard", "source_id", "explode(sequence(first, first + quota - 1)) AS slot"
        )
    )
    permuted = _with_shuffled_offsets(
        slots, "slot", "1L", num_blocks, options.seed + 1, scratch
    )
    return permuted.selectExpr("source_id", "offset AS block", "shard")
