"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.sources.scratch import Scratch


def find_connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` to the smallest node in its component, `root`. The roots themselves are omitted.

    Input edges must satisfy `node` > `root`. Each step computes a per-node minimum with map-side aggregation,
    materializes it and joins it back, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    links = scratch.store(links.distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            parents = scratch.store(
                links.groupBy("node").agg(*aliased_columns(parent="min(root)"))
            )
            previous_links = links
            links = scratch.store(step(links, parents).distinct())
            scratch.release(previous_links, parents)
    return links


def _large_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    with_grandparent = links.join(
        parents.withColumnRenamed("node", "root"), "root", "left"
    )
    return with_grandparent.selectExpr("node", "coalesce(parent, root) AS root")


def _small_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return links.join(parents, "node").selectExpr(
        "if(root = parent, node, root) AS node", "parent AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either only a root, or a leaf with exactly one edge."""
    endpoints = links.selectExpr(
        "inline(array(struct(node, true AS is_leaf), struct(root AS node, false AS is_leaf)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(unsettled="max(is_leaf) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
