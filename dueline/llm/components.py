"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dueline.llm.corpus import store
from dueline.operators.relational import aggregate_for_join, aggregate_by


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. The edge count never grows, the iteration count is logarithmic in
    the size of the largest component, and a node's neighbours are never collected, only reduced by
    a partial ``min`` aggregation.
    """
    edges_df = pairs_df.filter("node != other").selectExpr(
        "greatest(node, other) AS child", "least(node, other) AS parent"
    )
    edges_df = store(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)).distinct(), "edges")
    return edges_df.selectExpr("child AS node", "parent AS root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parent_df = aggregate_for_join(
        edges_df, ["child"], lowest="min(parent)"
    ).withColumnRenamed("child", "parent")
    return edges_df.join(min_parent_df, "parent", "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parent_df = aggregate_for_join(edges_df, ["child"], lowest="min(parent)")
    return edges_df.join(min_parent_df, "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        aggregate_by(endpoints_df, ["node"], loose="any(is_child) AND count(*) > 1")
        .filter("loose")
        .count()
        == 0
    )
