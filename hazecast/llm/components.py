"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from hazecast.llm.joins import salted_join
from hazecast.session import stage_with


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edge_list`` has two columns of node ids. Self-loops and edges with a null endpoint are ignored.

    A node's parent is its smallest neighbour with a lower id. Each iteration connects nodes to
    their grandparents and moves all other edges to their endpoints' parents, halving path lengths
    until every component is a star graph. Each iteration is materialized to shared storage, and
    the joins are salted to handle skew from high-degree nodes.
    """
    src, dst = (col(name) for name in edge_list.columns)
    oriented = edge_list.where(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges, metrics = stage_with(oriented.distinct(), moved=count("*"))
    while metrics["moved"]:
        edges, metrics = stage_with(
            _contract_edges(edges.select("high", "low")), moved=count_if("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(
        F.min("low").alias("parent"), count("*").alias("count")
    )
    high_parents = parents.select("high", col("parent").alias("high_parent"))
    low_parents = parents.select(
        col("high").alias("low"), col("parent").alias("low_parent")
    )
    joined = salted_join(edges, low_parents, ["low"], spread=["high"])
    joined = salted_join(joined, high_parents, ["high"], spread=["low"], counts=parents)

    is_parent_edge = col("low") == col("high_parent")
    src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    dst = coalesce("low_parent", "low")
    return (
        joined.where(src != dst)
        .groupBy(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .agg(bool_or(~is_parent_edge | col("low_parent").isNotNull()).alias("moved"))
    )
