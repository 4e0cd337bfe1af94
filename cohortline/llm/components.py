"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.runtime import materialize, get_shuffle_partitions


def salt(df: DataFrame, hash_column: str) -> Column:
    """Return a salt that spreads a key's rows over as many buckets as there are shuffle partitions."""
    return F.pmod(
        F.xxhash64(hash_column), F.lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour to its edges as ``least``, salting to avoid skew from high-degree nodes."""
    salted = edges.withColumn("salt", salt(edges, "neighbour"))
    partial_mins = salted.groupBy("node", "salt").agg(F.min("neighbour").alias("least"))
    return salted.join(
        partial_mins.withColumn(
            "least", F.min("least").over(Window.partitionBy("node"))
        ),
        ["node", "salt"],
    )


def _make_edge(node: Column | str, neighbour: Column | str) -> Column:
    return F.struct(node, neighbour).cast("struct<node: long, neighbour: long>")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(
            F.array(_make_edge("node", "neighbour"), _make_edge("neighbour", "node"))
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return edges_to_larger.select(
        F.col("neighbour").alias("node"), F.least("node", "least").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), F.col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two ``long`` columns.

    Roots themselves are omitted. The edge count never grows between iterations, the number of iterations
    is roughly logarithmic in the longest path, and each iteration is materialized in the shared folder.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("neighbour"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("neighbour")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")
