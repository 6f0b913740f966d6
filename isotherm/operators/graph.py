"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even for long chains, and the edge count never exceeds the input's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.skew import join_facts
from isotherm.workspace import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its component."""
    src, dst = edge_list.columns
    edges = stored(
        edge_list.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("smaller")
        )
        .filter(F.col("node") != F.col("smaller"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    roots = edges.select("smaller").distinct().select("smaller", "smaller")
    return edges.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter(
        (F.col("smallest") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("smaller")).toDF("smaller", "lowest")
    )
    return (
        join_facts(edges, min_neighbours, ["smaller"], "left")
        .select("node", F.coalesce("lowest", "smaller").alias("smaller"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("smaller").alias("lowest"))
    new_src = F.when(F.col("smaller") == F.col("lowest"), F.col("node")).otherwise(
        F.col("smaller")
    )
    return (
        join_facts(edges, min_neighbours, ["node"])
        .select(new_src.alias("node"), F.col("lowest").alias("smaller"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("smaller", "node")).toDF("node", "neighbour")
