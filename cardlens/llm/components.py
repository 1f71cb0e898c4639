"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.frames import checkpoint_table
from cardlens.operators.skew import skew_aware_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one from each non-root node to its component's minimum.

    Large-star and small-star steps alternate until every component is a star, which takes a
    logarithmic number of iterations in practice (Kiveris et al., 2014). Neighbours are only
    aggregated or joined with salting, so skew from high-degree nodes is handled safely.
    """
    edges = checkpoint_table(edges.distinct())
    while not _is_star_forest(edges):
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = skew_aware_join(edges, min_neighbours, "low").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        edges = checkpoint_table(large_star.distinct())
        min_neighbours = _min_neighbours(edges)
        small_star = (
            skew_aware_join(edges, min_neighbours, "high")
            .filter("low > least")
            .select("low", "least")
        )
        edges = checkpoint_table(
            min_neighbours.union(small_star).toDF("high", "low").distinct()
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return checkpoint_table(edges.groupBy("high").agg(F.min("low").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select("high", F.explode(F.array("high", "low")).alias("node"))
    is_internal_node = F.bool_or(F.col("node") == F.col("high")) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_internal_node.alias("inner"))
        .filter(F.col("inner"))
        .count()
        == 0
    )
