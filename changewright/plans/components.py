"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from changewright.plans.scratch import IterationCheckpoint
from changewright.plans.skew import skew_aware_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (`node`, `smaller`) edges until each points to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neighbours are aggregated to their minimum rather than collected
    into a list, and the number of edges never grows.
    """
    checkpoint = IterationCheckpoint("components")
    edges = checkpoint.save(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint.save(_small_star(_large_star(edges), measured_on=edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "smaller")
    return skew_aware_join(edges, min_neighbours, ["smaller"], "left").select(
        "node", coalesce("least", "smaller").alias("smaller")
    )


def _small_star(edges: DataFrame, measured_on: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined_df = skew_aware_join(
        edges, _min_neighbours(edges), ["node"], "inner", measured_on
    )
    is_min_neighbour = col("smaller") == col("least")
    return joined_df.select(
        when(is_min_neighbour, col("node")).otherwise(col("smaller")).alias("node"),
        col("least").alias("smaller"),
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node has either no outgoing edge, or exactly one and no incoming edge."""
    endpoints = edges.select(
        posexplode(array("smaller", "node")).alias("outgoing", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("outgoing").alias("out"), count("*").alias("degree")
    )
    return degrees.filter((col("out") > 0) & (col("degree") > 1)).isEmpty()
