"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots have no output row, and edges with a null endpoint are ignored. The number of iterations is logarithmic in
    component size. Neighbours are only aggregated to their minimum, so high-degree nodes do not overload a task. Each
    iteration is materialized to shared storage, so executor loss requires recomputing only part of one iteration.
    """
    endpoint_columns = edge_list.columns
    directed = edge_list.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = materialize(directed).filter("node > root")
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return skew_aware_join(edges, min_roots, "root", how="left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        skew_aware_join(edges, min_roots, "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
