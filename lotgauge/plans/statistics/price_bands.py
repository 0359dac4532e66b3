"""Price bands derived by clustering sale prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.gates import SEGMENTS
from lotgauge.operators.iteration import segment_parameters
from lotgauge.operators.reshape import create_local_df
from lotgauge.operators.sales import get_priced_sales
from lotgauge.sources.scratch import materialize
from lotgauge.sources.tables import read_table

# Midpoints of the reports' fixed price buckets.
INITIAL_CENTROIDS = (250, 750, 1_750, 3_750, 7_500, 15_000, 30_000)
NUM_ITERATIONS = 20


def cluster_prices(sales: DataFrame, max_iterations: int = NUM_ITERATIONS) -> DataFrame:
    """Run k-means on ln(price) per segment. Empty clusters keep their centroids but are omitted from the result.

    Sales are pre-aggregated to counts per price, so each iteration reads only those counts.
    """
    counts = sales.groupBy("segment", "price").agg(F.count("*").alias("sales"))
    prices = materialize(counts.withColumn("x", F.expr("ln(double(price))")))
    centroids = {
        segment: [math.log(price) for price in INITIAL_CENTROIDS]
        for segment in SEGMENTS
    }
    clusters, sizes = [], None
    for _ in range(max_iterations):
        clusters = _assign_clusters(prices, centroids)
        for cluster in clusters:
            centroids[cluster.segment][cluster.band - 1] = cluster.centre
        sizes, previous_sizes = {
            (cluster.segment, cluster.band): cluster.row_count for cluster in clusters
        }, sizes
        if sizes == previous_sizes:
            break
    schema = (
        "segment string, band int, row_count bigint, min_price decimal(12,2), max_price decimal(12,2), "
        "centre_price double"
    )
    return create_local_df(
        sales.sparkSession,
        [(*cluster[:-1], math.exp(cluster.centre)) for cluster in clusters],
        schema,
    )


def _assign_clusters(prices: DataFrame, centroids: dict[str, list[float]]) -> list[Row]:
    """Aggregate sales by nearest centroid. Centroids stay sorted, and ties go to the lower cluster."""
    band_increments = (
        f"int(abs(x - c[{upper}]) < abs(x - c[{upper - 1}]))"
        for upper in range(1, len(INITIAL_CENTROIDS))
    )
    agg_exprs = (
        "sum(sales) AS row_count",
        "min(price)",
        "max(price)",
        "sum(x * sales) / sum(sales) AS centre",
    )
    return (
        prices.withColumn("c", segment_parameters(centroids))
        .groupBy("segment", F.expr(f"1 + {' + '.join(band_increments)} AS band"))
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )


def price_band_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven price bands per segment, for comparison with the reports' fixed buckets."""
    return cluster_prices(get_priced_sales(read_table(spark, data_dir, "lot_fact")))
