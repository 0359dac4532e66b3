"""Nearest-neighbor price baseline from comparable sales in the preceding months.

Comparables are in the same market (make and loss type) and have the nearest actual cash value (ACV). A common make has
millions of sales a month, so a full self-join is avoided. Each market is range-partitioned by ACV into equal-sized
pages. Each month's nearest sales outside a page's boundaries are replicated into it, so pages are priced independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.operators import ordered
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.sales import get_priced_sales
from lotgauge.operators.scores import get_latest_estimates, parse_scorings
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.scratch import materialize

COMPARABLES = 10
MONTHS_BACK = 3

_SALE = ("lot_nbr", "inv_dt", "lot_make_cd", "loss_type_cd", "acv", "price")
_MARKET = ("lot_make_cd", "loss_type_cd")
# Sales per page. Replication adds about twenty more for each month of history.
_PAGE = 2**14


def get_vehicle_sales(lot_fact: DataFrame) -> DataFrame:
    """Return the distinct sales of standard vehicles (lot type V) with a positive ACV and price."""
    sales = get_priced_sales(lot_fact, any_unit=True).filter(
        "lot_type_cd = 'V' AND acv > 0"
    )
    return sales.select(*_SALE, "sale_month").distinct()


def with_comparables(sales: DataFrame) -> DataFrame:
    """Add ``comparable_lots`` and ``baseline`` (ACV times their median price-to-ACV ratio) to ``get_vehicle_sales`` rows.

    Distance ties are broken by latest sale date, then by lowest lot number, ACV and price. Any extra input columns are
    passed through after the two new ones.
    """
    extra_columns = [
        column for column in sales.columns if column not in (*_SALE, "sale_month")
    ]
    has_keys = F.expr(
        " AND ".join(f"{key} IS NOT NULL" for key in (*_MARKET, "sale_month"))
    )
    sales = materialize(sales)
    paged_sales = materialize(_assign_pages(sales.filter(has_keys)))
    pages = paged_sales.withColumn("own", F.lit(True)).unionByName(
        _replicate_to_neighbor_pages(paged_sales), allowMissingColumns=True
    )
    with_neighbors = _with_nearest_candidates(pages, extra_columns).unionByName(
        sales.filter(~has_keys), allowMissingColumns=True
    )
    return with_neighbors.withColumn(
        "ratios",
        F.expr(
            "sort_array(transform(best, offer -> double(offer.price) / double(offer.acv)))"
        ),
    ).selectExpr(
        *_SALE,
        "coalesce(best.lot_nbr, array()) AS comparable_lots",
        "acv * (get(ratios, int((size(ratios) - 1) / 2)) + get(ratios, int(size(ratios) / 2))) / 2 AS baseline",
        *extra_columns,
    )


def _tiebreak_columns() -> list[Column]:
    """Return the sort columns for equidistant sales. These are also the only fields needed from a comparable."""
    return [
        (-F.unix_date("inv_dt")).alias("age"),
        F.col("lot_nbr"),
        F.col("acv"),
        F.col("price"),
    ]


def _assign_pages(sales: DataFrame) -> DataFrame:
    """Add each sale's ``page`` and its market's ``last_page``. A very frequent ACV can span several pages."""
    count_exprs = {
        "place": ordered.sum_before(F.lit(1)),
        "sales": ordered.group_sum(F.lit(1)),
    }
    ranked = ordered.scan_in_ranges(
        sales, _MARKET, [F.col("acv"), *_tiebreak_columns()], **count_exprs
    )
    return ranked.selectExpr(
        *sales.columns,
        f"place div {_PAGE} AS page",
        f"(sales - 1) div {_PAGE} AS last_page",
    )


def _replicate_to_neighbor_pages(paged_sales: DataFrame) -> DataFrame:
    """Return a copy of each sale for every other ``page`` where it may be among its month's ten nearest on that side."""
    month_keys = [*_MARKET, "sale_month"]

    def get_boundary_sales(acv_order: Column) -> DataFrame:
        """Return the first ten sales per month and page in this order, with the preceding ten's pages as ``ahead``."""
        sort_columns = [acv_order, *_tiebreak_columns()]
        rank_in_page = F.row_number().over(
            Window.partitionBy(*month_keys, "page").orderBy(*sort_columns)
        )
        boundary_sales = (
            paged_sales.filter("last_page > 0")
            .withColumn("nbr", rank_in_page)
            .filter(F.col("nbr") <= COMPARABLES)
        )
        preceding_pages = F.collect_list("page").over(
            Window.partitionBy(*month_keys)
            .orderBy(*sort_columns)
            .rowsBetween(-COMPARABLES, -1)
        )
        return boundary_sales.withColumn(
            "ahead", F.when(F.size(preceding_pages) == COMPARABLES, preceding_pages)
        )

    def replicate(
        boundary_sales: DataFrame, start_page: str, end_page: str
    ) -> DataFrame:
        to_replicate = boundary_sales.filter(f"{start_page} <= {end_page}")
        return to_replicate.selectExpr(
            *_SALE, "sale_month", f"explode(sequence({start_page}, {end_page})) AS page"
        )

    # Skip pages that are separated from this sale by ten higher-ranked sales of the same month.
    upward_replicas = replicate(
        get_boundary_sales(F.desc("acv")),
        "page + 1",
        "coalesce(array_max(ahead), last_page)",
    )
    return upward_replicas.union(
        replicate(
            get_boundary_sales(F.asc("acv")),
            "coalesce(array_min(ahead), 0)",
            "page - 1",
        )
    )


def _with_nearest_candidates(
    pages: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Return the original (``own``) sales with the ``best`` candidates for their page and month, nearest first."""
    # Each sale explodes into four rows after this shuffle, so set the partition count to prevent AQE coalescing.
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = pages.repartition(num_partitions, *_MARKET, "page")
    # A sale is a query row in its own month and a candidate in each of the next MONTHS_BACK months.
    exploded = repartitioned.withColumn(
        "months", F.expr(f"explode(sequence(if(own, 0, 1), {MONTHS_BACK}))")
    ).withColumns(
        {
            "month": F.add_months("sale_month", F.col("months")),
            "age": _tiebreak_columns()[0],
        }
    )
    partition_keys = [*_MARKET, "page", "month"]
    tiebreakers = ["months", "age", "lot_nbr", "price"]
    # Among candidates with the same ACV, only the top ten can ever be selected.
    same_acv_window = (
        Window.partitionBy(*partition_keys, "acv")
        .orderBy(*tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exploded = exploded.withColumn(
        "nbr", F.count_if(F.col("months") > 0).over(same_acv_window)
    ).filter(F.col("nbr") <= COMPARABLES)
    exploded = exploded.withColumn(
        "offer", F.when(F.col("months") > 0, F.struct(*_tiebreak_columns()))
    )

    # lag() reaches the lowest-ranked candidates of a tied ACV first, so it needs up to nine extra offsets.
    offsets = [
        *(("lag", n) for n in range(1, 2 * COMPARABLES)),
        *(("lead", n) for n in range(1, COMPARABLES + 1)),
    ]
    neighbor_window = Window.partitionBy(*partition_keys).orderBy("acv", *tiebreakers)
    neighbors = F.array(
        *(
            F.expr(f"{func}(offer, {n}) IGNORE NULLS").over(neighbor_window)
            for func, n in offsets
        )
    )
    distances_sql = "transform(array_compact(near), other -> struct(abs(other.acv - acv) AS distance, other AS offer))"
    query_rows = exploded.withColumn("near", neighbors).filter("months = 0")
    return query_rows.selectExpr(
        *_SALE,
        *extra_columns,
        f"slice(sort_array({distances_sql}), 1, {COMPARABLES}).offer AS best",
    )


def comparable_sales_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every vehicle sale from its ten most similar earlier sales, as a baseline for the AI estimate."""
    lot_fact, score_fact = scan_facts(spark, data_dir)
    # Join the estimates first, while the rows are still narrow.
    estimates = get_latest_estimates(parse_scorings(score_fact))
    return with_comparables(
        skew_aware_join(get_vehicle_sales(lot_fact), estimates, "lot_nbr", how="left")
    )
