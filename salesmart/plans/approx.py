"""Approximate analysis at bounded memory per group.

* Distinct buying customers per month: HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation, a few KB of registers per month.
* Order-value quantiles per year: orders are summed per order number first
  (an exact, partially aggregated grouping), then ``percentile_approx`` keeps
  a Greenwald-Khanna summary per year.
* Heavy products: Spark's top-k summary (see ``operators.sketches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..operators import sketches

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 100_000


def approx_distinct_customers_monthly(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy(dates.month_start("order_date").alias("order_month"))
        .agg(F.approx_count_distinct("customer_key", rsd=DISTINCT_RSD).cast("double").alias("approx_customers"))
    )


def order_values(fact: DataFrame) -> DataFrame:
    """One row per non-null order number: its value and the year of its earliest order date."""
    return (
        fact.where(F.col("sales_order_number").isNotNull())
        .groupBy("sales_order_number")
        .agg(
            F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("order_value"),
            F.min("order_date").alias("first_date"),
        )
        .where(F.col("first_date").isNotNull())
        .select(F.year("first_date").alias("order_year"), "order_value")
    )


def approx_order_value_quantiles(fact: DataFrame) -> DataFrame:
    value = F.col("order_value").cast("double")
    return order_values(fact).groupBy("order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "order_year",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_products(fact: DataFrame, min_share: float = 0.02, max_error_share: float = 0.004) -> DataFrame:
    """Products in at least ``min_share`` of fact lines, with approximate line counts."""
    found = sketches.heavy_hitters(fact.select("product_key"), "product_key", min_share, max_error_share)
    return found.select(F.col("value").alias("product_key"), F.col("approx_count").alias("approx_lines"), "share")
