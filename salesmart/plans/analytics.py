"""Analytical datasets over the star: time, product, customer and geography cuts.

Every cut aggregates before anything is ranked or windowed: running totals
and year-over-year comparisons run over per-day or per-quarter totals, never
over fact rows. Distinct counts per group are planned by Spark as a two-step
aggregate (first by group and value, then by group), so one hot group (a
wholesale customer, a best-selling product) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import joins
from .profiling import canonical_order_number


def _with_calendar(fact: DataFrame, dim_date: DataFrame, *columns: str) -> DataFrame:
    cal = joins.bounded_broadcast(dim_date.select("date_key", *columns))
    return fact.join(cal, "date_key")


def monthly_sales_by_category(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    joined = _with_calendar(
        fact.select("date_key", "product_key", "sales_amount", "order_qty", "sales_order_number"),
        dim_date,
        "year",
        "month_number_of_year",
    ).join(dim_product.select("product_key", "product_category"), "product_key")
    return joined.groupBy("year", "month_number_of_year", "product_category").agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("order_qty").cast("long").alias("units"),
        F.count_distinct("sales_order_number").alias("orders"),
    )


def sales_by_country_year(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and distinct customers per country and year.

    The fact is summed per (customer key, year) first; those rows are unique
    per customer and year, so the distinct customer count becomes a plain count
    after the dimension join.
    """
    per_customer = (
        fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("_revenue"))
    )
    joined = per_customer.join(dim_customer.select("customer_key", "country"), "customer_key")
    return joined.groupBy("country", "order_year").agg(
        F.sum("_revenue").cast("decimal(29,4)").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """Pre-aggregate per product key, then attach names to the few winners."""
    per_product = fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("revenue"), F.sum("order_qty").cast("long").alias("units")
    )
    ranked = per_product.join(dim_product.select("product_key"), "product_key", "left_semi").orderBy(
        F.col("revenue").desc_nulls_last(), "product_key"
    ).limit(n)
    return ranked.join(
        dim_product.select("product_key", "english_product_name", "product_category"), "product_key"
    ).select("product_key", "english_product_name", "product_category", "revenue", "units").orderBy(
        F.col("revenue").desc_nulls_last(), "product_key"
    )


def weekend_weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    joined = _with_calendar(fact.select("date_key", "sales_amount"), dim_date, "year", "is_weekend", "full_date")
    return joined.groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
        F.count_distinct("full_date").alias("days"),
    )


def weekly_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    joined = _with_calendar(
        fact.select("date_key", "sales_amount"), dim_date, "year", "week_number_of_year", "full_date"
    )
    return joined.groupBy("year", "week_number_of_year").agg(
        F.sum("sales_amount").alias("revenue"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )


def quarterly_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per quarter against the same quarter a year earlier (a self-join of the totals)."""
    joined = _with_calendar(fact.select("date_key", "sales_amount"), dim_date, "year", "quarter")
    per_quarter = joined.groupBy("year", "quarter").agg(F.sum("sales_amount").alias("revenue"))
    previous = per_quarter.select(
        (F.col("year") + 1).cast("smallint").alias("year"), "quarter", F.col("revenue").alias("previous_revenue")
    )
    growth = F.when(
        F.col("previous_revenue").isNotNull() & F.col("revenue").isNotNull() & (F.col("previous_revenue") != 0),
        (F.col("revenue") - F.col("previous_revenue")).cast("double") * 100.0 / F.col("previous_revenue").cast("double"),
    )
    return (
        per_quarter.join(previous, ["year", "quarter"], "left")
        .select("year", "quarter", "revenue", "previous_revenue", growth.alias("growth_percent"))
        .orderBy("year", "quarter")
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("sales_order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
    )


def customers_without_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Dimension rows no fact row references; fact keys are reduced to distinct values first."""
    sold = fact.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return dim_customer.select("customer_key", "customer_id", "full_name").join(sold, "customer_key", "left_anti")


def products_without_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    sold = fact.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return dim_product.select("product_key", "product_id", "english_product_name", "product_category").join(
        sold, "product_key", "left_anti"
    )


def daily_sales_running_total(fact: DataFrame) -> DataFrame:
    """Daily revenue and its year-to-date sum; the window runs over per-day totals only."""
    daily = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0).cast("decimal(29,4)")).alias("daily_revenue"))
    )
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "order_date",
        "daily_revenue",
        F.sum("daily_revenue").over(ytd).cast("decimal(38,4)").alias("year_to_date"),
    ).orderBy("order_date")


def products_bought_together(fact: DataFrame) -> DataFrame:
    """For each pair of products sold in one order: how often, and how much more often than chance.

    Orders match by their number without surrounding white space and letter case.
    Lines are first reduced to one row per order and product, so a pair counts
    once per order; the number of pairs is bounded by the catalogue, not by the lines.
    """
    number = canonical_order_number(F.col("sales_order_number"))
    baskets = fact.select(number.alias("order"), "product_key").where("order != '' AND product_key IS NOT NULL").distinct()
    orders = fact.select(number.alias("order")).where("order != ''").agg(F.count_distinct("order").alias("orders"))
    sold = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("sold"))
    pairs = (
        baskets.select("order", F.col("product_key").alias("product_a"))
        .join(baskets.select("order", F.col("product_key").alias("product_b")), "order")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(sold.select(F.col("product_key").alias("product_a"), F.col("sold").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_key").alias("product_b"), F.col("sold").alias("orders_b")), "product_b")
        .join(F.broadcast(orders))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
