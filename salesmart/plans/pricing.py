"""List prices as they were on a day, and what follows from them: the price audit and the monthly statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import joins


def price_histories(product_prices: DataFrame) -> DataFrame:
    """All dated prices of each product in one row, (``product_id``, ``prices``); exact repeats once.

    A product has a few prices a year, so a row stays small, and a join to it neither drops nor doubles a sale.
    """
    dated = product_prices.where(F.col("valid_from").isNotNull())
    return dated.groupBy("product_id").agg(F.collect_set(F.struct("valid_from", "price_id", "list_price")).alias("prices"))


def price_on(prices: str, day: str) -> Column:
    """The price with the latest start up to that day; of several with one start, the one entered last."""
    return F.array_max(F.filter(prices, lambda p: p["valid_from"] <= F.col(day)))["list_price"]


def sales_price_audit(fact: DataFrame, dim_product: DataFrame, product_prices: DataFrame) -> DataFrame:
    """Every sale with the list price of its order date and the difference to what was charged."""
    products = dim_product.select("product_id", F.col("product_key").alias("_product_key"))
    priced = products.join(price_histories(product_prices), "product_id").select("_product_key", "prices")
    sales = fact.select("source_sales_order_detail_id", "order_date", "unit_price", "order_qty", "product_key")
    found = joins.spread_join(sales, priced, "product_key", "_product_key", "left").withColumn("list_price", price_on("prices", "order_date"))
    difference = F.col("order_qty") * (F.col("unit_price") - F.col("list_price"))
    return found.select(
        "source_sales_order_detail_id", "order_date", "unit_price", "list_price", difference.cast("decimal(38,4)").alias("difference")
    )


def withdrawal_reversals(fact: DataFrame, line_withdrawals: DataFrame, order_line_updates: DataFrame) -> DataFrame:
    """A reversal for each sale that the source withdrew and did not send again afterwards."""
    line, fact_line = "sales_order_detail_id", "source_sales_order_detail_id"
    withdrawn = line_withdrawals.where(F.col("withdrawn_ts").isNotNull()).groupBy(line).agg(F.max("withdrawn_ts").alias("withdrawn_ts"))
    resent = order_line_updates.join(joins.maybe_broadcast(withdrawn), line).where("extracted_ts > withdrawn_ts").select(line).distinct()
    final = withdrawn.join(resent, line, "left_anti").withColumnRenamed(line, fact_line)
    return fact.join(joins.maybe_broadcast(final), fact_line).select(
        fact_line, "order_date", "withdrawn_ts", (-F.col("order_qty")).cast("int").alias("reversal_qty"),
        (-F.col("sales_amount")).cast("decimal(19,4)").alias("reversal_amount"),
    )


def monthly_sales_statement(fact: DataFrame, reversals: DataFrame, shop_sales: DataFrame, product_prices: DataFrame) -> DataFrame:
    """Net revenue per month over all channels: orders, withdrawn sales, and shop sales at the list price of their day.

    Shop sales of a product without a price that day add to ``unpriced_units`` instead of revenue.
    """

    def month(day: str) -> Column:
        return F.trunc(day, "month").alias("sales_month")

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount).cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)"))

    sold = shop_sales.distinct().groupBy("product_id", F.to_date("sold_ts").alias("day")).agg(F.sum("quantity").alias("quantity"))
    histories = price_histories(product_prices).withColumnRenamed("product_id", "_product_id")
    shops = joins.spread_join(sold, histories, "product_id", "_product_id", "left").withColumn("price", price_on("prices", "day"))
    parts = [
        fact.groupBy(month("order_date")).agg(total(F.col("sales_amount")).alias("order_revenue")),
        reversals.groupBy(month("order_date")).agg(total(F.col("reversal_amount")).alias("withdrawn_revenue")),
        shops.groupBy(month("day")).agg(
            total(F.col("quantity") * F.col("price")).alias("shop_revenue"),
            F.sum(F.when(F.col("price").isNull(), F.col("quantity"))).alias("unpriced_units"),
        ),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    months = rows.groupBy("sales_month").agg(
        *[total(F.col(c)).alias(c) for c in ("order_revenue", "withdrawn_revenue", "shop_revenue")],
        F.coalesce(F.sum("unpriced_units"), F.lit(0)).alias("unpriced_units"),
    )
    net = F.col("order_revenue") + F.col("withdrawn_revenue") + F.col("shop_revenue")
    return months.select(
        "sales_month", "order_revenue", "withdrawn_revenue", "shop_revenue", "unpriced_units", net.cast("decimal(38,4)").alias("net_revenue")
    )
