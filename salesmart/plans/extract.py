"""Extract of order lines and the type and length checks on it.

The extract inner-joins order lines to their header and the header's customer
to the source customers, exactly as the operational query does: lines
without a header, or whose header customer is NULL or unknown, drop out.
Exact repeated rows count once; every input is projected to the columns the
extract uses before de-duplication, so the scan reads only those columns.

Join order: headers first meet the customers (headers are a third of the
lines), then lines join the surviving headers on the order id. Lines and headers
are dealt out by order id once, which serves both de-duplication and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates, money
from ..operators import joins, lookup
from ..sources import schemas

EXTRACT_COLUMNS = [f.name for f in schemas.EXTRACT.fields]
LINE_COLUMNS = ["sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price"]
HEADER_COLUMNS = ["sales_order_id", "sales_order_number", "order_ts", "customer_id"]


def lines_by_order(order_lines: DataFrame) -> DataFrame:
    """The distinct order lines, dealt out by order."""
    return order_lines.select(*LINE_COLUMNS).repartition("sales_order_id").distinct()


def with_customers(order_headers: DataFrame, source_customers: DataFrame, dim_customer: DataFrame, how: str) -> DataFrame:
    """Headers with ``_known_id``, the id of a customer that the source has, and the ``customer_key`` it has, if any."""
    known = source_customers.select(F.col("customer_id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    key_map = lookup.key_map(dim_customer, "customer_id", "customer_key").withColumnRenamed("customer_id", "_key_id")
    keyed = known.join(key_map, F.col("_known_id") == F.col("_key_id"), "left").select("_known_id", "customer_key")
    headers = order_headers.select(*HEADER_COLUMNS)
    return joins.spread_join(headers, keyed, "customer_id", "_known_id", how, right_rows=known.count())


def sales_extract(
    order_lines: DataFrame, order_headers: DataFrame, source_customers: DataFrame, dim_customer: DataFrame | None = None
) -> DataFrame:
    """One row per surviving order line, values copied as they are.

    With ``dim_customer``, each line also has its ``customer_key`` (NULL on a miss), looked up once per order.
    """
    if dim_customer is None:
        known, keys = source_customers.select(F.col("customer_id").alias("_known_id")), []
        headers = joins.spread_join(order_headers.select(*HEADER_COLUMNS), known, "customer_id", "_known_id", "left_semi")
    else:
        headers, keys = with_customers(order_headers, source_customers, dim_customer, "inner"), ["customer_key"]
    headers = headers.repartition("sales_order_id").distinct()
    joined = lines_by_order(order_lines).join(headers, "sales_order_id", "inner")
    return joined.select(
        "sales_order_detail_id",
        "sales_order_number",
        dates.as_date("order_ts").alias("order_date"),
        "customer_id",
        "product_id",
        "order_qty",
        "unit_price",
        money.line_amount().alias("sales_amount"),
        *keys,
    )


def update_extract(order_line_updates: DataFrame) -> DataFrame:
    """The later line extract in the extract layout, exact repeats once."""
    return order_line_updates.select(
        "sales_order_detail_id",
        "sales_order_number",
        "order_date",
        "customer_id",
        "product_id",
        "order_qty",
        "unit_price",
    ).distinct().withColumn("sales_amount", money.line_amount())


def with_conform_errors(extract: DataFrame) -> DataFrame:
    """Add ``error_column`` and ``bad_value``: quantity outside two bytes, or order number over 25.

    NULL values pass; when both fail the quantity is reported.
    """
    lo, hi = schemas.ORDER_QTY_RANGE
    qty = F.col("order_qty")
    qty_bad = qty.isNotNull() & ((qty < lo) | (qty > hi))
    number_bad = F.coalesce(F.length("sales_order_number") > schemas.ORDER_NUMBER_LIMIT, F.lit(False))
    return extract.withColumn(
        "error_column",
        F.when(qty_bad, F.lit("order_qty")).when(number_bad, F.lit("sales_order_number")),
    ).withColumn(
        "bad_value",
        F.when(qty_bad, qty.cast("string")).when(number_bad, F.col("sales_order_number")),
    )


def conform_rejects(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("error_column").isNotNull()).select(
        "sales_order_detail_id", "error_column", "bad_value"
    )


def conform_passed(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("error_column").isNull()).select(*EXTRACT_COLUMNS)
