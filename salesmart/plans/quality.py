"""Validation checks over the published warehouse.

Each check is a small aggregate over the fact (and a dimension or the
calendar); together they are the warehouse's audit script. The calendar is
bounded by its date range and joins by broadcast; dimension joins go through
Spark's join selection, so a large dimension shuffles instead of being
shipped to every executor.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, money
from ..operators import checks, joins
from . import reports


def fact_row_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("fact_sales_count"))


def stage_row_count(stage: DataFrame) -> DataFrame:
    return stage.agg(F.count(F.lit(1)).alias("stage_count"))


def duplicate_line_surplus(fact: DataFrame) -> DataFrame:
    """Rows minus distinct non-null line ids: surplus rows, not repeated keys."""
    return fact.agg(
        (F.count(F.lit(1)) - F.count_distinct("source_sales_order_detail_id")).alias("duplicate_rows")
    )


def missing_dimension_keys(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows without a customer and without a product row; NULLs on an empty fact.

    The fact is first counted per key (one small aggregate per dimension), so
    only one row per distinct key meets the dimension, never the fact's rows.
    """

    def missing(key: str, dim: DataFrame, name: str) -> DataFrame:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        known = dim.select(F.col(key).alias("_known")).distinct()
        joined = per_key.join(known, per_key[key] == known["_known"], "left")
        return joined.agg(F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias(name))

    customers = missing("customer_key", dim_customer, "missing_customer")
    products = missing("product_key", dim_product, "missing_product")
    # Stack the two one-row results and fold them into one row (max ignores the padding NULLs).
    stacked = customers.unionByName(products, allowMissingColumns=True)
    return stacked.agg(F.max("missing_customer").alias("missing_customer"), F.max("missing_product").alias("missing_product"))


def order_date_bounds(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date"))


def amount_differs() -> Column:
    """Whether a row's stored amount differs from quantity times price; false where any of them is NULL."""
    known = F.col("order_qty").isNotNull() & F.col("unit_price").isNotNull() & F.col("sales_amount").isNotNull()
    return known & (F.col("sales_amount") != money.line_amount())


def amount_mismatch_rows(fact: DataFrame) -> DataFrame:
    """Rows whose stored amount differs from quantity times price; NULLs never qualify."""
    return fact.where(amount_differs()).select(
        "source_sales_order_detail_id",
        "sales_order_number",
        "order_qty",
        "unit_price",
        "sales_amount",
        money.line_amount().alias("recalculated_amount"),
    )


def amount_mismatches(fact: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` mismatching rows, the first by line id (a top-n, not a full sort)."""
    return amount_mismatch_rows(fact).orderBy("source_sales_order_detail_id").limit(n)


def recent_daily_sales(fact: DataFrame, as_of: dt.date | str = dt.date(2014, 12, 31), days: int = 7) -> DataFrame:
    """Sales per order date from ``as_of`` minus ``days`` on (later dates included), newest first."""
    return (
        reports.filter_recent(fact, as_of, days)
        .groupBy("order_date")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .orderBy(F.col("order_date").desc())
    )


def orphan_date_key_count(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose date key is NULL or not in the calendar."""
    cal = joins.bounded_broadcast(dim_date.select("date_key"))
    return fact.join(cal, "date_key", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))


def top_customers(fact: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the highest sales; namesakes are added together.

    Sales are summed per customer key before the dimension join, so the join
    sees one row per customer rather than one per fact line.
    """
    per_key = fact.groupBy("customer_key").agg(F.sum("sales_amount").alias("_sales"))
    joined = per_key.join(dim_customer.select("customer_key", "full_name"), "customer_key")
    totals = joined.groupBy("full_name").agg(F.sum("_sales").cast("decimal(29,4)").alias("total_sales"))
    return totals.orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("full_name").asc_nulls_first()
    ).limit(n)


def latest_sales_days(fact: DataFrame, dim_date: DataFrame, n: int = 10) -> DataFrame:
    """Sales of the ``n`` latest calendar dates with any sales, with month name and year."""
    cal = joins.bounded_broadcast(dim_date.select("date_key", "full_date", "month_name", "year"))
    per_day = (
        fact.select("date_key", "sales_amount")
        .join(cal, "date_key")
        .groupBy("full_date", "month_name", "year")
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    return per_day.orderBy(F.col("full_date").desc()).limit(n)


# ------------------------------------------------------------------ constraints
UNIQUE_KEYS = [
    ("dim_customer", "customer_key"),
    ("dim_customer", "customer_id"),
    ("dim_product", "product_key"),
    ("dim_product", "product_id"),
    ("fact_sales", "fact_sales_key"),
    ("fact_sales", "source_sales_order_detail_id"),
    ("dim_date", "date_key"),
]

REQUIRED_COLUMNS = [
    ("fact_sales", ["fact_sales_key", "source_sales_order_detail_id"]),
    ("dim_customer", ["customer_key", "customer_id", "created_at"]),
    ("dim_product", ["product_key", "product_id", "created_at"]),
]


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null value that repeats a declared key, per table and column."""
    parts = [
        checks.repeated_keys(tables[table].select(column), column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            F.col("occurrences"),
        )
        for table, column in UNIQUE_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column (every calendar column is required)."""
    required = REQUIRED_COLUMNS + [("dim_date", tables["dim_date"].columns)]
    parts = []
    for table, columns in required:
        counts = checks.null_counts(tables[table], columns)
        stacked = F.expr(
            "stack({n}, {pairs}) AS (column_name, null_count)".format(
                n=len(columns), pairs=", ".join(f"'{c}', `{c}`" for c in columns)
            )
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), stacked))
    return reduce(DataFrame.unionByName, parts)


def date_foreign_key_violations(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose non-null date key is not in the calendar (NULL keys pass)."""
    return checks.foreign_key_orphans(fact, "date_key", joins.bounded_broadcast(dim_date), "date_key").select(
        "source_sales_order_detail_id", "order_date", "date_key"
    )


def with_backfilled_date_keys(fact: DataFrame) -> DataFrame:
    """The keys a date-key backfill would write: NULL keys become the order date's key."""
    return fact.withColumn("date_key", F.coalesce(F.col("date_key"), dates.date_key("order_date")))


# ------------------------------------------------------------------ health check
CALENDAR_DAYS = 7670


def warehouse_health_check(
    fact: DataFrame,
    stage: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """The audit script as one job: one verdict row per check.

    One pass over the fact answers all checks that look at single rows or line ids;
    the dimension keys take one grouping each.
    """
    calendar = joins.bounded_broadcast(dim_date.select("date_key").distinct().withColumn("_in_calendar", F.lit(True)))
    of_fact = fact.join(calendar, "date_key", "left").agg(
        F.count(F.lit(1)).alias("fact_row_count"),
        (F.count(F.lit(1)) - F.count_distinct("source_sales_order_detail_id")).alias("duplicate_line_surplus"),
        F.count_if(amount_differs()).alias("amount_mismatches"),
        F.count_if(F.col("_in_calendar").isNull()).alias("orphan_date_key_count"),
    )
    parts = [
        of_fact,
        missing_dimension_keys(fact, dim_customer, dim_product),
        stage_row_count(stage).withColumnRenamed("stage_count", "stage_row_count"),
        dim_date.agg(F.count(F.lit(1)).alias("calendar_day_count")),
    ]
    verdicts = reduce(DataFrame.unionByName, [part.unpivot([], part.columns, "check_name", "value") for part in parts])
    rows = verdicts.withColumn("value", F.coalesce("value", F.lit(0).cast("long")))
    passed = (
        F.when(F.col("check_name") == "fact_row_count", F.col("value") > 0)
        .when(F.col("check_name") == "calendar_day_count", F.col("value") == CALENDAR_DAYS)
        .otherwise(F.col("value") == 0)
    )
    return rows.withColumn("passed", passed)
