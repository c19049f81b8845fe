"""Profiles of the operational sources: what the load drops, repeats or refuses.

These run on the raw tables before (or beside) a load, so an operator can see
lines the extract silently drops, duplicate landing, over-long text, drifted
dimension rows, late changes and order numbers keyed twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins
from ..sources import schemas

ORPHAN_REASONS = ["no_header", "null_customer", "unknown_customer"]


def _all_reasons(spark: SparkSession, counted: DataFrame, reasons: list[str], zero_cols: list[str]) -> DataFrame:
    """Make every reason present, with 0 where nothing was counted (the list is a handful of constants)."""
    names = spark.createDataFrame([(r,) for r in reasons], "reason string")
    joined = names.join(counted, "reason", "left")
    return joined.select("reason", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_cols])


def source_orphan_lines(order_lines: DataFrame, order_headers: DataFrame, source_customers: DataFrame) -> DataFrame:
    """Distinct lines the extract drops, by the first reason that applies.

    Customers are looked up once per order, with ids that hold many orders split off.
    """
    lines = order_lines.select("sales_order_detail_id", "sales_order_id").distinct()
    headers = (
        order_headers.select("sales_order_id", "customer_id").distinct().withColumn("_has_header", F.lit(True))
    )
    known = source_customers.select(F.col("customer_id").alias("_known")).distinct()
    joined = lines.join(joins.spread_join(headers, known, "customer_id", "_known"), "sales_order_id", "left")
    reason = (
        F.when(F.col("_has_header").isNull(), F.lit("no_header"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_known").isNull(), F.lit("unknown_customer"))
    )
    counted = (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count_distinct("sales_order_detail_id").alias("lines"),
            F.count_distinct("sales_order_id").alias("orders"),
        )
    )
    return _all_reasons(order_lines.sparkSession, counted, ORPHAN_REASONS, ["lines", "orders"])


def repeat_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal), surplus and distinct first-column values, in one grouping."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    first = df.columns[0]
    return grouped.agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(first).alias("distinct_ids"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("surplus"),
        "distinct_ids",
    )


def source_repeat_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [repeat_counts(df, name) for name, df in tables.items()])


LENGTH_LIMITS = [
    ("order_headers", "sales_order_number", schemas.ORDER_NUMBER_LIMIT),
    ("order_line_updates", "sales_order_number", schemas.ORDER_NUMBER_LIMIT),
    *[("source_customers", c, n) for c, n in schemas.CUSTOMER_TEXT_LIMITS.items()],
    *[("source_products", c, n) for c, n in schemas.PRODUCT_TEXT_LIMITS.items()],
]


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows whose value exceeds the column's limit, and the longest length."""
    parts = []
    for table, column, limit in LENGTH_LIMITS:
        df = tables[table]
        # Filter first, so only violating rows are shuffled; rows equal in the first
        # column are copies, so distinct (id, value) pairs count each source row once.
        rows = df.where(F.length(column) > limit).select(df.columns[0], column).distinct()
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("violations"), F.max(F.length(column)).alias("max_length")
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations", "max_length")
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def namesake_customers(source_customers: DataFrame) -> DataFrame:
    return (
        source_customers.where(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.count_distinct("customer_id").alias("customers"), F.min("customer_id").alias("smallest_customer_id"))
        .where(F.col("customers") >= 2)
    )


DRIFT_COLUMNS = ["full_name", "email_address", "city", "country"]


def dimension_drift(customer_dim: DataFrame, source_customers: DataFrame) -> DataFrame:
    """Dimension rows whose attributes differ from the source now (NULLs equal), with the columns that differ."""
    src = source_customers.select("customer_id", *[F.col(c).alias(f"_src_{c}") for c in DRIFT_COLUMNS])
    joined = customer_dim.select("customer_key", "customer_id", *DRIFT_COLUMNS).join(src, "customer_id")
    changed = F.concat_ws(
        ",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_src_{c}")), F.lit(c)) for c in DRIFT_COLUMNS]
    )
    return (
        joined.select("customer_key", "customer_id", changed.alias("changed_columns"))
        .where(F.col("changed_columns") != "")
    )


LATE_AFTER_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def late_arriving_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per order month: lines, lines changed 30+ days after the order, and the largest lag in days."""
    lines = order_lines.select("sales_order_detail_id", "sales_order_id", "modified_ts").distinct()
    headers = order_headers.select("sales_order_id", "order_ts").distinct().where(F.col("order_ts").isNotNull())
    joined = lines.join(headers, "sales_order_id")
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("modified_ts"))
    return (
        joined.select(
            F.trunc(F.to_date("order_ts"), "month").alias("order_month"),
            lag_micros.alias("_lag"),
        )
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lag") >= LATE_AFTER_DAYS * _MICROS_PER_DAY).alias("late_lines"),
            F.floor(F.max("_lag") / F.lit(_MICROS_PER_DAY)).cast("int").alias("max_lag_days"),
        )
    )


def canonical_order_number(c) -> F.Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def order_number_variants(order_headers: DataFrame) -> DataFrame:
    """Order numbers that collide once surrounding spaces and letter case are ignored."""
    numbers = (
        order_headers.where(F.col("sales_order_number").isNotNull())
        .select("sales_order_number", "sales_order_id")
        .distinct()
    )
    return (
        numbers.withColumn("canonical_number", canonical_order_number(F.col("sales_order_number")))
        .groupBy("canonical_number")
        .agg(
            F.count_distinct("sales_order_number").alias("variants"),
            F.count_distinct("sales_order_id").alias("orders"),
        )
        .where((F.col("variants") >= 2) | (F.col("orders") >= 2))
    )
