"""The sales report's datasets.

One filtered base (fact joined to both dimensions under four optional
parameters) feeds the line-level table, both charts and the headline figures,
so every output of one report run agrees on its totals. Absent filters are
simply not added to the plan; a given date range reaches the Parquet scan as
a pushed-down filter on the bare ``order_date`` column.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..operators import joins

DEFAULT_START = dt.date(2011, 1, 1)
DEFAULT_END = dt.date(2014, 12, 31)


@dataclass(frozen=True)
class ReportParameters:
    """The report's four nullable parameters. ``-1`` as customer key also means all."""

    start_date: dt.date | str | None = DEFAULT_START
    end_date: dt.date | str | None = DEFAULT_END
    customer_key: int | None = None
    category: str | None = None


def filter_date_range(df: DataFrame, start, end, column: str = "order_date") -> DataFrame:
    """Keep ``start <= d < end + 1 day``; a NULL bound is open; NULL dates survive only without bounds."""
    start, end = dates.to_date_value(start), dates.to_date_value(end)
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) < F.lit(end + dt.timedelta(days=1)))
    return df


def filter_customer(df: DataFrame, customer_key: int | None) -> DataFrame:
    if customer_key is None or customer_key == -1:
        return df
    return df.where(F.col("customer_key") == F.lit(customer_key))


def filter_category(df: DataFrame, category: str | None) -> DataFrame:
    """Exact category match; NULL or the empty string means all categories."""
    if category is None or category == "":
        return df
    return df.where(F.col("product_category") == F.lit(category))


def filter_recent(df: DataFrame, as_of, days: int = 7, column: str = "order_date") -> DataFrame:
    as_of = dates.to_date_value(as_of)
    return df.where(F.col(column) >= F.lit(as_of - dt.timedelta(days=days)))


# ------------------------------------------------------------------ choice lists
def customer_list(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_key", "full_name").orderBy(
        F.col("full_name").asc_nulls_first(), "customer_key"
    )


def category_list(dim_product: DataFrame) -> DataFrame:
    return (
        dim_product.where(F.col("product_category").isNotNull())
        .select("product_category")
        .distinct()
        .orderBy("product_category")
    )


def customers_for_range(fact: DataFrame, dim_customer: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Customers with at least one sale in the range; namesakes stay separate."""
    in_range = filter_date_range(fact.select("customer_key", "order_date"), start, end)
    buyers = in_range.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return (
        dim_customer.select("customer_key", "full_name")
        .join(buyers, "customer_key", "left_semi")
        .orderBy(F.col("full_name").asc_nulls_first(), "customer_key")
    )


# ------------------------------------------------------------------ main dataset
def report_base(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    params: ReportParameters = ReportParameters(),
    named: bool = True,
) -> DataFrame:
    """The filtered, unsorted line-level base that every report output derives from.

    Charts and figures need no customer names; ``named=False`` leaves them out, which makes the customers a much
    smaller side of the join.
    """
    return report_lines(fact, dim_customer, dim_product, params, ("full_name",) if named else ()).select(
        "source_sales_order_detail_id",
        *(["full_name"] if named else []),
        "product_category",
        "order_date",
        "order_qty",
        "unit_price",
        "sales_amount",
        "sales_order_number",
    )


def report_lines(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    params: ReportParameters = ReportParameters(),
    customer_columns: tuple[str, ...] = ("full_name", "country"),
) -> DataFrame:
    """The report's lines with all columns of the fact, the given ones of the customer, and the category."""
    lines = filter_date_range(fact, params.start_date, params.end_date)
    lines = filter_customer(lines, params.customer_key)
    customers = dim_customer.select(F.col("customer_key").alias("_customer"), *customer_columns)
    products = dim_product.select(F.col("product_key").alias("_product"), "product_category")
    joined = joins.spread_join(lines, customers, "customer_key", "_customer", "inner")
    joined = joins.spread_join(joined, products, "product_key", "_product", "inner")
    return filter_category(joined, params.category)


def sales_overview(base: DataFrame) -> DataFrame:
    """The line-level table, ordered by order date, then customer name."""
    return base.orderBy(
        F.col("order_date").asc_nulls_first(), F.col("full_name").asc_nulls_first(), "source_sales_order_detail_id"
    )


def sales_over_time(base: DataFrame) -> DataFrame:
    return base.groupBy("order_date").agg(F.sum("sales_amount").alias("total_sales")).orderBy("order_date")


def report_by_month(base: DataFrame) -> DataFrame:
    """The sales-over-time chart at month grain; lines without a date form a row without year and month."""
    return base.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("order_qty").cast("long").alias("units"),
        F.count_distinct("sales_order_number").alias("orders"),
    )


def sales_by_category(base: DataFrame) -> DataFrame:
    return base.groupBy("product_category").agg(F.sum("sales_amount").alias("total_sales")).orderBy(
        "product_category"
    )


def category_share(base: DataFrame) -> DataFrame:
    """Each category's percentage of the filtered total, from the per-category totals only."""
    per_category = base.groupBy("product_category").agg(F.sum("sales_amount").alias("total_sales"))
    # The window runs over the per-category totals (a handful of rows), not over lines.
    overall = F.sum("total_sales").over(Window.partitionBy())
    share = F.when(
        F.col("total_sales").isNotNull() & overall.isNotNull() & (overall != 0),
        F.col("total_sales").cast("double") * 100.0 / overall.cast("double"),
    )
    return per_category.select("product_category", "total_sales", share.alias("share_percent")).orderBy(
        "product_category"
    )


def sales_kpis(base: DataFrame) -> DataFrame:
    return base.agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("order_qty").cast("long").alias("units"),
        F.count_distinct("sales_order_number").alias("orders"),
    )


SUBTOTAL_KEYS = {"by_category": "product_category", "by_country": "country", "by_year": "order_year"}


def _levels(cells: Column) -> Column:
    """Each row of the subtotals, at any of the eight levels, that one of the ``cells`` falls into."""

    def level(used: tuple[bool, ...]) -> Column:
        keys = list(zip(SUBTOTAL_KEYS.items(), used))
        flags = [F.lit(use).alias(flag) for (flag, _), use in keys]
        return F.array_distinct(
            F.transform(cells, lambda cell: F.struct(*flags, *[(F.when(F.lit(use), cell[key])).alias(key) for (_, key), use in keys]))
        )

    return F.concat(*[level(used) for used in itertools.product([True, False], repeat=len(SUBTOTAL_KEYS))])


def report_subtotals(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, params: ReportParameters = ReportParameters()
) -> DataFrame:
    """Revenue, units, orders and customers for every combination of category, country and order year.

    ``by_category``, ``by_country`` and ``by_year`` tell which of the three a row is broken down by, so a
    missing category stays apart from the total over all categories. Lines are first added up per order and
    combination. Amounts are summed up from there; orders and customers are counted once each, by the set
    of combinations that each has, so that no row is multiplied before a shuffle.
    """
    flags, keys = list(SUBTOTAL_KEYS), list(SUBTOTAL_KEYS.values())
    lines = report_lines(fact, dim_customer, dim_product, params).withColumn("order_year", F.year("order_date"))
    orders = lines.groupBy(*keys, "sales_order_number", "customer_key").agg(
        F.sum("sales_amount").alias("amount"), F.sum("order_qty").alias("qty")
    ).checkpoint()
    cell = F.struct(*keys)

    def number_of(item: str, name: str) -> DataFrame:
        cells = orders.where(F.col(item).isNotNull()).groupBy(item).agg(F.collect_set(cell).alias("cells"))
        return cells.select(F.inline(_levels(F.col("cells")))).groupBy(*flags, *keys).agg(F.count(F.lit(1)).alias(name))

    sums = orders.groupBy(*keys).agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"))
    amounts = sums.select(F.inline(_levels(F.array(cell))), "amount", "qty").groupBy(*flags, *keys).agg(
        F.sum("amount").cast("decimal(29,4)").alias("revenue"), F.sum("qty").alias("units")
    )
    # Without any line, there is no level at all; the grand total is there nevertheless.
    total = fact.sparkSession.range(1).select(*[F.lit(False).alias(flag) for flag in flags])
    figures = amounts
    for part in (number_of("sales_order_number", "orders"), number_of("customer_key", "customers"), total):
        figures = figures.unionByName(part, allowMissingColumns=True)
    return figures.groupBy(*flags, *keys).agg(
        F.max("revenue").alias("revenue"), F.max("units").alias("units"),
        *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in ("orders", "customers")],
    )


def report_previews(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Headline figures of the three preview runs: all sales, one customer, one category."""
    wholesale = (
        dim_customer.where(F.col("full_name") == "Velmoor Cycle Wholesale").agg(F.min("customer_key")).first()[0]
    )
    scenarios = {
        "all": ReportParameters(),
        "customer": ReportParameters(customer_key=wholesale if wholesale is not None else -2),
        "category": ReportParameters(category="Parts"),
    }
    parts = []
    for name, params in scenarios.items():
        base = report_base(fact, dim_customer, dim_product, params, named=False)
        parts.append(
            base.agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("sales_amount").alias("revenue"),
                F.sum("order_qty").cast("long").alias("units"),
                F.count_distinct("sales_order_number").alias("orders"),
            ).select(F.lit(name).alias("scenario"), "lines", "revenue", "units", "orders")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@dataclass
class ReportRun:
    """Everything one report run serves, all from one filtered base."""

    customers: DataFrame
    categories: DataFrame
    overview: DataFrame
    over_time: DataFrame
    by_category: DataFrame
    share: DataFrame
    kpis: DataFrame


def run_report(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, params: ReportParameters = ReportParameters()
) -> ReportRun:
    """Bind the parameters, fill the choice lists and serve the datasets from one base."""
    base = report_base(fact, dim_customer, dim_product, params)
    return ReportRun(
        customers=customers_for_range(fact, dim_customer, params.start_date, params.end_date),
        categories=category_list(dim_product),
        overview=sales_overview(base),
        over_time=sales_over_time(base),
        by_category=sales_by_category(base),
        share=category_share(base),
        kpis=sales_kpis(base),
    )


def report_parameter_cascade(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, params: ReportParameters = ReportParameters()
) -> DataFrame:
    """One summary row per served dataset of a report run: its rows and its revenue.

    The charts, shares and headline figures are summed up from one pass over the
    filtered base, by day and category, so their revenue agrees.
    """
    base = report_base(fact, dim_customer, dim_product, params, named=False)
    cells = base.groupBy("order_date", "product_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue")
    )
    days, categories = F.count_distinct(F.struct("order_date")), F.count_distinct(F.struct("product_category"))
    sizes = {
        "overview": F.coalesce(F.sum("lines"), F.lit(0)),
        "over_time": days,
        "by_category": categories,
        "share": categories,
        "kpis": F.lit(1),
    }
    totals = cells.agg(
        F.array(*[F.struct(F.lit(name).alias("dataset"), rows.cast("long").alias("rows")) for name, rows in sizes.items()]).alias("sizes"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
    served = totals.select(F.inline("sizes"), "revenue")
    choices = {
        "customers": customers_for_range(fact, dim_customer, params.start_date, params.end_date),
        "categories": category_list(dim_product),
    }
    for name, choice in choices.items():
        served = served.unionByName(
            choice.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"), allowMissingColumns=True
        )
    return served
