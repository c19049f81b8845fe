"""What the loads did to revenue: against the sources, and against figures already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import extract, load

WIDE_MONEY = "decimal(38,4)"


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(WIDE_MONEY)


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue per order month in two versions of the fact, with the difference split by cause.

    A line gives its old amount to its old month and its new amount to its new
    month. Lines are new, moved to another month, or corrected within their month.
    The merge never removes a line, so these three explain the whole difference.
    """

    def side(fact: DataFrame, name: str) -> DataFrame:
        month, amount = F.trunc("order_date", "month"), F.coalesce("sales_amount", F.lit(0).cast("decimal(19,4)"))
        return fact.select(load.KEY, F.struct(month.alias("month"), amount.alias("amount")).alias(name))

    lines = side(before, "old").join(side(after, "new"), load.KEY, "full_outer")
    # Amounts are added up by old and new month first, so that only these few sums are told apart by cause.
    moves = lines.groupBy(
        F.col("old").isNull().alias("added"), F.col("old.month").alias("old_month"), F.col("new.month").alias("new_month")
    ).agg(F.sum("old.amount").alias("old"), F.sum("new.amount").alias("new"))
    old, new, zero, added = F.col("old"), F.col("new"), F.lit(0), F.col("added")
    stayed = F.col("old_month").eqNullSafe(F.col("new_month")) & ~added

    def entry(month: str, **amounts: Column) -> Column:
        names = ("revenue_before", "revenue_after", "from_new_lines", "from_moved_lines", "from_corrected_lines")
        return F.struct(F.col(month).alias("order_month"), *[amounts.get(n, zero).cast(WIDE_MONEY).alias(n) for n in names])

    taken = entry("old_month", revenue_before=old, from_moved_lines=F.when(stayed, zero).otherwise(-old))
    given = entry(
        "new_month",
        revenue_after=new,
        from_new_lines=F.when(added, new).otherwise(zero),
        from_moved_lines=F.when(added | stayed, zero).otherwise(new),
        from_corrected_lines=F.when(stayed, new - old).otherwise(zero),
    )
    entries = moves.select(F.inline(F.when(added, F.array(given)).otherwise(F.array(taken, given))))
    return entries.groupBy("order_month").agg(*[_total(F.col(c)).alias(c) for c in entries.columns[1:]])


def source_to_fact_reconciliation(
    order_lines: DataFrame,
    order_headers: DataFrame,
    source_customers: DataFrame,
    order_line_updates: DataFrame,
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Lines and revenue of the sources by what became of them in the fact, and why.

    A line that was sent again counts as last sent. Each line has the first reason
    for which the load leaves it out, if any; the fact may still hold it as first loaded.
    """
    line = "sales_order_detail_id"
    headers = extract.with_customers(order_headers, source_customers, dim_customer, "left").withColumn("_header", F.lit(True))
    orphan = (
        F.when(F.col("_header").isNull(), "no_header")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_known_id").isNull(), "unknown_customer")
    )
    first_sent = extract.lines_by_order(order_lines).join(
        headers.repartition("sales_order_id").distinct(), "sales_order_id", "left"
    ).withColumns({"order_date": F.to_date("order_ts"), "orphan": orphan})
    updates = extract.update_extract(order_line_updates).withColumn("orphan", F.lit(None).cast("string"))
    held = fact.select(F.col(load.KEY).alias("_held"), F.col("sales_amount").alias("_amount"))

    def with_reason(sent: DataFrame) -> DataFrame:
        """Line id, reason and source amount, which is all that has to meet the fact."""
        routed = load.with_calendar_check(load.route_lines(sent, dim_customer, dim_product), dim_date)
        refused = (
            F.when(F.col("error_column") == "order_qty", "order_qty_range")
            .when(F.col("error_column") == "sales_order_number", "order_number_length")
            .when(F.col("route") != load.ROUTE_STAGED, F.col("route"))
            .when(~F.col("date_in_calendar"), "date_not_in_calendar")
        )
        amount = F.col("order_qty") * F.col("unit_price")
        return routed.select(line, F.coalesce("orphan", refused).alias("reason"), amount.alias("_source"))

    def with_fact(lines: DataFrame) -> DataFrame:
        return lines.join(held, F.col(line) == F.col("_held"), "left")

    replaced = order_line_updates.select(line)
    lines = with_fact(with_reason(first_sent).join(replaced, line, "left_anti")).unionByName(with_fact(with_reason(updates)))
    outcome = F.when(F.col("reason").isNull(), "loaded").when(F.col("_held").isNotNull(), "outdated").otherwise("missing")
    return lines.groupBy(outcome.alias("outcome"), "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        _total(F.col("_source")).alias("source_amount"),
        _total(F.col("_amount")).alias("fact_amount"),
    )
