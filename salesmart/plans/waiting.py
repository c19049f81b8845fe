"""How long customers take to order again, with those counted who have not done so yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates


def time_to_next_order(fact: DataFrame, as_of: dt.date | str = dt.date(2014, 12, 31)) -> DataFrame:
    """The product-limit estimate of the wait between two order days of a customer.

    Each order day starts a wait that ends on the customer's next one or is still open on ``as_of``. Per length at which
    a wait ended: waits ``at_risk`` (at least that long), ``ended``, and ``still_waiting``, the chance of a longer wait.
    """
    as_of = F.lit(dates.to_date_value(as_of))
    # A customer has at most one row per day, so even the largest one is a small window.
    days = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") <= as_of)).select("customer_key", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    waits = days.select("order_date", following.alias("next_date"))
    lengths = waits.groupBy(F.datediff(F.coalesce("next_date", as_of), "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next_date").alias("ended")
    )
    # One row per length in days from here on.
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("days")))
    rows = lengths.withColumn("at_risk", at_risk)
    longer = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("days"))
    return rows.withColumn("still_waiting", longer).where("ended > 0").select("days", "at_risk", "ended", "still_waiting")
