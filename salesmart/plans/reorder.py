"""Which customers will buy again in the coming quarter, learnt from the quarters before.

Each past quarter is an example: what a customer had bought until its eve, and
whether the customer bought in it. A logistic regression learns from the last
``QUARTERS`` of them and scores every customer on the given day. Lines after that day
are never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_OF = dt.date(2014, 9, 30)
QUARTERS = 4
FEATURES = ["recency", "tenure", "days", "days_of_year", "days_of_quarter"]


def _examples(days: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer and quarter start: the history before it, and whether the customer bought in the quarter."""
    first = F.lit(as_of + dt.timedelta(days=1))
    starts = F.array(*[F.add_months(first, -3 * back) for back in range(QUARTERS + 1)])
    dated = days.select("customer_key", "order_date", F.posexplode(starts).alias("back", "start"))
    age = F.date_diff("start", "order_date")
    past = age > 0
    next_start = F.add_months("start", 3)
    history = dated.where(F.col("order_date") < next_start).groupBy("customer_key", "back").agg(
        F.log1p(F.min(F.when(past, age))).alias("recency"),
        F.log1p(F.max(F.when(past, age))).alias("tenure"),
        F.log1p(F.count_if(past)).alias("days"),
        F.log1p(F.count_if(past & (age <= 365))).alias("days_of_year"),
        F.log1p(F.count_if(past & (age <= 91))).alias("days_of_quarter"),
        F.max((~past).cast("double")).alias("bought"),
    )
    return history.where("days > 0")


def customer_reorder_prediction(fact: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Probability of another purchase in the three months after ``as_of``, per customer with one until then.

    Without past quarters in which some customers bought again and others did not,
    every customer gets the smoothed share of those who did.
    """
    days = fact.where((F.col("order_date") <= F.lit(as_of)) & F.col("customer_key").isNotNull()).select(
        "customer_key", "order_date"
    ).distinct()
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_examples(days, as_of))
    past, present = examples.where("back > 0"), examples.where("back = 0")
    seen, bought = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("bought"), F.lit(0.0))).first()
    if not 0 < bought < seen:
        return present.select("customer_key", F.lit((bought + 1) / (seen + 2)).alias("reorder_probability"))
    model = LogisticRegression(labelCol="bought", regParam=1e-4).fit(past)
    return model.transform(present).select("customer_key", vector_to_array("probability")[1].alias("reorder_probability"))
