"""The calendar dimension: one row per day with its twelve attributes.

The day series is ``spark.range`` over the day count (never a recursive
query), so it is generated in parallel and its size is known from the bounds
alone; joins may broadcast it without measuring it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates

DEFAULT_START = dt.date(2010, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """``start``, then one day more until ``end``; ``start`` alone if it is after ``end``."""
    days = max((end - start).days, 0)
    return spark.range(days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def build_dim_date(
    spark: SparkSession, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END
) -> DataFrame:
    start = dates.to_date_value(start)
    end = dates.to_date_value(end)
    d = F.col("full_date")
    return date_series(spark, start, end).select(
        dates.date_key(d).alias("date_key"),
        d.alias("full_date"),
        dates.weekday_number(d).cast("tinyint").alias("day_number_of_week"),
        dates.weekday_name(d).alias("day_name_of_week"),
        F.dayofmonth(d).cast("tinyint").alias("day_number_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_number_of_year"),
        dates.week_number(d).cast("tinyint").alias("week_number_of_year"),
        dates.month_name(d).alias("month_name"),
        F.month(d).cast("tinyint").alias("month_number_of_year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        dates.is_weekend(d).alias("is_weekend"),
    )


def calendar_coverage(dim_date: DataFrame) -> DataFrame:
    """First date, last date and number of days of the calendar."""
    return dim_date.agg(
        F.min("full_date").alias("min_date"),
        F.max("full_date").alias("max_date"),
        F.count(F.lit(1)).alias("total_rows"),
    )
