"""Daily revenue forecast per product category for the quarter after a given day.

The fact is first reduced to one row per (category, day), so the model sees
at most a few thousand rows per category whatever the fact's size. Each
category is then fitted in its own task (``applyInPandas``) over every day from
its first sale to the given day; days without sales count as 0, so a category
that stopped selling is forecast near 0:

* level: mean daily revenue over the last 365 days;
* weekday profile: each weekday's mean relative to the mean, over all years;
* growth: the yearly factor that fits the revenue of all whole years best,
  compounded from the middle of the last year to each forecast day.

forecast(day) = level x profile(weekday) x growth ** years_since_mid_window.
``backtest`` measures it on a held-out quarter.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_SCHEMA = (
    "product_category string, forecast_date date, forecast_revenue double, "
    "level double, growth_per_year double, history_days int"
)
WINDOW_DAYS = 365
#: The last day of the report's standard period.
AS_OF = dt.date(2014, 12, 31)


def daily_category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("order_date").isNotNull())
        .select("product_key", "order_date", "sales_amount")
        .join(dim_product.select("product_key", "product_category"), "product_key")
        .groupBy("product_category", "order_date")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("revenue"))
    )


def next_quarter(last_day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter after the one holding ``last_day``."""
    q_start_month = 3 * ((last_day.month - 1) // 3) + 1
    year, month = last_day.year, q_start_month + 3
    if month > 12:
        year, month = year + 1, month - 12
    start = dt.date(year, month, 1)
    end_month, end_year = month + 3, year
    if end_month > 12:
        end_year, end_month = year + 1, end_month - 12
    return start, dt.date(end_year, end_month, 1) - dt.timedelta(days=1)


def fit_and_forecast(history: pd.DataFrame, as_of: dt.date, start: dt.date, end: dt.date) -> pd.DataFrame:
    """Fit one category's daily series up to ``as_of`` (level, weekday profile, growth) and forecast start..end."""
    category = history["product_category"].iloc[0]
    series = history.set_index(pd.to_datetime(history["order_date"]))["revenue"].astype(float).sort_index()
    full = pd.date_range(series.index.min(), pd.Timestamp(as_of), freq="D")
    series = series.reindex(full, fill_value=0.0)
    recent = series.iloc[-WINDOW_DAYS:]
    level = float(recent.mean())
    profile = series.groupby(series.index.dayofweek).mean() / series.mean() if level > 0 else pd.Series(dtype=float)
    whole_years = len(series) // WINDOW_DAYS
    totals = series.iloc[len(series) - whole_years * WINDOW_DAYS :].to_numpy().reshape(whole_years, WINDOW_DAYS).sum(axis=1)
    sold = np.flatnonzero(totals > 0)
    growth = float(np.exp(np.polyfit(sold, np.log(totals[sold]), 1)[0])) if len(sold) > 1 else 1.0
    middle = recent.index[0] + (recent.index[-1] - recent.index[0]) / 2
    horizon = pd.date_range(pd.Timestamp(start), pd.Timestamp(end), freq="D")
    years = ((horizon - middle).days.to_numpy(dtype=float)) / 365.0
    weekday = profile.reindex(horizon.dayofweek).fillna(1.0).to_numpy()
    return pd.DataFrame(
        {
            "product_category": category,
            "forecast_date": horizon.date,
            "forecast_revenue": level * weekday * np.power(growth, years),
            "level": level,
            "growth_per_year": growth,
            "history_days": len(full),
        }
    )


def daily_sales_forecast(fact: DataFrame, dim_product: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Forecast the calendar quarter after the one that holds ``as_of``; later lines have no say."""
    start, end = next_quarter(as_of)
    history = daily_category_revenue(fact.where(F.col("order_date") <= F.lit(as_of)), dim_product)
    return history.groupBy("product_category").applyInPandas(
        lambda pdf: fit_and_forecast(pdf, as_of, start, end), FORECAST_SCHEMA
    )


def backtest(fact: DataFrame, dim_product: DataFrame, holdout_end: dt.date) -> DataFrame:
    """Fit on the history before the quarter ending ``holdout_end``, compare with what happened.

    Returns per category the actual quarter total, the absolute error of the
    forecast quarter total and of a flat forecast at the history's mean daily
    revenue, and both forecasts' mean absolute daily errors.
    """
    q_start = dt.date(holdout_end.year, 3 * ((holdout_end.month - 1) // 3) + 1, 1)
    train_end = q_start - dt.timedelta(days=1)
    daily = daily_category_revenue(fact, dim_product)
    forecast = daily_sales_forecast(fact.where(F.col("order_date") <= F.lit(train_end)), dim_product, train_end)
    actual = daily.where((F.col("order_date") >= F.lit(q_start)) & (F.col("order_date") <= F.lit(holdout_end)))
    means = daily.where(F.col("order_date") <= F.lit(train_end)).groupBy("product_category").agg(
        (F.sum("revenue") / (F.datediff(F.max("order_date"), F.min("order_date")) + 1)).alias("flat")
    )
    joined = (
        forecast.join(
            actual.withColumnRenamed("order_date", "forecast_date"), ["product_category", "forecast_date"], "left"
        )
        .join(means, "product_category")
        .withColumn("actual", F.coalesce(F.col("revenue"), F.lit(0.0)))
    )
    return joined.groupBy("product_category").agg(
        F.sum("actual").alias("actual_total"),
        F.abs(F.sum("forecast_revenue") - F.sum("actual")).alias("model_total_error"),
        F.abs(F.sum("flat") - F.sum("actual")).alias("flat_total_error"),
        F.avg(F.abs(F.col("forecast_revenue") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mae"),
    )
