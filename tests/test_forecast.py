import datetime as dt

import pandas as pd

from salesmart.plans import entrypoints, forecast


def test_next_quarter():
    assert forecast.next_quarter(dt.date(2014, 12, 31)) == (dt.date(2015, 1, 1), dt.date(2015, 3, 31))
    assert forecast.next_quarter(dt.date(2014, 5, 2)) == (dt.date(2014, 7, 1), dt.date(2014, 9, 30))


def test_model_recovers_weekday_profile_and_growth():
    days = pd.date_range("2012-01-02", periods=730, freq="D")  # two trailing years of 365 days
    profile = [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 0.5]
    revenue = [100.0 * (1.2 if i >= 365 else 1.0) * profile[d.dayofweek] for i, d in enumerate(days)]
    history = pd.DataFrame({"product_category": "Parts", "order_date": days.date, "revenue": revenue})
    out = forecast.fit_and_forecast(history, days[-1].date(), dt.date(2014, 1, 1), dt.date(2014, 1, 14))
    assert abs(out["growth_per_year"].iloc[0] - 1.2) < 0.01
    by_weekday = dict(zip(pd.to_datetime(out["forecast_date"]).dt.dayofweek, out["forecast_revenue"]))
    for wd in range(7):
        assert abs(by_weekday[wd] / by_weekday[0] - profile[wd] / profile[0]) < 0.01  # daily growth compounds
    assert by_weekday[0] > 120.0


def test_forecast_covers_next_quarter_per_category_and_beats_flat_on_holdout(spark, data_root):
    sources = f"{data_root}/sf0.01"
    t = entrypoints._tables(spark, sources)
    out = forecast.daily_sales_forecast(t["fact_sales"], t["dim_product"])
    categories = t["fact_sales"].join(t["dim_product"], "product_key").select("product_category").distinct().count()
    assert out.count() == 90 * categories
    assert tuple(out.selectExpr("min(forecast_date)", "max(forecast_date)").first()) == (dt.date(2015, 1, 1), dt.date(2015, 3, 31))
    assert out.where("forecast_revenue < 0").count() == 0
    # Held-out quarter: the planning figure is the quarter's total revenue per category.
    scores = forecast.backtest(t["fact_sales"], t["dim_product"], dt.date(2014, 12, 31)).collect()
    model = sum(r.model_total_error for r in scores)
    flat = sum(r.flat_total_error for r in scores)
    actual = sum(r.actual_total for r in scores)
    assert model < flat and model < 0.25 * actual


def test_later_lines_change_nothing_and_ended_sales_fade(spark):
    products = spark.createDataFrame([(1, "Parts"), (2, "Gear")], "product_key long, product_category string")
    parts = [(1, dt.date(2012, 1, 1) + dt.timedelta(days=i), 10.0) for i in range(1096)]
    gear = [(2, day, amount) for _, day, amount in parts if day.year < 2013]
    schema = "product_key long, order_date date, sales_amount double"

    def run(rows):
        out = forecast.daily_sales_forecast(spark.createDataFrame(rows, schema), products)
        return sorted(map(tuple, out.select("product_category", "forecast_date", "forecast_revenue").collect()))

    result = run(parts + gear)
    assert run(parts + gear + [(1, dt.date(2015, 1, 5), 9999.0)]) == result
    assert all(abs(revenue - (10 if category == "Parts" else 0)) < 0.1 for category, _, revenue in result)
