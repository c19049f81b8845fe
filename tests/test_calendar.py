import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import calendar


def test_default_calendar_size_and_weekends(spark):
    cal = calendar.build_dim_date(spark)
    row = cal.agg(F.count("*"), F.count_distinct("date_key"), F.sum(F.col("is_weekend").cast("int")),
                  F.min("full_date"), F.max("full_date"), F.max("week_number_of_year")).first()
    assert tuple(row) == (7670, 7670, 2192, dt.date(2010, 1, 1), dt.date(2030, 12, 31), 54)


def test_sunday_first_weeks_and_names(spark):
    cal = {r.full_date: r for r in calendar.build_dim_date(spark).collect()}
    cases = {
        dt.date(2010, 1, 1): (20100101, 6, "Friday", 1),
        dt.date(2010, 1, 2): (20100102, 7, "Saturday", 1),
        dt.date(2010, 1, 3): (20100103, 1, "Sunday", 2),
        dt.date(2012, 2, 29): (20120229, 4, "Wednesday", 9),
        dt.date(2012, 12, 31): (20121231, 2, "Monday", 53),
        dt.date(2028, 12, 31): (20281231, 1, "Sunday", 54),
    }
    for day, (key, weekday, name, week) in cases.items():
        r = cal[day]
        assert (r.date_key, r.day_number_of_week, r.day_name_of_week, r.week_number_of_year) == (key, weekday, name, week)
    assert cal[dt.date(2012, 2, 29)].month_name == "February"
    assert cal[dt.date(2012, 2, 29)].day_number_of_year == 60
    assert cal[dt.date(2012, 12, 31)].quarter == 4


def test_week_numbers_match_a_day_by_day_count(spark):
    rows = calendar.build_dim_date(spark, "2016-01-01", "2021-12-31").orderBy("full_date").collect()
    week, year = None, None
    for r in rows:
        if r.full_date.year != year:
            year, week = r.full_date.year, 1
        elif r.day_number_of_week == 1:
            week += 1
        assert r.week_number_of_year == week, r.full_date


def test_reversed_bounds_emit_the_start_only(spark):
    rows = calendar.build_dim_date(spark, "2020-05-01", "2020-04-01").collect()
    assert [r.full_date for r in rows] == [dt.date(2020, 5, 1)]


def test_calendar_coverage(spark):
    row = calendar.calendar_coverage(calendar.build_dim_date(spark, "2020-01-01", "2020-12-31")).first()
    assert tuple(row) == (dt.date(2020, 1, 1), dt.date(2020, 12, 31), 366)
