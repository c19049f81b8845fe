"""Every audit check catches a planted fault and handles an empty fact."""

import datetime as dt
from decimal import Decimal

from salesmart.plans import calendar, quality, reports
from salesmart.sources import schemas

D = dt.date(2012, 3, 4)
CREATED = dt.datetime(2011, 1, 1)


def row(key, line, date=D, date_key="auto", ckey=1, pkey=1, qty=2, price="5", amount="auto", number=None):
    dk = (date.year * 10000 + date.month * 100 + date.day if date else None) if date_key == "auto" else date_key
    p = None if price is None else Decimal(price)
    a = (None if qty is None or p is None else qty * p) if amount == "auto" else (None if amount is None else Decimal(amount))
    return (key, line, number or f"SO{line}", date, dk, ckey, pkey, qty, p, a)


def frames(spark, rows):
    # Made-up dimension rows for the test, including namesakes and odd categories.
    fact = spark.createDataFrame(rows, schemas.FACT_SALES)
    customers = spark.createDataFrame(
        [(1, 100, "Ann Example", None, None, "Utopia", CREATED), (2, 101, "Ann Example", None, None, "UTOPIA", CREATED)],
        schemas.DIM_CUSTOMER,
    )
    products = spark.createDataFrame(
        [(1, 200, "Widget", None, "Parts", CREATED), (2, 201, "Gadget", None, None, CREATED), (3, 202, "Gizmo", None, "", CREATED)],
        schemas.DIM_PRODUCT,
    )
    return fact, customers, products, calendar.build_dim_date(spark)


DAMAGED = [
    row(1, 1),
    row(2, 1),  # repeated line id
    row(3, 3, ckey=None),  # NULL customer key
    row(4, 4, pkey=99),  # orphan product key
    row(5, 5, amount="11"),  # shifted amount
    row(6, 6, date=None),  # NULL date and key
    row(7, 7, date_key=19000101),  # key not in the calendar
    row(8, 8, qty=None),  # NULL quantity never mismatches
]


def test_checks_catch_planted_faults(spark):
    fact, customers, products, cal = frames(spark, DAMAGED)
    assert quality.fact_row_count(fact).first()[0] == 8
    assert quality.duplicate_line_surplus(fact).first()[0] == 1
    assert tuple(quality.missing_dimension_keys(fact, customers, products).first()) == (1, 1)
    assert quality.orphan_date_key_count(fact, cal).first()[0] == 2
    mism = quality.amount_mismatches(fact).collect()
    assert [(r.source_sales_order_detail_id, r.recalculated_amount) for r in mism] == [(5, Decimal("10.0000"))]
    assert [r.date_key for r in quality.date_foreign_key_violations(fact, cal).collect()] == [19000101]
    health = {r.check_name: (r.value, r.passed) for r in quality.warehouse_health_check(
        fact, spark.createDataFrame([], schemas.STAGE), customers, products, cal).collect()}
    assert health["duplicate_line_surplus"] == (1, False)
    assert health["amount_mismatches"] == (1, False)
    assert health["calendar_day_count"] == (7670, True)
    assert health["fact_row_count"] == (8, True)
    tables = {"fact_sales": fact, "dim_customer": customers, "dim_product": products, "dim_date": cal}
    violations = {(r.table_name, r.column_name, r.key_value): r.occurrences for r in quality.unique_key_violations(tables).collect()}
    assert violations == {("fact_sales", "source_sales_order_detail_id", "1"): 2}


def test_empty_fact(spark):
    fact, customers, products, cal = frames(spark, [])
    assert quality.fact_row_count(fact).first()[0] == 0
    assert quality.duplicate_line_surplus(fact).first()[0] == 0
    assert quality.orphan_date_key_count(fact, cal).first()[0] == 0
    assert tuple(quality.missing_dimension_keys(fact, customers, products).first()) == (None, None)
    assert tuple(quality.order_date_bounds(fact).first()) == (None, None)


def test_recent_window_is_eight_days_plus_later(spark):
    as_of = dt.date(2014, 12, 31)
    rows = [row(i, i, date=as_of + dt.timedelta(days=d)) for i, d in enumerate([-8, -7, 0, 1], start=1)]
    fact, *_ = frames(spark, rows)
    days = [r.order_date for r in quality.recent_daily_sales(fact, as_of).collect()]
    assert days == [dt.date(2015, 1, 1), dt.date(2014, 12, 31), dt.date(2014, 12, 24)]


def test_top_customers_adds_namesakes_and_orders_ties(spark):
    rows = [row(1, 1, ckey=1, amount="10"), row(2, 2, ckey=2, amount="15"), row(3, 3, ckey=None, amount="99")]
    fact, customers, *_ = frames(spark, rows)
    assert [tuple(r) for r in quality.top_customers(fact, customers).collect()] == [("Ann Example", Decimal("25.0000"))]


def test_report_filters(spark):
    end = dt.date(2014, 12, 31)
    rows = [
        row(1, 1, date=end, pkey=1),
        row(2, 2, date=end + dt.timedelta(days=1), pkey=1),
        row(3, 3, date=dt.date(2011, 1, 1), pkey=2, ckey=2),
        row(4, 4, date=None, pkey=3),
    ]
    fact, customers, products, _ = frames(spark, rows)
    base = reports.report_base(fact, customers, products)
    assert sorted(r.source_sales_order_detail_id for r in base.collect()) == [1, 3]
    open_base = reports.report_base(fact, customers, products, reports.ReportParameters(None, None))
    assert sorted(r.source_sales_order_detail_id for r in open_base.collect()) == [1, 2, 3, 4]
    blank = reports.report_base(fact, customers, products, reports.ReportParameters(category=""))
    assert blank.count() == 2
    parts = reports.report_base(fact, customers, products, reports.ReportParameters(category="Parts"))
    assert parts.count() == 1
    by_customer = reports.report_base(fact, customers, products, reports.ReportParameters(customer_key=2))
    assert [r.source_sales_order_detail_id for r in by_customer.collect()] == [3]
    assert reports.report_base(fact, customers, products, reports.ReportParameters(customer_key=-1)).count() == 2
    groups = {r.product_category: r.total_sales for r in reports.sales_by_category(open_base).collect()}
    assert set(groups) == {"Parts", None, ""}
    shares = {r.product_category: r.share_percent for r in reports.category_share(open_base).collect()}
    assert abs(sum(v for v in shares.values() if v is not None) - 100.0) < 1e-9
    assert [r.product_category for r in reports.category_list(products).collect()] == ["", "Parts"]
    kpis = reports.sales_kpis(base).first()
    over_time = sum(r.total_sales for r in reports.sales_over_time(base).collect())
    assert kpis.revenue == over_time and kpis.units == 4 and kpis.orders == 2
    names = reports.customers_for_range(fact, customers).collect()
    assert sorted(r.customer_key for r in names) == [1, 2]


def test_latest_sales_days_are_the_ten_latest_with_sales(spark):
    # Twelve made-up sales days, every other day across a year's end; one has two lines, one line has no calendar day.
    days = [dt.date(2012, 12, 20) + dt.timedelta(days=2 * i) for i in range(12)]
    rows = [row(i, i, date=day, amount=str(i)) for i, day in enumerate(days, start=1)]
    rows += [row(13, 13, date=days[-1], amount="100"), row(14, 14, date=dt.date(2040, 1, 1)), row(15, 15, date=None)]
    fact, _, _, cal = frames(spark, rows)
    found = [tuple(r) for r in quality.latest_sales_days(fact, cal).collect()]
    assert [r[0] for r in found] == days[:1:-1]
    assert found[0] == (dt.date(2013, 1, 11), "January", 2013, Decimal("112.0000"))
    assert found[-1] == (dt.date(2012, 12, 24), "December", 2012, Decimal("3.0000"))


def test_report_datasets_on_made_up_lines(spark):
    day, later = dt.date(2012, 3, 4), dt.date(2012, 5, 1)
    rows = [
        row(1, 1, date=later, pkey=1, ckey=2, amount="30", number="SO1"),
        row(2, 2, date=day, pkey=1, ckey=2, amount="10", number="SO2"),
        row(3, 3, date=day, pkey=2, ckey=1, amount="60", number="SO2", qty=3),
        row(4, 4, date=day, pkey=99, amount="5"),  # no such product: not in the report
    ]
    fact, _, products, _ = frames(spark, rows)
    customers = spark.createDataFrame(
        [(1, 100, "Zoe Example", None, None, None, CREATED), (2, 101, "Velmoor Cycle Wholesale", None, None, None, CREATED),
         (3, 102, None, None, None, None, CREATED)],
        schemas.DIM_CUSTOMER,
    )
    assert tuple(quality.order_date_bounds(fact).first()) == (day, later)
    assert [r.customer_key for r in reports.customer_list(customers).collect()] == [3, 2, 1]
    base = reports.report_base(fact, customers, products)
    assert [r.source_sales_order_detail_id for r in reports.sales_overview(base).collect()] == [2, 3, 1]
    assert [tuple(r) for r in reports.sales_over_time(base).collect()] == [(day, Decimal(70)), (later, Decimal(30))]
    assert [tuple(r) for r in reports.category_share(base).collect()] == [(None, Decimal(60), 60.0), ("Parts", Decimal(40), 40.0)]
    assert sorted(map(tuple, reports.report_by_month(base).collect())) == [(2012, 3, Decimal(70), 5, 1), (2012, 5, Decimal(30), 2, 1)]
    assert {tuple(r) for r in reports.report_previews(fact, customers, products).collect()} == {
        ("all", 3, Decimal(100), 7, 2), ("customer", 2, Decimal(40), 4, 2), ("category", 2, Decimal(40), 4, 2),
    }


def test_figures_join_customers_without_their_names(spark, monkeypatch):
    fact, customers, products, _ = frames(spark, [row(1, 1, pkey=1), row(2, 2, pkey=2, ckey=2)])
    joined, join = [], reports.joins.spread_join

    def noted(left, right, *args, **options):
        joined.append(right.columns)
        return join(left, right, *args, **options)

    monkeypatch.setattr(reports.joins, "spread_join", noted)
    open_range = reports.ReportParameters(None, None)
    figures = reports.sales_kpis(reports.report_base(fact, customers, products, open_range, named=False)).first()
    assert joined[0] == ["_customer"]
    assert figures == reports.sales_kpis(reports.report_base(fact, customers, products, open_range)).first()
