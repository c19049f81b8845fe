import datetime as dt
from decimal import Decimal

from salesmart.plans import dimensions, extract
from salesmart.sources import schemas

NOW = dt.datetime(2015, 1, 10, 8, 30, 0)
TS = dt.datetime(2014, 1, 1)


def test_extract_joins_dedups_and_derives(spark):
    # Made-up source rows for the test, with copies, a padded lower-case number and missing links.
    lines = spark.createDataFrame(
        [
            (1, 10, 700, 2, Decimal("1.2500"), Decimal(0), None, TS),
            (1, 10, 700, 2, Decimal("1.2500"), Decimal(0), None, TS),  # exact copy
            (2, 11, 700, None, Decimal("3.0000"), Decimal(0), None, TS),
            (3, 12, 700, 1, Decimal("1.0000"), Decimal(0), None, TS),  # no header
            (4, 13, 700, 1, Decimal("1.0000"), Decimal(0), None, TS),  # header with NULL customer
            (5, 14, 700, 1, Decimal("1.0000"), Decimal(0), None, TS),  # unknown customer
        ],
        schemas.ORDER_LINES,
    )
    headers = spark.createDataFrame(
        [
            (10, " so10", dt.datetime(2013, 2, 3, 15, 30), 1, 5, True, TS),
            (10, " so10", dt.datetime(2013, 2, 3, 15, 30), 1, 5, True, TS),
            (11, "SO11", None, 1, 5, True, TS),
            (13, "SO13", TS, None, 5, True, TS),
            (14, "SO14", TS, 9, 5, True, TS),
        ],
        schemas.ORDER_HEADERS,
    )
    customers = spark.createDataFrame([(1, "A", None, None, None, TS)], schemas.SOURCE_CUSTOMERS)
    rows = {r.sales_order_detail_id: r for r in extract.sales_extract(lines, headers, customers).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].sales_order_number == " so10" and rows[1].order_date == dt.date(2013, 2, 3)
    assert rows[1].sales_amount == Decimal("2.5000")
    assert rows[2].order_date is None and rows[2].sales_amount is None


def test_conform_reports_quantity_first(spark):
    rows = [
        (1, "X" * 26, None, 1, 1, 40000, Decimal(1), None),
        (2, "X" * 26, None, 1, 1, 1, Decimal(1), None),
        (3, "X" * 25, None, 1, 1, -32768, Decimal(1), None),
        (4, None, None, 1, 1, None, None, None),
        (5, "é" * 25, None, 1, 1, 32768, Decimal(1), None),
    ]
    df = spark.createDataFrame(rows, schemas.EXTRACT)
    flagged = extract.with_conform_errors(df)
    rejects = sorted(tuple(r) for r in extract.conform_rejects(flagged).collect())
    assert rejects == [(1, "order_qty", "40000"), (2, "sales_order_number", "X" * 26), (5, "order_qty", "32768")]
    assert sorted(r.sales_order_detail_id for r in extract.conform_passed(flagged).collect()) == [3, 4]


def test_customer_dimension_inserts_only_new_fitting_ids(spark):
    # Made-up customers for the test, including over-long and padded text.
    existing = spark.createDataFrame(
        [(5, 100, "Old Name", None, None, None, TS), (9, 100, "Old Name", None, None, None, TS), (7, 101, "B", None, None, None, TS)],
        schemas.DIM_CUSTOMER,
    )
    source = spark.createDataFrame(
        [
            (100, "New Name", None, None, None, TS),  # known id: not touched
            (104, "  Padded  ", "X@EXAMPLE.TEST", None, "", TS),
            (102, "C" * 201, None, None, None, TS),  # too long: set aside
            (103, "D", None, "c" * 100, None, TS),
        ],
        schemas.SOURCE_CUSTOMERS,
    )
    loaded = dimensions.load_customer_dimension(existing, source, NOW)
    dim = {r.customer_key: r for r in loaded.dimension.collect()}
    assert sorted(dim) == [5, 7, 9, 10, 11]
    assert (dim[10].customer_id, dim[11].customer_id) == (103, 104)
    assert dim[11].full_name == "  Padded  " and dim[11].email_address == "X@EXAMPLE.TEST" and dim[11].country == ""
    assert dim[10].created_at == NOW and dim[5].created_at == TS and dim[5].full_name == "Old Name"
    assert [r.customer_id for r in loaded.set_aside.collect()] == [102]
    assert [(r.customer_id, r.occurrences) for r in loaded.repeated_ids.collect()] == [(100, 2)]
    again = dimensions.load_customer_dimension(loaded.dimension, source, NOW)
    assert again.inserted.count() == 0


def test_product_dimension_keeps_text_exactly(spark):
    # Made-up catalogue rows for the test, with case and space variants.
    source = spark.createDataFrame(
        [
            (900, "N1", "Bolt", "Sub", "Parts", None, TS),
            (800, "N2", "Nut  ", None, "parts", None, TS),
            (850, "N3", "Cog", "Sub", "Parts ", None, TS),
            (700, "N4", "Long" * 60, "Sub", "", None, TS),
        ],
        schemas.SOURCE_PRODUCTS,
    )
    empty = spark.createDataFrame([], schemas.DIM_PRODUCT)
    loaded = dimensions.load_product_dimension(empty, source, NOW)
    rows = sorted(tuple(r)[:5] for r in loaded.dimension.collect())
    assert rows == [(1, 800, "Nut  ", None, "parts"), (2, 850, "Cog", "Sub", "Parts "), (3, 900, "Bolt", "Sub", "Parts")]
    assert [r.product_id for r in loaded.set_aside.collect()] == [700]


def test_extract_shuffles_lines_once_and_looks_customers_up_per_order(spark):
    # Made-up source rows for the test.
    lines = spark.createDataFrame([(n, n // 2, 700, 1, Decimal(1), Decimal(0), None, TS) for n in (2, 2, 3, 4, 6)], schemas.ORDER_LINES)
    headers = spark.createDataFrame(
        [(order, f"SO{order}", TS, customer, 5, True, TS) for order, customer in ((1, 1), (1, 1), (2, 2), (3, 3))], schemas.ORDER_HEADERS
    )
    customers = spark.createDataFrame([(n, "A", None, None, None, TS) for n in (1, 1, 2)], schemas.SOURCE_CUSTOMERS)
    dim = spark.createDataFrame([(9, 1, "A", None, None, None, TS), (8, 1, "A", None, None, None, TS)], schemas.DIM_CUSTOMER)
    keyed = extract.sales_extract(lines, headers, customers, dim)
    assert sorted((r.sales_order_detail_id, r.customer_key or 0) for r in keyed.collect()) == [(2, 8), (3, 8), (4, 0)]
    plan = extract.sales_extract(lines, headers, customers)._jdf.queryExecution().executedPlan().toString()
    shuffles = [row for row in plan.splitlines() if "Exchange hashpartitioning" in row]
    assert shuffles and all("hashpartitioning(sales_order_id" in row for row in shuffles)
