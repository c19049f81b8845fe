"""Hand-written merge cases: change test, sentinels, inserts, keys, guards, reruns."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import checks, merge
from salesmart.plans import load, quality
from salesmart.sources import schemas
from salesmart.sources.warehouse import RANGE_IDS
from small_warehouse import build

D = dt.date(2011, 5, 31)


def fact(key, line, number, date, qty, price, date_key="auto"):
    dk = (date.year * 10000 + date.month * 100 + date.day if date else None) if date_key == "auto" else date_key
    amount = None if qty is None or price is None else Decimal(qty) * Decimal(price)
    return (key, line, number, date, dk, 1, 1, qty, None if price is None else Decimal(price), amount)


# Made-up fact lines and updates for the test.
TARGET = [
    fact(1, 1, "SO1", D, 1, 10),
    fact(2, 2, "SO2", D, 1, 10),
    fact(3, 3, "SO3", D, 1, 10),
    fact(4, 4, "SO4", D, 1, None),
    fact(5, 5, "SO5", None, 1, 10),
    fact(6, 6, "SO6", D, 1, 10),
    fact(8, 8, None, D, 1, None),
]


def update(line, number, date, qty, price):
    return (line, number, date, 100, 200, qty, None if price is None else Decimal(price), dt.datetime(2015, 1, 6))


UPDATES = [
    update(1, "SO1", D, 1, 10),
    update(2, "SO2", D, 3, 10),
    update(3, "SO3", dt.date(2012, 1, 1), 1, 10),
    update(4, "SO4", D, 1, 0),
    update(7, "SO7", dt.date(2011, 6, 1), 2, 5),
    update(8, "", D, 2, 0),
]


def test_change_test_with_sentinels(spark):
    target = spark.createDataFrame(TARGET, schemas.FACT_SALES)
    stage = spark.createDataFrame(
        [
            (1, "SO1", D, 1, 1, 1, Decimal(10)),
            (2, "SO2", D, 1, 1, 3, Decimal(10)),
            (4, "SO4", D, 1, 1, 1, Decimal(0)),
            (5, "SO5", dt.date(1900, 1, 1), 1, 1, 1, Decimal(10)),
            (7, "SO7", D, 1, 1, 2, Decimal(5)),
        ],
        schemas.STAGE,
    ).withColumn("date_key", F.year("order_date") * 10000 + F.month("order_date") * 100 + F.dayofmonth("order_date"))
    with_key = merge.classify_changes(stage, target, load.KEY, load.TRACKED_WITH_DATE_KEY, carry=["fact_sales_key"])
    without_key = merge.classify_changes(stage, target, load.KEY, load.TRACKED_WITHOUT_DATE_KEY, carry=["fact_sales_key"])
    assert {r[load.KEY]: r.action for r in with_key.collect()} == {2: "UPDATE", 5: "UPDATE", 7: "INSERT"}
    assert {r[load.KEY]: r.action for r in without_key.collect()} == {2: "UPDATE", 7: "INSERT"}


BUDGETS = pytest.mark.parametrize("budget", [None, 0], ids=["broadcast", "shuffled"])


@BUDGETS
def test_update_merge_end_to_end(spark, scratch, budget):
    wh = build(spark, f"{scratch}/wh", TARGET)
    updates = spark.createDataFrame(UPDATES + UPDATES[:2], schemas.ORDER_LINE_UPDATES)
    extra = {} if budget is None else {"broadcast_budget": budget}
    result = load.update_merge(spark, None, wh.root, updates=updates, **extra)
    assert result.counts == {"inserted": 1, "updated": 3, "total": 4}
    out = {r[load.KEY]: r for r in wh.read("fact_sales").collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert out[2].sales_amount == Decimal(30) and out[2].fact_sales_key == 2
    assert out[3].order_date == dt.date(2012, 1, 1) and out[3].date_key == 20120101
    assert out[4].unit_price is None  # NULL price to 0 alone is no change
    assert out[7].fact_sales_key == 9 and out[7].date_key == 20110601
    assert out[8].sales_order_number == "" and out[8].unit_price == 0 and out[8].order_qty == 2
    assert out[6].sales_order_number == "SO6"
    log = {r[load.KEY]: r.action for r in load.merge_change_log(spark, result).collect()}
    assert log == {2: "UPDATE", 3: "UPDATE", 7: "INSERT", 8: "UPDATE"}
    assert wh.read_stage().count() == 0
    location = wh.location("fact_sales")
    again = load.update_merge(spark, None, wh.root, updates=updates, **extra)
    assert again.counts == {"inserted": 0, "updated": 0, "total": 0}
    assert wh.location("fact_sales") == location
    assert sorted(map(tuple, wh.read("fact_sales").collect())) == sorted(map(tuple, out.values()))


@BUDGETS
def test_package_variant_leaves_date_keys(spark, scratch, budget):
    wh = build(spark, f"{scratch}/wh", TARGET)
    updates = spark.createDataFrame(UPDATES, schemas.ORDER_LINE_UPDATES)
    extra = {} if budget is None else {"broadcast_budget": budget}
    result = load.update_merge(spark, None, wh.root, updates=updates, track_date_key=False, **extra)
    assert result.counts == {"inserted": 1, "updated": 3, "total": 4}
    out = {r[load.KEY]: r for r in wh.read("fact_sales").collect()}
    assert out[3].date_key == 20110531  # stale key kept on update
    assert out[7].date_key is None
    filled = load.backfill_date_keys(spark, wh.root)
    assert filled.counts == {"updated": 1}
    after = {r[load.KEY]: r for r in wh.read("fact_sales").collect()}
    assert after[7].date_key == 20110601 and after[3].date_key == 20110531 and after[5].date_key is None
    assert load.backfill_date_keys(spark, wh.root).published is False


def test_conflicting_rows_for_one_line_fail_without_publishing(spark, scratch):
    wh = build(spark, f"{scratch}/wh", TARGET)
    # A stopped run left its stage; a refused merge must not touch that either.
    fitting = spark.createDataFrame([update(7, "SO7", dt.date(2011, 6, 1), 2, 5)], schemas.ORDER_LINE_UPDATES)
    with pytest.raises(load.StopRequested):
        load.update_merge(spark, None, wh.root, updates=fitting, fail_at="after_stage")
    before = wh.manifest()
    assert quality.stage_row_count(wh.read_stage()).first()[0] == 1
    updates = spark.createDataFrame(
        [update(7, "SO7", dt.date(2011, 6, 1), 2, 5), update(7, "SO7", dt.date(2011, 6, 1), 3, 5)],
        schemas.ORDER_LINE_UPDATES,
    )
    with pytest.raises(checks.ConstraintViolation):
        load.update_merge(spark, None, wh.root, updates=updates)
    assert wh.manifest() == before and wh.read_stage().count() == 1


def test_dates_outside_the_calendar_are_rejected_not_merged(spark, scratch):
    wh = build(spark, f"{scratch}/wh", TARGET)
    updates = spark.createDataFrame(
        [update(9, "SO9", dt.date(1899, 12, 30), 1, 1), update(10, "SO10", None, 1, 1)], schemas.ORDER_LINE_UPDATES
    )
    result = load.update_merge(spark, None, wh.root, updates=updates)
    assert result.counts["inserted"] == 1
    rejected = spark.read.parquet(result.outputs["date_rejects"]).collect()
    assert [(r[load.KEY], r.date_key) for r in rejected] == [(9, 18991230)]
    out = {r[load.KEY]: r for r in wh.read("fact_sales").collect()}
    assert 9 not in out and out[10].date_key is None


def test_lookup_misses_are_routed(spark, scratch):
    wh = build(spark, f"{scratch}/wh", TARGET)
    rows = [
        (11, "SO11", D, 999, 999, 1, Decimal(1), dt.datetime(2015, 1, 6)),  # both unknown: customer reject only
        (12, "SO12", D, 100, None, 1, Decimal(1), dt.datetime(2015, 1, 6)),
        (13, "SO13", D, None, 200, 1, Decimal(1), dt.datetime(2015, 1, 6)),
        (14, "SO-" + "9" * 23, D, 100, 200, 1, Decimal(1), dt.datetime(2015, 1, 6)),
        (15, "SO15", D, 100, 200, 40000, Decimal(1), dt.datetime(2015, 1, 6)),
    ]
    result = load.update_merge(spark, None, wh.root, updates=spark.createDataFrame(rows, schemas.ORDER_LINE_UPDATES))
    from salesmart.sources import writers

    cust = writers.read_rejects(spark, result.outputs["customer_rejects"], schemas.CUSTOMER_REJECTS).collect()
    prod = writers.read_rejects(spark, result.outputs["product_rejects"], schemas.PRODUCT_REJECTS).collect()
    conform = spark.read.parquet(result.outputs["conform_rejects"]).collect()
    assert sorted(r.sales_order_number for r in cust) == ["SO11", "SO13"]
    assert [(r.sales_order_number, r.customer_key) for r in prod] == [("SO12", 1)]
    assert sorted((r.sales_order_detail_id, r.error_column, r.bad_value) for r in conform) == [
        (14, "sales_order_number", "SO-" + "9" * 23),
        (15, "order_qty", "40000"),
    ]
    assert result.counts["total"] == 0


def test_only_ranges_with_changes_are_written_anew(spark, scratch):
    # Made-up lines in three id ranges.
    low, middle, high = 1, RANGE_IDS + 1, 2 * RANGE_IDS + 1
    wh = build(spark, f"{scratch}/wh", [fact(i, line, f"SO{i}", D, 1, 10) for i, line in enumerate([low, middle, high], 1)])

    def merged(*updates):
        load.update_merge(spark, None, wh.root, updates=spark.createDataFrame(updates, schemas.ORDER_LINE_UPDATES))
        return wh.location("fact_sales")

    first = merged(update(low, "SO1", D, 5, 10))  # the fact was stored whole until now
    assert sorted(first) == ["0", "1", "2"]
    second = merged(update(low, "SO1", D, 5, 10), update(middle, "SO2", D, 7, 10), update(3 * RANGE_IDS, "SO9", D, 1, 1))
    assert sorted(second) == ["0", "1", "2", "3"]
    assert [r for r in first if first[r] != second[r]] == ["1"]
    rows = {r[load.KEY]: (r.fact_sales_key, r.order_qty) for r in wh.read("fact_sales").collect()}
    assert rows == {low: (1, 5), middle: (2, 7), high: (3, 1), 3 * RANGE_IDS: (4, 1)}


def test_a_large_change_set_is_applied_with_one_shuffle(spark):
    # Made-up fact lines for the test.
    target = spark.createDataFrame([(n, "old") for n in range(1, 7)], "id long, state string")
    changed = spark.createDataFrame([(2, "new"), (5, "new"), (9, "new")], "id long, state string")
    merged = merge.apply_changes(target, changed, "id", changed_count=3, budget=0)
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, "old"), (2, "new"), (3, "old"), (4, "old"), (5, "new"), (6, "old"), (9, "new"),
    ]
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange ") == 1
