"""Baskets, recommendations, card matching, subtotals and order streams, against plain counting on small rows."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators.near_texts import near_texts
from salesmart.plans import baskets, cards, entrypoints, reports
from salesmart.sources import readers, schemas
from salesmart.streaming import stalled_orders
from test_quality import frames

SOLD = dt.datetime(2014, 1, 1)


def test_frequent_sets_equal_counting_every_subset(spark):
    rng = random.Random(1)
    # Made-up receipts: some products are bought together, and rows repeat.
    receipts = [sorted(set(rng.choices(range(1, 12), k=rng.randrange(1, 6)) + rng.choice([[], [1, 2, 30], [1, 2, 30, 40]]))) for _ in range(120)]
    rows = [(i, None, product, 1, SOLD) for i, items in enumerate(receipts) for product in items * 2]
    found = baskets.frequent_product_sets(spark.createDataFrame(rows, schemas.SHOP_SALES)).collect()
    counts = Counter(s for items in receipts for size in range(1, len(items) + 1) for s in itertools.combinations(items, size))
    expected = {",".join(map(str, s)): n for s, n in counts.items() if n >= 5 and len(s) > 2}
    assert {r.products: r.receipts for r in found} == expected and "1,2,30,40" in expected
    row = next(r for r in found if r.products == "1,2,30")
    chance = counts[(1,)] * counts[(2,)] * counts[(30,)] / 120**3
    assert row.size == 3 and abs(row.lift - row.receipts / 120 / chance) < 1e-9
    assert baskets.frequent_product_sets(spark.createDataFrame([], schemas.SHOP_SALES)).count() == 0


def test_recommendations_beat_best_sellers_on_the_last_quarter(spark, data_root):
    sales = readers.read_named(spark, f"{data_root}/sf0.01", "shop_sales")
    found = [tuple(r) for r in baskets.product_recommendations(sales).collect()]
    rows = sales.where("card_id IS NOT NULL").select("card_id", "product_id", (F.to_date("sold_ts") <= "2014-09-30").alias("before")).distinct().collect()
    before, after = {(r[0], r[1]) for r in rows if r.before}, {(r[0], r[1]) for r in rows if not r.before}
    buyers, products = {card for card, _ in before}, Counter(product for _, product in before)
    new = {(card, product) for card, product in after - before if card in buyers and product in products}
    assert sorted((card, rank) for card, rank, _ in found) == [(card, rank) for card in sorted(buyers) for rank in range(1, 11)]
    wanted = {(card, product) for card, _, product in found}
    assert len(wanted) == len(found) and not wanted & before
    best = [product for product, _ in products.most_common()]
    plain = {(card, p) for card in buyers for p in itertools.islice((p for p in best if (card, p) not in before), 10)}
    assert len(wanted & new) >= 1.5 * len(plain & new), (len(wanted & new), len(plain & new), len(new))


def test_a_card_gets_every_product_left_if_there_are_few(spark):
    rows = [(1, 7, 10, 1, SOLD), (2, 8, 11, 1, SOLD), (3, 8, 12, 1, SOLD), (4, 9, 13, 1, dt.datetime(2014, 12, 1)), (5, None, 14, 1, SOLD)]
    found = baskets.product_recommendations(spark.createDataFrame(rows, schemas.SHOP_SALES)).collect()
    assert sorted((r.card_id, r.product_id) for r in found) == [(7, 11), (7, 12), (8, 10)]
    assert baskets.product_recommendations(spark.createDataFrame([], schemas.SHOP_SALES)).count() == 0


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line = [i]
        for j, y in enumerate(b, 1):
            line.append(min(last[j] + 1, line[-1] + 1, last[j - 1] + (x != y)))
        last = line
    return last[-1]


def test_near_texts_equal_comparing_all_with_all(spark):
    rng = random.Random(5)

    def spoilt(text: str) -> str:
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randrange(2) :]
        return text

    # Made-up texts, many of them of lengths around the one from which they are cut in pieces.
    lengths = [1, 2, 3, 5, 9, *range(10, 28), 57, 58, 59, 60, 61, 62, 63, 64, 65, 90, 200]
    left = ["".join(rng.choices("abé ", k=length)) for length in lengths for _ in range(3)]
    right = [spoilt(text) for text in left for _ in range(4)]
    found = near_texts(*(spark.createDataFrame([(t,) for t in side] + [(None,)], "text string") for side in (left, right))).collect()
    expected = {(a, b, d) for a in left for b in right if abs(len(a) - len(b)) < 3 and (d := edits(a, b)) <= 2}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_near_texts_broadcast_no_side(spark):
    # Each text has many entries, so a side that looks small can be too large for the driver.
    side = spark.createDataFrame([("Made-up Holder Utopia",)], "text string")
    plan = near_texts(side, side)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cards_meet_customers_whatever_the_spelling(spark):
    # Made-up holders and customers.
    holders = [(1, "  ZOÉ  Example", "Utopia "), (2, "Zoé Exampel", "Utopia"), (3, "Bob", None), (4, " ", "Utopia"), (5, "Zoe Example", "Utopia")]
    customers = [(10, "Zoé Example", "utopia"), (11, "Zoé Example", "Utopia"), (12, None, "Utopia"), (13, "Someone Else", "Utopia")]
    found = cards.loyalty_card_match(
        spark.createDataFrame([(*h, SOLD) for h in holders], schemas.LOYALTY_CARDS),
        spark.createDataFrame([(i, n, None, c, None, SOLD) for i, n, c in customers], schemas.SOURCE_CUSTOMERS),
    )
    assert {tuple(r) for r in found.collect()} == {(1, 10, 0), (1, 11, 0), (2, 10, 2), (2, 11, 2), (5, 10, 1), (5, 11, 1)}


def test_each_subtotal_equals_its_own_query(spark, data_root):
    t = entrypoints._tables(spark, f"{data_root}/odd")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in reports.report_subtotals(t["fact_sales"], t["dim_customer"], t["dim_product"]).collect()}
    lines = reports.report_lines(t["fact_sales"], t["dim_customer"], t["dim_product"]).withColumn("order_year", F.year("order_date")).toPandas()
    expected = {}
    for used in itertools.product([False, True], repeat=3):
        columns = [c for c, u in zip(("product_category", "country", "order_year"), used) if u]
        groups: dict[tuple, list] = {}
        for r in lines.itertuples():
            values = iter([None if v != v else v for v in (getattr(r, c) for c in columns)])
            groups.setdefault((*used, *(next(values) if u else None for u in used)), []).append(r)
        for key, rows in groups.items():
            amounts, units = [r.sales_amount for r in rows if r.sales_amount is not None], [r.order_qty for r in rows if r.order_qty == r.order_qty]
            orders = {r.sales_order_number for r in rows if isinstance(r.sales_order_number, str)}
            expected[key] = (sum(amounts) if amounts else None, sum(units) if units else None, len(orders), len({r.customer_key for r in rows}))
    assert found == expected
    fact, customers, products, _ = frames(spark, [])
    assert [tuple(r) for r in reports.report_subtotals(fact, customers, products).collect()] == [(False, False, False, None, None, None, None, None, 0, 0)]


def ts(day: float) -> dt.datetime:
    return dt.datetime(2014, 1, 1) + dt.timedelta(days=day)


def test_alerts_come_once_over_restarts_and_late_changes(spark, tmp_path):
    # Made-up status changes in four files; the stream stops after each.
    batches = [
        [(1, 1, ts(0)), (2, 1, ts(0)), (3, 3, ts(1)), (4, 1, ts(2)), (5, None, ts(0)), (6, 2, ts(0)), (6, 1, ts(0))],
        [(1, 2, ts(14)), (3, 5, ts(16)), (9, 1, ts(16)), (2, 3, ts(13.5)), (4, 5, ts(2))],  # (1) changes just in time, (3) too late
        [(9, 5, ts(29)), (1, 1, ts(0)), (2, 1, ts(0)), (3, 3, ts(1))],  # repeats long after the first
        [(8, 1, ts(60)), (7, 1, None)],
    ]
    source, out = tmp_path / "changes", tmp_path / "alerts"
    source.mkdir()
    for rows in batches:
        spark.createDataFrame(rows, schemas.ORDER_STATUS_EVENTS).coalesce(1).write.mode("append").parquet(str(source))
        alerts = stalled_orders.stalled_orders(stalled_orders.read_status_stream(spark, str(source)))
        stalled_orders.start_alerts(alerts, str(out), str(tmp_path / "checkpoint")).awaitTermination()
    found = sorted(map(tuple, spark.read.schema(stalled_orders.ALERTS).parquet(str(out)).collect()))
    assert found == [(1, ts(14), 2, ts(28)), (2, ts(13.5), 3, ts(27.5)), (3, ts(1), 3, ts(15)), (6, ts(0), 2, ts(14))]
