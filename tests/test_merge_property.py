"""The update merge against a plain-Python statement of its rules, on random small inputs."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.plans import load
from salesmart.sources import schemas
from small_warehouse import build

NUMBERS = st.sampled_from([None, "", "SO1", "SO2"])
DATES = st.sampled_from([None, dt.date(2011, 5, 31), dt.date(2012, 1, 1)])
QTYS = st.sampled_from([None, 1, 2])
PRICES = st.sampled_from([None, Decimal("0.0000"), Decimal("10.0000")])
SENTINELS = ["", dt.date(1900, 1, 1), 0, -1, -1, -1, Decimal(0)]


def key_of(d):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def amount(q, p):
    return None if q is None or p is None else Decimal(q) * p


def expected(target, updates):
    """Plain statement of the merge: sentinel change test, keep keys, number inserts by id."""
    fact = {line: list(row) for line, row in target.items()}
    inserts = []
    for line, number, date, qty, price in sorted(set(updates), key=repr):
        new = [number, date, key_of(date), 1, 1, qty, price]
        if line not in fact:
            inserts.append((line, new))
            continue
        old = fact[line][1:8]
        if any((o if o is not None else s) != (n if n is not None else s) for o, n, s in zip(old, new, SENTINELS)):
            fact[line] = [fact[line][0], *new]
    top = max((r[0] for r in fact.values()), default=0)
    for i, (line, new) in enumerate(sorted(inserts)):
        fact[line] = [top + i + 1, *new]
    return sorted((r[0], line, *r[1:], amount(r[6], r[7])) for line, r in fact.items())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.dictionaries(st.integers(1, 10), st.tuples(NUMBERS, DATES, QTYS, PRICES), max_size=8),
    updates=st.lists(st.tuples(st.integers(1, 12), NUMBERS, DATES, QTYS, PRICES), max_size=10),
    budget=st.sampled_from([None, 0]),
)
def test_merge_matches_plain_rules(spark, tmp_path_factory, target, updates, budget):
    # Lines are made up for the test; ids are unique per update, as the sources promise.
    updates = list({u[0]: u for u in updates}.values())
    rows = {line: [i + 1, number, date, key_of(date), 1, 1, qty, price]
            for i, (line, (number, date, qty, price)) in enumerate(sorted(target.items()))}
    fact_rows = [(r[0], line, *r[1:], amount(r[6], r[7])) for line, r in rows.items()]
    wh = build(spark, str(tmp_path_factory.mktemp("wh")), fact_rows)
    frame = spark.createDataFrame(
        [(line, n, d, 100, 200, q, p, dt.datetime(2015, 1, 6)) for line, n, d, q, p in updates + updates[:2]],
        schemas.ORDER_LINE_UPDATES,
    )
    extra = {} if budget is None else {"broadcast_budget": budget}
    load.update_merge(spark, None, wh.root, updates=frame, **extra)
    got = sorted(tuple(r) for r in wh.read("fact_sales").collect())
    assert got == expected(rows, updates)
