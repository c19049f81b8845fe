"""Approximate operators against exact brute force; components against union-find."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components, star_edges
from salesmart.operators.sketches import heavy_hitters
from salesmart.plans import approx, entrypoints, identity


def test_heavy_hitters_bounds_on_skewed_data(spark):
    rng = random.Random(3)
    values = [1] * 3000 + [2] * 700 + [3] * 310 + [4] * 200 + [rng.randrange(5, 5000) for _ in range(15000)]
    rng.shuffle(values)
    n = len(values)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    found = {r.value: r.approx_count for r in heavy_hitters(df, "v", 0.02, 0.004).collect()}
    exact = {v: values.count(v) for v in set(values)}
    for v, c in exact.items():
        if c >= 0.02 * n:
            assert v in found
        if c < 0.015 * n:
            assert v not in found
    for v, est in found.items():
        assert exact[v] - 0.005 * n <= est <= exact[v]


def test_approx_jobs_within_tolerance(spark, data_root):
    sources = f"{data_root}/sf0.01"
    fact = entrypoints.fact_sales_merge(spark, sources)
    exact = {
        r.order_month: r.n
        for r in fact.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count_distinct("customer_key").alias("n"))
        .collect()
    }
    approx_rows = {r.order_month: r.approx_customers for r in approx.approx_distinct_customers_monthly(fact).collect()}
    assert set(approx_rows) == set(exact)
    assert all(abs(approx_rows[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = {}
    for r in approx.order_values(fact).collect():
        values.setdefault(r.order_year, []).append(float(r.order_value))
    for r in approx.approx_order_value_quantiles(fact).collect():
        ordered = sorted(values[r.order_year])
        assert r.orders == len(ordered)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            k = next(i for i, v in enumerate(ordered) if (i + 1) >= q * len(ordered))
            assert abs(got - ordered[k]) <= 0.05 * abs(ordered[k])

    n = fact.count()
    counts = {r.product_key: r["count"] for r in fact.groupBy("product_key").count().collect()}
    heavy = {r.product_key: r.approx_lines for r in approx.approx_heavy_products(fact).collect()}
    assert max(counts, key=counts.get) in heavy
    for key, c in counts.items():
        if c >= 0.02 * n:
            assert key in heavy and abs(heavy[key] - c) <= 0.005 * n
        if c < 0.015 * n:
            assert key not in heavy


def _union_find(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 400))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(250)]
    edges += [(1, v) for v in range(300, 400)]  # one hub of high degree
    edges += [(i, i + 1) for i in range(150, 190)]  # a long chain
    got = connected_components(
        spark.createDataFrame([(v,) for v in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    expected = _union_find(nodes, edges)
    assert {r.id: r.component for r in got.collect()} == {v: min(k for k in nodes if expected[k] == expected[v]) for v in nodes}


@pytest.mark.parametrize("length", [400, 2000])
def test_long_randomly_numbered_chain_needs_few_rounds(spark, length):
    order = list(range(length))
    random.Random(length).shuffle(order)
    rounds = []
    got = connected_components(
        spark.range(length), spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long"), on_round=rounds.append
    )
    assert {r.component for r in got.collect()} == {0}
    assert len(rounds) <= 2 * math.ceil(math.log2(length))


def test_star_edges_link_to_group_minimum_only(spark):
    members = spark.createDataFrame([(5, "a"), (3, "a"), (9, "a"), (4, "b")], "id long, g string")
    assert sorted(map(tuple, star_edges(members, "id", "g").collect())) == [(5, 3), (9, 3)]


def test_identity_normalisation_links(spark):
    # Made-up customers: spacing, case and Unicode composition variants of one person.
    rows = [
        (1, "Zoë  Example", "zoe@example.test", "Springfield"),
        (2, "ZOË EXAMPLE", None, "springfield "),
        (3, "Zoë Example", "other@example.test", "Springfield"),
        (4, None, " ZOE@example.test ", None),
        (5, "Solo Person", None, None),
        (6, "Zoë Example", None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, full_name string, email_address string, city string")
    out = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(df).collect()}
    assert out == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}
