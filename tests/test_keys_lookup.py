import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators import checks, joins, keys, lookup


@settings(max_examples=8, deadline=None)
@given(ids=st.sets(st.integers(min_value=-(2**40), max_value=2**40), max_size=300), start=st.integers(0, 10**6))
def test_assign_keys_equals_global_numbering(spark, ids, start):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    out = {r.id: r.k for r in keys.assign_keys(df, "id", "k", start=start).collect()}
    assert out == {i: start + n + 1 for n, i in enumerate(sorted(ids))}


def test_assign_keys_on_skewed_ids_uses_many_buckets(spark):
    rng = random.Random(7)
    ids = sorted(set([rng.randrange(10**12) for _ in range(3000)] + list(range(5000))))
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    out = keys.assign_keys(df, "id", "k", start=41)
    assert out.agg(F.count("*"), F.count_distinct("k"), F.min("k"), F.max("k")).first() == (len(ids), len(ids), 42, 41 + len(ids))
    numbered = {r.id: r.k for r in out.collect()}
    assert all(numbered[i] == 42 + n for n, i in enumerate(ids))


def test_assign_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert keys.assign_keys(df, "id", "k", start=5).count() == 0


def test_lookup_takes_smallest_key_and_never_multiplies_rows(spark):
    dim = spark.createDataFrame([(10, 1), (10, 7), (20, 3), (None, 9)], "cid long, ckey long")
    lines = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None), (5, 10)], "line long, cid long")
    out = {r.line: r.ckey for r in lookup.lookup(lines, dim, "cid", "ckey").collect()}
    assert out == {1: 1, 2: 3, 3: None, 4: None, 5: 1}


def test_lookup_without_broadcast_gives_the_same_rows(spark):
    dim = spark.createDataFrame([(i % 50, i) for i in range(200)], "cid long, ckey long")
    lines = spark.createDataFrame([(i, i % 60) for i in range(500)], "line long, cid long")
    small = sorted(lookup.lookup(lines, dim, "cid", "ckey").collect())
    shuffled = sorted(lookup.lookup(lines, dim, "cid", "ckey", budget=0).collect())
    assert small == shuffled and len(small) == 500


def test_shuffle_lookup_splits_a_hot_id_and_keeps_every_row(spark):
    dim = spark.createDataFrame([(i, 1000 + i) for i in range(300)] + [(7, 5)], "cid long, ckey long")
    rows = [(n, 7) for n in range(4000)] + [(10000 + n, n % 400) for n in range(3000)] + [(99999, None)]
    lines = spark.createDataFrame(rows, "line long, cid long").repartition(6)
    split = {r.line: r.ckey for r in lookup.lookup(lines, dim, "cid", "ckey", budget=0).collect()}
    small = {r.line: r.ckey for r in lookup.lookup(lines, dim, "cid", "ckey").collect()}
    assert split == small and len(split) == len(rows)
    assert split[0] == 5 and split[99999] is None and split[10000 + 350] is None


def test_rows_of_hot_keys_take_part_in_one_join(spark):
    rows = [(1, i) for i in range(60)] + [(i, i) for i in range(2, 30)] + [(None, 1), (None, 2), (99, 5), (99, 5)]
    left = spark.createDataFrame(rows, "k long, v long")
    right = spark.createDataFrame([(i, f"n{i}") for i in range(1, 20)], "id long, name string")
    for how in ("left", "inner", "left_semi"):
        joined = joins.skew_split_join(left, right.hint("merge"), "k", "id", how, hot_share=0.2)
        plain = left.join(right, left["k"] == right["id"], how)
        assert joined.columns == plain.columns
        assert sorted(map(repr, joined.collect())) == sorted(map(repr, plain.collect()))
        # Each further join would compute the left side anew.
        assert joined._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_no_task_numbers_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_BUCKET", 10)
    numbered = keys.assign_keys(spark.range(1000).select((F.col("id") * 7).alias("id")), "id", "key", start=5).withColumn("task", F.spark_partition_id())
    rows = numbered.collect()
    assert {(r["id"], r["key"]) for r in rows} == {(i * 7, i + 6) for i in range(1000)}
    assert max(Counter(r["task"] for r in rows).values()) <= 50


def test_repeated_values_are_counted_per_key(spark):
    rows = [(1, 2, "a"), (1, 3, "b"), (None, 3, "c"), (None, 3, None), (4, 4, "d")]
    df = spark.createDataFrame(rows, "a long, b int, c string")
    assert checks.surplus_values(df, ["a", "b", "c"]) == {"a": 1, "b": 2}
    with pytest.raises(checks.ConstraintViolation, match="a repeats 1 values; b repeats 2 values; a has 2 NULLs"):
        checks.enforce_constraints(df, "t", unique=["a", "b", "c"], not_null=["a"])
