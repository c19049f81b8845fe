"""Shards: the smallest capacity against a search over all cuts, and the promises about places."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from salesmart.llm import sharding


def _smallest_capacity(sizes, shards):
    best = sum(sizes)
    for cuts in combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1):
        edges = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])))
    return best


@pytest.mark.parametrize("seed", range(3))
def test_capacity_is_the_smallest_possible(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(20, 40) for _ in range(12)]
    cells = spark.createDataFrame(list(enumerate(sizes)), "cell int, bytes long")
    loads = defaultdict(int)
    placed = {r.cell: r.shard for r in sharding.shard_of_cells(cells, 4).collect()}
    for cell, shard in placed.items():
        loads[shard] += sizes[cell]
    assert max(loads.values()) == _smallest_capacity(sizes, 4)
    assert min(loads.values()) > 0.6 * max(loads.values())
    assert [placed[c] for c in range(12)] == sorted(placed.values())


def test_shards_are_even_whole_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 50)
    rng = random.Random(2)
    texts = ["copy é"] * 700 + [None, "", "x" * 3000] + [f"{rng.random()} " * rng.randrange(1, 9) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(7)
    rows = sharding.shard(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by_shard, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        by_shard[r.shard].append(r)
        of_text[data].add(r.shard)
    assert all(len(shards) == 1 for shards in of_text.values())
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in by_shard.values())
    loads = [sum(r.size for r in held) for held in by_shard.values()]
    assert len(loads) == 8 and max(loads) < 1.1 * sum(loads) / 8 and min(loads) > 0.9 * sum(loads) / 8


def test_a_group_above_an_even_share_has_its_own_shard(spark):
    cells = spark.createDataFrame([(0, 5), (1, 900), (2, 5), (3, 6), (4, 4)], "cell int, bytes long")
    shard = {r.cell: r.shard for r in sharding.shard_of_cells(cells, 3).collect()}
    assert list(shard.values()).count(shard[1]) == 1
    assert {shard[0], shard[2]} != {shard[3], shard[4]} and len(set(shard.values())) == 3


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = sharding.shard(docs, 2).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 3
    assert sharding.shard(docs.limit(0), 2).collect() == []
