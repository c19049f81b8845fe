"""Near-duplicate texts against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from salesmart.llm import simhash


def _plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_components(prints, distance):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def _texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
    base = [rng.choice(words) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A  b\tc\nd", "word " * 70_000]
    for _ in range(30):
        changed = list(base)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        texts.append(" ".join(changed))
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(40)]


@pytest.mark.parametrize("block", [4096, 3])
def test_groups_equal_those_of_all_pairs(spark, block):
    rows = [(i, text, "x") for i, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, block=block).collect()}
    prints = {i: _plain_fingerprint(text) for i, text, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _plain_components(prints, 4)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "b " * 9)], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.near_duplicates(docs).collect()) == [1, 1, 2]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_some_mask_clears_any_few_positions(distance):
    masks = np.array(simhash.covering_masks(distance), np.int64).view(np.uint64)
    rng = np.random.default_rng(1)
    for _ in range(3000):
        changed = np.uint64(sum(1 << int(b) for b in rng.choice(64, distance, replace=False)))
        assert (masks & changed == 0).any()
