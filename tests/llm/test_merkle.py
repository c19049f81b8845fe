"""Manifests against a tree built row by row in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings_of(levels: list[list[str]], at: int) -> str:
    found = ""
    for nodes in levels[:-1]:
        run = at - at % 8
        found += "".join(node for i, node in enumerate(nodes[run : run + 8], run) if i != at)
        at //= 8
    return found


def expected(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    """(subroot, root, siblings) of each (id, branch, leaf); repeated rows have one entry each."""
    branches: dict[str | None, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        branches.setdefault(row[1], []).append(row)
    order = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    trees = {b: levels_of([leaf for _, _, leaf in branches[b]]) for b in order}
    top = levels_of([trees[b][-1][0] for b in order])
    result: dict[tuple, list[tuple]] = {}
    for place, b in enumerate(order):
        for at, row in enumerate(branches[b]):
            result.setdefault(row, []).append((trees[b][-1][0], top[-1][0], siblings_of(trees[b], at) + siblings_of(top, place)))
    return result


# Made-up rows: one branch with most of them, one with a single row, null and empty branches, repeated rows and null ids.
ODD = [(i, "en", h(str(i))) for i in range(150)] + [(1, "fr", h("x")), (None, None, h("y")), (2, "", h("z")), (2, None, h("a"))]
ODD += [(500, "de", h("same"))] * 20 + [(None, "en", h("n")), (7, "en", h("other text, same id"))]
MANY = [(i, f"b{i % 11}é", h(f"m{i}")) for i in range(700)]


@pytest.mark.parametrize("rows", [ODD, MANY, ODD[:1], ODD[:8], ODD[:9], []], ids=["odd", "branches", "one", "run", "run+1", "empty"])
def test_every_row_has_the_proof_of_a_plain_tree(spark, rows):
    rows = random.Random(3).sample(rows, len(rows))
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    proved = merkle.prove(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    found: dict[tuple, list[tuple]] = {}
    for r in proved.collect():
        assert r.folded == r.root
        found.setdefault((r.doc_id, r.lang, r.leaf), []).append((r.subroot, r.root, "".join(step.siblings for step in r.proof)))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected(rows).items()}


def test_leaf_digest_tells_nulls_from_texts(spark):
    row = spark.createDataFrame([(None, "é-", 12)], "a string, b string, c long")
    assert row.select(merkle.leaf_digest(*map(F.col, "abc"))).first()[0] == h("-", "3:é-", "2:12")
