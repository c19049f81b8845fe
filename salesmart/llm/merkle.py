"""Merkle manifest of a dataset: one root digest vouches for every row, and each row has a proof.

Rows are hashed to leaves. Within a branch (say, a language) leaves are ordered by id, and
runs of eight nodes are hashed to their parent until one is left, the subroot. Subroots,
ordered by branch, are hashed to the root in the same way.

The tree is stored as records from a digest to the digests of its children. Requests for
leaves descend from the root: the octal digits of a leaf's rank select a child at every
level, and the children not selected are collected. Read in reverse, from leaf to root, they
are the proof. Requests that share the first digits descend as one, so a level costs as many
rows as it has nodes, and no task ever holds a whole branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import joins
from .stored import stored

#: A run of 2^3 nodes has one parent.
DIGIT_BITS = 3
DIGEST_CHARS = 64
#: Digits of a row's place within its partition in monotonically_increasing_id.
PLACE_BITS = 33
PATH = "array<struct<digit:int,siblings:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values one after the other: ``-`` for null, else the UTF-8 length, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(place: str) -> Column:
    return F.shiftright(place, DIGIT_BITS)


def _digit(place: str) -> Column:
    return F.col(place).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``rank`` in its ``branch``, from 0, and the branch's ``size``."""
    ordered = leaves.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    placed = stored(ordered.withColumn("_id", F.monotonically_increasing_id()), "merkle-leaves").select(
        *leaves.columns, F.shiftright("_id", PLACE_BITS).alias("_part"), F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place")
    )
    parts = placed.groupBy("branch", "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    branch = Window.partitionBy("branch")
    earlier = branch.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "branch", "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"),
        F.sum("_rows").over(branch).alias("size"),
    )
    # A hot branch lies in many parts, so this join has no hot key even where it shuffles.
    return placed.join(joins.maybe_broadcast(starts), ["branch", "_part"]).select(
        *leaves.columns, (F.col("_place") + F.col("_start")).alias("rank"), "size"
    )


def build(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash ranked leaves (``branch``, ``rank``, ``size``, ``digest``) up to one node per branch.

    Returns the records (``digest``, ``children``) of each level, the lowest first, and the top nodes
    (``branch``, ``height``, ``digest``).
    """
    nodes = leaves.select("branch", F.col("rank").alias("at"), F.col("size").alias("left"), "digest")
    left = leaves.agg(F.max("size")).first()[0] or 0
    tops, records = nodes.where("left = 1").select("branch", F.lit(0).alias("height"), "digest"), []
    while left > 1:
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        nodes = nodes.where("left > 1").groupBy("branch", _parent("at").alias("at")).agg(
            F.ceil(F.max("left") / (1 << DIGIT_BITS)).alias("left"), F.array_join(F.transform(run, lambda n: n["digest"]), "").alias("children")
        )
        nodes = stored(nodes.withColumn("digest", F.sha2("children", 256)), "merkle-level")
        records.append(nodes.groupBy("digest").agg(F.first("children").alias("children")))  # equal rows can make equal runs
        tops = tops.unionByName(nodes.where("left = 1").select("branch", F.lit(len(records)).alias("height"), "digest"))
        left = -(-left >> DIGIT_BITS)
    return records, tops


def descend(records: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow each request (``branch``, ``rank``, ``of``) from its branch's top node to the leaf.

    ``tops`` has (``branch``, ``height``, ``digest``, ``path``, ``above``). Returns (``of``, ``path``, ``above``):
    the path is extended by the selected digit and the other children of every level.
    """
    asked = requests.groupBy("branch", _parent("rank").alias("at")).agg(
        F.collect_list(F.struct(_digit("rank").alias("digit"), "of")).alias("asked")
    )
    asked = [stored(asked, "merkle-requests")]
    for _ in records[1:]:
        runs = asked[-1].groupBy("branch", _parent("at").alias("at"))
        asked.append(runs.agg(F.collect_list(F.struct(_digit("at").alias("digit"))).alias("asked")))
    lone = requests.join(tops.where("height = 0"), "branch").select("of", "path", "above")
    reached = None
    for height in range(len(records), 0, -1):
        start = tops.where(F.col("height") == height).select("branch", F.lit(0).cast("long").alias("at"), "digest", "path", "above")
        reached = start.unionByName(reached) if reached else start
        opened = reached.join(records[height - 1], "digest").join(asked[height - 1], ["branch", "at"])
        before = F.col("digit") * DIGEST_CHARS
        siblings = F.concat(F.substring("children", F.lit(1), before), F.substring("children", before + DIGEST_CHARS + 1, F.length("children")))
        chosen = opened.select("branch", "at", "children", "path", "above", F.inline("asked")).withColumn(
            "path", F.array_append("path", F.struct("digit", siblings.alias("siblings")))
        )
        if height > 1:
            reached = chosen.select(
                "branch", (F.shiftleft("at", DIGIT_BITS) + F.col("digit")).alias("at"),
                F.substring("children", before + 1, F.lit(DIGEST_CHARS)).alias("digest"), "path", "above",
            )
    return chosen.select("of", "path", "above").unionByName(lone) if records else lone


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof (siblings from leaf to root) lead to."""

    def up(node: Column, step: Column) -> Column:
        before = step["digit"] * DIGEST_CHARS
        rest = F.substring(step["siblings"], before + 1, F.length(step["siblings"]))
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), node, rest), 256)

    return F.aggregate(proof, leaf, up)


def prove(leaves: DataFrame, branch_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """Build the manifest over ``leaf_col`` (digests as hex text) and return every row with its proof.

    Adds (``subroot``, ``root``, ``proof``): ``proof`` lists the selected ``digit`` and the ``siblings``, as one
    text, from leaf to root. Null branches come first, and null ids first in their branch; rows with
    equal ids are ordered by their leaf, and each has a proof of its own. An empty table gives an empty result.
    """
    # Null sorts before every value, and no value equals it.
    named = F.when(F.col(branch_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(branch_col).cast("string")))
    rows = leaves.select(named.alias("branch"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*leaves.columns).alias("of"))
    placed = stored(ranked(rows, "id", "digest"), "merkle-ranks")
    records, subroots = build(placed)
    named_tops = subroots.select(F.lit("").alias("branch"), F.struct("branch", "height", "digest").alias("of"), F.col("branch").alias("id"), "digest")
    top_leaves = stored(ranked(named_tops, "id"), "merkle-subroots")
    top_records, root = build(top_leaves)
    start = root.withColumn("path", F.array().cast(PATH)).withColumn("above", F.col("digest"))
    tops = descend(top_records, start, top_leaves.select("branch", "rank", "of")).select(
        "of.*", "path", F.struct(F.col("of.digest").alias("subroot"), F.col("above").alias("root")).alias("above")
    )
    found = descend(records, stored(tops, "merkle-tops"), placed.select("branch", "rank", "of"))
    return found.select("of.*", "above.*", F.reverse("path").alias("proof"))
