"""Shards of near equal size by minimax contiguous partition.

Equal texts form an atomic group that no cut may part. Groups are ordered by a hash
of their text, in a fixed number of cells of neighbouring hashes. Over the cells'
sizes, a binary search finds the smallest capacity for which a greedy pass, filling
one shard after the other, needs no more shards than there are. Within that capacity each
cut is made where the shard comes closest to an even share of what is left, so the last
shard is no remainder. A cell larger than an even share fills a shard of its own.

Everything is DataFrame expressions. The search runs over one row that holds the
sizes of all cells, however many texts there are. Places within a shard come from
counts per cell, and a cell with many rows is counted in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Hash bits that number the cells: 65,536 cells at most, so that the summary of a corpus stays small.
CELL_BITS = 16
#: Rows of a cell that are numbered together.
PART_ROWS = 4096
#: Halvings of the capacity's range; enough for cells of up to 2^60 bytes.
HALVINGS = 60


def _with_own_shards(cells: DataFrame, shards: int) -> DataFrame:
    """Split off the cells larger than an even share of what is left: (``alone``, ``rest``)."""
    largest = F.slice(F.sort_array(F.transform("cells", lambda c: F.struct(c["bytes"], c["cell"])), asc=False), 1, shards)
    total = F.aggregate("cells", F.lit(0).cast("long"), lambda s, c: s + c["bytes"])

    def take(state: Column, cell: Column) -> Column:
        too_large = state["open"] & (cell["bytes"] * (shards - state["n"]) > state["left"]) & (state["n"] < shards - 1)
        return F.struct(
            (state["n"] + too_large.cast("int")).alias("n"),
            (state["left"] - F.when(too_large, cell["bytes"]).otherwise(0)).alias("left"),
            too_large.alias("open"),
        )

    start = F.struct(F.lit(0).alias("n"), F.col("total").alias("left"), F.lit(True).alias("open"))
    counted = cells.select("cells", largest.alias("largest"), total.alias("total")).select(
        "cells", "largest", F.aggregate("largest", start, take, lambda s: s["n"]).alias("n")
    )
    alone = counted.select("cells", F.transform(F.slice("largest", F.lit(1), F.col("n")), lambda c: c["cell"]).alias("alone"))
    return alone.select("alone", F.filter("cells", lambda c: ~F.array_contains("alone", c["cell"])).alias("rest"))


def _capacity(shards: Column) -> Column:
    """The smallest capacity with which ``rest`` fits into the shards."""

    def needed(capacity: Column) -> Column:
        def put(state: Column, cell: Column) -> Column:
            full = state["load"] + cell["bytes"] > capacity
            return F.struct(
                (state["shards"] + full.cast("int")).alias("shards"),
                F.when(full, cell["bytes"]).otherwise(state["load"] + cell["bytes"]).alias("load"),
            )

        return F.aggregate("rest", F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("load")), put, lambda s: s["shards"])

    def halve(state: Column, _: Column) -> Column:
        middle = F.shiftright(state["low"] + state["high"], 1)
        fits = needed(middle) <= shards
        return F.when(state["low"] >= state["high"], state).otherwise(
            F.when(fits, F.struct(state["low"].alias("low"), middle.alias("high"))).otherwise(
                F.struct((middle + 1).alias("low"), state["high"].alias("high"))
            )
        )

    largest = F.coalesce(F.array_max(F.transform("rest", lambda c: c["bytes"])), F.lit(0).cast("long"))
    total = F.aggregate("rest", F.lit(0).cast("long"), lambda s, c: s + c["bytes"])
    start = F.struct(largest.alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda s: s["high"])


def shard_of_cells(sizes: DataFrame, shards: int) -> DataFrame:
    """Assign each ``cell`` with its ``bytes`` to a ``shard``; cells keep their order over the shards they share."""
    row = sizes.agg(F.array_sort(F.collect_list(F.struct("cell", "bytes"))).alias("cells"))
    split = _with_own_shards(row, shards).checkpoint()
    sized = split.withColumn("capacity", _capacity(shards - F.size("alone"))).checkpoint()

    open_shards = shards - F.size("alone")

    def pack(state: Column, cell: Column) -> Column:
        full = state["load"] + cell["bytes"] > F.col("capacity")
        return F.struct(
            F.when(full, cell["bytes"]).otherwise(state["load"] + cell["bytes"]).alias("load"),
            F.when(full, F.array_append(state["firsts"], state["last"])).otherwise(state["firsts"]).alias("firsts"),
            cell["cell"].alias("last"),
        )

    def cut(state: Column, cell: Column) -> Column:
        left = open_shards - F.size(state["cuts"]) - 1  # shards after this one
        share = (F.col("total") - state["gone"]) / (left + 1)
        rest_fits = (left > 0) & (cell["cell"] >= F.coalesce(F.try_element_at("firsts", F.greatest(left, F.lit(1))), F.lit(-1)))
        closer = share - state["load"] <= state["load"] + cell["bytes"] - share
        full = (state["load"] + cell["bytes"] > F.col("capacity")) | (rest_fits & closer & (state["load"] > 0))
        return F.struct(
            F.when(full, cell["bytes"]).otherwise(state["load"] + cell["bytes"]).alias("load"),
            F.when(full, state["gone"] + state["load"]).otherwise(state["gone"]).alias("gone"),
            F.when(full, F.array_append(state["cuts"], cell["cell"])).otherwise(state["cuts"]).alias("cuts"),
        )

    nothing, no_cells = F.lit(0).cast("long"), F.array().cast("array<int>")
    # From the end: the first cell from which on all cells fit into one shard, two shards, and so on.
    packed = F.aggregate(F.reverse("rest"), F.struct(nothing.alias("load"), no_cells.alias("firsts"), F.lit(0).alias("last")), pack, lambda s: s["firsts"])
    total = F.aggregate("rest", nothing, lambda s, c: s + c["bytes"])
    bounded = sized.select("alone", "rest", "capacity", packed.alias("firsts"), total.alias("total")).checkpoint()
    start = F.struct(nothing.alias("load"), nothing.alias("gone"), no_cells.alias("cuts"))
    cuts = bounded.select("alone", "rest", F.aggregate("rest", start, cut, lambda s: s["cuts"]).alias("cuts")).checkpoint()
    own = cuts.select(F.posexplode("alone").alias("shard", "cell")).select("cell", "shard")
    shared = cuts.select("alone", "cuts", F.explode("rest.cell").alias("cell")).select(
        "cell", (F.size("alone") + F.size(F.filter("cuts", lambda c: c <= F.col("cell")))).alias("shard")
    )
    return own.unionByName(shared)


def shard(documents: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards, numbered from 0, with near equal bytes in each.

    Returns (``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``) per row: ``size`` is the text's UTF-8
    bytes plus one, ``slot`` counts the rows of a shard from 0 without gaps. Null texts count as empty; repeated
    rows and null ids each get a slot; other columns are not looked at; an empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
    ).checkpoint()
    sizes = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).checkpoint()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = shard_of_cells(sizes, shards).join(sizes, "cell").select(
        "cell",
        "shard",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("cell_start"),
        F.ceil(F.col("rows") / PART_ROWS).alias("parts"),
    )
    # At most one row per cell, hence bounded by CELL_BITS.
    placed = rows.join(F.broadcast(plan.checkpoint()), "cell").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    parts = placed.where("parts > 1").groupBy("cell", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("cell", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    place = F.row_number().over(Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        placed.withColumn("place", place)
        .join(starts, ["cell", "part"], "left")
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("cell_start") + F.coalesce("part_start", F.lit(0)) + F.col("place")).alias("slot"),
        )
    )
