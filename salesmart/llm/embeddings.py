"""Near-duplicate vectors by cross-polytope hashing with multiprobe buckets.

A vector is rotated at random (sign flips and fast Hadamard transforms) and hashed to
the axis it lies closest to, with its sign. Two such hashes name a bucket of a table.
Every vector goes into the few buckets of each table that it fits best, so near vectors
that a border parts still meet. Pairs that share a bucket are verified by their cosine
in double precision. With the standard tables and probes, 99.7 % of the pairs whose
cosine is exactly 0.9 meet, and nearly all closer ones.

Equal vectors are one member with a count. Buckets are compared in blocks of bounded
size, which hand on each member's number of links and the smallest member it is connected
with, never all pairs. A pair that meets in several buckets counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import checkpoint_root
from .stored import stored

TABLES, PROBES = 4, 4
#: Choices of the closest axes of the two hashes of a table, of which the best ones are probed.
CHOICES = np.array([(0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0)])
#: Most members of a bucket's block; two blocks are compared at a time.
BLOCK = 1024
#: Vectors that are rotated together; they fit in a processor's cache.
HASHED_AT_ONCE = 2048
#: Most cosines held at a time while small buckets are compared together.
COSINES = 1 << 22
#: Members after which the comparison of buckets starts anew, so that its memory stays bounded.
MEMBERS = 1 << 16


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each column, whose length is a power of two."""
    size, step = len(columns), 1
    while step < size:
        pairs = columns.reshape(-1, 2, step, columns.shape[1])
        turned = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=turned[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=turned[:, 1])
        columns = turned.reshape(size, -1)
        step *= 2
    return columns / np.sqrt(size, dtype=columns.dtype)


def _closest_axes(rows: np.ndarray, count: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The axes that each row lies closest to, numbered with their sign, and how far it reaches along them."""
    heights, each, axes, reach = np.abs(rows), np.arange(len(rows)), [], []
    for _ in range(count):
        best = heights.argmax(1)
        axes.append(2 * best + (rows[each, best] < 0))
        reach.append(heights[each, best])
        heights[each, best] = -1
    return np.stack(axes, 1), np.stack(reach, 1)


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets of each unit vector as numbers, ``tables * probes`` of them; no number is used by two tables."""
    size = max(4, 1 << (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(size).choice(np.float32([-1, 1]), (tables, 2, 3, size, 1))
    of_table = 2**31 // tables  # very long vectors have more buckets than this; some then share a number
    first, second = CHOICES.T
    keys = np.empty((len(vectors), tables * probes), np.int32)
    for start in range(0, len(vectors), HASHED_AT_ONCE):
        part = vectors[start : start + HASHED_AT_ONCE]
        padded = np.zeros((size, len(part)), np.float32)
        padded[: part.shape[1]] = part.T
        for table in range(tables):
            hashes = []
            for rotation in signs[table]:
                turned = padded
                for flips in rotation:
                    turned = hadamard(turned * flips)
                hashes.append(_closest_axes(np.ascontiguousarray(turned.T)))
            (axes, reach), (other_axes, other_reach) = hashes
            loss = (reach[:, :1] - reach[:, first]) ** 2 + (other_reach[:, :1] - other_reach[:, second]) ** 2
            chosen = np.argsort(loss, axis=1, kind="stable")[:, :probes]
            buckets = (axes[:, first] * 2 * size + other_axes[:, second]) % of_table + table * of_table
            keys[start : start + len(part), table * probes : (table + 1) * probes] = np.take_along_axis(buckets, chosen, 1)
    return keys


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(2)
        lengths = vectors.value_lengths().to_numpy()
        keys: list[list[int]] = [[]] * len(lengths)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            values = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)
            for row, found in zip(rows, bucket_keys(_unit(values)).tolist()):
                keys[row] = found
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int32()))], ["node", "copies", "vector", "keys"])


def close_pairs(units: np.ndarray, group: np.ndarray, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (``a`` before ``b``) of unit vectors of one group with at least that cosine; groups lie together.

    Groups of equal size are compared in one go, as most are small.
    """
    _, starts, sizes = np.unique(group, return_index=True, return_counts=True)
    for size in np.unique(sizes[sizes > 1]):
        alike = starts[sizes == size]
        at_once = max(1, COSINES // size**2)
        for first in range(0, len(alike), at_once):
            members = alike[first : first + at_once, None] + np.arange(size)
            vectors = units[members]
            of, a, b = np.nonzero(np.triu(vectors @ vectors.transpose(0, 2, 1) >= least_cosine, 1))
            yield members[of, a], members[of, b]


def met_before(mine: np.ndarray, theirs: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the two members of each pair share a bucket with a smaller number than ``key``."""
    before = np.zeros(len(key), bool)
    for at in range(0, mine.shape[1], PROBES):
        of_table = theirs[:, at : at + PROBES]
        smaller = of_table < key[:, None]
        for probe in range(at, at + PROBES):
            before |= ((mine[:, probe, None] == of_table) & smaller).any(axis=1)
    return before


def smallest_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` places that each place is connected with by the pairs."""
    low = np.arange(count)
    while len(a):
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low != low[low]).any():
            low = low[low]
        apart = low[a] != low[b]
        a, b = a[apart], b[apart]
    return low


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of buckets after about ``MEMBERS`` members."""
    for batch in batches:
        part = np.cumsum(batch.column(1).value_lengths().to_numpy()) // MEMBERS
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(start, end - start)


def _compare(least_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            members = batch.column(1).flatten()
            sizes = batch.column(1).value_lengths().to_numpy()
            group, key = np.repeat(np.arange(len(sizes)), sizes), np.repeat(batch.column(0).to_numpy(), sizes)
            node, copies, own = (members.field(name).to_numpy() for name in ("node", "copies", "own"))
            nodes, place = np.unique(node, return_inverse=True)
            links, pairs = np.zeros(len(nodes), np.int64), [np.zeros((2, 0), np.int64)]
            two_blocks = np.zeros(len(sizes), bool)
            two_blocks[group[1:][(own[1:] != own[:-1]) & (group[1:] == group[:-1])]] = True
            lengths = members.field("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                units = _unit(members.field("vector").take(pa.array(rows)).flatten().to_numpy().reshape(-1, length))
                keys = members.field("keys").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                for a, b in close_pairs(units, group[rows], least_cosine):
                    # Members of two blocks are compared across them only; each block has a group of its own.
                    new = ~two_blocks[group[rows[a]]] | (own[rows[a]] != own[rows[b]])
                    a, b = a[new], b[new]
                    new = ~met_before(keys[a], keys[b], key[rows[a]])
                    a, b = rows[a[new]], rows[b[new]]
                    np.add.at(links, place[a], copies[b])
                    np.add.at(links, place[b], copies[a])
                    pairs.append(np.stack([place[a], place[b]]))
            low = smallest_linked(*np.concatenate(pairs, axis=1), len(nodes))
            linked = np.flatnonzero(links)
            columns = [pa.array(nodes[linked]), pa.array(nodes[low[linked]]), pa.array(links[linked])]
            yield pa.RecordBatch.from_arrays(columns, ["src", "dst", "links"])

    return run


def near_duplicates(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9, block: int = BLOCK
) -> DataFrame:
    """Link vectors by cosine and group them.

    Returns (``vec_id``, ``n_links``, ``component_id``, ``kept``) per row with an id: the other rows linked directly, the
    smallest id reachable by links, and whether that is the row itself. Vectors that are null, empty or zero, or hold null
    or non-finite numbers, link with nothing; so do vectors of different lengths. Repeated rows link with each other, rows
    without an id are left out, other columns are not looked at, and an empty table gives an empty result.
    """
    checkpoint_root(embeddings.sparkSession)
    held = embeddings.schema[vector_col].dataType
    number = "float" if isinstance(held, T.ArrayType) and isinstance(held.elementType, T.FloatType) else "double"
    vector = F.col(vector_col).cast(f"array<{number}>")
    rows = embeddings.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Negative zero equals zero, but groups apart from it.
    sound = rows.where(usable).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast(number)))
    classes = sound.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.select("node", "copies", "vector"), "vectors")
    placed = stored(classes.mapInArrow(_add_buckets, f"node long, copies long, vector array<{number}>, keys array<int>"), "buckets")
    keyed = placed.select("node", "copies", "vector", "keys", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = (
        placed.select(F.explode(F.array_distinct("keys")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    )
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    found = (
        keyed.join(sizes, "key")
        .select("key", "node", "copies", "vector", "keys", own.alias("own"), other.alias("other"))
        .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "copies", "own", "vector", "keys")).alias("group"))
        .select("key", "group")
        .mapInArrow(_compare(least_cosine), "src long, dst long, links long")
    )
    found = stored(found, "links")
    links = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(classes.select("node"), found.where("src != dst").select("src", "dst"), "node")
    of_class = classes.join(components, "node").join(links, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.col("component").alias("component_id")
    )
    linked = sound.join(of_class, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
