"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint from its word shingles. Fingerprints that
differ in few bits are found by covering hashing: every bit position gets a
non-zero vector of ``max_distance + 1`` binary digits, and every such vector is
also a mask that keeps the positions whose vector has an odd overlap with it.
For any set of up to ``max_distance`` positions some mask leaves all of them out,
so two fingerprints within that distance agree under at least one mask: no pair
is missed, whatever the data.

Texts with equal fingerprints are represented by their smallest id from the
start. Members of a bucket are compared in blocks of bounded size, and a block
hands on a spanning forest of its links rather than all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_root

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory of a very long text.
COUNTED_AT_ONCE = 1 << 16
#: Most members of a bucket that one group compares.
BLOCK = 4096


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if it
    is set in more than half of the shingles' hashes. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:shingles], ends[-shingles:]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, shingles, COUNTED_AT_ONCE):
        spans = zip(starts[at : at + COUNTED_AT_ONCE].tolist(), ends[at : at + COUNTED_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per row of ``documents``: (``doc_id`` long, ``fingerprint`` long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    narrow = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(max_distance: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of which one clears any ``max_distance`` positions."""
    vectors = (1 << (max_distance + 1)) - 1
    of_bit = [bit % vectors + 1 for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (of_bit[bit] & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def spanning_links(prints: np.ndarray, ids: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the members just as all pairs within the distance would, fewer than there are members."""
    links: list[tuple[int, int]] = []
    left = np.arange(len(prints))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            found, left = left[near], left[~near]
            links += [(int(ids[at]), int(ids[other])) for other in found]
            reached += found.tolist()
    return links


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            members = groups.flatten()
            prints = members.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = members.field("node").to_numpy(zero_copy_only=False)
            sizes = groups.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            first = (ends - sizes)[sizes == 2]
            near = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= max_distance]
            src, dst = [ids[near]], [ids[near + 1]]
            for a, b in zip((ends - sizes)[sizes > 2], ends[sizes > 2]):
                if links := spanning_links(prints[a:b], ids[a:b], max_distance):
                    pairs = np.array(links, np.int64)
                    src.append(pairs[:, 0])
                    dst.append(pairs[:, 1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return run


def link_fingerprints(classes: DataFrame, max_distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (``src``, ``dst``) that connect all ``node`` whose ``fingerprint`` differ in at most ``max_distance`` bits."""
    masked = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in covering_masks(max_distance)])
    keyed = classes.select("node", "fingerprint", F.posexplode(masked).alias("mask", "kept"))
    shared = keyed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (
        keyed.join(shared, ["mask", "kept"])
        .select("mask", "kept", "node", "fingerprint", own.alias("own"), other.alias("other"))
        .groupBy("mask", "kept", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("group"))
        .where(F.size("group") > 1)
        .select("group")
        .mapInArrow(_links(max_distance), "src long, dst long")
    )


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block: int = BLOCK,
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns (``doc_id``, ``fingerprint`` as 16 lowercase hex digits, ``component_id``),
    one row per row with an id; ``component_id`` is the smallest id of the group. Null texts
    count as empty, each row of a repeated id is judged by its own text, other columns are
    not looked at, and an empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    components = connected_components(classes, link_fingerprints(classes, max_distance, block), "node").withColumnRenamed("component", "component_id")
    of_print = classes.join(components, "node").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
