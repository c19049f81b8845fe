"""Pairs of texts within two typing errors of each other, found without comparing all with all.

A text is cut in five pieces of even length. Two insertions, deletions or replacements damage at
most two of them, so the other three stand unchanged in the other text, moved by two places at
most. Every text is listed under what is left of it without any two pieces, and texts that share
an entry are verified. This misses no pair, and unlike a single piece (a common city, say) three
fifths of a text are shared by few.

Pieces of very short texts say little. Two texts are also at most two errors apart only if some
text is left when up to two characters are removed from each, so texts of up to ``SHORT``
characters are listed under all that they can become in that way.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 2
PIECES = 5
SHORT = 12


def _without_one(text: Column) -> Column:
    """The text without its first, its second, ... its last character."""
    each = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(each, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(text: Column) -> Column:
    once = _without_one(text)
    return F.transform(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))), lambda rest: F.xxhash64(rest))


def _rest(text: Column, longer: int, first: int, second: int, moved: int) -> Column:
    """Hash of what a text has in common with one that lacks its ``longer`` additional characters, but for two pieces.

    The pieces are those of the other text. What stands between the two damaged ones is ``moved``
    places further on here, and what follows them ``longer`` places.
    """
    length = F.length(text) - longer
    start = [F.floor(length * i / PIECES).cast("int") for i in range(PIECES + 1)]

    def stretch(a: int, b: int, by: int) -> Column:
        return F.substring(text, start[a] + (by + 1), start[b] - start[a])

    kept = [(0, first, 0), (first + 1, second, moved), (second + 1, PIECES, longer)]
    return F.xxhash64(length, F.lit(first), F.lit(second), *[stretch(*run) for run in kept if run[0] < run[1]])


def _rests(text: Column, errors: int) -> Column:
    """The text's entries by pieces: its own, or with ``errors`` those of all texts that it can come from by so many.

    Errors that fall into one piece count with its neighbour as the second one; two pieces further
    apart have one error each.
    """
    entries = []
    for first, second in combinations(range(PIECES), 2):
        for longer in range(-errors, errors + 1):
            between = [m for m in (-1, 0, 1) if abs(m) < errors and abs(longer - m) < errors] if errors and second > first + 1 else [0]
            entries += [_rest(text, longer, first, second, moved) for moved in between]
    return F.array(*entries)


def _entries(text: str, errors: int) -> Column:
    """Hashes under which a text is listed; one side of the join allows for the errors."""
    column, length = F.col(text), F.length(text)
    none = F.array().cast("array<bigint>")
    short = F.when(length <= SHORT + errors, _shortened(column)).otherwise(none)
    return F.explode(F.array_distinct(F.concat(short, F.when(length > SHORT - errors, _rests(column, errors)).otherwise(none))))


def near_texts(left: DataFrame, right: DataFrame, text: str = "text") -> DataFrame:
    """(``left``, ``right``, ``distance``) for every two different or equal texts with at most two errors between them.

    Repeated texts count once; null texts match nothing. Texts of ``left`` have several times as many
    entries as those of ``right``, so let it be the smaller side.
    """
    # Few bytes of text become many entries, so the texts are dealt to a given number of tasks.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [
        side.where(F.col(text).isNotNull()).select(F.col(text).alias(name)).distinct().repartition(tasks)
        .select(name, _entries(name, errors).alias("entry"))
        for side, name, errors in ((left, "left", MOST), (right, "right", 0))
    ]
    # Each text has many entries, which size estimates do not see: neither side may be taken for small and broadcast.
    candidates = sides[0].hint("merge").join(sides[1], "entry")
    return candidates.withColumn("distance", F.levenshtein("left", "right", MOST)).where("distance >= 0").select("left", "right", "distance").distinct()
