"""Join helpers with an explicit size check before any broadcast.

A side is broadcast only when its row count, measured on the data, times an
upper estimate of its row width stays under a byte budget. Above the budget
the join is left to Spark's shuffle strategies (with AQE splitting skewed
partitions), so nothing unbounded is ever shipped to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import sketches

# Default budget for one broadcast side, in bytes.
BROADCAST_BUDGET = 64 * 1024 * 1024

_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def row_width(schema: T.StructType, string_width: int = 64) -> int:
    """Upper estimate of one row's in-memory size in a broadcast hash table."""
    width = 16
    for field in schema.fields:
        width += 8 + _WIDTHS.get(type(field.dataType), string_width)
    return width


def fits_broadcast(df: DataFrame, budget: int = BROADCAST_BUDGET, rows: int | None = None) -> bool:
    """Measure the side (a count, cheap on a projected table) and test the budget."""
    n = df.count() if rows is None else rows
    return n * row_width(df.schema) <= budget


def maybe_broadcast(df: DataFrame, budget: int = BROADCAST_BUDGET, rows: int | None = None) -> DataFrame:
    """Return ``broadcast(df)`` when it provably fits the budget, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, budget, rows) else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (e.g. the calendar)."""
    return F.broadcast(df)


# Values holding at least this share of one side's rows are joined apart from the rest.
HOT_SHARE = 0.01


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Join ``left`` to ``right`` (unique on ``right_key``) with the rows of hot keys spread over many tasks.

    Keys holding at least ``hot_share`` of ``left``'s rows are found with a
    bounded top-k summary (at most 2 / hot_share candidates). Their rows are
    dealt out by a number that the hash of the whole row gives, and their
    matching ``right`` rows are repeated for every number. NULL keys, which
    match nothing, are dealt out likewise. So one shuffle join does for all rows, and
    ``left``, which may be costly to compute, is not computed anew for every kind of key.
    """
    hot = [r.value for r in sketches.heavy_hitters(left.select(left_key), left_key, hot_share, hot_share / 2).collect()]
    shares = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if how != "left":
        left = left.where(F.col(left_key).isNotNull())
    spread = F.col(left_key).isNull() | F.col(left_key).isin(hot) if hot else F.col(left_key).isNull()
    dealt = left.withColumn("_share", F.when(spread, F.pmod(F.xxhash64(*left.columns), F.lit(shares))).otherwise(F.lit(0)).cast("int"))
    every = F.sequence(F.lit(0), F.when(F.col(right_key).isin(hot), F.lit(shares - 1)).otherwise(F.lit(0)))
    repeated = right.withColumn("_right_share", F.explode(every) if hot else F.lit(0))
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_share") == F.col("_right_share"))
    return dealt.join(repeated, same, how).drop("_share", "_right_share")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    budget: int = BROADCAST_BUDGET,
    right_rows: int | None = None,
) -> DataFrame:
    """Join to a side that is unique on its key, so that no key of ``left`` fills a single task.

    ``right`` is broadcast if its measured size fits the budget; otherwise the join
    shuffles, with the rows of hot keys spread. ``how`` is left, inner or left_semi.
    """
    if fits_broadcast(right, budget, right_rows):
        return left.join(F.broadcast(right), F.col(left_key) == F.col(right_key), how)
    return skew_split_join(left, right, left_key, right_key, how)
