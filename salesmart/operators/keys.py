"""Surrogate key assignment that scales past one task.

A global ``row_number()`` without a partition moves every row to one task.
Instead the ordering column is cut into buckets at approximate quantiles
(computed once, a bounded list of boundaries), rows are counted per bucket
(one small aggregate), a running sum over the bucket counts gives each
bucket's offset, and ``row_number`` runs inside each bucket only. The key is
start + offset + row number, which equals the global numbering.

Every step is a deterministic function of the data, so re-running any part
after a lost executor yields the same keys (unlike partition-id based
numbering, whose range bounds depend on sampling seeds).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target rows per numbering bucket; a task of the numbering window gets one or two neighbouring buckets.
ROWS_PER_BUCKET = 250_000


def _boundaries(df: DataFrame, order_by: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(order_by).cast("double").alias("_v")).approxQuantile("_v", probs, 0.25 / buckets)
    return sorted(set(cuts))


def assign_keys(
    df: DataFrame,
    order_by: str,
    key_col: str,
    start: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering rows start+1, start+2, ... in ascending ``order_by``.

    ``order_by`` must be non-null and unique among the rows. ``start`` is the
    previous maximum key (see ``max_key``); ``rows`` the row count if known.
    """
    spark = df.sparkSession
    n = df.count() if rows is None else rows
    if n == 0:
        return df.withColumn(key_col, F.lit(None).cast("long")).limit(0)
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, min(parallelism, n), math.ceil(n / ROWS_PER_BUCKET))
    cuts = _boundaries(df, order_by, buckets) or [0.0]  # Bucketizer needs at least two buckets
    splits = [-math.inf, *cuts, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(
        df.withColumn("_v", F.col(order_by).cast("double"))
    ).withColumn("_b", F.col("_b").cast("int"))
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, so this unpartitioned window is bounded by the bucket count.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(int(start))).alias("_off"))
    # Neighbouring buckets go to one task; dealt by their hash, several would meet in some tasks and none in others.
    dealt = bucketed.repartitionByRange(buckets, "_b") if buckets > parallelism else bucketed
    numbered = dealt.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(order_by)))
    out = numbered.join(F.broadcast(offsets), "_b").withColumn(key_col, (F.col("_off") + F.col("_rn")).cast("long"))
    return out.drop("_v", "_b", "_rn", "_off")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
