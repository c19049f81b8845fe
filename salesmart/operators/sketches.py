"""Values that hold a given share of a column's rows, in one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, min_share: float, max_error_share: float) -> DataFrame:
    """Values with share >= ``min_share``, estimated within ``max_error_share`` * n by Spark's top-k summary.

    Returns ``value``, ``approx_count``, ``rows`` (n) and ``share``. Values whose
    true share is below ``min_share - max_error_share`` never appear.
    """
    most = int(1 / (min_share - max_error_share)) + 1
    tracked = max(10_000, int(8 / max_error_share))
    summary = df.select(F.col(column).alias("value")).agg(
        F.expr(f"approx_top_k(value, {most}, {tracked}) FILTER (WHERE value IS NOT NULL)").alias("top"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (
        summary.select("rows", F.explode("top").alias("top"))
        .select(
            F.col("top.item").alias("value"),
            F.col("top.count").cast("double").alias("approx_count"),
            "rows",
            (F.col("top.count") / F.col("rows")).alias("share"),
        )
        .where(F.col("share") >= min_share - max_error_share)
    )
