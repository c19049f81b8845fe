"""Business-id to surrogate-key lookups.

A dimension may hold one business id under several keys (inherited dirt); the
lookup reduces it to the smallest key per id first, so it never multiplies
input rows. The reduced map has two long columns per id; it is broadcast when
its measured size fits the budget. Otherwise the join shuffles, and ids that
hold a large share of the input (one customer may place a large share of all
orders) have their rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import joins


def key_map(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """One row per non-null business id with its smallest surrogate key."""
    return dim.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(key_col).alias(key_col))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    id_col: str,
    key_col: str,
    out_col: str | None = None,
    dim_id_col: str | None = None,
    budget: int = joins.BROADCAST_BUDGET,
    dim_rows: int | None = None,
) -> DataFrame:
    """Left-join ``key_col`` onto ``df`` by ``id_col``; a miss or a NULL id gives NULL.

    ``dim_rows``, the dimension's row count when already known, bounds the key
    map's size, so the map need not be counted before deciding to broadcast it.
    """
    dim_id_col = dim_id_col or id_col
    out_col = out_col or key_col
    keys = key_map(dim, dim_id_col, key_col).select(
        F.col(dim_id_col).alias("_lookup_id"), F.col(key_col).alias(out_col)
    )
    return joins.spread_join(df, keys, id_col, "_lookup_id", "left", budget, dim_rows).drop("_lookup_id")
