"""Idempotent upsert on plain tables: classify, then rewrite.

``classify_changes`` matches source rows to the target by key and labels each
one INSERT (no target row), UPDATE (a tracked column differs) or nothing.
A tracked column compares with NULL replaced by its sentinel, so NULL and the
sentinel count as equal (a price going from NULL to 0 alone is no change); a
column tracked with sentinel ``None`` compares NULL-safely instead.

When the source is provably small, its keys are broadcast first, so only target
rows that the source names are shuffled to the change test; otherwise both
sides are shuffled on the key once. Callers pass only the part of the target
that the source can touch.

``apply_changes`` keeps every target row whose key the change set does not
touch and adds the changed rows; nothing is ever deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import joins

INSERT = "INSERT"
UPDATE = "UPDATE"


def differs(target_col: Column, source_col: Column, sentinel) -> Column:
    """The change test of one tracked column (see the module docstring)."""
    if sentinel is None:
        return ~target_col.eqNullSafe(source_col)
    s = F.lit(sentinel)
    return F.coalesce(target_col, s) != F.coalesce(source_col, s)


def classify_changes(
    source: DataFrame,
    target: DataFrame,
    key: str,
    tracked: dict[str, object],
    carry: list[str] = (),
    source_rows: int | None = None,
    budget: int = joins.BROADCAST_BUDGET,
) -> DataFrame:
    """Source rows that the merge writes, with ``action`` and ``_t_<col>`` for carried target columns.

    ``carry`` names target columns to bring along (e.g. the surrogate key that
    an update keeps). ``source_rows`` is the source's row count when the
    caller knows it; it decides whether the source is broadcast.
    """
    carried = list(dict.fromkeys([*carry]))
    t = target.select(
        F.col(key).alias("_t_id"),
        *[F.col(c).alias(f"_t_{c}") for c in dict.fromkeys([*tracked, *carried])],
    )
    if source_rows is not None and joins.fits_broadcast(source.select(key), budget, rows=source_rows):
        t = t.join(F.broadcast(source.select(key)), F.col("_t_id") == F.col(key), "left_semi")
    joined = source.join(t, source[key] == t["_t_id"], "left")
    changed = reduce(
        lambda a, b: a | b,
        [differs(F.col(f"_t_{c}"), F.col(c), sentinel) for c, sentinel in tracked.items()],
    )
    action = F.when(F.col("_t_id").isNull(), F.lit(INSERT)).when(changed, F.lit(UPDATE))
    keep = [*source.columns, *[f"_t_{c}" for c in carried]]
    return joined.withColumn("action", action).where(F.col("action").isNotNull()).select(*keep, "action")


def apply_changes(
    target: DataFrame,
    changed_rows: DataFrame,
    key: str,
    changed_count: int | None = None,
    budget: int = joins.BROADCAST_BUDGET,
) -> DataFrame:
    """Target rows not touched by the change set, plus the changed rows (same layout).

    Every partition of the result covers a narrow span of keys if the target's do.
    """
    touched = changed_rows.select(F.col(key).alias("_c_id"))
    changed = changed_rows.select(*target.columns)
    if changed_count is not None and joins.fits_broadcast(touched, budget, rows=changed_count):
        kept = target.join(F.broadcast(touched), target[key] == touched["_c_id"], "left_anti")
        return kept.unionByName(changed.repartitionByRange(key))
    # Old and new rows of a key meet in the ranges that they are written in, so the target is shuffled once.
    rows = target.withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
    latest = F.max("_new").over(Window.partitionBy(key))
    return rows.repartitionByRange(key).withColumn("_latest", latest).where("_new = _latest").select(*target.columns)


def change_counts(changes: DataFrame) -> dict[str, int]:
    """Inserted, updated and total, from a change set (one small aggregate)."""
    row = changes.agg(
        F.count_if(F.col("action") == INSERT).alias("inserted"),
        F.count_if(F.col("action") == UPDATE).alias("updated"),
    ).first()
    inserted, updated = int(row["inserted"] or 0), int(row["updated"] or 0)
    return {"inserted": inserted, "updated": updated, "total": inserted + updated}
