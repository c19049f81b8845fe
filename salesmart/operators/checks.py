"""Constraint checks the warehouse enforces itself.

Parquet tables accept ``NOT NULL`` and keys in DDL without enforcing them, so
every guard here is an action whose result is read before anything is
published. Report variants return the offending values; ``enforce_*`` raise.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A write would break a declared key, not-null or foreign-key rule."""


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` that occur more than once, with their counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def enforce_unique(df: DataFrame, keys: list[str], table: str) -> None:
    for key in keys:
        sample = repeated_keys(df, key).limit(5).collect()
        if sample:
            raise ConstraintViolation(
                f"{table}.{key} repeats values, e.g. {[tuple(r) for r in sample]}"
            )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the number of NULLs per column, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def enforce_not_null(df: DataFrame, columns: list[str], table: str) -> None:
    row = null_counts(df, columns).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ConstraintViolation(f"{table} has NULLs in required columns: {bad}")


def foreign_key_orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-null ``key`` has no parent row; NULL keys pass."""
    parents = parent.select(F.col(parent_key).alias("_fk")).distinct()
    return df.where(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("_fk"), "left_anti")


def enforce_foreign_key(df: DataFrame, key: str, parent: DataFrame, parent_key: str, table: str) -> None:
    sample = foreign_key_orphans(df, key, parent, parent_key).select(key).limit(5).collect()
    if sample:
        raise ConstraintViolation(f"{table}.{key} has values without a parent row, e.g. {[r[0] for r in sample]}")


def surplus_values(df: DataFrame, keys: list[str]) -> dict[str, int]:
    """For each of the keys that repeats values, how many non-null ones it has beyond the first of each.

    The values of all keys are dealt to a given number of tasks before any are compared, so a task holds
    its share of them and not all that one large input file has.
    """
    entries = [
        F.struct(F.lit(key).alias("_key"), *[(F.col(c) if c == key else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in keys])
        for key in keys
    ]
    values = df.select(F.inline(F.array(*entries))).where(F.coalesce(*[F.col(c).cast("string") for c in keys]).isNotNull())
    dealt = values.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_key", *keys)
    repeats = dealt.groupBy("_key", *keys).agg((F.count(F.lit(1)) - 1).alias("more")).where("more > 0")
    return {row["_key"]: row["more"] for row in repeats.groupBy("_key").agg(F.sum("more").alias("more")).collect()}


def enforce_constraints(
    df: DataFrame,
    table: str,
    unique: list[str] = (),
    not_null: list[str] = (),
    foreign_key: tuple[str, DataFrame, str] | None = None,
) -> int:
    """Check required columns and one foreign key in one pass and keys in another; return the row count.

    The parent of the foreign key must be small (it is broadcast), as the
    calendar is; a NULL child key passes.
    """
    checked = df
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for column in not_null:
        aggs.append(F.count_if(F.col(column).isNull()).alias(f"_null_{column}"))
    if foreign_key is not None:
        column, parent, parent_key = foreign_key
        parents = F.broadcast(parent.select(F.col(parent_key).alias("_fk")).distinct())
        checked = df.join(parents, F.col(column) == F.col("_fk"), "left")
        aggs.append(F.count_if(F.col(column).isNotNull() & F.col("_fk").isNull()).alias("_orphans"))
    row = checked.agg(*aggs).first()
    surplus = surplus_values(df, list(unique)) if unique else {}
    problems = [f"{key} repeats {surplus[key]} values" for key in unique if key in surplus]
    for column in not_null:
        if row[f"_null_{column}"]:
            problems.append(f"{column} has {row[f'_null_{column}']} NULLs")
    if foreign_key is not None and row["_orphans"]:
        problems.append(f"{foreign_key[0]} has {row['_orphans']} values without a parent row")
    if problems:
        raise ConstraintViolation(f"{table}: " + "; ".join(problems))
    return int(row["_rows"])
