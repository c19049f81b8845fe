"""Intermediate tables, written once to the folder that all workers share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from ..session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows beside the session's checkpoints and read them back.

    Later steps start from the files, so a lost executor costs no more than its own tasks,
    and the rows are computed once, where a checkpoint computes them twice.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
