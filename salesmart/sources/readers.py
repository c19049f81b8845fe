"""Readers of the operational sources.

Every read is a full read with a declared schema: no inference and no
incremental filter, so the load always sees the whole source as it is now.
Parquet is the default; CSV and JDBC are accepted for sources that live there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


def read_source(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one typed rowset from a file location or a JDBC table or query.

    ``fmt`` is ``parquet``, ``csv`` (headerless unless ``options`` say
    otherwise) or ``jdbc`` (``location`` is then the ``dbtable`` value, and
    ``options`` carry the url, driver and partition bounds).
    """
    opts = dict(options or {})
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=location, **opts).load()
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema)
    if opts:
        reader = reader.options(**opts)
    return reader.format(fmt).load(location)


def source_path(sources_dir: str, name: str) -> str:
    return f"{sources_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, sources_dir: str, name: str) -> DataFrame:
    """Read one of the named operational tables from a folder of Parquet files."""
    return read_source(spark, source_path(sources_dir, name), (schemas.SOURCE_SCHEMAS | schemas.OTHER_SCHEMAS)[name])


def order_lines(spark: SparkSession, sources_dir: str) -> DataFrame:
    return read_named(spark, sources_dir, "order_lines")


def order_headers(spark: SparkSession, sources_dir: str) -> DataFrame:
    return read_named(spark, sources_dir, "order_headers")


def order_line_updates(spark: SparkSession, sources_dir: str) -> DataFrame:
    return read_named(spark, sources_dir, "order_line_updates")


def source_customers(spark: SparkSession, sources_dir: str) -> DataFrame:
    return read_named(spark, sources_dir, "source_customers")


def source_products(spark: SparkSession, sources_dir: str) -> DataFrame:
    return read_named(spark, sources_dir, "source_products")


def customer_dim(spark: SparkSession, sources_dir: str) -> DataFrame:
    return read_named(spark, sources_dir, "customer_dim")
