"""Insert-only loaders of the customer and product dimensions.

A source row becomes a new dimension row when its business id is not in the
dimension yet and its text fits the warehouse's column limits; rows with
over-long text are set aside. Existing rows are never changed (the tables
have no history columns). New keys continue after the largest existing key in
ascending business-id order, assigned without a single-task window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..operators import checks, joins, keys
from ..sources import schemas


@dataclass
class DimensionLoad:
    dimension: DataFrame  # the whole dimension after the load
    inserted: DataFrame  # the new rows only
    set_aside: DataFrame  # source rows refused for over-long text
    repeated_ids: DataFrame  # business ids held under more than one key


def utc_now() -> dt.datetime:
    """The run's timestamp: UTC, whole seconds, without a time zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def load_dimension(
    existing: DataFrame,
    source: DataFrame,
    id_col: str,
    key_col: str,
    mapping: dict[str, str],
    limits: dict[str, int],
    now: dt.datetime,
    budget: int = joins.BROADCAST_BUDGET,
) -> DimensionLoad:
    """Generic insert-only load; ``mapping`` maps dimension columns to source columns."""
    fits = ~text.any_too_long(limits)
    known = existing.select(F.col(id_col).alias("_known_id")).where(F.col("_known_id").isNotNull())
    fresh = source.where(F.col(id_col).isNotNull()).join(
        known, F.col(id_col) == F.col("_known_id"), "left_anti"
    )
    set_aside = fresh.where(~fits)
    candidates = fresh.where(fits).select(
        F.col(id_col), *[F.col(src).alias(dst) for dst, src in mapping.items() if dst != id_col]
    )
    start = keys.max_key(existing, key_col)
    inserted = keys.assign_keys(candidates, id_col, key_col, start=start).withColumn(
        "created_at", F.lit(now).cast("timestamp_ntz")
    )
    columns = existing.columns
    dimension = existing.unionByName(inserted.select(*columns))
    return DimensionLoad(dimension, inserted.select(*columns), set_aside, checks.repeated_keys(existing, id_col))


CUSTOMER_MAPPING = {
    "customer_id": "customer_id",
    "full_name": "full_name",
    "email_address": "email_address",
    "city": "city",
    "country": "country",
}

PRODUCT_MAPPING = {
    "product_id": "product_id",
    "english_product_name": "product_name",
    "product_subcategory": "subcategory",
    "product_category": "category",
}


def load_customer_dimension(existing: DataFrame, source_customers: DataFrame, now: dt.datetime) -> DimensionLoad:
    return load_dimension(
        existing.select(*schemas.DIM_CUSTOMER.fieldNames()),
        source_customers,
        "customer_id",
        "customer_key",
        CUSTOMER_MAPPING,
        schemas.CUSTOMER_TEXT_LIMITS,
        now,
    )


def load_product_dimension(existing: DataFrame, source_products: DataFrame, now: dt.datetime) -> DimensionLoad:
    return load_dimension(
        existing.select(*schemas.DIM_PRODUCT.fieldNames()),
        source_products,
        "product_id",
        "product_key",
        PRODUCT_MAPPING,
        schemas.PRODUCT_TEXT_LIMITS,
        now,
    )


def repaired_customers(dim_customer: DataFrame, source_customers: DataFrame) -> DataFrame:
    """One row per customer id, under its smallest key, with the source's present values.

    A customer that the source lacks, or whose text there is too long, keeps the values it has.
    """
    columns = schemas.DIM_CUSTOMER.fieldNames()
    kept = dim_customer.groupBy("customer_id").agg(F.min_by(F.struct(*columns), "customer_key").alias("_row")).select("_row.*")
    texts = list(schemas.CUSTOMER_TEXT_LIMITS)
    source = source_customers.where(~text.any_too_long(schemas.CUSTOMER_TEXT_LIMITS)).select(
        "customer_id", F.struct(*texts).alias("_source")
    )
    joined = kept.join(source, "customer_id", "left")
    current = {c: F.when(F.col("_source").isNull(), F.col(c)).otherwise(F.col(f"_source.{c}")) for c in texts}
    return joined.withColumns(current).select(*columns)
