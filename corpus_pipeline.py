"""Prepares a text corpus for training: from raw documents to token ids.

Each stage takes a session, the documents that the stage before it kept, and the
folder of source tables. All but the last return the columns of documents and a key of
the row, which the first stage gives. Ids can be missing or repeated with other texts, so
what a stage finds out about a row is joined back by that key. It is unstable until it is
written: each stage must read what the one before it wrote.

What a stage decides is written first, without the texts. Spark then knows its size and, as long
as it is small, ships it to the tasks instead of moving every text. Null and empty texts count as
poor documents or as copies of each other; texts of any length are processed whole; empty tables
give an empty result.

    run(spark, "/data/sources")
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, decontaminate, quality, queries, secret_scan, simhash
from salesmart.llm.stored import stored
from salesmart.session import checkpoint_root

MASK = "[secret]"
ROW = "row_key"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled source documents."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out())
    model = quality.fit(queries.table(spark, sf_dir, "documents"), labels)
    return quality.keep_good(docs.withColumn(ROW, F.monotonically_increasing_id()), model, queries.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, one without an id only if none has one."""
    groups = simhash.near_duplicates(docs, ROW, shingle_words=4, max_distance=4).select(F.col("doc_id").alias(ROW), "component_id")
    rows = groups.join(docs.select(ROW, "doc_id"), ROW).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first")
    kept = rows.groupBy("component_id").agg(first).select(f"first.{ROW}")
    dropped = stored(rows.join(kept, ROW, "left_anti").select(ROW), "copies")
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.find_passages(docs, queries.table(spark, sf_dir, "benchmark"), ROW)
    dropped = stored(found.select(F.col("doc_id").alias(ROW)).distinct(), "contaminated")
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret by a mark; the number of characters follows the text."""
    found = secret_scan.scan(docs, queries.new_ledger(spark), ROW)
    found = stored(found.where(F.size("spans") > 0).select(F.col("path").alias(ROW), "spans"), "secrets")
    masked = docs.join(found, ROW, "left").withColumn(
        "text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(secret_scan.mask(F.col("text"), F.col("spans"), MASK))
    )
    return masked.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text that they decode to."""
    return bpe.encode(docs, f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER}")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result to the shared folder before the next one reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
