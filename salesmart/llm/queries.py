"""Ready-made corpus jobs over a folder of source tables.

Each takes a session and the folder that holds the tables as Parquet, applies one
operator to a whole table, and returns a compact result per row.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import bpe, decontaminate, embeddings, html_text, merkle, pii, quality, secret_scan, sharding, simhash, toxicity, whitening
from .stored import stored

SHARDS = 16
TOXIC_FROM = 0.3
GOOD_FROM = 0.7
TOKENIZER = "word_bpe_49k.json"
COMPONENTS, GRID_STEPS, GRID_ORIGIN = 32, 64, 1_000_000


def table(spark: SparkSession, sources: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sources}/{name}.parquet")


def new_ledger(spark: SparkSession) -> str:
    """A folder for a ledger that starts empty, beside the session's checkpoints."""
    return f"{checkpoint_root(spark)}/secret-ledger-{uuid4().hex}"


def held_out(doc_id: str = "doc_id"):
    """The quarter of the documents that no label is learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def secrets_in_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Counts and places of passwords, tokens, access keys and long hex strings in every document."""
    found = secret_scan.scan(table(spark, sources, "documents"), new_ledger(spark))
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [
        F.size(F.filter(kinds, lambda kind: kind == F.lit(rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.RULES
    ]
    text = secret_scan.as_digest_text(F.col("spans"))
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(text.cast("binary"), 256).alias("base_sha256"), text.alias("spans")
    )


def personal_data(spark: SparkSession, sources: str) -> DataFrame:
    """Counts of the strictly written mail, network, card and phone numbers of every document, and the places of all found."""
    found = pii.find_personal_data(table(spark, sources, "documents"), pii.fit())
    strict = F.filter("spans", lambda span: span["strict"])
    counts = [F.size(F.filter(strict, lambda span: span["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    base = secret_scan.as_digest_text(strict).cast("binary")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.as_digest_text(F.col("spans")).alias("spans"))


def linked_embeddings(spark: SparkSession, sources: str) -> DataFrame:
    """Number of close neighbours and group of every vector."""
    return embeddings.near_duplicates(table(spark, sources, "embeddings"))


def page_texts(spark: SparkSession, sources: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, sources, "pages")
    return html_text.extract(pages, keep=["url"]).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, sources: str) -> DataFrame:
    """Shard and place of every document, with near equal bytes per shard."""
    return sharding.shard(table(spark, sources, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Chance that each document is toxic, learnt from the labels outside the held-out quarter."""
    documents = table(spark, sources, "documents")
    model = toxicity.fit(documents, table(spark, sources, "labels").where(~held_out()))
    return _scored(toxicity.score(documents, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from the labels outside the held-out quarter."""
    documents = table(spark, sources, "documents")
    model = quality.fit(documents, table(spark, sources, "labels").where(~held_out()))
    return _scored(quality.score(documents, model), GOOD_FROM)


def near_duplicate_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, sources, "documents"), shingle_words=4, max_distance=4)


def benchmark_passages(spark: SparkSession, sources: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_passages(table(spark, sources, "documents"), table(spark, sources, "benchmark"))


def token_round_trip(spark: SparkSession, sources: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of the tokens and of the text they decode to.

    ``tokenizers`` is the folder of tokenizer definitions, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return bpe.round_trip(table(spark, sources, "documents"), f"{folder}/{TOKENIZER}")


def whitened_embeddings(spark: SparkSession, sources: str) -> DataFrame:
    """Every vector on up to 32 principal components with variance one, a row per vector and component."""
    vectors = table(spark, sources, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding"), GRID_STEPS, GRID_ORIGIN).alias("grid"))
    found = whitening.whiten(vectors, vector_col="grid", components=COMPONENTS)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.col("rows").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        F.col("of.whitened").alias("whitened"), F.col("of.explained").alias("explained"), "identity_error",
    )


def tamper_checks(spark: SparkSession, sources: str) -> DataFrame:
    """Proof of every document in the corpus manifest, tried on a third of the texts after a change of letter case.

    ``folded_root`` is the root that the presented row and its proof lead to; ``verified`` says whether it is the manifest's.
    """
    changed = F.translate("text", ascii_uppercase, ascii_lowercase)
    fields = ["doc_id", "source", "lang", "n_chars"]

    def leaf(text: Column) -> Column:
        return merkle.leaf_digest(*map(F.col, fields), text)

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = table(spark, sources, "documents").select(
        "doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(tampered, leaf(changed)).alias("presented")
    )
    proved = merkle.prove(stored(leaves, "corpus-leaves"))
    folded = merkle.fold(F.coalesce("presented", "leaf"), F.col("proof"))
    siblings = F.array_join(F.transform("proof", lambda step: step["siblings"]), "")
    rows = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
