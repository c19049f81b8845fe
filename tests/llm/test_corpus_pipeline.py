"""The corpus stages on rows without an id and on repeated ids. All texts and passwords are made up."""

import random

import corpus_pipeline
from salesmart.llm import queries

ITEM = "which of these seven rivers flows past the old stone mill before it reaches the northern sea"


def words(seed: int, count: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(count))


def test_decisions_reach_rows_without_id_and_with_repeated_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(queries, "GOOD_FROM", -1.0)  # every text passes the first stage
    secret = "password = abcd1234efgh"
    rows = [
        (None, f"{words(1)} {secret} {words(2)}"),
        (1, f"{secret} {words(3)}"),
        (1, f"{words(4)} {secret}"),
        (2, words(5)),
        (2, words(5)),
        (None, words(5)),
        (None, words(6)),
        (None, words(6)),
        (3, words(7)),
        (3, f"{words(8)} {ITEM}"),
        (None, f"{words(9)} {ITEM}"),
        (4, words(10)),
        (5, words(10)),
        (5, words(11)),
    ]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, i % 2, i % 2) for i in range(1, 6)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    mask = corpus_pipeline.MASK
    expected = [
        (None, f"{words(1)} {mask} {words(2)}"), (1, f"{mask} {words(3)}"), (1, f"{words(4)} {mask}"),
        (2, words(5)), (None, words(6)), (3, words(7)), (4, words(10)), (5, words(11)),
    ]
    found = docs.collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t) for i, t in expected)
    assert all(r.n_chars == len(r.text) for r in found)


def test_the_whole_pipeline_on_a_small_corpus_and_on_empty_tables(spark, data_root, scratch):
    kept = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    documents = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert 0 < len(kept) < len(documents) and all(r.ids for r in kept) and len({r.doc_id for r in kept}) == len(kept)
    tables = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
