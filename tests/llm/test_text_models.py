"""Text classifiers: accuracy on labelled documents that they did not learn from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import quality, toxicity
from salesmart.llm.hashed_terms import roc_auc


@pytest.mark.parametrize("model, label, least", [(quality, "quality", 0.98), (toxicity, "toxic", 0.95)])
def test_held_out_documents_are_ranked_well(spark, data_root, model, label, least):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    unseen = F.col("doc_id") % 5 == 0
    fitted = model.fit(documents, labels.where(~unseen))
    rows = model.score(documents, fitted).join(labels.where(unseen), "doc_id").toPandas()
    assert roc_auc(rows[label].to_numpy(), rows["score"].to_numpy()) > least


@pytest.mark.parametrize("model, label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows_and_no_labels(spark, model, label):
    rows = [(1, None, 0.0), (2, "", 0.0), (2, "", 0.0), (None, "some words", 0.0), (3, "word " * 200_000, 0.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], f"doc_id long, {label} int")
    scores = model.score(documents, model.fit(documents, labels)).collect()
    assert len(scores) == 5 and all(r.score == 0.5 for r in scores)
    assert model.score(documents.limit(0), model.fit(documents, labels)).collect() == []


def test_pairs_of_terms_can_tell_what_single_terms_cannot():
    a, b, other = np.array([3]), np.array([5]), np.array([9])
    texts, labels = [], []
    for terms, label in ((np.array([3, 5]), 1), (a, 0), (b, 0), (other, 0)):
        texts += [terms] * 200
        labels += [label] * 200
    model = toxicity.train(texts, np.array(labels), bits=8, passes=20)
    assert model.score(np.array([3, 5])) > 0.8 > 0.2 > max(model.score(a), model.score(b), model.score(other))


def test_a_pair_with_no_telling_term_is_learnt():
    rng = np.random.default_rng(9)
    texts, labels = [], []
    for row in range(2000):  # each of the terms 3 and 5 is in half of the texts of either label
        first, toxic = rng.integers(0, 2), row % 2
        second = first if toxic else 1 - first
        terms = [3] * int(first) + [5] * int(second)
        texts.append(np.unique(np.concatenate([np.array(terms, int), rng.integers(20, 200, 8)])))
        labels.append(toxic)
    model = toxicity.train(texts[:1500], np.array(labels[:1500]), bits=8)
    assert roc_auc(np.array(labels[1500:]), np.array([model.score(terms) for terms in texts[1500:]])) > 0.9
