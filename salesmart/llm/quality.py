"""Text quality by logistic regression on hashed word n-grams, trained with FTRL updates.

The model is fitted on a bounded sample of labelled texts. Its inputs are the
hashed word n-grams that occur in a text; a score is a sparse dot product with the
weights. Training follows the regularised leader: each weight comes from the sum of
its past gradients, and stays exactly zero until that sum passes the L1 threshold,
so terms too rare to tell anything do not add noise to long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .hashed_terms import TermHasher, labelled_terms, logistic, score_terms

BITS = 18
LONGEST = 2


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    bits: int = BITS
    longest: int = LONGEST

    def hasher(self) -> TermHasher:
        return TermHasher(self.bits, self.longest)

    def score(self, terms: np.ndarray) -> float:
        telling = np.unique(terms[self.weights[terms] != 0])
        return logistic(self.bias + self.weights[telling].sum(dtype=np.float64))


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    bits: int = BITS,
    longest: int = LONGEST,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 1.0,
    passes: int = 5,
) -> QualityModel:
    """Fit on the term sets of labelled texts; without any text every score is one half."""
    bias = 1 << bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    thresholds = np.full(bias + 1, l1)
    thresholds[bias] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        beyond = np.maximum(np.abs(z[at]) - thresholds[at], 0)
        return -np.sign(z[at]) * beyond / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for row in order.permutation(len(texts)):
            at = np.append(texts[row], bias)
            w = weights(at)
            gradient = logistic(w.sum()) - labels[row]
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    every = weights(np.arange(bias + 1))
    return QualityModel(every[:-1].astype(np.float32), float(every[-1]), bits, longest)


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most_rows: int = 4000,
) -> QualityModel:
    """Fit on up to ``most_rows`` texts that have a label: 1 good, 0 poor. Null labels are left out."""
    return train(*labelled_terms(documents, labels, TermHasher(BITS, LONGEST), id_col, text_col, label_col, most_rows))


def score(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``score``) per row: the chance that the text is good.

    A null text counts as empty, a null id stays null, other columns are not looked at.
    """
    return score_terms(documents, model, id_col, text_col)


def keep_good(documents: DataFrame, model: QualityModel, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least_score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = shared.value.hasher()
        for batch in batches:
            good = [shared.value.score(hasher.terms(text.as_py())) >= least_score for text in batch.column(place)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
