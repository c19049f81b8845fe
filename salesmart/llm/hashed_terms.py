"""Hashed word terms of texts, the inputs of the linear and pairwise text models."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Protocol
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of letters and digits, or a run of signs.
TOKEN = re.compile(r"\w+|[^\w\s]+")
LETTERS = re.compile(r"[^\W\d_]+")
#: Words remembered per Python worker before the memory starts afresh.
REMEMBERED = 200_000


class TermHasher(dict):
    """Turns a text into the hashes of its word n-grams.

    Words are cut at white space, lower-cased, and split by ``pattern`` into the
    tokens that n-grams are made of; each distinct word is split and hashed once.
    """

    def __init__(self, bits: int, longest: int = 1, pattern: re.Pattern = TOKEN):
        super().__init__()
        self.bits, self.longest, self.pattern = bits, longest, pattern

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = hashes = b"".join(crc32(token.encode()).to_bytes(4, "little") for token in self.pattern.findall(word.lower()))
        return hashes

    def terms(self, text: str | None) -> np.ndarray:
        """Terms in the order of the text, repeats included."""
        words = (text or "").split()
        tokens = np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")
        grams, order = [tokens], tokens
        for n in range(1, self.longest):
            order = order[:-1] * np.uint32(2654435761) + tokens[n:] + np.uint32(n)
            grams.append(order)
        if self.longest > 1 and words:
            # How often words come back, in sixteenths: what n-grams of single places can't tell.
            grams.append(np.array([0xABCD00 + 16 * len(set(words)) // len(words)], np.uint32))
        return np.concatenate(grams) * np.uint32(0x9E3779B1) >> np.uint32(32 - self.bits)


class TermModel(Protocol):
    """A trained model that scores a text by its terms."""

    def hasher(self) -> TermHasher: ...

    def score(self, terms: np.ndarray) -> float: ...


def labelled_terms(
    documents: DataFrame, labels: DataFrame, hasher: TermHasher, id_col: str, text_col: str, label_col: str, most_rows: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct terms and labels of a bounded sample of labelled texts, in the order of their ids.

    The sample is the ``most_rows`` labelled ids with the smallest hashes, so it is the same on
    every run; at most so many ids are broadcast, and only their terms come to the driver.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = (
        known.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(most_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([np.unique(hasher.terms(text.as_py())).astype(np.int32) for text in batch.column(2)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), terms], ["_id", "_label", "_terms"])

    texts = documents.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    sample = texts.join(F.broadcast(chosen), "_id").select("_id", "_label", "_text")
    rows = sample.mapInArrow(run, "_id long, _label int, _terms array<int>").toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    return [np.array(terms.values) for terms in rows.column("_terms")], rows.column("_label").to_numpy()


def score_terms(documents: DataFrame, model: TermModel, id_col: str, text_col: str) -> DataFrame:
    """(``doc_id``, ``score``) per row, by a model that each task gets once."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        hasher = model.hasher()
        for batch in batches:
            scores = [model.score(hasher.terms(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def logistic(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Chance that a row labelled 1 scores above one labelled 0; ties count half."""
    values, place, counts = np.unique(scores, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[place]
    positive = labels == 1
    n = positive.sum()
    return float((ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(labels) - n)))
