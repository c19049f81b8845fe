"""Toxic texts by a factorization machine over hashed terms.

Besides a weight per term, each term has a short vector, and the product of two
terms' vectors is the weight of their meeting in one text. So an insult next to a
group's name can weigh more than the two apart, which an additive model can't say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from .hashed_terms import LETTERS, TermHasher, labelled_terms, logistic, score_terms

BITS = 18


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    vectors: np.ndarray
    bias: float
    bits: int = BITS

    def hasher(self) -> TermHasher:
        return TermHasher(self.bits, 1, LETTERS)

    def score(self, terms: np.ndarray) -> float:
        telling = np.unique(terms[self.weights[terms] != 0])
        vectors = self.vectors[telling].astype(np.float64)
        pairs = (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum() / 2
        return logistic(self.bias + self.weights[telling].sum(dtype=np.float64) + pairs)


def telling_terms(texts: list[np.ndarray], labels: np.ndarray, size: int, least_texts: int, least_deviation: float) -> np.ndarray:
    """For each hash, whether its share of the toxic texts differs clearly from its share of the others."""
    totals, counts = np.zeros(2), np.zeros((2, size))
    for terms, label in zip(texts, labels):
        totals[label] += 1
        counts[label, terms] += 1
    both = counts.sum(0)
    if not totals.all():
        return np.zeros(size, bool)
    share = both / totals.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / totals).sum())
    apart = np.abs(counts[1] / totals[1] - counts[0] / totals[0])
    return (both >= least_texts) & (apart >= least_deviation * spread)


def telling_together(texts: list[np.ndarray], labels: np.ndarray, size: int, most_terms: int, least_texts: int, least_deviation: float) -> np.ndarray:
    """For each hash, whether it tells something beside another term: an insult beside a group's name, say.

    Of the texts that hold one term, the toxic ones must hold the other clearly more or less often than the rest. All
    pairs of the ``most_terms`` most frequent terms are tried.
    """
    found = np.zeros(size, bool)
    counts = np.zeros(size, int)
    for terms in texts:
        counts[terms] += 1
    frequent = np.argsort(-counts, kind="stable")[:most_terms]
    frequent = np.sort(frequent[counts[frequent] >= 2 * least_texts])
    place = np.full(size, -1)
    place[frequent] = np.arange(len(frequent))
    together = []
    for label in (0, 1):
        of_label = [place[terms] for terms, known in zip(texts, labels) if known == label]
        held = np.zeros((len(of_label), len(frequent)), np.float32)
        for row, at in enumerate(of_label):
            held[row, at[at >= 0]] = 1
        together.append(held.T @ held)
    with np.errstate(divide="ignore", invalid="ignore"):
        alone = [np.diag(both)[:, None] for both in together]
        share = (together[0] + together[1]) / (alone[0] + alone[1])
        spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / alone[0] + 1 / alone[1]))
        apart = np.abs(together[1] / alone[1] - together[0] / alone[0])
    pairs = (np.minimum(*alone) >= least_texts) & (apart >= least_deviation * spread)
    np.fill_diagonal(pairs, False)
    found[frequent[pairs.any(0) | pairs.any(1)]] = True
    return found


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    bits: int = BITS,
    factors: int = 4,
    rate: float = 0.1,
    decay: float = 1e-3,
    passes: int = 8,
    least_texts: int = 3,
    least_deviation: float = 4.0,
    paired_terms: int = 1024,
    least_pair_texts: int = 10,
    least_pair_deviation: float = 7.0,
) -> ToxicityModel:
    """Fit on the distinct terms of labelled texts with per-weight step sizes.

    Terms are left out if they tell nothing, neither alone (in ``least_texts`` texts or more, and ``least_deviation``
    standard deviations apart between toxic texts and others) nor together with another term: a long text holds
    hundreds of them, whose pairs would drown those that do.
    """
    rng = np.random.default_rng(11)
    size = 1 << bits
    seen = telling_terms(texts, labels, size, least_texts, least_deviation)
    seen |= telling_together(texts, labels, size, paired_terms, least_pair_texts, least_pair_deviation)
    weights, vectors = np.zeros(size), rng.normal(0, 0.01, (size, factors)) * seen[:, None]
    weight_steps, vector_steps = np.ones(size), np.ones((size, factors))
    bias, bias_steps = 0.0, 1.0
    known = [terms[seen[terms]] for terms in texts]
    for _ in range(passes):
        for row in rng.permutation(len(texts)):
            at = known[row]
            v = vectors[at]
            total = v.sum(0)
            error = logistic(bias + weights[at].sum() + ((total**2).sum() - (v**2).sum()) / 2) - labels[row]
            weight_gradient = error + decay * weights[at]
            vector_gradient = error * (total - v) + decay * v
            bias_steps += error**2
            weight_steps[at] += weight_gradient**2
            vector_steps[at] += vector_gradient**2
            bias -= rate * error / np.sqrt(bias_steps)
            weights[at] -= rate * weight_gradient / np.sqrt(weight_steps[at])
            vectors[at] -= rate * vector_gradient / np.sqrt(vector_steps[at])
    return ToxicityModel(weights.astype(np.float32), vectors.astype(np.float32), float(bias), bits)


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_rows: int = 20_000,
) -> ToxicityModel:
    """Fit on up to ``most_rows`` texts that have a label: 1 toxic, 0 not. Null labels are left out."""
    return train(*labelled_terms(documents, labels, TermHasher(BITS, 1, LETTERS), id_col, text_col, label_col, most_rows))


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``score``) per row: the chance that the text is toxic.

    A null text counts as empty, a null id stays null, repeated rows are kept, other columns are not looked at, and an
    empty table gives an empty result.
    """
    return score_terms(documents, model, id_col, text_col)
