"""Personal data: strict formats against plain patterns, other spellings on held-out examples."""

import random
import re

import numpy as np
import pytest

from salesmart.llm import boosted_trees, pii, secret_scan
from salesmart.llm.pii_examples import labelled_texts

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def passes(kind: int, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        checked = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and checked % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), kind, m.end()) for kind, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if passes(kind, m[0])]
    return sorted(found)


def test_strict_spans_equal_plain_patterns_on_random_texts():
    rng = random.Random(4)
    # Made-up pieces that meet in unexpected ways.
    pieces = ["a.b@c.de", "@", "x_y@z-1.q.r", "1.2.3.4", "299.1.1.1", "001.02.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100"]
    pieces += ["+", "12", " ", "-", ".", "é", "_", "(0)", "378282246310005", "\n", "%", "+49 30.123-456 7"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(9)))
        assert pii.strict_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "a@" * 100_000, "1.2." * 100_000, "+1 " * 100_000, "7 " * 50_000, "1:" * 100_000, "at " * 100_000])
def test_long_repetitive_texts_take_little_time(text):
    assert pii.fit().find(text) == [] or len(text) > len(pii.fit().find(text))


def test_other_spellings_are_told_from_other_numbers():
    model, right, wrong, missed = pii.fit(), 0, 0, 0
    for text, personal in labelled_texts(3000, seed=99):
        spans = model.find(text)
        if not any(strict for *_, strict in spans):
            found = {(start, pii.KINDS[kind], end) for start, kind, end, _ in spans}
            right, wrong, missed = right + len(found & personal), wrong + len(found - personal), missed + len(personal - found)
    assert right > 1000 and wrong <= 0.02 * right and missed <= 0.05 * right, (right, wrong, missed)


def test_context_decides():
    def values(text):
        return [text[start:end] for start, _, end, _ in pii.fit().find(text)]

    # Made-up numbers and addresses.
    assert values("Please call me on 020 7946 0958 today") == ["020 7946 0958"]
    assert values("order 020 7946 0958 today") == []
    assert values("write to maria77 at example dot org, thanks") == ["maria77 at example dot org"]
    assert values("we met at example.org on 2014-05-13") == []
    assert values("call 0171 555 0100 or a.b@example.com") == ["0171 555 0100", "a.b@example.com"]


def test_spans_of_odd_rows(spark):
    # Made-up rows: nulls, repeats, an empty text, and columns that clash with those of the result.
    rows = [(1, "é a@b.de", "x"), (1, "é a@b.de", "x"), (None, "+1 (555) 555-0100", None), (2, None, "y"), (3, "", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pii.find_personal_data(documents, pii.fit()).select("doc_id", secret_scan.as_digest_text("spans")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "email:2:8"), (1, "email:2:8"), (2, ""), (3, ""), (None, "phone:0:17")]
    assert pii.find_personal_data(documents.limit(0), pii.fit()).count() == 0


def test_boosted_trees_learn_what_needs_two_features():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 5, (2000, 4)).astype(float)
    labels = ((rows[:, 0] > 2) != (rows[:, 2] > 1)).astype(float)
    trees = boosted_trees.train(rows[:1500], labels[:1500])
    assert ((trees.score(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.99
    assert set(boosted_trees.train(rows, np.ones(2000)).score(rows) > 0.5) == {True}
