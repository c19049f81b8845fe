"""Personal data in texts: mail addresses, network addresses, card numbers and phone numbers.

Values in a strict format that pass their check (number of digits, check digit, range) are
always found. People also write them otherwise: a phone number without a country code, a mail
address spelt out, a mistyped card number. So generous patterns propose candidates, which may
overlap; boosted trees judge each by its format and by the words around it, and a candidate is
taken if its score reaches the threshold of its kind. Thresholds are set on examples held back
from training, where at least ``PRECISION`` of what is taken must be personal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosted_trees import BoostedTrees, train
from .pii_examples import labelled_texts

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
EXAMPLES = 6_000
SPANS = "array<struct<start:int,kind:string,end:int,strict:boolean>>"

# ------------------------------------------------------------------ strict formats
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                end = domain.end()
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the values whose format and check are certain, by start."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := NOT_DIGITS.sub("", match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


# ------------------------------------------------------------------ candidates
NUMBERS = re.compile(r"(?<![\w.,:])[+(]?[0-9](?:[ ().\-/]{0,3}[0-9])++(?![\w@])")
GROUP = re.compile(r"[^ ]+")
MOST_GROUPS = 6
SPELT_AT = re.compile(r"\s*[\[({<]\s*at\s*[\])}>]\s*|\s+at\s+|\s+@\s+", re.I)
SPELT_NAME = re.compile(r"[\w.+-]{1,64}\Z")
SPELT_DOMAIN = re.compile(r"[\w-]+(?:(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+|\.)[\w-]+)+", re.I)
SPELT_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:\s?[\[(]\.[\])]\s?[0-9]{1,3}|\.[0-9]{1,3}){3}(?!\w|\.[0-9])|(?<![\w:.])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?!\w|[:.][0-9a-f])", re.I)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, number of the kind, end) of all that might be personal; spans may overlap, and so may kinds."""
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() >= 7:
            groups = [group.span() for group in GROUP.finditer(text, run.start(), run.end())]
            for i, (start, _) in enumerate(groups):
                for _, end in groups[i : i + MOST_GROUPS]:
                    digits = len(NOT_DIGITS.sub("", text[start : min(end, start + 60)]))
                    if 7 <= digits <= 15:
                        yield start, 3, end
                    if 12 <= digits <= 19:
                        yield start, 2, end
                    if digits > 19:
                        break
    for at in SPELT_AT.finditer(text):
        name, domain = SPELT_NAME.search(text, max(0, at.start() - 64), at.start()), SPELT_DOMAIN.match(text, at.end())
        if name and domain:
            yield name.start(), 0, domain.end()
    for match in SPELT_IP.finditer(text):
        yield match.start(), 1, match.end()


#: Words that tell what a value next to them is, by what they speak of, in English, German, French and Spanish.
CUES = {
    "contact": "phone telephone tel call mobile cell fax ring whatsapp text sms reach telefon anrufen handy appeler portable móvil llamar teléfono",
    "mail": "mail email e-mail write contact address send correo schreiben écrire",
    "payment": "card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta",
    "network": "ip server host login client address router ipv4 ipv6 adresse dirección",
    "other": "order invoice isbn issn ean item part version ref reference tracking serial page no nr id ticket article total sum population "
    "bestellung rechnung artikel commande facture pedido factura date time at between from score ratio",
}
CUE = re.compile(r"\b(?:" + "|".join(f"(?P<{kind}>{'|'.join(map(re.escape, words.split()))})" for kind, words in CUES.items()) + r")\b")
BEFORE, AFTER = 40, 12
UNIT_AFTER = re.compile(r"\s*(?:%|€|\$|£|[a-z]{1,3}\b|years|people|units|euros|dollars)")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-./ ](?:0?[1-9]|1[0-2])[-./ ][0-3]?[0-9]\b|[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](?:19|20)[0-9]{2}\b")


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Numbers that describe a candidate's format and the words around it."""
    value, before, after = text[start:end], text[max(0, start - BEFORE) : start].lower(), text[end : end + AFTER].lower()
    digits = NOT_DIGITS.sub("", value)
    groups = [len(group) for group in NOT_DIGITS.split(value) if group] or [0]
    near = dict.fromkeys(CUES, 0)
    for cue in CUE.finditer(before):
        near[cue.lastgroup] = BEFORE - (len(before) - cue.end())
    last = max(near, key=near.get) if any(near.values()) else None
    return [
        kind, len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1], len(value), len(value) - len(digits),
        value[0] == "+", value[:2] == "00", value[:1] == "0" or value[:2] == "(0", "(" in value, "-" in value, "." in value, "/" in value, "  " in value,
        ":" in value, "[" in value, " dot " in value.lower(), bool(re.search(r"\sat\s", value, re.I)), value.count(":"), any(c.isalpha() for c in value),
        bool(DATE.search(value)), len(digits) > 11 and luhn(digits), digits[:1] in ("3", "4", "5", "6"), len(set(digits)),
        *near.values(), *(last == kind_of_cue for kind_of_cue in CUES),
        before[-1:] in ("$", "€", "£", "#"), before.rstrip()[-1:] == ":", bool(UNIT_AFTER.match(after)), before.rstrip()[-1:].isdigit(), after.lstrip()[:1].isdigit(),
    ]


# ------------------------------------------------------------------ model
@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: np.ndarray

    def find(self, text: str) -> list[tuple[int, int, int, bool]]:
        """(start, number of the kind, end, strict) by start: all strict values, and the best candidates apart from them."""
        strict = strict_spans(text)
        proposed = sorted(set(candidates(text)))
        taken = [(start, kind, end, True) for start, kind, end in strict]
        if proposed:
            proposed = _apart(proposed, strict)
        if proposed:
            scores = self.trees.score(np.array([features(text, *span) for span in proposed], float))
            margin = scores - self.thresholds[[kind for _, kind, _ in proposed]]
            order = sorted(np.flatnonzero(margin >= 0), key=lambda i: (-scores[i], proposed[i][0] - proposed[i][2], proposed[i]))
            held: set[int] = set()
            for start, kind, end in (proposed[i] for i in order):
                if held.isdisjoint(range(start, end)):
                    held.update(range(start, end))
                    taken.append((start, kind, end, False))
        return sorted(taken)


def _apart(spans: list[tuple[int, int, int]], strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of the sorted spans that touch no strict one."""
    starts, ends = np.array([s for s, _, _ in strict], int), np.maximum.accumulate(np.array([e for _, _, e in strict] or [0], int))
    before = np.searchsorted(starts, [end for _, _, end in spans])  # strict values that start before a span's end
    return [span for span, n in zip(spans, before) if n == 0 or ends[n - 1] <= span[0]]


@cache
def fit(examples: int = EXAMPLES, precision: float = PRECISION) -> PersonalDataModel:
    """Train on generated examples; a quarter of them is held back to set the thresholds.

    Texts with marked personal data are themselves personal data, so none are shipped or needed.
    """
    rows, labels = [], []
    for text, personal in labelled_texts(examples):
        for start, kind, end in set(candidates(text)):
            if _apart([(start, kind, end)], strict_spans(text)):
                rows.append(features(text, start, kind, end))
                labels.append((start, KINDS[kind], end) in personal)
    rows, labels = np.array(rows, float), np.array(labels, float)
    held = np.arange(len(rows)) % 4 == 3
    trees = train(rows[~held], labels[~held])
    scores, truth, kinds = trees.score(rows[held]), labels[held], rows[held][:, 0]
    thresholds = np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        order = np.argsort(-scores[kinds == kind], kind="stable")
        right = np.cumsum(truth[kinds == kind][order]) / np.arange(1, len(order) + 1)
        if (good := np.flatnonzero(right >= precision)).size:
            thresholds[kind] = max(0.5, scores[kinds == kind][order][good[-1]])
    return PersonalDataModel(trees, thresholds)


def find_personal_data(documents: DataFrame, model: PersonalDataModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``spans``) per row: personal data by start, in code points, end exclusive.

    ``strict`` marks values in a strict format, which are found whatever the model says. A null text counts as
    empty and has no spans; repeated rows and null ids are kept; other columns are not looked at; an empty table
    gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    struct = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("strict", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [
                [{"start": start, "kind": KINDS[kind], "end": end, "strict": strict} for start, kind, end, strict in model.find(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, struct)], ["doc_id", "spans"])

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")
