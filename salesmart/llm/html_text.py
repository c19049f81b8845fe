"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element leaves a line. The lengths of the lines are
summed over a sliding window. Where the sums surge from the ground text begins, where they
dive back to it text ends, and what lies between is kept. Text in links does not count as
length, so link lists stay on the ground. So do elements beside the article (menus, adverts,
comments, ...), with empty lines around them, so that the sums dive there. A class that only hints
at such an element takes the length away, but not the text if the article goes on around it.

Where the markup names the article's element, the one with most text outside links is it: all
of its lines have a length, and those outside are ground.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
#: Characters within a window that make a surge, where no element is named as the article's.
SURGE = 60
#: An element within the article's that holds this share of its text takes its place.
NEARLY_ALL = 0.7
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<[!?/a-z][^>]*>""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that part words within a block.
SPACES = frozenset("br td th wbr img".split())
#: Elements that hold no text to read.
SKIPPED = frozenset("noscript template iframe svg button select head object".split())
#: Elements beside the article.
BESIDES = frozenset("nav footer aside form dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words in a class or id that mark menus, notices, adverts, forms and reader comments.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing beside these marks: ``comment-list`` marks as ``comment`` does, ``share-price`` only hints.
NEUTRAL = frozenset(
    "area bar block body bottom box button buttons card center column container content cta desktop fixed footer form full group header "
    "holder inner item items js large left link links list main menu mobile module outer panel post posts right row section site slot "
    "small sticky text title top unit widgets wrap wrapper".split()
)
#: Words in a class or id of the element around an article.
HOLDERS = frozenset("article content entry main post story".split())
#: Elements that hold other blocks.
CONTAINERS = frozenset("article body center div fieldset html main section table tbody td tr".split())


def _is_mark(name: str) -> bool:
    parts = [part for part in re.split(r"[^a-z]+", name) if part]
    return any(part in MARKS for part in parts) and all(part in MARKS or part in NEUTRAL for part in parts)


def _kind(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element lies beside the article, only hints at that, or may hold the article."""
    if name in BESIDES or (name == "header" and not in_article):
        return True, False, False
    beside = hint = False
    holds = name in ("article", "main")
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key in ("class", "id"):
            if name not in ("html", "body") and not (name in ("article", "main") and "comment" not in value):
                beside |= any(map(_is_mark, value.split()))
                hint |= bool(MARKS.intersection(re.split(r"[^a-z]+", value)))
            holds |= name in CONTAINERS and any(part in HOLDERS for part in re.split(r"[^a-z]+", value))
        elif key == "role":
            beside |= value in ROLES
            holds |= value in ("main", "article")
        else:
            beside |= key == "hidden" or (key == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", "")
    return beside, hint, holds


@dataclass
class Line:
    """A block's text, its length outside links (None beside the article), the element around it, and the innermost that may hold the article."""

    text: str
    length: int | None
    parent: int
    holder: int


def lines_of(html: str) -> tuple[list[Line], dict[int, int]]:
    """The page's lines, and for each element that may hold the article the next one around it (-1: none)."""
    tags = list(TAG.finditer(html))
    closed_by: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        if name := (tag["name"] or "").lower():
            if not tag["close"]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                closed_by[opened[name].pop()] = i
    lines: list[Line] = []
    parts: list[str] = []
    parents, holders, outer = [(-1, len(tags))], [(-1, len(tags))], {}
    linked = place = i = 0
    link_until = hint_until = beside_until = -1

    def end_line() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            length = None if beside_until >= 0 else 0 if hint_until >= 0 else max(0, len(text) - linked)
            lines.append(Line(text, length, parents[-1][0], holders[-1][0]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if link_until >= 0:
            linked += len(text)

    while i < len(tags):
        tag = tags[i]
        add(html[place : tag.start()])
        place = tag.end()
        name, attributes, opens = (tag["name"] or "").lower(), tag["attributes"] or "", not tag["close"]
        if opens and name in SKIPPED and i in closed_by:
            i = closed_by[i]
            place = tags[i].end()
        elif name in BLOCKS or (opens and attributes and beside_until < 0 and i in closed_by and _kind(name, attributes, True)[0]):
            end_line()
            if opens and i in closed_by and beside_until < 0:
                beside, hint, holds = _kind(name, attributes, holders[-1][0] >= 0)
                if name in CONTAINERS:
                    parents.append((i, closed_by[i]))
                if beside:
                    beside_until = closed_by[i]
                elif holds:
                    outer[i] = holders[-1][0]
                    holders.append((i, closed_by[i]))
                if hint and hint_until < 0:
                    hint_until = closed_by[i]
        elif name in SPACES:
            parts.append(" ")
        elif name == "a":
            link_until = closed_by.get(i, -1) if opens else -1
        if beside_until >= 0 and i >= beside_until:
            end_line()
            beside_until = -1
        while parents[-1][1] <= i:
            parents.pop()
        while holders[-1][1] <= i:
            holders.pop()
        if hint_until >= 0 and i >= hint_until:
            hint_until = -1
        i += 1
    add(html[place:])
    end_line()
    return lines, outer


def article_element(lines: list[Line], outer: dict[int, int]) -> int:
    """The element with most text outside links of those that may hold the article; -1 if none holds any."""
    totals = dict.fromkeys(outer, 0)
    for line in lines:
        at = line.holder
        while at >= 0:
            totals[at] += line.length or 0
            at = outer[at]
    best = max(totals, key=totals.get, default=-1)
    if best < 0 or not totals[best]:
        return -1
    while inner := [at for at in totals if outer[at] == best and totals[at] >= NEARLY_ALL * totals[best]]:
        best = inner[0]
    return best


def text_lines(heights: list[int | None], parents: list[int], surge: int, window: int = WINDOW) -> list[int]:
    """Places of the lines between surges and dives; a height of None is ground.

    Where the next line lies in another element the text may end, so an empty window parts them. An element's text that
    nowhere reaches ``surge`` within a window counts only between text that does.
    """
    padded: list[int] = []
    places: list[int] = []
    for i, height in enumerate(heights):
        if i and (height is None or heights[i - 1] is None or parents[i] != parents[i - 1]):
            padded += [0] * window
            places += [-1] * window
        padded.append(height or 0)
        places.append(i)
    sums = np.convolve(np.array([*padded, 0]), np.ones(window, int))[: len(padded) + 1]  # each line with those before it
    high = np.concatenate(([False], sums > 0, [False]))
    rises, dives = np.flatnonzero(high[1:] & ~high[:-1]), np.flatnonzero(~high[1:] & high[:-1])
    runs: list[list[int]] = []
    parts: list[list[int]] = []  # first run, last run and greatest sum of the text that one element holds
    for rise, dive in zip(rises, dives):
        last = max(at for at in range(rise, dive) if at < len(padded) and padded[at])
        runs.append([places[at] for at in range(rise, last + 1) if places[at] >= 0])
        if not parts or parents[runs[-1][0]] != parents[runs[-2][-1]]:
            parts.append([len(runs) - 1, 0, 0])
        parts[-1][1:] = len(runs), max(parts[-1][2], int(sums[rise:dive].max()))
    surges = [part for part in parts if part[2] >= min(surge, max(peak for *_, peak in parts))]
    return [i for run in runs[surges[0][0] : surges[-1][1]] for i in run] if surges else []


def main_text(html: str | None) -> str:
    """The article's blocks, each on one line, joined by an empty line; empty if the page has none."""
    lines, outer = lines_of(html or "")
    element = article_element(lines, outer)

    def inside(at: int) -> bool:
        while at >= 0 and at != element:
            at = outer[at]
        return at == element

    if element >= 0:
        heights = [None if line.length is None or not inside(line.holder) else max(1, line.length) for line in lines]
        kept = text_lines(heights, [element] * len(lines), 1)
    else:
        kept = text_lines([line.length for line in lines], [line.parent for line in lines], SURGE)
    return "\n\n".join(lines[i].text for i in kept)


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """(``page_id``, the columns named in ``keep``, ``text``, ``n_chars``) per row.

    Null and empty pages have an empty text; repeated rows and null ids are kept; columns that are not named are not
    looked at; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "text", "n_chars"])

    kept = pages.select(F.col(id_col).cast("long").alias("page_id"), *keep, F.col(html_col).cast("string").alias("_html"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return kept.mapInArrow(run, schema)
