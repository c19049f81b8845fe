"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by typed placeholders
(slots). Windows of template words are hashed, and a document's windows are joined to
those of the benchmark. Windows that lie at the same distance in both texts form one
passage; it counts only if each slot value of the question stands for one value of the
document throughout, as it does in a re-parameterised copy.

Verbatim copies need no slots, and slots would hide some: a question may be little but
numbers, and names are told by capitals, which a copy can lose. So windows of the plain
lower-cased words are hashed and joined too, and either kind can make a passage. Scripts
without spaces between words are taken by characters, in longer windows.

Questions often begin alike ("Read the text and choose ..."), and documents can hold such a
preamble without any question. A window that many differing questions share therefore tells
nothing and is left out, unless a question consists of nothing else. Windows that a few share
tell something, but short of half the question one must be there that no other question has.

Most windows of a corpus are in no question. A bitmap of fixed size, made from the
benchmark's windows, drops nearly all of these before any row leaves its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of a window, and the shortest one. Shorter questions must be a sentence of their own in the document.
WINDOW, SHORTEST = 8, 5
#: The same for questions that consist mostly of characters of scripts without spaces.
CHARACTER_WINDOW, SHORTEST_CHARACTERS = 16, 10
#: Share of a window's words that must be plain words, not slots.
PLAIN = 0.6
#: Matching windows that make a passage: 13 words in a row, not all shared with other questions, or half of the question.
LEAST_WINDOWS = 6
#: A window that more questions of different form share is no sign of any of them.
MOST_SHARED = 4
BITMAP_BITS = 24
#: Words that are units after a number.
UNITS = frozenset(
    b"mm cm m km inch inches ft feet foot yards miles mile g kg mg lb lbs pounds pound oz ounces tons l ml litres liters gallons "
    b"s sec seconds second min minutes minute h hours hour days day weeks week months month years year percent dollars dollar "
    b"cents euros euro usd eur kmh mph degrees degree watts volts".split()
)
NUMBER = re.compile(rb"[-+$]?(?:\xe2\x82\xac|\xc2\xa3)?\d[\d.,:/]*%?")
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
#: Punctuation of these scripts; the first ends sentences.
WIDE_ENDS = re.compile("[\u3002\uff01\uff0e\uff1a\uff1f]")
WIDE_SIGNS = re.compile("[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
ENDS_SENTENCE, IS_NUMBER, IS_UNIT, IS_NAME, IS_WORD, IS_CHARACTER = 1, 2, 4, 8, 16, 32
SLOTS = {kind: np.uint64(0x9E3779B97F4A7C15 * (kind + 1) % 2**64) for kind in (IS_NUMBER, IS_UNIT, IS_NAME)}
REMEMBERED = 200_000


class WordKinds(dict):
    """What each distinct word is: its hash and its flags, as two 64-bit numbers."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        core = word.strip(SIGNS)
        flags = ENDS_SENTENCE * word.endswith((b".", b"!", b"?", b":", b"|"))
        if core:
            text = core.decode("utf-8", "replace")
            flags |= IS_WORD | IS_NUMBER * bool(NUMBER.fullmatch(core)) | IS_UNIT * (core.lower() in UNITS)
            flags |= IS_NAME * (len(text) > 1 and text[0].isupper() and text[1:].islower())
            flags |= IS_CHARACTER * bool(UNSPACED.fullmatch(text))
            core = text.lower().encode()
        self[word] = known = xxhash.xxh64_intdigest(core).to_bytes(8, "little") + flags.to_bytes(8, "little")
        return known


def split_words(text: bytes) -> list[bytes]:
    """Words between white space; each character of a script without spaces is a word."""
    if not text.isascii() and UNSPACED.search(decoded := text.decode("utf-8", "replace")):
        text = UNSPACED.sub(r" \g<0> ", WIDE_SIGNS.sub(" ", WIDE_ENDS.sub(" . ", decoded))).encode()
    return text.split()


@dataclass(frozen=True)
class Template:
    """Hashes of a text's words, plain and with slots, whether each is a slot or ends a sentence, and the words themselves."""

    plain: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray
    ends: np.ndarray
    words: list[bytes]
    by_characters: bool

    def value(self, at: int) -> str:
        return self.words[at].strip(SIGNS).decode("utf-8", "replace").lower()

    def form(self) -> int:
        """A hash that texts share if they differ only in slot values and the same of their slots hold equal values."""
        values: dict[str, int] = {}
        equal = [values.setdefault(self.value(at), len(values)) for at in np.flatnonzero(self.slots)]
        return xxhash.xxh64_intdigest(self.hashes.tobytes() + np.array(equal, "<u8").tobytes()) - (1 << 63)

    def fitting_length(self) -> int:
        """The length of the windows by which this text is searched for; below zero if it must be a whole sentence."""
        words, shortest = len(self.hashes), SHORTEST_CHARACTERS if self.by_characters else SHORTEST
        if words < shortest:
            return -words
        if self.by_characters:
            return CHARACTER_WINDOW if words >= CHARACTER_WINDOW else SHORTEST_CHARACTERS
        return min(WINDOW, words)

    def windows(self, length: int, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the text's windows of plain words, or of those with slots that have enough plain words."""
        if length > 0:
            return window_hashes(self.plain, length) if plain else window_hashes(self.hashes, length, self.slots)
        at, mixed = window_hashes(self.plain, -length)
        if not plain or not length:
            at = at[:0]
        alone = self.ends[at - length - 1] & np.concatenate(([True], self.ends))[at]
        return at[alone], mixed[at[alone]]


def template(text: bytes | None, kinds: WordKinds) -> Template:
    words = split_words(text or b"")
    known = np.frombuffer(b"".join(map(kinds.__getitem__, words)), "<u8").reshape(-1, 2)
    held = np.flatnonzero(known[:, 1] & np.uint64(IS_WORD))
    plain, flags = known[held, 0], known[held, 1].astype(np.int64)
    number = flags & IS_NUMBER > 0
    after_number = np.concatenate(([False], number[:-1]))
    ends = flags & ENDS_SENTENCE > 0
    if len(held) < len(known):  # a sign that stands alone ends the sentence of the word before it
        stops = np.concatenate(([0], np.cumsum(known[:, 1] & np.uint64(ENDS_SENTENCE) > 0)))
        ends = np.diff(stops[np.concatenate((held, [len(known)]))]) > 0
    ends[-1:] = True
    starts = np.concatenate(([True], ends[:-1]))[: len(flags)]
    unit = (flags & IS_UNIT > 0) & after_number[: len(flags)] & ~number
    name = (flags & IS_NAME > 0) & ~starts & ~unit & ~number
    hashes = plain.copy()
    for kind, which in ((IS_NUMBER, number), (IS_UNIT, unit), (IS_NAME, name)):
        hashes[which] = SLOTS[kind]
    by_characters = 2 * np.count_nonzero(flags & IS_CHARACTER) > len(flags)
    return Template(plain, hashes, number | unit | name, ends, [words[i] for i in held] if len(held) < len(words) else words, by_characters)


def window_hashes(hashes: np.ndarray, length: int, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows; if ``slots`` are given, of those with enough plain words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    mixed = np.full(n, length if slots is None else -length, np.int64).view(np.uint64)
    for k in range(length):
        mixed = (mixed ^ hashes[k : k + n]) * np.uint64(0x100000001B3)
        mixed ^= mixed >> np.uint64(29)
    if slots is None:
        return np.arange(n), mixed
    before = np.concatenate(([0], np.cumsum(slots)))
    at = np.flatnonzero(before[length:] - before[:-length] <= length * (1 - PLAIN))
    return at, mixed[at]


def _windows(texts: DataFrame, lengths: list[int] | None, bitmap: np.ndarray | None) -> DataFrame:
    """(``id``, ``form``, ``at``, ``length``, ``window``, ``slots``) per window; ``lengths`` None: one that fits each text.

    ``slots`` are the values in a template's window, null for a window of plain words. With a bitmap, ``form`` is null.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, marked = WordKinds(), shared.value
        for batch in batches:
            ids, forms, places, sizes, windows, values = [], [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                of = template(text.as_py(), kinds)
                form = of.form() if marked is None else None
                for length, plain in product(lengths or [of.fitting_length()], (False, True)):
                    at, mixed = of.windows(length, plain)
                    if marked is not None:
                        bits = mixed >> np.uint64(64 - BITMAP_BITS)
                        hit = (marked[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) > 0
                        at, mixed = at[hit], mixed[hit]
                    ids += [key] * len(at)
                    forms += [form] * len(at)
                    places += at.tolist()
                    sizes += [length] * len(at)
                    windows.append(mixed)
                    values += [None if plain else [of.value(i) for i in range(a, a + abs(length)) if of.slots[i]] for a in at.tolist()]
            hashed = np.concatenate([*windows, np.zeros(0, np.uint64)]).view(np.int64)
            numbers = [*(pa.array(column, pa.int64()) for column in (ids, forms, places)), pa.array(sizes, pa.int32()), pa.array(hashed)]
            names = ["id", "form", "at", "length", "window", "slots"]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array(values, pa.list_(pa.string()))], names)

    return texts.mapInArrow(run, "id long, form long, at long, length int, window long, slots array<string>")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for the leading digits of each window's hash: 2 MB whatever the benchmark's size."""
    bit = F.shiftrightunsigned("window", 64 - BITMAP_BITS)
    words = windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")
    )
    rows = words.toArrow()
    marked = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    marked[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return marked


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns (``doc_id``, ``item_id``, ``windows``, ``item_windows``, ``changed_slots``): places of the item at which a
    window matches, all its places, and how many of its slot values differ in the document. Items that differ only in slot
    values, with equal values in the same places, have the same copies; these are found under the smallest id of such
    items. Items of fewer than five words (ten characters in scripts without spaces) are found where they are a sentence of
    their own. A passage that items of different form share, such as a preamble, is no sign of any of them, unless it is half
    of the item and few share it. Null and empty texts and rows without an id match nothing; repeated rows count once; other
    columns are not looked at; empty tables give an empty result.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("binary").alias("text")
    )
    first = F.min(F.struct("id", "at", "slots")).alias("of")
    windows = _windows(items, None, None).groupBy("form", "window", "length").agg(first).checkpoint()
    shared = windows.groupBy("window", "length").agg(F.count(F.lit(1)).alias("forms"))
    telling = F.col("forms") <= MOST_SHARED
    tells = F.max(telling).over(Window.partitionBy("form"))
    owned = windows.join(shared, ["window", "length"]).withColumn("tells", tells).where(telling | ~F.col("tells")).select(
        "form", "window", "length", "tells", F.col("of.id").alias("item_id"), F.col("of.at").alias("item_at"), F.col("of.slots").alias("item_slots"),
        (F.col("forms") == 1).alias("own"),
    ).checkpoint()
    of_template = F.collect_set(F.when(F.col("item_slots").isNotNull(), F.col("item_at")))
    of_plain = F.collect_set(F.when(F.col("item_slots").isNull(), F.col("item_at")))
    totals = owned.groupBy("form").agg(
        F.min("item_id").alias("item_id"), F.first("tells").alias("tells"),
        F.size(F.array_union(of_template, of_plain)).alias("item_windows"),
        F.size(of_template).alias("all_in_template"), F.size(of_plain).alias("all_in_plain"),
    )
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    lengths = [row.length for row in owned.select("length").distinct().collect()]  # twenty at most
    matches = _windows(texts, lengths or [WINDOW], _bitmap(owned)).drop("form").join(owned.drop("tells"), ["window", "length"])
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("found"))
    # One passage has at most as many windows of each kind as its item. Windows of plain words have no pairs.
    passages = matches.groupBy("id", "form", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.size(F.array_union(of_template, of_plain)).alias("windows"),
        F.size(of_template).alias("in_template"), F.size(of_plain).alias("in_plain"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values"), F.max("own").alias("own"),
    )
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item"])))

    def enough(kind: str) -> Column:
        found, of_item = F.col(kind), F.col(f"all_{kind}")
        half = ((found >= LEAST_WINDOWS) & F.col("own")) | ((found > 0) & (2 * found >= of_item))
        return F.when(F.col("tells"), half).otherwise((found > 0) & (found == of_item))

    return (
        passages.where(consistent)
        .join(totals, "form")
        .where(enough("in_template") | enough("in_plain"))
        .groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(
            F.max("windows").alias("windows"),
            F.max("item_windows").alias("item_windows"),
            F.min(F.size(F.filter("values", lambda v: v["item"] != v["found"]))).alias("changed_slots"),
        )
    )
