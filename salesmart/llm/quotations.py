"""Conversations rebuilt from messages that quote each other.

A message is parsed into its own text and quoted passages with their level (the number of
``>`` before their lines). Mail programs wrap quotations anew, so a passage is known by hashes
of its sentences, its lines and the whole of it, in lower case with single spaces. Each is joined
to the latest earlier message of the conversation that wrote it. A message replies to the one
that wrote most of what it quotes at the first level. Replies connect messages to threads; in the
order of their turns every reply comes after what it answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .stored import stored

QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.S)
#: The line that mail programs put above a quotation.
ATTRIBUTION = re.compile(r".*\bwrote:\s*|-+ ?original message ?-+\s*", re.I)


#: The end of a sentence.
SENTENCE = re.compile(r"(?<=[.!?:;])\s+")
#: Turns that are searched together; longer conversations are searched block by block.
BLOCK = 1024


def unit_hashes(lines: list[str]) -> dict[int, int]:
    """Hash and number of words of each sentence, each line, and all lines together."""
    units: dict[int, int] = {}
    whole = " ".join(lines)
    for unit in (whole, *SENTENCE.split(whole), *lines):
        if words := unit.lower().split():
            units[xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63)] = len(words)
    return units


def parse_quotes(text: str | None) -> tuple[str, list[tuple[int, int, dict[int, int]]]]:
    """The message without quotations and attributions, and (number, level, hashes) of its passages; own ones have level 0.

    A passage ends with its level or at an empty line.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    before = 0
    for line in (text or "").split("\n"):
        quote = QUOTE.fullmatch(line)
        level, words = (quote[1].count(">"), quote[2]) if quote else (0, line)
        if level and not before and own and ATTRIBUTION.fullmatch(own[-1]):
            own.pop()
            if passages:
                passages[-1][1].pop()
        if not level:
            own.append(line)
        if not words.strip():
            passages.append((level, []))
        elif passages and passages[-1][0] == level:
            passages[-1][1].append(words)
        else:
            passages.append((level, [words]))
        before = level
    kept = [(level, lines) for level, lines in passages if lines]
    return "\n".join(own).strip(), [(number, level, unit_hashes(lines)) for number, (level, lines) in enumerate(kept)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("passage", pa.int32()), ("level", pa.int32()), ("unit", pa.int64()), ("words", pa.int32())]))
    for batch in batches:
        parsed = [parse_quotes(text.as_py()) for text in batch.column(2)]
        texts = pa.array([own for own, _ in parsed], pa.string())
        units = [
            [{"passage": number, "level": level, "unit": unit, "words": words} for number, level, units in found for unit, words in units.items()]
            for _, found in parsed
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts, pa.array(units, kind)], ["conv_id", "turn", "text", "units"])


def latest_authors(units: DataFrame) -> DataFrame:
    """Add to each quoted unit its ``author``, the latest earlier turn that wrote it.

    A unit that a whole conversation repeats ("Yes.") is searched in blocks of turns, so no task gets all of them.
    """
    placed = units.withColumn("block", F.floor(F.col("turn") / BLOCK))
    wrote = F.max(F.when(F.col("level") == 0, F.col("turn")))
    unit = ["conv_id", "unit"]
    in_block = Window.partitionBy(*unit, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*unit).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*unit, "block").agg(wrote.alias("wrote")).select(*unit, "block", F.max("wrote").over(before).alias("earlier"))
    found = placed.withColumn("author", wrote.over(in_block)).where("level > 0").join(blocks, [*unit, "block"])
    return found.withColumn("author", F.coalesce("author", "earlier")).drop("block", "earlier")


def link_replies(
    messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", text_col: str = "text"
) -> DataFrame:
    """Remove quotations and say what each message replies to.

    Returns (``conv_id``, ``turn``, ``reply_to``, ``thread``, ``quoted``, ``linked``, ``text``) per message:
    ``reply_to`` is the turn it answers (null: none found), ``thread`` the first turn of its thread; ``quoted`` counts
    the passages it quotes and ``linked`` those whose author was found. Order by thread and turn to read the
    conversations. Null texts count as empty; rows without a conversation or turn are left out; of repeated turns each row
    is kept; other columns are not looked at; an empty table gives an empty result.
    """
    narrow = messages.select(
        F.col(conversation_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.col(text_col).cast("string").alias("text"),
    ).where("conv_id IS NOT NULL AND turn IS NOT NULL")
    parsed = narrow.mapInArrow(_parse, "conv_id long, turn long, text string, units array<struct<passage:int,level:int,unit:long,words:int>>")
    parsed = stored(parsed, "messages")
    units = latest_authors(parsed.select("conv_id", "turn", F.inline("units")))
    of_message = ["conv_id", "turn"]
    by_author = units.groupBy(*of_message, "author").agg(F.sum(F.when(F.col("level") == 1, F.col("words"))).alias("words"))
    answered = by_author.where("author IS NOT NULL AND words IS NOT NULL").groupBy(*of_message).agg(
        F.max(F.struct("words", "author"))["author"].alias("reply_to")
    )
    passages = units.groupBy(*of_message, "passage").agg(F.max(F.col("author").isNotNull().cast("int")).alias("found"))
    counts = passages.groupBy(*of_message).agg(F.count(F.lit(1)).alias("quoted"), F.sum("found").alias("linked"))
    replies = stored(counts.join(answered, of_message, "left"), "replies")
    message = F.struct("conv_id", "turn")
    links = replies.where("reply_to IS NOT NULL").select(
        message.alias("src"), F.struct("conv_id", F.col("reply_to").alias("turn")).alias("dst")
    )
    linked = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    threads = connected_components(linked, links).select("id.conv_id", "id.turn", F.col("component.turn").alias("thread"))
    return (
        parsed.drop("units").join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
        .select(
            "conv_id", "turn", "reply_to", F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("quoted", F.lit(0)).alias("quoted"), F.coalesce("linked", F.lit(0)).alias("linked"), "text",
        )
    )
