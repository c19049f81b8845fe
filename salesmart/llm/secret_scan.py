"""Secret scans over versioned texts with an incremental ledger of scanned blobs.

Every version of a text is addressed by the SHA-256 of its content (its blob).
A ledger folder remembers which blobs were scanned under which version of the
rules, with what was found. A scan reads the text of one path per blob that the
ledger does not yet hold, adds the findings to the ledger, and joins them back to
every path that holds the blob. Copies and later runs cost a hash, not a scan.

All of it runs as DataFrame expressions. Spark has no function that gives the
positions of all matches, so they are summed up from the lengths of the matches
and of the pieces between them.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)
SPAN = "struct<start:int,rule:int,kind:string,end:int>"
#: Unseen blobs up to this number are broadcast (40 bytes each).
BROADCAST_ROWS = 10_000
LEDGER = f"blob binary, rules string, spans array<{SPAN}>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for this very set of rules; any change gives another one."""
    return hashlib.sha256(json.dumps([asdict(rule) for rule in rules]).encode()).hexdigest()[:16]


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the rule's leftmost matches that do not overlap, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("match"), judged.alias("judged"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = (start + F.length(piece["match"])).cast("int")
        span = F.struct(
            start.cast("int").alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        kept = F.when(F.length(piece["judged"]) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda state: state["spans"])).otherwise(none)


def all_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All rules' spans by start, then by the order of the rules."""
    return F.array_sort(F.concat(*[spans_of(text, rule, order) for order, rule in enumerate(rules)]))


def as_digest_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span replaced by ``mark``; overlapping spans are replaced once."""

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """(``blob``, ``rules``, ``spans``) of every scan so far; empty for a ledger not yet begun."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(
    versions: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Scan what the ledger folder does not hold, record it there, and return the findings of every path.

    Returns one row per row of ``versions``: (``path``, ``blob``, ``spans``), ``spans`` an array of
    (start, rule, kind, end), empty if nothing was found. A null text counts as empty. Other columns
    are not looked at; a null path is allowed and an empty table gives an empty result.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blobs = versions.select(F.col(path_col).alias("path"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob")).checkpoint()
    scanned = read_ledger(spark, ledger).where(F.col("rules") == version)
    unseen = blobs.groupBy("blob").agg(F.min("path").alias("path")).join(scanned, "blob", "left_anti").checkpoint()
    # A small increment is broadcast, so its scan moves no text; else the texts meet it by a hash of the path.
    unseen = F.broadcast(unseen) if unseen.count() <= BROADCAST_ROWS else unseen.hint("shuffle_hash")
    texts = versions.select(F.col(path_col).alias("path"), text.alias("text"))
    fresh = (
        texts.join(unseen, texts["path"].eqNullSafe(unseen["path"]))
        .where(F.unhex(F.sha2(F.col("text").cast("binary"), 256)) == F.col("blob"))
        .select("blob", F.lit(version).alias("rules"), all_spans(F.col("text"), rules).alias("spans"))
    )
    fresh.write.mode("append").parquet(ledger)
    found = read_ledger(spark, ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    found = found.groupBy("blob").agg(F.first("spans").alias("spans"))
    return blobs.join(found, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans")
    )
