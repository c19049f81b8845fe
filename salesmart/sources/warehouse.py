"""The warehouse on plain Parquet: immutable table folders and one pointer file.

Each run writes new table folders under ``{root}/{table}/{run_id}``. The pointer
file ``{root}/current.json`` names the folders that are current, and publishing
replaces it by a rename, so a run publishes all of its tables together or nothing.
Readers keep the folders they have opened. The fact is stored in ranges of line
ids, each in its own folder, so a merge reads and rewrites only the ranges that it
changes. The pointer also names the current stage; a restarted run replaces it.

One loading job runs at a time, as a schedule ensures; of two that publish at
once, the later one would win.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas, storage

log = logging.getLogger(__name__)

_POINTER = "current.json"
# Width of one range of line ids; ids are unique, so a range holds at most so many rows.
RANGE_IDS = 16_777_216
# Part name of a table version that is stored whole.
WHOLE = ""
_RANGE = "id_range"
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def id_range(key: str):
    """Number of the range that a line id falls into, as text."""
    return F.floor(F.col(key) / RANGE_IDS).cast("string")


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Manifest:
    """What the pointer file names: the folder of each table (or its folders by id range), and of the stage."""

    tables: dict[str, str | dict[str, str]] = field(default_factory=dict)
    stage: str | None = None


_KEEP = object()


class Warehouse:
    """A warehouse rooted at one folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------- reading
    def manifest(self) -> Manifest:
        text = storage.read_text(self.spark, f"{self.root}/{_POINTER}")
        return Manifest(**json.loads(text)) if text else Manifest()

    def has(self, table: str) -> bool:
        return table in self.manifest().tables

    def resolve(self, rel: str) -> str:
        """Tables of a forked warehouse may point at absolute locations of their origin."""
        return rel if rel.startswith("/") or _SCHEME.match(rel) else f"{self.root}/{rel}"

    def location(self, table: str, manifest: Manifest | None = None) -> str | dict[str, str] | None:
        """Folder of the published version, or its folders by id range."""
        rel = (manifest or self.manifest()).tables.get(table)
        if isinstance(rel, dict):
            return {part: self.resolve(folder) for part, folder in rel.items()}
        return self.resolve(rel) if rel else None

    def parts(self, table: str, manifest: Manifest) -> dict[str, str]:
        """Folders of the published version by id range; a version stored whole is one part."""
        at = self.location(table, manifest)
        return at if isinstance(at, dict) else {WHOLE: at} if at else {}

    def replace_parts(self, table: str, manifest: Manifest, replaced: dict[str, str], written: dict[str, str]) -> dict[str, str]:
        """The manifest's entry of a table once ``written`` takes the place of the ``replaced`` parts."""
        rel = manifest.tables.get(table) or {}
        rel = rel if isinstance(rel, dict) else {WHOLE: rel}
        return {part: folder for part, folder in rel.items() if part not in replaced} | written

    def read(self, table: str, manifest: Manifest | None = None) -> DataFrame:
        """The published version of a table; an empty table when none is published."""
        return self.read_parts(table, self.parts(table, manifest or self.manifest()))

    def read_parts(self, table: str, parts: dict[str, str]) -> DataFrame:
        schema = schemas.WAREHOUSE_SCHEMAS[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts.values())

    def read_stage(self, manifest: Manifest | None = None) -> DataFrame:
        m = manifest or self.manifest()
        if not m.stage:
            return self.spark.createDataFrame([], schemas.STAGE)
        return self.spark.read.schema(schemas.STAGE).parquet(self.resolve(m.stage))

    # ------------------------------------------------------------- writing
    def new_location(self, table: str, run_id: str) -> tuple[str, str]:
        rel = f"{table}/{run_id}"
        return rel, f"{self.root}/{rel}"

    def write_ranges(self, table: str, run_id: str, df: DataFrame, key: str, order_by: str) -> dict[str, str]:
        """Write rows as new versions of their id ranges; returns the folder of each range."""
        rel, path = self.new_location(table, run_id)
        ranged = df.withColumn(_RANGE, id_range(key)).sortWithinPartitions(_RANGE, order_by)
        ranged.write.partitionBy(_RANGE).parquet(path)
        folders = [name for name in storage.list_names(self.spark, path) if name.startswith(f"{_RANGE}=")]
        return {name.removeprefix(f"{_RANGE}="): f"{rel}/{name}" for name in folders}

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}"

    def commit(
        self,
        base: Manifest,
        tables: dict[str, str | dict[str, str]] | None = None,
        stage=_KEEP,
        log_entry: dict | None = None,
    ) -> Manifest:
        """Publish ``tables`` and ``stage`` in place of those that ``base`` names; all others stay."""
        new = Manifest({**base.tables, **(tables or {})}, base.stage if stage is _KEEP else stage)
        storage.replace_text(self.spark, f"{self.root}/{_POINTER}", json.dumps(asdict(new), sort_keys=True))
        log.info("published %s: %s", self.root, log_entry or {})
        return new

    def fork(self, origin: "Warehouse", manifest: Manifest) -> Manifest:
        """Start this (empty) warehouse from a published state of another one.

        Table versions are immutable, so the fork references the origin's files
        instead of copying them; its own runs then write their own versions.
        """
        if self.manifest().tables:
            raise ValueError(f"{self.root} is not empty")
        tables = {name: origin.location(name, manifest) for name in manifest.tables}
        return self.commit(Manifest(), tables=tables, stage=None, log_entry={"event": "forked", "from": origin.root})


def create_warehouse(spark: SparkSession, root: str, reset: bool = False) -> Warehouse:
    """Open the warehouse at ``root``; create it, or with ``reset`` empty it, as typed empty tables.

    Resetting publishes new, empty folders; nothing another run wrote is deleted.
    """
    wh = Warehouse(spark, root)
    base = wh.manifest()
    if base.tables and not reset:
        return wh
    run_id = new_run_id()
    tables = {}
    for name in ("dim_date", "dim_customer", "dim_product", "fact_sales"):
        rel, path = wh.new_location(name, run_id)
        spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name]).write.parquet(path)
        tables[name] = rel
    wh.commit(base, tables=tables, stage=None, log_entry={"run": run_id, "event": "reset" if base.tables else "created"})
    return wh


def reload_table(wh: Warehouse, table: str, df: DataFrame) -> Manifest:
    """Full refresh of one table: write ``df`` as a new version and publish it alone."""
    run_id = new_run_id()
    rel, path = wh.new_location(table, run_id)
    df.select(*schemas.WAREHOUSE_SCHEMAS[table].fieldNames()).write.parquet(path)
    return wh.commit(wh.manifest(), tables={table: rel}, log_entry={"run": run_id, "event": f"{table} reloaded"})


def clear_stage(wh: Warehouse) -> Manifest:
    """Empty the stage by publishing without one (its files stay for audit)."""
    base = wh.manifest()
    if not base.stage:
        return base
    return wh.commit(base, stage=None, log_entry={"event": "stage cleared"})
