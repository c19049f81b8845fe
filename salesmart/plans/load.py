"""The sales load: extract, checks, lookups, stage, merge and publish.

Two jobs share one path:

* ``full_load`` builds the calendar and both dimensions, extracts order lines,
  routes every line (conform failure, customer miss, product miss, staged),
  stages the matched lines, merges the stage into the fact and publishes the
  dimensions and the fact together.
* ``update_merge`` routes a later line extract through the same checks
  against the published dimensions and merges it into the published fact.

Publishing replaces one pointer file (see ``sources.warehouse``): a run that
stops anywhere leaves the published state as it was, and a restarted run
replaces the stage that the stopped one left. Side outputs (rejects, the change
log, dimension set-asides) go to the run's own folder under ``_runs``.

``on_error="fail"`` is the original policy: any conform error, lookup miss or
date outside the calendar stops the run before anything is staged.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, money, text
from ..operators import checks, joins, keys, lookup, merge
from ..sources import readers, schemas, storage, writers
from ..sources.warehouse import WHOLE, Manifest, Warehouse, id_range, new_run_id, reload_table
from . import calendar, dimensions, extract, pricing

log = logging.getLogger(__name__)

KEY = "source_sales_order_detail_id"

# Change test of the fact merge: NULL is replaced by these values before comparing.
TRACKED_WITH_DATE_KEY = {
    "sales_order_number": "",
    "order_date": dates.SENTINEL_DATE,
    "date_key": 0,
    "customer_key": -1,
    "product_key": -1,
    "order_qty": -1,
    "unit_price": 0,
}
TRACKED_WITHOUT_DATE_KEY = {c: v for c, v in TRACKED_WITH_DATE_KEY.items() if c != "date_key"}

# Error codes of the two reject outputs, and the 1-based position of the failing column.
CUSTOMER_MISS_CODE, CUSTOMER_MISS_COLUMN = 1, 3
PRODUCT_MISS_CODE, PRODUCT_MISS_COLUMN = 2, 2

ROUTE_CONFORM = "conform"
ROUTE_CUSTOMER_MISS = "customer_miss"
ROUTE_PRODUCT_MISS = "product_miss"
ROUTE_STAGED = "staged"

STOP_POINTS = ("after_stage", "during_fact_write", "before_stage_clear")


class StopRequested(RuntimeError):
    """Raised at a named point of a run, to rehearse restarts after a failure."""


class LoadRefused(RuntimeError):
    """The failing policy met a bad line; nothing was published."""


@dataclass
class LoadResult:
    run_id: str
    manifest: Manifest
    counts: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)
    published: bool = True


def _stop(fail_at: str | None, point: str) -> None:
    if fail_at == point:
        raise StopRequested(point)


# --------------------------------------------------------------- routing
def route_lines(
    extracted: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    customer_rows: int | None = None,
    product_rows: int | None = None,
) -> DataFrame:
    """Annotate each extract line with its route, keys and conform error.

    The customer lookup comes first: a line that misses both keys is only a
    customer reject. A NULL product id is a product miss. ``extracted`` may
    already carry the conform flags (see ``extract.with_conform_errors``) and
    the customer keys (see ``extract.sales_extract``).
    """
    flagged = extracted if "error_column" in extracted.columns else extract.with_conform_errors(extracted)
    looked = flagged
    if "customer_key" not in flagged.columns:
        looked = lookup.lookup(flagged, dim_customer, "customer_id", "customer_key", dim_rows=customer_rows)
    looked = lookup.lookup(looked, dim_product, "product_id", "product_key", dim_rows=product_rows)
    route = (
        F.when(F.col("error_column").isNotNull(), F.lit(ROUTE_CONFORM))
        .when(F.col("customer_key").isNull(), F.lit(ROUTE_CUSTOMER_MISS))
        .when(F.col("product_key").isNull(), F.lit(ROUTE_PRODUCT_MISS))
        .otherwise(F.lit(ROUTE_STAGED))
    )
    return looked.withColumn("route", route)


def stage_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == ROUTE_STAGED).select(
        F.col("sales_order_detail_id").alias(KEY),
        "sales_order_number",
        "order_date",
        "customer_key",
        "product_key",
        "order_qty",
        "unit_price",
    )


def customer_reject_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == ROUTE_CUSTOMER_MISS).select(
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        "product_id",
        "customer_id",
        "sales_order_number",
        "order_qty",
        "unit_price",
        F.lit(CUSTOMER_MISS_CODE).alias("error_code"),
        F.lit(CUSTOMER_MISS_COLUMN).alias("error_column"),
    )


def product_reject_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == ROUTE_PRODUCT_MISS).select(
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        "product_id",
        "customer_id",
        "sales_order_number",
        "order_qty",
        "unit_price",
        "customer_key",
        F.lit(PRODUCT_MISS_CODE).alias("error_code"),
        F.lit(PRODUCT_MISS_COLUMN).alias("error_column"),
    )


def with_calendar_check(stage: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add ``date_key`` and ``date_in_calendar`` (true for a NULL date)."""
    cal = joins.bounded_broadcast(dim_date.select(F.col("date_key").alias("_cal_key")))
    keyed = stage.withColumn("date_key", dates.date_key("order_date"))
    return (
        keyed.join(cal, keyed["date_key"] == cal["_cal_key"], "left")
        .withColumn("date_in_calendar", F.col("order_date").isNull() | F.col("_cal_key").isNotNull())
        .drop("_cal_key")
    )


def date_reject_rows(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("date_in_calendar")).select(KEY, "order_date", "date_key", "sales_order_number")


def refuse_bad_lines(routed: DataFrame, dim_date: DataFrame) -> None:
    """Failing policy: report and raise on the first conform error, lookup miss or bad date."""
    checked = with_calendar_check(routed, dim_date)
    bad = checked.where((F.col("route") != ROUTE_STAGED) | ~F.col("date_in_calendar"))
    first = bad.orderBy("sales_order_detail_id").select(
        "sales_order_detail_id", "route", "error_column", "date_in_calendar"
    ).first()
    if first is not None:
        reason = first["route"] if first["route"] != ROUTE_STAGED else "date_not_in_calendar"
        message = f"load refused: line {first['sales_order_detail_id']} failed {reason}"
        if first["error_column"]:
            message += f" ({first['error_column']})"
        log.error(message)
        raise LoadRefused(message)


# --------------------------------------------------------------- staging
def _write_routed(wh: Warehouse, run_id: str, routed: DataFrame) -> DataFrame:
    """Write the routed lines once, each route to a folder of its own, and return them as written.

    The folder of the staged lines, which need their business ids no more, becomes the stage. All side
    outputs read the written lines, so nothing is computed twice or held in memory.
    """
    _, path = wh.new_location("stage", run_id)
    lines = routed.select(
        F.col("sales_order_detail_id").alias(KEY),
        *[c for c in schemas.STAGE.fieldNames() if c != KEY],
        *[F.when(F.col("route") != ROUTE_STAGED, F.col(c)).alias(c) for c in ("customer_id", "product_id")],
        "error_column",
        "bad_value",
        "route",
    )
    lines.write.partitionBy("route").parquet(path)
    written = wh.spark.read.schema(lines.schema).parquet(path)
    return written.withColumnRenamed(KEY, "sales_order_detail_id")


def _stage(wh: Warehouse, base: Manifest, run_id: str, routed: DataFrame) -> Manifest:
    """Stage the matched lines as written, all or nothing; they replace what a stopped run left there."""
    bad = stage_rows(routed).where(
        F.col(KEY).isNull() | text.too_long("sales_order_number", schemas.ORDER_NUMBER_LIMIT)
    ).limit(1).count()
    if bad:
        raise checks.ConstraintViolation("stage rows do not fit the stage types; nothing appended")
    rel, path = wh.new_location("stage", run_id)
    staged = f"route={ROUTE_STAGED}"
    if staged not in storage.list_names(wh.spark, path):
        writers.write_table(wh.spark.createDataFrame([], schemas.STAGE), f"{path}/{staged}")
    return wh.commit(base, stage=f"{rel}/{staged}", log_entry={"run": run_id, "event": "staged"})


def _write_route_outputs(routed: DataFrame, out: str) -> dict[str, str]:
    """Write the conform, customer and product rejects of the routed lines."""
    paths = {
        "conform_rejects": f"{out}/conform_rejects",
        "customer_rejects": f"{out}/customer_rejects",
        "product_rejects": f"{out}/product_rejects",
    }
    conform = extract.conform_rejects(routed.where(F.col("route") == ROUTE_CONFORM))
    _concurrently(
        lambda: writers.write_table(conform, paths["conform_rejects"]),
        lambda: writers.write_rejects(customer_reject_rows(routed), paths["customer_rejects"], schemas.CUSTOMER_REJECTS),
        lambda: writers.write_rejects(product_reject_rows(routed), paths["product_rejects"], schemas.PRODUCT_REJECTS),
    )
    return paths


def _concurrently(*tasks):
    """Run independent Spark jobs from separate driver threads; results in order, first error raised.

    Small independent jobs (side outputs, dimension loads) then share the
    cluster instead of waiting for one another.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


# --------------------------------------------------------------- merging
def _merge_stage(
    wh: Warehouse,
    staged: Manifest,
    run_id: str,
    dim_date: DataFrame,
    track_date_key: bool,
    extra_tables: dict[str, str],
    fail_at: str | None,
    outputs: dict[str, str],
    budget: int = joins.BROADCAST_BUDGET,
) -> LoadResult:
    """Merge the committed stage into the published fact and publish both changes at once.

    The stage meets only the fact's id ranges that it falls into. Of those, only
    the ranges in which a line changed are written anew; all others keep their files.
    """
    spark = wh.spark
    out = wh.run_folder(run_id)
    stage = wh.read_stage(staged)
    published = wh.parts("fact_sales", staged)
    if track_date_key:
        checked = with_calendar_check(stage, dim_date)
        outputs["date_rejects"] = f"{out}/date_rejects"
        # The stage check and the date-reject output are independent jobs; a failed
        # check leaves only this run's own unpublished side output behind.
        stage_count, _ = _concurrently(
            lambda: checks.enforce_constraints(stage, "stage", unique=[KEY], not_null=[KEY]),
            lambda: writers.write_table(date_reject_rows(checked), outputs["date_rejects"]),
        )
        mergeable = checked.where(F.col("date_in_calendar")).drop("date_in_calendar")
        tracked = TRACKED_WITH_DATE_KEY
    else:
        stage_count = checks.enforce_constraints(stage, "stage", unique=[KEY], not_null=[KEY])
        mergeable = stage
        tracked = TRACKED_WITHOUT_DATE_KEY

    outputs["changes"] = f"{out}/changes"
    touched = _parts_of(published, mergeable)
    if touched:
        changes = merge.classify_changes(
            mergeable,
            wh.read_parts("fact_sales", touched),
            KEY,
            tracked,
            carry=["fact_sales_key", "date_key"],
            source_rows=stage_count,
            budget=budget,
        )
        writers.write_table(changes, outputs["changes"])
        changes = spark.read.parquet(outputs["changes"])
        counts = merge.change_counts(changes)
    else:
        # No published line shares a range with the stage, so every line is an insert and need not be copied.
        changes = mergeable.withColumn("action", F.lit(merge.INSERT)).withColumn(
            "_t_fact_sales_key", F.lit(None).cast("long")
        ).withColumn("_t_date_key", F.lit(None).cast("int"))
        writers.write_table(changes.select(KEY, "action"), outputs["changes"])
        inserted = spark.read.parquet(outputs["changes"]).count()
        counts = {"inserted": inserted, "updated": 0, "total": inserted}

    tables = dict(extra_tables)
    if counts["total"]:
        start = keys.max_key(wh.read("fact_sales", staged), "fact_sales_key")
        inserts = keys.assign_keys(
            changes.where(F.col("action") == merge.INSERT), KEY, "fact_sales_key", start=start, rows=counts["inserted"]
        )
        updates = changes.where(F.col("action") == merge.UPDATE).withColumn(
            "fact_sales_key", F.col("_t_fact_sales_key")
        )
        if not track_date_key:
            inserts = inserts.withColumn("date_key", F.lit(None).cast("int"))
            updates = updates.withColumn("date_key", F.col("_t_date_key"))
        changed_rows = inserts.unionByName(updates).select(
            *[c for c in schemas.FACT_SALES.fieldNames() if c != "sales_amount"],
            money.line_amount().alias("sales_amount"),
        )
        replaced = _parts_of(touched, changes) if touched else {}
        new_rows = changed_rows
        if replaced:
            new_rows = merge.apply_changes(
                wh.read_parts("fact_sales", replaced), changed_rows, KEY, changed_count=counts["total"], budget=budget
            )
        written = wh.write_ranges("fact_sales", run_id, new_rows, KEY, "order_date")
        _stop(fail_at, "during_fact_write")
        _verify_fact(
            changed_rows if replaced else wh.read_parts("fact_sales", {r: wh.resolve(rel) for r, rel in written.items()}),
            dim_date,
            track_date_key,
        )
        tables["fact_sales"] = wh.replace_parts("fact_sales", staged, replaced, written)
    elif not published:
        tables["fact_sales"] = {}
    return _publish_merge(wh, staged, run_id, tables, counts, outputs, fail_at)


def _parts_of(parts: dict[str, str], lines: DataFrame) -> dict[str, str]:
    """The stored parts that may hold any of the lines (at most one driver row per id range)."""
    if not parts:
        return {}
    ranges = {row[0] for row in lines.select(id_range(KEY)).distinct().collect()}
    return {r: at for r, at in parts.items() if r in ranges or r == WHOLE}


def _publish_merge(wh, staged, run_id, tables, counts, outputs, fail_at) -> LoadResult:
    _stop(fail_at, "before_stage_clear")
    published = wh.commit(staged, tables=tables, stage=None, log_entry={"run": run_id, "event": "merged", **counts})
    return LoadResult(run_id, published, counts, outputs)


def _verify_fact(rows: DataFrame, dim_date: DataFrame, track_date_key: bool) -> None:
    """Refuse repeated or NULL identifiers and (when keys are written) unknown date keys, in one pass."""
    checks.enforce_constraints(
        rows,
        "fact_sales",
        unique=["fact_sales_key", KEY],
        not_null=["fact_sales_key", KEY],
        foreign_key=("date_key", dim_date, "date_key") if track_date_key else None,
    )


# --------------------------------------------------------------- jobs
def full_load(
    spark: SparkSession,
    sources_dir: str,
    root: str,
    now: dt.datetime | None = None,
    on_error: str = "redirect",
    fail_at: str | None = None,
    calendar_start: dt.date = calendar.DEFAULT_START,
    calendar_end: dt.date = calendar.DEFAULT_END,
) -> LoadResult:
    """Load the warehouse from the operational sources (first load or rerun)."""
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    out = wh.run_folder(run_id)
    now = now or dimensions.utc_now()
    base = wh.manifest()
    tables: dict[str, str] = {}
    outputs: dict[str, str] = {}

    # A warehouse that was only created has an empty dimension; earlier keys then still come from the sources.
    existing_customers = wh.read("dim_customer", base) if "dim_customer" in base.tables else None
    if existing_customers is None or existing_customers.isEmpty():
        existing_customers = readers.customer_dim(spark, sources_dir)

    def customer_dimension():
        loaded = dimensions.load_customer_dimension(existing_customers, readers.source_customers(spark, sources_dir), now)
        return _load_dim(wh, base, run_id, "dim_customer", loaded, tables, outputs, "customer_key")

    def product_dimension():
        loaded = dimensions.load_product_dimension(
            wh.read("dim_product", base), readers.source_products(spark, sources_dir), now
        )
        return _load_dim(wh, base, run_id, "dim_product", loaded, tables, outputs, "product_key", unique_ids=True)

    # The calendar and the two dimensions are independent jobs; they run side by side.
    dim_date, (dim_customer, customer_rows), (dim_product, product_rows) = _concurrently(
        lambda: _load_calendar(wh, base, run_id, calendar_start, calendar_end, tables),
        customer_dimension,
        product_dimension,
    )

    extracted = extract.sales_extract(
        readers.order_lines(spark, sources_dir),
        readers.order_headers(spark, sources_dir),
        readers.source_customers(spark, sources_dir),
        dim_customer,
    )
    routed = _write_routed(wh, run_id, route_lines(extracted, dim_customer, dim_product, customer_rows, product_rows))
    if on_error == "fail":
        refuse_bad_lines(routed, dim_date)
    outputs.update(_write_route_outputs(routed, out))
    staged = _stage(wh, base, run_id, routed)
    outputs["stage"] = wh.resolve(staged.stage)
    _stop(fail_at, "after_stage")
    return _merge_stage(wh, staged, run_id, dim_date, True, tables, fail_at, outputs)


def _load_calendar(wh, base, run_id, start, end, tables) -> DataFrame:
    """Reuse the published calendar when it already spans exactly start..end; else build it."""
    spark = wh.spark
    start, end = dates.to_date_value(start), dates.to_date_value(end)
    if "dim_date" in base.tables:
        published = wh.read("dim_date", base)
        row = calendar.calendar_coverage(published).first()
        if (row["min_date"], row["max_date"], row["total_rows"]) == (start, end, (end - start).days + 1):
            return published
    rel, path = wh.new_location("dim_date", run_id)
    writers.write_table(calendar.build_dim_date(spark, start, end), path)
    dim_date = spark.read.schema(schemas.DIM_DATE).parquet(path)
    checks.enforce_constraints(dim_date, "dim_date", unique=["date_key"], not_null=schemas.DIM_DATE.fieldNames())
    tables["dim_date"] = rel
    return dim_date


def _load_dim(wh, base, run_id, table, loaded, tables, outputs, key_col, unique_ids=False) -> tuple[DataFrame, int | None]:
    """Publish-ready dimension version and its row count (None when the published one is reused)."""
    spark = wh.spark
    out = wh.run_folder(run_id)
    outputs[f"{table}_set_aside"] = f"{out}/{table}_set_aside"
    writers.write_table(loaded.set_aside, outputs[f"{table}_set_aside"])
    outputs[f"{table}_repeated_ids"] = f"{out}/{table}_repeated_ids"
    writers.write_table(loaded.repeated_ids, outputs[f"{table}_repeated_ids"])
    if table in base.tables and loaded.inserted.limit(1).count() == 0:
        return wh.read(table, base), None
    rel, path = wh.new_location(table, run_id)
    writers.write_table(loaded.dimension, path)
    written = spark.read.schema(schemas.WAREHOUSE_SCHEMAS[table]).parquet(path)
    id_col = "product_id" if table == "dim_product" else "customer_id"
    rows = checks.enforce_constraints(
        written, table, unique=[key_col, id_col] if unique_ids else [key_col], not_null=[key_col, id_col, "created_at"]
    )
    tables[table] = rel
    return written, rows


def update_merge(
    spark: SparkSession,
    sources_dir: str,
    root: str,
    track_date_key: bool = True,
    fail_at: str | None = None,
    updates: DataFrame | None = None,
    broadcast_budget: int = joins.BROADCAST_BUDGET,
) -> LoadResult:
    """Merge the later line extract into the published fact.

    ``track_date_key=False`` is the package variant: six tracked columns, date
    keys NULL on insert and untouched on update, and no calendar check.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    out = wh.run_folder(run_id)
    base = wh.manifest()
    dim_date = wh.read("dim_date", base)
    dim_customer = wh.read("dim_customer", base)
    dim_product = wh.read("dim_product", base)
    source = updates if updates is not None else readers.order_line_updates(spark, sources_dir)
    routed = _write_routed(wh, run_id, route_lines(extract.update_extract(source), dim_customer, dim_product))
    checks.enforce_unique(routed, ["sales_order_detail_id"], "order_line_updates")
    outputs = _write_route_outputs(routed, out)
    staged = _stage(wh, base, run_id, routed)
    outputs["stage"] = wh.resolve(staged.stage)
    _stop(fail_at, "after_stage")
    return _merge_stage(wh, staged, run_id, dim_date, track_date_key, {}, fail_at, outputs, broadcast_budget)


def backfill_date_keys(spark: SparkSession, root: str) -> LoadResult:
    """Set missing date keys from the order date; keys already set stay as they are.

    Fails, publishing nothing, if a key set this way has no calendar row.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    base = wh.manifest()
    published = wh.parts("fact_sales", base)
    dim_date = wh.read("dim_date", base)
    newly = wh.read("fact_sales", base).where(F.col("date_key").isNull() & F.col("order_date").isNotNull()).withColumn(
        "date_key", dates.date_key("order_date")
    )
    count = newly.count()
    if count == 0:
        return LoadResult(run_id, base, {"updated": 0}, {}, published=False)
    checks.enforce_foreign_key(newly, "date_key", dim_date, "date_key", "fact_sales")
    replaced = _parts_of(published, newly)
    filled = wh.read_parts("fact_sales", replaced).withColumn(
        "date_key", F.coalesce(F.col("date_key"), dates.date_key("order_date"))
    )
    written = wh.write_ranges("fact_sales", run_id, filled, KEY, "order_date")
    fact = wh.replace_parts("fact_sales", base, replaced, written)
    manifest = wh.commit(base, tables={"fact_sales": fact}, log_entry={"run": run_id, "event": "date keys backfilled", "updated": count})
    return LoadResult(run_id, manifest, {"updated": count}, {})


def repair_customers(spark: SparkSession, sources_dir: str, root: str) -> LoadResult:
    """Bring the customer dimension to one current row per customer, and its sales to the kept keys.

    Dimension and fact are published together; of the fact, only id ranges that
    hold a removed key are written anew. A second run publishes nothing.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    base = wh.manifest()
    before = wh.read("dim_customer", base)
    rel, path = wh.new_location("dim_customer", run_id)
    writers.write_table(dimensions.repaired_customers(before, readers.source_customers(spark, sources_dir)), path)
    repaired = spark.read.schema(schemas.DIM_CUSTOMER).parquet(path)
    checks.enforce_constraints(
        repaired, "dim_customer", unique=["customer_key", "customer_id"], not_null=["customer_key", "customer_id"]
    )
    if before.exceptAll(repaired).isEmpty():
        return LoadResult(run_id, base, {"moved": 0}, {}, published=False)
    kept = repaired.select("customer_id", F.col("customer_key").alias("_kept_key"))
    moves = before.join(kept, "customer_id").where("customer_key != _kept_key").select(
        F.col("customer_key").alias("_removed_key"), "_kept_key"
    )
    fact = joins.spread_join(wh.read("fact_sales", base), moves, "customer_key", "_removed_key", "inner")
    moved = fact.count()
    tables = {"dim_customer": rel}
    if moved:
        replaced = _parts_of(wh.parts("fact_sales", base), fact)
        rows = joins.spread_join(wh.read_parts("fact_sales", replaced), moves, "customer_key", "_removed_key", "left")
        rows = rows.withColumn("customer_key", F.coalesce("_kept_key", "customer_key")).select(*schemas.FACT_SALES.fieldNames())
        written = wh.write_ranges("fact_sales", run_id, rows, KEY, "order_date")
        tables["fact_sales"] = wh.replace_parts("fact_sales", base, replaced, written)
    manifest = wh.commit(base, tables=tables, log_entry={"run": run_id, "event": "customers repaired", "moved": moved})
    return LoadResult(run_id, manifest, {"moved": moved}, {})


def book_reversals(spark: SparkSession, sources_dir: str, root: str) -> Manifest:
    """Book a reversal for every sale that the source has withdrawn.

    The reversals are a table of their own and replaced as a whole, so the fact stays as it is, and a
    second run books nothing twice.
    """
    wh = Warehouse(spark, root)
    reversals = pricing.withdrawal_reversals(
        wh.read("fact_sales"), readers.read_named(spark, sources_dir, "line_withdrawals"), readers.order_line_updates(spark, sources_dir)
    )
    return reload_table(wh, "sales_reversals", reversals)


def merge_change_log(spark: SparkSession, result: LoadResult) -> DataFrame:
    """One action label per line the merge inserted or updated."""
    path = result.outputs.get("changes")
    if not path or not result.published:
        return spark.createDataFrame([], schemas.MERGE_CHANGES)
    return spark.read.parquet(path).select(KEY, "action")


def merge_summary(spark: SparkSession, result: LoadResult) -> DataFrame:
    c = result.counts
    return spark.createDataFrame(
        [(c.get("inserted", 0), c.get("updated", 0), c.get("total", 0))],
        "inserted bigint, updated bigint, total bigint",
    )
