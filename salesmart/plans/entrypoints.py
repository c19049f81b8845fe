"""Runnable jobs: each takes a session and the folder of operational sources.

The loading jobs build a warehouse under the session's checkpoint folder; the
audit, report and analysis jobs read the warehouse state their description
names (after the first full load, or after the full load and one update
merge). A state is built once per session and folder and then shared, the
way a team would run the audit script against the warehouse the nightly load
left behind. Scenario jobs (rerun, restart, package-style merge, backfill)
fork the state they start from, so they never change the shared one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import ConstraintViolation
from ..session import checkpoint_root
from ..sources import readers, schemas, storage, writers
from ..sources.warehouse import Warehouse
from . import (
    analytics, approx, baskets, calendar, cards, extract, forecast, identity, load, pricing, profiling, quality, reconcile, reorder, reports, waiting,
)

log = logging.getLogger(__name__)

_PROCESS = uuid.uuid4().hex[:8]
_STATES: dict[str, "WarehouseState"] = {}


@dataclass
class WarehouseState:
    root: str
    full: load.LoadResult
    merged: load.LoadResult | None = None

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.root)


def scenario_root(spark: SparkSession, sources_dir: str, scenario: str) -> str:
    """Folder of one warehouse scenario for a sources folder, under the session's checkpoint folder.

    It changes with the source files, so a remembered warehouse never outlives them.
    """
    folder = sources_dir.rstrip("/")
    digest = hashlib.sha1(f"{folder} {storage.file_states(spark, folder)}".encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/salesmart-{_PROCESS}/{folder.split('/')[-1]}-{digest}/{scenario}"


def loaded_state(spark: SparkSession, sources_dir: str) -> WarehouseState:
    """The warehouse after the first full load from ``sources_dir``."""
    root = scenario_root(spark, sources_dir, "main")
    state = _STATES.get(root)
    if state is None:
        state = _STATES[root] = WarehouseState(root, load.full_load(spark, sources_dir, root))
    return state


def merged_state(spark: SparkSession, sources_dir: str) -> WarehouseState:
    """The warehouse after the full load and one merge of the later line extract."""
    state = loaded_state(spark, sources_dir)
    if state.merged is None:
        state.merged = load.update_merge(spark, sources_dir, state.root)
    return state


def _forked(spark: SparkSession, sources_dir: str, scenario: str, origin: WarehouseState, after_merge: bool) -> Warehouse:
    wh = Warehouse(spark, scenario_root(spark, sources_dir, f"{scenario}-{uuid.uuid4().hex[:6]}"))
    wh.fork(origin.warehouse(spark), origin.merged.manifest if after_merge else origin.full.manifest)
    return wh


def _package_state(spark: SparkSession, sources_dir: str) -> tuple[Warehouse, load.LoadResult]:
    root = scenario_root(spark, sources_dir, "package")
    state = _STATES.get(root)
    if state is None:
        origin = loaded_state(spark, sources_dir)
        wh = Warehouse(spark, root)
        wh.fork(origin.warehouse(spark), origin.full.manifest)
        state = _STATES[root] = WarehouseState(root, origin.full, load.update_merge(spark, sources_dir, root, track_date_key=False))
    return state.warehouse(spark), state.merged


def _tables(spark: SparkSession, sources_dir: str) -> dict[str, DataFrame]:
    state = merged_state(spark, sources_dir)
    wh = state.warehouse(spark)
    m = state.merged.manifest
    tables = {name: wh.read(name, m) for name in ("fact_sales", "dim_customer", "dim_product", "dim_date")}
    tables["stage"] = wh.read_stage(wh.manifest())
    return tables


# =============================================================== extract and load
def sales_extract(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Order lines joined to header and known source customer; date cut, amount derived."""
    return extract.sales_extract(
        readers.order_lines(spark, sources_dir),
        readers.order_headers(spark, sources_dir),
        readers.source_customers(spark, sources_dir),
    )


def extract_conform(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Extract lines that overflow the quantity type or the order-number length."""
    return extract.conform_rejects(extract.with_conform_errors(sales_extract(spark, sources_dir)))


def sales_key_lookup(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Conformed extract lines with both surrogate keys resolved (misses routed away)."""
    state = loaded_state(spark, sources_dir)
    wh, m = state.warehouse(spark), state.full.manifest
    dim_customer = wh.read("dim_customer", m)
    lines = extract.sales_extract(
        readers.order_lines(spark, sources_dir),
        readers.order_headers(spark, sources_dir),
        readers.source_customers(spark, sources_dir),
        dim_customer,
    )
    routed = load.route_lines(lines, dim_customer, wh.read("dim_product", m))
    return routed.where(F.col("route") == load.ROUTE_STAGED).select(
        "sales_order_detail_id", "sales_order_number", "order_date", "customer_key", "product_key", "order_qty", "unit_price"
    )


def customer_rejects(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The full load's customer reject file, read back."""
    return writers.read_rejects(spark, loaded_state(spark, sources_dir).full.outputs["customer_rejects"], schemas.CUSTOMER_REJECTS)


def product_rejects(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The full load's product reject file, read back."""
    return writers.read_rejects(spark, loaded_state(spark, sources_dir).full.outputs["product_rejects"], schemas.PRODUCT_REJECTS)


def stage_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The stage as the full load's append left it."""
    return writers.read_table(spark, loaded_state(spark, sources_dir).full.outputs["stage"], schemas.STAGE)


def date_rejects(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Staged lines of the full load whose order date has no calendar row."""
    return writers.read_table(spark, loaded_state(spark, sources_dir).full.outputs["date_rejects"], schemas.DATE_REJECTS)


def customer_dimension_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The customer dimension the full load published: earlier rows unchanged plus new fitting customers."""
    state = loaded_state(spark, sources_dir)
    return state.warehouse(spark).read("dim_customer", state.full.manifest)


def product_dimension_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The product dimension the full load built from the catalogue, keys 1, 2, 3 by product id."""
    state = loaded_state(spark, sources_dir)
    return state.warehouse(spark).read("dim_product", state.full.manifest)


def fact_sales_full_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The sales fact the first full load published."""
    state = loaded_state(spark, sources_dir)
    return state.warehouse(spark).read("fact_sales", state.full.manifest)


def fact_sales_merge(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The sales fact after the full load and one merge of the later line extract."""
    state = merged_state(spark, sources_dir)
    return state.warehouse(spark).read("fact_sales", state.merged.manifest)


def merge_summary(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Inserted, updated and total lines of the update merge, as its completion message reports them."""
    return load.merge_summary(spark, merged_state(spark, sources_dir).merged)


def merge_change_log(spark: SparkSession, sources_dir: str) -> DataFrame:
    """One INSERT or UPDATE label per line the update merge wrote."""
    return load.merge_change_log(spark, merged_state(spark, sources_dir).merged)


def fact_sales_merge_no_date_key(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The fact after the package-style merge: six tracked columns, date keys left unset."""
    wh, result = _package_state(spark, sources_dir)
    return wh.read("fact_sales", result.manifest)


def date_foreign_key_violations(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Keys a backfill of the package-style merge would write that the calendar lacks."""
    wh, result = _package_state(spark, sources_dir)
    fact = quality.with_backfilled_date_keys(wh.read("fact_sales", result.manifest))
    return quality.date_foreign_key_violations(fact, wh.read("dim_date", result.manifest))


def date_key_backfill(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Backfill date keys after the package-style merge; a refused backfill leaves the fact as it was."""
    origin_wh, result = _package_state(spark, sources_dir)
    wh = Warehouse(spark, scenario_root(spark, sources_dir, f"backfill-{uuid.uuid4().hex[:6]}"))
    wh.fork(origin_wh, result.manifest)
    try:
        load.backfill_date_keys(spark, wh.root)
    except ConstraintViolation as exc:  # the constraint refused the new keys; nothing was published
        log.warning("date key backfill refused: %s", exc)
    return wh.read("fact_sales")


def customer_dimension_repair(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The customer dimension with one current row per customer id, its sales moved to the kept keys."""
    wh = _forked(spark, sources_dir, "repair", merged_state(spark, sources_dir), after_merge=True)
    load.repair_customers(spark, sources_dir, wh.root)
    return wh.read("dim_customer")


def revenue_restatement(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Revenue per order month before and after the update merge, with the difference split by cause."""
    state = merged_state(spark, sources_dir)
    wh = state.warehouse(spark)
    return reconcile.revenue_restatement(wh.read("fact_sales", state.full.manifest), wh.read("fact_sales", state.merged.manifest))


def source_to_fact_reconciliation(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every source line and its revenue: loaded, outdated or missing in the fact, with the reason."""
    t = _tables(spark, sources_dir)
    return reconcile.source_to_fact_reconciliation(
        readers.order_lines(spark, sources_dir),
        readers.order_headers(spark, sources_dir),
        readers.source_customers(spark, sources_dir),
        readers.order_line_updates(spark, sources_dir),
        t["fact_sales"],
        t["dim_customer"],
        t["dim_product"],
        t["dim_date"],
    )


def fact_sales_rerun(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Second run of the same update merge: its summary (all zero when idempotent)."""
    origin = merged_state(spark, sources_dir)
    wh = _forked(spark, sources_dir, "rerun", origin, after_merge=True)
    before = wh.location("fact_sales")
    second = load.update_merge(spark, sources_dir, wh.root)
    if wh.location("fact_sales") != before:
        log.warning("rerun published a new fact version")
    return load.merge_summary(spark, second)


def load_restart_after_failure(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Stop the update merge at each stop point in turn, restart, and return the final fact."""
    origin = loaded_state(spark, sources_dir)
    wh = _forked(spark, sources_dir, "restart", origin, after_merge=False)
    for point in load.STOP_POINTS:
        try:
            load.update_merge(spark, sources_dir, wh.root, fail_at=point)
        except load.StopRequested:
            log.info("update merge stopped at %s; published fact untouched", point)
    load.update_merge(spark, sources_dir, wh.root)
    return wh.read("fact_sales")


def sales_load_strict(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Full load under the failing policy; returns the published fact (empty when refused)."""
    wh = Warehouse(spark, scenario_root(spark, sources_dir, f"strict-{uuid.uuid4().hex[:6]}"))
    try:
        load.full_load(spark, sources_dir, wh.root, on_error="fail")
    except load.LoadRefused as exc:
        log.warning("strict load refused: %s", exc)
    return wh.read("fact_sales")


def stage_retry_guard(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Stop a full load after staging, retry it, and return the stage the retry would merge."""
    wh = Warehouse(spark, scenario_root(spark, sources_dir, f"retry-{uuid.uuid4().hex[:6]}"))
    for _ in range(2):
        try:
            load.full_load(spark, sources_dir, wh.root, fail_at="after_stage")
        except load.StopRequested:
            pass
    return wh.read_stage()


def load_reject_summary(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows the full load set aside, per reason."""
    out = loaded_state(spark, sources_dir).full.outputs
    conform = spark.read.schema(schemas.CONFORM_REJECTS).parquet(out["conform_rejects"])
    parts = [
        ("customer_text_too_long", spark.read.parquet(out["dim_customer_set_aside"])),
        ("product_text_too_long", spark.read.parquet(out["dim_product_set_aside"])),
        ("order_qty_range", conform.where(F.col("error_column") == "order_qty")),
        ("order_number_length", conform.where(F.col("error_column") == "sales_order_number")),
        ("customer_miss", writers.read_rejects(spark, out["customer_rejects"], schemas.CUSTOMER_REJECTS)),
        ("product_miss", writers.read_rejects(spark, out["product_rejects"], schemas.PRODUCT_REJECTS)),
        ("date_not_in_calendar", spark.read.schema(schemas.DATE_REJECTS).parquet(out["date_rejects"])),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(r).alias("reason"), "rows") for r, df in parts]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# =============================================================== audit checks
def fact_row_count(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows of the published fact (audit)."""
    return quality.fact_row_count(_tables(spark, sources_dir)["fact_sales"])


def stage_row_count(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows left in the landing stage; 0 after a good load (audit)."""
    return quality.stage_row_count(_tables(spark, sources_dir)["stage"])


def duplicate_line_surplus(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Fact rows beyond one per line id; 0 on a good load (audit)."""
    return quality.duplicate_line_surplus(_tables(spark, sources_dir)["fact_sales"])


def missing_dimension_keys(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Fact rows whose customer or product key has no dimension row (audit)."""
    t = _tables(spark, sources_dir)
    return quality.missing_dimension_keys(t["fact_sales"], t["dim_customer"], t["dim_product"])


def order_date_bounds(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Earliest and latest order date in the fact (audit)."""
    return quality.order_date_bounds(_tables(spark, sources_dir)["fact_sales"])


def amount_mismatches(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Up to twenty fact rows whose stored amount is not quantity times price (audit)."""
    return quality.amount_mismatches(_tables(spark, sources_dir)["fact_sales"])


def recent_daily_sales(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Sales per order date over the week up to 2014-12-31, newest first (audit)."""
    return quality.recent_daily_sales(_tables(spark, sources_dir)["fact_sales"], dt.date(2014, 12, 31))


def orphan_date_key_count(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Fact rows whose date key is NULL or not in the calendar (audit)."""
    t = _tables(spark, sources_dir)
    return quality.orphan_date_key_count(t["fact_sales"], t["dim_date"])


def top_customers(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten customer names with the highest sales, namesakes added together."""
    t = _tables(spark, sources_dir)
    return quality.top_customers(t["fact_sales"], t["dim_customer"])


def latest_sales_days(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Sales of the ten latest calendar dates with sales, with month name and year."""
    t = _tables(spark, sources_dir)
    return quality.latest_sales_days(t["fact_sales"], t["dim_date"])


def warehouse_health_check(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every audit check as one job, with a pass or fail verdict per check."""
    t = _tables(spark, sources_dir)
    return quality.warehouse_health_check(t["fact_sales"], t["stage"], t["dim_customer"], t["dim_product"], t["dim_date"])


def unique_key_violations(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Values that repeat a declared key in the dimensions, the fact or the calendar."""
    return quality.unique_key_violations(_tables(spark, sources_dir))


def not_null_violations(spark: SparkSession, sources_dir: str) -> DataFrame:
    """NULL counts of every column the warehouse declares required."""
    return quality.not_null_violations(_tables(spark, sources_dir))


# =============================================================== report
def _report(
    spark: SparkSession, sources_dir: str, params: reports.ReportParameters = reports.ReportParameters(), named: bool = False
):
    t = _tables(spark, sources_dir)
    return t, reports.report_base(t["fact_sales"], t["dim_customer"], t["dim_product"], params, named)


def customer_list(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The report's customer choice list: every dimension key and name, by name."""
    state = loaded_state(spark, sources_dir)
    return reports.customer_list(state.warehouse(spark).read("dim_customer", state.full.manifest))


def category_list(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The report's category choice list: distinct non-null categories, sorted."""
    state = loaded_state(spark, sources_dir)
    return reports.category_list(state.warehouse(spark).read("dim_product", state.full.manifest))


def customers_for_range(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Customers with a sale in the report's default date range (cascading choice list)."""
    t = _tables(spark, sources_dir)
    return reports.customers_for_range(t["fact_sales"], t["dim_customer"])


def sales_overview(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The report's line-level dataset under its default parameters."""
    return reports.sales_overview(_report(spark, sources_dir, named=True)[1])


def sales_over_time(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Report sales per order date (the line chart)."""
    return reports.sales_over_time(_report(spark, sources_dir)[1])


def report_by_month(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Report revenue, units and orders per year and month."""
    return reports.report_by_month(_report(spark, sources_dir)[1])


def sales_by_category(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Report sales per product category (the category chart)."""
    return reports.sales_by_category(_report(spark, sources_dir)[1])


def category_share(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Each category's percentage of report sales (the chart's labels)."""
    return reports.category_share(_report(spark, sources_dir)[1])


def sales_kpis(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The report's headline revenue, units and distinct orders."""
    return reports.sales_kpis(_report(spark, sources_dir)[1])


def report_subtotals(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Report revenue, units, orders and customers for every combination of category, country and year."""
    t = _tables(spark, sources_dir)
    return reports.report_subtotals(t["fact_sales"], t["dim_customer"], t["dim_product"])


def report_previews(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Headline figures of the report's three preview runs: all, one customer, one category."""
    t = _tables(spark, sources_dir)
    return reports.report_previews(t["fact_sales"], t["dim_customer"], t["dim_product"])


def report_parameter_cascade(spark: SparkSession, sources_dir: str) -> DataFrame:
    """One report run from one filtered base: rows and revenue of every dataset it serves."""
    t = _tables(spark, sources_dir)
    return reports.report_parameter_cascade(t["fact_sales"], t["dim_customer"], t["dim_product"])


# =============================================================== analysis
def monthly_sales_by_category(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Revenue, units and orders per year, month and product category."""
    t = _tables(spark, sources_dir)
    return analytics.monthly_sales_by_category(t["fact_sales"], t["dim_date"], t["dim_product"])


def sales_by_country_year(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Revenue and distinct buying customers per customer country and order year."""
    t = _tables(spark, sources_dir)
    return analytics.sales_by_country_year(t["fact_sales"], t["dim_customer"])


def top_products(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The twenty products with the highest revenue, with category and units."""
    t = _tables(spark, sources_dir)
    return analytics.top_products(t["fact_sales"], t["dim_product"])


def weekend_weekday_sales(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Lines, revenue and sales days per year, weekend against weekday."""
    t = _tables(spark, sources_dir)
    return analytics.weekend_weekday_sales(t["fact_sales"], t["dim_date"])


def weekly_sales(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Revenue per year and Sunday-start calendar week, with the week's first and last sales date."""
    t = _tables(spark, sources_dir)
    return analytics.weekly_sales(t["fact_sales"], t["dim_date"])


def quarterly_growth(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Revenue per quarter against the same quarter a year earlier."""
    t = _tables(spark, sources_dir)
    return analytics.quarterly_growth(t["fact_sales"], t["dim_date"])


def customer_order_summary(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per customer key: first and last order date, orders, lines and revenue."""
    return analytics.customer_order_summary(_tables(spark, sources_dir)["fact_sales"])


def customers_without_sales(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Customer dimension rows no fact row references."""
    t = _tables(spark, sources_dir)
    return analytics.customers_without_sales(t["fact_sales"], t["dim_customer"])


def products_without_sales(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Product dimension rows no fact row references."""
    t = _tables(spark, sources_dir)
    return analytics.products_without_sales(t["fact_sales"], t["dim_product"])


def products_bought_together(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Pairs of products sold in one order: how often, and how much more often than chance."""
    return analytics.products_bought_together(_tables(spark, sources_dir)["fact_sales"])


def time_to_next_order(spark: SparkSession, sources_dir: str) -> DataFrame:
    """How long customers take to order again, up to 2014-12-31, with those counted who have not done so yet."""
    return waiting.time_to_next_order(_tables(spark, sources_dir)["fact_sales"])


def sales_price_audit(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every sale against the list price of its order date."""
    t = _tables(spark, sources_dir)
    return pricing.sales_price_audit(t["fact_sales"], t["dim_product"], readers.read_named(spark, sources_dir, "product_prices"))


def withdrawal_reversals(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Reversals of the sales that the source has withdrawn, booked as a table of the warehouse; a rerun replaces them."""
    wh = _forked(spark, sources_dir, "reversals", merged_state(spark, sources_dir), after_merge=True)
    load.book_reversals(spark, sources_dir, wh.root)
    return wh.read("sales_reversals")


def monthly_sales_statement(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Net revenue per month: orders, less withdrawn sales, plus shop sales at the prices of their day."""
    return pricing.monthly_sales_statement(
        _tables(spark, sources_dir)["fact_sales"],
        withdrawal_reversals(spark, sources_dir),
        readers.read_named(spark, sources_dir, "shop_sales"),
        readers.read_named(spark, sources_dir, "product_prices"),
    )


def frequent_product_sets(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Sets of three or more products that shop customers often buy together."""
    checkpoint_root(spark)
    return baskets.frequent_product_sets(readers.read_named(spark, sources_dir, "shop_sales"))


def product_recommendations(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Ten products for each loyalty card, learnt from shop purchases up to 2014-09-30."""
    checkpoint_root(spark)
    return baskets.product_recommendations(readers.read_named(spark, sources_dir, "shop_sales"))


def loyalty_card_match(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Source customers behind the loyalty cards, with up to two typing errors in name and city."""
    checkpoint_root(spark)
    return cards.loyalty_card_match(readers.read_named(spark, sources_dir, "loyalty_cards"), readers.source_customers(spark, sources_dir))


def daily_sales_running_total(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Daily revenue with its running total within each year."""
    return analytics.daily_sales_running_total(_tables(spark, sources_dir)["fact_sales"])


# =============================================================== source profiles
def source_orphan_lines(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Source lines the extract drops, by reason (no header, NULL or unknown customer)."""
    return profiling.source_orphan_lines(
        readers.order_lines(spark, sources_dir),
        readers.order_headers(spark, sources_dir),
        readers.source_customers(spark, sources_dir),
    )


def source_repeat_counts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows, distinct rows, surplus copies and distinct ids of each source table."""
    names = ["order_lines", "order_headers", "order_line_updates", "source_customers", "source_products", "customer_dim"]
    return profiling.source_repeat_counts({n: readers.read_named(spark, sources_dir, n) for n in names})


def length_violations(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Source values longer than their warehouse column allows, per table and column."""
    names = ["order_headers", "order_line_updates", "source_customers", "source_products"]
    return profiling.length_violations({n: readers.read_named(spark, sources_dir, n) for n in names})


def namesake_customers(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Names shared by several source customers, which the top-customer ranking adds together."""
    return profiling.namesake_customers(readers.source_customers(spark, sources_dir))


def dimension_drift(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Published customer rows whose attributes no longer match the source, with the columns that differ."""
    return profiling.dimension_drift(readers.customer_dim(spark, sources_dir), readers.source_customers(spark, sources_dir))


def late_arriving_lines(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per order month: lines, lines changed 30 or more days after the order, largest lag."""
    return profiling.late_arriving_lines(readers.order_lines(spark, sources_dir), readers.order_headers(spark, sources_dir))


def order_number_variants(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Order numbers that collide once surrounding spaces and case are ignored."""
    return profiling.order_number_variants(readers.order_headers(spark, sources_dir))


# =============================================================== approximate and modelled
def approx_distinct_customers_monthly(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++)."""
    return approx.approx_distinct_customers_monthly(_tables(spark, sources_dir)["fact_sales"])


def approx_order_value_quantiles(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year."""
    return approx.approx_order_value_quantiles(_tables(spark, sources_dir)["fact_sales"])


def approx_heavy_products(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Products in at least 2% of fact lines, with approximate line counts."""
    return approx.approx_heavy_products(_tables(spark, sources_dir)["fact_sales"])


def customer_identity_clusters(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Source customer ids grouped into likely persons by shared email or name and city."""
    checkpoint_root(spark)
    return identity.customer_identity_clusters(readers.source_customers(spark, sources_dir))


def customer_reorder_prediction(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Probability that each customer buys again in the quarter after 2014-09-30."""
    return reorder.customer_reorder_prediction(_tables(spark, sources_dir)["fact_sales"])


def daily_sales_forecast(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Daily revenue forecast per category for the first quarter of 2015."""
    t = _tables(spark, sources_dir)
    return forecast.daily_sales_forecast(t["fact_sales"], t["dim_product"])


def calendar_coverage(spark: SparkSession, sources_dir: str) -> DataFrame:
    """First date, last date and day count of the calendar the full load published."""
    state = loaded_state(spark, sources_dir)
    return calendar.calendar_coverage(state.warehouse(spark).read("dim_date", state.full.manifest))
