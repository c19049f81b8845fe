"""Cross-job identities the jobs promise each other, on sf0.01."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import calendar, entrypoints as jobs
from salesmart.sources import warehouse


@pytest.fixture(scope="module")
def sources(data_root):
    return f"{data_root}/sf0.01"


def test_conform_split_is_complete(spark, sources):
    extract = jobs.sales_extract(spark, sources).count()
    assert jobs.extract_conform(spark, sources).count() + jobs.sales_key_lookup(spark, sources).count() + \
        jobs.customer_rejects(spark, sources).count() + jobs.product_rejects(spark, sources).count() == extract


def test_reject_summary_plus_fact_equals_extract(spark, sources):
    reasons = {r.reason: r.rows for r in jobs.load_reject_summary(spark, sources).collect()}
    line_reasons = ["order_qty_range", "order_number_length", "customer_miss", "product_miss", "date_not_in_calendar"]
    assert len(reasons) == 7
    total = sum(reasons[r] for r in line_reasons) + jobs.fact_sales_full_load(spark, sources).count()
    assert total == jobs.sales_extract(spark, sources).count()


def test_orphan_lines_plus_extract_equal_distinct_lines(spark, sources):
    from salesmart.sources import readers

    distinct_lines = readers.order_lines(spark, sources).select("sales_order_detail_id").distinct().count()
    orphans = sum(r.lines for r in jobs.source_orphan_lines(spark, sources).collect())
    assert orphans + jobs.sales_extract(spark, sources).count() == distinct_lines


def test_report_outputs_agree_on_revenue(spark, sources):
    kpis = jobs.sales_kpis(spark, sources).first().revenue
    over_time = jobs.sales_over_time(spark, sources).agg(F.sum("total_sales")).first()[0]
    by_category = jobs.sales_by_category(spark, sources).agg(F.sum("total_sales")).first()[0]
    shares = jobs.category_share(spark, sources).where("product_category IS NOT NULL").agg(F.sum("share_percent")).first()[0]
    null_share = jobs.category_share(spark, sources).where("product_category IS NULL").agg(F.sum("share_percent")).first()[0] or 0
    assert kpis == over_time == by_category
    assert abs(shares + null_share - 100.0) < 1e-6
    cascade = {r.dataset: r.revenue for r in jobs.report_parameter_cascade(spark, sources).collect()}
    assert cascade["overview"] == cascade["over_time"] == cascade["by_category"] == cascade["kpis"] == kpis


def test_change_log_counts_give_summary(spark, sources):
    log = {r.action: r["count"] for r in jobs.merge_change_log(spark, sources).groupBy("action").count().collect()}
    summary = jobs.merge_summary(spark, sources).first()
    assert (log.get("INSERT", 0), log.get("UPDATE", 0)) == (summary.inserted, summary.updated)
    assert summary.total == summary.inserted + summary.updated
    merged = jobs.fact_sales_merge(spark, sources).count()
    assert merged == jobs.fact_sales_full_load(spark, sources).count() + summary.inserted


def test_health_check_on_a_good_load(spark, sources):
    checks = {r.check_name: r for r in jobs.warehouse_health_check(spark, sources).collect()}
    assert all(r.passed for name, r in checks.items() if name != "orphan_date_key_count")
    # Lines without an order date enter the fact with a NULL date key: the load's
    # calendar check lets them pass, while the audit counts them as orphans.
    undated = jobs.fact_sales_merge(spark, sources).where("order_date IS NULL").count()
    assert checks["orphan_date_key_count"].value == undated


def test_create_reload_and_clear(spark, scratch):
    wh = warehouse.create_warehouse(spark, f"{scratch}/wh")
    created = wh.manifest()
    assert wh.read("fact_sales").count() == 0 and "fact_sales" in created.tables
    assert warehouse.create_warehouse(spark, wh.root).manifest() == created
    warehouse.reload_table(wh, "dim_date", calendar.build_dim_date(spark, "2020-01-01", "2020-01-31"))
    assert wh.read("dim_date").count() == 31
    assert warehouse.clear_stage(wh).stage is None
    warehouse.create_warehouse(spark, wh.root, reset=True)
    assert wh.read("dim_date").count() == 0
