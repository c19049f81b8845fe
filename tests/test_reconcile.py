"""Reconciliation, customer repair, reorder prediction, and memory of built warehouses."""

import datetime as dt
import re
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import text
from salesmart.operators import joins
from salesmart.plans import entrypoints as jobs
from salesmart.plans import load, reconcile, reorder
from salesmart.sources import readers, schemas
from salesmart.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_every_source_line_is_accounted_for(spark, data_root, folder):
    sources = f"{data_root}/{folder}"
    rows = jobs.source_to_fact_reconciliation(spark, sources).collect()
    fact = jobs.fact_sales_merge(spark, sources)
    sent = [spark.read.parquet(f"{sources}/{t}.parquet").select("sales_order_detail_id") for t in ("order_lines", "order_line_updates")]
    assert sum(r.lines for r in rows) == sent[0].union(sent[1]).distinct().count()
    assert sum(r.lines for r in rows if r.outcome != "missing") == fact.count()
    assert sum(r.fact_amount for r in rows) == fact.agg(F.sum("sales_amount")).first()[0]
    assert all((r.outcome == "loaded") == (r.reason is None) for r in rows)


def test_repair_leaves_one_current_row_per_customer_and_every_sale(spark, data_root, tmp_path):
    sources = f"{data_root}/sf0.01"
    state = jobs.merged_state(spark, sources)
    wh = Warehouse(spark, str(tmp_path / "repaired"))
    wh.fork(state.warehouse(spark), state.merged.manifest)
    before, fact = wh.read("dim_customer"), wh.read("fact_sales")
    # Sales under a key that the repair removes are made up for the test; lookups use the smallest key.
    surplus = before.groupBy("customer_id").agg(F.max("customer_key").alias("high"), F.min("customer_key").alias("low")).where("high > low").first()
    moved = fact.withColumn("customer_key", F.when(F.col("customer_key") == 1, surplus.high).otherwise(F.col("customer_key")))
    moved.write.parquet(str(tmp_path / "moved"))
    wh.commit(wh.manifest(), tables={"fact_sales": str(tmp_path / "moved")})
    result = load.repair_customers(spark, sources, wh.root)
    after, repaired = wh.read("dim_customer"), wh.read("fact_sales")
    assert result.counts["moved"] == fact.where("customer_key = 1").count() > 0
    assert after.count() == before.select("customer_id").distinct().count() < before.count()
    source = spark.read.parquet(f"{sources}/source_customers.parquet")
    copied = ["customer_id", "full_name", "email_address", "city", "country"]
    fitting = source.where(~text.any_too_long(schemas.CUSTOMER_TEXT_LIMITS)).select(copied)
    current = after.select(copied).join(fitting, "customer_id", "left_semi")
    assert current.count() > 0 and current.exceptAll(fitting).count() == 0
    assert repaired.join(after, "customer_key", "left_anti").count() == 0
    assert repaired.agg(F.count("*"), F.sum("sales_amount")).first() == fact.agg(F.count("*"), F.sum("sales_amount")).first()
    assert not load.repair_customers(spark, sources, wh.root).published


def test_reorder_scores_rank_and_match_the_next_quarter(spark, data_root):
    sources = f"{data_root}/sf0.01"
    fact = jobs.fact_sales_merge(spark, sources)
    buyers = {r[0] for r in fact.where("order_date BETWEEN '2014-10-01' AND '2014-12-31'").select("customer_key").distinct().collect()}
    scores = jobs.customer_reorder_prediction(spark, sources).toPandas()
    bought = scores.customer_key.isin(buyers)
    ranks = scores.reorder_probability.rank()
    auc = (ranks[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / (bought.sum() * (~bought).sum())
    assert auc >= 0.7, auc
    assert abs(scores.reorder_probability.mean() - bought.mean()) <= 0.08, (scores.reorder_probability.mean(), bought.mean())


def test_reorder_without_past_quarters_gives_one_share(spark):
    # Made-up lines: both customers bought for the first time in the last days.
    fact = spark.createDataFrame([(1, dt.date(2014, 9, 30)), (2, dt.date(2014, 9, 29)), (3, None)], "customer_key long, order_date date")
    assert {tuple(r) for r in reorder.customer_reorder_prediction(fact).collect()} == {(1, 0.5), (2, 0.5)}
    assert reorder.customer_reorder_prediction(fact.limit(0)).count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_with_hot_and_null_keys_equals_the_plain_join(spark, how):
    # Made-up rows: one key holds most of them, some have none, some match nothing.
    left = spark.range(2000).select("id", F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 5 < 4, 3).otherwise(F.col("id")).alias("k"))
    right = spark.range(0, 1000).select(F.col("id").alias("r"), (F.col("id") * 2).alias("v"))
    plain = left.join(right, F.col("k") == F.col("r"), how)
    spread = joins.spread_join(left, right, "k", "r", how, budget=0)
    assert spread.columns == plain.columns and sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))


def test_changed_source_files_are_noticed(spark, data_root, tmp_path):
    sources, replaced = tmp_path / "sources", tmp_path / "replaced"
    for folder in (sources, replaced):
        folder.mkdir()
        for name in schemas.SOURCE_SCHEMAS:
            if (folder, name) != (replaced, "source_customers"):
                shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    before = jobs.customer_dimension_load(spark, str(sources)).count()
    customers = spark.read.parquet(f"{data_root}/sf0.001/source_customers.parquet")
    extra = customers.limit(1).withColumn("customer_id", F.lit(999_999_999).cast("long")).withColumn("full_name", F.lit("New"))
    customers.unionByName(extra).write.parquet(str(replaced / "source_customers.parquet"))
    sources.rename(tmp_path / "earlier")
    replaced.rename(sources)
    assert jobs.customer_dimension_load(spark, str(sources)).count() == before + 1


def test_restatement_adds_up_before_telling_causes_apart(spark):
    # Made-up lines for the test: one stays, one is corrected, one moves to another month, one loses its date, one is new.
    may, june = dt.date(2011, 5, 3), dt.date(2011, 6, 3)
    schema = f"{load.KEY} long, order_date date, sales_amount decimal(19,4)"
    before = spark.createDataFrame([(n, may, Decimal(10)) for n in (1, 2, 3, 4)], schema)
    after = spark.createDataFrame(
        [(1, may, Decimal(10)), (2, may, Decimal(12)), (3, june, Decimal(11)), (4, None, None), (5, june, Decimal(5))], schema
    )
    result = reconcile.revenue_restatement(before, after)
    assert {r.order_month: [int(v) for v in r[1:]] for r in result.collect()} == {
        dt.date(2011, 5, 1): [40, 22, 0, -20, 2], dt.date(2011, 6, 1): [0, 16, 5, 11, 0], None: [0, 0, 0, 0, 0],
    }
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Generate", 1)[1]


def test_reconciliation_deals_lines_out_by_order_at_once(spark, data_root):
    sources = f"{data_root}/sf0.001"
    tables = [getattr(readers, n)(spark, sources) for n in ("order_lines", "order_headers", "source_customers", "order_line_updates")]
    empty = [spark.createDataFrame([], s) for s in (schemas.FACT_SALES, schemas.DIM_CUSTOMER, schemas.DIM_PRODUCT, schemas.DIM_DATE)]
    result = reconcile.source_to_fact_reconciliation(*tables, *empty)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(sales_order_id#\d+L?, ", plan)
    assert not re.search(r"hashpartitioning\(sales_order_detail_id#\d+L?, sales_order_id", plan)
    assert {r.outcome for r in result.collect()} == {"missing"}
