"""Stopped and failed runs leave the published warehouse as it was; restarts converge."""

import pytest

from compare import normalise
from salesmart.plans import load
from salesmart.sources import storage
from salesmart.sources.warehouse import Warehouse, create_warehouse


@pytest.fixture(scope="module")
def loaded(spark, data_root, tmp_path_factory):
    sources = f"{data_root}/sf0.001"
    root = str(tmp_path_factory.mktemp("origin"))
    first = load.full_load(spark, sources, root)
    return sources, Warehouse(spark, root), first


def fork(spark, origin, manifest, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.fork(origin, manifest)
    return wh


def rows(df):
    return normalise(df.collect())


def test_restart_after_each_stop_point_equals_one_run(spark, loaded, tmp_path):
    sources, origin, first = loaded
    single = fork(spark, origin, first.manifest, tmp_path / "single")
    once = load.update_merge(spark, sources, single.root)
    drilled = fork(spark, origin, first.manifest, tmp_path / "drilled")
    published = drilled.location("fact_sales")
    for point in load.STOP_POINTS:
        with pytest.raises(load.StopRequested):
            load.update_merge(spark, sources, drilled.root, fail_at=point)
        assert drilled.location("fact_sales") == published
    assert drilled.read_stage().count() > 0  # the stopped run left its stage
    final = load.update_merge(spark, sources, drilled.root)
    assert final.counts == once.counts
    assert rows(drilled.read("fact_sales")) == rows(single.read("fact_sales"))
    assert drilled.read_stage().count() == 0


def test_full_load_rerun_changes_nothing(spark, loaded):
    sources, origin, first = loaded
    fact_before = origin.location("fact_sales", first.manifest)
    again = load.full_load(spark, sources, origin.root)
    assert again.counts == {"inserted": 0, "updated": 0, "total": 0}
    assert origin.location("fact_sales") == fact_before


def test_strict_policy_publishes_nothing(spark, data_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "strict"))
    with pytest.raises(load.LoadRefused):
        load.full_load(spark, f"{data_root}/sf0.001", wh.root, on_error="fail")
    assert wh.manifest().tables == {}
    assert wh.read("fact_sales").count() == 0


def test_refused_load_leaves_a_leftover_stage_alone(spark, data_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "leftover"))
    with pytest.raises(load.StopRequested):
        load.full_load(spark, f"{data_root}/sf0.001", wh.root, fail_at="after_stage")
    before = wh.manifest()
    with pytest.raises(load.LoadRefused):
        load.full_load(spark, f"{data_root}/sf0.001", wh.root, on_error="fail")
    assert wh.manifest() == before and wh.read_stage().count() > 0


def test_first_load_after_creating_the_warehouse_keeps_customer_keys(spark, data_root, tmp_path):
    sources = f"{data_root}/sf0.001"
    wh = create_warehouse(spark, str(tmp_path / "created"))
    load.full_load(spark, sources, wh.root)
    earlier = spark.read.parquet(f"{sources}/customer_dim.parquet")
    assert earlier.exceptAll(wh.read("dim_customer").select(earlier.columns)).count() == 0


def test_the_pointer_file_is_replaced_whole(spark, tmp_path):
    path = f"{tmp_path}/warehouse/current.json"
    assert storage.read_text(spark, path) is None
    for text in ("first", "second"):
        storage.replace_text(spark, path, text)
        assert storage.read_text(spark, path) == text
    assert storage.list_names(spark, f"{tmp_path}/warehouse") == ["current.json"]


def test_stage_retry_stages_each_line_once(spark, data_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "retry"))
    for _ in range(2):
        with pytest.raises(load.StopRequested):
            load.full_load(spark, f"{data_root}/sf0.001", wh.root, fail_at="after_stage")
    stage = wh.read_stage()
    assert stage.count() == stage.select(load.KEY).distinct().count() > 0
    assert wh.location("fact_sales") is None


def test_strict_policy_on_clean_inputs_equals_the_redirecting_load(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from salesmart.functions import text
    from salesmart.sources import readers, schemas

    src, clean = f"{data_root}/sf0.001", str(tmp_path / "clean")
    products = readers.source_products(spark, src).where(~text.any_too_long(schemas.PRODUCT_TEXT_LIMITS))
    customers = readers.source_customers(spark, src)
    dim = readers.customer_dim(spark, src)
    loadable = customers.where(~text.any_too_long(schemas.CUSTOMER_TEXT_LIMITS)).select("customer_id").unionByName(
        dim.select("customer_id")
    )
    headers = readers.order_headers(spark, src).where(
        (F.col("sales_order_number").isNull() | (F.length("sales_order_number") <= 25))
        & (F.col("order_ts").isNull() | F.col("order_ts").between("2010-01-01", "2030-12-31 23:59:59"))
    ).join(loadable.distinct(), "customer_id", "left_semi")
    lines = readers.order_lines(spark, src).where(
        F.col("order_qty").isNull() | F.col("order_qty").between(-32768, 32767)
    ).join(products.select("product_id"), "product_id", "left_semi")
    for name, df in {
        "order_lines": lines, "order_headers": headers, "source_customers": customers,
        "source_products": products, "customer_dim": dim, "order_line_updates": readers.order_line_updates(spark, src),
    }.items():
        df.write.parquet(f"{clean}/{name}.parquet")
    strict = Warehouse(spark, str(tmp_path / "strict"))
    redirect = Warehouse(spark, str(tmp_path / "redirect"))
    load.full_load(spark, clean, strict.root, on_error="fail")
    load.full_load(spark, clean, redirect.root)
    assert strict.read("fact_sales").count() > 0
    assert rows(strict.read("fact_sales")) == rows(redirect.read("fact_sales"))


@pytest.mark.parametrize("track_date_key", [True, False])
def test_shuffled_merge_equals_broadcast_merge(spark, loaded, tmp_path, track_date_key):
    sources, origin, first = loaded
    small = fork(spark, origin, first.manifest, tmp_path / "small")
    large = fork(spark, origin, first.manifest, tmp_path / "large")
    a = load.update_merge(spark, sources, small.root, track_date_key=track_date_key)
    b = load.update_merge(spark, sources, large.root, track_date_key=track_date_key, broadcast_budget=0)
    assert a.counts == b.counts and a.counts["total"] > 0
    assert rows(small.read("fact_sales")) == rows(large.read("fact_sales"))
    assert rows(load.merge_change_log(spark, a)) == rows(load.merge_change_log(spark, b))
    again = load.update_merge(spark, sources, large.root, track_date_key=track_date_key, broadcast_budget=0)
    assert again.counts["total"] == 0


def test_loads_keep_no_lines_in_memory(spark, data_root, tmp_path, monkeypatch):
    from pyspark.sql import DataFrame

    def refuse(*_):
        raise AssertionError("a load must not hold its lines in memory")

    monkeypatch.setattr(DataFrame, "persist", refuse)
    root = str(tmp_path / "lean")
    assert load.full_load(spark, f"{data_root}/sf0.001", root).published
    assert load.update_merge(spark, f"{data_root}/sf0.001", root).published
