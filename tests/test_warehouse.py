"""Versioned tables, snapshots, metadata upserts, history appends and restarts."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tillbook.plans import jobs
from tillbook.schema import METADATA_SCHEMA, QUALITY_LOG_SCHEMA
from tillbook.sources.retail import raw_lines, read_table
from tillbook.sources.warehouse import VersionExistsError, Warehouse, run_tag

RUN_1 = datetime(2024, 1, 1, 2, 0, 0)
RUN_2 = datetime(2024, 1, 1, 2, 0, 30)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_versions_replace_without_deleting(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "t", "a")
    wh.write(spark.range(5), "t", "b")
    assert wh.read("t").count() == 5
    assert wh.read("t", "a").count() == 3
    assert wh.read_all("t", "id bigint").count() == 8
    assert wh.write(spark.range(9), "t", "b") == wh.version_path("t", "b")
    assert wh.read("t").count() == 5


def test_uncommitted_version_is_invisible(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "t", "a")
    os.makedirs(os.path.join(scratch, "t", "v=b"))
    assert wh.read("t").count() == 3
    path = wh.write(spark.range(4), "t", "b")
    assert path.endswith("v=b~1")
    assert wh.read("t").count() == 4


def test_snapshot_is_immutable(spark, scratch, small):
    wh = Warehouse(spark, scratch)
    clean = jobs.clean_feed(wh, raw_lines(spark, small), RUN_1)
    first = jobs.archive_snapshot(wh, clean, RUN_1)
    n = first.count()
    with pytest.raises(VersionExistsError):
        jobs.archive_snapshot(wh, clean.limit(1), RUN_1)
    jobs.archive_snapshot(wh, clean.limit(1), RUN_2)
    again = jobs.read_snapshot(wh, RUN_1)
    assert again.count() == n
    assert again.select(F.max("version_ts")).first()[0] == RUN_1
    with pytest.raises(FileNotFoundError):
        jobs.read_snapshot(wh, datetime(2020, 1, 1))


def test_two_runs_and_a_restart(spark, scratch, small):
    wh = Warehouse(spark, scratch)
    raw = raw_lines(spark, small)
    registry = read_table(spark, small, "registry_prior")
    history = read_table(spark, small, "quality_runs")
    first = {r.table_name: r.row_count for r in jobs.etl_full_refresh(wh, raw, RUN_1, registry, history).collect()}
    assert first["quality_log"] == history.count() + 7
    assert first["clean_lines"] == first["fact_sales"] == first["snapshot"]
    assert first["metadata"] == registry.count()
    again = {r.table_name: r.row_count for r in jobs.etl_full_refresh(wh, raw, RUN_1, registry, history).collect()}
    assert again == first
    second = {r.table_name: r.row_count for r in jobs.etl_full_refresh(wh, raw, RUN_2, registry, history).collect()}
    assert second["quality_log"] == first["quality_log"] + 7
    assert {k: v for k, v in second.items() if k != "quality_log"} == {
        k: v for k, v in first.items() if k != "quality_log"
    }
    assert jobs.read_snapshot(wh, RUN_1).count() == first["snapshot"]
    log = wh.read_all(jobs.QUALITY_LOG, QUALITY_LOG_SCHEMA)
    assert log.where(F.col("run_ts") == F.lit(RUN_2)).count() == 7
    meta = wh.read(jobs.METADATA, run_tag(RUN_2), METADATA_SCHEMA)
    assert meta.where(F.col("last_updated") == F.lit(RUN_2)).count() == 3


def test_sql_views_and_parameterised_lookup(spark, scratch, small):
    wh = Warehouse(spark, scratch)
    raw = raw_lines(spark, small)
    jobs.etl_full_refresh(wh, raw, RUN_1)
    views = jobs.register_views(wh)
    assert {"fact_sales", "dim_customers", "cache_sales_by_month", "quality_log"} <= set(views)
    by_sql = spark.sql("SELECT count(*) FROM fact_sales f JOIN dim_customers c USING (customer_id)").first()[0]
    assert by_sql == jobs.read_fact_sales(wh).count()
    units = jobs.customer_units_sql(wh, "10001").first().total_items
    expected = jobs.read_fact_sales(wh).where(F.col("customer_id") == "10001").agg(F.sum("quantity")).first()[0]
    assert units == expected


def test_create_tables_declares_empty_tables_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert set(jobs.create_tables(wh)) == {"dim_customers", "dim_products", "fact_sales", "metadata"}
    assert jobs.create_tables(wh) == []
    tables = jobs.star_tables(wh)
    assert tables["fact_sales"].columns == ["invoice_no", "invoice_date", "customer_id", "stock_code", "quantity", "unit_price"]
    assert all(df.count() == 0 for df in tables.values())
    assert "fact_sales" in jobs.register_views(wh)
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == 0


def test_declared_tables_still_take_the_prior_registry(spark, scratch, small):
    wh = Warehouse(spark, scratch)
    jobs.create_tables(wh)
    registry = read_table(spark, small, "registry_prior")
    receipt = {r.table_name: r.row_count for r in jobs.etl_full_refresh(wh, raw_lines(spark, small), RUN_1, registry).collect()}
    assert receipt["metadata"] == registry.count()
