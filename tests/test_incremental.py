"""Incremental refreshes leave the warehouse as one full refresh over all lines would."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tillbook.plans import incremental, jobs
from tillbook.schema import RAW_SCHEMA
from tillbook.sources.retail import read_retail_raw
from tillbook.sources.warehouse import Warehouse

RUNS = [datetime(2024, 1, d, 2) for d in (1, 2, 3, 4)]
LANDED = datetime(2023, 3, 2, 2)


def rows(df):
    return normalized(df.collect())


def assert_equals_full_load(wh, raw, scratch):
    other = Warehouse(wh.spark, f"{scratch}/full")
    run_ts = RUNS[-1]
    jobs.etl_full_refresh(other, raw, run_ts)
    got, want = wh.published(), other.published()
    for name in jobs.RUN_SCHEMAS:
        assert rows(jobs.published_table(wh, got, name)) == rows(jobs.published_table(other, want, name)), name


def test_three_loads_of_the_feed(spark, data_root, scratch):
    raw = read_retail_raw(spark, os.path.join(data_root, "sf0.001"))
    cuts = [datetime(2022, 9, 1), datetime(2023, 5, 1), datetime(2030, 1, 1)]
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.etl_full_refresh(wh, raw.where(F.col("received_at") < cuts[0]), RUNS[0])
    for since, until, run_ts in zip(cuts, cuts[1:], RUNS[1:]):
        landed = raw.where((F.col("received_at") >= since) & (F.col("received_at") < until))
        changes = {r.table_name: r for r in incremental.incremental_refresh(wh, landed, run_ts).collect()}
        assert changes["fact_sales"].rows_added > 0
        for r in changes.values():
            assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
    assert len(wh.published().folders["fact_sales"]) == 3
    assert_equals_full_load(wh, raw, scratch)
    assert jobs.quality_log(wh).count() == 21
    assert jobs.read_snapshot(wh, RUNS[2]).count() == jobs.published_table(wh, wh.published(), "fact_sales").count()
    again = incremental.incremental_refresh(wh, landed, RUNS[3]).collect()
    assert all((r.rows_added, r.rows_removed, r.rows_changed) == (0, 0, 0) for r in again)


# Invoice lines made up for the test: number, product, description, quantity, date, price, customer, country, file, line.
LOADED = [
    ("11", "A1", "RED MUG", 2, "2023-03-01 10:00:00", 2.5, 17850.0, "France", "exports/2023-03-01/s0.csv", 2),
    ("12", "A1", None, 1, "2023-03-01 11:00:00", 2.5, 12583.0, "Belgium", "exports/2023-03-01/s0.csv", 3),
    ("13", "B2", None, 1, "2023-03-01 12:00:00", 4.0, 12583.0, "Belgium", "exports/2023-03-01/s0.csv", 4),
    ("14", "A1", "RED MUG", 3, "2023-03-01 13:00:00", 2.5, 12346.5, "Belgium", "exports/2023-03-01/s0.csv", 5),
]
LATE = [
    # An earlier file: it moves customer 17850 to Germany, and product A1 to another price.
    ("09", "A1", "BLUE MUG", 5, "2023-02-27 09:00:00", 2.0, 17850.0, "Germany", "exports/2023-02-27/s0.csv", 2),
    ("08", "A1", "BLUE MUG", 5, "2023-02-27 09:10:00", 2.0, 17850.0, "Germany", "exports/2023-02-27/s0.csv", 3),
    ("07", "A1", "BLUE MUG", 5, "2023-02-27 09:20:00", 2.0, 17850.0, "Germany", "exports/2023-02-27/s0.csv", 4),
    # Copies of loaded lines at earlier and later places; the one without a description must still be known again.
    ("12", "A1", None, 1, "2023-03-01 11:00:00", 2.5, 12583.0, "Belgium", "exports/2023-02-27/s0.csv", 5),
    ("11", "A1", "RED MUG", 2, "2023-03-01 10:00:00", 2.5, 17850.0, "France", "exports/2023-03-09/s0.csv", 2),
    # Not a copy: only the fraction of the customer number differs.
    ("14", "A1", "RED MUG", 3, "2023-03-01 13:00:00", 2.5, 12346.0, "Belgium", "exports/2023-03-09/s0.csv", 3),
    ("15", "B2", "TIN", 1, "2023-03-09 12:00:00", float("nan"), 12583.0, "Belgium", "exports/2023-03-09/s0.csv", 4),
    ("16", "B2", "TIN", 1, "2023-03-09 12:00:00", 3.0, 12583.0, "Spain", "exports/2023-03-09/s0.csv", 5),
]


def test_late_lines_change_what_is_loaded(spark, scratch):
    def landed(lines):
        return spark.createDataFrame([(*line, LANDED) for line in lines], RAW_SCHEMA)

    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.etl_full_refresh(wh, landed(LOADED), RUNS[0])
    changes = {r.table_name: r[1:] for r in incremental.incremental_refresh(wh, landed(LATE), RUNS[1]).collect()}
    assert changes["fact_sales"] == (4, 5, 0, 0, 9)
    assert changes["dim_customers"] == (3, 0, 0, 1, 3)
    assert changes["dim_products"] == (2, 0, 0, 2, 2)
    assert changes["cache_sales_by_country"] == (2, 1, 1, 1, 2)
    assert changes["cache_sales_by_month"] == (1, 1, 0, 1, 2)
    assert_equals_full_load(wh, landed(LOADED + LATE), scratch)
    lines = {r.InvoiceNo: r for r in jobs.published_table(wh, wh.published(), "clean_lines").where("InvoiceNo in ('12', '13')").collect()}
    assert (lines["12"].Description, lines["12"].src_line) == ("BLUE MUG", 5) and lines["13"].Description == "TIN"


def test_needs_a_finished_run(spark, scratch, data_root):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError, match="full refresh"):
        incremental.incremental_refresh(wh, read_retail_raw(spark, os.path.join(data_root, "sf0.001")), RUNS[0])
    with pytest.raises(ValueError, match="not finished"):
        jobs.publish_run(wh, RUNS[0])
