"""Matching returns against a stack of sales, and the forecast against two plain ones."""

import os
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tillbook.operators import cleaning, forecast, returns, star
from tillbook.plans import jobs
from tillbook.plans import queries as q
from tillbook.sources.retail import raw_lines, read_retail_raw
from tillbook.sources.warehouse import Warehouse

COLUMNS = "src_file string, src_line long, invoice_date timestamp_ntz, customer_id string, stock_code string, quantity long, unit_price double"


def _open_units(lines):
    """Units left of every line, by moving returned units one sale at a time."""
    stacks, left = {}, {}
    for src_file, src_line, _, customer, product, quantity, _ in sorted(lines, key=lambda r: (r[2], r[0], r[1])):
        place, stack = (src_file, src_line), stacks.setdefault((customer, product), [])
        left[place] = abs(quantity)
        if quantity > 0:
            stack.append(place)
        while quantity < 0 and stack and left[place]:
            taken = min(left[stack[-1]], left[place])
            left[stack[-1]] -= taken
            left[place] -= taken
            if not left[stack[-1]]:
                stack.pop()
    return left


def test_returns_take_units_from_the_latest_sales(spark):
    rng = random.Random(5)
    start = datetime(2023, 1, 1)
    lines = [
        (
            f"f{rng.randrange(3)}",
            n,
            # Few moments, so that many lines share one.
            start + timedelta(hours=9 * rng.randrange(12)),
            rng.choice("AB"),
            rng.choice(["x", "X", None]),
            rng.choice([-7, -3, -1, 1, 2, 4, 6]),
            1.0,
        )
        for n in range(600)
    ]
    matched = returns.match_returns(spark.createDataFrame(lines, COLUMNS))
    assert {(r.src_file, r.src_line): r.open_units for r in matched.collect()} == _open_units(lines)


def test_left_over_units_are_set_aside(spark, data_root, scratch):
    wh, run = Warehouse(spark, scratch), datetime(2024, 1, 1)
    raw = raw_lines(spark, os.path.join(data_root, "sf0.01"))
    returned = jobs.match_returns(wh, raw, run).agg(F.sum("quantity_returned")).first()[0]
    left_over = wh.read(jobs.RETURNS_WITHOUT_SALE).agg(F.sum("left_over")).first()[0]
    units = returns.sales_and_returns(raw).where("quantity < 0").agg(-F.sum("quantity")).first()[0]
    assert returned > 0 and left_over > 0 and returned + left_over == units


def test_forecast_beats_plain_forecasts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    fact = star.fact_sales(cleaning.typed_kept_lines(read_retail_raw(spark, data_dir)))
    month = F.date_format("invoice_date", "yyyy-MM")
    sold = fact.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(month == "2023-11", F.col("quantity"))), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(month == "2023-10", F.col("quantity"))), F.lit(0)).alias("month_before"),
    )
    rows = q.demand_forecast(spark, data_dir).join(sold, "stock_code").collect()
    assert len(rows) == fact.where("invoice_date < '2023-11-01'").select("stock_code").distinct().count()
    error = sum(abs(r.forecast_units - r.sold) for r in rows)
    assert error < sum(abs(r.month_before - r.sold) for r in rows)
    assert error < sum(r.sold for r in rows)
    assert min(r.forecast_units for r in rows) >= 0


def test_forecast_ignores_the_month_and_later(spark):
    columns = "stock_code string, invoice_date timestamp_ntz, quantity long"
    past = [("a", datetime(2023, m, 3), 10 * m) for m in range(1, 7)] + [("old", datetime(2019, 1, 1), 5)]
    later = [("a", datetime(2023, 7, 1), 999), ("new", datetime(2023, 8, 1), 7)]

    def forecast_of(rows):
        products = forecast.units_by_month(spark.createDataFrame(rows, columns), date(2023, 7, 1))
        return sorted(forecast.demand_forecast(products).collect())

    assert forecast_of(past + later) == forecast_of(past)
    assert [r.stock_code for r in forecast_of(past)] == ["a", "old"]
    assert forecast_of(later) == []
