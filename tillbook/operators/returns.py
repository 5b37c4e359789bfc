"""Taking cancelled units back from the purchases they undo.

A return takes its units from the latest earlier sale of the same customer and product that still has
units, then from the one before, as from a stack. No stack is needed to find what stays: walking from the
latest line to the earliest and adding up sold minus returned units, a sale keeps exactly the units by
which the running total rises above its highest value so far (at least 0). Walking the other way and adding up
returned minus sold units gives the units of a return that find no sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import customer_label, is_cancellation, line_revenue, money, parse_timestamp_strict
from tillbook.operators.cleaning import dedup_exact, drop_missing_customer

PAIR = ["customer_id", "stock_code"]
ORDER = ["invoice_date", "src_file", "src_line"]


def sales_and_returns(raw: DataFrame) -> DataFrame:
    """Distinct lines that sell or take back units of a known customer; returns have a negative quantity.

    Sales are the lines that cleaning keeps. Returns are lines of cancelled invoices, whatever their price.
    ``raw`` needs NaN read as NULL. All conditions test columns that the repeat removal groups by, so
    they reach the scan.
    """
    sold = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
    returned = (F.col("Quantity") < 0) & is_cancellation("InvoiceNo")
    return drop_missing_customer(dedup_exact(raw)).where(sold | returned).select(
        "src_file",
        "src_line",
        parse_timestamp_strict("InvoiceDate").alias("invoice_date"),
        customer_label("CustomerID").alias("customer_id"),
        F.col("StockCode").alias("stock_code"),
        F.col("Quantity").alias("quantity"),
        F.col("UnitPrice").alias("unit_price"),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Every sale and return with ``open_units``: units a sale keeps, or units of a return that find no sale.

    ``lines`` are those of :func:`sales_and_returns`, stored, because they are read twice. Running totals are
    taken within a day first and then over the days of a customer and product, so the busiest pair is
    spread over its days. Products without a code match each other.
    """
    lines = lines.withColumn("day", F.to_date("invoice_date"))
    days = [*PAIR, "day"]
    by_day = []
    for walk, units, towards in (("back", F.col("quantity"), F.desc), ("forth", -F.col("quantity"), F.asc)):
        within = Window.partitionBy(*days).orderBy(*[towards(c) for c in ORDER])
        lines = lines.withColumn(f"{walk}_total", F.sum(units).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        lines = lines.withColumn(f"{walk}_high", F.max(f"{walk}_total").over(within.rowsBetween(Window.unboundedPreceding, -1)))
        by_day += [F.sum(units).alias(f"{walk}_day_total"), F.max(f"{walk}_total").alias(f"{walk}_day_high")]
    carried = lines.groupBy(*days).agg(*by_day)
    for walk, towards in (("back", F.desc), ("forth", F.asc)):
        earlier = Window.partitionBy(*PAIR).orderBy(towards("day")).rowsBetween(Window.unboundedPreceding, -1)
        carried = carried.withColumn(f"{walk}_before", F.coalesce(F.sum(f"{walk}_day_total").over(earlier), F.lit(0)))
        high = F.max(F.col(f"{walk}_before") + F.col(f"{walk}_day_high")).over(earlier)
        carried = carried.withColumn(f"{walk}_high_before", F.greatest(high, F.lit(0)))

    def above_record(walk: str) -> Column:
        before = F.col(f"{walk}_before")
        record = F.greatest(f"{walk}_high_before", before + F.col(f"{walk}_high"))
        return F.greatest(before + F.col(f"{walk}_total") - record, F.lit(0))

    line, day = lines.alias("line"), carried.alias("day_totals")
    same_day = [F.col(f"line.{c}").eqNullSafe(F.col(f"day_totals.{c}")) for c in days]
    open_units = F.when(F.col("quantity") > 0, above_record("back")).otherwise(above_record("forth"))
    columns = ["src_file", "src_line", "invoice_date", *PAIR, "quantity", "unit_price"]
    return line.join(day, same_day).select(*[f"line.{c}" for c in columns], open_units.alias("open_units"))


def kept_sales(matched: DataFrame) -> DataFrame:
    """Per sale, the units that came back and the revenue of those that stayed."""
    return matched.where("quantity > 0").select(
        "src_file",
        "src_line",
        *PAIR,
        "quantity",
        (F.col("quantity") - F.col("open_units")).alias("quantity_returned"),
        money(line_revenue("open_units", "unit_price")).alias("kept_revenue"),
    )


def returns_without_sale(matched: DataFrame) -> DataFrame:
    """Returns of which some units find no earlier sale, with the number of those units."""
    return matched.where("quantity < 0 AND open_units > 0").select(
        "src_file", "src_line", "invoice_date", *PAIR, (-F.col("quantity")).alias("quantity"), F.col("open_units").alias("left_over")
    )
