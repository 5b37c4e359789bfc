"""Totals of days, months and years, from which the total of any date range is put together.

A range is split into as few whole years, months and days as cover it. Only the parts of days at its two ends
need single sales.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import line_revenue, money
from tillbook.operators.summaries import exact_totals

SALE = "sale"
# Periods, longest first, with a number of days that leads from the start of one into the next.
PERIODS = {"year": 366, "month": 31, "day": 1}


class Span(NamedTuple):
    """All periods of one level, or single sales, with ``start <= moment < end``."""

    level: str
    start: datetime
    end: datetime


class DateRange(NamedTuple):
    name: str
    start: datetime
    end: datetime


def calendar_totals(fact: DataFrame) -> DataFrame:
    """Lines, units and exact revenue of every day, month and year with sales, by its first moment.

    Facts shrink to one row per day; months and years are sums of days.
    """
    day = F.col("day")
    starts = {"year": F.trunc(day, "year"), "month": F.trunc(day, "month"), "day": day}
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("level"), starts[p].cast("timestamp_ntz").alias("starts")) for p in PERIODS]))
    days = exact_totals(fact, F.to_date("invoice_date").alias("day")).select(periods.alias("period"), "lines", "items", "revenue")
    sums = [F.sum("lines").alias("lines"), F.sum("items").alias("items"), F.sum("revenue").cast("decimal(38,8)").alias("revenue")]
    return days.groupBy("period.level", "period.starts").agg(*sums)


def _period_start(level: str, moment: datetime) -> datetime:
    start = datetime(moment.year, moment.month, moment.day)
    return start.replace(month=1, day=1) if level == "year" else start.replace(day=1) if level == "month" else start


def split_range(start: datetime, end: datetime, levels: tuple[str, ...] = tuple(PERIODS)) -> list[Span]:
    """The spans that cover ``start <= moment < end``, each with the longest periods that fit, in order of time."""
    if start >= end:
        return []
    if not levels:
        return [Span(SALE, start, end)]
    level, shorter = levels[0], levels[1:]
    first, last = _period_start(level, start), _period_start(level, end)
    if first < start:
        first = _period_start(level, first + timedelta(days=PERIODS[level]))
    if first >= last:
        return split_range(start, end, shorter)
    return [*split_range(start, first, shorter), Span(level, first, last), *split_range(last, end, shorter)]


def _within(moment: str, span: Span) -> Column:
    # Written out, so that no time zone shifts the bounds.
    start, end = (F.lit(m.isoformat(" ")).cast("timestamp_ntz") for m in (span.start, span.end))
    return (F.col(moment) >= start) & (F.col(moment) < end)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def sales_at_range_ends(fact: DataFrame, ranges: list[DateRange]) -> DataFrame | None:
    """The sales in parts of days at the ends of the ranges, from facts with their storage month; None if all days are whole."""
    spans = [s for r in ranges for s in split_range(r.start, r.end) if s.level == SALE]
    if not spans:
        return None
    # Such a span lies within one day, so its month is that of its start.
    months = sorted({f"{s.start:%Y-%m}" for s in spans})
    return fact.where(F.col("month").isin(months) & _any(_within("invoice_date", s) for s in spans))


def range_totals(calendar: DataFrame, end_sales: DataFrame | None, ranges: list[DateRange]) -> DataFrame:
    """Lines, units and revenue of every range; a range without sales has 0 lines and no units or revenue.

    ``calendar`` may hold several totals of one period, which add up. ``end_sales`` are those of :func:`sales_at_range_ends`.
    """
    parts = calendar.select("level", "starts", "lines", "items", "revenue")
    if end_sales is not None:
        revenue = line_revenue("quantity", "unit_price").cast("decimal(38,8)")
        sales = end_sales.select(
            F.lit(SALE).alias("level"), F.col("invoice_date").alias("starts"), F.lit(1).alias("lines"), F.col("quantity").alias("items"), revenue.alias("revenue")
        )
        parts = parts.unionByName(sales)
    covered = [_any((F.col("level") == s.level) & _within("starts", s) for s in split_range(r.start, r.end)) for r in ranges]
    totals = [
        F.struct(
            F.lit(r.name).alias("range_name"),
            F.coalesce(F.sum(F.when(inside, F.col("lines"))), F.lit(0)).alias("num_sales"),
            F.sum(F.when(inside, F.col("items"))).alias("total_items"),
            money(F.sum(F.when(inside, F.col("revenue")))).alias("total_revenue"),
        )
        for r, inside in zip(ranges, covered)
    ]
    return parts.where(_any(covered)).agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
