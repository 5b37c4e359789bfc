"""How many units of each product will sell next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers of past months whose median may serve as the forecast, and the past months they are tried on.
SPANS = (1, 3, 6, 12)
TRIALS = 3


def units_by_month(fact: DataFrame, month: date) -> DataFrame:
    """Per product sold before ``month``: units in each of the last months, latest first, and months since its first sale."""
    back = (month.year * 12 + month.month) - (F.year("invoice_date") * 12 + F.month("invoice_date"))
    sold = fact.select("stock_code", "quantity", back.alias("back")).where("back >= 1")
    months = [F.coalesce(F.sum(F.when(F.col("back") == b, F.col("quantity"))), F.lit(0)) for b in range(1, TRIALS + max(SPANS) + 1)]
    return sold.groupBy("stock_code").agg(F.array(*months).alias("units"), F.max("back").alias("age"))


def _usual_month(span: int, skipped: int = 0) -> Column:
    """The median of ``span`` months, the ``skipped`` latest ones left out."""
    ranked = F.sort_array(F.slice("units", skipped + 1, span))
    return (ranked[(span - 1) // 2] + ranked[span // 2]) / 2


def demand_forecast(products: DataFrame) -> DataFrame:
    """Units each product is expected to sell in the month after those of :func:`units_by_month`, stored.

    Sales come in bursts: a few large orders make up much of a month. The median of past months is not moved by them.
    How many months it covers is decided by trying every span on the latest months, each forecast only from those
    before it; the span with the smallest sum of errors over all products wins, the longer one in a tie.
    """
    errors = []
    for span in SPANS:
        misses = [
            F.when(F.col("age") > trial, F.abs(_usual_month(span, trial) - F.col("units")[trial - 1])).otherwise(0) for trial in range(1, TRIALS + 1)
        ]
        errors.append(F.sum(sum(misses[1:], misses[0])).alias(str(span)))
    total = products.agg(*errors).first()
    best = min(SPANS, key=lambda span: (total[str(span)] or 0, -span))
    return products.select("stock_code", _usual_month(best).alias("forecast_units"))
