"""Scalar and aggregate expressions of the warehouse.

All of them are compositions of ``pyspark.sql.functions`` so that they stay
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import INVOICE_DATE_FORMAT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept.

    Spark (like SQL engines) orders NaN above every number, so ``NaN > 0`` is
    true. The feed treats NaN as a missing value, so it is nulled at the source.
    ``nanvl`` names its input once, so an expensive input (a parsed field) is
    not computed twice when Catalyst inlines it.
    """
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def customer_label(c: str | Column) -> Column:
    """Numeric customer number to its text label: ``12346.0`` -> ``'12346'``.

    The double is truncated toward zero to a whole number first; a string such
    as ``'12346.0'`` is read as a double before, because a direct string to
    bigint cast rejects the decimal part. Numbers beyond 64 bits are written in plain digits too.
    """
    number = _col(c).cast("double")
    return F.when(F.abs(number) < 2.0**63, number.cast("long").cast("string")).otherwise(
        number.try_cast("decimal(38,0)").cast("string")
    )


def parse_timestamp_strict(c: str | Column, fmt: str = INVOICE_DATE_FORMAT) -> Column:
    """Text to a zone-less timestamp with ``fmt``; unreadable text fails the job.

    NULL stays NULL. The text is read as wall-clock time, so no session time
    zone can shift it. Under ANSI mode the parse itself fails on bad text; the
    explicit ``raise_error`` keeps the failure when ANSI mode is off.
    """
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable invoice date: "), c)),
    ).otherwise(parsed)


def is_cancellation(c: str | Column, prefix: str = "C") -> Column:
    """An invoice label that starts with the (case-sensitive) cancellation prefix."""
    return _col(c).startswith(prefix)


def line_revenue(quantity: str | Column, price: str | Column, price_scale: int = 8) -> Column:
    """Quantity times unit price, exactly, as a decimal.

    The double price is read as the decimal it prints as (``2.55`` is
    ``2.55000000``), so sums do not depend on float rounding or on the order in
    which partitions are added.
    """
    q = _col(quantity).cast("decimal(19,0)")
    p = _col(price).cast(f"decimal({10 + price_scale},{price_scale})")
    return q * p


def money(total: Column) -> Column:
    """A decimal total rounded once to cents, half away from zero, as a double."""
    return F.round(total, 2).cast("double")


def month_label(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def sales_measures(
    quantity: str = "quantity", price: str = "unit_price"
) -> list[Column]:
    """The three summary measures: lines, units and rounded revenue."""
    return [
        F.count(F.lit(1)).alias("num_sales"),
        F.sum(quantity).alias("total_items"),
        money(F.sum(line_revenue(quantity, price))).alias("total_revenue"),
    ]


def first_by_position(
    attrs: Sequence[str], order: Sequence[str], alias: str = "_first"
) -> Column:
    """Aggregate that keeps ``attrs`` of the row that is first by ``order``.

    ``min`` over a struct whose leading fields are the order columns: it is a
    declarative aggregate, so Spark combines it map-side before the shuffle and
    a hot key costs one partial row per task.
    """
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in attrs])).alias(alias)
