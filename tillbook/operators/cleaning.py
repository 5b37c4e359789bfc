"""Cleaning the raw feed: exact-repeat removal, row filters, type fixes, fill.

The steps run in a fixed order, and the counts after each depend on it:

1. drop lines equal to an earlier line in all eight data columns;
2. drop lines without a customer;
3. keep quantities above zero;
4. keep prices above zero;
5. parse the invoice date; 6. turn the customer number into its label;
7. fill a missing description with the most frequent one of its product.

Feed order is (src_file, src_line). NaN counts as NULL. The repeat step
compares NaN-free values, so its input must have NaN read as NULL
(:func:`tillbook.sources.retail.null_nans`); the full cleaning may take the
raw columns, because its filters drop every NaN customer or price first and
can then reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import customer_label, parse_timestamp_strict
from tillbook.schema import CLEAN_COLUMNS, DATA_COLUMNS, INVOICE_DATE_FORMAT, POSITION_COLUMNS, STORED_CLEAN_SCHEMA


def dedup_exact(
    df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    order: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """One row per set of lines equal in ``columns``, at its first position.

    NULL equals NULL and text is compared exactly. The first line is the one
    with the smallest ``order``; its position is kept, so later steps can
    still ask which line came first. The aggregate has a map-side partial
    step, so a set of copies, however large, shrinks to one row per task
    before the shuffle. (Its buffer holds the file name, a string, so Spark
    runs it sort-based; it spills instead of failing when a task's groups
    outgrow memory.)
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return df.groupBy(*columns).agg(first).select(
        *columns, *[F.col(f"_first.{c}").alias(c) for c in order]
    )


def drop_missing_customer(df: DataFrame, col: str = "CustomerID") -> DataFrame:
    """Keep lines that name a customer (NULL and NaN both count as missing)."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~F.isnan(c))


def filter_positive_quantity(df: DataFrame, col: str = "Quantity") -> DataFrame:
    """Keep quantities above zero; NULL, zero and negative go."""
    return df.where(F.col(col) > 0)


def filter_positive_price(df: DataFrame, col: str = "UnitPrice") -> DataFrame:
    """Keep prices above zero; NULL, NaN, zero and negative go.

    The NaN test matters: Spark orders NaN above every number.
    """
    c = F.col(col)
    return df.where((c > 0) & ~F.isnan(c))


def parse_invoice_date(
    df: DataFrame, col: str = "InvoiceDate", fmt: str = INVOICE_DATE_FORMAT
) -> DataFrame:
    """Invoice date text to a zone-less timestamp; bad text on a row fails."""
    return df.withColumn(col, parse_timestamp_strict(col, fmt))


def normalize_customer_id(df: DataFrame, col: str = "CustomerID") -> DataFrame:
    """Customer number to its label: ``12346.0`` -> ``'12346'``."""
    return df.withColumn(col, customer_label(col))


def customer_labels(df: DataFrame, col: str = "CustomerID") -> DataFrame:
    """Each distinct customer number of a feed with its text label."""
    return (
        drop_missing_customer(df.select(col), col)
        .distinct()
        .select(col, customer_label(col).alias("customer_id"))
    )


def kept_lines(raw: DataFrame) -> DataFrame:
    """Steps 1-4: distinct lines that name a customer, with positive quantity and price.

    The three filters test grouping columns of the distinct step, so Catalyst
    moves them below the aggregate, into the Parquet scan, and drops rows
    before the shuffle. Filtering first cannot change the result: copies of a
    line share the tested values. ``raw`` may still hold NaN.
    """
    lines = dedup_exact(raw)
    lines = drop_missing_customer(lines)
    lines = filter_positive_quantity(lines)
    return filter_positive_price(lines)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that steps 1-4 drop, with the first step that drops it.

    Needs NaN read as NULL. ``reason`` is ``repeat`` (equal to an earlier line in all data columns, or a
    further copy at the same position), ``missing_customer``, ``quantity`` or ``price``. Together with the
    kept lines this accounts for every raw row once.

    Copies shrink to one row per line and position before they meet the first position of their
    line. The join is on the position too, so a line repeated very often has no hot key.
    """
    at_position = raw.groupBy(*DATA_COLUMNS, *POSITION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = dedup_exact(raw)
    same = [at_position[c].eqNullSafe(firsts[c]) for c in [*POSITION_COLUMNS, *DATA_COLUMNS]]
    surplus = F.col("_copies") - F.when(firsts["src_file"].isNotNull(), 1).otherwise(0)
    repeats = (
        at_position.join(firsts, same, "left")
        .select(*[at_position[c] for c in [*DATA_COLUMNS, *POSITION_COLUMNS]], surplus.alias("_surplus"))
        .where("_surplus > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_surplus"))))
        .select(*DATA_COLUMNS, *POSITION_COLUMNS, F.lit("repeat").alias("reason"))
    )
    reason = (
        F.when(F.col("CustomerID").isNull(), "missing_customer")
        .when(~F.coalesce(F.col("Quantity") > 0, F.lit(False)), "quantity")
        .when(~F.coalesce(F.col("UnitPrice") > 0, F.lit(False)), "price")
    )
    return repeats.unionByName(firsts.withColumn("reason", reason).where("reason is not null"))


def description_modes(
    lines: DataFrame, key: str = "StockCode", col: str = "Description", out: str = "fill_description"
) -> DataFrame:
    """Per ``key``, the most frequent non-NULL ``col`` among ``lines``.

    Each line counts once; text is compared exactly. A tie goes to the
    smallest string in code-point order. A key without any non-NULL value gets
    NULL. Two aggregations, both combined map-side: (key, value) counts, then
    the winner per key as the minimum of (-count, value).
    """
    counts = lines.groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    winner = F.min(
        F.when(F.col(col).isNotNull(), F.struct((-F.col("_n")).alias("_neg"), F.col(col).alias("_v")))
    )
    return counts.groupBy(key).agg(winner.alias("_w")).select(key, F.col("_w._v").alias(out))


def impute_group_mode(
    lines: DataFrame, key: str = "StockCode", col: str = "Description"
) -> DataFrame:
    """Fill NULL ``col`` with the most frequent value of its ``key`` group.

    Only lines with a NULL value and a key need the fill, so only they are
    joined with the (one row per key) winners; every other line passes through
    without a shuffle. The join is left to Spark and adaptive execution,
    which broadcast the winners when they are small and split a hot key
    otherwise. Lines that the fill makes equal all stay.
    """
    modes = description_modes(lines, key, col, "_fill")
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    filled = (
        lines.where(needs)
        .join(modes, key, "left")
        .withColumn(col, F.col("_fill"))
        .drop("_fill")
        .select(*lines.columns)
    )
    return lines.where(~needs).unionByName(filled)


def typed_kept_lines(raw: DataFrame, date_format: str = INVOICE_DATE_FORMAT, origin: bool = False) -> DataFrame:
    """Steps 1-6: kept lines with the date parsed and the customer label set.

    With ``origin`` the customer number as landed and whether the line came without a description
    are kept in two more columns.

    Equal to the clean lines in every column but Description, so whatever
    does not read descriptions (the facts, the customer dimension, the
    summaries) can start here and skip the fill.
    """
    lines = kept_lines(raw)
    lines = parse_invoice_date(lines, "InvoiceDate", date_format)
    lines = lines.withColumns({"customer_number": F.col("CustomerID"), "no_description": F.col("Description").isNull()})
    columns = STORED_CLEAN_SCHEMA.fieldNames() if origin else CLEAN_COLUMNS
    return normalize_customer_id(lines, "CustomerID").select(*columns)


def clean_lines(
    raw: DataFrame, date_format: str = INVOICE_DATE_FORMAT, materialize: bool = True, origin: bool = False
) -> DataFrame:
    """All cleaning steps: raw lines (NaN allowed) -> clean lines.

    Columns: the eight data columns with typed InvoiceDate and text
    CustomerID, plus src_file and src_line of the kept line.

    The description fill reads the kept lines three times (modes, lines to
    fill, lines that pass). Each reader pushes its own filter below the
    repeat removal, so without a barrier Spark would scan and shuffle the
    whole feed once per reader. With ``materialize`` the kept lines are
    computed once and written as a reliable checkpoint (in the shared
    ``spark.checkpoint.dir``; this runs a job now), which also cuts the
    lineage that a lost executor would have to recompute. A session without
    a checkpoint folder skips the barrier and gets the same rows.
    ``origin`` is that of :func:`typed_kept_lines`.
    """
    lines = typed_kept_lines(raw, date_format, origin)
    if materialize and raw.sparkSession.sparkContext.getCheckpointDir():
        lines = lines.checkpoint(eager=True)
    return impute_group_mode(lines).select(*lines.columns)


def cleaning_receipt(raw: DataFrame) -> DataFrame:
    """Rows at the start and after each step, and descriptions still missing.

    One pass over the distinct lines (with each set's size) yields every count
    as a conditional sum; the still-missing descriptions come from per-product
    counts of the kept lines: a NULL description stays NULL when its product
    has no non-NULL one, or when the line has no product code.
    """
    groups = raw.groupBy(*DATA_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    has_customer = F.col("CustomerID").isNotNull() & ~F.isnan("CustomerID")
    qty_ok = has_customer & (F.col("Quantity") > 0)
    price_ok = qty_ok & (F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice")
    counts = groups.agg(
        F.sum("_copies").alias("start"),
        F.count(F.lit(1)).alias("after_repeats"),
        F.count_if(has_customer).alias("after_missing_customer"),
        F.count_if(qty_ok).alias("after_quantity"),
        F.count_if(price_ok).alias("after_price"),
    )
    per_product = (
        groups.where(price_ok)
        .groupBy("StockCode")
        .agg(
            F.count_if(F.col("Description").isNull()).alias("_null"),
            F.count_if(F.col("Description").isNotNull()).alias("_named"),
        )
    )
    missing = per_product.agg(
        F.coalesce(
            F.sum(F.when(F.col("StockCode").isNull() | (F.col("_named") == 0), F.col("_null"))),
            F.lit(0),
        ).alias("descriptions_missing")
    )
    steps = [
        (0, "start"),
        (1, "after_repeats"),
        (2, "after_missing_customer"),
        (3, "after_quantity"),
        (4, "after_price"),
    ]
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("step_no"), F.lit(s).alias("step"), F.col(s).cast("bigint").alias("n_rows"))
                    for n, s in steps
                ]
            )
        ).alias("_s")
    ).select("_s.*")
    last = missing.select(
        F.lit(5).alias("step_no"),
        F.lit("descriptions_missing").alias("step"),
        F.col("descriptions_missing").cast("bigint").alias("n_rows"),
    )
    return stacked.unionByName(last)
