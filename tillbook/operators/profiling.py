"""Profiling the raw feed: shape, head, missing values and defect counts.

Every measure except the head and the repeats is a conditional count, so all
of them share one scan and one global aggregate. Inputs are raw lines with
NaN already read as NULL where a measure says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import is_cancellation
from tillbook.schema import DATA_COLUMNS, POSITION_COLUMNS


def _stack(row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    """One-row DataFrame -> one (key, value) row per named column, in order."""
    return row.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias(key), F.col(n).cast("bigint").alias(value)) for n in names]
            )
        ).alias("_kv")
    ).select("_kv.*")


def profile_shape(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Row count, column count and the ordered data column names."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(columns)).cast("int").alias("n_cols"),
        F.array(*[F.lit(c) for c in columns]).alias("columns"),
    )


def profile_head(
    df: DataFrame,
    n: int = 5,
    columns: Sequence[str] = DATA_COLUMNS,
    order: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """First ``n`` lines in feed order; a line landed twice counts once.

    ``dense_rank() <= n`` over the position lets Spark keep only the first
    ``n`` positions of every partition before the single-partition step, so
    only a handful of rows move however large the feed is.
    """
    rank = F.dense_rank().over(Window.orderBy(*order))
    head = df.select(*columns, *order).withColumn("_r", rank).where(F.col("_r") <= n)
    return head.dropDuplicates(list(order)).drop("_r")


def null_counts(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]


def profile_nulls(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """(column_name, n_null) per data column, in column order."""
    row = df.agg(*null_counts(df, columns))
    renamed = row.select(*[F.col(f"null_{c}").alias(c) for c in columns])
    return _stack(renamed, columns, "column_name", "n_null")


def non_positive_counts(quantity: str = "Quantity", price: str = "UnitPrice") -> list[Column]:
    return [
        F.count_if(F.col(quantity) <= 0).alias("quantity_non_positive"),
        F.count_if((F.col(price) <= 0) & ~F.isnan(price)).alias("price_non_positive"),
    ]


def profile_non_positive(df: DataFrame, quantity: str = "Quantity", price: str = "UnitPrice") -> DataFrame:
    """Lines with quantity <= 0 and with price <= 0, counted independently."""
    return df.agg(*non_positive_counts(quantity, price))


def surplus_copies(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """A set of k equal lines (NULL equal to NULL) adds k - 1; one row.

    Rows minus distinct lines, from one aggregate whose partial step already
    merges copies inside each task.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(
        (F.coalesce(F.sum("_k"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_copies")
    )


def profile_cancellations(df: DataFrame, col: str = "InvoiceNo", prefix: str = "C") -> DataFrame:
    """Lines (not invoices) whose label starts with the upper-case prefix."""
    return df.agg(F.count_if(is_cancellation(col, prefix)).alias("cancelled_lines"))


def explore_raw_profile(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Every profile measure as (measure, value) rows.

    All conditional counts come from the distinct-line aggregate, weighted by
    each set's size, so the feed is scanned and shuffled once.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_k"))

    def weighted(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_k"))), F.lit(0)).alias(name)

    row = groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).alias("rows"),
        F.lit(len(columns)).alias("columns"),
        *[weighted(F.col(c).isNull(), f"null_{c}") for c in columns],
        weighted(F.col("Quantity") <= 0, "quantity_non_positive"),
        weighted((F.col("UnitPrice") <= 0) & ~F.isnan("UnitPrice"), "price_non_positive"),
        (F.coalesce(F.sum("_k"), F.lit(0)) - F.count(F.lit(1))).alias("repeats"),
        weighted(is_cancellation("InvoiceNo"), "cancelled_lines"),
    )
    names = (
        ["rows", "columns"]
        + [f"null_{c}" for c in columns]
        + ["quantity_non_positive", "price_non_positive", "repeats", "cancelled_lines"]
    )
    return _stack(row, names, "measure", "value")
