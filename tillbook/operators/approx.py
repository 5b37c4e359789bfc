"""Approximate distinct counts with HyperLogLog++ sketches.

Each task builds a fixed-size sketch and only the sketches are merged, so the
cost is one scan with no shuffle of rows, whatever the number of distinct
values or the skew of any key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schema import DATA_COLUMNS


def line_identity(columns: Sequence[str] = DATA_COLUMNS) -> Column:
    """A value equal for two lines exactly when all ``columns`` are equal.

    Each column is paired with its NULL flag, so NULL equals NULL and a NULL
    in one column cannot be confused with a value in another.
    """
    return F.struct(
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in columns]
    )


def approx_dimension_sizes(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and products among kept lines.

    Removing repeated lines never changes which values occur, so ``kept``
    may be the filtered lines with or without the repeat removal.
    """
    return kept.agg(
        F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("customers"),
        F.approx_count_distinct("StockCode", rsd).cast("bigint").alias("products"),
    )


def approx_repeat_share(lines: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Exact rows, estimated distinct lines and the share of surplus repeats.

    ``rsd = 0.008`` gives a sketch of 2^15 registers (standard error about
    0.6%), so a 2% bound holds with a wide margin; finer settings grow the
    per-task buffer fourfold per step and slow every partial aggregate.
    """
    row = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(line_identity(), rsd).cast("bigint").alias("distinct_lines"),
    )
    return row.select(
        "rows",
        "distinct_lines",
        F.when(F.col("rows") > 0, 1 - F.col("distinct_lines") / F.col("rows")).alias("repeat_share"),
    )
