"""Star schema: customer and product dimensions and the sales fact table.

Keys are natural (the customer label and the product code). A dimension
takes the attributes of its key's first clean line in feed order, not the
latest or the most common ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import first_by_position
from tillbook.schema import FACT_MAPPING, POSITION_COLUMNS


def first_seen(
    lines: DataFrame,
    key: str,
    attrs: Mapping[str, str],
    order: Sequence[str] = POSITION_COLUMNS,
    key_alias: str | None = None,
) -> DataFrame:
    """One row per ``key`` with ``attrs`` (new name <- column) of its first line.

    A single ``min`` over (position, attributes) per key: combined map-side,
    so a key holding a third of all lines still sends one row per task.
    """
    agg = first_by_position(list(attrs.values()), order)
    return lines.groupBy(key).agg(agg).select(
        F.col(key).alias(key_alias or key),
        *[F.col(f"_first.{src}").alias(new) for new, src in attrs.items()],
    )


def dim_customers(clean: DataFrame) -> DataFrame:
    """One row per customer label with the country of its first clean line."""
    return first_seen(clean, "CustomerID", {"country": "Country"}, key_alias="customer_id")


def dim_products(clean: DataFrame) -> DataFrame:
    """One row per product code with description and price of its first clean line."""
    return first_seen(
        clean,
        "StockCode",
        {"description": "Description", "unit_price": "UnitPrice"},
        key_alias="stock_code",
    )


def fact_sales(clean: DataFrame, mapping: Sequence[tuple[str, str]] = FACT_MAPPING) -> DataFrame:
    """Every clean line, projected and renamed; each keeps its own price."""
    return clean.select(*[F.col(src).alias(new) for new, src in mapping])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
