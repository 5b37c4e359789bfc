"""Storage layouts of the fact table for lookups by customer, product and date.

Parquet keeps min/max statistics per row group and, when asked, a Bloom
filter per column chunk; Spark pushes equality and range filters into the
scan and skips row groups (and partition folders) that cannot match. A layout
only decides where each row is stored, so every query returns the same rows
on a laid-out table as on the plain one.

* by customer: rows range-partitioned and sorted by ``customer_id`` so each
  file and row group covers a narrow key range;
* by product: rows range-partitioned by ``stock_code`` plus a Bloom filter on
  it, which also answers lookups of codes that fall inside a range (Parquet
  keeps no filter for a chunk that is wholly dictionary-encoded; the
  dictionary answers the lookup then);
* by month: one folder per invoice month; a date-range reader adds the
  month predicate so only the months in range are listed and read;
* by all three: month folders, and inside a month a space-filling order over the ranges of customers
  and products. Each row group then covers few ranges of either, so lookups by customer and by
  product both skip most of them.

The range partitioning always has a second column (the invoice date), so a
key that holds a third of all rows is spread over several tasks and files
instead of landing in one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions import month_label
from tillbook.schema import FACT_COLUMNS

FACT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)
MONTH_FACT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("month", T.StringType())])

# Row groups small enough that a lookup skips most of a file; Parquet's default is 128 MB.
ROW_GROUP_BYTES = 32 * 1024 * 1024

# Customers and products are cut into 2^5 ranges each, of about equally many facts in a sample of this size.
RANGE_BITS = 5
SAMPLED_FACTS = 20_000
# The combined layout aims at this many row groups, so that small tables can be skipped in part too.
ROW_GROUPS = 1000
LEAST_ROWS, MOST_ROWS = 500, 1_000_000


def _bloom(column: str) -> dict[str, str]:
    return {f"parquet.bloom.filter.enabled#{column}": "true"}


def _write(
    df: DataFrame,
    path: str,
    options: dict[str, str],
    partition_by: tuple[str, ...] = (),
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    writer = df.write.mode("errorifexists").option("parquet.block.size", str(row_group_bytes))
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def by_customer(fact: DataFrame) -> DataFrame:
    """Facts ordered for storage by customer."""
    return fact.repartitionByRange("customer_id", "invoice_date").sortWithinPartitions(
        "customer_id", "invoice_date"
    )


def by_product(fact: DataFrame) -> DataFrame:
    """Facts ordered for storage by product code."""
    return fact.repartitionByRange("stock_code", "invoice_date").sortWithinPartitions(
        "stock_code", "invoice_date"
    )


def by_month(fact: DataFrame) -> DataFrame:
    """Facts with their storage month, ordered by month then customer."""
    return (
        fact.withColumn("month", month_label("invoice_date"))
        .repartitionByRange("month", "customer_id", "invoice_date")
        .sortWithinPartitions("month", "customer_id", "invoice_date")
    )


def _range_starts(values: list[str]) -> list[str]:
    """Where the ranges of a key start, the first one left out. At a very frequent key several start, so it has them to itself."""
    ranges, values = 2**RANGE_BITS, sorted(values)
    return [values[len(values) * i // ranges] for i in range(1, ranges)] if values else []


def _range_of(key: str, starts: list[str], before: int = 0) -> Column:
    """The number of a key's range, found by halving; 0 for NULL."""
    if not starts:
        return F.lit(before)
    middle = len(starts) // 2
    upper = _range_of(key, starts[middle + 1 :], before + middle + 1)
    return F.when(F.col(key) >= F.lit(starts[middle]), upper).otherwise(_range_of(key, starts[:middle], before))


def by_month_and_keys(fact: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Facts with their storage month, ordered for lookups by month, customer and product, and the options to write them with.

    The place of a fact in its month interleaves the bits of its customer's and its product's range. The
    ranges come from a sample; they decide where a fact is stored, never whether. ``fact`` is read for
    its count and the sample first, so it should be a stored table.
    """
    rows = fact.count()
    keys = ["customer_id", "stock_code"]
    sample = fact.select(*keys).sample(min(1.0, SAMPLED_FACTS / max(rows, 1)), seed=7).limit(2 * SAMPLED_FACTS).collect()
    place = F.lit(0)
    for k, key in enumerate(keys):
        starts = _range_starts([r[key] for r in sample if r[key] is not None])
        fact = fact.withColumn(f"_{key}_range", _range_of(key, starts))
        for bit in range(RANGE_BITS):
            place = place + F.shiftleft(F.shiftright(f"_{key}_range", bit).bitwiseAND(1), 2 * bit + k)
    order = ["month", "_place", *keys, "invoice_date"]
    laid_out = (
        fact.withColumns({"month": month_label("invoice_date"), "_place": place})
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*MONTH_FACT_SCHEMA.fieldNames())
    )
    group_rows = min(MOST_ROWS, max(LEAST_ROWS, rows // ROW_GROUPS))
    return laid_out, {"parquet.block.row.count.limit": str(group_rows), "parquet.block.size": str(ROW_GROUP_BYTES)}


def write_by_customer(fact: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    _write(by_customer(fact), path, {}, row_group_bytes=row_group_bytes)


def write_by_product(fact: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    _write(by_product(fact), path, _bloom("stock_code"), row_group_bytes=row_group_bytes)


def write_by_month(fact: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    _write(by_month(fact), path, {}, ("month",), row_group_bytes)


def write_fact_layout(fact: DataFrame, path: str) -> None:
    """The combined layout: month folders, and customers and products close together inside."""
    laid_out, options = by_month_and_keys(fact)
    _write(laid_out, path, options, ("month",))


def read_fact(spark: SparkSession, path: str, partitioned: bool = False) -> DataFrame:
    """A stored fact table with its six columns (the storage month dropped)."""
    if partitioned:
        return spark.read.schema(MONTH_FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def lookup_customer(spark: SparkSession, path: str, customer_id: str, partitioned: bool = False) -> DataFrame:
    """Facts of one customer from a stored fact table."""
    return read_fact(spark, path, partitioned).where(F.col("customer_id") == customer_id)


def lookup_product(spark: SparkSession, path: str, stock_code: str, partitioned: bool = False) -> DataFrame:
    """Facts of one product code from a stored fact table."""
    return read_fact(spark, path, partitioned).where(F.col("stock_code") == stock_code)


def read_date_range(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Facts with ``start <= invoice_date < end`` from a month-partitioned table.

    The month predicate is implied by the date range; stating it lets Spark
    prune the month folders before listing any file.
    """
    df = spark.read.schema(MONTH_FACT_SCHEMA).parquet(path)
    ts = F.col("invoice_date")
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    months = (F.col("month") >= start.strftime("%Y-%m")) & (F.col("month") <= end.strftime("%Y-%m"))
    return df.where(months & (ts >= lo) & (ts < hi)).select(*FACT_COLUMNS)
