"""Reading the landed tables of the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import nan_to_null
from tillbook.session import set_where_missing

# Invoice lines take 7 to 8 bytes in Parquet and some 200 in memory. A task that sorts or groups the lines of a
# split of Spark's usual 128 MB would need gigabytes.
SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_retail_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed invoice lines, exactly as stored (NaN kept).

    A session without a limit of its own on file splits gets one that suits these lines.
    """
    set_where_missing(spark, SPLIT_CONF)
    return read_table(spark, data_dir, "retail_raw")


def null_nans(df: DataFrame, columns: tuple[str, ...] = ("UnitPrice", "CustomerID")) -> DataFrame:
    """Replace NaN by NULL in the double columns of the feed; others untouched."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed invoice lines with NaN read as missing, ready for cleaning."""
    return null_nans(read_retail_raw(spark, data_dir))
