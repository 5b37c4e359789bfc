"""How much stored data a lookup reads: the row groups that hold the rows it finds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Lookup(NamedTuple):
    """Rows with ``low <= column < below``, or with ``column = low`` if ``below`` is None."""

    name: str
    column: str
    low: str | datetime
    below: str | datetime | None = None

    def matches(self) -> Column:
        column = F.col(self.column)
        if self.below is None:
            return column == F.lit(self.low)
        kind = "timestamp_ntz" if isinstance(self.low, datetime) else "string"
        return (column >= F.lit(self.low).cast(kind)) & (column < F.lit(self.below).cast(kind))


def row_groups(spark: SparkSession, files: list[str]) -> DataFrame:
    """File, first and last row, and stored bytes of every row group. Tasks read only footers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file in batch.column("file").to_pylist():
                system, path = pyarrow.fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    footer = pq.ParquetFile(source).metadata
                start = 0
                for g in range(footer.num_row_groups):
                    group = footer.row_group(g)
                    stored = sum(group.column(i).total_compressed_size for i in range(group.num_columns))
                    rows.append((file, start, start + group.num_rows - 1, stored))
                    start += group.num_rows
            kinds = {"file": pa.string(), "first_row": pa.int64(), "last_row": pa.int64(), "bytes": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))

    paths = spark.createDataFrame([(file,) for file in files], "file string").repartition(max(1, min(len(files) // 16, 1000)))
    return paths.mapInArrow(read, "file string, first_row long, last_row long, bytes long")


def _same_form(path: str) -> Column:
    """Local paths come with one slash after the scheme or with three."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def lookup_cost(table: DataFrame, layout: str, lookups: list[Lookup]) -> DataFrame:
    """Per lookup, the rows it finds, and number and bytes of all row groups and of those that hold such rows.

    ``table`` is read from Parquet files. No reader can skip a row group that holds a wanted row, and with statistics
    and dictionaries Spark skips nearly all others.
    """
    groups = row_groups(table.sparkSession, table.inputFiles())
    whole = groups.agg(F.count(F.lit(1)).alias("row_groups"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    out = None
    for lookup in lookups:
        hits = table.where(lookup.matches()).select(F.col("_metadata.file_path").alias("hit_file"), F.col("_metadata.row_index").alias("hit_row"))
        in_group = (_same_form("file") == _same_form("hit_file")) & F.col("hit_row").between(F.col("first_row"), F.col("last_row"))
        held = hits.join(groups, in_group).groupBy("file", "first_row", "bytes").agg(F.count(F.lit(1)).alias("hits"))
        read = held.agg(
            F.coalesce(F.sum("hits"), F.lit(0)).alias("rows_found"),
            F.count(F.lit(1)).alias("row_groups_read"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_read"),
        )
        # Both sides have one row.
        both = read.withColumn("row", F.lit(1)).join(whole.withColumn("row", F.lit(1)), "row")
        one = both.select(
            F.lit(lookup.name).alias("lookup"), F.lit(layout).alias("layout"),
            "rows_found", "row_groups", "row_groups_read", "bytes", "bytes_read",
        )
        out = one if out is None else out.unionByName(one)
    return out
