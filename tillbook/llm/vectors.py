"""Tables of number vectors as numpy matrices, and sums over all their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector_col: str, largest: float) -> tuple[DataFrame, int]:
    """The rows whose vector can be computed with, as doubles in column ``vector``, and the vectors' length.

    Leaves out vectors that are null or empty, that hold null, NaN, infinity or a number of size ``largest`` or more,
    or that have another length than most (of equally common lengths, the longest counts). The length is 0 if no row is left.
    """
    numbers = F.col(vector_col).cast("array<double>")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= largest))
    clean = rows.where(F.col(vector_col).isNotNull() & ~bad & (F.size(vector_col) > 0))
    lengths = clean.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    kept = clean.where(F.size(vector_col) == length)
    return kept.select(*(F.col(c) for c in rows.columns if c != vector_col), numbers.alias("vector")), length


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Column ``vector`` of a batch, one row per vector."""
    column = batch.column("vector")
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> list:
    """Sums over all rows of what ``terms`` makes of each batch: a 1-D array of that batch's sums.

    Each task sends one row per sum, whatever its number of rows. With ``exact``, the terms are whole numbers of any
    size and are added without rounding.
    """
    kind, sql_type = (pa.decimal128(38, 0), "decimal(38,0)") if exact else (pa.float64(), "double")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(matrix(batch)).astype(object if exact else float)
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(x)) for x in total] if exact else total
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(values, kind)], ["place", "total"])

    parts = rows.select("vector").mapInArrow(add, f"place int, total {sql_type}")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return [int(r.total) if exact else r.total for r in sums]
