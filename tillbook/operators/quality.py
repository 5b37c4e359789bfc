"""Data-quality checks of the star schema, the report and its history.

A check counts violations; zero passes. The seven checks run in a fixed
order. Failures are reported, never raised: the caller decides what to do.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schema import CHECK_NAMES


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(cond).cast("bigint").alias(name)


def null_count(fact: DataFrame, col: str) -> DataFrame:
    """Facts whose ``col`` is NULL (checks 1 and 2)."""
    return fact.agg(_count_if(F.col(col).isNull(), "bad_rows"))


def non_positive_count(fact: DataFrame, col: str) -> DataFrame:
    """Facts whose ``col`` is zero or negative; NULL is no violation (checks 3 and 4)."""
    return fact.agg(_count_if(F.col(col) <= 0, "bad_rows"))


def orphan_measures(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """One row: the inputs of a ``fact_key NOT IN (SELECT dim_key FROM dim)`` count.

    ``orphans``: facts whose key matches no non-NULL dimension key (NULL keys
    included); ``orphans_keyed``: those with a non-NULL key; ``dim_rows`` and
    ``dim_nulls`` describe the dimension. Facts are reduced to one row per key
    first (map-side), so the anti-join sees keys, not lines, and a hot key
    cannot skew it. No side is broadcast by force.
    """
    keys = fact.groupBy(F.col(fact_key).alias("key")).agg(F.count(F.lit(1)).alias("facts"))
    dim_keys = dim.select(F.col(dim_key).alias("key")).where(F.col("key").isNotNull()).distinct()
    orphans = keys.join(dim_keys, "key", "left_anti")
    fact_side = orphans.agg(
        F.coalesce(F.sum("facts"), F.lit(0)).alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("facts"))), F.lit(0)).alias("orphans_keyed"),
    )
    dim_side = dim.agg(
        F.count(F.lit(1)).alias("dim_rows"), F.count_if(F.col(dim_key).isNull()).alias("dim_nulls")
    )
    both = fact_side.select(
        "orphans", "orphans_keyed", F.lit(None).cast("bigint").alias("dim_rows"), F.lit(None).cast("bigint").alias("dim_nulls")
    ).unionByName(
        dim_side.select(
            F.lit(None).cast("bigint").alias("orphans"), F.lit(None).cast("bigint").alias("orphans_keyed"), "dim_rows", "dim_nulls"
        )
    )
    return both.agg(*[F.max(c).alias(c) for c in ("orphans", "orphans_keyed", "dim_rows", "dim_nulls")])


def not_in_violations() -> Column:
    """SQL ``NOT IN`` semantics from :func:`orphan_measures` columns.

    An empty dimension makes every fact a violation; otherwise a NULL fact
    key never counts, and one NULL dimension key makes the count zero.
    """
    return (
        F.when(F.col("dim_rows") == 0, F.col("orphans"))
        .when(F.col("dim_nulls") > 0, F.lit(0))
        .otherwise(F.col("orphans_keyed"))
        .cast("bigint")
    )


def orphan_count(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Facts whose key is ``NOT IN`` the dimension's keys (checks 5 and 6)."""
    return orphan_measures(fact, dim, fact_key, dim_key).select(not_in_violations().alias("bad_rows"))


def duplicate_key_count(dim: DataFrame, key: str) -> DataFrame:
    """Dimension rows minus distinct non-NULL keys; each NULL key adds one (check 7)."""
    return dim.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("bad_rows"))


def line_violations() -> list[Column]:
    """Aggregates over facts: their number and the violations of checks 1 to 4, all of which add up over batches."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        _count_if(F.col("customer_id").isNull(), "q1"),
        _count_if(F.col("stock_code").isNull(), "q2"),
        _count_if(F.col("quantity") <= 0, "q3"),
        _count_if(F.col("unit_price") <= 0, "q4"),
    ]


def combined_counts(*parts: DataFrame) -> DataFrame:
    """One row with the fact row count and the violations q1 to q7, from one-row frames that hold some of them each."""
    names = ["total_rows", *[f"q{no}" for no, _ in CHECK_NAMES]]
    rows = [p.select(*[F.col(n) if n in p.columns else F.lit(None).cast("bigint").alias(n) for n in names]) for p in parts]
    stacked = rows[0]
    for row in rows[1:]:
        stacked = stacked.unionByName(row)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def check_counts(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row with the fact row count and the violations of all seven checks.

    Checks 1-4 and the row count share one scan of the facts; the two
    ``NOT IN`` checks and the duplicate check add their own small aggregates.
    """
    return combined_counts(
        fact.agg(*line_violations()),
        orphan_count(fact, dim_customers, "customer_id", "customer_id").withColumnRenamed("bad_rows", "q5"),
        orphan_count(fact, dim_products, "stock_code", "stock_code").withColumnRenamed("bad_rows", "q6"),
        duplicate_key_count(dim_customers, "customer_id").withColumnRenamed("bad_rows", "q7"),
    )


def quality_report(
    fact: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    checks: Sequence[tuple[int, str]] = CHECK_NAMES,
) -> DataFrame:
    """Seven rows: check_no, check_name, bad_rows, status, total_rows, all_passed.

    ``status`` is ``Pass`` or ``Fail (N rows affected)``; ``all_passed`` says
    whether every check found zero. The fact row count is reported, not judged.
    """
    return report_rows(check_counts(fact, dim_customers, dim_products), checks)


def report_rows(row: DataFrame, checks: Sequence[tuple[int, str]] = CHECK_NAMES) -> DataFrame:
    """The report from the row of :func:`check_counts` or :func:`combined_counts`."""
    passed = F.lit(True)
    for no, _ in checks:
        passed = passed & (F.col(f"q{no}") == 0)
    rows = row.select(
        "total_rows",
        passed.alias("all_passed"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(no).cast("int").alias("check_no"),
                        F.lit(name).alias("check_name"),
                        F.col(f"q{no}").alias("bad_rows"),
                    )
                    for no, name in checks
                ]
            )
        ).alias("_c"),
    )
    status = F.when(F.col("_c.bad_rows") == 0, F.lit("Pass")).otherwise(
        F.format_string("Fail (%d rows affected)", F.col("_c.bad_rows"))
    )
    return rows.select(
        "_c.check_no", "_c.check_name", "_c.bad_rows", status.alias("status"), "total_rows", "all_passed"
    )


def stamp_report(report: DataFrame, run_ts: datetime) -> DataFrame:
    """The report with its run timestamp first, in the quality-log layout."""
    return report.select(
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
        "check_no",
        "check_name",
        "bad_rows",
        "status",
        "total_rows",
        "all_passed",
    )


def quality_failure_history(log: DataFrame) -> DataFrame:
    """Per check: runs, failed runs, last failure and the largest violation count.

    Runs are distinct run timestamps, so a run logged twice counts once;
    a failure is a run where the check found violations.
    """
    failed = F.col("bad_rows") > 0
    return log.groupBy("check_no").agg(
        F.max_by("check_name", "run_ts").alias("check_name"),
        F.count_distinct("run_ts").alias("runs"),
        F.count_distinct(F.when(failed, F.col("run_ts"))).alias("failed_runs"),
        F.max(F.when(failed, F.col("run_ts"))).alias("last_failure"),
        F.max("bad_rows").alias("max_bad_rows"),
    )
