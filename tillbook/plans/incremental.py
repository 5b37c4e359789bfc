"""Bringing a loaded warehouse up to date from newly landed lines alone.

The new lines name the customers, products and months that can have changed, and only those are computed again;
all else is taken over from the last finished run. The result equals a full refresh over all lines ever landed:

* a new line that equals an earlier one adds no fact, but an earlier place in the feed can still
  move the line, and with it the first-seen country or price;
* new lines can change a product's most frequent description, and so the descriptions filled in old lines;
* facts are never written again: a run adds a folder with its own, and the run's record lists all folders.

Old lines are read but not shuffled as long as Spark measures the new ones as small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import month_label
from tillbook.operators import cleaning, star, summaries
from tillbook.plans import jobs
from tillbook.schema import POSITION_COLUMNS, STORED_CLEAN_SCHEMA
from tillbook.sources.warehouse import PublishedRun, Warehouse, run_tag

INCOMING_LINES = "incoming_lines"
REPEATED_LINES = "repeated_lines"
CUSTOMER_TOTALS = "customer_totals"

_KEPT_AT = [f"kept_{c}" for c in POSITION_COLUMNS]
# The columns by which the stored clean lines tell two landed lines apart, besides the description.
_LINE = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "customer_number", "Country"]
_KEYS = {
    jobs.DIM_CUSTOMERS: "customer_id",
    jobs.DIM_PRODUCTS: "stock_code",
    jobs.FACT_SALES: None,
    jobs.CACHE_BY_COUNTRY: "country",
    jobs.CACHE_BY_MONTH: "month",
}


def _matching(rows: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """Semi or anti join on one column; null matches null."""
    wanted = keys.select(F.col(keys.columns[0]).alias("_wanted")).distinct()
    return rows.join(wanted, F.col(column).eqNullSafe(F.col("_wanted")), how)


def _landed_description(lines: DataFrame) -> Column:
    return F.when(~lines["no_description"], lines["Description"])


def _write(wh: Warehouse, df: DataFrame, table: str, tag: str) -> DataFrame:
    return wh.spark.read.schema(df.schema).parquet(wh.write(df, table, tag))


def repeated_lines(incoming: DataFrame, kept: DataFrame) -> DataFrame:
    """Places of the incoming lines that equal a kept one, and that one's place."""
    same = [incoming[c].eqNullSafe(kept[c]) for c in _LINE]
    same.append(_landed_description(incoming).eqNullSafe(_landed_description(kept)))
    places = [kept[c].alias(k) for c, k in zip(POSITION_COLUMNS, _KEPT_AT)]
    return kept.join(incoming, same).select(*[incoming[c] for c in POSITION_COLUMNS], *places)


def merge_lines(kept: DataFrame, new: DataFrame, repeats: DataFrame) -> DataFrame:
    """The clean lines after new ones came: moved to earlier places, added, and with descriptions filled anew."""
    at, kept_at = F.struct(*POSITION_COLUMNS), F.struct(*_KEPT_AT)
    moves = repeats.where(at < kept_at).withColumnsRenamed({c: f"new_{c}" for c in POSITION_COLUMNS})
    moved = kept.join(moves, [kept[c] == moves[k] for c, k in zip(POSITION_COLUMNS, _KEPT_AT)], "left")
    moved = moved.withColumns({c: F.coalesce(f"new_{c}", c) for c in POSITION_COLUMNS}).select(*kept.columns)
    lines = moved.unionByName(new)

    voters = _matching(kept.unionByName(new).where("not no_description"), new.select("StockCode"), "StockCode", "left_semi")
    fills = cleaning.description_modes(voters.select("StockCode", "Description"), out="_fill").withColumnRenamed("StockCode", "_code")
    blank = lines.where("no_description")
    filled = blank.join(fills, blank["StockCode"] == fills["_code"], "left").withColumn("Description", F.coalesce("_fill", "Description"))
    return lines.where("not no_description").unionByName(filled.select(*lines.columns))


def _update_tables(wh: Warehouse, before: PublishedRun, incoming: DataFrame, tag: str) -> dict[str, list[str]]:
    """Write the tables that the incoming lines change; the folders that then make up each table."""
    kept = jobs.stored_table(wh, before, jobs.CLEAN_LINES)
    repeats = _write(wh, repeated_lines(incoming, kept), REPEATED_LINES, tag)
    new = incoming.join(repeats, POSITION_COLUMNS, "left_anti")
    folders = {name: list(paths) for name, paths in before.folders.items()}

    folders[jobs.FACT_SALES].append(jobs.write_facts(wh, star.fact_sales(new), tag))
    folders[jobs.CLEAN_LINES] = [wh.write(merge_lines(kept, new, repeats), jobs.CLEAN_LINES, tag)]
    clean = wh.read(jobs.CLEAN_LINES, tag, STORED_CLEAN_SCHEMA)

    def dimension(name: str, column: str, build) -> None:
        touched = incoming.select(column)
        old = _matching(jobs.published_table(wh, before, name), touched, _KEYS[name], "left_anti")
        fresh = build(_matching(clean, touched, column, "left_semi"))
        folders[name] = [wh.write(old.unionByName(fresh), name, tag)]

    jobs.in_parallel(
        lambda: dimension(jobs.DIM_CUSTOMERS, "CustomerID", star.dim_customers),
        lambda: dimension(jobs.DIM_PRODUCTS, "StockCode", star.dim_products),
    )

    def by_country() -> None:
        """Totals per customer grow by the new facts; countries follow from them, wherever customers count now."""
        if CUSTOMER_TOTALS in before.folders:
            totals = wh.spark.read.parquet(*before.folders[CUSTOMER_TOTALS])
        else:
            totals = summaries.exact_totals(jobs.published_table(wh, before, jobs.FACT_SALES), "customer_id")
        grown = totals.unionByName(summaries.exact_totals(star.fact_sales(new), "customer_id"))
        sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in totals.columns if c != "customer_id"]
        folders[CUSTOMER_TOTALS] = [wh.write(grown.groupBy("customer_id").agg(*sums), CUSTOMER_TOTALS, tag)]
        customers = wh.read(jobs.DIM_CUSTOMERS, tag)
        folders[jobs.CACHE_BY_COUNTRY] = [
            wh.write(summaries.country_totals(wh.read(CUSTOMER_TOTALS, tag), customers), jobs.CACHE_BY_COUNTRY, tag)
        ]

    def by_month() -> None:
        months = [r.month for r in new.select(month_label("InvoiceDate").alias("month")).distinct().collect()]
        old = jobs.published_table(wh, before, jobs.CACHE_BY_MONTH).where(~F.col("month").isin(months))
        stored = jobs.stored_table(wh, PublishedRun(tag, folders), jobs.FACT_SALES)
        fresh = summaries.sales_by_month(stored.where(F.col("month").isin(months)))
        folders[jobs.CACHE_BY_MONTH] = [wh.write(old.unionByName(fresh), jobs.CACHE_BY_MONTH, tag)]

    jobs.in_parallel(by_country, by_month)
    return folders


def incremental_refresh(wh: Warehouse, landed: DataFrame, run_ts: datetime) -> DataFrame:
    """Load the raw lines that landed since the last finished run; returns what changed in each table.

    ``landed`` may repeat lines that are loaded already. Checks, snapshot and metadata follow as in the full refresh, and
    readers see the new state once all of it is written. Rerunning with the same ``run_ts`` finishes a stopped run.
    With nothing new, the tables stay as they are.
    """
    tag = run_tag(run_ts)
    before = wh.published(before=tag)
    if before is None:
        raise ValueError("no finished run to start from: run a full refresh first")
    incoming = _write(wh, cleaning.typed_kept_lines(landed, origin=True), INCOMING_LINES, tag)
    folders = before.folders if incoming.isEmpty() else _update_tables(wh, before, incoming, tag)
    after = PublishedRun(tag, folders)
    tables = {name: jobs.published_table(wh, after, name) for name in jobs.RUN_SCHEMAS}
    jobs.in_parallel(
        lambda: jobs.quality_check_run(wh, run_ts, tables),
        lambda: jobs.refresh_metadata(wh, run_ts, {name: tables[name] for name in jobs.STAR_TABLES}),
        lambda: jobs.archive_snapshot(wh, tables[jobs.CLEAN_LINES], run_ts, if_committed="skip"),
    )
    wh.publish(tag, folders)
    return table_changes({name: jobs.published_table(wh, before, name) for name in _KEYS}, tables)


def table_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, its rows before and after and how many keys were added, removed or changed.

    A row is changed if any other column differs; null equals null. Facts have no key: their growth counts as added.
    """
    parts = []
    for name, old in before.items():
        key, new = _KEYS[name], after[name]
        if key is None:
            sides = old.select(F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(new.select(F.lit(0).alias("old"), F.lit(1).alias("new")))
            n_old, n_new = F.coalesce(F.sum("old"), F.lit(0)), F.coalesce(F.sum("new"), F.lit(0))
            counts = sides.agg(n_old.alias("rows_before"), (n_new - n_old).alias("rows_added"), F.lit(0).alias("rows_removed"), F.lit(0).alias("rows_changed"), n_new.alias("rows_after"))
        else:
            old = old.select(F.col(key).alias("old_key"), F.struct(*old.columns).alias("old"))
            new = new.select(F.col(key).alias("new_key"), F.struct(*new.columns).alias("new"))
            is_old, is_new = F.col("old").isNotNull(), F.col("new").isNotNull()
            counts = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full").agg(
                F.count_if(is_old).alias("rows_before"),
                F.count_if(~is_old).alias("rows_added"),
                F.count_if(~is_new).alias("rows_removed"),
                F.count_if(is_old & is_new & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
                F.count_if(is_new).alias("rows_after"),
            )
        parts.append(counts.select(F.lit(name).alias("table_name"), *[F.col(c).cast("long").alias(c) for c in counts.columns]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
