"""The nightly refresh as restartable steps over a versioned warehouse.

Each step reads what the previous one wrote (so lineage is cut at every
table) and writes its own tables as versions tagged with the run timestamp.
A step whose version already committed is skipped, so rerunning a stopped
refresh with the same ``run_ts`` finishes it and leaves every table as one
complete run would: the quality log gains its seven rows once, the snapshot
is written once, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators import calendar, layout, metadata, quality, returns, star, summaries
from tillbook.operators.cleaning import clean_lines, rejected_lines
from tillbook.schema import CLEAN_SCHEMA, METADATA_SCHEMA, QUALITY_LOG_SCHEMA, RAW_SCHEMA, STORED_CLEAN_SCHEMA
from tillbook.sources import csv_files
from tillbook.sources.warehouse import PublishedRun, Warehouse, run_tag

LANDED_LINES = "landed_lines"
CLEAN_LINES = "clean_lines"
CLEAN_CSV = "clean_csv"
REJECTED_LINES = "rejected_lines"
TRADED_LINES = "traded_lines"
MATCHED_LINES = "matched_lines"
RETURNS_WITHOUT_SALE = "returns_without_sale"
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
QUALITY_LOG = "quality_log"
SNAPSHOTS = "snapshots"
METADATA = "metadata"
CACHE_BY_COUNTRY = "cache_sales_by_country"
CACHE_BY_MONTH = "cache_sales_by_month"
CALENDAR_TOTALS = "calendar_totals"

STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)

# Tags that sort before every run tag: an empty declared table, then history
# carried over from before the first run.
DECLARED_TAG = "00000000T000000000000"
PRIOR_TAG = "00000000T000000000001"

RAW_LINE_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "received_at"])
SNAPSHOT_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("version_ts", T.TimestampNTZType())])


def land_feed_lines(wh: Warehouse, parsed: DataFrame, run_ts: datetime) -> DataFrame:
    """Write typed raw lines parsed from export files once per run; read them back.

    Cleaning filters on parsed fields would otherwise be pushed into the
    parse and re-run it once per use of a field; the landed table is parsed
    once, is split like any Parquet table and cuts the lineage.
    """
    tag = run_tag(run_ts)
    wh.write(parsed, LANDED_LINES, tag)
    return wh.read(LANDED_LINES, tag, RAW_LINE_SCHEMA)


def clean_csv_files(wh: Warehouse, lines: DataFrame, run_ts: datetime) -> DataFrame:
    """Physical lines of landed CSV files, corrected ones included -> clean lines, also exported as CSV files.

    A file that landed again replaces its earlier landing whole. Fields may hold line breaks.
    """
    parsed = csv_files.parse_feed_lines(csv_files.csv_records(csv_files.latest_landings(lines)))
    clean = clean_feed(wh, land_feed_lines(wh, parsed, run_ts), run_ts)
    wh.write(csv_files.export_lines(clean), CLEAN_CSV, run_tag(run_ts), fmt="csv", options=csv_files.EXPORT_OPTIONS)
    return clean


def in_parallel(*steps: Callable[[], object]) -> list[object]:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure.

    Spark schedules jobs submitted from several driver threads side by side,
    so a small job (a dimension) does not wait behind a large one (the fact
    table) and executors are not left idle between them.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def clean_feed(wh: Warehouse, raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Clean the raw feed (NaN as NULL) and write the clean lines once per run."""
    tag = run_tag(run_ts)
    wh.write(clean_lines(raw, origin=True), CLEAN_LINES, tag)
    return wh.read(CLEAN_LINES, tag, CLEAN_SCHEMA)


def set_aside_rejected(wh: Warehouse, raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Write the raw lines (NaN as NULL) that cleaning drops, with the reason, apart from the clean lines."""
    tag = run_tag(run_ts)
    wh.write(rejected_lines(raw), REJECTED_LINES, tag)
    return wh.read(REJECTED_LINES, tag)


def match_returns(wh: Warehouse, raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Sales of the raw lines (NaN as NULL) less what came back; units that no sale explains are set aside as a table."""
    tag = run_tag(run_ts)
    wh.write(returns.sales_and_returns(raw), TRADED_LINES, tag)
    wh.write(returns.match_returns(wh.read(TRADED_LINES, tag)), MATCHED_LINES, tag)
    matched = wh.read(MATCHED_LINES, tag)
    wh.write(returns.returns_without_sale(matched), RETURNS_WITHOUT_SALE, tag)
    return returns.kept_sales(matched)


def read_fact_sales(wh: Warehouse, tag: str | None = None) -> DataFrame:
    """The fact table with its six columns (the storage month dropped)."""
    return wh.read(FACT_SALES, tag, layout.MONTH_FACT_SCHEMA).select(*layout.FACT_SCHEMA.fieldNames())


def star_tables(wh: Warehouse, tag: str | None = None) -> dict[str, DataFrame]:
    return {
        DIM_CUSTOMERS: wh.read(DIM_CUSTOMERS, tag),
        DIM_PRODUCTS: wh.read(DIM_PRODUCTS, tag),
        FACT_SALES: read_fact_sales(wh, tag),
    }


def write_facts(wh: Warehouse, facts: DataFrame, tag: str) -> str:
    """Store facts in the combined layout as version ``tag``; a version that is there already is kept."""
    done = wh.version_path(FACT_SALES, tag)
    if done is not None:
        return done
    laid_out, options = layout.by_month_and_keys(facts)
    return wh.write(laid_out, FACT_SALES, tag, partition_by=("month",), options=options)


def load_star_schema(wh: Warehouse, clean: DataFrame, run_ts: datetime) -> DataFrame:
    """Write both dimensions and the fact table; return their row counts.

    The fact table is stored in the combined layout (month folders with customers
    and products close together), so the load also builds what an index would give a row store.
    ``clean`` should be a stored table, as :func:`clean_feed` returns it.
    """
    tag = run_tag(run_ts)
    in_parallel(
        lambda: wh.write(star.dim_customers(clean), DIM_CUSTOMERS, tag),
        lambda: wh.write(star.dim_products(clean), DIM_PRODUCTS, tag),
        lambda: write_facts(wh, star.fact_sales(clean), tag),
    )
    return star.row_counts(star_tables(wh, tag))


STAR_SCHEMAS = {
    DIM_CUSTOMERS: T.StructType(
        [T.StructField("customer_id", T.StringType()), T.StructField("country", T.StringType())]
    ),
    DIM_PRODUCTS: T.StructType(
        [
            T.StructField("stock_code", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("unit_price", T.DoubleType()),
        ]
    ),
    FACT_SALES: layout.MONTH_FACT_SCHEMA,
    METADATA: METADATA_SCHEMA,
}


def create_tables(wh: Warehouse) -> list[str]:
    """Declare the star tables and the metadata table, empty, where absent.

    Each absent table gets an empty first version with its schema (tagged to
    sort before any run), so readers and SQL views work before the first
    load. Tables that already have a version are left alone. Returns the
    names created.
    """
    created = []
    for name, schema in STAR_SCHEMAS.items():
        if wh.latest_path(name) is None:
            empty = wh.spark.createDataFrame([], schema)
            wh.write(empty, name, DECLARED_TAG, partition_by=("month",) if name == FACT_SALES else ())
            created.append(name)
    return created


def seed_history(wh: Warehouse, table: str, prior: DataFrame | None) -> None:
    """Carry an earlier history into a new (or only declared) warehouse table, once."""
    if prior is None:
        return
    latest = wh.latest_path(table)
    if latest is None or latest == wh.version_path(table, DECLARED_TAG):
        wh.write(prior, table, PRIOR_TAG)


def quality_check_run(wh: Warehouse, run_ts: datetime, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run the seven checks on star tables, by default this run's; append the report to the log."""
    tag = run_tag(run_ts)
    tables = tables or star_tables(wh, tag)
    report = quality.quality_report(tables[FACT_SALES], tables[DIM_CUSTOMERS], tables[DIM_PRODUCTS])
    wh.write(quality.stamp_report(report, run_ts), QUALITY_LOG, tag)
    return wh.read(QUALITY_LOG, tag, QUALITY_LOG_SCHEMA)


def quality_log(wh: Warehouse) -> DataFrame:
    """Every logged check row, earliest history included."""
    return wh.read_all(QUALITY_LOG, QUALITY_LOG_SCHEMA)


def archive_snapshot(
    wh: Warehouse, clean: DataFrame, run_ts: datetime, if_committed: str = "error"
) -> DataFrame:
    """Keep an immutable copy of the clean lines as version ``run_ts``.

    Writing a version that already exists raises and changes nothing; the
    refresh passes ``if_committed="skip"`` so that a restart keeps it.
    """
    version = clean.withColumn("version_ts", F.lit(run_ts).cast("timestamp_ntz"))
    wh.write(version, SNAPSHOTS, run_tag(run_ts), if_committed=if_committed)
    return read_snapshot(wh, run_ts)


def read_snapshot(wh: Warehouse, version_ts: datetime) -> DataFrame:
    """One snapshot version by its timestamp; an unknown version raises."""
    return wh.read(SNAPSHOTS, run_tag(version_ts), SNAPSHOT_SCHEMA)


def _metadata_before(wh: Warehouse, tag: str) -> DataFrame:
    earlier = wh.latest_before(METADATA, tag)
    if earlier is None:
        return wh.spark.createDataFrame([], METADATA_SCHEMA)
    return wh.spark.read.schema(METADATA_SCHEMA).parquet(earlier)


def refresh_metadata(wh: Warehouse, run_ts: datetime, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Upsert description, lineage, live row count and time of star tables, by default this run's."""
    tag = run_tag(run_ts)
    counts = star.row_counts(tables or star_tables(wh, tag))
    fresh = metadata.metadata_rows(wh.spark, counts, run_ts)
    wh.write(metadata.upsert(_metadata_before(wh, tag), fresh), METADATA, tag)
    return wh.read(METADATA, tag, METADATA_SCHEMA)


def build_summary_cache(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Rebuild both summaries from this run's star tables; return them as one table."""
    tag = run_tag(run_ts)
    tables = star_tables(wh, tag)
    in_parallel(
        lambda: wh.write(
            summaries.sales_by_country(tables[FACT_SALES], tables[DIM_CUSTOMERS]), CACHE_BY_COUNTRY, tag
        ),
        lambda: wh.write(summaries.sales_by_month(tables[FACT_SALES]), CACHE_BY_MONTH, tag),
    )
    return summary_cache(wh, tag)


def summary_cache(wh: Warehouse, tag: str | None = None) -> DataFrame:
    measures = ["num_sales", "total_items", "total_revenue"]
    by_country = wh.read(CACHE_BY_COUNTRY, tag).select(
        F.lit("country").alias("summary"), F.col("country").alias("group_key"), *measures
    )
    by_month = wh.read(CACHE_BY_MONTH, tag).select(
        F.lit("month").alias("summary"), F.col("month").alias("group_key"), *measures
    )
    return by_country.unionByName(by_month)


def revenue_for_date_ranges(wh: Warehouse, ranges: list[calendar.DateRange]) -> DataFrame:
    """Lines, units and revenue of date ranges, from stored totals of days, months and years.

    Facts are written once, a folder for every run that brought some. Each folder gets its totals the first time it is
    asked for, so totals never go stale. Sales are read only for parts of days at the ends of a range.
    """
    run = wh.published()
    folders = run.folders[FACT_SALES] if run else [wh.latest_path(FACT_SALES)]
    reader = wh.spark.read.schema(layout.MONTH_FACT_SCHEMA).option("basePath", wh.table_path(FACT_SALES))
    tags = {path: tag for tag, path in wh.committed(FACT_SALES)}
    totals = [wh.write(calendar.calendar_totals(reader.parquet(path)), CALENDAR_TOTALS, tags[path]) for path in folders]
    end_sales = calendar.sales_at_range_ends(reader.parquet(*folders), ranges)
    return calendar.range_totals(wh.spark.read.parquet(*totals), end_sales, ranges)


_SUMMARY_FIELDS = [
    T.StructField("num_sales", T.LongType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
]
# The tables that become visible together when a run is finished, as they are stored.
RUN_SCHEMAS = {
    CLEAN_LINES: STORED_CLEAN_SCHEMA,
    DIM_CUSTOMERS: STAR_SCHEMAS[DIM_CUSTOMERS],
    DIM_PRODUCTS: STAR_SCHEMAS[DIM_PRODUCTS],
    FACT_SALES: layout.MONTH_FACT_SCHEMA,
    CACHE_BY_COUNTRY: T.StructType([T.StructField("country", T.StringType()), *_SUMMARY_FIELDS]),
    CACHE_BY_MONTH: T.StructType([T.StructField("month", T.StringType()), *_SUMMARY_FIELDS]),
}


def publish_run(wh: Warehouse, run_ts: datetime) -> None:
    """Let readers see the tables that the run ``run_ts`` wrote, now that all are there."""
    tag = run_tag(run_ts)
    folders = {name: wh.version_path(name, tag) for name in RUN_SCHEMAS}
    if missing := sorted(name for name, path in folders.items() if path is None):
        raise ValueError(f"run {tag} is not finished: {', '.join(missing)} not written")
    wh.publish(tag, {name: [path] for name, path in folders.items()})


def stored_table(wh: Warehouse, run: PublishedRun, name: str) -> DataFrame:
    """One table of a run with all stored columns, from all of its folders."""
    reader = wh.spark.read.schema(RUN_SCHEMAS[name]).option("basePath", wh.table_path(name))
    return reader.parquet(*run.folders[name]).select(*RUN_SCHEMAS[name].fieldNames())


def published_table(wh: Warehouse, run: PublishedRun, name: str) -> DataFrame:
    """One table of a run with its public columns."""
    stored = stored_table(wh, run, name)
    public = {CLEAN_LINES: CLEAN_SCHEMA, FACT_SALES: layout.FACT_SCHEMA}.get(name, RUN_SCHEMAS[name])
    return stored.select(*public.fieldNames())


def table_columns(wh: Warehouse) -> DataFrame:
    """Columns, types and row count of the declared tables, as readers see them now."""
    run = wh.published()
    rows = None
    for name, stored in STAR_SCHEMAS.items():
        if run and name in run.folders:
            table = published_table(wh, run, name)
        else:
            table = read_fact_sales(wh) if name == FACT_SALES else wh.read(name, schema=stored)
        columns = F.array(
            *[
                F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"))
                for i, (c, kind) in enumerate(table.dtypes, start=1)
            ]
        )
        described = table.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(name).alias("table_name"), F.inline(columns), "table_rows"
        )
        rows = described if rows is None else rows.unionByName(described)
    return rows


def published_totals(wh: Warehouse) -> DataFrame:
    """What readers see now: per table its run, rows and units sold (null for dimensions)."""
    run = wh.published()
    if run is None:
        raise ValueError("no finished run to read")
    units = {FACT_SALES: "quantity", CACHE_BY_COUNTRY: "total_items", CACHE_BY_MONTH: "total_items"}
    rows = None
    for name in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, CACHE_BY_COUNTRY, CACHE_BY_MONTH):
        total = F.sum(units[name]) if name in units else F.lit(None).cast("bigint")
        one = published_table(wh, run, name).agg(F.count(F.lit(1)).alias("row_count"), total.alias("total_items"))
        one = one.select(F.lit(name).alias("table_name"), F.lit(run.run_ts).cast("timestamp_ntz").alias("run_ts"), *one.columns)
        rows = one if rows is None else rows.unionByName(one)
    return rows


def etl_full_refresh(
    wh: Warehouse,
    raw: DataFrame,
    run_ts: datetime,
    registry_prior: DataFrame | None = None,
    quality_prior: DataFrame | None = None,
) -> DataFrame:
    """The whole nightly refresh under one ``run_ts``; returns table row counts.

    Steps: clean; then load and snapshot side by side; then checks
    (appended to the log; a failure stops nothing), metadata and summaries
    side by side. Readers see the new tables once all are written. Rerunning with the same ``run_ts`` resumes a stopped run;
    a later ``run_ts`` is a new run.
    """
    in_parallel(
        lambda: seed_history(wh, METADATA, registry_prior),
        lambda: seed_history(wh, QUALITY_LOG, quality_prior),
    )
    clean = clean_feed(wh, raw, run_ts)
    in_parallel(
        lambda: load_star_schema(wh, clean, run_ts),
        lambda: archive_snapshot(wh, clean, run_ts, if_committed="skip"),
    )
    in_parallel(
        lambda: quality_check_run(wh, run_ts),
        lambda: refresh_metadata(wh, run_ts),
        lambda: build_summary_cache(wh, run_ts),
    )
    publish_run(wh, run_ts)
    return refresh_receipt(wh, run_ts)


def refresh_receipt(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """Row counts of every table a refresh leaves behind, in one job."""
    tag = run_tag(run_ts)
    tables = {
        CLEAN_LINES: wh.read(CLEAN_LINES, tag, CLEAN_SCHEMA),
        **star_tables(wh, tag),
        QUALITY_LOG: quality_log(wh),
        "snapshot": read_snapshot(wh, run_ts),
        METADATA: wh.read(METADATA, tag, METADATA_SCHEMA),
        CACHE_BY_COUNTRY: wh.read(CACHE_BY_COUNTRY, tag),
        CACHE_BY_MONTH: wh.read(CACHE_BY_MONTH, tag),
    }
    return star.row_counts(tables)


WAREHOUSE_VIEWS = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    CACHE_BY_COUNTRY,
    CACHE_BY_MONTH,
    METADATA,
    QUALITY_LOG,
)


def register_views(wh: Warehouse, tag: str | None = None) -> list[str]:
    """Expose each warehouse table to SQL as a temporary view.

    The tables of a refresh are those of the newest finished run, so a refresh that is under way does not
    show. Before the first finished run, and for the others, the newest version counts. Afterwards ``spark.sql("SELECT ... FROM fact_sales ...")`` reads the
    tables by name; the quality log view holds every run. Returns the names
    of the views created (tables never written are skipped).
    """
    created = []
    run = wh.published() if tag is None else None
    for name in WAREHOUSE_VIEWS:
        if wh.latest_path(name) is None:
            continue
        if run and name in run.folders:
            df = published_table(wh, run, name)
        elif name == FACT_SALES:
            df = read_fact_sales(wh, tag)
        elif name == QUALITY_LOG:
            df = quality_log(wh)
        elif name == METADATA:
            df = wh.read(name, tag, METADATA_SCHEMA)
        else:
            df = wh.read(name, tag)
        df.createOrReplaceTempView(name)
        created.append(name)
    return created


# Units bought by one customer, as a parameterised SQL lookup over the views.
CUSTOMER_UNITS_SQL = "SELECT SUM(quantity) AS total_items FROM fact_sales WHERE customer_id = :customer_id"


def customer_units_sql(wh: Warehouse, customer_id: str) -> DataFrame:
    """The customer lookup through Spark SQL with a bound parameter."""
    register_views(wh)
    return wh.spark.sql(CUSTOMER_UNITS_SQL, args={"customer_id": customer_id})
