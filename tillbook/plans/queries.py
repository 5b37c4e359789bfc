"""Runnable queries: each takes a session and a data folder and returns a DataFrame.

The data folder holds the landed tables as ``<name>.parquet``: ``retail_raw``
(invoice lines), ``feed_text`` (export files as text lines),
``monthly_text`` (monthly files as text lines, some landed again corrected),
``registry_prior`` (metadata left by an earlier run) and ``quality_runs``
(check history of earlier runs). Queries that write do so into a new folder
under the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import approx, cleaning, customers, forecast, layout, lookup_cost, profiling, quality, star
from tillbook.operators.calendar import DateRange
from tillbook.plans import jobs
from tillbook.schema import DATA_COLUMNS, POSITION_COLUMNS
from tillbook.session import job_folder
from tillbook.sources.retail import raw_lines, read_retail_raw, read_table
from tillbook.sources.warehouse import Warehouse, run_tag

# Run timestamp used when a query writes warehouse tables; later than any earlier history.
DEFAULT_RUN_TS = datetime(2024, 1, 1, 2, 0, 0)
DEFAULT_CUSTOMER = "10001"
DEFAULT_PRODUCT = "22011"
DEFAULT_RANGE = (datetime(2023, 11, 1), datetime(2023, 12, 1))
DEFAULT_REPORT_TIME = datetime(2023, 12, 10, 15, 30)
DEFAULT_MONTH = date(2023, 11, 1)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, job_folder(spark, name))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts straight from the typed kept lines: they carry no description."""
    return star.fact_sales(cleaning.typed_kept_lines(read_retail_raw(spark, data_dir)))


def _loaded(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new warehouse with this data folder cleaned and loaded."""
    wh = _warehouse(spark, name)
    clean = jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)
    jobs.load_star_schema(wh, clean, DEFAULT_RUN_TS)
    return wh


# -- cleaning steps ---------------------------------------------------------
def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines (NaN as NULL) at the position of their first copy."""
    return cleaning.dedup_exact(raw_lines(spark, data_dir))


def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that name a customer, unchanged."""
    return cleaning.drop_missing_customer(read_retail_raw(spark, data_dir))


def filter_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a quantity above zero, unchanged."""
    return cleaning.filter_positive_quantity(read_retail_raw(spark, data_dir))


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a price above zero, unchanged."""
    return cleaning.filter_positive_price(read_retail_raw(spark, data_dir))


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice timestamps of the lines that survive cleaning."""
    kept = cleaning.parse_invoice_date(cleaning.kept_lines(read_retail_raw(spark, data_dir)))
    return kept.select(*POSITION_COLUMNS, F.col("InvoiceDate").alias("invoice_date"))


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer number of the feed with its text label."""
    return cleaning.customer_labels(read_retail_raw(spark, data_dir))


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product code, the description that fills its missing ones."""
    return cleaning.description_modes(cleaning.kept_lines(read_retail_raw(spark, data_dir)))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines, written once to a new warehouse and read back."""
    wh = _warehouse(spark, "clean_feed")
    return jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that cleaning drops, each with its reason, written beside the clean lines."""
    wh = _warehouse(spark, "rejected_lines")
    raw = raw_lines(spark, data_dir)
    _, rejected = jobs.in_parallel(
        lambda: jobs.clean_feed(wh, raw, DEFAULT_RUN_TS), lambda: jobs.set_aside_rejected(wh, raw, DEFAULT_RUN_TS)
    )
    return rejected


def cleaning_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each cleaning step and descriptions still missing."""
    return cleaning.cleaning_receipt(raw_lines(spark, data_dir))


# -- star schema ------------------------------------------------------------
def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customers(cleaning.typed_kept_lines(read_retail_raw(spark, data_dir)))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_products(cleaning.clean_lines(read_retail_raw(spark, data_dir)))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dimensions and the fact table; their row counts."""
    wh = _warehouse(spark, "load_star_schema")
    clean = jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)
    return jobs.load_star_schema(wh, clean, DEFAULT_RUN_TS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the star tables and both summaries."""
    wh = _loaded(spark, data_dir, "table_row_counts")
    jobs.build_summary_cache(wh, DEFAULT_RUN_TS)
    tables = jobs.star_tables(wh)
    tables[jobs.CACHE_BY_COUNTRY] = wh.read(jobs.CACHE_BY_COUNTRY)
    tables[jobs.CACHE_BY_MONTH] = wh.read(jobs.CACHE_BY_MONTH)
    return star.row_counts(tables)


def monthly_files_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CSV files, corrected ones in place of what they correct, parsed and fully cleaned."""
    wh = _warehouse(spark, "monthly_files_to_clean")
    return jobs.clean_csv_files(wh, read_table(spark, data_dir, "monthly_text"), DEFAULT_RUN_TS)


# -- profiling --------------------------------------------------------------
def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_shape(read_retail_raw(spark, data_dir))


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_head(read_retail_raw(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_nulls(raw_lines(spark, data_dir))


def profile_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_non_positive(read_retail_raw(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.surplus_copies(raw_lines(spark, data_dir))


def profile_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_cancellations(read_retail_raw(spark, data_dir))


def explore_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.explore_raw_profile(raw_lines(spark, data_dir))


# -- quality ----------------------------------------------------------------
def quality_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven checks on a fresh load, appended to the earlier history."""
    wh = _warehouse(spark, "quality_check_run")
    jobs.seed_history(wh, jobs.QUALITY_LOG, read_table(spark, data_dir, "quality_runs"))
    clean = jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)
    jobs.load_star_schema(wh, clean, DEFAULT_RUN_TS)
    return jobs.quality_check_run(wh, DEFAULT_RUN_TS)


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality log after this run's report is appended."""
    wh = _warehouse(spark, "quality_history")
    jobs.seed_history(wh, jobs.QUALITY_LOG, read_table(spark, data_dir, "quality_runs"))
    clean = jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)
    jobs.load_star_schema(wh, clean, DEFAULT_RUN_TS)
    jobs.quality_check_run(wh, DEFAULT_RUN_TS)
    return jobs.quality_log(wh)


def quality_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check: runs, failed runs, last failure and largest violation count."""
    return quality.quality_failure_history(read_table(spark, data_dir, "quality_runs"))


# -- snapshots and metadata -------------------------------------------------
def archive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines kept as an immutable version and read back."""
    wh = _warehouse(spark, "archive_snapshot")
    clean = jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)
    return jobs.archive_snapshot(wh, clean, DEFAULT_RUN_TS)


def refresh_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier registry with the three star tables upserted."""
    wh = _warehouse(spark, "refresh_metadata")
    jobs.seed_history(wh, jobs.METADATA, read_table(spark, data_dir, "registry_prior"))
    clean = jobs.clean_feed(wh, read_retail_raw(spark, data_dir), DEFAULT_RUN_TS)
    jobs.load_star_schema(wh, clean, DEFAULT_RUN_TS)
    return jobs.refresh_metadata(wh, DEFAULT_RUN_TS)


def build_summary_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both summaries rebuilt from a fresh load, as one table."""
    wh = _loaded(spark, data_dir, "build_summary_cache")
    return jobs.build_summary_cache(wh, DEFAULT_RUN_TS)


def customer_total_quantity_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer lookup issued as a parameterised SQL string over a fresh load."""
    wh = _loaded(spark, data_dir, "customer_total_quantity_sql")
    return jobs.customer_units_sql(wh, DEFAULT_CUSTOMER)


def revenue_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of one month, from the totals that a loaded warehouse keeps."""
    wh = _loaded(spark, data_dir, "revenue_for_date_range")
    return jobs.revenue_for_date_ranges(wh, [DateRange("month", *DEFAULT_RANGE)]).drop("range_name")


def revenue_for_report_ranges(spark: SparkSession, data_dir: str, until: datetime = DEFAULT_REPORT_TIME) -> DataFrame:
    """The figures on top of a sales report: the day, month and year so far, and the last 7 and 365 days."""
    midnight = datetime(until.year, until.month, until.day)
    starts = {
        "today": midnight,
        "month_to_date": midnight.replace(day=1),
        "year_to_date": midnight.replace(month=1, day=1),
        "last_7_days": until - timedelta(days=7),
        "last_365_days": until - timedelta(days=365),
    }
    wh = _loaded(spark, data_dir, "revenue_for_report_ranges")
    return jobs.revenue_for_date_ranges(wh, [DateRange(name, start, until) for name, start in starts.items()])


# -- layouts ----------------------------------------------------------------
def layout_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts stored by customer; one customer's facts read back."""
    path = job_folder(spark, "layout_by_customer")
    layout.write_by_customer(_facts(spark, data_dir), path)
    return layout.lookup_customer(spark, path, DEFAULT_CUSTOMER)


def layout_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts stored by product code with a Bloom filter; one code's facts read back."""
    path = job_folder(spark, "layout_by_product")
    layout.write_by_product(_facts(spark, data_dir), path)
    return layout.lookup_product(spark, path, DEFAULT_PRODUCT)


def layout_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts stored in month folders; one month range read back."""
    path = job_folder(spark, "layout_by_month")
    layout.write_by_month(_facts(spark, data_dir), path)
    return layout.read_date_range(spark, path, *DEFAULT_RANGE)


def apply_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts written again in the combined layout and read back whole."""
    root = job_folder(spark, "apply_fact_layout")
    _facts(spark, data_dir).write.parquet(f"{root}/plain")
    layout.write_fact_layout(layout.read_fact(spark, f"{root}/plain"), f"{root}/laid_out")
    return layout.read_fact(spark, f"{root}/laid_out", partitioned=True)


def layout_lookup_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored data that three lookups read on the plain and on the laid-out fact table."""
    root = job_folder(spark, "layout_lookup_cost")
    facts = _facts(spark, data_dir)
    facts.write.parquet(f"{root}/plain")
    plain = layout.read_fact(spark, f"{root}/plain")
    layout.write_fact_layout(plain, f"{root}/laid_out")
    lookups = [
        lookup_cost.Lookup("customer", "customer_id", DEFAULT_CUSTOMER),
        lookup_cost.Lookup("product", "stock_code", DEFAULT_PRODUCT),
        lookup_cost.Lookup("month", "invoice_date", *DEFAULT_RANGE),
    ]
    laid_out = layout.read_fact(spark, f"{root}/laid_out", partitioned=True)
    return lookup_cost.lookup_cost(plain, "plain", lookups).unionByName(lookup_cost.lookup_cost(laid_out, "laid_out", lookups))


# -- approximate counts -----------------------------------------------------
def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_retail_raw(spark, data_dir)
    kept = cleaning.filter_positive_price(
        cleaning.filter_positive_quantity(cleaning.drop_missing_customer(raw))
    )
    return approx.approx_dimension_sizes(kept)


def approx_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_repeat_share(raw_lines(spark, data_dir).select(*DATA_COLUMNS))


# -- the whole refresh ------------------------------------------------------
def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly refresh into a new warehouse seeded with the earlier history."""
    wh = _warehouse(spark, "etl_full_refresh")
    return jobs.etl_full_refresh(
        wh,
        read_retail_raw(spark, data_dir),
        DEFAULT_RUN_TS,
        registry_prior=read_table(spark, data_dir, "registry_prior"),
        quality_prior=read_table(spark, data_dir, "quality_runs"),
    )


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the units that came back and the revenue that stayed."""
    return jobs.match_returns(_warehouse(spark, "match_returns"), raw_lines(spark, data_dir), DEFAULT_RUN_TS)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country a customer has bought from, with its dates and sales."""
    return customers.country_history(cleaning.typed_kept_lines(read_retail_raw(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    wh = _warehouse(spark, "customer_segments")
    wh.write(customers.customer_values(_facts(spark, data_dir)), "customer_values", run_tag(DEFAULT_RUN_TS))
    return customers.customer_segments(wh.read("customer_values"))


def demand_forecast(spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH) -> DataFrame:
    """Units of every product expected to sell in ``month``, from the sales before it."""
    wh = _warehouse(spark, "demand_forecast")
    wh.write(forecast.units_by_month(_facts(spark, data_dir), month), "units_by_month", run_tag(DEFAULT_RUN_TS))
    return forecast.demand_forecast(wh.read("units_by_month"))
