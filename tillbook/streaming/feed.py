"""Continuous load of landed feed files with Structured Streaming.

Two streaming queries read the same landing folder of raw-line Parquet files and keep warehouse
tables current, batch by batch:

* **lines** -- a streaming aggregation over the eight data columns (NaN as NULL) keeps every line ever
  seen in the state store, with the micro-batches that first and last brought it and its first place in the
  feed. In update mode a batch emits the lines it touched; those whose first and last batch are this one are
  new. Unlike ``dropDuplicates``, the aggregation combines copies map-side, so a set of copies holding a
  third of a batch does not land in one task. The emitted lines are written first, and all star tables, totals
  and check counters of the batch follow from them, so they always belong together.
* **raw counters** -- a stateless query adds each batch's profile counts and a receipt per landed file.

A file that lands late with earlier places in the feed emits its lines again, so it moves a customer to its true first
country. Every table is a :class:`~tillbook.sources.delta_tables.DeltaTable`: a batch writes only the rows
it brought or changed, however large the table has grown. Batches are known by their id, and every query keeps
progress and state under a checkpoint folder, so a restarted or repeated batch neither loses nor doubles rows.
Results do not depend on arrival order: sums are order-free, and "first" always means the smallest feed position.

After each batch the seven quality checks run from counters: violations per line add up over
batches, and the row of a customer or product counts its facts beside its attributes. So facts whose customer has
no attributes yet are violations until they arrive, and no old fact is read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import is_cancellation, line_revenue, money, month_label
from tillbook.operators import cleaning, layout, quality, star
from tillbook.plans import jobs
from tillbook.schema import DATA_COLUMNS, POSITION_COLUMNS, QUALITY_LOG_SCHEMA, RAW_SCHEMA
from tillbook.session import STREAM_STATE_CONF, set_where_missing
from tillbook.sources.delta_tables import DeltaTable, added_up, merged_by
from tillbook.sources.retail import null_nans
from tillbook.sources.warehouse import Warehouse

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PROFILE_MEASURES = (
    ["rows"]
    + [f"null_{c}" for c in DATA_COLUMNS]
    + ["quantity_non_positive", "price_non_positive", "cancelled_lines"]
)
_LINE_COUNTS = ["distinct_lines", "total_rows", "q1", "q2", "q3", "q4"]
_TOTALS = ["num_sales", "total_items", "revenue"]
_TOTAL_TYPES = "num_sales bigint, total_items bigint, revenue decimal(38,8)"
_RECEIPT_COUNTS = ["rows", "surplus_copies", "no_customer", "bad_quantity", "bad_price", "cancelled"]
_LINES_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name != "received_at"]
    + [T.StructField("received_at", T.TimestampNTZType()), T.StructField("is_new", T.BooleanType())]
)


def _tag(batch_id: int) -> str:
    return f"{batch_id:012d}"


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Raw invoice lines from Parquet files landing under ``path`` (a glob may name sub-folders)."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def _clean_filter(df: DataFrame) -> DataFrame:
    return cleaning.filter_positive_price(
        cleaning.filter_positive_quantity(cleaning.drop_missing_customer(df))
    )


def _totals(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_sales"),
        F.sum("quantity").alias("total_items"),
        F.sum(line_revenue("quantity", "unit_price")).cast("decimal(38,8)").alias("revenue"),
    )


class FeedStreams:
    """The streaming queries over one landing folder, and their tables.

    ``warehouse`` receives the tables; ``checkpoint_root`` holds each
    query's offsets, commits and state. Start, let it run (or call
    :meth:`process_available`), stop, and start again with the same folders
    to resume where it stopped. An earlier quality history that
    :func:`tillbook.plans.jobs.seed_history` put into the warehouse stays as it is.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        warehouse: Warehouse,
        checkpoint_root: str,
        max_files_per_trigger: int = 16,
    ):
        self.spark = spark
        self.landing = landing
        self.wh = warehouse
        self.checkpoints = checkpoint_root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.queries: list[StreamingQuery] = []

        def table(name: str, columns: str | T.StructType, keys: list[str] | None = None, *aggregates: Column) -> DeltaTable:
            schema = columns if isinstance(columns, T.StructType) else T.StructType.fromDDL(columns)
            return DeltaTable(warehouse, f"stream_{name}", schema, None if keys is None else merged_by(keys, *aggregates))

        def counters(names: list[str]) -> str:
            return ", ".join(f"{c} bigint" for c in names)

        place = "src_file: string, src_line: bigint"
        # The attributes of a key at its first place in the feed; null as long as only facts are known.
        first = F.min("first").alias("first")
        self._lines = table("lines", _LINES_SCHEMA)
        self._facts = table("fact_sales", layout.FACT_SCHEMA)
        self._months = table("month_totals", f"month string, {_TOTAL_TYPES}", ["month"], *added_up(*_TOTALS))
        self._customers = table(
            "customers", f"customer_id string, first struct<{place}, country: string>, {_TOTAL_TYPES}", ["customer_id"], first, *added_up(*_TOTALS)
        )
        self._products = table(
            "products",
            f"stock_code string, first struct<{place}, description: string, unit_price: double>, num_sales bigint",
            ["stock_code"],
            first,
            *added_up("num_sales"),
        )
        self._descriptions = table(
            "description_counts", "StockCode string, Description string, lines bigint", ["StockCode", "Description"], *added_up("lines")
        )
        self._line_counts = table("line_counts", counters(_LINE_COUNTS), [], *added_up(*_LINE_COUNTS))
        self._profile = table("profile_counts", counters(_PROFILE_MEASURES), [], *added_up(*_PROFILE_MEASURES))
        self._receipts = table(
            "file_receipts",
            f"src_file string, received_at timestamp_ntz, {counters(_RECEIPT_COUNTS)}",
            ["src_file"],
            F.max("received_at").alias("received_at"),
            *added_up(*_RECEIPT_COUNTS),
        )

    # -- per-batch handlers ------------------------------------------------
    def _on_lines(self, batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        is_new = F.col("_first_batch") == F.col("_last.batch")
        self._lines.add(batch.select(*DATA_COLUMNS, "_first_place.*", "_last.received_at", is_new.alias("is_new")), tag)
        touched = self._lines.batch(tag)
        kept = cleaning.normalize_customer_id(cleaning.parse_invoice_date(_clean_filter(touched)))
        clean = kept.where("is_new")
        facts = star.fact_sales(clean)
        counts = touched.agg(F.count_if("is_new").alias("distinct_lines"))
        named = clean.where(F.col("Description").isNotNull()).groupBy("StockCode", "Description")
        # A customer whose lines all landed before has totals of 0.
        added = {c: F.when(F.col("is_new"), F.col(c)) for c in ("Quantity", "UnitPrice")}
        customers = kept.groupBy(F.col("CustomerID").alias("customer_id")).agg(
            F.min(F.struct(*POSITION_COLUMNS, F.col("Country").alias("country"))).alias("first"),
            F.count_if("is_new").alias("num_sales"),
            F.coalesce(F.sum(added["Quantity"]), F.lit(0)).alias("total_items"),
            F.coalesce(F.sum(line_revenue(added["Quantity"], added["UnitPrice"])), F.lit(0)).cast("decimal(38,8)").alias("revenue"),
        )
        attributes = F.struct(*POSITION_COLUMNS, F.col("Description").alias("description"), F.col("UnitPrice").alias("unit_price"))
        products = kept.select(F.col("StockCode").alias("stock_code"), attributes.alias("first"), F.col("is_new").cast("bigint").alias("num_sales"))
        jobs.in_parallel(
            lambda: self._facts.add(facts, tag),
            lambda: self._months.add(_totals(facts, month_label("invoice_date").alias("month")), tag),
            lambda: self._customers.add(customers, tag),
            lambda: self._products.add(self._products.merge(products), tag),
            lambda: self._descriptions.add(named.agg(F.count(F.lit(1)).alias("lines")), tag),
            lambda: self._line_counts.add(
                self._line_counts.merge(counts.unionByName(facts.agg(*quality.line_violations()), allowMissingColumns=True)), tag
            ),
        )
        self._log_checks(touched, tag)

    def _log_checks(self, touched: DataFrame, tag: str) -> None:
        """Append the report on the tables as they are after this batch, stamped with its latest landing time."""
        landed_at = touched.agg(F.max("received_at")).first()[0]
        if landed_at is None or self.wh.version_path(jobs.QUALITY_LOG, tag):
            return

        def orphans(table: DeltaTable, key: str, name: str) -> DataFrame:
            known = F.col("first").isNotNull()
            measures = table.current(tag).agg(
                F.coalesce(F.sum(F.when(~known, F.col("num_sales"))), F.lit(0)).alias("orphans"),
                F.coalesce(F.sum(F.when(~known & F.col(key).isNotNull(), F.col("num_sales"))), F.lit(0)).alias("orphans_keyed"),
                F.count_if(known).alias("dim_rows"),
                F.count_if(known & F.col(key).isNull()).alias("dim_nulls"),
            )
            # A key has one row, so only a null key can make a dimension row surplus.
            return measures.select(quality.not_in_violations().alias(name), F.col("dim_nulls").alias("q7"))

        counts = quality.combined_counts(
            self._line_counts.current(tag), orphans(self._customers, "customer_id", "q5"), orphans(self._products, "stock_code", "q6").drop("q7")
        )
        self.wh.write(quality.stamp_report(quality.report_rows(counts), landed_at), jobs.QUALITY_LOG, tag)

    def _on_raw(self, batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        per_line = null_nans(batch).groupBy("src_file", *DATA_COLUMNS).agg(
            F.count(F.lit(1)).alias("_k"), F.max("received_at").alias("_at")
        )

        def weighted(cond: Column) -> Column:
            return F.coalesce(F.sum(F.when(cond, F.col("_k"))), F.lit(0)).cast("bigint")

        # One pass over the lines counts everything per file; the profile adds up the files.
        per_file = per_line.groupBy("src_file").agg(
            F.max("_at").alias("received_at"),
            F.sum("_k").cast("bigint").alias("rows"),
            (F.sum("_k") - F.count(F.lit(1))).cast("bigint").alias("surplus_copies"),
            weighted(F.col("CustomerID").isNull()).alias("no_customer"),
            weighted(F.col("Quantity").isNull() | (F.col("Quantity") <= 0)).alias("bad_quantity"),
            weighted(F.col("UnitPrice").isNull() | (F.col("UnitPrice") <= 0)).alias("bad_price"),
            weighted(is_cancellation("InvoiceNo")).alias("cancelled"),
            *[weighted(F.col(c).isNull()).alias(f"null_{c}") for c in DATA_COLUMNS],
            weighted(F.col("Quantity") <= 0).alias("quantity_non_positive"),
            weighted(F.col("UnitPrice") <= 0).alias("price_non_positive"),
        ).persist()
        try:
            self._receipts.add(per_file, tag)
            self._profile.add(self._profile.merge(per_file.withColumn("cancelled_lines", F.col("cancelled"))), tag)
        finally:
            per_file.unpersist()

    # -- queries -------------------------------------------------------------
    def _line_state(self, raw: DataFrame) -> DataFrame:
        """Per distinct line: its first place in the feed, its first micro-batch, and its last one with the landing time.

        ``current_timestamp()`` is the batch's timestamp in a streaming query,
        restored from the offset log when a batch is re-run, so "new in this
        batch" is decided the same way on every attempt.
        """
        stamped = raw.withColumn("_batch", F.current_timestamp())
        return stamped.groupBy(*DATA_COLUMNS).agg(
            F.min("_batch").alias("_first_batch"),
            F.max(F.struct(F.col("_batch").alias("batch"), "received_at")).alias("_last"),
            F.min(F.struct(*POSITION_COLUMNS)).alias("_first_place"),
        )

    def _start(self, name: str, df: DataFrame, mode: str, handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
        """Start one query with two state partitions per core, or fewer where the session has fewer shuffle partitions.

        Every batch opens and saves each state partition, however few lines it brings. A query takes the number
        at its first start and keeps it in its checkpoint.
        """
        before = self.spark.conf.get(SHUFFLE_PARTITIONS)
        self.spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), 2 * self.spark.sparkContext.defaultParallelism))
        try:
            return (
                df.writeStream.queryName(name)
                .outputMode(mode)
                .option("checkpointLocation", f"{self.checkpoints}/{name}")
                .foreachBatch(handler)
                .start()
            )
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS, before)

    def start(self, raw_counters: bool = True) -> FeedStreams:
        """Start loading; without ``raw_counters`` no profile and file receipts are kept.

        A session that does not say how to keep stream state gets the settings that keep it on disk.
        """
        set_where_missing(self.spark, STREAM_STATE_CONF)
        raw = read_landing(self.spark, self.landing, self.max_files)
        self.queries = [self._start("lines", self._line_state(null_nans(raw)), "update", self._on_lines)]
        if raw_counters:
            self.queries.append(self._start("raw_counters", raw, "append", self._on_raw))
        return self

    def process_available(self) -> None:
        """Block until every query has processed all files landed so far."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self.queries = []

    # -- current results -------------------------------------------------------
    def dedup_lines(self) -> DataFrame:
        """Every distinct line seen so far (NaN read as NULL)."""
        return self._lines.current().where("is_new").select(*DATA_COLUMNS)

    def fact_sales(self) -> DataFrame:
        return self._facts.current()

    def dim_customers(self) -> DataFrame:
        return self._customers.current().where("first is not null").select("customer_id", "first.country")

    def dim_products(self) -> DataFrame:
        """First-seen price and description, a missing description filled from the counts."""
        winners = self._descriptions.current().groupBy("StockCode").agg(
            F.min(F.struct((-F.col("lines")).alias("_neg"), F.col("Description").alias("_v"))).alias("_w")
        ).select(F.col("StockCode").alias("stock_code"), F.col("_w._v").alias("_fill"))
        return self._products.current().where("first is not null").join(winners, "stock_code", "left").select(
            "stock_code", F.coalesce("first.description", "_fill").alias("description"), "first.unit_price"
        )

    def sales_by_month(self) -> DataFrame:
        return self._months.current().select(
            "month", "num_sales", "total_items", money(F.col("revenue")).alias("total_revenue")
        )

    def sales_by_country(self) -> DataFrame:
        """Per-customer totals under each customer's first-seen country."""
        known = self._customers.current().where("first is not null")
        return known.groupBy(F.col("first.country").alias("country")).agg(
            F.sum("num_sales").cast("bigint").alias("num_sales"),
            F.sum("total_items").cast("bigint").alias("total_items"),
            money(F.sum("revenue")).alias("total_revenue"),
        )

    def quality_checks(self) -> DataFrame:
        """The check rows that these streams logged, seven per batch; earlier history is left out."""
        batches = [path for tag, path in self.wh.committed(jobs.QUALITY_LOG) if tag.isdigit()]
        if not batches:
            return self.spark.createDataFrame([], QUALITY_LOG_SCHEMA)
        return self.spark.read.schema(QUALITY_LOG_SCHEMA).parquet(*batches)

    def raw_profile(self) -> DataFrame:
        """The raw-feed profile over every landed row, as (measure, value)."""
        counts = self._profile.current()
        distinct = self._line_counts.current()
        union = counts.select(*_PROFILE_MEASURES, F.lit(None).cast("bigint").alias("distinct_lines")).unionByName(
            distinct.select(*[F.lit(None).cast("bigint").alias(m) for m in _PROFILE_MEASURES], "distinct_lines")
        )
        row = union.agg(*[F.coalesce(F.max(m), F.lit(0)).alias(m) for m in [*_PROFILE_MEASURES, "distinct_lines"]])
        names = (
            ["rows", "columns"]
            + [f"null_{c}" for c in DATA_COLUMNS]
            + ["quantity_non_positive", "price_non_positive", "repeats", "cancelled_lines"]
        )
        values = {
            "columns": F.lit(len(DATA_COLUMNS)),
            "repeats": F.col("rows") - F.col("distinct_lines"),
        }
        return row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(n).alias("measure"), values.get(n, F.col(n)).cast("bigint").alias("value"))
                        for n in names
                    ]
                )
            ).alias("_m")
        ).select("_m.*")

    def file_receipts(self) -> DataFrame:
        return self._receipts.current()
