"""The streaming load on small landings built here, against the batch operators.

The invoice lines are made up for the test. The second landing brings a file
that sorts before the first one in feed order, so it changes a customer's
first-seen country; it also repeats a line of the first landing and carries
NaN and NULL defects. The streams are stopped and restarted between landings.
"""

import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from tillbook.operators import cleaning, profiling, star
from tillbook.plans import jobs
from tillbook.schema import DATA_COLUMNS, QUALITY_LOG_SCHEMA, RAW_SCHEMA
from tillbook.session import STREAM_STATE_CONF
from tillbook.sources.retail import null_nans
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.feed import FeedStreams

NAN = float("nan")
T1 = datetime(2023, 3, 2, 2, 0)
T2 = datetime(2023, 3, 9, 2, 0)

FIRST = [
    ("1001", "A1", "RED MUG", 2, "2023-03-01 10:00:00", 2.5, 17850.0, "France", "exports/2023-03-01/s0.csv", 2, T1),
    ("1001", "A1", "RED MUG", 2, "2023-03-01 10:00:00", 2.5, 17850.0, "France", "exports/2023-03-01/s0.csv", 3, T1),
    ("1002", "B2", None, 1, "2023-03-01 11:00:00", 4.0, 12583.0, "Belgium", "exports/2023-03-01/s0.csv", 4, T1),
    ("1003", "B2", "TIN", 3, "2023-03-01 12:00:00", 4.0, NAN, "Belgium", "exports/2023-03-01/s0.csv", 5, T1),
    ("C1004", "A1", "RED MUG", -1, "2023-03-01 13:00:00", 2.5, 17850.0, "France", "exports/2023-03-01/s0.csv", 6, T1),
]
SECOND = [
    ("0999", "A1", "RED MUG", 5, "2023-02-27 09:00:00", 2.0, 17850.0, "Germany", "exports/2023-02-27/s0.csv", 2, T2),
    ("1001", "A1", "RED MUG", 2, "2023-03-01 10:00:00", 2.5, 17850.0, "France", "exports/2023-02-27/s0.csv", 3, T2),
    ("0998", "B2", "TIN", 1, "2023-02-27 09:30:00", NAN, 12583.0, "Belgium", "exports/2023-02-27/s0.csv", 4, T2),
    ("0997", "B2", "TIN", 2, "2023-02-27 09:40:00", 3.0, 12583.0, "Belgium", "exports/2023-02-27/s0.csv", 5, T2),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    landing = os.path.join(root, "landing")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    history = [(datetime(2023, 1, 1), 1, "Missing customer_id in fact_sales", 0, "Pass", 10, True)]
    jobs.seed_history(wh, jobs.QUALITY_LOG, spark.createDataFrame(history, QUALITY_LOG_SCHEMA))
    checkpoints = os.path.join(root, "checkpoints")
    pattern = os.path.join(landing, "round-*")
    spark.createDataFrame(FIRST, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "round-1"))
    streams = FeedStreams(spark, pattern, wh, checkpoints, max_files_per_trigger=1).start()
    streams.process_available()
    streams.stop()
    spark.createDataFrame(SECOND, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "round-2"))
    streams = FeedStreams(spark, pattern, wh, checkpoints, max_files_per_trigger=1).start()
    streams.process_available()
    streams.stop()
    everything = spark.createDataFrame(FIRST + SECOND, RAW_SCHEMA)
    return streams, everything


def test_facts_and_lines_match_batch(run):
    streams, raw = run
    clean = cleaning.clean_lines(raw)
    assert _rows(streams.fact_sales()) == _rows(star.fact_sales(clean))
    distinct = cleaning.dedup_exact(null_nans(raw)).select(*DATA_COLUMNS)
    assert _rows(streams.dedup_lines()) == _rows(distinct)


def test_profile_and_receipts(run):
    streams, raw = run
    assert _rows(streams.raw_profile()) == _rows(profiling.explore_raw_profile(null_nans(raw)))
    receipts = {r.src_file: r for r in streams.file_receipts().collect()}
    first = receipts["exports/2023-03-01/s0.csv"]
    assert (first.rows, first.surplus_copies, first.no_customer, first.bad_quantity, first.cancelled) == (5, 1, 1, 1, 1)
    second = receipts["exports/2023-02-27/s0.csv"]
    assert (second.rows, second.bad_price, second.received_at) == (4, 1, T2)


def test_checks_are_logged_once_per_batch(run):
    streams, raw = run
    rows = sorted((r.run_ts, r.check_no, r.bad_rows, r.total_rows, r.all_passed) for r in streams.quality_checks().collect())
    assert rows == [(at, no, 0, total, True) for at, total in ((T1, 2), (T2, 4)) for no in range(1, 8)]
    assert jobs.quality_log(streams.wh).count() == 15


def test_a_late_dimension_row_takes_a_violation_back(spark, scratch):
    """The sales of two batches are made up; the customer's attributes come with the second."""
    streams = FeedStreams(spark, scratch, Warehouse(spark, scratch), scratch)
    landed = spark.createDataFrame([(T1,)], "received_at timestamp_ntz")
    first = "struct('f' AS src_file, 1L AS src_line, 'France' AS country)"
    other = f"SELECT '1' AS customer_id, {first} AS first, 5L AS num_sales, 5L AS total_items, 1.0 AS revenue"
    batches = [f"{other} UNION ALL SELECT '2', null, 3L, 3L, 1.0", f"SELECT '2' AS customer_id, {first} AS first, 0L AS num_sales, 0L AS total_items, 0.0 AS revenue"]
    found = []
    for i, batch in enumerate(batches):
        tag = f"{i:012d}"
        streams._customers.add(spark.sql(batch), tag)
        streams._line_counts.add(spark.sql("SELECT 8L AS distinct_lines, 8L AS total_rows, 0L AS q1, 0L AS q2, 0L AS q3, 0L AS q4"), tag)
        streams._log_checks(landed, tag)
        rows = spark.read.parquet(streams.wh.version_path(jobs.QUALITY_LOG, tag)).where("bad_rows > 0").collect()
        found.append([(r.check_no, r.status, r.all_passed) for r in rows])
    assert found == [[(5, "Fail (3 rows affected)", False)], []]


def test_stream_state_is_kept_on_disk_where_the_session_names_no_store(spark, scratch):
    """The landed lines are made up; a session's own choice would stay."""
    before = {key: spark.conf.get(key, None) for key in STREAM_STATE_CONF}
    for key in before:
        spark.conf.unset(key)
    spark.createDataFrame(FIRST, RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    streams = FeedStreams(spark, f"{scratch}/landing", Warehouse(spark, f"{scratch}/warehouse"), f"{scratch}/checkpoints")
    try:
        streams.start(raw_counters=False).process_available()
        state = [p.stateOperators[0].customMetrics for p in streams.queries[0].recentProgress if p.numInputRows]
        assert state and all(metrics["rocksdbPutCount"] > 0 for metrics in state)
    finally:
        streams.stop()
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_a_small_batch_opens_no_more_state_partitions_than_the_cores_need(spark, scratch):
    """The landed lines are made up."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    spark.createDataFrame(FIRST, RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    streams = FeedStreams(spark, f"{scratch}/landing", Warehouse(spark, f"{scratch}/warehouse"), f"{scratch}/checkpoints")
    try:
        streams.start(raw_counters=False).process_available()
        state = [p.stateOperators[0].numShufflePartitions for p in streams.queries[0].recentProgress if p.numInputRows]
        assert state == [2 * spark.sparkContext.defaultParallelism]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        streams.stop()
        spark.conf.set("spark.sql.shuffle.partitions", before)
