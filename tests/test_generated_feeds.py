"""Generated dirty feeds: the Spark queries equal their SQL statements on every one.

The feeds are made up by Hypothesis from small value pools, so repeats,
re-landed copies, NaN next to NULL, ties in the most frequent description and
half-cent revenues are common.
"""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tillbook.plans import duckdb_sql
from tillbook.plans import queries as q

NAN = float("nan")
ARROW_SCHEMA = pa.schema(
    [
        ("InvoiceNo", pa.string()),
        ("StockCode", pa.string()),
        ("Description", pa.string()),
        ("Quantity", pa.int64()),
        ("InvoiceDate", pa.string()),
        ("UnitPrice", pa.float64()),
        ("CustomerID", pa.float64()),
        ("Country", pa.string()),
        ("src_file", pa.string()),
        ("src_line", pa.int64()),
        ("received_at", pa.timestamp("us")),
    ]
)

line = st.fixed_dictionaries(
    {
        "InvoiceNo": st.sampled_from(["100", "101", "C102", "c103"]),
        "StockCode": st.sampled_from(["A1", "B2", "b2"]),
        "Description": st.sampled_from([None, "MUG", "mug", "MUG ", "TIN, BIG", 'SAY "HI"']),
        "Quantity": st.sampled_from([None, -2, 0, 1, 3]),
        "InvoiceDate": st.sampled_from(["2023-01-31 23:59:00", "2023-02-01 00:00:00"]),
        "UnitPrice": st.sampled_from([None, NAN, -1.0, 0.0, 0.001, 1.005, 2.5]),
        "CustomerID": st.sampled_from([None, NAN, 10001.0, 12346.0]),
        "Country": st.sampled_from(["France", "FRANCE", "Germany "]),
        "relanded": st.booleans(),
        "repeated": st.booleans(),
    }
)

QUERIES = [
    "dedup_exact",
    "cleaning_receipt",
    "clean_feed",
    "dim_customers",
    "dim_products",
    "explore_raw_profile",
    "profile_head",
    "impute_group_mode",
    "match_returns",
    "customer_country_history",
    "customer_segments",
]


def _write_feed(lines: list[dict]) -> str:
    rows = []
    for i, item in enumerate(lines):
        data = {k: v for k, v in item.items() if k not in ("relanded", "repeated")}
        src = "exports/2023-02-01/s%d.csv" % (i % 2)
        base = {**data, "src_file": src, "src_line": 2 * i + 2, "received_at": datetime(2023, 2, 2, 2, i % 2)}
        rows.append(base)
        if item["repeated"]:
            rows.append({**base, "src_line": 2 * i + 3})
        if item["relanded"]:
            rows.append(dict(base))
    folder = tempfile.mkdtemp(prefix="tillbook-feed-")
    table = pa.Table.from_pylist(rows, schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, "retail_raw.parquet"))
    return folder


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_generated_feed(spark, lines):
    folder = _write_feed(lines)
    for name in QUERIES:
        try:
            assert_same_rows(getattr(q, name)(spark, folder), folder, duckdb_sql.BY_QUERY[name])
        except AssertionError as err:
            raise AssertionError(f"{name}: {err}") from err


@pytest.mark.parametrize("name", QUERIES)
def test_queries_listed_have_sql(name):
    assert name in duckdb_sql.BY_QUERY
