"""Every query with a SQL statement of its result matches DuckDB row for row."""

import os

import pytest

from tests.compare import assert_same_rows
from tillbook.plans import duckdb_sql
from tillbook.plans import queries as q

# Queries whose rules are most sensitive to NULLs, repeats and repeated keys.
EDGE_QUERIES = [
    "dedup_exact",
    "clean_feed",
    "cleaning_receipt",
    "impute_group_mode",
    "dim_customers",
    "dim_products",
    "explore_raw_profile",
    "profile_head",
    "rejected_lines",
    "match_returns",
    "customer_country_history",
    "customer_segments",
]


@pytest.mark.parametrize("name", EDGE_QUERIES)
def test_odd_rows(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(getattr(q, name)(spark, data_dir), data_dir, duckdb_sql.BY_QUERY[name])
