"""Stored data that lookups read, by layout."""

import os

from pyspark.sql import functions as F

from tillbook.operators import layout, lookup_cost
from tillbook.plans import queries as q


def test_both_layouts_find_the_same_rows(spark, data_root):
    rows = q.layout_lookup_cost(spark, os.path.join(data_root, "sf0.001")).collect()
    cost = {(r.lookup, r.layout): r for r in rows}
    assert len(cost) == len(rows) == 6
    for (lookup, kind), r in cost.items():
        assert r.rows_found == cost[lookup, "plain"].rows_found > 0
        assert 1 <= r.row_groups_read <= r.row_groups
        assert 0 < r.bytes_read <= r.bytes
        assert (r.row_groups, r.bytes) == (cost["month", kind].row_groups, cost["month", kind].bytes)
    assert cost["month", "laid_out"].bytes_read < cost["month", "laid_out"].bytes


def test_statistics_rule_out_other_keys(spark, scratch):
    fact = spark.range(1000).select(
        F.lit("1").alias("invoice_no"), F.lit("2023-01-01").cast("timestamp_ntz").alias("invoice_date"),
        F.format_string("%04d", "id").alias("customer_id"), F.lit("A").alias("stock_code"), F.lit(1).cast("long").alias("quantity"), F.lit(1.0).alias("unit_price"),
    )
    fact.repartitionByRange(4, "customer_id").write.parquet(f"{scratch}/facts")
    lookups = [lookup_cost.Lookup("one", "customer_id", "0001"), lookup_cost.Lookup("none", "customer_id", "9"), lookup_cost.Lookup("all", "stock_code", "A")]
    cost = {r.lookup: r for r in lookup_cost.lookup_cost(layout.read_fact(spark, f"{scratch}/facts"), "by_customer", lookups).collect()}
    assert [(cost[k].rows_found, cost[k].row_groups_read, cost[k].row_groups) for k in ("one", "none", "all")] == [(1, 1, 4), (0, 0, 4), (1000, 4, 4)]
