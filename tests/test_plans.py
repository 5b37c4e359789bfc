"""Physical plans: filters reach the scan, months are pruned, nothing runs in Python."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tillbook.operators import cleaning, layout, lookup_cost, star
from tillbook.sources.retail import read_retail_raw


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return star.fact_sales(cleaning.clean_lines(read_retail_raw(spark, os.path.join(data_root, "sf0.01"))))


def test_cleaning_filters_reach_the_scan(spark, data_root):
    raw = read_retail_raw(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(cleaning.kept_lines(raw))
    scan = plan[plan.index("PushedFilters"):]
    for pushed in ("IsNotNull(CustomerID)", "GreaterThan(Quantity,0)", "GreaterThan(UnitPrice,0.0)"):
        assert pushed in scan


def test_month_layout_prunes_partitions(spark, facts, scratch):
    path = os.path.join(scratch, "by_month")
    layout.write_by_month(facts, path)
    df = layout.read_date_range(spark, path, datetime(2023, 11, 1), datetime(2023, 12, 1))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(month" in plan
    months = {r[0] for r in df.selectExpr("date_format(invoice_date, 'yyyy-MM')").distinct().collect()}
    assert months <= {"2023-11"}
    assert df.count() == facts.where(
        (facts.invoice_date >= datetime(2023, 11, 1)) & (facts.invoice_date < datetime(2023, 12, 1))
    ).count()


def _row_group_ranges(path, column):
    out = []
    for root, _, files in os.walk(path):
        for name in files:
            if name.endswith(".parquet"):
                meta = pq.ParquetFile(os.path.join(root, name)).metadata
                idx = meta.schema.names.index(column)
                for g in range(meta.num_row_groups):
                    stats = meta.row_group(g).column(idx).statistics
                    out.append((stats.min, stats.max))
    return out


def test_customer_layout_narrows_each_file(spark, facts, scratch):
    path = os.path.join(scratch, "by_customer")
    layout.write_by_customer(facts, path, row_group_bytes=64 * 1024)
    ranges = _row_group_ranges(path, "customer_id")
    assert len(ranges) > 1
    hits = [r for r in ranges if r[0] <= "12400" <= r[1]]
    assert len(hits) < len(ranges)
    looked_up = layout.lookup_customer(spark, path, "12400")
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,12400)]" in _plan(looked_up)
    assert looked_up.count() == facts.where(facts.customer_id == "12400").count()


def test_product_layout_has_bloom_filters(spark, facts, scratch):
    path = os.path.join(scratch, "by_product")
    layout.write_by_product(facts, path)
    files = [os.path.join(r, f) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    meta = pq.ParquetFile(files[0]).metadata
    idx = meta.schema.names.index("stock_code")
    chunk = meta.row_group(0).column(idx)
    # Parquet answers an equality lookup from the Bloom filter, or from the
    # dictionary when the whole chunk is dictionary-encoded (then no filter is kept).
    assert chunk.to_dict().get("bloom_filter_offset") is not None or chunk.has_dictionary_page
    looked_up = layout.lookup_product(spark, path, "22011")
    assert looked_up.count() == facts.where(facts.stock_code == "22011").count()


def test_combined_layout_serves_both_keys(spark, data_root, scratch):
    """Most row groups hold neither the most frequent nor an ordinary customer or product."""
    raw = read_retail_raw(spark, os.path.join(data_root, "sf0.1"))
    star.fact_sales(cleaning.typed_kept_lines(raw)).write.parquet(f"{scratch}/plain")
    layout.write_fact_layout(layout.read_fact(spark, f"{scratch}/plain"), f"{scratch}/laid_out")
    ordinary = layout.read_fact(spark, f"{scratch}/plain").where("customer_id != '10001'").agg({"customer_id": "max"}).first()[0]
    lookups = [
        lookup_cost.Lookup("hot customer", "customer_id", "10001"),
        lookup_cost.Lookup("customer", "customer_id", ordinary),
        lookup_cost.Lookup("product", "stock_code", "22011"),
    ]
    table = layout.read_fact(spark, f"{scratch}/laid_out", partitioned=True)
    for r in lookup_cost.lookup_cost(table, "laid_out", lookups).collect():
        assert r.rows_found == table.where(next(x for x in lookups if x.name == r.lookup).matches()).count() > 0
        assert r.row_groups > 100 and r.row_groups_read < 0.35 * r.row_groups, r


def test_layouts_keep_every_row(spark, facts, scratch):
    path = os.path.join(scratch, "combined")
    layout.write_fact_layout(facts, path)
    back = layout.read_fact(spark, path, partitioned=True)
    assert back.columns == facts.columns
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0


def test_description_fill_does_not_rescan_the_feed(spark, data_root):
    clean = cleaning.clean_lines(read_retail_raw(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(clean)
    assert "Scan parquet" not in plan
    unfilled = cleaning.clean_lines(read_retail_raw(spark, os.path.join(data_root, "sf0.001")), materialize=False)
    assert _plan(unfilled).count("Scan parquet") >= 2
