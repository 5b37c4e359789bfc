"""CSV round trips, results independent of partitioning, and sketch accuracy."""

import csv
import os

from tillbook.operators import approx, cleaning, star
from tillbook.schema import DATA_COLUMNS
from tillbook.sources.retail import raw_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        clean = cleaning.clean_lines(raw_lines(spark, data_dir).repartition(int(n) + 2))
        results.append((_rows(star.dim_customers(clean)), _rows(star.dim_products(clean))))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_dimension_keys_are_unique(spark, data_root):
    clean = cleaning.clean_lines(raw_lines(spark, os.path.join(data_root, "odd")))
    for dim, key in ((star.dim_customers(clean), "customer_id"), (star.dim_products(clean), "stock_code")):
        assert dim.count() == dim.select(key).distinct().count()


def test_sketches_within_bounds(spark, data_root):
    raw = raw_lines(spark, os.path.join(data_root, "sf0.01"))
    kept = cleaning.kept_lines(raw)
    estimate = approx.approx_dimension_sizes(kept).first()
    exact_c = kept.select("CustomerID").distinct().count()
    exact_p = kept.select("StockCode").distinct().count()
    assert abs(estimate.customers - exact_c) <= 0.05 * exact_c
    assert abs(estimate.products - exact_p) <= 0.05 * exact_p
    share = approx.approx_repeat_share(raw.select(*DATA_COLUMNS)).first()
    exact_lines = raw.select(*DATA_COLUMNS).distinct().count()
    assert share.rows == raw.count()
    assert abs(share.distinct_lines - exact_lines) <= 0.02 * exact_lines
    assert abs(share.repeat_share - (1 - share.distinct_lines / share.rows)) < 1e-12
