"""The seven checks on a small broken warehouse, including the NOT IN corner cases."""

import pytest

from tillbook.operators import quality

FACT_SCHEMA = "customer_id string, stock_code string, quantity bigint, unit_price double"
FACTS = [
    ("1", "A", 1, 1.0),
    (None, "A", 0, 1.0),
    ("2", None, -1, 0.0),
    ("9", "B", None, None),
    ("9", "Z", 1, 1.0),
]


def _counts(spark, facts, customers, products):
    fact = spark.createDataFrame(facts, FACT_SCHEMA)
    dim_c = spark.createDataFrame([(k, "X") for k in customers], "customer_id string, country string")
    dim_p = spark.createDataFrame([(k,) for k in products], "stock_code string")
    row = quality.check_counts(fact, dim_c, dim_p).first()
    return [row[f"q{n}"] for n in range(1, 8)], row.total_rows


@pytest.mark.parametrize(
    "facts, customers, products, expected",
    [
        (FACTS, ["1", "1", "2"], ["A", "B"], [1, 1, 2, 1, 2, 1, 1]),
        (FACTS, ["1", "1", "2", None], ["A", "B", None], [1, 1, 2, 1, 0, 0, 2]),
        (FACTS, [], [], [1, 1, 2, 1, 5, 5, 0]),
        ([], [], [], [0, 0, 0, 0, 0, 0, 0]),
    ],
)
def test_violations(spark, facts, customers, products, expected):
    counts, total = _counts(spark, facts, customers, products)
    assert counts == expected
    assert total == len(facts)


def test_report_status_and_verdict(spark):
    fact = spark.createDataFrame(FACTS, FACT_SCHEMA)
    dim_c = spark.createDataFrame([("1", "X"), ("1", "Y"), ("2", "Z")], "customer_id string, country string")
    dim_p = spark.createDataFrame([("A",), ("B",)], "stock_code string")
    rows = quality.quality_report(fact, dim_c, dim_p).orderBy("check_no").collect()
    assert [r.check_no for r in rows] == list(range(1, 8))
    assert rows[2].status == "Fail (2 rows affected)"
    assert all(r.total_rows == 5 and r.all_passed is False for r in rows)
    clean = quality.quality_report(
        spark.createDataFrame([("1", "A", 1, 1.0)], FACT_SCHEMA), dim_c.limit(1), dim_p
    ).collect()
    assert all(r.status == "Pass" and r.all_passed for r in clean)


def test_failure_history_counts_repeated_runs_once(spark):
    log = spark.createDataFrame(
        [
            ("2023-01-01 02:00:00", 2, "Missing stock_code in fact_sales", 3),
            ("2023-01-01 02:00:00", 2, "Missing stock_code in fact_sales", 3),
            ("2023-01-02 02:00:00", 2, "Missing stock_code in fact_sales", 0),
            ("2023-01-03 02:00:00", 2, "Missing stock_code in fact_sales", 5),
        ],
        "run_ts string, check_no int, check_name string, bad_rows bigint",
    ).selectExpr("cast(run_ts as timestamp_ntz) as run_ts", "check_no", "check_name", "bad_rows")
    row = quality.quality_failure_history(log).first()
    assert (row.runs, row.failed_runs, row.max_bad_rows) == (3, 2, 5)
    assert str(row.last_failure) == "2023-01-03 02:00:00"
