"""What keeps the work of one task small."""

import re

from tests.test_streaming import FIRST
from tillbook.schema import RAW_SCHEMA
from tillbook.sources.retail import read_retail_raw

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_invoice_lines_are_read_in_small_splits_unless_the_session_has_its_own(spark, scratch):
    before = spark.conf.get(SPLIT, None)
    spark.createDataFrame(FIRST, RAW_SCHEMA).write.parquet(f"{scratch}/retail_raw.parquet")
    try:
        spark.conf.unset(SPLIT)
        assert read_retail_raw(spark, scratch).count() == len(FIRST)
        assert spark.conf.get(SPLIT) == "16m"
        spark.conf.set(SPLIT, "3m")
        read_retail_raw(spark, scratch)
        assert spark.conf.get(SPLIT) == "3m"
    finally:
        spark.conf.unset(SPLIT) if before is None else spark.conf.set(SPLIT, before)
