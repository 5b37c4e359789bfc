"""Date ranges put together from totals of whole periods."""

import os
from datetime import datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st

from tillbook.operators import cleaning, star
from tillbook.operators.calendar import SALE, DateRange, Span, sales_at_range_ends, split_range
from tillbook.plans import jobs
from tillbook.sources.retail import read_retail_raw
from tillbook.sources.warehouse import Warehouse

moments = st.datetimes(datetime(2019, 12, 1), datetime(2025, 2, 1)) | st.dates(datetime(2019, 12, 1).date(), datetime(2025, 2, 1).date()).map(
    lambda d: datetime(d.year, d.month, d.day)
)


@given(moments, moments)
def test_spans_cover_a_range_without_gaps(start, end):
    spans = split_range(start, end)
    if start >= end:
        assert spans == []
        return
    assert spans[0].start == start and spans[-1].end == end
    assert all(a.end == b.start for a, b in zip(spans, spans[1:]))
    for span in spans:
        if span.level == SALE:
            assert span.start.date() == (span.end - timedelta(microseconds=1)).date()
        else:
            assert span.start.time() == span.end.time() == datetime.min.time()
    assert len(spans) <= 7


def test_whole_years_need_one_span():
    assert split_range(datetime(2020, 1, 1), datetime(2023, 1, 1)) == [Span("year", datetime(2020, 1, 1), datetime(2023, 1, 1))]


def test_only_months_with_parts_of_days_are_read(spark, data_root, scratch):
    wh = Warehouse(spark, scratch)
    lines = cleaning.typed_kept_lines(read_retail_raw(spark, os.path.join(data_root, "sf0.001")))
    jobs.write_facts(wh, star.fact_sales(lines), "a")
    fact = wh.read(jobs.FACT_SALES)
    whole = DateRange("whole days", datetime(2022, 2, 3), datetime(2023, 9, 5))
    assert sales_at_range_ends(fact, [whole]) is None
    cut = sales_at_range_ends(fact, [whole._replace(end=datetime(2023, 9, 5, 12))])
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2023-09" in plan
