"""A 16-line export aimed at the cleaning rules, read from real CSV files.

The invoice lines are made up for the test; each exercises one rule
(parsed-number repeats, quoting, missing-value tokens, ties in the
description fill, bad dates on dropped lines, NaN prices, a lower-case
cancellation prefix, a line without a product code).
"""

import os

import pytest

from tillbook.operators import cleaning

EDGE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
100001,A1,RED MUG,6,2010-12-01 08:26:00,2.50,17850.0,United Kingdom
100001,A1,RED MUG,6,2010-12-01 08:26:00,2.5,17850,United Kingdom
100001,A1,,6,2010-12-01 08:26:00,2.50,17850.0,United Kingdom
100002,B2,"TIN, LARGE",2,2010-12-31 23:59:00,4.00,12583.0,France
100003,B2,"7"" TIN",1,2011-01-01 00:00:00,5.00,12583.0,Belgium
100003,B2,NA,3,2011-01-01 00:00:00,5.00,12583.0,Belgium
100004,C3,,10,2011-01-05 10:00:00,0.001,13047.0,Germany
100005,C3,LAMP,1,2011-01-06 09:00:00,9.99,,Germany
100005,C3,LAMP,1,2011-01-06 09:00:00,9.99,,Germany
C100006,A1,RED MUG,-2,2011-01-07 09:00:00,2.50,17850.0,United Kingdom
c100007,A1,RED MUG,0,not a date,2.50,17850.0,United Kingdom
100008,A1,RED MUG,1,2011-01-08 09:00:00,0.0,17850.0,United Kingdom
100009,A1,RED MUG,,2011-01-09 09:00:00,2.50,17850.0,United Kingdom
100010,A1,RED MUG,1,2011-01-10 09:00:00,NaN,17850.0,United Kingdom
C100011,A1,RED MUG,4,2011-02-01 12:00:00,3.00,13047.0,Germany
100012,,MYSTERY,1,2011-02-02 12:00:00,1.00,13047.0,Germany
"""


def test_bad_date_on_kept_line_fails(spark):
    rows = [("1", "A", "X", 1, "31/01/2023 10:15", 1.0, 5.0, "UK", "f", 2)]
    cols = "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, " \
        "UnitPrice double, CustomerID double, Country string, src_file string, src_line bigint"
    with pytest.raises(Exception):
        cleaning.clean_lines(spark.createDataFrame(rows, cols)).collect()
