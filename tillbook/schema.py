"""Column names, Spark schemas and fixed texts of the sales warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight data columns of an invoice line, in file order.
DATA_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Where a line came from; (src_file, src_line) is feed order ("first seen").
POSITION_COLUMNS = ["src_file", "src_line"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Clean lines: typed date, customer label as text, position kept.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Stored beside the clean lines: what cleaning changed in a line, so that a later load can tell
# whether a new line repeats it.
STORED_CLEAN_SCHEMA = T.StructType(
    [
        *CLEAN_SCHEMA.fields,
        T.StructField("customer_number", T.DoubleType()),
        T.StructField("no_description", T.BooleanType()),
    ]
)

# Star schema: fact column <- clean column.
FACT_MAPPING = [
    ("invoice_no", "InvoiceNo"),
    ("invoice_date", "InvoiceDate"),
    ("customer_id", "CustomerID"),
    ("stock_code", "StockCode"),
    ("quantity", "Quantity"),
    ("unit_price", "UnitPrice"),
]
FACT_COLUMNS = [new for new, _ in FACT_MAPPING]

# Header line of a shop export file.
CSV_HEADER = ",".join(DATA_COLUMNS)

# Text that a shop export writes for a missing value (the empty field too).
MISSING_TOKENS = ["", "NA", "N/A", "nan", "NaN", "NULL", "None", "#N/A"]

# Timestamp pattern of InvoiceDate in the feed and in exports.
INVOICE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The seven warehouse checks, in their fixed order, with their logged names.
CHECK_NAMES = [
    (1, "Missing customer_id in fact_sales"),
    (2, "Missing stock_code in fact_sales"),
    (3, "Quantity zero or negative"),
    (4, "Price zero or negative"),
    (5, "Sales linked to unknown customer"),
    (6, "Sales linked to unknown product"),
    (7, "Duplicate customers in dim_customers"),
]

QUALITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("check_no", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("all_passed", T.BooleanType()),
    ]
)

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("transformations", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)
