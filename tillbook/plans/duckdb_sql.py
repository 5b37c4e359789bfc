"""Each query's result stated as plain SQL over the landed tables (DuckDB dialect).

These are independent, row-at-a-time formulations (window functions and
joins instead of the Spark plans), used to test the Spark queries: run them
in DuckDB with the tables registered as views under their names and compare
row for row. Integer sums are cast back to BIGINT because DuckDB widens them.
"""

from __future__ import annotations

from tillbook.operators.metadata import STAR_LINEAGE

_KEY = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"


def _is_nan(col: str) -> str:
    """NaN test that DuckDB cannot fold away.

    Parquet min/max statistics leave NaN out, and DuckDB uses them to decide
    ``isnan(col)`` (and comparisons it can rewrite to numbers) as always
    false; a substring test on the text form is evaluated row by row.
    """
    return f"contains(CAST({col} AS VARCHAR), 'nan')"


def _nan_null(col: str) -> str:
    return f"CASE WHEN {_is_nan(col)} THEN NULL ELSE {col} END"


# Raw lines with NaN as NULL; the first of every set of equal lines; the kept lines;
# the fill descriptions; the clean lines and the facts.
CLEAN_CTES = f"""
raw AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         {_nan_null("UnitPrice")} AS UnitPrice,
         {_nan_null("CustomerID")} AS CustomerID,
         Country, src_file, src_line, received_at
  FROM retail_raw
),
firsts AS (
  SELECT * EXCLUDE (rn, received_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY src_file, src_line) AS rn FROM raw
  ) WHERE rn = 1
),
kept AS (
  SELECT * FROM firsts WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
modes AS (
  SELECT StockCode, Description AS fill_description FROM (
    SELECT StockCode, Description,
           row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) AS r
    FROM kept WHERE Description IS NOT NULL GROUP BY StockCode, Description
  ) WHERE r = 1
),
clean AS (
  SELECT k.InvoiceNo, k.StockCode, coalesce(k.Description, m.fill_description) AS Description,
         k.Quantity, strptime(k.InvoiceDate, '%Y-%m-%d %H:%M:%S') AS InvoiceDate, k.UnitPrice,
         CAST(CAST(trunc(k.CustomerID) AS BIGINT) AS VARCHAR) AS CustomerID, k.Country,
         k.src_file, k.src_line
  FROM kept k LEFT JOIN modes m ON k.StockCode = m.StockCode
),
fact AS (
  SELECT InvoiceNo AS invoice_no, InvoiceDate AS invoice_date, CustomerID AS customer_id,
         StockCode AS stock_code, Quantity AS quantity, UnitPrice AS unit_price
  FROM clean
),
dim_customers AS (
  SELECT customer_id, country FROM (
    SELECT CustomerID AS customer_id, Country AS country,
           row_number() OVER (PARTITION BY CustomerID ORDER BY src_file, src_line) AS r
    FROM clean
  ) WHERE r = 1
),
dim_products AS (
  SELECT stock_code, description, unit_price FROM (
    SELECT StockCode AS stock_code, Description AS description, UnitPrice AS unit_price,
           row_number() OVER (PARTITION BY StockCode ORDER BY src_file, src_line) AS r
    FROM clean
  ) WHERE r = 1
)"""

# The three summary measures over a fact relation.
_MEASURES = """CAST(count(*) AS BIGINT) AS num_sales,
       CAST(sum(quantity) AS BIGINT) AS total_items,
       CAST(round(sum(CAST(quantity AS DECIMAL(19,0)) * CAST(unit_price AS DECIMAL(18,8))), 2) AS DOUBLE) AS total_revenue"""

SALES_BY_COUNTRY_CTE = f"""
by_country AS (
  SELECT c.country, {_MEASURES}
  FROM fact f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY c.country
),
by_month AS (
  SELECT strftime(invoice_date, '%Y-%m') AS month, {_MEASURES}
  FROM fact GROUP BY 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DEDUP_EXACT = f"""{_with(CLEAN_CTES)}
SELECT {_KEY}, src_file, src_line FROM firsts"""

DROP_MISSING_CUSTOMER = f"""
SELECT * FROM retail_raw WHERE CustomerID IS NOT NULL AND NOT {_is_nan("CustomerID")}"""

FILTER_POSITIVE_QUANTITY = """
SELECT * FROM retail_raw WHERE Quantity > 0"""

FILTER_POSITIVE_PRICE = f"""
SELECT * FROM retail_raw WHERE UnitPrice > 0 AND NOT {_is_nan("UnitPrice")}"""

PARSE_INVOICE_DATE = f"""{_with(CLEAN_CTES)}
SELECT src_file, src_line, InvoiceDate AS invoice_date FROM clean"""

NORMALIZE_CUSTOMER_ID = f"""
SELECT DISTINCT CustomerID, CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS customer_id
FROM retail_raw WHERE CustomerID IS NOT NULL AND NOT {_is_nan("CustomerID")}"""

IMPUTE_GROUP_MODE = f"""{_with(CLEAN_CTES)}
SELECT s.StockCode, m.fill_description
FROM (SELECT DISTINCT StockCode FROM kept) s LEFT JOIN modes m ON s.StockCode IS NOT DISTINCT FROM m.StockCode"""

CLEAN_FEED = f"""{_with(CLEAN_CTES)}
SELECT * FROM clean"""

DIM_CUSTOMERS = f"""{_with(CLEAN_CTES)}
SELECT * FROM dim_customers"""

DIM_PRODUCTS = f"""{_with(CLEAN_CTES)}
SELECT * FROM dim_products"""

FACT_SALES = f"""{_with(CLEAN_CTES)}
SELECT * FROM fact"""

LOAD_STAR_SCHEMA = f"""{_with(CLEAN_CTES)}
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM dim_products
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact"""

SALES_BY_COUNTRY = f"""{_with(CLEAN_CTES, SALES_BY_COUNTRY_CTE)}
SELECT * FROM by_country"""

SALES_BY_MONTH = f"""{_with(CLEAN_CTES, SALES_BY_COUNTRY_CTE)}
SELECT * FROM by_month"""

BUILD_SUMMARY_CACHE = f"""{_with(CLEAN_CTES, SALES_BY_COUNTRY_CTE)}
SELECT 'country' AS summary, country AS group_key, num_sales, total_items, total_revenue FROM by_country
UNION ALL
SELECT 'month', month, num_sales, total_items, total_revenue FROM by_month"""

TABLE_ROW_COUNTS = f"""{_with(CLEAN_CTES, SALES_BY_COUNTRY_CTE)}
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM dim_products
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'cache_sales_by_country', CAST(count(*) AS BIGINT) FROM by_country
UNION ALL SELECT 'cache_sales_by_month', CAST(count(*) AS BIGINT) FROM by_month"""

SUMMARY_RECONCILIATION = f"""{_with(CLEAN_CTES, SALES_BY_COUNTRY_CTE)}
SELECT 'num_sales' AS measure,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_total,
       (SELECT CAST(sum(num_sales) AS BIGINT) FROM by_month) AS by_month,
       (SELECT CAST(sum(num_sales) AS BIGINT) FROM by_country) AS by_country
UNION ALL
SELECT 'total_items',
       (SELECT CAST(sum(quantity) AS BIGINT) FROM fact),
       (SELECT CAST(sum(total_items) AS BIGINT) FROM by_month),
       (SELECT CAST(sum(total_items) AS BIGINT) FROM by_country)"""

CUSTOMER_TOTAL_QUANTITY = f"""{_with(CLEAN_CTES)}
SELECT CAST(sum(quantity) AS BIGINT) AS total_items FROM fact WHERE customer_id = '10001'"""

REVENUE_FOR_DATE_RANGE = f"""{_with(CLEAN_CTES)}
SELECT {_MEASURES} FROM fact
WHERE invoice_date >= TIMESTAMP '2023-11-01 00:00:00' AND invoice_date < TIMESTAMP '2023-12-01 00:00:00'"""

REVENUE_FOR_REPORT_RANGES = f"""{_with(CLEAN_CTES)},
ranges AS (
  SELECT * FROM (VALUES
    ('today', TIMESTAMP '2023-12-10 00:00:00'), ('month_to_date', TIMESTAMP '2023-12-01 00:00:00'),
    ('year_to_date', TIMESTAMP '2023-01-01 00:00:00'), ('last_7_days', TIMESTAMP '2023-12-03 15:30:00'),
    ('last_365_days', TIMESTAMP '2022-12-10 15:30:00')) AS r(range_name, start)
)
SELECT range_name, CAST(count(invoice_date) AS BIGINT) AS num_sales, CAST(sum(quantity) AS BIGINT) AS total_items,
       CAST(round(sum(CAST(quantity AS DECIMAL(19,0)) * CAST(unit_price AS DECIMAL(18,8))), 2) AS DOUBLE) AS total_revenue
FROM ranges LEFT JOIN fact ON invoice_date >= start AND invoice_date < TIMESTAMP '2023-12-10 15:30:00' GROUP BY 1"""

PRODUCT_SALES_LOOKUP = f"""{_with(CLEAN_CTES)}
SELECT {_MEASURES} FROM fact WHERE stock_code = '22011'"""

LAYOUT_BY_CUSTOMER = f"""{_with(CLEAN_CTES)}
SELECT * FROM fact WHERE customer_id = '10001'"""

LAYOUT_BY_PRODUCT = f"""{_with(CLEAN_CTES)}
SELECT * FROM fact WHERE stock_code = '22011'"""

LAYOUT_BY_MONTH = f"""{_with(CLEAN_CTES)}
SELECT * FROM fact
WHERE invoice_date >= TIMESTAMP '2023-11-01 00:00:00' AND invoice_date < TIMESTAMP '2023-12-01 00:00:00'"""

APPLY_FACT_LAYOUT = FACT_SALES

ARCHIVE_SNAPSHOT = f"""{_with(CLEAN_CTES)}
SELECT *, TIMESTAMP '2024-01-01 02:00:00' AS version_ts FROM clean"""

# Clean lines formatted as an export writes them: plain decimal prices, no zone.
CSV_EXPORT_CLEAN = f"""{_with(CLEAN_CTES)}
SELECT InvoiceNo, StockCode, Description, CAST(Quantity AS VARCHAR) AS Quantity,
       strftime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS InvoiceDate,
       regexp_replace(regexp_replace(CAST(CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '\\.$', '') AS UnitPrice,
       CustomerID, Country
FROM clean"""

CSV_READ_CLEAN = f"""{_with(CLEAN_CTES)}
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       row_number() OVER (ORDER BY src_file, src_line) AS line_no
FROM clean"""

PROFILE_SHAPE = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS INTEGER) AS n_cols,
       ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'] AS columns
FROM retail_raw"""

PROFILE_HEAD = f"""
SELECT DISTINCT {_KEY}, src_file, src_line FROM retail_raw ORDER BY src_file, src_line LIMIT 5"""

PROFILE_NULLS = f"""
SELECT column_name, CAST(n_null AS BIGINT) AS n_null FROM (
  SELECT 1 AS o, 'InvoiceNo' AS column_name, count(*) FILTER (WHERE InvoiceNo IS NULL) AS n_null FROM retail_raw
  UNION ALL SELECT 2, 'StockCode', count(*) FILTER (WHERE StockCode IS NULL) FROM retail_raw
  UNION ALL SELECT 3, 'Description', count(*) FILTER (WHERE Description IS NULL) FROM retail_raw
  UNION ALL SELECT 4, 'Quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM retail_raw
  UNION ALL SELECT 5, 'InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM retail_raw
  UNION ALL SELECT 6, 'UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL OR {_is_nan("UnitPrice")}) FROM retail_raw
  UNION ALL SELECT 7, 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL OR {_is_nan("CustomerID")}) FROM retail_raw
  UNION ALL SELECT 8, 'Country', count(*) FILTER (WHERE Country IS NULL) FROM retail_raw
) ORDER BY o"""

PROFILE_NON_POSITIVE = f"""
SELECT CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS quantity_non_positive,
       CAST(count(*) FILTER (WHERE UnitPrice <= 0 AND NOT {_is_nan("UnitPrice")}) AS BIGINT) AS price_non_positive
FROM retail_raw"""

PROFILE_DUPLICATES = f"""{_with(CLEAN_CTES)}
SELECT CAST((SELECT count(*) FROM raw) - (SELECT count(*) FROM firsts) AS BIGINT) AS surplus_copies"""

PROFILE_CANCELLATIONS = """
SELECT CAST(count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS BIGINT) AS cancelled_lines FROM retail_raw"""

EXPLORE_RAW_PROFILE = f"""{_with(CLEAN_CTES)}
SELECT measure, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS measure, count(*) AS value FROM raw
  UNION ALL SELECT 'columns', 8
  UNION ALL SELECT 'null_InvoiceNo', count(*) FILTER (WHERE InvoiceNo IS NULL) FROM raw
  UNION ALL SELECT 'null_StockCode', count(*) FILTER (WHERE StockCode IS NULL) FROM raw
  UNION ALL SELECT 'null_Description', count(*) FILTER (WHERE Description IS NULL) FROM raw
  UNION ALL SELECT 'null_Quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM raw
  UNION ALL SELECT 'null_InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM raw
  UNION ALL SELECT 'null_UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL) FROM raw
  UNION ALL SELECT 'null_CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM raw
  UNION ALL SELECT 'null_Country', count(*) FILTER (WHERE Country IS NULL) FROM raw
  UNION ALL SELECT 'quantity_non_positive', count(*) FILTER (WHERE Quantity <= 0) FROM raw
  UNION ALL SELECT 'price_non_positive', count(*) FILTER (WHERE UnitPrice <= 0) FROM raw
  UNION ALL SELECT 'repeats', (SELECT count(*) FROM raw) - (SELECT count(*) FROM firsts)
  UNION ALL SELECT 'cancelled_lines', count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) FROM raw
)"""

CLEANING_RECEIPT = f"""{_with(CLEAN_CTES)}
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 0 AS step_no, 'start' AS step, count(*) AS n_rows FROM raw
  UNION ALL SELECT 1, 'after_repeats', count(*) FROM firsts
  UNION ALL SELECT 2, 'after_missing_customer', count(*) FROM firsts WHERE CustomerID IS NOT NULL
  UNION ALL SELECT 3, 'after_quantity', count(*) FROM firsts WHERE CustomerID IS NOT NULL AND Quantity > 0
  UNION ALL SELECT 4, 'after_price', count(*) FROM kept
  UNION ALL SELECT 5, 'descriptions_missing', count(*) FROM clean WHERE Description IS NULL
)"""

# The seven checks over a warehouse given as CTEs fact, dim_customers and dim_products.
CHECKS_CTE = """
measures AS (
  SELECT
    (SELECT count(*) FROM fact) AS total_rows,
    (SELECT count(*) FROM fact WHERE customer_id IS NULL) AS q1,
    (SELECT count(*) FROM fact WHERE stock_code IS NULL) AS q2,
    (SELECT count(*) FROM fact WHERE quantity <= 0) AS q3,
    (SELECT count(*) FROM fact WHERE unit_price <= 0) AS q4,
    (SELECT count(*) FROM fact WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)) AS q5,
    (SELECT count(*) FROM fact WHERE stock_code NOT IN (SELECT stock_code FROM dim_products)) AS q6,
    (SELECT count(*) - count(DISTINCT customer_id) FROM dim_customers) AS q7
),
checks AS (
  SELECT CAST(check_no AS INTEGER) AS check_no, check_name, CAST(bad_rows AS BIGINT) AS bad_rows,
         CASE WHEN bad_rows = 0 THEN 'Pass' ELSE 'Fail (' || bad_rows || ' rows affected)' END AS status,
         CAST(total_rows AS BIGINT) AS total_rows,
         (q1 + q2 + q3 + q4 + q5 + q6 + q7) = 0 AS all_passed
  FROM measures, (
    SELECT 1 AS check_no, 'Missing customer_id in fact_sales' AS check_name, q1 AS bad_rows FROM measures
    UNION ALL SELECT 2, 'Missing stock_code in fact_sales', q2 FROM measures
    UNION ALL SELECT 3, 'Quantity zero or negative', q3 FROM measures
    UNION ALL SELECT 4, 'Price zero or negative', q4 FROM measures
    UNION ALL SELECT 5, 'Sales linked to unknown customer', q5 FROM measures
    UNION ALL SELECT 6, 'Sales linked to unknown product', q6 FROM measures
    UNION ALL SELECT 7, 'Duplicate customers in dim_customers', q7 FROM measures
  )
)"""

QUALITY_CHECK_RUN = f"""{_with(CLEAN_CTES, CHECKS_CTE)}
SELECT TIMESTAMP '2024-01-01 02:00:00' AS run_ts, * FROM checks"""

QUALITY_HISTORY = f"""{_with(CLEAN_CTES, CHECKS_CTE)}
SELECT * FROM quality_runs
UNION ALL
SELECT TIMESTAMP '2024-01-01 02:00:00' AS run_ts, * FROM checks"""

QUALITY_FAILURE_HISTORY = """
SELECT check_no, arg_max(check_name, run_ts) AS check_name,
       CAST(count(DISTINCT run_ts) AS BIGINT) AS runs,
       CAST(count(DISTINCT run_ts) FILTER (WHERE bad_rows > 0) AS BIGINT) AS failed_runs,
       max(run_ts) FILTER (WHERE bad_rows > 0) AS last_failure,
       max(bad_rows) AS max_bad_rows
FROM quality_runs GROUP BY check_no"""


def _lineage_values() -> str:
    def q(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    return ", ".join(f"({q(n)}, {q(d)}, {q(s)}, {q(t)})" for n, (d, s, t) in STAR_LINEAGE.items())


REFRESH_METADATA = f"""{_with(CLEAN_CTES)},
counts AS (
  SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
  UNION ALL SELECT 'dim_products', count(*) FROM dim_products
  UNION ALL SELECT 'fact_sales', count(*) FROM fact
),
fresh AS (
  SELECT l.table_name, l.description, l.source, l.transformations, CAST(c.row_count AS BIGINT) AS row_count,
         TIMESTAMP '2024-01-01 02:00:00' AS last_updated
  FROM (VALUES {_lineage_values()}) AS l(table_name, description, source, transformations)
  JOIN counts c ON l.table_name = c.table_name
)
SELECT * FROM registry_prior WHERE table_name NOT IN (SELECT table_name FROM fresh)
UNION ALL SELECT * FROM fresh"""

ETL_FULL_REFRESH = f"""{_with(CLEAN_CTES, SALES_BY_COUNTRY_CTE)}
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'clean_lines' AS table_name, count(*) AS row_count FROM clean
  UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
  UNION ALL SELECT 'dim_products', count(*) FROM dim_products
  UNION ALL SELECT 'fact_sales', count(*) FROM fact
  UNION ALL SELECT 'quality_log', (SELECT count(*) FROM quality_runs) + 7
  UNION ALL SELECT 'snapshot', count(*) FROM clean
  UNION ALL SELECT 'metadata', count(DISTINCT table_name) FROM (
    SELECT table_name FROM registry_prior
    UNION ALL SELECT * FROM (VALUES ('fact_sales'), ('dim_customers'), ('dim_products'))
  )
  UNION ALL SELECT 'cache_sales_by_country', count(*) FROM by_country
  UNION ALL SELECT 'cache_sales_by_month', count(*) FROM by_month
)"""

# Export lines split into fields by a regular expression (quoted fields may hold
# commas; a doubled quote inside stands for one), tokens nulled, numbers typed.
FEED_LINES_CTES = """
feed_fields AS (
  SELECT src_file, src_line,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END
         ) AS f
  FROM feed_text WHERE src_line > 1 AND trim(line) <> ''
),
feed_text_fields AS (
  SELECT src_file, src_line,
         list_transform(f, lambda x: CASE WHEN x IN ('', 'NA', 'N/A', 'nan', 'NaN', 'NULL', 'None', '#N/A') THEN NULL ELSE x END) AS f
  FROM feed_fields
),
feed_raw AS (
  SELECT f[1] AS InvoiceNo, f[2] AS StockCode, f[3] AS Description, TRY_CAST(f[4] AS BIGINT) AS Quantity,
         f[5] AS InvoiceDate,
         CASE WHEN isnan(TRY_CAST(f[6] AS DOUBLE)) THEN NULL ELSE TRY_CAST(f[6] AS DOUBLE) END AS UnitPrice,
         CASE WHEN isnan(TRY_CAST(f[7] AS DOUBLE)) THEN NULL ELSE TRY_CAST(f[7] AS DOUBLE) END AS CustomerID,
         f[8] AS Country, src_file, src_line, CAST(NULL AS TIMESTAMP) AS received_at
  FROM feed_text_fields
)"""

CSV_FEED_SCAN = f"""{_with(FEED_LINES_CTES)}
SELECT * EXCLUDE (received_at) FROM feed_raw"""

CSV_FEED_TO_CLEAN = f"""{_with(FEED_LINES_CTES, CLEAN_CTES.replace("FROM retail_raw", "FROM feed_raw"))}
SELECT * FROM clean"""


CUSTOMER_RETENTION = f"""{_with(CLEAN_CTES)},
bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS month FROM fact
),
cohorts AS (
  SELECT customer_id, min(month) AS cohort FROM bought GROUP BY 1
),
sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size"""

PRICE_CHANGES = f"""{_with(CLEAN_CTES)},
priced AS (
  SELECT *, first_value(UnitPrice) OVER (PARTITION BY StockCode ORDER BY src_file, src_line) AS first_price FROM clean
)
SELECT StockCode AS stock_code, first_price, arg_max(UnitPrice, (src_file, src_line)) AS last_price,
       min(UnitPrice) AS lowest_price, max(UnitPrice) AS highest_price, count(*) AS lines,
       count(*) FILTER (UnitPrice <> first_price) AS lines_off_first,
       CAST(round(sum(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,8))), 2) AS DOUBLE) AS paid_revenue,
       CAST(round(sum(CAST(Quantity AS DECIMAL(19,0)) * CAST(first_price AS DECIMAL(18,8))), 2) AS DOUBLE) AS first_price_revenue
FROM priced GROUP BY StockCode, first_price"""

REJECTED_LINES = f"""{_with(CLEAN_CTES)},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY src_file, src_line) AS nth FROM raw
)
SELECT * FROM (
  SELECT {_KEY}, src_file, src_line,
         CASE WHEN nth > 1 THEN 'repeat' WHEN CustomerID IS NULL THEN 'missing_customer'
              WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity' WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'price' END AS reason
  FROM numbered
) WHERE reason IS NOT NULL"""

PRODUCTS_BOUGHT_TOGETHER = f"""{_with(CLEAN_CTES)},
baskets AS (SELECT DISTINCT invoice_no, stock_code FROM fact),
sizes AS (SELECT stock_code, count(*) AS baskets FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.stock_code, b.stock_code AS other_code, count(*) AS baskets_together
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY baskets_together DESC, other_code) AS INTEGER) AS rank FROM pairs
)
SELECT stock_code, rank, other_code, baskets_together, baskets_together / baskets AS share
FROM ranked JOIN sizes USING (stock_code) WHERE rank <= 5"""


REVENUE_AS_REPORTED = f"""WITH {CLEAN_CTES},
closings AS (
  SELECT CAST(unnest(generate_series(
    date_trunc('month', min(received_at)) + INTERVAL 1 MONTH, date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH
  )) AS DATE) AS closing FROM raw
),
known AS (
  SELECT DISTINCT closing, {_KEY} FROM closings JOIN raw ON received_at < closing
  WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
)
SELECT closing, strftime(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, count(*) AS num_sales,
       CAST(sum(Quantity) AS BIGINT) AS total_items,
       CAST(round(sum(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,8))), 2) AS DOUBLE) AS total_revenue
FROM known GROUP BY 1, 2"""


# A sale keeps what is left of it at the lowest later point of the running stock; a return finds its units above the lowest earlier one.
MATCH_RETURNS = f"""{_with(CLEAN_CTES)},
traded AS (
  SELECT src_file, src_line, InvoiceDate, CustomerID, StockCode, Quantity, UnitPrice FROM clean
  UNION ALL
  SELECT src_file, src_line, strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'), CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR),
         StockCode, Quantity, UnitPrice
  FROM firsts WHERE CustomerID IS NOT NULL AND Quantity < 0 AND starts_with(InvoiceNo, 'C')
),
stock AS (
  SELECT *, sum(Quantity) OVER (
    PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, src_file, src_line ROWS UNBOUNDED PRECEDING
  ) AS in_hand FROM traded
),
left_of AS (
  SELECT *, greatest(0, min(in_hand) OVER (
    PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, src_file, src_line ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
  ) - (in_hand - Quantity)) AS stays FROM stock
)
SELECT src_file, src_line, CustomerID AS customer_id, StockCode AS stock_code, Quantity AS quantity,
       CAST(Quantity - stays AS BIGINT) AS quantity_returned,
       CAST(round(CAST(stays AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,8)), 2) AS DOUBLE) AS kept_revenue
FROM left_of WHERE Quantity > 0"""

CUSTOMER_COUNTRY_HISTORY = f"""{_with(CLEAN_CTES)},
marked AS (
  SELECT *, lower(trim(Country)) IS DISTINCT FROM lag(lower(trim(Country))) OVER purchases AS starts
  FROM clean WINDOW purchases AS (PARTITION BY CustomerID ORDER BY InvoiceDate, src_file, src_line)
),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY CustomerID ORDER BY InvoiceDate, src_file, src_line ROWS UNBOUNDED PRECEDING) AS INTEGER) AS period_no
  FROM marked
),
periods AS (
  SELECT CustomerID AS customer_id, period_no, max(Country) FILTER (starts) AS country, min(InvoiceDate) AS valid_from, count(*) AS num_sales,
         CAST(round(sum(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,8))), 2) AS DOUBLE) AS total_revenue
  FROM numbered GROUP BY 1, 2
)
SELECT customer_id, period_no, country, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to, num_sales, total_revenue
FROM periods"""

CUSTOMER_SEGMENTS = f"""{_with(CLEAN_CTES)},
customers AS (
  SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS invoices,
         CAST(round(sum(CAST(quantity AS DECIMAL(19,0)) * CAST(unit_price AS DECIMAL(18,8))), 2) AS DOUBLE) AS revenue
  FROM fact GROUP BY 1
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers"""


# Query name -> SQL stating its result.
BY_QUERY = {
    "dedup_exact": DEDUP_EXACT,
    "drop_missing_customer": DROP_MISSING_CUSTOMER,
    "filter_positive_quantity": FILTER_POSITIVE_QUANTITY,
    "filter_positive_price": FILTER_POSITIVE_PRICE,
    "parse_invoice_date": PARSE_INVOICE_DATE,
    "normalize_customer_id": NORMALIZE_CUSTOMER_ID,
    "impute_group_mode": IMPUTE_GROUP_MODE,
    "clean_feed": CLEAN_FEED,
    "cleaning_receipt": CLEANING_RECEIPT,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
    "load_star_schema": LOAD_STAR_SCHEMA,
    "table_row_counts": TABLE_ROW_COUNTS,
    "csv_export_clean": CSV_EXPORT_CLEAN,
    "csv_read_clean": CSV_READ_CLEAN,
    "profile_shape": PROFILE_SHAPE,
    "profile_head": PROFILE_HEAD,
    "profile_nulls": PROFILE_NULLS,
    "profile_non_positive": PROFILE_NON_POSITIVE,
    "profile_duplicates": PROFILE_DUPLICATES,
    "profile_cancellations": PROFILE_CANCELLATIONS,
    "explore_raw_profile": EXPLORE_RAW_PROFILE,
    "quality_check_run": QUALITY_CHECK_RUN,
    "quality_history": QUALITY_HISTORY,
    "quality_failure_history": QUALITY_FAILURE_HISTORY,
    "archive_snapshot": ARCHIVE_SNAPSHOT,
    "refresh_metadata": REFRESH_METADATA,
    "sales_by_country": SALES_BY_COUNTRY,
    "sales_by_month": SALES_BY_MONTH,
    "revenue_as_reported": REVENUE_AS_REPORTED,
    "build_summary_cache": BUILD_SUMMARY_CACHE,
    "customer_total_quantity": CUSTOMER_TOTAL_QUANTITY,
    "customer_total_quantity_sql": CUSTOMER_TOTAL_QUANTITY,
    "revenue_for_date_range": REVENUE_FOR_DATE_RANGE,
    "revenue_for_report_ranges": REVENUE_FOR_REPORT_RANGES,
    "product_sales_lookup": PRODUCT_SALES_LOOKUP,
    "summary_reconciliation": SUMMARY_RECONCILIATION,
    "layout_by_customer": LAYOUT_BY_CUSTOMER,
    "layout_by_product": LAYOUT_BY_PRODUCT,
    "layout_by_month": LAYOUT_BY_MONTH,
    "apply_fact_layout": APPLY_FACT_LAYOUT,
    "etl_full_refresh": ETL_FULL_REFRESH,
    "customer_retention": CUSTOMER_RETENTION,
    "price_changes": PRICE_CHANGES,
    "rejected_lines": REJECTED_LINES,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "match_returns": MATCH_RETURNS,
    "customer_country_history": CUSTOMER_COUNTRY_HISTORY,
    "customer_segments": CUSTOMER_SEGMENTS,
    "csv_feed_scan": CSV_FEED_SCAN,
    "csv_feed_to_clean": CSV_FEED_TO_CLEAN,
}
