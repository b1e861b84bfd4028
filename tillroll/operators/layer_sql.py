"""The bronze, silver and gold layers as SQL common table expressions.

These statements restate the layer rules in plain SQL over the raw tables
(``invoice_lines``, ``run_log``, ``wh_dim_*``) for an independent engine such
as DuckDB.  Query modules append a final SELECT to ``LAYER_LINES_SQL`` to get
a self-contained check of their Spark operator.
"""

# Fixed ingest stamp of the layer SQL; equal to the jobs' default stamp.
INGEST_TIME_SQL = "TIMESTAMP '2011-12-10 00:00:00'"
SOURCE_NAME_SQL = "'invoice_lines.parquet'"

LAYER_LINES_SQL = r"""
WITH
bronze_lines AS (
  SELECT DISTINCT line_no,
    CASE WHEN InvoiceNo IN ('', 'NA') THEN NULL ELSE InvoiceNo END AS InvoiceNo,
    CASE WHEN StockCode IN ('', 'NA') THEN NULL ELSE StockCode END AS StockCode,
    CASE WHEN Description IN ('', 'NA') THEN NULL ELSE Description END AS Description,
    Quantity,
    CASE WHEN InvoiceDate IN ('', 'NA') THEN NULL ELSE InvoiceDate END AS InvoiceDate,
    UnitPrice, CustomerID,
    CASE WHEN Country IN ('', 'NA') THEN NULL ELSE Country END AS Country
  FROM invoice_lines
),
first_descriptions AS (
  SELECT StockCode, arg_min(Description, line_no) AS Description
  FROM bronze_lines
  WHERE StockCode IS NOT NULL AND Description IS NOT NULL
  GROUP BY StockCode
),
repaired_lines AS (
  SELECT b.line_no, b.InvoiceNo, b.StockCode, b.Description AS original_description,
         COALESCE(f.Description, b.Description) AS Description,
         b.Quantity, b.InvoiceDate, b.UnitPrice, b.CustomerID, b.Country
  FROM bronze_lines b LEFT JOIN first_descriptions f ON b.StockCode = f.StockCode
),
silver_lines AS (
  SELECT line_no, InvoiceNo, StockCode, Description, Quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
    UnitPrice, CustomerID, Country,
    TIMESTAMP '2011-12-10 00:00:00' AS data_ingestao,
    'invoice_lines.parquet' AS fonte_arquivos
  FROM repaired_lines
),
flagged_lines AS (
  SELECT *,
    COALESCE(starts_with(InvoiceNo, 'C') OR starts_with(InvoiceNo, 'A'), false) AS is_rev,
    COALESCE(StockCode IN ('C2', 'DOT', 'POST', 'AMAZONFEE'), false) AS is_fee,
    COALESCE(StockCode IN ('C2', 'DOT', 'POST'), false) AS is_fixed_fee
  FROM silver_lines
),
typed_lines AS (
  SELECT *,
    CASE WHEN NOT is_rev AND NOT is_fee AND Quantity > 0 AND UnitPrice > 0 THEN 'Sale'
         WHEN is_fee AND NOT is_rev THEN 'Fee'
         WHEN is_rev AND NOT is_fixed_fee THEN 'Cancellation' END AS TransactionType
  FROM flagged_lines
),
classified_lines AS (
  SELECT line_no, InvoiceNo, StockCode,
    COALESCE(CAST(CAST(CustomerID AS BIGINT) AS VARCHAR) || '.0',
             CASE WHEN TransactionType = 'Sale' THEN 'Unknown' ELSE 'nan' END) AS CustomerID,
    InvoiceDate, Quantity, UnitPrice, Quantity * UnitPrice AS total_value, Country, TransactionType
  FROM typed_lines WHERE TransactionType IS NOT NULL
),
sale_lines AS (SELECT * FROM classified_lines WHERE TransactionType = 'Sale'),
dim_country_rows AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_line) AS BIGINT) AS CountryID, Country
  FROM (SELECT Country, MIN(line_no) AS first_line FROM silver_lines WHERE Country IS NOT NULL GROUP BY Country)
),
dim_date_rows AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_line) AS BIGINT) AS DateID, InvoiceDate,
    CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
    CAST(day(InvoiceDate) AS INTEGER) AS Day, dayname(InvoiceDate) AS Weekday,
    CAST(hour(InvoiceDate) AS INTEGER) AS Hour
  FROM (SELECT InvoiceDate, MIN(line_no) AS first_line FROM silver_lines WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceDate)
),
fact_rows AS (
  SELECT c.line_no, c.InvoiceNo, c.StockCode, c.CustomerID, d.DateID, c.Quantity, c.UnitPrice,
         c.total_value, k.CountryID, c.TransactionType, c.Country, c.InvoiceDate
  FROM classified_lines c
  LEFT JOIN dim_date_rows d ON c.InvoiceDate = d.InvoiceDate
  LEFT JOIN dim_country_rows k ON c.Country = k.Country
),
customer_firsts AS (
  SELECT CustomerID,
    arg_min_null(CountryID, (CASE TransactionType WHEN 'Sale' THEN 1 WHEN 'Fee' THEN 2 ELSE 3 END)
                            * 1000000000000000 + line_no) AS CountryID
  FROM fact_rows GROUP BY CustomerID
),
dim_customer_rows AS (
  SELECT CustomerID, CountryID FROM customer_firsts
  UNION ALL
  SELECT 'Unknown', CAST(NULL AS BIGINT)
  WHERE NOT EXISTS (SELECT 1 FROM customer_firsts WHERE CustomerID = 'Unknown')
),
dim_product_rows AS (
  SELECT StockCode, arg_min_null(Description, line_no) AS ProductDescription
  FROM silver_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
)
"""
