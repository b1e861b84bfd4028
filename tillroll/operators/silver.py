"""Silver layer: description repair, time parsing and the line audits.

Silver keeps every bronze line.  A stock code's canonical description is the
first non-null one in export order (smallest line_no); it overwrites every line
of the code, valid differing texts included, and a code without any keeps its
lines' own text.  The lookup is an aggregate over (StockCode, Description) with
map-side combining, so a hot code never gathers in one task.  It is stored before
the join back, so that the planner can broadcast it and the lines stay in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import parse_invoice_time
from tillroll.functions.predicates import is_fee_code, is_reversal
from tillroll.operators.ids import running_max_before, sequential_ids
from tillroll.operators.layer_sql import LAYER_LINES_SQL
from tillroll.sources.tables import measured

CONTENT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                   "UnitPrice", "CustomerID", "Country"]

# Up to this many content hashes (about 250 MB in memory) are sent to every task, so that the lines stay in place.
BROADCAST_HASHES = 4_000_000


def first_valid_value(lines: DataFrame, key: str, col: str, order: str = "line_no") -> DataFrame:
    """(key, col): the first non-null ``col`` per non-null ``key`` in ``order``.

    The lines are first reduced to one row per key and value with its smallest
    ``order``, a hash aggregate; only that small table is searched for the first.
    """
    valid = lines.where(F.col(key).isNotNull() & F.col(col).isNotNull())
    firsts = valid.groupBy(key, col).agg(F.min(order).alias("_first"))
    return firsts.groupBy(key).agg(F.min_by(col, "_first").alias(col))


def first_valid_description(lines: DataFrame) -> DataFrame:
    """Each stock code's first non-null description in export order."""
    return first_valid_value(lines, "StockCode", "Description")


def repair_descriptions(lines: DataFrame, keep_original: bool = False) -> DataFrame:
    """Give every line its code's canonical description (see module docstring)."""
    lookup = measured(first_valid_description(lines).withColumnRenamed("Description", "_canonical"))
    joined = lines.join(lookup, "StockCode", "left")
    cols = []
    for c in lines.columns:
        if c == "Description":
            if keep_original:
                cols.append(F.col("Description").alias("original_description"))
            cols.append(F.coalesce("_canonical", "Description").alias("Description"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def silver_table(bronze: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Bronze to silver: repaired descriptions, InvoiceDate parsed, every line kept.

    Works on any projection of bronze that keeps line_no: the repair runs when
    Description (and StockCode) are present, the parse when InvoiceDate is.
    """
    out = bronze
    if "Description" in bronze.columns:
        out = repair_descriptions(out)
    if "InvoiceDate" in bronze.columns:
        out = out.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate", rules))
    return out


def null_recoverability(lines: DataFrame, key: str, col: str) -> DataFrame:
    """Keys with a null ``col``, keys with a value, keys with both, and null rows.

    One aggregate per key (partial aggregation keeps hot keys cheap), then a
    global aggregate of the per-key flags.
    """
    per_key = lines.groupBy(key).agg(
        F.bool_or(F.col(col).isNull()).alias("_has_null"),
        F.bool_or(F.col(col).isNotNull()).alias("_has_value"),
        F.count_if(F.col(col).isNull()).alias("_nulls"),
    )
    known = F.col(key).isNotNull()
    return per_key.agg(
        F.count_if(known & F.col("_has_null")).alias("keys_with_null"),
        F.count_if(known & F.col("_has_value")).alias("keys_with_value"),
        F.count_if(known & F.col("_has_null") & F.col("_has_value")).alias("keys_with_both"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_rows"),
    )


def repair_summary(repaired: DataFrame) -> DataFrame:
    """Nulls before/after, recovered, and the drop in distinct descriptions.

    ``repaired`` carries ``original_description`` and ``Description``.
    """
    s = repaired.agg(
        F.count_if(F.col("original_description").isNull()).alias("nulls_before"),
        F.count_if(F.col("Description").isNull()).alias("nulls_after"),
        F.count_distinct("original_description").alias("distinct_before"),
        F.count_distinct("Description").alias("distinct_after"),
    )
    return s.select(
        "nulls_before", "nulls_after",
        (F.col("nulls_before") - F.col("nulls_after")).alias("recovered"),
        "distinct_before", "distinct_after",
        (F.col("distinct_before") - F.col("distinct_after")).alias("distinct_drop"),
    )


def repaired_content(lines: DataFrame) -> DataFrame:
    """Line content that compares like the repaired content, without running the repair.

    After the repair every line of a non-null stock code carries the same text
    (the code's canonical description, or null when it has none), so two
    lines with equal codes have equal repaired descriptions; only lines
    without a code keep their own text.  Keeping Description for those lines
    alone and nulling it elsewhere gives exactly the same equal-content groups
    as the repaired content.
    """
    return lines.withColumn("Description", F.when(F.col("StockCode").isNull(), F.col("Description")))


def duplicate_lines(content: DataFrame, cols: list[str] = CONTENT_COLUMNS) -> DataFrame:
    """Second and later copies of a line's content, with the first line and copy number.

    A hash of each line's content is counted first (map-side combined), and only
    lines whose hash occurs at least twice go on; they are few and are stored.
    Their content is then compared in full.  Each group is keyed by its first line
    number, a single long, and its copies are numbered in bounded blocks of line
    numbers, so even a group holding a third of all lines is spread over many
    tasks.
    """
    hashed = content.select("line_no", *cols, F.xxhash64(*cols).alias("_hash"))
    repeated = measured(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") >= 2).select("_hash"))
    few = repeated.count() <= BROADCAST_HASHES
    content = measured(hashed.join(repeated.hint("broadcast" if few else "shuffle_hash"), "_hash", "left_semi").drop("_hash"))
    groups = (content.groupBy(*cols)
              .agg(F.count(F.lit(1)).alias("_copies"), F.min("line_no").alias("first_line_no"))
              .where(F.col("_copies") >= 2).drop("_copies"))
    r = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], "first_line_no")
    cond = None
    for c in cols:
        t = content[c].eqNullSafe(r[f"_g_{c}"])
        cond = t if cond is None else cond & t
    members = content.join(r, cond, "inner").select("line_no", "first_line_no")
    numbered = sequential_ids(members, ["line_no"], "copy_number", partition_cols=["first_line_no"])
    return numbered.where(F.col("copy_number") > 1).select("line_no", "first_line_no", "copy_number")


def bulk_lines(lines: DataFrame, threshold: int = DEFAULT_RULES.bulk_quantity) -> DataFrame:
    """Lines with Quantity strictly above the threshold."""
    return (lines.where(F.col("Quantity") > F.lit(threshold))
            .select("line_no", "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID"))


def line_flags(lines: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """The four inconsistency flags of every line."""
    return lines.select(
        "line_no",
        is_reversal("InvoiceNo", rules).alias("is_reversal"),
        F.coalesce(F.col("Quantity") <= 0, F.lit(False)).alias("bad_quantity"),
        F.coalesce(F.col("UnitPrice") <= 0, F.lit(False)).alias("bad_price"),
        is_fee_code("StockCode", rules).alias("is_fee"),
    )


def inconsistent_lines(lines: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Lines with at least one flag: reversal, Quantity <= 0, UnitPrice <= 0, fee code."""
    f = line_flags(lines, rules)
    return f.where(F.col("is_reversal") | F.col("bad_quantity") | F.col("bad_price") | F.col("is_fee"))


def unparseable_dates(lines: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Lines whose raw InvoiceDate is missing or does not read as M/d/yyyy H:mm."""
    return (lines.where(parse_invoice_time("InvoiceDate", rules).isNull())
            .select("line_no", "InvoiceNo", "InvoiceDate"))


def value_variants(lines: DataFrame, key: str, col: str, count_name: str, first_name: str) -> DataFrame:
    """Keys whose lines carry two or more distinct non-null ``col`` values, with the first one."""
    g = lines.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_distinct(col).alias(count_name),
        F.count(F.lit(1)).alias("lines"),
    ).where(F.col(count_name) >= 2)
    first = first_valid_value(lines, key, col).withColumnRenamed(col, first_name)
    return g.join(first, key, "left")


def description_variants(lines: DataFrame) -> DataFrame:
    """Stock codes typed with more than one description text."""
    return value_variants(lines, "StockCode", "Description", "variants", "first_description") \
        .select("StockCode", "variants", "first_description", "lines")


def customer_country_conflicts(lines: DataFrame) -> DataFrame:
    """Customers whose lines name more than one country."""
    return value_variants(lines, "CustomerID", "Country", "countries", "first_country") \
        .select("CustomerID", "countries", "first_country", "lines")


def customer_drilldown(lines: DataFrame, customer: float | None = None) -> DataFrame:
    """Every line of one customer; without a number, of the one behind the line with the most units."""
    if customer is not None:
        return lines.where(F.col("CustomerID") == F.lit(float(customer)))
    largest = lines.where(F.col("CustomerID").isNotNull()).orderBy(F.col("Quantity").desc(), "line_no").limit(1)
    return lines.join(F.broadcast(largest.select("CustomerID")), "CustomerID", "left_semi")


def busiest_code(lines: DataFrame) -> DataFrame:
    """One row: the stock code with the most lines (ties to the smallest code)."""
    return (lines.where(F.col("StockCode").isNotNull()).groupBy("StockCode").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("StockCode").asc()).limit(1).select("StockCode"))


def product_drilldown(lines: DataFrame, code: str | None = None) -> DataFrame:
    """Every line of one stock code, with the code's count of null descriptions.

    Without a code, the busiest code is drilled into.
    """
    if code is None:
        rows = lines.join(F.broadcast(busiest_code(lines)), "StockCode", "inner")
    else:
        rows = lines.where(F.col("StockCode") == F.lit(code))
    nulls = rows.agg(F.count_if(F.col("Description").isNull()).alias("null_descriptions"))
    return (rows.crossJoin(F.broadcast(nulls))
            .select("line_no", "InvoiceNo", "Description", "Quantity", "UnitPrice", "CustomerID",
                    "null_descriptions"))


def late_arrivals(lines: DataFrame, lag_days: int = 1, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Lines whose time lies more than ``lag_days`` behind the latest time seen before them."""
    timed = lines.select("line_no", "InvoiceNo",
                         parse_invoice_time("InvoiceDate", rules).alias("invoice_time"))
    seen = running_max_before(timed, "line_no", "invoice_time", "seen")
    late = seen.where(F.col("invoice_time").isNotNull() &
                      (F.col("invoice_time") < F.col("seen") - F.make_dt_interval(F.lit(lag_days))))
    return late.select("line_no", "InvoiceNo", "invoice_time", "seen",
                       F.timestamp_diff("MINUTE", F.col("invoice_time"), F.col("seen")).alias("delay_minutes"))




# ---------------------------------------------------------------- check SQL
# The same results restated as SQL over the raw tables (see layer_sql).

BRONZE_INGEST_SQL = LAYER_LINES_SQL + """
SELECT line_no, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       TIMESTAMP '2011-12-10 00:00:00' AS data_ingestao, 'invoice_lines.parquet' AS fonte_arquivos
FROM bronze_lines
"""

SILVER_BUILD_SQL = LAYER_LINES_SQL + "SELECT * FROM silver_lines"

FIRST_VALID_DESCRIPTION_SQL = LAYER_LINES_SQL + "SELECT StockCode, Description FROM first_descriptions"

DESCRIPTION_REPAIR_SQL = LAYER_LINES_SQL + \
    "SELECT line_no, StockCode, original_description, Description FROM repaired_lines"

REPAIR_SUMMARY_SQL = LAYER_LINES_SQL + """
SELECT nulls_before, nulls_after, nulls_before - nulls_after AS recovered,
       distinct_before, distinct_after, distinct_before - distinct_after AS distinct_drop
FROM (SELECT count(*) FILTER (WHERE original_description IS NULL) AS nulls_before,
             count(*) FILTER (WHERE Description IS NULL) AS nulls_after,
             count(DISTINCT original_description) AS distinct_before,
             count(DISTINCT Description) AS distinct_after
      FROM repaired_lines)
"""


def _recoverability_sql(key: str, col: str) -> str:
    return LAYER_LINES_SQL + f"""
SELECT count(*) FILTER (WHERE {key} IS NOT NULL AND has_null) AS keys_with_null,
       count(*) FILTER (WHERE {key} IS NOT NULL AND has_value) AS keys_with_value,
       count(*) FILTER (WHERE {key} IS NOT NULL AND has_null AND has_value) AS keys_with_both,
       CAST(COALESCE(sum(nulls), 0) AS BIGINT) AS null_rows
FROM (SELECT {key}, bool_or({col} IS NULL) AS has_null, bool_or({col} IS NOT NULL) AS has_value,
             count(*) FILTER (WHERE {col} IS NULL) AS nulls
      FROM bronze_lines GROUP BY {key})
"""


NULL_RECOVERABILITY_CUSTOMER_SQL = _recoverability_sql("InvoiceNo", "CustomerID")
NULL_RECOVERABILITY_DESCRIPTION_SQL = _recoverability_sql("StockCode", "Description")

DUPLICATE_LINES_SQL = LAYER_LINES_SQL + """
SELECT line_no, first_line_no, copy_number FROM (
  SELECT line_no, MIN(line_no) OVER w AS first_line_no,
         CAST(ROW_NUMBER() OVER (w ORDER BY line_no) AS BIGINT) AS copy_number
  FROM repaired_lines
  WINDOW w AS (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country)
) WHERE copy_number > 1
"""

BULK_LINES_SQL = LAYER_LINES_SQL + """
SELECT line_no, InvoiceNo, StockCode, Quantity, UnitPrice, CustomerID FROM bronze_lines WHERE Quantity > 5000
"""

INCONSISTENT_LINES_SQL = LAYER_LINES_SQL + """
SELECT line_no, is_reversal, bad_quantity, bad_price, is_fee FROM (
  SELECT line_no,
    COALESCE(starts_with(InvoiceNo, 'C') OR starts_with(InvoiceNo, 'A'), false) AS is_reversal,
    COALESCE(Quantity <= 0, false) AS bad_quantity, COALESCE(UnitPrice <= 0, false) AS bad_price,
    COALESCE(StockCode IN ('C2', 'DOT', 'POST', 'AMAZONFEE'), false) AS is_fee
  FROM bronze_lines)
WHERE is_reversal OR bad_quantity OR bad_price OR is_fee
"""

UNPARSEABLE_DATES_SQL = LAYER_LINES_SQL + r"""
SELECT line_no, InvoiceNo, InvoiceDate FROM bronze_lines
WHERE NOT COALESCE(regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}'), false)
   OR try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NULL
"""

DESCRIPTION_VARIANTS_SQL = LAYER_LINES_SQL + """
SELECT StockCode, count(DISTINCT Description) AS variants, arg_min(Description, line_no) AS first_description,
       count(*) AS lines
FROM bronze_lines WHERE StockCode IS NOT NULL GROUP BY StockCode HAVING count(DISTINCT Description) >= 2
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = LAYER_LINES_SQL + """
SELECT CustomerID, count(DISTINCT Country) AS countries, arg_min(Country, line_no) AS first_country,
       count(*) AS lines
FROM bronze_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(DISTINCT Country) >= 2
"""

PRODUCT_DRILLDOWN_SQL = LAYER_LINES_SQL + """
, busiest AS (
  SELECT StockCode FROM bronze_lines WHERE StockCode IS NOT NULL
  GROUP BY StockCode ORDER BY count(*) DESC, StockCode LIMIT 1)
SELECT b.line_no, b.InvoiceNo, b.Description, b.Quantity, b.UnitPrice, b.CustomerID,
       count(*) FILTER (WHERE b.Description IS NULL) OVER () AS null_descriptions
FROM bronze_lines b JOIN busiest ON b.StockCode = busiest.StockCode
"""

LATE_ARRIVALS_SQL = LAYER_LINES_SQL + r"""
, timed AS (
  SELECT line_no, InvoiceNo,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS invoice_time
  FROM bronze_lines),
seen_before AS (
  SELECT *, MAX(invoice_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM timed)
SELECT line_no, InvoiceNo, invoice_time, seen, date_sub('minute', invoice_time, seen) AS delay_minutes
FROM seen_before WHERE invoice_time IS NOT NULL AND invoice_time < seen - INTERVAL 1 DAY
"""
