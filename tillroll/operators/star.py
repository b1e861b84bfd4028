"""Gold star schema: four dimensions and the typed fact table.

Dimensions are numbered by first appearance in the export.  Each is an
aggregate first (one row per member with its smallest line_no), then
numbered, so the numbering never sorts line-level data in one task.  Silver
lines are classified in one pass with one ``when`` chain.  The fact table looks
up its date and country ids with left joins; callers store the two dimensions
first, so that the planner broadcasts them and leaves the lines in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import weekday_name
from tillroll.functions.keys import customer_text
from tillroll.functions.money import line_value
from tillroll.functions.predicates import in_codes, is_fee_code, is_reversal, transaction_type, type_rank
from tillroll.operators.ids import sequential_ids
from tillroll.operators.layer_sql import LAYER_LINES_SQL

FACT_COLUMNS = ["line_no", "InvoiceNo", "StockCode", "CustomerID", "DateID", "Quantity",
                "UnitPrice", "total_value", "CountryID", "TransactionType"]

# Weight of the type rank when a (type, line_no) order is packed into one long:
# line numbers stay below 2**58.
_RANK_WEIGHT = 1 << 58


def numbered_by_first_line(silver: DataFrame, col: str, id_col: str, bounded: bool = True) -> DataFrame:
    """Distinct non-null ``col`` values numbered from 1 by their smallest line_no.

    The numbering runs after the aggregate, over one row per member.  For a
    ``bounded`` member set (country names; invoice minutes, at most about
    526,000 a year whatever the volume) one ordered window is the cheapest
    plan; otherwise the blocked numbering of ``sequential_ids`` is used.
    """
    firsts = (silver.where(F.col(col).isNotNull())
              .groupBy(col).agg(F.min("line_no").alias("_first_line")))
    if bounded:
        return firsts.withColumn(id_col, F.row_number().over(Window.orderBy("_first_line")).cast("long")) \
            .drop("_first_line")
    return sequential_ids(firsts, ["_first_line"], id_col).drop("_first_line")


def dim_country(silver: DataFrame) -> DataFrame:
    """Country dimension: CountryID dense from 1 in order of first appearance."""
    return numbered_by_first_line(silver, "Country", "CountryID").select("CountryID", "Country")


def dim_date(silver: DataFrame) -> DataFrame:
    """Date dimension over distinct parsed invoice timestamps (to the minute)."""
    d = numbered_by_first_line(silver, "InvoiceDate", "DateID")
    ts = F.col("InvoiceDate")
    return d.select(
        "DateID", "InvoiceDate",
        F.year(ts).alias("Year"), F.month(ts).alias("Month"), F.dayofmonth(ts).alias("Day"),
        weekday_name(ts).alias("Weekday"), F.hour(ts).alias("Hour"),
    )


def classified_lines(silver: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Silver lines of a class, with type, customer text and line value.

    Keeps the parsed InvoiceDate and the Country text for the analytics;
    ``fact_all`` swaps them for dimension ids.
    """
    t = transaction_type(rules)
    typed = silver.withColumn("TransactionType", t).where(F.col("TransactionType").isNotNull())
    missing = F.when(F.col("TransactionType") == rules.sale, F.lit(rules.unknown_customer)) \
        .otherwise(F.lit(rules.missing_customer_text))
    return typed.select(
        "line_no", "InvoiceNo", "StockCode",
        F.coalesce(customer_text("CustomerID"), missing).alias("CustomerID"),
        "InvoiceDate", "Quantity", "UnitPrice",
        line_value().alias("total_value"),
        "Country", "TransactionType",
    )


def unclassified_lines(silver: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Silver lines of no class and the reason each is left out."""
    rev = is_reversal("InvoiceNo", rules)
    fee = is_fee_code("StockCode", rules)
    reason = (F.when(rev & in_codes("StockCode", rules.unreversible_fee_codes), F.lit("reversed_fee"))
              .when(~rev & ~fee, F.lit("non_positive")))
    return (silver.where(transaction_type(rules).isNull())
            .select("line_no", "InvoiceNo", "StockCode", "Quantity", "UnitPrice", reason.alias("reason")))


def fact_all(classified: DataFrame, dates: DataFrame, countries: DataFrame,
             extra: list[str] | None = None) -> DataFrame:
    """The fact table: classified lines with DateID and CountryID (null on a miss)."""
    d = dates.select("InvoiceDate", "DateID")
    c = countries.select("Country", "CountryID")
    return (classified.join(d, "InvoiceDate", "left").join(c, "Country", "left")
            .select(*FACT_COLUMNS, *(extra or [])))


def attach_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts with the InvoiceDate that their DateID stands for (null on a miss)."""
    return facts.join(dates.select("DateID", "InvoiceDate"), "DateID", "left")


def with_country_ids(classified: DataFrame, countries: DataFrame) -> DataFrame:
    """Classified lines with their CountryID: the part of the fact table the customer dimension needs."""
    return classified.join(countries.select("Country", "CountryID"), "Country", "left")


def facts_of_type(facts: DataFrame, type_name: str) -> DataFrame:
    """Rows of one transaction type, without the type column."""
    return facts.where(F.col("TransactionType") == type_name).drop("TransactionType")


def dim_customer(facts: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Customers of the fact table with the country of their first sale, else fee, else cancellation.

    The priority and line order pack into one long, so the per-customer pick
    is a hash aggregate with map-side combining even for the busiest customer.
    A customer 'Unknown' with null country is added when absent.
    """
    order = type_rank("TransactionType", rules).cast("long") * F.lit(_RANK_WEIGHT) + F.col("line_no")
    dim = facts.groupBy("CustomerID").agg(F.min_by("CountryID", order).alias("CountryID"))
    spark = facts.sparkSession
    unknown = spark.range(1).select(F.lit(rules.unknown_customer).alias("CustomerID"),
                                    F.lit(None).cast("long").alias("CountryID"))
    added = unknown.join(dim.where(F.col("CustomerID") == rules.unknown_customer), "CustomerID", "left_anti")
    return dim.unionByName(added)


def customer_keys(classified: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """The customer keys of ``dim_customer`` without their country: distinct fact customers plus 'Unknown'."""
    keys = classified.select("CustomerID").distinct()
    spark = classified.sparkSession
    unknown = spark.range(1).select(F.lit(rules.unknown_customer).alias("CustomerID"))
    return keys.unionByName(unknown.join(keys.where(F.col("CustomerID") == rules.unknown_customer),
                                         "CustomerID", "left_anti"))


def product_codes(silver: DataFrame) -> DataFrame:
    """The stock codes of ``dim_product``: distinct non-null codes of silver."""
    return silver.where(F.col("StockCode").isNotNull()).select("StockCode").distinct()


def dim_product(silver: DataFrame) -> DataFrame:
    """Every stock code with its first non-null description, or null when it has none.

    Bronze and silver lines give the same result, because the repair gives
    every line of a code that description.
    """
    texts = (silver.where(F.col("StockCode").isNotNull()).groupBy("StockCode", "Description")
             .agg(F.min("line_no").alias("_first")))
    order = F.when(F.col("Description").isNotNull(), F.col("_first"))
    return texts.groupBy("StockCode").agg(F.min_by("Description", order).alias("ProductDescription"))


# ---------------------------------------------------------------- check SQL
# The same results restated as SQL over the raw tables (see layer_sql).

DIM_COUNTRY_SQL = LAYER_LINES_SQL + "SELECT CountryID, Country FROM dim_country_rows"
DIM_DATE_SQL = LAYER_LINES_SQL + "SELECT * FROM dim_date_rows"
DIM_CUSTOMER_SQL = LAYER_LINES_SQL + "SELECT CustomerID, CountryID FROM dim_customer_rows"
DIM_PRODUCT_SQL = LAYER_LINES_SQL + "SELECT StockCode, ProductDescription FROM dim_product_rows"
TRANSACTION_CLASSES_SQL = LAYER_LINES_SQL + """
SELECT line_no, InvoiceNo, StockCode, CustomerID, DateID, Quantity, UnitPrice, total_value, CountryID, TransactionType
FROM fact_rows
"""


def _facts_of_type_sql(type_name: str) -> str:
    return LAYER_LINES_SQL + f"""
SELECT line_no, InvoiceNo, StockCode, CustomerID, DateID, Quantity, UnitPrice, total_value, CountryID
FROM fact_rows WHERE TransactionType = '{type_name}'
"""


FACT_SALES_SQL = _facts_of_type_sql("Sale")
FACT_FEES_SQL = _facts_of_type_sql("Fee")
FACT_CANCELLATIONS_SQL = _facts_of_type_sql("Cancellation")
UNCLASSIFIED_LINES_SQL = LAYER_LINES_SQL + """
SELECT line_no, InvoiceNo, StockCode, Quantity, UnitPrice,
       CASE WHEN is_rev AND is_fixed_fee THEN 'reversed_fee'
            WHEN NOT is_rev AND NOT is_fee THEN 'non_positive' END AS reason
FROM typed_lines WHERE TransactionType IS NULL
"""
