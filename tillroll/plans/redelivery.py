"""Take in a redelivered full export: which invoices changed, and only their facts replaced.

A delivery is the export's eight columns without line numbers, so lines are
compared by content, copy for copy.  The stored fact table is partitioned by
sale month; a redelivery rewrites the months in which a changed invoice has or
had lines.  Countries and dates keep their ids, and new ones follow them.
Taking in the same delivery again changes nothing, so a load that broke off can
be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules
from tillroll.functions.dates import parse_invoice_time
from tillroll.functions.money import exact_line_value
from tillroll.operators import star
from tillroll.operators import warehouse as W
from tillroll.sources.export import EXPORT_COLUMNS
from tillroll.sources.tables import measured, table_location, write_table

MONTH = "sale_month"
TABLES = {
    "dim_country": "CountryID long, Country string",
    "dim_date": "DateID long, InvoiceDate timestamp_ntz, Year int, Month int, Day int, Weekday string, Hour int",
    "fact_all": """InvoiceNo string, StockCode string, CustomerID string, DateID long, Quantity long, UnitPrice double,
                   total_value double, CountryID long, TransactionType string, sale_month date""",
}


def invoice_changes(old: DataFrame, new: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Invoices with lines that the other delivery lacks: what changed, how many lines, and their value in each.

    Both deliveries are counted by content in one pass, so many copies of a line
    shrink to one row before the shuffle.  Lines without an invoice number count
    as one invoice.
    """
    sides = old.select(*EXPORT_COLUMNS, F.lit(1).alias("o"), F.lit(0).alias("n")).unionByName(
        new.select(*EXPORT_COLUMNS, F.lit(0).alias("o"), F.lit(1).alias("n")))
    lines = sides.groupBy(*EXPORT_COLUMNS).agg(F.sum("o").alias("o"), F.sum("n").alias("n"))

    def value(copies: str) -> Column:
        total = F.sum(exact_line_value(F.col("Quantity") * F.col(copies), "UnitPrice", rules))
        return F.coalesce(total.cast("double"), F.lit(0.0))

    invoices = lines.groupBy("InvoiceNo").agg(
        F.sum("o").alias("o"), F.sum("n").alias("n"),
        F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).alias("lines_removed"),
        F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).alias("lines_added"),
        value("o").alias("value_before"), value("n").alias("value_after"))
    change = F.when(F.col("o") == 0, "new").when(F.col("n") == 0, "withdrawn").otherwise("corrected")
    return invoices.where((F.col("lines_removed") > 0) | (F.col("lines_added") > 0)).select(
        "InvoiceNo", change.alias("change"), "lines_removed", "lines_added", "value_before", "value_after")


def stored(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the folder ``target``, with its declared columns."""
    return spark.read.schema(TABLES[name]).parquet(table_location(target, name))


def _facts(spark: SparkSession, lines: DataFrame, target: str, rules: RetailRules) -> DataFrame:
    """Facts of delivered lines, after their new countries and dates have joined the stored dimensions."""
    typed = lines.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate", rules))
    # Without line numbers, new members are numbered in the order of their values.
    for name, number, key, member_id in [("dim_country", star.dim_country, "Country", "CountryID"),
                                         ("dim_date", star.dim_date, "InvoiceDate", "DateID")]:
        held = stored(spark, target, name)
        members = number(typed.join(held.select(key), key, "left_anti").withColumn("line_no", F.col(key)))
        added = measured(members.withColumn(member_id, F.col(member_id) + F.lit(W.last_id(held, member_id))))
        write_table(added, target, name, "append")
    classified = star.classified_lines(typed.withColumn("line_no", F.lit(None).cast("long")), rules)
    dated = classified.withColumn(MONTH, F.trunc("InvoiceDate", "MM"))
    return star.fact_all(dated, stored(spark, target, "dim_date"), stored(spark, target, "dim_country"), [MONTH]).drop("line_no")


def store_delivery(spark: SparkSession, lines: DataFrame, target: str, rules: RetailRules = DEFAULT_RULES) -> None:
    """Store the fact table of a first delivery, with its countries and dates, in the folder ``target``."""
    for name in ("dim_country", "dim_date"):
        write_table(spark.createDataFrame([], TABLES[name]), target, name)
    write_table(_facts(spark, lines, target, rules), target, "fact_all", partition_by=[MONTH])


def take_redelivery(spark: SparkSession, old: DataFrame, new: DataFrame, target: str,
                    rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Bring the facts that ``store_delivery`` made of ``old`` in line with ``new``; return `invoice_changes`."""
    changes = measured(invoice_changes(old, new, rules))
    listed = changes.select(F.col("InvoiceNo").alias("_invoice"))

    def of_listed(df: DataFrame, how: str) -> DataFrame:
        return df.join(listed, F.col("InvoiceNo").eqNullSafe(F.col("_invoice")), how)

    def months(df: DataFrame) -> set:
        return {r[0] for r in df.select(MONTH).distinct().collect()}

    held, fresh = stored(spark, target, "fact_all"), measured(_facts(spark, of_listed(new, "left_semi"), target, rules))
    touched = months(of_listed(held, "left_semi")) | months(fresh)
    if not touched:
        return changes
    in_touched = F.col(MONTH).isin([m for m in touched if m])
    if None in touched:
        in_touched = F.coalesce(in_touched, F.lit(False)) | F.col(MONTH).isNull()
    result = measured(of_listed(held.where(in_touched), "left_anti").unionByName(fresh))
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH) \
        .parquet(table_location(target, "fact_all"))
    # A dynamic overwrite leaves months alone that have no rows any more.
    for month in touched - months(result):
        folder = f"{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}"
        result.drop(MONTH).limit(0).write.mode("overwrite").parquet(os.path.join(table_location(target, "fact_all"), folder))
    return changes
