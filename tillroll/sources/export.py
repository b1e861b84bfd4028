"""Readers for the raw inputs, each with a declared schema.

The invoice-line export arrives as Parquet or as an ISO-8859-1 CSV with a
header.  Declaring the schema keeps the scan free of inference passes and lets
Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.sources.tables import measured

INVOICE_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
])

EXPORT_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields if f.name != "line_no"]

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("data_execucao", T.TimestampNTZType()),
    T.StructField("camada", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tempo_segundos", T.DoubleType()),
    T.StructField("registros_processados", T.LongType()),
])

WH_COUNTRY_SCHEMA = T.StructType([
    T.StructField("countryid", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WH_PRODUCT_SCHEMA = T.StructType([
    T.StructField("stockcode", T.StringType()),
    T.StructField("productdescription", T.StringType()),
    T.StructField("unitprice", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])

WH_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customerid", T.StringType()),
    T.StructField("countryid", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def table_path(root: str, name: str) -> str:
    """Path of a table named ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to a declared schema (names and types)."""
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """The invoice-line export, as Parquet, typed by INVOICE_LINE_SCHEMA."""
    return read_parquet_table(spark, path, INVOICE_LINE_SCHEMA)


def read_invoice_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The export as delivered: CSV with a header, quoted texts with doubled inner quotes and perhaps line breaks.

    The CSV carries no line number, so ``line_no`` counts the records: files
    by name, records in file order, headers left out.  A quoted line break
    makes it impossible to start reading inside a file, so each file is read by
    one task; a large export should come in several files.  The records are
    stored once as read, so the numbers hold even if a task is repeated.  A
    small table of record counts per file gives each file its first number.
    """
    schema = T.StructType([f for f in INVOICE_LINE_SCHEMA.fields if f.name != "line_no"])
    raw = (spark.read.schema(schema).option("header", True).option("encoding", encoding)
           .option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    read = measured(raw.select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"),
                               *EXPORT_COLUMNS))
    # Ids rise by one within a task, and a task reads a file from start to end.
    files = read.groupBy("_file").agg(F.count(F.lit(1)).alias("_records"), F.min("_at").alias("_first"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_records").over(before), F.lit(0)) + 1 - F.col("_first")
    starts = measured(files.select("_file", shift.alias("_shift")))
    return read.join(starts, "_file").select((F.col("_at") + F.col("_shift")).alias("line_no"), *EXPORT_COLUMNS)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The stage run log: Parquet, or a headerless CSV read with the five column names."""
    if path.endswith(".parquet"):
        return read_parquet_table(spark, path, RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).option("header", False).csv(path)
