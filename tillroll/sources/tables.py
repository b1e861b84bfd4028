"""Layer and warehouse tables stored as Parquet folders under a root path.

``write_table`` overwrites or appends a whole table.  A result that is made from
the table it replaces (a dimension merge) is first stored with ``measured``, so
the overwrite never deletes files that a plan still reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_folder


def table_location(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> int:
    """Write ``df`` as table ``name`` and return its row count, observed during the write."""
    obs = Observation(f"rows_{name}")
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_location(root, name))
    return int(obs.get["rows"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def measured(df: DataFrame) -> DataFrame:
    """Store a lookup table in the shared folder and read it back.

    The planner then knows its true size: it broadcasts a small lookup without
    shuffling the lines it is joined to, and shuffles both sides of a large one.
    """
    path = work_folder(df.sparkSession, "lookup")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(df: DataFrame) -> None:
    """Delete the folder of a table that was stored in the shared folder in this run."""
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.dirname(df.inputFiles()[0]))
    path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the table folder holds a committed write (Spark's _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(table_location(root, name), "_SUCCESS"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def loaded_tables(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of the given tables as they are stored."""
    parts = [read_table(spark, root, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a JDBC table (replace or append); the driver jar must be on the classpath."""
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
