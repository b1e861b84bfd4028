"""Appending a day to the warehouse, and running the batch again with other data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import warehouse as W
from tillroll.sources.tables import read_table, write_table

from .conftest import data_dir

PARENTS = [("dim_country", "countryid"), ("dim_date", "dateid"), ("dim_product", "stockcode"),
           ("dim_customer", "customerid")]


def _orphans(read):
    facts = read("fact_all")
    return {name: facts.where(F.col(key).isNotNull()).join(read(name), key, "left_anti").count()
            for name, key in PARENTS}


def test_append_keeps_parents_and_repeats_safely(spark, scratch_dir):
    root = data_dir("sf0.001")
    for name, df in zip(["dim_country", "dim_product", "dim_customer"], jobs.wh_tables(spark, root)):
        write_table(df, scratch_dir, name)
    read = lambda name: read_table(spark, scratch_dir, name)
    first = {r.table_name: r.inserted for r in jobs.warehouse_append_load(spark, root, scratch_dir).collect()}
    assert first["fact_all"] == jobs.transaction_classes(spark, root).count()
    assert first["metrics"] == 6
    assert set(_orphans(read).values()) == {0}
    assert read("load_violations").count() > 0

    again = jobs.warehouse_append_load(spark, root, scratch_dir).collect()
    assert [(r.inserted, r.updated) for r in again] == [(0, 0)] * 6
    facts = read("fact_all")
    assert facts.count() == first["fact_all"] == facts.select("fact_id").distinct().count()


def test_new_lines_equal_to_stored_ones_are_kept(spark):
    def lines(numbers):
        return spark.createDataFrame([(n, "same") for n in numbers], "line_no long, invoiceno string")

    assert sorted(r.line_no for r in W.unseen_lines(lines([7, 8, 9, 12]), lines([1, 8, 9, 40])).collect()) == [7, 12]
    assert W.unseen_lines(lines([]), lines([1])).count() == 0


def test_lookups_leave_the_lines_in_place(spark):
    """With a broadcast limit below the export's size, lines are never shuffled, not even to drop copies."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")
    try:
        for job, joins in [(jobs.transaction_classes, 3), (jobs.silver_build, 2)]:
            text = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
            assert text.count("BroadcastHashJoin") == joins and "SortMergeJoin" not in text
            assert text.count("Exchange hashpartitioning") == 0
    finally:
        spark.conf.set(limit, before)
