"""Stages run one by one into a folder: tables, side tables and run-log rows."""

import os

import pytest

from tillroll import jobs
from tillroll.sources.export import read_run_log
from tillroll.sources.tables import read_table

from .conftest import data_dir


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


def test_merges_and_quarantine_replace_their_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    for name, job, note in [("dim_country", jobs.country_dim_merge, "is_new"), ("dim_product", jobs.product_dim_merge, "change"),
                            ("dim_customer", jobs.customer_dim_merge, "change")]:
        for _ in range(2):
            merged = job(spark, root, scratch_dir)
        assert same(read_table(spark, scratch_dir, name), merged.drop(note)) and same(merged, job(spark, root))
    late = jobs.unparseable_dates(spark, root, scratch_dir)
    assert same(read_table(spark, scratch_dir, "quarantine_unparseable_dates"), late)


def test_a_replace_load_is_logged(spark, scratch_dir):
    loaded = {r.table_name: r.row_count for r in jobs.warehouse_replace_load(spark, data_dir("sf0.001"), scratch_dir).collect()}
    log = read_run_log(spark, os.path.join(scratch_dir, "run_log")).collect()
    assert [(r.camada, r.status, r.registros_processados) for r in log] == [("load", "sucesso", loaded["fact_all"])]
