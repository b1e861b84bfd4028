"""Monthly deliveries add up to the whole history, and loading them again adds nothing."""

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import star
from tillroll.plans.backfill import WAREHOUSE_BACKFILL_SQL, backfill, with_delivery
from tillroll.sources.export import read_run_log
from tillroll.sources.tables import read_table

from .compare import assert_same_rows
from .conftest import data_dir


COUNTS = {"dim_country": "new_countries", "dim_date": "new_dates", "dim_customer": "new_customers",
          "dim_product": "new_products", "fact_all": "new_facts"}


def test_deliveries_add_up_to_the_history(spark, scratch_dir):
    root = data_dir("odd")
    loaded = jobs.warehouse_backfill(spark, root, scratch_dir)
    assert_same_rows(loaded, root, WAREHOUSE_BACKFILL_SQL)
    table = lambda name: read_table(spark, scratch_dir, name)
    totals = loaded.groupBy().sum().first().asDict()
    assert {name: table(name).count() for name in COUNTS} == {name: totals[f"sum({column})"] for name, column in COUNTS.items()}

    # Ids equal those of a load of the whole history at once.
    for name, whole in [("dim_country", jobs.dim_country), ("dim_date", jobs.dim_date)]:
        ids = whole(spark, root)
        assert table(name).select(*ids.columns).exceptAll(ids.withColumn(ids.columns[0], F.col(ids.columns[0]).cast("int"))).isEmpty()
    for name, key in [("dim_country", "countryid"), ("dim_date", "dateid"), ("dim_product", "stockcode"), ("dim_customer", "customerid")]:
        assert table("fact_all").where(F.col(key).isNotNull()).join(table(name), key, "left_anti").isEmpty()
    last = table("metrics").where(F.col("delivery") == loaded.agg(F.max("delivery")).first()[0])
    assert {r.metric_name: float(r.metric_value) for r in last.collect()} == pytest.approx(
        {r.Metrics: r.Value for r in jobs.kpi_metrics(spark, root).collect()}, abs=0.01)


def test_a_repeated_load_changes_nothing(spark, scratch_dir):
    silver = jobs.silver(spark, data_dir("sf0.001"), jobs.CLASSIFY_COLUMNS + ["Description"]).where("line_no < 900")
    load = lambda lines: backfill(spark, lines, scratch_dir, jobs.DEFAULT_LOAD_TIME)
    sizes = lambda: {name: read_table(spark, scratch_dir, name).count() for name in [*COUNTS, "metrics"]}
    first = load(silver.where("line_no < 500"))
    assert first.count() < 3
    before = sizes()
    again = load(silver.where("line_no < 500")).groupBy().sum().first().asDict()
    assert [again[f"sum({column})"] for column in COUNTS.values()] == [0] * 5 and sizes() == before
    # The rest of a month adds its own lines only.
    load(silver)
    facts = read_table(spark, scratch_dir, "fact_all")
    assert facts.count() == facts.select("line_no").distinct().count() == facts.select("fact_id").distinct().count() \
        == star.classified_lines(silver).count()
    log = read_run_log(spark, f"{scratch_dir}/run_log").collect()
    assert len(log) >= 3 and {(r.camada, r.status) for r in log} == {("load", "sucesso")}


def test_late_and_unreadable_lines_count_where_they_arrive(spark):
    times = [None, "2011-01-30", "2010-12-01", None, "2011-02-01", "2011-01-31"]
    lines = spark.createDataFrame(list(enumerate(times)), "line_no long, t string").select("line_no", F.col("t").cast("timestamp_ntz").alias("InvoiceDate"))
    got = {r.line_no: r.delivery and r.delivery.month for r in with_delivery(lines).collect()}
    assert got == {0: None, 1: 1, 2: 1, 3: 1, 4: 2, 5: 2}
