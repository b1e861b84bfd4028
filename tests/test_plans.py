"""Plan checks: no Python in the hot path, pruned scans, pushed filters."""

import pytest

from tillroll import jobs

from .conftest import data_dir

# Jobs that write tables, run streams or fit models when called.
ACTING = {"warehouse_replace_load", "warehouse_append_load", "medallion_batch_run", "frequent_itemsets",
          "customer_segments_kmeans", "product_copurchase_components"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERY_JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                    and n in {
                        "bronze_ingest", "silver_build", "transaction_classes", "dim_customer", "rfm",
                        "most_purchased_products", "kpi_metrics", "daily_sales", "top_products_by_revenue",
                        "customers_by_country", "quality_report", "duplicate_lines", "customer_profile",
                        "cohort_retention", "late_arrivals", "warehouse_fact_conform", "product_pair_counts",
                        "rfm_quintile_segments", "constraint_violations", "foreign_key_violations"})


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(jobs.bulk_lines(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,5000)]" in plan
    assert "Description" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(jobs.run_status_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<status:string>" in plan
