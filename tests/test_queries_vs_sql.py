"""Every job with check SQL returns the same rows as the SQL run in DuckDB."""

import pytest

from tillroll import jobs
from tillroll.oracle import ORACLE_SQL

from .compare import assert_same_rows
from .conftest import data_dir

ORDERED = {"top_products_by_revenue", "wholesale_customers", "approx_top_products"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, ORACLE_SQL[name], ordered=name in ORDERED)
