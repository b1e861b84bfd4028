"""Lines that were sent twice, on rows made up for the tests."""

from tillroll.operators import bronze
from tillroll.operators.bronze import bronze_lines

SCHEMA = ("line_no long, InvoiceNo string, StockCode string, Description string, Quantity long, "
          "InvoiceDate string, UnitPrice double, CustomerID double, Country string")


def test_lines_stay_in_place_and_copies_go(spark, scratch_dir):
    lines = [(i, "500001", "A", None if i % 3 else "MUG", 1, "1/1/2011 9:00", 2.0, None if i % 2 else 1.0, "France") for i in range(60)]
    spark.createDataFrame(lines + lines[:5] + lines[:2], SCHEMA).repartition(4).write.parquet(f"{scratch_dir}/lines")
    found = bronze_lines(spark.read.parquet(f"{scratch_dir}/lines"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == lines
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_line_numbers_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(bronze, "measured", noted)
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c")], "line_no long, InvoiceNo string")
    assert sorted(map(str, bronze.keep_line_once(lines).collect())) == sorted(map(str, lines.distinct().collect()))
    counted, before = plans[0].split("Exchange", 1)
    assert "HashAggregate" in counted and "HashAggregate" not in before
