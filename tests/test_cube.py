"""The sales cube on small facts made up for the test."""

import datetime as dt
import itertools
import random

from tillroll.operators.cube import DIMENSIONS, sales_cube

FACTS = """InvoiceNo string, StockCode string, CustomerID string, DateID long, CountryID long, Quantity long, total_value double,
           TransactionType string"""


def made_up_sales(spark, lines):
    """Invoices and customers that span months, countries and products, some of them missing."""
    draw = random.Random(5)
    rows = [(draw.choice([None, *"abcdefgh"]), draw.choice([None, "P", "Q", "R"]), draw.choice(["Unknown", "1.0", "2.0", "3.0"]),
             draw.choice([None, 1, 2, 3]), draw.choice([None, 1, 2]), draw.randint(1, 9), 0.5 * draw.randint(1, 9),
             draw.choice(["Sale", "Sale", "Fee"])) for _ in range(lines)]
    dates = [(1, dt.datetime(2011, 1, 5)), (2, dt.datetime(2011, 1, 9)), (3, dt.datetime(2011, 2, 1))]
    return (rows, dict(dates), spark.createDataFrame(rows, FACTS), spark.createDataFrame(dates, "DateID long, InvoiceDate timestamp_ntz"),
            spark.createDataFrame([(1, "France"), (2, "Spain")], "CountryID long, Country string"))


def test_every_level_counts_its_own_orders_and_customers(spark):
    rows, days, *tables = made_up_sales(spark, 90)
    want = {}
    for invoice, code, who, day, country, units, value, kind in rows:
        if kind != "Sale":
            continue
        month = days[day].date().replace(day=1) if day else None
        values = (month, {1: "France", 2: "Spain"}.get(country), code)
        for kept in itertools.product([True, False], repeat=3):
            level = "+".join(d for d, k in zip(DIMENSIONS, kept) if k) or "all"
            cell = want.setdefault((level, *[v if k else None for v, k in zip(values, kept)]), [set(), set(), 0, 0.0])
            cell[0].update({invoice} - {None})
            cell[1].update({who} - {"Unknown"})
            cell[2] += units
            cell[3] += value
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales_cube(*tables).collect()}
    assert got == {k: (len(o), len(c), u, g) for k, (o, c, u, g) in want.items()}
    assert sales_cube(tables[0].where("false"), *tables[1:]).isEmpty()


def test_the_cube_is_not_formed_from_single_lines(spark):
    """Each line may be copied once for its order and once for its customer, not for every level."""
    *_, facts, dates, countries = made_up_sales(spark, 9)
    plan = sales_cube(facts, dates, countries)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1
    assert "Aggregate" in plan[plan.index("Expand"):].split("Window")[0]
