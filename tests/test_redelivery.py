"""A redelivered export replaces the facts of changed invoices only."""

from tillroll.plans.redelivery import store_delivery, stored, take_redelivery
from tillroll.sources.export import EXPORT_COLUMNS, INVOICE_LINE_SCHEMA


def line(invoice, quantity=1, date="1/5/2011 9:00", code="10001", customer=7.0):
    return invoice, code, "MUG", quantity, date, 2.5, customer, "France"


def test_only_changed_invoices_are_replaced(spark, scratch_dir):
    schema = INVOICE_LINE_SCHEMA[1:]
    frame = lambda rows: spark.createDataFrame(rows, type(INVOICE_LINE_SCHEMA)(list(schema))).select(*EXPORT_COLUMNS)
    # 1 is unchanged, 2 loses one of two equal lines, 3 goes with its whole month, 4 is new, and the lines without a number change.
    old = frame([line("1"), line("1"), line("2"), line("2"), line("3", date="3/1/2011 8:00"), line(None, date="no time")])
    new = frame([line("2"), line("1"), line("1"), line("4", 3, "2/2/2011 10:00"), line(None, 2)])
    store_delivery(spark, old, scratch_dir)
    for _ in range(2):
        changes = sorted(map(tuple, take_redelivery(spark, old, new, scratch_dir).collect()), key=str)
        assert changes == sorted([("2", "corrected", 1, 0, 5.0, 2.5), ("3", "withdrawn", 1, 0, 2.5, 0.0), ("4", "new", 0, 1, 0.0, 7.5),
                                  (None, "corrected", 1, 1, 2.5, 5.0)], key=str)
        facts = stored(spark, scratch_dir, "fact_all")
        rows = sorted(((r.InvoiceNo, r.Quantity, str(r.sale_month)) for r in facts.collect()), key=str)
        assert rows == sorted([("1", 1, "2011-01-01"), ("1", 1, "2011-01-01"), ("2", 1, "2011-01-01"), ("4", 3, "2011-02-01"),
                               (None, 2, "2011-01-01")], key=str)
        assert stored(spark, scratch_dir, "dim_date").count() == 3
    assert take_redelivery(spark, new, new, scratch_dir).isEmpty() and stored(spark, scratch_dir, "fact_all").count() == 5
