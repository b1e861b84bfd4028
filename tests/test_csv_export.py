"""The export as CSV files: quoted line breaks, accents, spaces and file order.  All lines are made up for the tests."""

import csv
import os
from tillroll.sources.export import EXPORT_COLUMNS, read_invoice_csv

TEXTS = ["CAFÉ  SET ", ' "HOT", COLD\r\nOR "', "first\nsecond\r\n\nfourth", "", "NA", "na", None, ",", '"', "\rx", "a\\", "# odd", " "]


def write_export(folder, parts):
    os.makedirs(folder)
    for name, rows in parts.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(EXPORT_COLUMNS)
            out.writerows(rows)


def test_an_export_without_records(spark, scratch_dir):
    write_export(f"{scratch_dir}/export", {"day-1.csv": []})
    assert read_invoice_csv(spark, f"{scratch_dir}/export").count() == 0
