"""Repeated lines: only lines that may have a copy are compared in full."""

import pytest

from tillroll.operators import silver
from tillroll.sources.export import INVOICE_LINE_SCHEMA


@pytest.mark.parametrize("broadcast", [0, 100])
def test_only_possible_copies_are_compared(spark, scratch_dir, monkeypatch, broadcast):
    monkeypatch.setattr(silver, "BROADCAST_HASHES", broadcast)
    same = ("I1", None, "text", 2, "1/5/2011 9:30", 0.0, None, "France")
    rows = [(1, *same), (2, *same[:5], -0.0, *same[6:]), (3, *same), (4, None, *same[1:]), (5, "I1", "text", None, *same[3:]),
            *[(10 + i, f"I{i}", "P", "x", 1, None, 1.0, 5.0, "Spain") for i in range(50)]]
    spark.createDataFrame(rows, INVOICE_LINE_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    found = silver.duplicate_lines(spark.read.parquet(f"{scratch_dir}/lines"))
    assert sorted(map(tuple, found.collect())) == [(2, 1, 2), (3, 1, 3)]
    assert not [f for f in found.inputFiles() if scratch_dir in f]
