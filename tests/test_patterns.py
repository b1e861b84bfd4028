"""Frequent patterns against brute force, on histories made up for the tests."""

import itertools
import random

import pyarrow as pa

from tillroll.operators import patterns


def test_sets_are_counted_in_every_batch(spark):
    draw = random.Random(3)
    baskets = [[i for i in range(7) if draw.random() < 0.55] for _ in range(400)]
    held = {s: sum(set(s) <= set(b) for b in baskets) for size in range(1, 8) for s in itertools.combinations(range(6), size)}
    # The last item is in no basket that is kept.
    rows = spark.createDataFrame([([i for i in b if i < 6],) for b in baskets], "items array<int>").repartition(5)
    found = patterns.frequent_patterns(rows, [held[(i,)] for i in range(6)], 40, patterns.longer_sets, patterns.count_sets)
    assert found == {s: n for s, n in held.items() if n >= 40 or len(s) == 1} and max(map(len, found)) >= 4


def test_sequences_take_later_days_only():
    bought = [[(0, 5), (1, 5)], [(0, 5), (1, 6), (0, 7)], [(1, -9), (0, -8), (1, -7), (1, 3)], []]
    histories = pa.array([[item * patterns.DAYS + day + patterns.DAYS // 2 for item, day in h] for h in bought], pa.list_(pa.int64()))
    asked = [(0, 0), (0, 1), (1, 0), (0, 1, 0), (1, 0, 1), (1, 0, 2), (1, 1, 1)]
    assert patterns.count_sequences(histories, 3, asked).tolist() == [1, 2, 2, 1, 1, 0, 1]
