"""Places of matches, overlaps and masking against plain Python, also for texts with thousands of matches.

All texts are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from tillroll.llm import spans


def test_places_overlaps_and_masks_match_plain_python(spark):
    draw = random.Random(3)
    texts = ["", None, "no digits é", "7", "é12 \U0001F6003x45"] + [
        "".join(draw.choice("ab é\U0001F60012") for _ in range(n)) for n in (30, 700, 6000, 30_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    label = lambda pattern, kind, rank: spans.label_spans(spans.find_spans(F.col("text"), pattern), kind, rank)
    rows = table.select("id", "text", label("[0-9]+", "digit", 0).alias("a"), label("[ab12]{3}", "mixed", 1).alias("b")).select(
        "id", "a", "b", spans.without_overlaps(F.col("b"), F.col("a")).alias("free"),
        spans.redact(F.col("text"), F.concat("a", "b")).alias("masked")).collect()
    for row in rows:
        text = texts[row.id]
        a, b = ([m.span() for m in re.finditer(p, text or "")] for p in ("[0-9]+", "[ab12]{3}"))
        place = lambda found: [(s.start, s.end) for s in found]
        assert place(row.a) == a and place(row.b) == b
        taken = {i for start, end in a for i in range(start, end)}
        assert place(row.free) == [s for s in b if not taken & set(range(*s))]
        masked, at = "", 0
        for start, rank, end in sorted([(s, 0, e) for s, e in a] + [(s, 1, e) for s, e in b]):
            if start >= at:
                masked += text[at:start] + ("[MIXED]" if rank else "[DIGIT]")
            at = max(at, end)
        assert row.masked == (None if text is None else masked + text[at:])
