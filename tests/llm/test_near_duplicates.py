"""Which rows stay when near-duplicates go."""

from tillroll.llm import simhash


def test_rows_without_an_id_stay(spark):
    rows = [(3, "one two three four"), (1, "One two three four"), (2, "another text of some words"), (None, "one two three four"),
            (None, None), (4, "another text of some words")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[2], rows[3], rows[4]], key=str)
