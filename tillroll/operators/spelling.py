"""Misspelt words in product descriptions.

A word is compared only with words that share a key with it: the word itself or
what is left of it without one letter.  Words one slip apart always share such
a key, so no pair is missed, and the keys spread the vocabulary evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.layer_sql import LAYER_LINES_SQL

LETTERS = r"\p{L}+"


def _swapped(a: Column, b: Column) -> Column:
    """Whether exchanging two neighbouring letters of ``a`` gives ``b``."""
    swap = lambda i: F.concat(F.substring(a, 1, i - 1), F.substring(a, i + 1, 1), F.substring(a, i, 1), F.substring(a, i + 2, F.length(a)))
    return (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swap(i) == b)


def corrections(words: DataFrame, least_letters: int = 4, times: int = 10) -> DataFrame:
    """(word, suggestion) for words of ``words`` (word, spread) that a much commoner word resembles.

    The commoner word has at least ``times`` the spread and differs by one
    letter added, dropped or replaced, or by two neighbours swapped.  The
    commonest one is suggested, the first in code-point order among equals.
    """
    without_one = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
        F.substring(F.col("word"), 1, i - 1), F.substring(F.col("word"), i + 1, F.length("word"))))
    keyed = words.where(F.length("word") >= least_letters - 1) \
        .withColumn("key", F.explode(F.array_distinct(F.concat(F.array("word"), without_one))))
    rare = keyed.where(F.length("word") >= least_letters)
    common = keyed.select("key", F.col("word").alias("other"), F.col("spread").alias("other_spread"))
    pairs = rare.join(common, "key").where(F.col("other_spread") >= times * F.col("spread"))
    close = (F.levenshtein("word", "other") == 1) | _swapped(F.col("word"), F.col("other"))
    return pairs.where(close & (F.col("word") != F.col("other"))).groupBy("word") \
        .agg(F.min(F.struct(-F.col("other_spread"), "other"))["other"].alias("suggestion"))


def misspelt_descriptions(bronze: DataFrame) -> DataFrame:
    """(Description, word, suggestion, lines): the misspelt words of each description.

    A word's spread is the number of products that it describes, so a text
    copied to thousands of lines counts once.
    """
    texts = bronze.where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull()) \
        .groupBy("Description", F.upper("StockCode").alias("code")).agg(F.count(F.lit(1)).alias("lines"))
    found = F.array_distinct(F.regexp_extract_all(F.upper("Description"), F.lit(LETTERS), F.lit(0)))
    spread = texts.select("code", F.explode(found).alias("word")).groupBy("word").agg(F.count_distinct("code").alias("spread"))
    described = texts.groupBy("Description").agg(F.sum("lines").alias("lines")).select("Description", "lines", F.explode(found).alias("word"))
    return described.join(corrections(spread), "word").select("Description", "word", "suggestion", "lines")


# ---------------------------------------------------------------- check SQL
# The same result restated as SQL over the raw tables (see layer_sql), comparing all words with all words.

MISSPELT_DESCRIPTIONS_SQL = LAYER_LINES_SQL + r"""
, texts AS (
  SELECT Description, upper(StockCode) AS code, unnest(list_distinct(regexp_extract_all(upper(Description), '\p{L}+'))) AS word
  FROM (SELECT DISTINCT Description, StockCode FROM bronze_lines WHERE StockCode IS NOT NULL AND Description IS NOT NULL)),
spreads AS (SELECT word, count(DISTINCT code) AS spread FROM texts GROUP BY word),
corrected AS (
  SELECT a.word, b.word AS suggestion, row_number() OVER (PARTITION BY a.word ORDER BY b.spread DESC, b.word) AS place
  FROM spreads a JOIN spreads b ON b.spread >= 10 * a.spread AND abs(length(a.word) - length(b.word)) <= 1
  WHERE length(a.word) >= 4 AND damerau_levenshtein(a.word, b.word) = 1)
SELECT t.Description, t.word, c.suggestion, l.lines
FROM (SELECT DISTINCT Description, word FROM texts) t JOIN corrected c ON t.word = c.word AND c.place = 1
JOIN (SELECT Description, count(*) AS lines FROM bronze_lines WHERE StockCode IS NOT NULL GROUP BY Description) l USING (Description)
"""
