"""Secrets in texts: known patterns, and random strings found by a battery of tests.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Beyond them, every long run of code characters that mixes letters
with digits is a candidate; an equals sign parts a name from its value, or pads
the end.  The characters tell the encoding (hexadecimal, base 32, 36 or 64), and
three tests ask whether it looks drawn at random from
that alphabet: chi-squared for even use of the characters, the number of runs
of small and large characters, and the correlation of neighbours.  Each gives a
chance between 0 and 1; three times the smallest, at most 1, is the candidate's.

Truly random strings spread their chances evenly, ordinary identifiers pile up
near zero.  Within each encoding and band of lengths, the upper half of the
chances shows how many random strings there are, and so what share of those
above any cut are false.  The cut is the lowest at which that share stays within
``false_share``.  The counts behind it cover all documents and form a table of
fixed size.

Everything runs as Spark columns.  Null texts count as empty and have no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.spans import bind, find_spans, label_spans, redact, spans_text, without_overlaps
from tillroll.session import checkpoint_dir

_KEYWORD = r"(?:(?i:password|passwd|secret|token|api_?key))"
ASSIGN = _KEYWORD + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = "^" + _KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:=++(?![A-Za-z0-9+/_-]))?+"

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BANDS = (32, 48, 96)
BINS = 20


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds z, to about 0.0002."""
    return bind(z, lambda z: 1 / (1 + F.exp(F.least(F.lit(500.0), 1.5976 * z + 0.07056 * F.pow(z, F.lit(3.0))))))


def encoding(value: Column) -> Column:
    """The alphabet that a string is written in; null for words, numbers and separated names."""
    return (F.when(~value.rlike("[0-9]") | ~value.rlike("[A-Za-z]"), None)
            .when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(value.rlike("^[A-Z2-7]+=*$"), "base32")
            .when(value.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)=*$"), "base36")
            .when(value.rlike("^[A-Za-z0-9+/_-]+=*$") & value.rlike("[a-z]") & value.rlike("[A-Z]"), "base64"))


def randomness(value: Column, kind: Column) -> Column:
    """Chance of a string at least this uneven if its characters were drawn at random."""
    size = F.when(kind == "hex", 16.0).when(kind == "base32", 32.0).when(kind == "base36", 36.0).otherwise(64.0)
    alphabet = F.when(kind == "hex", ALPHABETS["hex"]).when(kind == "base32", ALPHABETS["base32"]) \
        .when(kind == "base36", ALPHABETS["base36"]).otherwise(ALPHABETS["base64"])
    plain = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")
    plain = F.when(kind.isin("hex", "base36"), F.lower(plain)).otherwise(plain)

    def tests(plain: Column, codes: Column) -> Column:
        n = F.size(codes).cast("double")
        add = lambda total, x: total + x
        # A character's count is what the string loses without it.
        counts = F.transform(F.split(alphabet, ""), lambda c: F.pow(n - F.char_length(F.replace(plain, c, F.lit(""))), F.lit(2.0)))
        chi = size / n * F.aggregate(counts, F.lit(0.0), add) - n
        freedom = size - 1
        # Wilson and Hilferty's cube root brings chi-squared close to normal.
        even = (F.pow(F.greatest(chi, F.lit(0.0)) / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        products = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: (a - middle) * (b - middle))

        def neighbours(products: Column) -> Column:
            # Neighbours from different halves of the alphabet have a negative product.
            turns = F.size(F.filter(products, lambda p: p < 0)).cast("double")
            runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = F.aggregate(products, F.lit(0.0), add) / (spread * F.sqrt(n - 1))
            return F.least(2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial)))

        return F.least(F.lit(1.0), 3 * F.least(_upper_tail(even), bind(products, neighbours)))

    def placed(plain: Column) -> Column:
        places = F.transform(F.split(plain, ""), lambda c: (F.position(c, alphabet) - 1).cast("double"))
        return bind(places, lambda codes: tests(plain, codes))

    return bind(plain, placed)


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each known pattern."""
    assign = F.filter(find_spans(text, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 6)
    return {"assign": assign, "access": find_spans(text, ACCESS), "hex": find_spans(text, HEX)}


def _examined(docs: DataFrame, *keep: str) -> DataFrame:
    """``base`` (labelled spans by start) and ``random`` (candidates with encoding, band and chance) of each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(*keep, *[spans.alias(f"_{kind}") for kind, spans in base_spans(text).items()],
                        find_spans(text, CANDIDATE).alias("_long"))
    labelled = [label_spans(F.col(f"_{k}"), k, i) for i, k in enumerate(("assign", "access", "hex"))]

    def judged(s: Column) -> Column:
        n = s["end"] - s["start"]
        band = F.lit(0)
        for i, limit in enumerate(BANDS):
            band = F.when(n >= limit, i + 1).otherwise(band)
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("encoding"), band.alias("band"),
                        F.floor(randomness(s["value"], s["kind"]) * (BINS - 1e-9)).cast("int").alias("bin"))

    named = F.transform("_long", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    s["value"].alias("value"), encoding(s["value"]).alias("kind")))
    named = F.filter(named, lambda s: s["kind"].isNotNull())
    return found.select(*keep, F.array_sort(F.concat(*labelled)).alias("base"), F.transform(named, judged).alias("random"))


def random_cuts(examined: DataFrame, false_share: float = 0.1) -> dict[tuple[str, int], int]:
    """For each encoding and length band, the lowest bin from which candidates count as random.

    The table collected has at most encodings x bands x bins rows.
    """
    counts = examined.select(F.explode("random").alias("c")).groupBy("c.encoding", "c.band", "c.bin").count()
    table: dict[tuple[str, int], list[int]] = {}
    for kind, band, place, n in counts.collect():
        table.setdefault((kind, band), [0] * BINS)[place] = n
    cuts = {}
    for group, bins in table.items():
        random = 2 * sum(bins[BINS // 2:])
        for cut in range(BINS // 2 + 1):
            above = sum(bins[cut:])
            if above and 1 - random * (BINS - cut) / BINS / above <= false_share:
                cuts[group] = cut
                break
    return cuts


def _accepted(cuts: dict[tuple[str, int], int]) -> Column:
    """Labelled spans of the random candidates above their group's cut and outside known patterns."""
    def passes(c: Column) -> Column:
        ok = F.lit(False)
        for (kind, band), cut in sorted(cuts.items()):
            ok = ok | ((c["encoding"] == kind) & (c["band"] == band) & (c["bin"] >= cut))
        return ok

    chosen = without_overlaps(F.filter("random", passes), F.col("base"))
    return F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("rank"),
                                                  c["end"].alias("end"), F.lit("random").alias("kind")))


def find_secrets(docs: DataFrame, false_share: float = 0.1) -> DataFrame:
    """(doc_id, base, spans): labelled spans of known patterns, and all spans, in order of their start."""
    checkpoint_dir(docs.sparkSession)
    examined = _examined(docs, "doc_id").checkpoint()
    cuts = random_cuts(examined, false_share)
    return examined.select("doc_id", "base", F.array_sort(F.concat("base", _accepted(cuts))).alias("spans"))


def mask_secrets(docs: DataFrame, false_share: float = 0.1) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; all rows and columns stay."""
    cuts = random_cuts(_examined(docs), false_share)
    whole = docs.select(F.struct("*").alias("row"), "text")
    masked = redact(F.col("text"), F.concat("base", _accepted(cuts)))
    return _examined(whole, "row", "text").select(F.col("row").withField("text", masked).alias("row")).select("row.*")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
