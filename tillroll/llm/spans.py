"""Places of regular-expression matches in texts, as Spark columns.

Spark returns the matched texts but not where they are.  `find_spans` takes the
pieces between matches from `split` and adds up lengths, so a span's start and
end count code points and nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def in_blocks(items: Column) -> Column:
    """The array cut into arrays of ``BLOCK`` items, the last one shorter."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(items, b * BLOCK + 1, BLOCK))
    return F.when(F.size(items) > 0, blocks).otherwise(F.slice(F.array(items), 1, 0))


def running(values: Column, combine: Callable[[Column, Column], Column], first: int) -> Column:
    """For each integer of an array, ``first`` combined with all integers before it.

    An array grows by copying, so one pass over many values would take time with
    their square.  Blocks are combined first and then filled in.
    """
    def before(numbers: Column, start: Column) -> Column:
        begin = F.struct(start.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(numbers, begin, lambda state, n: F.struct(
            combine(state["at"], n).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out")), lambda state: state["out"])

    def filled(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(first), combine))
        return F.flatten(F.zip_with(blocks, before(totals, F.lit(first)), before))

    return F.when(F.size(values) > BLOCK, bind(in_blocks(values), filled)).otherwise(before(values, F.lit(first)))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches of ``pattern``: array of (start, end, value).

    The pattern must not match an empty string.  A null text gives an empty array.
    """
    def place(found: Column) -> Column:
        pairs = F.zip_with(found, F.slice(F.split(text, pattern), 1, F.size(found)), lambda value, gap: F.struct(
            value.alias("value"), F.char_length(gap).alias("gap"), F.char_length(value).alias("n")))
        return bind(pairs, lambda pairs: F.zip_with(
            pairs, bind(F.transform(pairs, lambda p: p["gap"] + p["n"]), lambda sizes: running(sizes, lambda a, b: a + b, 0)),
            lambda p, at: F.struct((at + p["gap"]).alias("start"), (at + p["gap"] + p["n"]).alias("end"), p["value"].alias("value"))))

    found = F.when(text.rlike(pattern), bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place))
    return F.coalesce(found, F.array().cast(SPAN))


def label_spans(spans: Column, kind: str, order: int) -> Column:
    """(start, order, end, kind) of each span."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("rank"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def without_overlaps(spans: Column, taken: Column) -> Column:
    """The spans that share no character with a span of ``taken``, in their order."""
    def free(ranges: Column) -> Column:
        # With the furthest end so far in place of each end, most blocks can be passed over.
        ends = bind(F.transform(ranges, lambda r: r["end"]), lambda e: running(e, lambda a, b: F.greatest(a, b), 0))
        reach = F.zip_with(ranges, ends, lambda r, e: F.struct(r["start"].alias("start"), F.greatest(e, r["end"]).alias("end")))
        return bind(bind(reach, in_blocks), lambda blocks: F.filter(spans, lambda s: ~F.exists(blocks, lambda block: (
            (block[0]["start"] < s["end"]) & (F.element_at(block, -1)["end"] > s["start"])
            & F.exists(block, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"]))))))

    ranges = F.array_sort(F.transform(taken, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))))
    return F.when((F.size(spans) == 0) | (F.size(taken) == 0), spans).otherwise(bind(ranges, free))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by ``[KIND]``; overlapping spans count as one, named by the first."""
    def fill(block: Column) -> Column:
        first = block[0]["at"]
        # A place is found by walking from the start of a string, so each block first cuts out its own part.
        return bind(F.substring(text, first + 1, F.element_at(block, -1)["start"] - first), lambda part: F.transform(
            block, lambda s: F.concat(F.substring(part, s["at"] - first + 1, s["start"] - s["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))))

    def masked(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        placed = F.zip_with(spans, bind(ends, lambda e: running(e, lambda a, b: F.greatest(a, b), 0)), lambda s, at: F.struct(
            at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
        apart = F.filter(placed, lambda s: s["start"] >= s["at"])
        filled = F.flatten(F.transform(bind(apart, in_blocks), fill))
        whole = F.concat(F.array_join(filled, ""), F.substring(text, F.array_max(ends) + 1, F.char_length(text)))
        return F.when(F.size(spans) > 0, whole).otherwise(text)

    return bind(F.array_sort(spans), masked)
