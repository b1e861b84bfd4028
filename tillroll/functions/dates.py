"""Invoice-time parsing.

The export writes times as M/d/yyyy H:mm: month, day and hour with one or two
digits, a four-digit year and two-digit minutes.  Text that does not fit the
pattern exactly, or names no real date or time, parses to null.  Parsing uses
JVM built-ins only, so it stays inside whole-stage code generation, and builds
the wall-clock time directly, so it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules


def parse_invoice_time(col="InvoiceDate", rules: RetailRules = DEFAULT_RULES) -> Column:
    """Parsed timestamp_ntz of an invoice-time text, null when unreadable.

    One regular-expression test checks the shape; the parts are then cut out
    with ``substring_index`` (plain string scans, several times cheaper than
    one regex extraction per part) and validated by ``try_make_timestamp_ntz``.
    """
    c = F.col(col) if isinstance(col, str) else col
    month = F.substring_index(c, "/", 1)
    day = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    rest = F.substring_index(c, "/", -1)
    year = F.substring_index(rest, " ", 1)
    clock = F.substring_index(rest, " ", -1)
    hour = F.substring_index(clock, ":", 1)
    minute = F.substring_index(clock, ":", -1)
    ts = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                  hour.cast("int"), minute.cast("int"), F.lit(0))
    return F.when(c.rlike(rules.invoice_time_regex), ts).cast("timestamp_ntz")


def weekday_name(ts: Column) -> Column:
    """Full English day name, e.g. 'Wednesday'."""
    return F.date_format(ts, "EEEE")


def whole_days_between(start: Column, end: Column) -> Column:
    """Complete 24-hour periods from start to end (23 h 59 min gives 0)."""
    return F.timestamp_diff("DAY", start, end)


def wall_clock(at) -> Column:
    """A timestamp_ntz literal with the wall-clock fields of ``at``, whatever the time zones."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
