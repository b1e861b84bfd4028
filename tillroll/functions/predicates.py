"""Line predicates.

A null InvoiceNo or StockCode fails every prefix and membership test, so the
negation of a test holds for it; each test is therefore null-safe (never null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_any(c, prefixes) -> Column:
    """True when the text starts with one of the prefixes (case-sensitive); false for null."""
    c = _col(c)
    test = None
    for p in prefixes:
        t = c.startswith(p)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def is_reversal(invoice="InvoiceNo", rules: RetailRules = DEFAULT_RULES) -> Column:
    """Cancellation or adjustment invoice."""
    return starts_with_any(invoice, rules.reversal_prefixes)


def in_codes(code, codes) -> Column:
    """Exact membership of a stock code in a code list; false for null."""
    return F.coalesce(_col(code).isin(list(codes)), F.lit(False))


def is_fee_code(code="StockCode", rules: RetailRules = DEFAULT_RULES) -> Column:
    return in_codes(code, rules.fee_codes)


def transaction_type(rules: RetailRules = DEFAULT_RULES) -> Column:
    """Sale, Fee or Cancellation for a silver line, null for a line of no class.

    Sale: not reversal, not fee, Quantity > 0 and UnitPrice > 0.
    Fee: fee code, not reversal.
    Cancellation: reversal whose code is not an unreversible fee code.
    The three tests are disjoint, so one pass classifies every line.
    """
    rev = is_reversal("InvoiceNo", rules)
    fee = is_fee_code("StockCode", rules)
    return (
        F.when(~rev & ~fee & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), F.lit(rules.sale))
        .when(fee & ~rev, F.lit(rules.fee))
        .when(rev & ~in_codes("StockCode", rules.unreversible_fee_codes), F.lit(rules.cancellation))
    )


def type_rank(col="TransactionType", rules: RetailRules = DEFAULT_RULES) -> Column:
    """Order of the fact types: Sale 1, Fee 2, Cancellation 3."""
    c = _col(col)
    return F.when(c == rules.sale, 1).when(c == rules.fee, 2).when(c == rules.cancellation, 3)
