"""Money arithmetic.

Line values stay doubles, as in the export.  Reported money is summed exactly:
each price is read as a decimal, multiplied by the integer quantity and summed
as a decimal, then rounded half away from zero and returned as a double.  Exact
sums do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules


def line_value(qty="Quantity", price="UnitPrice") -> Column:
    """Signed, unrounded Quantity x UnitPrice as a double."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def exact_line_value(qty="Quantity", price="UnitPrice", rules: RetailRules = DEFAULT_RULES) -> Column:
    """Quantity x UnitPrice as an exact decimal; null if the price is too large for one."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(20,0)") * p.try_cast(f"decimal({rules.price_precision},{rules.price_scale})")


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` to 2 places, half away from zero, from the exact quotient, as a double.

    Dividing decimals first would round twice: 0.00499975 becomes 0.005 and then 0.01.
    """
    doubled, step = F.abs(total) * 200 + count, count * 2
    cents = (doubled - doubled % step) / step
    return (F.signum(total) * cents.cast("double") / 100).cast("double")


def rounded_money(dec: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(dec, places).cast("double")
