"""Customer keys as text.

Customer ids arrive as doubles such as 100023.0.  The gold layer keys customers
by the text of the integer value followed by '.0' ('100023.0'); going through
a long avoids the '1.0E7' form a double-to-text cast gives for large ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_text(col="CustomerID", missing: str | None = None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = F.concat(F.when(~F.isnan(c), c).cast("long").cast("string"), F.lit(".0"))
    return text if missing is None else F.coalesce(text, F.lit(missing))
