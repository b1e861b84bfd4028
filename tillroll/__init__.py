"""tillroll: invoice-line analytics for an online gift retailer on Apache Spark.

The package turns a raw invoice-line export into bronze, silver and gold
tables, models them as a star schema of sales, fees and cancellations, and
computes customer RFM, favourite products, sales KPIs, SQL reports,
data-quality scores, warehouse loads and run-log statistics.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst sees
the whole plan and the work spreads over the cluster.
"""

from tillroll.config import RetailRules, DEFAULT_RULES

__all__ = ["RetailRules", "DEFAULT_RULES"]
