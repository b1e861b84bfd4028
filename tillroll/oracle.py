"""Check SQL for each query, keyed by query name.

Each statement restates a query's result in plain SQL over the raw tables
(registered as views under their own names) for an independent engine such as
DuckDB; tests run both and compare.  The statements live beside each query's
operator code; this module only gathers them.
"""

from tillroll.operators import analytics as A
from tillroll.operators import approx as X
from tillroll.operators import baskets as B
from tillroll.operators import monitoring as M
from tillroll.operators import returns as C
from tillroll.operators import silver as S
from tillroll.operators import cube, spelling, star
from tillroll.operators import warehouse as W

ORACLE_SQL = {
    "stock_write_offs": C.STOCK_WRITE_OFFS_SQL,
    "sales_cube": cube.SALES_CUBE_SQL,
    "misspelt_descriptions": spelling.MISSPELT_DESCRIPTIONS_SQL,
    "cancellation_matches": C.CANCELLATION_MATCHES_SQL,
    "bronze_ingest": S.BRONZE_INGEST_SQL,
    "silver_build": S.SILVER_BUILD_SQL,
    "first_valid_description": S.FIRST_VALID_DESCRIPTION_SQL,
    "description_repair": S.DESCRIPTION_REPAIR_SQL,
    "repair_summary": S.REPAIR_SUMMARY_SQL,
    "null_recoverability_customer": S.NULL_RECOVERABILITY_CUSTOMER_SQL,
    "null_recoverability_description": S.NULL_RECOVERABILITY_DESCRIPTION_SQL,
    "duplicate_lines": S.DUPLICATE_LINES_SQL,
    "bulk_lines": S.BULK_LINES_SQL,
    "inconsistent_lines": S.INCONSISTENT_LINES_SQL,
    "unparseable_dates": S.UNPARSEABLE_DATES_SQL,
    "description_variants": S.DESCRIPTION_VARIANTS_SQL,
    "customer_country_conflicts": S.CUSTOMER_COUNTRY_CONFLICTS_SQL,
    "product_drilldown": S.PRODUCT_DRILLDOWN_SQL,
    "late_arrivals": S.LATE_ARRIVALS_SQL,
    "dim_country": star.DIM_COUNTRY_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "transaction_classes": star.TRANSACTION_CLASSES_SQL,
    "gold_build": star.TRANSACTION_CLASSES_SQL,
    "fact_sales": star.FACT_SALES_SQL,
    "fact_fees": star.FACT_FEES_SQL,
    "fact_cancellations": star.FACT_CANCELLATIONS_SQL,
    "unclassified_lines": star.UNCLASSIFIED_LINES_SQL,
    "rfm": A.RFM_SQL,
    "top_product_by_units": A.TOP_PRODUCT_BY_UNITS_SQL,
    "top_product_by_invoices": A.TOP_PRODUCT_BY_INVOICES_SQL,
    "most_purchased_products": A.MOST_PURCHASED_PRODUCTS_SQL,
    "kpi_metrics": A.KPI_METRICS_SQL,
    "transaction_type_totals": A.TRANSACTION_TYPE_TOTALS_SQL,
    "load_total": A.LOAD_TOTAL_SQL,
    "country_sales_summary": A.COUNTRY_SALES_SUMMARY_SQL,
    "monthly_kpis": A.MONTHLY_KPIS_SQL,
    "product_return_rates": A.PRODUCT_RETURN_RATES_SQL,
    "wholesale_customers": A.WHOLESALE_CUSTOMERS_SQL,
    "invoice_basket_stats": A.INVOICE_BASKET_STATS_SQL,
    "weekday_hour_sales": A.WEEKDAY_HOUR_SALES_SQL,
    "customer_profile": A.CUSTOMER_PROFILE_SQL,
    "cohort_retention": A.COHORT_RETENTION_SQL,
    "run_success_rate": M.RUN_SUCCESS_RATE_SQL,
    "stage_mean_duration": M.STAGE_MEAN_DURATION_SQL,
    "run_status_counts": M.RUN_STATUS_COUNTS_SQL,
    "run_monitoring": M.RUN_MONITORING_SQL,
    "run_daily_health": M.RUN_DAILY_HEALTH_SQL,
    "warehouse_fact_conform": W.WAREHOUSE_FACT_CONFORM_SQL,
    "constraint_violations": W.CONSTRAINT_VIOLATIONS_SQL,
    "foreign_key_violations": W.FOREIGN_KEY_VIOLATIONS_SQL,
    "append_key_conflicts": W.APPEND_KEY_CONFLICTS_SQL,
    "country_dim_merge": W.COUNTRY_DIM_MERGE_SQL,
    "product_dim_merge": W.PRODUCT_DIM_MERGE_SQL,
    "customer_dim_merge": W.CUSTOMER_DIM_MERGE_SQL,
    "approx_top_products": X.APPROX_TOP_PRODUCTS_SQL,
    "product_pair_counts": B.PRODUCT_PAIR_COUNTS_SQL,
}
