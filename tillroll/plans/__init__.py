"""Named reports and jobs over a folder of raw tables.

Each report is a function ``(spark, tables_folder) -> DataFrame``.
``REPORTS`` lists them by name for the command line (``python -m tillroll``).
"""

from __future__ import annotations

from . import customers, history, landing, loads, marts, nightly, payments, quality, refresh, revenue

REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (revenue, ["revenue_by_category_country", "product_revenue", "top_products_by_revenue",
                   "enrich_with_products", "write_daily_partitions", "sum_by_category", "table_row_counts",
                   "revenue_by_country", "revenue_by_category", "revenue_trend", "customer_transactions",
                   "segment_revenue", "filter_month", "sort_transactions", "preview_rows"]),
        (marts, ["stg_transactions", "stg_customers", "validate_staging", "fct_daily_revenue", "dim_customers",
                 "agg_daily_revenue", "mart_summary", "reconcile_mart", "build_marts"]),
        (loads, ["validate_export_loads"]),
        (refresh, ["refresh_mart_from_exports", "refresh_customers_from_exports"]),
        (nightly, ["profile_transactions", "clean_transactions", "daily_revenue_summary", "validate_daily_revenue",
                   "publish_if_valid", "nightly_revenue_job", "nightly_run_summary"]),
        (quality, ["validate_transactions", "validation_summary", "validation_failures", "check_unique",
                   "check_not_null", "check_between", "check_in_set", "check_row_count"]),
        (history, ["monthly_history_loads", "with_discount", "load_history", "as_of_version_summary",
                   "as_of_time_read", "discount_coverage_by_month", "table_data_files", "revenue_by_version"]),
        (landing, ["land_csv_exports", "landing_reconciliation", "land_customer_exports", "land_product_exports", "charged_price_audit"]),
        (customers, ["customer_cohort_retention", "also_bought_products", "spend_alerts_parallel_check",
                     "customer_value_scores", "next_month_buyers"]),
        (payments, ["decode_payment_messages", "encode_payment_events", "spend_alerts_batch", "spend_alerts_stream",
                    "message_spend_alerts", "tumbling_spend_alerts", "sliding_spend_alerts",
                    "tumbling_spend_alerts_stream", "sliding_spend_alerts_stream", "order_by_event_time",
                    "fraud_review_customers", "payments_to_sales_table", "publish_then_consume_payments"]),
    ]
    for name in names
}
