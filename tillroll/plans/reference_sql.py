"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement reads the input tables as views named after them (txn_log, txn_feed, feed_batches)
and is an independent spelling of the matching job in tillroll.plans.jobs.
The tests run both and compare the results.
"""

from tillroll.operators import breakdowns as B
from tillroll.operators import cleaning as C
from tillroll.operators import feed as FD
from tillroll.operators import trends as T

REFERENCE_SQL = {
    "scan_transactions": "SELECT * FROM txn_log",
    "silver_parsed": C.SILVER_PARSED_SQL,
    "silver_normalised": C.SILVER_NORMALISED_SQL,
    "silver_filtered": C.SILVER_FILTERED_SQL,
    "build_clean_table": C.CLEAN_TABLE_SQL,
    "payment_share_shift_series": T.PAYMENT_SHARE_SHIFT_SERIES_SQL,
    "cumulative_gmv_by_month": T.CUMULATIVE_GMV_BY_MONTH_SQL,
    "rolling_three_month_gmv": T.ROLLING_THREE_MONTH_GMV_SQL,
    "year_over_year_monthly_gmv": T.YEAR_OVER_YEAR_MONTHLY_GMV_SQL,
    "gmv_mom_growth_series": T.GMV_MOM_GROWTH_SERIES_SQL,
    "high_value_share_by_month": T.HIGH_VALUE_SHARE_BY_MONTH_SQL,
    "below_target_rate_by_month": T.BELOW_TARGET_RATE_BY_MONTH_SQL,
    "monthly_kpi_series": T.MONTHLY_KPI_SERIES_SQL,
    "segment_monthly_gmv": T.SEGMENT_MONTHLY_GMV_SQL,
    "top_months_by_segment": T.TOP_MONTHS_BY_SEGMENT_SQL,
    "median_order_amount_by_month": T.MEDIAN_ORDER_AMOUNT_BY_MONTH_SQL,
    "segment_kpi_summary": B.SEGMENT_KPI_SUMMARY_SQL,
    "payment_method_kpi_summary": B.PAYMENT_METHOD_KPI_SUMMARY_SQL,
    "hourly_order_profile": B.HOURLY_ORDER_PROFILE_SQL,
    "weekday_order_profile": B.WEEKDAY_ORDER_PROFILE_SQL,
    "return_rate_rollup": B.RETURN_RATE_ROLLUP_SQL,
    "margin_band_distribution": B.MARGIN_BAND_DISTRIBUTION_SQL,
    "order_amount_quantiles": B.ORDER_AMOUNT_QUANTILES_SQL,
    "reconcile_feed_batches": FD.RECONCILE_FEED_BATCHES_SQL,
    "feed_order_versions": FD.FEED_ORDER_VERSIONS_SQL,
    "return_rate_by_amount_band": B.RETURN_RATE_BY_AMOUNT_BAND_SQL,
}
