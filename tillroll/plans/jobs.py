"""Runnable jobs: each reads the input tables under a data folder and returns a result.

Every function here takes (spark, data_dir), where data_dir holds the input
tables as `<name>.parquet`.  Jobs that persist a table write it under the
session's shared checkpoint folder (see tillroll.session), which on a cluster
is a shared location every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG
from tillroll.functions.parsing import clean_tier_text, parse_mixed_date, repair_typos
from tillroll.functions.rules import rules_pass
from tillroll.operators import approx as A
from tillroll.operators import breakdowns as B
from tillroll.operators import cleaning as C
from tillroll.operators import duplicates as D
from tillroll.operators import feed as FD
from tillroll.operators import feed_history as FH
from tillroll.operators import kpi_reports as KR
from tillroll.operators import kpis as K
from tillroll.operators import profiling as P
from tillroll.operators import rules_table as RT
from tillroll.operators import sampling as S
from tillroll.operators import scoring as SC
from tillroll.operators import segments as SG
from tillroll.operators import trends as T
from tillroll.plans import pipeline
from tillroll.session import materialise, work_path
from tillroll.sources import (
    read_feed,
    read_feed_batches,
    read_tier_rules,
    read_transactions,
    table_path,
)


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "txn_log"))


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of the log, as a lazy plan (not written)."""
    return C.clean_rows(raw_log(spark, data_dir))


def clean_log_materialised(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows written once to the shared checkpoint folder.

    For jobs that read the clean rows several times; each pass then reads the
    written rows instead of parsing and deduplicating the log again.
    """
    return materialise(clean_log(spark, data_dir), "clean-rows")


def table_location(spark: SparkSession, name: str) -> str:
    return work_path(spark, "tables", name)


# Sources and stages ---------------------------------------------------------

def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_log(spark, data_dir)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return P.preview_rows(raw_log(spark, data_dir), n)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_log(spark, data_dir).select("date", parse_mixed_date("date").alias("parsed_dt"))


def repair_category_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_log(spark, data_dir).select(
        "customer_segment",
        repair_typos(clean_tier_text("customer_segment"), DEFAULT_CONFIG.typos).alias(
            "customer_segment_raw"
        ),
    )


def silver_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.silver_parsed(raw_log(spark, data_dir))


def silver_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalise(raw_log(spark, data_dir))


def silver_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.silver_filtered(C.normalise(raw_log(spark, data_dir)))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.publish_views(raw_log(spark, data_dir))


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.build_clean_table(
        raw_log(spark, data_dir), table_location(spark, "clean_table")
    )


def build_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.build_kpi_report(
        raw_log(spark, data_dir),
        table_location(spark, "clean_table"),
        table_location(spark, "kpi_report"),
    )


def build_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.build_quality_report(
        raw_log(spark, data_dir), table_location(spark, "quality_report")
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.quarantine_rejected_rows(
        raw_log(spark, data_dir), table_location(spark, "quarantine")
    )


def recover_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.recover_rejected_rows(
        raw_log(spark, data_dir), clean_log(spark, data_dir),
        table_location(spark, "recovered_orders"), table_location(spark, "unrecovered_rows"),
    )


# Profiling ------------------------------------------------------------------

def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_nulls(raw_log(spark, data_dir))


def segment_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.segment_counts_raw(raw_log(spark, data_dir))


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.payment_method_counts(raw_log(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.date_parse_failures(C.silver_parsed(raw_log(spark, data_dir)))


def segment_counts_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.segment_counts_normalised(C.normalise(raw_log(spark, data_dir)))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rule_violation_counts(C.normalise(raw_log(spark, data_dir)))


def kept_after_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.kept_rows(C.normalise(raw_log(spark, data_dir)))


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_log(spark, data_dir).agg(F.count(F.lit(1)).alias("distinct_rows"))


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.date_format_mix(raw_log(spark, data_dir))


def segment_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.segment_repair_audit(raw_log(spark, data_dir))


def duplicate_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_groups_report(C.normalise(raw_log(spark, data_dir)))


def conflicting_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.conflicting_row_ids(clean_log(spark, data_dir))


def payment_method_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.payment_method_variants(clean_log(spark, data_dir))


def loss_making_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.loss_making_orders(clean_log(spark, data_dir))


# KPIs -----------------------------------------------------------------------

def kpi_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 1)


def kpi_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 2)


def kpi_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 3)


def kpi_median_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 4)


def kpi_return_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 5)


def kpi_high_value_gmv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 6)


def kpi_below_target_margin_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 7)


def kpi_top_gmv_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 8)


def kpi_latest_mom_gmv_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 9)


def kpi_max_payment_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kpi_by_name(clean_log(spark, data_dir), 10)


def order_margin_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.order_margin_floors(clean_log(spark, data_dir))


def kpi_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return KR.kpi_report_history(clean_log_materialised(spark, data_dir))


def cleaning_step_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return KR.cleaning_step_impact(raw_log(spark, data_dir))


# Monthly series -------------------------------------------------------------

def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_gmv(clean_log(spark, data_dir))


def monthly_payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_payment_shares(clean_log(spark, data_dir))


def payment_share_shift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.payment_share_shift_series(clean_log(spark, data_dir))


def cumulative_gmv_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.cumulative_gmv_by_month(clean_log(spark, data_dir))


def rolling_three_month_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rolling_three_month_gmv(clean_log(spark, data_dir))


def year_over_year_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.year_over_year_monthly_gmv(clean_log(spark, data_dir))


def gmv_mom_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.gmv_mom_growth_series(clean_log(spark, data_dir))


def high_value_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.high_value_share_by_month(clean_log(spark, data_dir))


def below_target_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.below_target_rate_by_month(clean_log(spark, data_dir))


def monthly_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_kpi_series(clean_log(spark, data_dir))


def segment_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.segment_monthly_gmv(clean_log(spark, data_dir))


def top_months_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_months_by_segment(clean_log(spark, data_dir))


def median_order_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.median_order_amount_by_month(clean_log(spark, data_dir))


def approx_median_order_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_median_order_amount_by_month(clean_log(spark, data_dir))


def approx_distinct_row_ids_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_distinct_row_ids_by_month(clean_log(spark, data_dir))


# Breakdowns -----------------------------------------------------------------

def segment_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.segment_kpi_summary(clean_log(spark, data_dir))


def payment_method_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.payment_method_kpi_summary(clean_log(spark, data_dir))


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.hourly_order_profile(clean_log(spark, data_dir))


def weekday_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.weekday_order_profile(clean_log(spark, data_dir))


def return_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.return_rate_rollup(clean_log(spark, data_dir))


def margin_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.margin_band_distribution(clean_log(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.order_amount_quantiles(clean_log(spark, data_dir))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_order_amount_quantiles(clean_log(spark, data_dir))


def approx_median_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_median_order_amount(clean_log(spark, data_dir))


# Approximate answers and samples ---------------------------------------------

def approx_distinct_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_rows(C.normalise(raw_log(spark, data_dir)), keep=rules_pass())


def approx_frequent_segment_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.frequent_values(raw_log(spark, data_dir), "customer_segment", "rows", support=0.01)


def audit_sample_by_month(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    clean = clean_log_materialised(spark, data_dir).withColumn("month_key", K.month_key())
    return S.sample_per_group(clean, ["month_key"], k).select("month_key", *C.CLEAN_COLUMNS)


# Deeper analyses --------------------------------------------------------------

def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_clusters(clean_log(spark, data_dir))


def fuzzy_segment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.fuzzy_segment_matching(C.normalise(raw_log(spark, data_dir)))


def robust_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.robust_amount_outliers(clean_log(spark, data_dir))


def rules_table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = RT.config_from_rules(read_tier_rules(spark, table_path(data_dir, "tier_rules")))
    summary = K.kpi_summary(C.clean_rows(raw_log(spark, data_dir), cfg), cfg)
    return K.kpi_high_value_gmv_share(summary).unionByName(K.kpi_below_target_margin_rate(summary))


# Order feed -------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "txn_feed"))


def reconcile_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    report = FD.reconcile_feed_batches(
        _feed(spark, data_dir), read_feed_batches(spark, table_path(data_dir, "feed_batches"))
    )
    report = pipeline.write_table(report, "feed_reconciliation", table_location(spark, "feed_reconciliation"))
    FD.check_feed_complete(report, fail=False)
    return report


def upsert_feed_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_current_state(_feed(spark, data_dir))


def feed_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_order_versions(_feed(spark, data_dir))


def monthly_kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.monthly_kpi_revisions(_feed(spark, data_dir))


def return_curve_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return FH.return_curve_by_payment(_feed(spark, data_dir))


# Models -----------------------------------------------------------------------

def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.return_risk_scores(clean_log_materialised(spark, data_dir))


def monthly_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.monthly_gmv_forecast(clean_log_materialised(spark, data_dir))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.order_anomaly_scores(clean_log_materialised(spark, data_dir))


def return_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.return_rate_by_amount_band(clean_log_materialised(spark, data_dir))
