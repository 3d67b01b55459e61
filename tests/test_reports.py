"""The stacked reports equal the individual queries they gather."""

from __future__ import annotations

import os

import pytest

from tillroll.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def test_quality_report_equals_individual_checks(spark, data_dir):
    report = {(r["check"], r["item"]): r["value"] for r in jobs.build_quality_report(spark, data_dir).collect()}
    want = {}
    for k, v in jobs.profile_nulls(spark, data_dir).first().asDict().items():
        want[(k, None)] = v
    for r in jobs.segment_counts_raw(spark, data_dir).collect():
        want[("segment_raw", r["customer_segment"])] = r["nbr_segments"]
    for r in jobs.payment_method_counts(spark, data_dir).collect():
        want[("payment_method", r["payment_method"])] = r["nbr_methods"]
    want[("date_parse_failures", None)] = jobs.date_parse_failures(spark, data_dir).first()["date_parse_failures"]
    for r in jobs.segment_counts_normalised(spark, data_dir).collect():
        want[("segment_normalised", r["customer_segment_raw"])] = r["nbr_segments"]
    for k, v in jobs.rule_violation_counts(spark, data_dir).first().asDict().items():
        want[(k, None)] = v
    want[("kept_after_filter", None)] = jobs.kept_after_filter(spark, data_dir).first()[0]
    want[("distinct_rows", None)] = jobs.distinct_row_count(spark, data_dir).first()[0]
    assert report == want


def test_kpi_report_equals_individual_kpis(spark, data_dir):
    report = [tuple(r) for r in jobs.build_kpi_report(spark, data_dir).collect()]
    parts = []
    for name in ("kpi_average_order_value", "kpi_gross_margin", "kpi_return_rate", "kpi_median_order_amount",
                 "kpi_return_rate_by_payment", "kpi_high_value_gmv_share", "kpi_below_target_margin_rate",
                 "kpi_top_gmv_month", "kpi_latest_mom_gmv_growth", "kpi_max_payment_share_shift"):
        parts += [tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()]
    assert sorted(report, key=str) == sorted(parts, key=str)


def test_clean_table_is_written_and_views_published(spark, data_dir):
    first = jobs.build_clean_table(spark, data_dir).count()
    assert first == jobs.distinct_row_count(spark, data_dir).first()[0]
    for view in ("silver_parsed", "silver_normalised", "silver_filtered"):
        assert spark.catalog.tableExists(view)
    # Re-running replaces the table with the same rows.
    assert jobs.build_clean_table(spark, data_dir).count() == first
