"""Jobs that run again, start empty, or meet ties."""

from __future__ import annotations

from pyspark.sql import functions as F
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans import pipeline
from tillroll.sources import read_transactions
from tillroll.streaming import feed_stream, incremental



def feed_lines(spark, batch_id, orders):
    """Lines made up for the test: one per (row_id, amount)."""
    rows = [(batch_id, r, "2024-01-05", "standard", a, "4", "0", "card", "9") for r, a in orders]
    cols = "batch_id long, row_id long, date string, customer_segment string, order_amount_old string, cost string, is_return string, payment_method string, hour_of_day string"
    lines = spark.createDataFrame(rows, cols)
    landed = F.to_timestamp_ntz(F.concat(F.lit("2024-01-0"), F.col("batch_id"), F.lit(" 10:00:00")))
    return lines.withColumn("ingest_time", landed)


def test_current_state_survives_a_repeated_batch(spark, tmp_path):
    tables = feed_stream.FeedTables(str(tmp_path))
    incremental.merge_current_batch(feed_lines(spark, 1, [(1, "10"), (2, "20")]), 0, tables)
    second = feed_lines(spark, 2, [(2, "25"), (3, "30")])
    expected = {(1, 10.0), (2, 25.0), (3, 30.0)}
    for _ in range(2):
        incremental.merge_current_batch(second, 1, tables)
        now = spark.read.parquet(incremental._latest_snapshot(spark, tables.path("current_state")))
        assert {(r.row_id, r.order_amount_old) for r in now.collect()} == expected


def test_clean_feed_starts_with_rejected_lines_only(spark, tmp_path):
    tables = feed_stream.FeedTables(str(tmp_path))
    feed_stream.merge_clean_batch(feed_lines(spark, 1, [(1, "none")]), 0, tables)
    assert feed_stream.read_clean_feed(spark, tables).count() == 0
    assert feed_stream.kpi_report_from_state(spark, tables).where("kpi_name = 'kpi_1'").count() == 1
    feed_stream.merge_clean_batch(feed_lines(spark, 2, [(2, "10")]), 1, tables)
    assert feed_stream.read_clean_feed(spark, tables).count() == 1


def test_clean_table_is_the_written_one_after_views_were_published(spark, data_root, tmp_path):
    pipeline.publish_views(read_transactions(spark, f"{data_root}/sf0.001/txn_log.parquet"))
    other = read_transactions(spark, f"{data_root}/odd/txn_log.parquet").limit(500)
    built = pipeline.build_clean_table(other, str(tmp_path / "clean"), "clean_table")
    assert built.count() == spark.read.parquet(str(tmp_path / "clean")).count() < 501
    assert spark.table("clean_table").count() == built.count()


def test_quantiles_keep_the_group_without_a_key(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), (None, 4.0)], "g string, v double")
    found = {r["g"]: r["value"] for r in exact_quantiles(df, "v", [0.5], by=["g"]).collect()}
    assert found == {"a": 1.0, None: 3.0}
