"""Incremental maintenance of clean_table and of the current order state from the feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import month_key_from_day_text
from tillroll.operators.cleaning import CLEAN_COLUMNS, clean_rows
from tillroll.operators.feed import LINE_COLUMNS, typed_feed_lines
from tillroll.sources.tables import ORDER_COLUMNS
from tillroll.streaming.feed_stream import (
    FeedTables,
    _exists,
    _read_partitioned,
    _write_epoch,
    merge_clean_batch,
    null_safe_on,
    read_clean_feed,
    run_feed_stream,
)

# Folder of the initial load inside a clean table; feed batches use epoch >= 0.
BASE_EPOCH = -1


def load_base_clean_table(raw: DataFrame, tables: FeedTables, cfg: CleaningConfig = DEFAULT_CONFIG) -> None:
    """Write the clean rows of the log as the table's initial load, once."""
    spark = raw.sparkSession
    path = os.path.join(tables.clean, f"epoch={BASE_EPOCH}")
    if _exists(spark, tables.clean) and _folder_done(spark, path):
        return
    rows = clean_rows(raw, cfg).withColumn("month_key", month_key_from_day_text("date"))
    _write_epoch(rows, tables.clean, BASE_EPOCH)


def _folder_done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def refresh_clean_table(
    raw: DataFrame, stream: DataFrame, tables: FeedTables,
    cfg: CleaningConfig = DEFAULT_CONFIG, available_now: bool = True,
) -> DataFrame:
    """Merge landed feed files into clean_table without rebuilding it.

    The table holds the log's clean rows (loaded once) and, per feed
    micro-batch, the batch's clean rows not already present.  Rejected feed
    lines go to the quarantine table.  Re-runs, restarts and the grouping of
    files into batches leave the same rows.
    """
    spark = raw.sparkSession
    load_base_clean_table(raw, tables, cfg)
    run_feed_stream(
        spark, stream, tables,
        lambda df, epoch: merge_clean_batch(df, epoch, tables, cfg),
        available_now, name="refresh",
    )
    return read_clean_feed(spark, tables)


def _latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The newest complete snapshot, or the newest one below version `before`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if (before is None or v < before) and (best is None or v > best):
                best = v
    return None if best is None else os.path.join(path, f"v={best}")


CURRENT_COLUMNS = ("row_id", "batch_id", "ingest_time") + tuple(CLEAN_COLUMNS[1:])


def merge_current_batch(lines: DataFrame, epoch: int, tables: FeedTables,
                        cfg: CleaningConfig = DEFAULT_CONFIG) -> None:
    """Merge one batch of feed lines into the current-state table by row_id.

    Lines already seen (a replay or repeat) keep their first ingest_time and
    change nothing.  For every order with a new line, the newest line over
    all lines seen so far wins; if it fails the rules the order is removed.
    The table is written as a new snapshot, so a re-run epoch or a crash
    mid-write leaves the previous snapshot intact.
    """
    spark = lines.sparkSession
    seen_path = tables.path("feed_lines")
    current_path = tables.path("current_state")
    batch = (
        lines.where(F.col("row_id").isNotNull())
        .groupBy(*LINE_COLUMNS).agg(F.min("ingest_time").alias("ingest_time"))
        .withColumn("month_key", F.lit("all"))
    )
    cols = list(LINE_COLUMNS)
    earlier = _read_partitioned(spark, seen_path, cols + ["ingest_time"], before_epoch=epoch)
    fresh = batch
    if earlier is not None:
        # A line is news if never seen, or seen only at a later time (files
        # need not arrive in landing order).
        prior = earlier.groupBy(*cols).agg(F.min("ingest_time").alias("_prior"))
        b, p = batch.alias("b"), prior.alias("p")
        fresh = (
            b.join(p, null_safe_on(b, p, cols), "left")
            .where(F.col("p._prior").isNull() | (F.col("b.ingest_time") < F.col("p._prior")))
            .select("b.*")
        )
    fresh = fresh.checkpoint(eager=True)
    _write_epoch(fresh, seen_path, epoch, partition_by=())
    touched = fresh.select("row_id").distinct()
    all_seen = _read_partitioned(spark, seen_path, cols + ["ingest_time", "epoch"])
    newest = (
        all_seen.where(F.col("epoch") <= epoch)
        .join(touched, "row_id", "left_semi")
        .groupBy(*cols)
        .agg(F.min("ingest_time").alias("ingest_time"))
        .groupBy("row_id")
        .agg(F.max(F.struct("ingest_time", "batch_id", *ORDER_COLUMNS[1:])).alias("_n"))
        .select(
            F.col("_n.batch_id").alias("batch_id"),
            F.col("_n.ingest_time").alias("ingest_time"),
            "row_id",
            *[F.col(f"_n.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
        )
    )
    updated = typed_feed_lines(newest, cfg).where("_passes").select(*CURRENT_COLUMNS)
    # A batch that runs again must start from the snapshot before it, not from its own.
    previous = _latest_snapshot(spark, current_path, before=epoch)
    if previous is not None:
        kept = spark.read.parquet(previous).join(touched, "row_id", "left_anti")
        updated = kept.select(*CURRENT_COLUMNS).unionByName(updated)
    updated.write.mode("overwrite").parquet(os.path.join(current_path, f"v={epoch}"))


def upsert_current_state(stream: DataFrame, tables: FeedTables,
                         cfg: CleaningConfig = DEFAULT_CONFIG, available_now: bool = True) -> DataFrame:
    """Keep the current-state table (newest passing line per order) up to date."""
    spark = stream.sparkSession
    run_feed_stream(
        spark, stream, tables,
        lambda df, epoch: merge_current_batch(df, epoch, tables, cfg),
        available_now, name="current",
    )
    snap = _latest_snapshot(spark, tables.path("current_state"))
    if snap is None:
        return spark.createDataFrame([], typed_schema())
    current = spark.read.parquet(snap)
    return current.select(
        *[F.col(c).cast("timestamp").alias(c) if c == "ingest_time" else F.col(c) for c in CURRENT_COLUMNS]
    )


def typed_schema() -> str:
    return (
        "row_id bigint, batch_id bigint, ingest_time timestamp, date string, "
        "customer_segment_raw string, order_amount_old double, cost double, is_return int, "
        "payment_method string, hour_of_day int"
    )
