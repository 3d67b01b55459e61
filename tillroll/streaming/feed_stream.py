"""Structured Streaming jobs over landed feed files.

Every job reads landed files with `read_feed_stream` and handles each
micro-batch in `foreachBatch`.  Writes are idempotent per micro-batch: each
batch writes only under its own `epoch=<id>` folder, replacing it, so a batch
that is re-run after a failure rewrites the same rows instead of adding
them twice.  The stream checkpoint records which files were consumed, so a
restart neither loses nor repeats files.

Tables are partitioned by the order's month.  A late line therefore touches
only its own month's folder, and per-batch lookups against earlier output
read only the months present in the batch (dynamic partition pruning).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import lenient_int, month_key_from_day_text, parse_mixed_date
from tillroll.functions.rules import RULE_NAMES, rule_flags
from tillroll.operators import kpis as K
from tillroll.operators.cleaning import CLEAN_COLUMNS, equal_rows_together
from tillroll.operators.feed import normalised_feed_lines, parsed_feed_lines
from tillroll.session import materialise
from tillroll.sources.tables import ORDER_COLUMNS


@dataclass(frozen=True)
class FeedTables:
    """Locations of the tables a feed stream maintains, under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def clean(self) -> str:
        return self.path("clean_feed")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def monthly_gmv(self) -> str:
        return self.path("monthly_gmv")

    @property
    def summary(self) -> str:
        return self.path("kpi_summary")

    @property
    def histogram(self) -> str:
        return self.path("amount_histogram")

    @property
    def report(self) -> str:
        return self.path("kpi_report")

    @property
    def checkpoint(self) -> str:
        return self.path("_stream_checkpoint")


def null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    """Join condition equal on every column, NULLs equal."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _read_partitioned(spark: SparkSession, path: str, schema_cols, before_epoch: int | None = None):
    """Rows written so far under `path` (epoch=<n>/month_key=<m>/...), or None if nothing yet."""
    if not _exists(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df.select(*schema_cols)



def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    # A batch without rows leaves its folder without a data file, which Spark cannot read.
    for files in ("/epoch=*/*.parquet", "/epoch=*/month_key=*/*.parquet"):
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path + files))
        if found is not None and len(found) > 0:
            return True
    return False


def _write_epoch(df: DataFrame, path: str, epoch: int, partition_by=("month_key",)) -> None:
    """Replace this epoch's folder under `path` with df.

    Rows of one partition folder are brought together first, so that the number
    of files follows the rows, not the number of tasks times the number of months.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(path, f"epoch={epoch}"))


def split_feed_lines(parsed: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG):
    """(clean rows, repeats included, and rejected lines with rule flags) of parsed feed lines."""
    flags = rule_flags(cfg, prefix="_t.")
    tagged = parsed.select("batch_id", "ingest_time", *ORDER_COLUMNS, *[flags[n].alias(n) for n in RULE_NAMES])
    rejected = tagged.where(reduce(or_, [F.col(n) for n in RULE_NAMES]))
    clean = normalised_feed_lines(parsed, cfg).where("_passes").select(*CLEAN_COLUMNS)
    return clean, rejected


def rows_not_in(rows: DataFrame, earlier: Sequence[DataFrame]) -> DataFrame:
    """Distinct clean rows that no earlier table holds, NULLs equal.

    One shuffle brings equal rows of all tables together, which removes
    repeats and known rows at once.
    """
    every = rows.select(*CLEAN_COLUMNS, F.lit(False).alias("_known"))
    for table in earlier:
        every = every.union(table.select(*CLEAN_COLUMNS, F.lit(True)))
    found = equal_rows_together(every).groupBy(*CLEAN_COLUMNS).agg(F.bool_or("_known").alias("_known"))
    return found.where(~F.col("_known")).select(*CLEAN_COLUMNS)


def merge_clean_batch(
    lines: DataFrame, epoch: int, tables: FeedTables, cfg: CleaningConfig = DEFAULT_CONFIG,
    base: str | None = None,
) -> DataFrame:
    """Add the batch's new clean rows to the clean table; return those new rows.

    New means not already written by an earlier epoch (or present in `base`,
    an earlier clean table with the same columns plus month_key).  Rejected
    lines go to the quarantine table.  Re-running an epoch gives the same
    rows.
    """
    spark = lines.sparkSession
    # A landed file is read by few tasks, so its lines are spread before they are parsed.
    # The parsed lines feed both tables and the list of months.
    parsed = materialise(parsed_feed_lines(lines.repartition(*lines.columns)), "feed-lines")
    clean, rejected = split_feed_lines(parsed, cfg)
    _write_epoch(rejected, tables.quarantine, epoch, partition_by=())
    month = month_key_from_day_text("date")
    months = _touched_months(clean.select(month.alias("month_key")))
    cols = [*CLEAN_COLUMNS, "month_key"]
    earlier = (
        _read_partitioned(spark, tables.clean, cols, before_epoch=epoch),
        _read_partitioned(spark, base, cols) if base else None,
    )
    # Only the batch's months can hold a match; the filter prunes folders.
    earlier = [table.where(F.col("month_key").isin(months)) for table in earlier if table is not None]
    _write_epoch(rows_not_in(clean, earlier).withColumn("month_key", month), tables.clean, epoch)
    written = os.path.join(tables.clean, f"epoch={epoch}")
    return spark.read.schema(_clean_schema().add("month_key", "string")).parquet(written)


def read_clean_feed(spark: SparkSession, tables: FeedTables, base: str | None = None) -> DataFrame:
    """The clean rows written so far (plus the base table, if given)."""
    cols = list(CLEAN_COLUMNS)
    parts = [p for p in (
        _read_partitioned(spark, base, cols) if base else None,
        _read_partitioned(spark, tables.clean, cols),
    ) if p is not None]
    if not parts:
        return spark.createDataFrame([], _clean_schema())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _clean_schema():
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("customer_segment_raw", T.StringType()),
        T.StructField("order_amount_old", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("is_return", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
    ])


def _touched_months(new_rows: DataFrame) -> list[str]:
    """Months that received new rows in this batch; the calendar bounds their number."""
    return [r[0] for r in new_rows.select("month_key").distinct().collect()]


def refresh_monthly_gmv(new_rows: DataFrame, epoch: int, tables: FeedTables) -> None:
    """Recompute GMV of the months touched by this batch from the clean table.

    Each touched month is written as one row under this epoch; readers take,
    per month, the row of the latest epoch.  Recomputing from the table (not
    adding deltas) keeps a re-run epoch exact.
    """
    spark = new_rows.sparkSession
    months = _touched_months(new_rows)
    if not months:
        return
    clean = spark.read.option("basePath", tables.clean).parquet(tables.clean).where(
        F.col("month_key").isin(months) & (F.col("epoch") <= epoch)
    )
    gmv = clean.groupBy("month_key").agg(F.sum("order_amount_old").alias("gmv"))
    _write_epoch(gmv.coalesce(1), tables.monthly_gmv, epoch, partition_by=())


def read_monthly_gmv(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Current monthly GMV: per month, the value written by the latest epoch."""
    df = spark.read.option("basePath", tables.monthly_gmv).parquet(tables.monthly_gmv)
    latest = df.groupBy("month_key").agg(F.max(F.struct("epoch", "gmv")).alias("_l"))
    return latest.select("month_key", F.col("_l.gmv").alias("gmv"))


def refresh_kpi_state(new_rows: DataFrame, epoch: int, tables: FeedTables,
                      cfg: CleaningConfig = DEFAULT_CONFIG) -> None:
    """Recompute the KPI summary and amount histogram of the touched months."""
    spark = new_rows.sparkSession
    months = _touched_months(new_rows)
    if not months:
        return
    clean = spark.read.option("basePath", tables.clean).parquet(tables.clean).where(
        F.col("month_key").isin(months) & (F.col("epoch") <= epoch)
    ).select(*CLEAN_COLUMNS)
    _write_epoch(K.kpi_summary(clean, cfg), tables.summary, epoch)
    hist = clean.groupBy(
        K.month_key().alias("month_key"), F.col("order_amount_old").alias("amount")
    ).agg(F.count(F.lit(1)).alias("orders"))
    _write_epoch(hist, tables.histogram, epoch)


def _latest_per_month(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("basePath", path).parquet(path)
    last = df.groupBy("month_key").agg(F.max("epoch").alias("_e"))
    return df.join(last, (df["month_key"] == last["month_key"]) & (df["epoch"] == last["_e"]), "left_semi")


def kpi_report_from_state(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The ten-KPI report from the maintained summary and histogram tables."""
    from tillroll.operators.quantiles import exact_quantiles

    if _exists(spark, tables.summary):
        summary = _latest_per_month(spark, tables.summary).drop("epoch")
        hist = _latest_per_month(spark, tables.histogram).drop("epoch")
    else:
        summary = K.kpi_summary(spark.createDataFrame([], _clean_schema()))
        hist = spark.createDataFrame([], "month_key string, amount double, orders bigint")
    med = exact_quantiles(hist, "amount", [0.5], weight="orders")
    one = summary.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(0.5).alias("quantile"))
    k4 = K.kpi_rows(one.join(med, "quantile", "left"), "kpi_4", F.col("value"), 2)
    parts = [
        K.kpi_average_order_value(summary),
        K.kpi_gross_margin(summary),
        K.kpi_return_rate(summary),
        k4,
        K.kpi_return_rate_by_payment(summary),
        K.kpi_high_value_gmv_share(summary),
        K.kpi_below_target_margin_rate(summary),
        K.kpi_top_gmv_month(summary),
        K.kpi_latest_mom_gmv_growth(summary),
        K.kpi_max_payment_share_shift(summary),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_feed_stream(
    spark: SparkSession,
    stream: DataFrame,
    tables: FeedTables,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
    name: str | None = None,
):
    """Run `handle(batch, epoch)` on every micro-batch of `stream`.

    With `available_now`, processes every landed file and returns when done;
    otherwise returns the running query.
    """
    writer = stream.writeStream.foreachBatch(lambda df, epoch: handle(df, int(epoch))).option(
        "checkpointLocation", tables.checkpoint if name is None else tables.path(f"_checkpoint_{name}")
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def stream_clean_feed(spark: SparkSession, stream: DataFrame, tables: FeedTables,
                      cfg: CleaningConfig = DEFAULT_CONFIG, base: str | None = None,
                      available_now: bool = True) -> DataFrame:
    """Maintain clean, deduplicated feed rows; rejected lines go to quarantine."""
    run_feed_stream(
        spark, stream, tables,
        lambda df, epoch: merge_clean_batch(df, epoch, tables, cfg, base),
        available_now, name="clean",
    )
    return read_clean_feed(spark, tables, base)


def stream_monthly_gmv(spark: SparkSession, stream: DataFrame, tables: FeedTables,
                       cfg: CleaningConfig = DEFAULT_CONFIG, available_now: bool = True) -> DataFrame:
    """Maintain monthly GMV of the clean feed rows; late lines update their month."""

    def handle(df: DataFrame, epoch: int) -> None:
        new_rows = merge_clean_batch(df, epoch, tables, cfg)
        refresh_monthly_gmv(new_rows, epoch, tables)

    run_feed_stream(spark, stream, tables, handle, available_now, name="monthly")
    if not _exists(spark, tables.monthly_gmv):
        return spark.createDataFrame([], "month_key string, gmv double")
    return read_monthly_gmv(spark, tables)


def stream_kpi_report(spark: SparkSession, stream: DataFrame, tables: FeedTables,
                      cfg: CleaningConfig = DEFAULT_CONFIG, available_now: bool = True) -> DataFrame:
    """Keep the ten-KPI report table current after every micro-batch."""

    def handle(df: DataFrame, epoch: int) -> None:
        new_rows = merge_clean_batch(df, epoch, tables, cfg)
        refresh_kpi_state(new_rows, epoch, tables, cfg)
        report = kpi_report_from_state(spark, tables)
        report.coalesce(1).write.mode("overwrite").parquet(tables.report)

    run_feed_stream(spark, stream, tables, handle, available_now, name="kpis")
    return spark.read.parquet(tables.report)


def late_arrival_stats(stream: DataFrame) -> DataFrame:
    """Per order month: lines, lines landing 3+ days after the order day, worst lag."""
    day = parse_mixed_date("date")
    lag = F.datediff(F.to_date("ingest_time"), day)
    return (
        stream.select(F.date_format(day, "yyyy-MM").alias("month_key"), lag.alias("lag_days"))
        .where(F.col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("lag_days") >= 3, F.lit(1))).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def stream_late_arrivals(spark: SparkSession, stream: DataFrame, tables: FeedTables,
                         available_now: bool = True) -> DataFrame:
    """Stateful streaming aggregate of lateness per order month, rewritten each batch."""
    out = tables.path("late_arrivals")
    writer = (
        late_arrival_stats(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, epoch: df.coalesce(1).write.mode("overwrite").parquet(out))
        .option("checkpointLocation", tables.path("_checkpoint_late"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return spark.read.parquet(out)


def hourly_orders(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Orders per event hour; lines older than the watermark are dropped.

    Event time is the order day plus its hour.  The watermark trails the
    latest event time seen by `delay`; lines for hours already behind it are
    ignored and those hours' state is released.
    """
    day = parse_mixed_date("date")
    hour = lenient_int("hour_of_day")
    event = F.timestamp_add("HOUR", hour, F.to_timestamp(day))
    return (
        stream.select(event.alias("event_time"))
        .where(F.col("event_time").isNotNull() & hour.between(0, 23))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "orders",
        )
    )


def stream_hourly_orders_watermarked(spark: SparkSession, stream: DataFrame, tables: FeedTables,
                                     delay: str = "2 days", available_now: bool = True) -> DataFrame:
    """Maintain the hourly order counts; each batch writes the hours it changed.

    Update mode emits an hour's new count whenever lines arrive for it, so the
    newest hours are present too; the table keeps, per hour, the count of the
    latest batch.
    """
    out = tables.path("hourly_orders")
    writer = (
        hourly_orders(stream, delay)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(os.path.join(out, f"epoch={int(epoch)}")))
        .option("checkpointLocation", tables.path("_checkpoint_hourly"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    if not _exists(spark, out):
        return spark.createDataFrame([], "hour_start timestamp, hour_end timestamp, orders bigint")
    counts = spark.read.parquet(out)
    latest = counts.groupBy("hour_start", "hour_end").agg(F.max(F.struct("epoch", "orders")).alias("_l"))
    return latest.select("hour_start", "hour_end", F.col("_l.orders").alias("orders"))
