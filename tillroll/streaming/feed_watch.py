"""Feed streams whose state is bounded by event time: repeats dropped, missing files reported.

Both keep only recent lines in Spark's state store.  The streaming checkpoint holds
that state with the files read so far, and Spark's file sink commits each micro-batch once, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.feed import LINE_COLUMNS
from tillroll.streaming.feed_stream import FeedTables


def _append(rows: DataFrame, tables: FeedTables, name: str, available_now: bool) -> DataFrame:
    """Append the stream's rows to the table `name`; return what it holds."""
    path = tables.path(name)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", tables.path(f"_checkpoint_{name}"))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def distinct_lines(stream: DataFrame, memory: str = "24 hours") -> DataFrame:
    """Feed lines without repeats and replays that land within `memory` of each other.

    Lines are equal if all columns but ingest_time are.  Two equal lines that both
    pass landed at least `memory` apart.  Files may arrive out of order by up to
    `memory`; lines that come later still count as too late and are dropped.
    """
    timed = stream.withColumn("ingest_time", F.col("ingest_time").cast("timestamp"))
    return timed.withWatermark("ingest_time", memory).dropDuplicatesWithinWatermark(list(LINE_COLUMNS))


def stream_distinct_lines(
    stream: DataFrame, tables: FeedTables, memory: str = "24 hours", available_now: bool = True
) -> DataFrame:
    """Append every feed line once to the table distinct_lines (see distinct_lines)."""
    return _append(distinct_lines(stream, memory), tables, "distinct_lines", available_now)


def missing_files(
    manifest: DataFrame, lines: DataFrame, due: str = "1 hour", out_of_order: str = "1 hour"
) -> DataFrame:
    """Listed files of which no line landed between landed_at and the due time, both included.

    manifest and lines are streams.  A file is reported once both streams have passed its
    due time by `out_of_order`; whichever is behind holds the other back, so it does not matter
    which runs ahead.
    """
    listed = manifest.withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    listed = listed.withColumn("due_at", F.col("landed_at") + F.expr(f"interval {due}"))
    landed = lines.select(
        F.col("batch_id").alias("landed_batch"), F.col("ingest_time").cast("timestamp").alias("ingest_time")
    )
    listed, landed = listed.withWatermark("landed_at", out_of_order), landed.withWatermark("ingest_time", out_of_order)
    in_time = F.expr(
        f"batch_id = landed_batch and ingest_time >= landed_at and ingest_time <= landed_at + interval {due}"
    )
    return listed.join(landed, in_time, "left").where("landed_batch is null").drop("landed_batch", "ingest_time")


def stream_missing_file_alerts(
    manifest: DataFrame, lines: DataFrame, tables: FeedTables, due: str = "1 hour", available_now: bool = True
) -> DataFrame:
    """Append an alert to the table missing_files for every listed file that does not arrive in time."""
    return _append(missing_files(manifest, lines, due), tables, "missing_files", available_now)
