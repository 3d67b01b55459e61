"""User sessions from a stream of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.streaming.feed_stream import FeedTables

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "events", "purchases")


def user_sessions(events: DataFrame, gap_minutes: int = 30, lateness: str | None = None) -> DataFrame:
    """One row per session: a user's events, each at most `gap_minutes` after the one before.

    events (a stream or a table): event_id, user_id, ts and event_type.  Rows without
    a user or a time are left out.  A late event extends its session, or joins the sessions on both
    sides.  An event_id counts once per session.

    Without `lateness`, events may come any time later, so Spark keeps every session's state.  With it,
    sessions are final once event time has moved on by that much, and later events are dropped.
    """
    timed = events.where("user_id is not null and ts is not null").withColumn("ts", F.col("ts").cast("timestamp"))
    if lateness:
        timed = timed.withWatermark("ts", lateness)
    purchase = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    sessions = timed.groupBy("user_id", F.session_window("ts", f"{gap_minutes} minutes")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
        F.size(F.collect_set(purchase)).cast("bigint").alias("purchases"),
    )
    return sessions.select(*SESSION_COLUMNS)


def stream_user_sessions(stream: DataFrame, tables: FeedTables, available_now: bool = True) -> DataFrame:
    """Keep the table user_sessions current: each micro-batch replaces it with all sessions so far."""
    out = tables.path("user_sessions")
    writer = (
        user_sessions(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", tables.path("_checkpoint_sessions"))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return stream.sparkSession.read.schema(user_sessions(stream).schema).parquet(out)
