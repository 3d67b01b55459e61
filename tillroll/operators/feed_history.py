"""How the picture of past orders changes while the feed lands: revisions and return curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import month_key_from_day_text
from tillroll.operators.feed import first_seen_lines, typed_feed_lines
from tillroll.sources.tables import ORDER_COLUMNS


def monthly_kpi_revisions(feed: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders, GMV and return rate of every order month, as known at the end of every landing month.

    as_of_month is a month in which lines landed.  An order counts with its
    newest line so far, unless that line fails the rules.  Newest is the greatest
    ingest_time, then batch_id, then the raw columns in turn, NULL first.

    Each order version holds from the month it landed to the month it was
    replaced.  Versions are first added up per such span and order month, which leaves
    a table that only the calendar bounds; the spans are then spread over the months
    they cover.  No sum is ever taken back, so late corrections leave no rounding residue.
    """
    landed = lambda c: F.date_format(c, "yyyy-MM")
    months = sorted(r[0] for r in feed.select(landed("ingest_time")).distinct().collect())
    lines = first_seen_lines(feed.where(F.col("row_id").isNotNull()))
    newest = F.max(F.struct("ingest_time", "batch_id", *ORDER_COLUMNS[1:])).alias("line")
    versions = lines.groupBy("row_id", landed("ingest_time").alias("since")).agg(newest).select("row_id", "line.*")
    typed = typed_feed_lines(versions, cfg).withColumn("since", landed("ingest_time"))
    replaced = F.lead("since").over(Window.partitionBy("row_id").orderBy("since"))
    spans = (
        typed.withColumn("until", replaced)
        .where("_passes")
        .groupBy("since", "until", month_key_from_day_text("date").alias("month_key"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_amount_old").alias("gmv"),
            F.sum("is_return").alias("returns"),
        )
    )
    covered = F.filter(
        F.array(*[F.lit(m) for m in months]).cast("array<string>"),
        lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))),
    )
    return (
        spans.withColumn("as_of_month", F.explode(covered))
        .groupBy("as_of_month", "month_key")
        .agg(F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"), F.sum("returns").alias("returns"))
        .select("as_of_month", "month_key", "orders", "gmv", (F.col("returns") / F.col("orders")).alias("return_rate"))
    )


def return_curve_by_payment(feed: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of orders returned within so many days, per payment method (Kaplan-Meier).

    Recent orders may still come back, so an order without a return counts as
    at risk only for the days observed, up to the last day of the feed.  An order's day and
    method are those of its first valid line; its return day is that of the first line that
    flags the return, even if a later one says otherwise.  One row per
    method and number of days at which orders were returned.
    """
    last = F.lit(feed.agg(F.max(F.to_date("ingest_time"))).first()[0]).cast("date")
    typed = typed_feed_lines(feed.where(F.col("row_id").isNotNull()), cfg).where("_passes")
    orders = typed.groupBy("row_id").agg(
        F.min(F.struct("ingest_time", "parsed_dt", "payment_method")).alias("first"),
        F.min(F.when(F.col("is_return") == 1, F.col("ingest_time"))).alias("returned_at"),
    )
    end = F.coalesce(F.to_date("returned_at"), last)
    lengths = orders.groupBy(
        F.col("first.payment_method").alias("payment_method"),
        F.greatest(F.lit(0), F.datediff(end, F.col("first.parsed_dt"))).alias("days"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.count("returned_at").alias("returned"))
    # From here on, a row per method and length in days.
    longer = Window.partitionBy("payment_method").orderBy(F.desc("days"))
    so_far = Window.partitionBy("payment_method").orderBy("days")
    curve = lengths.withColumn("at_risk", F.sum("orders").over(longer)).where("returned > 0")
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return curve.select("payment_method", "days", "at_risk", "returned", (1 - kept).alias("return_share"))
