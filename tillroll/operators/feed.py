"""Batch operators over the landed order feed and its manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import day_text, repair_typos
from tillroll.functions.rules import rules_pass
from tillroll.operators.cleaning import CLEAN_COLUMNS, PARSED_COLUMNS, parsed_exprs
from tillroll.sources.tables import ORDER_COLUMNS

LINE_COLUMNS = ("batch_id",) + ORDER_COLUMNS  # a feed line, without ingest_time


def order_columns(feed: DataFrame) -> DataFrame:
    """The eight order columns of feed lines, as a raw-log-shaped table."""
    return feed.select(*ORDER_COLUMNS)


def reconcile_feed_batches(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each landed file with its manifest entry and give it a status.

    Lines are counted per batch in one aggregation; distinct lines need a
    second, over (batch, line) pairs.  The result has one row per file.
    """
    delivered = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered_lines"))
    distinct = (
        feed.select(*LINE_COLUMNS).distinct()
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    lines = delivered.join(distinct, "batch_id")
    m = manifest.select("batch_id", "file_name", "landed_at", "declared_rows", F.lit(True).alias("_listed"))
    joined = m.join(lines, "batch_id", "full")
    delivered_n = F.coalesce(F.col("delivered_lines"), F.lit(0))
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(delivered_n == 0, F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(delivered_n == F.col("declared_rows"), F.lit("ok"))
        .when(delivered_n < F.col("declared_rows"), F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return joined.select(
        "batch_id",
        "file_name",
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        "declared_rows",
        delivered_n.cast("bigint").alias("delivered_lines"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        status.alias("status"),
    )


def first_seen_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines (all columns but ingest_time) at their earliest ingest_time."""
    return feed.groupBy(*LINE_COLUMNS).agg(F.min("ingest_time").alias("ingest_time"))


def parsed_feed_lines(lines: DataFrame) -> DataFrame:
    """Feed lines as landed, with their typed values in the struct `_t`."""
    typed = F.struct(*[e.alias(c) for c, e in zip(PARSED_COLUMNS, parsed_exprs())])
    return lines.select("batch_id", "ingest_time", *ORDER_COLUMNS, typed.alias("_t"))


def typed_feed_lines(lines: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feed lines read as the log is: batch_id, ingest_time, normalised columns, `_passes`.

    `_passes` is true if the line passes every cleaning rule.
    """
    return normalised_feed_lines(parsed_feed_lines(lines), cfg)


def normalised_feed_lines(t: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """typed_feed_lines of lines that parsed_feed_lines has parsed."""
    is_return = F.when(F.col("_t.is_return").isin(*cfg.return_flag_values), F.col("_t.is_return"))
    out = t.select(
        "batch_id",
        "ingest_time",
        F.col("_t.row_id").alias("row_id"),
        F.col("_t.parsed_dt").alias("parsed_dt"),
        day_text("_t.parsed_dt").alias("date"),
        repair_typos("_t.customer_segment_raw", cfg.typos).alias("customer_segment_raw"),
        F.col("_t.order_amount_old").alias("order_amount_old"),
        F.col("_t.cost").alias("cost"),
        is_return.alias("is_return"),
        F.col("_t.payment_method").alias("payment_method"),
        F.col("_t.hour_of_day").alias("hour_of_day"),
    )
    return out.withColumn("_passes", rules_pass(cfg))


def feed_current_state(feed: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per order: its newest line, if that line passes the rules.

    Replays and repeats count once at their earliest ingest_time; the newest
    line has the greatest (ingest_time, batch_id).  A max over a struct picks
    it in one map-side combined aggregation per row_id.
    """
    lines = first_seen_lines(feed.where(F.col("row_id").isNotNull()))
    newest = (
        lines.groupBy("row_id")
        .agg(F.max(F.struct("ingest_time", "batch_id", *ORDER_COLUMNS[1:])).alias("_n"))
        .select(
            F.col("_n.batch_id").alias("batch_id"),
            F.col("_n.ingest_time").alias("ingest_time"),
            "row_id",
            *[F.col(f"_n.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
        )
    )
    typed = typed_feed_lines(newest, cfg)
    return typed.where("_passes").select(
        "row_id",
        "batch_id",
        F.col("ingest_time").cast("timestamp").alias("ingest_time"),
        *CLEAN_COLUMNS[1:],
    )


def feed_order_versions(feed: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dated history of each order's distinct clean versions, with validity intervals."""
    typed = typed_feed_lines(feed.where(F.col("row_id").isNotNull()), cfg).where("_passes")
    versions = typed.groupBy(*CLEAN_COLUMNS).agg(F.min("ingest_time").alias("valid_from"))
    # Versions first seen at the same instant are ordered by their columns,
    # so the history is the same on every run.
    w = Window.partitionBy("row_id").orderBy(
        "valid_from", *[F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS[1:]]
    )
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        "row_id",
        F.col("valid_from").cast("timestamp").alias("valid_from"),
        nxt.cast("timestamp").alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *CLEAN_COLUMNS[1:],
    )


def feed_problems(report: DataFrame) -> DataFrame:
    """Files of a reconciliation report that are missing or short."""
    return report.where(F.col("status").isin("missing", "short"))


def check_feed_complete(report: DataFrame, fail: bool = True, show: int = 20) -> int:
    """Alert on missing or short files: raise if `fail`, else log a warning.

    Returns the number of problem files.  Only a bounded sample of their ids
    reaches the driver.
    """
    import logging

    problems = feed_problems(report)
    n = problems.count()
    if n:
        sample = [r["batch_id"] for r in problems.select("batch_id").limit(show).collect()]
        msg = f"{n} feed files missing or short, e.g. batch ids {sample}"
        if fail:
            raise RuntimeError(msg)
        logging.getLogger("tillroll.feed").warning(msg)
    return n


# Reference SQL (DuckDB dialect) over `txn_feed` and `feed_batches`, used by the tests.
RECONCILE_FEED_BATCHES_SQL = """
WITH d AS (SELECT batch_id, count(*) AS delivered_lines FROM txn_feed GROUP BY 1),
u AS (SELECT batch_id, count(*) AS distinct_lines FROM (SELECT DISTINCT batch_id, row_id, date,
      customer_segment, order_amount_old, cost, is_return, payment_method, hour_of_day FROM txn_feed)
      GROUP BY 1),
l AS (SELECT * FROM d JOIN u USING (batch_id))
SELECT coalesce(m.batch_id, l.batch_id) AS batch_id, m.file_name, m.landed_at, m.declared_rows,
  coalesce(l.delivered_lines, 0) AS delivered_lines, coalesce(l.distinct_lines, 0) AS distinct_lines,
  CASE WHEN m.batch_id IS NULL THEN 'unlisted' WHEN coalesce(l.delivered_lines, 0) = 0 THEN 'missing'
       WHEN m.declared_rows IS NULL THEN 'undeclared' WHEN l.delivered_lines = m.declared_rows THEN 'ok'
       WHEN l.delivered_lines < m.declared_rows THEN 'short' ELSE 'over' END AS status
FROM feed_batches m FULL JOIN l ON m.batch_id = l.batch_id
"""


def _feed_versions_sql() -> str:
    from tillroll.operators.cleaning import silver_normalised_sql

    normalised = silver_normalised_sql("txn_feed", ("ingest_time",))
    return f"""
WITH n AS ({normalised}),
ok AS (
  SELECT * FROM n
  WHERE row_id IS NOT NULL AND parsed_dt IS NOT NULL AND order_amount_old >= 5.0 AND cost > 0
    AND is_return IS NOT NULL AND hour_of_day BETWEEN 0 AND 23
),
v AS (
  SELECT row_id, date, customer_segment_raw, order_amount_old, cost, is_return, payment_method,
         hour_of_day, min(ingest_time) AS valid_from
  FROM ok GROUP BY ALL
)
SELECT row_id, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current,
       date, customer_segment_raw, order_amount_old, cost, is_return, payment_method, hour_of_day
FROM v WINDOW w AS (PARTITION BY row_id ORDER BY valid_from, date NULLS FIRST,
  customer_segment_raw NULLS FIRST, order_amount_old NULLS FIRST, cost NULLS FIRST,
  is_return NULLS FIRST, payment_method NULLS FIRST, hour_of_day NULLS FIRST)
"""


FEED_ORDER_VERSIONS_SQL = _feed_versions_sql()
