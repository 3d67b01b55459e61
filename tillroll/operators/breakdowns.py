"""KPI breakdowns by tier, payment method, hour, weekday and margin band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.operators.kpis import AMOUNT, SEGMENT, gross_margin, misses_target
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles



DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


# Grand totals below come from scalar subqueries: Spark computes them once
# and uses the value in every row, without moving the grouped rows (whose
# count grows with the number of distinct spellings) into one task.


def segment_kpi_summary(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    miss = misses_target(cfg)
    s = clean.groupBy(SEGMENT).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(AMOUNT).alias("gmv"),
        F.sum(F.col(AMOUNT) - F.col("cost")).alias("_profit"),
        F.sum("is_return").alias("_returns"),
        F.sum(F.when(miss, 1).when(~miss, 0)).alias("_below"),
    )
    return s.select(
        SEGMENT,
        "orders",
        "gmv",
        F.try_divide(F.col("gmv"), s.agg(F.sum("gmv")).scalar()).alias("gmv_share"),
        F.try_divide(F.col("_profit"), F.col("gmv")).alias("gross_margin"),
        (F.col("_returns") / F.col("orders")).alias("return_rate"),
        F.when(
            F.col(SEGMENT).isin(*cfg.known_tiers), F.col("_below") / F.col("orders")
        ).alias("below_target_rate"),
    )


def payment_method_kpi_summary(clean: DataFrame) -> DataFrame:
    s = clean.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(AMOUNT).alias("gmv"),
        F.sum("is_return").alias("_returns"),
    )
    return s.select(
        "payment_method",
        "orders",
        (F.col("orders") / s.agg(F.sum("orders")).scalar()).alias("order_share"),
        "gmv",
        (F.col("gmv") / F.col("orders")).alias("average_order_value"),
        (F.col("_returns") / F.col("orders")).alias("return_rate"),
    )


def hourly_order_profile(clean: DataFrame) -> DataFrame:
    s = clean.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(AMOUNT).alias("gmv"),
        F.sum("is_return").alias("_returns"),
    )
    return s.select(
        "hour_of_day", "orders", "gmv", (F.col("_returns") / F.col("orders")).alias("return_rate")
    )


def weekday_order_profile(clean: DataFrame) -> DataFrame:
    """Orders, GMV and AOV by ISO weekday, 1 Monday to 7 Sunday."""
    weekday = F.weekday(F.to_date("date", "dd-MM-yyyy")) + 1
    s = clean.groupBy(weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(AMOUNT).alias("gmv")
    )
    return s.select(
        F.col("weekday").cast("int").alias("weekday"),
        "orders",
        "gmv",
        (F.col("gmv") / F.col("orders")).alias("average_order_value"),
    )


def return_rate_rollup(clean: DataFrame) -> DataFrame:
    """Return rates per (tier, method), per tier, per method and overall."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("segment_method"))
        .when(F.grouping_id() == 1, F.lit("segment"))
        .when(F.grouping_id() == 2, F.lit("method"))
        .otherwise(F.lit("all"))
    )
    s = clean.cube(SEGMENT, "payment_method").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_return").cast("bigint").alias("returns"),
    )
    return s.select(
        "level",
        SEGMENT,
        "payment_method",
        "orders",
        "returns",
        (F.col("returns") / F.col("orders")).alias("return_rate"),
    )


def margin_band_distribution(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders per ten-point margin band for each known tier, with the tier share."""
    band = F.floor(gross_margin() * F.lit(10.0)).cast("int")
    s = (
        clean.where(F.col(SEGMENT).isin(*cfg.known_tiers))
        .groupBy(SEGMENT, band.alias("band"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return s.withColumn(
        "share", F.col("orders") / F.sum("orders").over(Window.partitionBy(SEGMENT))
    )


def _quantile_rows(df: DataFrame, qs: Sequence[float], result: DataFrame) -> DataFrame:
    """One row per requested quantile, NULL where no value is found; df itself is not read again."""
    wanted = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("quantile")
    )
    return wanted.join(result, "quantile", "left")


def order_amount_quantiles(clean: DataFrame, qs: Sequence[float] = DEFAULT_QUANTILES) -> DataFrame:
    q = exact_quantiles(clean, AMOUNT, qs)
    return _quantile_rows(clean, qs, q).select(
        "quantile", F.col("value").alias("order_amount")
    )


def approx_order_amount_quantiles(
    clean: DataFrame, qs: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    q = approx_quantiles(clean, AMOUNT, qs, accuracy=accuracy)
    return _quantile_rows(clean, qs, q).select(
        "quantile", F.col("value").alias("order_amount")
    )


def approx_median_order_amount(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return clean.agg(
        F.percentile_approx(AMOUNT, 0.5, accuracy).alias("median_order_amount")
    )


# Reference SQL (DuckDB dialect) over a `txn_log` table, used by the tests.
def _clean_cte() -> str:
    from tillroll.operators.cleaning import CLEAN_TABLE_SQL

    return f"WITH clean AS ({CLEAN_TABLE_SQL}) "


_MISS = (
    "CASE WHEN customer_segment_raw = 'platinum' THEN (order_amount_old - cost) / order_amount_old <= 0.25 "
    "WHEN customer_segment_raw = 'premium' THEN (order_amount_old - cost) / order_amount_old < 0.30 "
    "WHEN customer_segment_raw = 'standard' THEN (order_amount_old - cost) / order_amount_old < 0.40 END"
)
SEGMENT_KPI_SUMMARY_SQL = _clean_cte() + "SELECT customer_segment_raw, count(*) AS orders, " \
    "sum(order_amount_old) AS gmv, gmv / sum(gmv) OVER () AS gmv_share, " \
    "sum(order_amount_old - cost) / gmv AS gross_margin, sum(is_return) / orders AS return_rate, " \
    "CASE WHEN customer_segment_raw IN ('standard', 'premium', 'platinum') THEN " \
    f"sum(CASE WHEN {_MISS} THEN 1 ELSE 0 END) / orders END AS below_target_rate " \
    "FROM clean GROUP BY 1"
PAYMENT_METHOD_KPI_SUMMARY_SQL = _clean_cte() + "SELECT payment_method, count(*) AS orders, " \
    "orders / sum(orders) OVER () AS order_share, sum(order_amount_old) AS gmv, " \
    "gmv / orders AS average_order_value, sum(is_return) / orders AS return_rate " \
    "FROM clean GROUP BY 1"
HOURLY_ORDER_PROFILE_SQL = _clean_cte() + "SELECT hour_of_day, count(*) AS orders, " \
    "sum(order_amount_old) AS gmv, sum(is_return) / orders AS return_rate FROM clean GROUP BY 1"
WEEKDAY_ORDER_PROFILE_SQL = _clean_cte() + "SELECT CAST(isodow(strptime(date, '%d-%m-%Y')) " \
    "AS INTEGER) AS weekday, count(*) AS orders, sum(order_amount_old) AS gmv, " \
    "gmv / orders AS average_order_value FROM clean GROUP BY 1"
RETURN_RATE_ROLLUP_SQL = _clean_cte() + "SELECT CASE grouping(customer_segment_raw, " \
    "payment_method) WHEN 0 THEN 'segment_method' WHEN 1 THEN 'segment' WHEN 2 THEN 'method' " \
    "ELSE 'all' END AS level, customer_segment_raw, payment_method, count(*) AS orders, " \
    "CAST(sum(is_return) AS BIGINT) AS returns, returns / orders AS return_rate " \
    "FROM clean GROUP BY CUBE (customer_segment_raw, payment_method)"
MARGIN_BAND_DISTRIBUTION_SQL = _clean_cte() + "SELECT customer_segment_raw, " \
    "CAST(floor((order_amount_old - cost) / order_amount_old * 10.0) AS INTEGER) AS band, " \
    "count(*) AS orders, orders / sum(orders) OVER (PARTITION BY customer_segment_raw) AS share " \
    "FROM clean WHERE customer_segment_raw IN ('standard', 'premium', 'platinum') GROUP BY 1, 2"
ORDER_AMOUNT_QUANTILES_SQL = _clean_cte() + "SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]) " \
    "AS quantile, unnest(quantile_cont(order_amount_old, [0.1, 0.25, 0.5, 0.75, 0.9])) " \
    "AS order_amount FROM clean"


def return_rate_by_amount_band(clean: DataFrame, bands: int = 10) -> DataFrame:
    """Return rate per order-amount band, bands cut at the exact amount quantiles.

    Band b (0-based) holds amounts above b of the cut points: band 0 is up to
    and including the first decile, the last band is above the ninth.  The
    cut points come from the distributed exact quantiles and reach every row
    as scalar subqueries, without a join.
    """
    qs = [i / bands for i in range(1, bands)]
    # One row holding the cut points, written once; each cut reaches the rows
    # as a scalar subquery over it.
    cuts = (
        exact_quantiles(clean, AMOUNT, qs)
        .groupBy()
        .pivot("quantile", [float(q) for q in qs])
        .agg(F.first("value"))
        .checkpoint(eager=True)
    )
    band = sum(
        (F.col(AMOUNT) > cuts.select(F.col(f"`{c}`")).scalar()).cast("int") for c in cuts.columns
    )
    return (
        clean.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            F.sum("is_return").cast("bigint").alias("returns"),
        )
        .withColumn("return_rate", F.col("returns") / F.col("orders"))
    )


RETURN_RATE_BY_AMOUNT_BAND_SQL = _clean_cte() + ", q AS (SELECT quantile_cont(order_amount_old, " \
    "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM clean) " \
    "SELECT CAST(len(list_filter(cuts, lambda c: c < order_amount_old)) AS INTEGER) AS band, " \
    "count(*) AS orders, min(order_amount_old) AS min_amount, max(order_amount_old) AS max_amount, " \
    "CAST(sum(is_return) AS BIGINT) AS returns, returns / orders AS return_rate " \
    "FROM clean, q GROUP BY 1"
