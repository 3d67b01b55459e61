"""Monthly time series over the clean rows.

Every series first aggregates the clean rows to one row per month (or per
month and key).  Windows then run over that small table; the unpartitioned
windows below see one row per observed month, never order-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.operators.kpis import (
    AMOUNT,
    SEGMENT,
    count_where,
    misses_target,
    month_key,
    payment_share_shifts,
    payment_shares_from_summary,
)
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles
from tillroll.session import join_small, materialise


def _all_months() -> Window:
    """Months in order, over the one-row-per-month table."""
    return Window.partitionBy().orderBy("month_key")


def month_index(key: Column | str = "month_key") -> Column:
    """Months since year 0 of a 'yyyy-MM' key, for calendar-month arithmetic."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(k, 1, 4).cast("int") * 12 + F.substring(k, 6, 2).cast("int") - 1


def monthly_gmv(clean: DataFrame) -> DataFrame:
    """GMV per observed month."""
    return clean.groupBy(month_key().alias("month_key")).agg(F.sum(AMOUNT).alias("gmv"))


def monthly_payment_shares(clean: DataFrame) -> DataFrame:
    """Each payment method's share of its month's order count."""
    counts = clean.groupBy(month_key().alias("month_key"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return payment_shares_from_summary(counts)


def payment_share_shift_series(clean: DataFrame) -> DataFrame:
    """Share change of each method between its successive observed months."""
    return payment_share_shifts(monthly_payment_shares(clean)).select(
        "payment_method", "month_key", "share", "prev_month_key", "prev_share", "shift"
    )


def cumulative_gmv_by_month(clean: DataFrame) -> DataFrame:
    running = _all_months().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly_gmv(clean).select(
        "month_key", "gmv", F.sum("gmv").over(running).alias("cumulative_gmv")
    )


def rolling_three_month_gmv(clean: DataFrame) -> DataFrame:
    """GMV of the month and the two calendar months before it; gaps count 0."""
    w = Window.partitionBy().orderBy(month_index()).rangeBetween(-2, 0)
    return monthly_gmv(clean).select(
        "month_key", "gmv", F.sum("gmv").over(w).alias("rolling_gmv")
    )


def year_over_year_monthly_gmv(clean: DataFrame) -> DataFrame:
    """Each month's GMV against the same calendar month a year earlier."""
    year_ago = Window.partitionBy().orderBy(month_index()).rangeBetween(-12, -12)
    m = monthly_gmv(clean).withColumn("prior_year_gmv", F.first("gmv").over(year_ago))
    return m.select(
        "month_key",
        "gmv",
        "prior_year_gmv",
        F.try_divide(F.col("gmv") - F.col("prior_year_gmv"), F.col("prior_year_gmv"))
        .alias("yoy_growth"),
    )


def gmv_mom_growth_series(clean: DataFrame) -> DataFrame:
    """Growth of every month over the previous observed month."""
    m = monthly_gmv(clean).select(
        "month_key",
        "gmv",
        F.lag("month_key").over(_all_months()).alias("prev_month_key"),
        F.lag("gmv").over(_all_months()).alias("prev_gmv"),
    )
    return m.withColumn(
        "growth", F.try_divide(F.col("gmv") - F.col("prev_gmv"), F.col("prev_gmv"))
    )


def high_value_share_by_month(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    hv = F.when(F.col(SEGMENT).isin(*cfg.high_value_tiers), F.col(AMOUNT)).otherwise(F.lit(0.0))
    m = clean.groupBy(month_key().alias("month_key")).agg(
        F.sum(AMOUNT).alias("gmv"), F.sum(hv).alias("high_value_gmv")
    )
    return m.withColumn("share", F.try_divide(F.col("high_value_gmv"), F.col("gmv")))


def below_target_rate_by_month(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    m = (
        clean.where(F.col(SEGMENT).isin(*cfg.known_tiers))
        .groupBy(month_key().alias("month_key"))
        .agg(
            F.count(F.lit(1)).alias("eligible_orders"),
            count_where(misses_target(cfg)).cast("bigint").alias("below_target_orders"),
        )
    )
    return m.withColumn(
        "below_target_rate", F.col("below_target_orders") / F.col("eligible_orders")
    )


def monthly_kpi_series(clean: DataFrame) -> DataFrame:
    m = clean.groupBy(month_key().alias("month_key")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(AMOUNT).alias("gmv"),
        F.sum(F.col(AMOUNT) - F.col("cost")).alias("_profit"),
        F.sum("is_return").alias("_returns"),
    )
    return m.select(
        "month_key",
        "orders",
        "gmv",
        (F.col("gmv") / F.col("orders")).alias("average_order_value"),
        F.try_divide(F.col("_profit"), F.col("gmv")).alias("gross_margin"),
        (F.col("_returns") / F.col("orders")).alias("return_rate"),
    )


def segment_monthly_gmv(clean: DataFrame) -> DataFrame:
    """GMV and orders per tier and month, with the tier's share of the month.

    Tiers include free-text notes, so a month can hold very many of them. The month
    totals are a small aggregate of their own: no month's tiers meet in one task.
    """
    m = clean.groupBy(SEGMENT, month_key().alias("month_key")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(AMOUNT).alias("gmv")
    )
    m = materialise(m, "tier-months")
    totals = m.groupBy("month_key").agg(F.sum("gmv").alias("_month_gmv"))
    share = F.try_divide(F.col("gmv"), F.col("_month_gmv")).alias("month_share")
    return join_small(m, totals, ["month_key"]).select(SEGMENT, "month_key", "orders", "gmv", share)


def top_months_by_segment(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG, k: int = 3) -> DataFrame:
    """The k highest-GMV months of each known tier; ties go to the later month."""
    m = (
        clean.where(F.col(SEGMENT).isin(*cfg.known_tiers))
        .groupBy(SEGMENT, month_key().alias("month_key"))
        .agg(F.sum(AMOUNT).alias("gmv"))
    )
    w = Window.partitionBy(SEGMENT).orderBy(F.desc("gmv"), F.desc("month_key"))
    return (
        m.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(SEGMENT, "rank", "month_key", "gmv")
    )


def median_order_amount_by_month(clean: DataFrame) -> DataFrame:
    """Exact median amount per month, computed without gathering a month in one task.

    Clean rows always have an amount, so the number of amounts is the number of orders.
    """
    amounts = clean.select(month_key().alias("month_key"), AMOUNT)
    med = exact_quantiles(amounts, AMOUNT, [0.5], by=["month_key"], count="orders")
    return med.select("month_key", "orders", F.col("value").alias("median_order_amount"))


def approx_median_order_amount_by_month(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    med = approx_quantiles(
        clean.select(month_key().alias("month_key"), AMOUNT), AMOUNT, [0.5],
        by=["month_key"], accuracy=accuracy,
    )
    return med.select("month_key", F.col("value").alias("median_order_amount"))


def approx_distinct_row_ids_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    return clean.groupBy(month_key().alias("month_key")).agg(
        F.approx_count_distinct("row_id", rsd).alias("distinct_row_ids")
    )


# Reference SQL (DuckDB dialect) over a `txn_log` table, used by the tests.
def _clean_cte() -> str:
    from tillroll.operators.cleaning import CLEAN_TABLE_SQL

    return f"WITH clean AS ({CLEAN_TABLE_SQL}) "


_MONTH = "substr(date, 7, 4) || '-' || substr(date, 4, 2)"
_MIDX = "(CAST(substr(month_key, 1, 4) AS INTEGER) * 12 + CAST(substr(month_key, 6, 2) AS INTEGER) - 1)"
_MONTHLY = f"m AS (SELECT {_MONTH} AS month_key, sum(order_amount_old) AS gmv FROM clean GROUP BY 1)"

CUMULATIVE_GMV_BY_MONTH_SQL = _clean_cte() + f", {_MONTHLY} SELECT month_key, gmv, " \
    "sum(gmv) OVER (ORDER BY month_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) " \
    "AS cumulative_gmv FROM m"
ROLLING_THREE_MONTH_GMV_SQL = _clean_cte() + f", {_MONTHLY} SELECT a.month_key, a.gmv, " \
    f"(SELECT sum(b.gmv) FROM m b WHERE {_MIDX.replace('month_key', 'b.month_key')} BETWEEN " \
    f"{_MIDX.replace('month_key', 'a.month_key')} - 2 AND {_MIDX.replace('month_key', 'a.month_key')}) " \
    "AS rolling_gmv FROM m a"
YEAR_OVER_YEAR_MONTHLY_GMV_SQL = _clean_cte() + f", {_MONTHLY} SELECT a.month_key, a.gmv, " \
    "b.gmv AS prior_year_gmv, (a.gmv - b.gmv) / b.gmv AS yoy_growth FROM m a LEFT JOIN m b " \
    f"ON {_MIDX.replace('month_key', 'b.month_key')} = {_MIDX.replace('month_key', 'a.month_key')} - 12"
GMV_MOM_GROWTH_SERIES_SQL = _clean_cte() + f", {_MONTHLY} SELECT month_key, gmv, " \
    "lag(month_key) OVER w AS prev_month_key, lag(gmv) OVER w AS prev_gmv, " \
    "(gmv - lag(gmv) OVER w) / lag(gmv) OVER w AS growth FROM m WINDOW w AS (ORDER BY month_key)"
HIGH_VALUE_SHARE_BY_MONTH_SQL = _clean_cte() + f"SELECT {_MONTH} AS month_key, " \
    "sum(order_amount_old) AS gmv, sum(CASE WHEN customer_segment_raw IN ('premium', 'platinum') " \
    "THEN order_amount_old ELSE 0 END) AS high_value_gmv, high_value_gmv / gmv AS share " \
    "FROM clean GROUP BY 1"
BELOW_TARGET_RATE_BY_MONTH_SQL = _clean_cte() + f"SELECT {_MONTH} AS month_key, " \
    "count(*) AS eligible_orders, CAST(sum(CASE WHEN (customer_segment_raw = 'platinum' AND " \
    "(order_amount_old - cost) / order_amount_old <= 0.25) OR (customer_segment_raw = 'premium' AND " \
    "(order_amount_old - cost) / order_amount_old < 0.30) OR (customer_segment_raw = 'standard' AND " \
    "(order_amount_old - cost) / order_amount_old < 0.40) THEN 1 ELSE 0 END) AS BIGINT) " \
    "AS below_target_orders, below_target_orders / eligible_orders AS below_target_rate " \
    "FROM clean WHERE customer_segment_raw IN ('standard', 'premium', 'platinum') GROUP BY 1"
MONTHLY_KPI_SERIES_SQL = _clean_cte() + f"SELECT {_MONTH} AS month_key, count(*) AS orders, " \
    "sum(order_amount_old) AS gmv, gmv / orders AS average_order_value, " \
    "sum(order_amount_old - cost) / gmv AS gross_margin, sum(is_return) / orders AS return_rate " \
    "FROM clean GROUP BY 1"
SEGMENT_MONTHLY_GMV_SQL = _clean_cte() + f"SELECT customer_segment_raw, {_MONTH} AS month_key, " \
    "count(*) AS orders, sum(order_amount_old) AS gmv, " \
    "gmv / sum(gmv) OVER (PARTITION BY month_key) AS month_share FROM clean GROUP BY 1, 2"
TOP_MONTHS_BY_SEGMENT_SQL = _clean_cte() + ", s AS (SELECT customer_segment_raw, " \
    f"{_MONTH} AS month_key, sum(order_amount_old) AS gmv FROM clean WHERE customer_segment_raw " \
    "IN ('standard', 'premium', 'platinum') GROUP BY 1, 2), r AS (SELECT *, CAST(row_number() OVER " \
    "(PARTITION BY customer_segment_raw ORDER BY gmv DESC, month_key DESC) AS INTEGER) AS rank FROM s) " \
    "SELECT customer_segment_raw, rank, month_key, gmv FROM r WHERE rank <= 3"
MEDIAN_ORDER_AMOUNT_BY_MONTH_SQL = _clean_cte() + f"SELECT {_MONTH} AS month_key, " \
    "count(*) AS orders, quantile_cont(order_amount_old, 0.5) AS median_order_amount " \
    "FROM clean GROUP BY 1"
PAYMENT_SHARE_SHIFT_SERIES_SQL = _clean_cte() + f", c AS (SELECT {_MONTH} AS month_key, " \
    "payment_method, count(*) AS n FROM clean GROUP BY 1, 2), s AS (SELECT month_key, " \
    "payment_method, n / sum(n) OVER (PARTITION BY month_key) AS share FROM c) " \
    "SELECT payment_method, month_key, share, lag(month_key) OVER w AS prev_month_key, " \
    "lag(share) OVER w AS prev_share, abs(share - lag(share) OVER w) AS shift FROM s " \
    "WINDOW w AS (PARTITION BY payment_method ORDER BY month_key)"
