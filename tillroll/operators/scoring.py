"""Models over the clean rows: return risk, GMV forecast and order anomaly scores.

All fitting runs on Spark: return risk with Spark ML's logistic regression
over order-level features, the forecast with a linear regression over the
one-row-per-month table, and anomaly scores from per-tier robust statistics
taken with bounded quantile sketches.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import strip_blanks
from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.operators.kpis import AMOUNT, SEGMENT, gross_margin, month_key
from tillroll.session import join_small


def _tier(cfg: CleaningConfig) -> Column:
    return F.when(F.col(SEGMENT).isin(*cfg.known_tiers), F.col(SEGMENT)).otherwise(F.lit("other"))


def _method_level() -> Column:
    """Payment method lower-cased and trimmed; NULL and blank get named levels."""
    m = F.lower(strip_blanks("payment_method"))
    return F.when(m.isNull(), F.lit("none")).when(m == "", F.lit("blank")).otherwise(m)


def return_features(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order-level features: tier, canonical method, hour band, month, log amount, margin."""
    margin = gross_margin()
    return clean.select(
        *CLEAN_COLUMNS,
        _tier(cfg).alias("_tier"),
        _method_level().alias("_method"),
        F.floor(F.col("hour_of_day") / 4).cast("string").alias("_hour_band"),
        F.substring("date", 4, 2).alias("_month"),
        F.log1p(F.greatest(F.col(AMOUNT), F.lit(0.0))).alias("_log_amount"),
        F.greatest(F.least(margin, F.lit(1.0)), F.lit(-1.0)).alias("_margin"),
        (margin >= 0.6).cast("double").alias("_high_margin"),
        F.col("is_return").cast("double").alias("_label"),
    )


def return_risk_scores(
    clean: DataFrame, split_month: str = "2024-01", cfg: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit on clean rows before `split_month`, score the rows from it on.

    Returns the scored rows' eight clean columns and return_probability.
    """
    feats = return_features(clean, cfg).withColumn("_mk", month_key())
    train = feats.where(F.col("_mk") < split_month)
    score = feats.where(F.col("_mk") >= split_month)
    cats = ["_tier", "_method", "_hour_band", "_month"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(
            inputCols=[c + "_v" for c in cats] + ["_log_amount", "_margin", "_high_margin"],
            outputCol="_features",
        ),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001,
                           maxIter=100, probabilityCol="_prob"),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    prob = _vector_to_array("_prob")[1]
    return scored.select(*CLEAN_COLUMNS, prob.alias("return_probability"))


def _vector_to_array(col: str) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def monthly_gmv_forecast(
    clean: DataFrame, horizon: int = 6, complete_share: float = 0.9
) -> DataFrame:
    """Forecast GMV for the months after the history.

    Model: log(GMV) = level + trend * t + a month-of-year effect, fitted by
    least squares on the complete months.  The last observed month counts as
    complete only if its orders span at least `complete_share` of its days;
    otherwise it is forecast too (and its partial GMV is reported beside it).
    Output: month_key, actual_gmv (NULL for future months), forecast_gmv.
    """
    day = F.to_date("date", "dd-MM-yyyy")
    monthly = clean.groupBy(month_key().alias("month_key")).agg(
        F.sum(AMOUNT).alias("gmv"),
        F.max(day).alias("_last_day"),
        F.countDistinct(day).alias("_days"),
    )
    idx = F.substring("month_key", 1, 4).cast("int") * 12 + F.substring("month_key", 6, 2).cast("int") - 1
    monthly = monthly.withColumn("_t", idx.cast("double"))
    last_t = F.max("_t").over(Window.partitionBy())
    days_in_month = F.dayofmonth(F.last_day("_last_day"))
    complete = (F.col("_t") < last_t) | (F.col("_days") >= F.lit(complete_share) * days_in_month)
    monthly = monthly.withColumn("_complete", complete).withColumn("_last_t", last_t)
    history = monthly.where("_complete")
    # Months to forecast: after the last complete month, up to `horizon` ahead of the data.
    start = history.agg(F.max("_t").alias("_s"), F.max("_last_t").alias("_e"))
    future = start.select(
        F.explode(F.sequence(F.col("_s").cast("int") + 1, F.col("_e").cast("int") + horizon)).alias("_ti")
    ).select(F.col("_ti").cast("double").alias("_t"))

    def design(df: DataFrame) -> DataFrame:
        moy = (F.col("_t") % 12).cast("int")
        return df.select(
            "*",
            *[(moy == m).cast("double").alias(f"_m{m}") for m in range(1, 12)],
        )

    assembler = VectorAssembler(inputCols=["_t"] + [f"_m{m}" for m in range(1, 12)], outputCol="_x")
    train = assembler.transform(design(history.withColumn("_y", F.log("gmv"))))
    model = LinearRegression(featuresCol="_x", labelCol="_y", regParam=0.0).fit(train)
    pred = model.transform(assembler.transform(design(future)))
    key = F.format_string(
        "%04d-%02d", F.floor(F.col("_t") / 12).cast("int"), (F.col("_t") % 12).cast("int") + 1
    )
    forecast = pred.select(key.alias("month_key"), F.exp("prediction").alias("forecast_gmv"))
    actual = monthly.select("month_key", F.col("gmv").alias("actual_gmv"))
    return forecast.join(actual, "month_key", "left").select("month_key", "actual_gmv", "forecast_gmv")


def order_anomaly_scores(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """How unusual each clean order is within its tier.

    amount_z and margin_z are robust z-scores (distance from the tier median
    in units of 1.4826 x median absolute deviation) of log amount and margin;
    hour_rarity and method_rarity are -log of the share of the tier's orders
    at that hour and with that (canonical) method.  anomaly_score combines
    them: sqrt(amount_z^2 + margin_z^2) + hour_rarity + method_rarity, less
    the tier's typical rarity.  Medians come from bounded quantile sketches.
    """
    tier = _tier(cfg)
    base = clean.select(
        *CLEAN_COLUMNS,
        tier.alias("_tier"),
        F.log(F.col(AMOUNT)).alias("_la"),
        gross_margin().alias("_gm"),
        F.coalesce(F.lower(strip_blanks("payment_method")), F.lit("none")).alias("_method"),
    )
    med = base.groupBy("_tier").agg(
        F.percentile_approx("_la", 0.5, 10_000).alias("_la_med"),
        F.percentile_approx("_gm", 0.5, 10_000).alias("_gm_med"),
        F.count(F.lit(1)).alias("_tier_n"),
    )
    with_med = join_small(base, med, ["_tier"])
    mad = with_med.groupBy("_tier").agg(
        F.percentile_approx(F.abs(F.col("_la") - F.col("_la_med")), 0.5, 10_000).alias("_la_mad"),
        F.percentile_approx(F.abs(F.col("_gm") - F.col("_gm_med")), 0.5, 10_000).alias("_gm_mad"),
    )
    hours = base.groupBy("_tier", "hour_of_day").agg(F.count(F.lit(1)).alias("_hn"))
    methods = base.groupBy("_tier", "_method").agg(F.count(F.lit(1)).alias("_mn"))
    scored = (
        join_small(with_med, mad, ["_tier"])
        .transform(lambda d: join_small(d, hours, ["_tier", "hour_of_day"]))
        .transform(lambda d: join_small(d, methods, ["_tier", "_method"]))
    )
    eps = 1e-9
    amount_z = (F.col("_la") - F.col("_la_med")) / (F.lit(1.4826) * F.col("_la_mad") + F.lit(eps))
    margin_z = (F.col("_gm") - F.col("_gm_med")) / (F.lit(1.4826) * F.col("_gm_mad") + F.lit(eps))
    hour_r = -F.log(F.col("_hn") / F.col("_tier_n"))
    method_r = -F.log(F.col("_mn") / F.col("_tier_n"))
    out = scored.select(
        *CLEAN_COLUMNS,
        amount_z.alias("amount_z"),
        margin_z.alias("margin_z"),
        hour_r.alias("hour_rarity"),
        method_r.alias("method_rarity"),
    )
    score = F.sqrt(F.col("amount_z") ** 2 + F.col("margin_z") ** 2) + F.col("hour_rarity") + F.col("method_rarity")
    return out.withColumn("anomaly_score", score - F.lit(math.log(24.0)))
