"""Models judged on held-out data; feed operators against plain pandas versions."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators.cleaning import SILVER_NORMALISED_SQL
from tillroll.operators import feed as FD
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_return_risk_scores_rank_and_calibrate(spark, data_dir):
    scored = jobs.return_risk_scores(spark, data_dir).cache()
    months = scored.select(F.substring("date", 7, 4).cast("int").alias("y")).agg(F.min("y")).first()[0]
    assert months >= 2024  # only rows from 2024-01 on are scored
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="return_probability", labelCol="label"
    ).evaluate(scored.withColumn("label", F.col("is_return").cast("double")))
    stats = scored.agg(F.avg("return_probability"), F.avg("is_return"), F.min("return_probability"),
                       F.max("return_probability")).first()
    assert auc >= 0.62
    assert abs(stats[0] - stats[1]) <= 0.02
    assert 0.0 <= stats[2] and stats[3] <= 1.0


def test_forecast_follows_history(spark, data_dir):
    fc = jobs.monthly_gmv_forecast(spark, data_dir).toPandas().sort_values("month_key")
    monthly = jobs.monthly_gmv(spark, data_dir).toPandas().sort_values("month_key")
    assert fc["month_key"].min() >= monthly["month_key"].iloc[-1] or fc["actual_gmv"].notna().sum() <= 1
    assert (fc["forecast_gmv"] > 0).all()
    typical = monthly["gmv"].iloc[:-1].tail(12).mean()
    assert ((fc["forecast_gmv"] > typical / 5) & (fc["forecast_gmv"] < typical * 5)).all()


def test_anomaly_scores_flag_planted_outliers(spark, data_dir):
    scores = jobs.order_anomaly_scores(spark, data_dir)
    clean_n = jobs.build_clean_table(spark, data_dir).count()
    assert scores.count() == clean_n
    pdf = scores.toPandas()
    assert pdf["anomaly_score"].notna().all()
    top = pdf.nlargest(int(len(pdf) * 0.01), "anomaly_score")
    # Loss-making and very large orders are rare, so they should crowd the top.
    unusual = (top["cost"] > top["order_amount_old"]) | (top["order_amount_old"] > pdf["order_amount_old"].quantile(0.99))
    assert unusual.mean() > 0.5


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("txn_feed", "feed_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()




@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_feed_batches(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(jobs.reconcile_feed_batches(spark, d).toPandas(), _duck(d, FD.RECONCILE_FEED_BATCHES_SQL))


def _normalised_feed(data_dir) -> pd.DataFrame:
    """The feed lines read as the log is, via the reference SQL over a txn_log view."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_log AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'txn_feed.parquet')}')")
    sql = SILVER_NORMALISED_SQL.replace("SELECT *, trim(", "SELECT *, batch_id AS _b, ingest_time AS _t, trim(")
    sql = sql.replace("SELECT\n  row_id,\n  parsed_dt,", "SELECT\n  _b, _t, row_id,\n  parsed_dt,")
    sql = sql.replace("  row_id,\n  CAST(COALESCE(", "  _b, _t, row_id,\n  CAST(COALESCE(")
    return con.execute(sql).df()


def test_feed_order_versions(spark, data_dir):
    n = _normalised_feed(data_dir)
    n = n[n["row_id"].notna()]
    ok = n["parsed_dt"].notna() & (n["order_amount_old"] >= 5) & (n["cost"] > 0) & n["is_return"].notna() \
        & n["hour_of_day"].between(0, 23)
    n = n[ok]
    cols = ["row_id", "date", "customer_segment_raw", "order_amount_old", "cost", "is_return", "payment_method", "hour_of_day"]
    v = n.groupby(cols, dropna=False)["_t"].min().reset_index().rename(columns={"_t": "valid_from"})
    v = v.sort_values(["row_id", "valid_from"])
    v["valid_to"] = v.groupby("row_id")["valid_from"].shift(-1)
    v["is_current"] = v["valid_to"].isna()
    expected = v[["row_id", "valid_from", "valid_to", "is_current"] + cols[1:]]
    actual = jobs.feed_order_versions(spark, data_dir).toPandas()
    for c in ("valid_from", "valid_to"):
        actual[c] = actual[c].astype(str)
        expected[c] = expected[c].astype(str).replace("NaT", "None")
    actual[["valid_to"]] = actual[["valid_to"]].replace("NaT", "None")
    assert_same_rows(actual, expected.reset_index(drop=True))


def test_feed_current_state_matches_pandas(spark, data_dir):
    n = _normalised_feed(data_dir)
    n = n[n["row_id"].notna()]
    raw = _duck(data_dir, "SELECT * FROM txn_feed WHERE row_id IS NOT NULL")
    line_cols = ["batch_id", "row_id", "date", "customer_segment", "order_amount_old", "cost",
                 "is_return", "payment_method", "hour_of_day"]
    first = raw.astype({c: object for c in line_cols}).groupby(line_cols, dropna=False)["ingest_time"].min().reset_index()
    first = first.sort_values(["row_id", "ingest_time", "batch_id"])
    newest = first.groupby("row_id").tail(1)
    ties = first.merge(newest[["row_id", "ingest_time", "batch_id"]], on=["row_id", "ingest_time", "batch_id"])
    tied_ids = set(ties.groupby("row_id").size().loc[lambda s: s > 1].index)
    # Read the newest lines as the log is read, through the reference SQL.
    con = duckdb.connect()
    con.register("newest_frame", newest[line_cols[1:]].astype(object))
    con.execute("CREATE VIEW txn_log AS SELECT * FROM newest_frame")
    typed = con.execute(SILVER_NORMALISED_SQL).df()
    typed["batch_id"] = newest["batch_id"].values
    typed["ingest_time"] = newest["ingest_time"].values
    ok = typed["parsed_dt"].notna() & (typed["order_amount_old"] >= 5) & (typed["cost"] > 0) \
        & typed["is_return"].notna() & typed["hour_of_day"].between(0, 23)
    cols = ["row_id", "batch_id", "ingest_time", "date", "customer_segment_raw", "order_amount_old", "cost",
            "is_return", "payment_method", "hour_of_day"]
    expected = typed[ok][cols]
    expected = expected[~expected["row_id"].isin(tied_ids)].reset_index(drop=True)
    actual = jobs.upsert_feed_current_state(spark, data_dir).toPandas()
    actual = actual[~actual["row_id"].isin(tied_ids)].reset_index(drop=True)
    expected["ingest_time"] = expected["ingest_time"].astype(str)
    actual["ingest_time"] = actual["ingest_time"].astype(str)
    assert_same_rows(actual, expected)
