"""Property tests: parsing agrees with the reference SQL on random text; cleaning is order-free."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators import cleaning as C
from tillroll.operators import trends as T
from tillroll.sources import RAW_SCHEMA, read_transactions, table_path

# Random pieces of day, number and tier text; made up for the test.
digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
date_text = st.one_of(
    st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", digits, digits, digits, st.sampled_from(["-", ".", "/", " "])),
    st.builds(lambda s, pad: f"{pad}{s}{pad}", st.sampled_from(["2024-02-29", "29.02.2023", "2024-1-9", "31-12-2023"]), st.sampled_from(["", " ", "\t", " "])),
    st.text(alphabet="0123456789-. /:Tabc", max_size=14),
)
number_text = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.sampled_from(["NaN", "nan", "Infinity", "-inf", "1,000", "$5", "12d", "abc", "", " ", "0x10", "1e", ".", "+.5"]),
    st.text(alphabet="0123456789.,eE+- ", max_size=8),
)
tier_text = st.one_of(
    st.sampled_from(["standrad", "Standrad!", "standrad!!", "premuim", " PREMUIM ", "platnum", "plat-num", "premium!", "gold", ""]),
    st.text(alphabet="abcdefghijklmnopqrstuvwxyz!- ", max_size=12),
)
row = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
    st.one_of(st.none(), date_text),
    st.one_of(st.none(), tier_text),
    st.one_of(st.none(), number_text),
    st.one_of(st.none(), number_text),
    st.one_of(st.none(), number_text),
    st.one_of(st.none(), st.sampled_from(["card", "Card", " cash", "wallet "])),
    st.one_of(st.none(), number_text),
)


def _duck_parse(rows) -> pd.DataFrame:
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=[f.name for f in RAW_SCHEMA.fields]).astype(object)
    frame["row_id"] = frame["row_id"].astype("Int64")
    con.register("txn_log_frame", frame)
    con.execute("CREATE VIEW txn_log AS SELECT * FROM txn_log_frame")
    return con.execute(C.SILVER_NORMALISED_SQL).df()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=50, max_size=200))
def test_parsing_matches_reference_sql_on_random_text(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    actual = C.normalise(df).toPandas()
    expected = _duck_parse(rows)
    assert_same_rows(actual, expected)


def test_clean_rows_ignore_repeats_and_partitioning(spark, data_root):
    raw = read_transactions(spark, table_path(os.path.join(data_root, "odd"), "txn_log"))
    base = C.clean_rows(raw).toPandas()
    shuffled = raw.unionByName(raw.sample(fraction=0.3, seed=3)).repartition(13, F.rand(5))
    assert_same_rows(C.clean_rows(shuffled).toPandas(), base)


def test_monthly_shares_sum_to_one(spark, data_root):
    raw = read_transactions(spark, table_path(os.path.join(data_root, "odd"), "txn_log"))
    sums = T.monthly_payment_shares(C.clean_rows(raw)).groupBy("month_key").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
