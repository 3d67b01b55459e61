"""Each job against its independent reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tillroll.plans import jobs
from tillroll.plans.reference_sql import REFERENCE_SQL

FOLDERS = ("sf0.01", "odd")


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("txn_log", "txn_feed", "feed_batches", "tier_rules"):
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = _duck(data_dir, REFERENCE_SQL[name])
    assert_same_rows(actual, expected)
