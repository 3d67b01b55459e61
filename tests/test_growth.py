"""Steps whose memory or traffic must not grow with everything a task reads.

The rows are made up for the test.
"""

from __future__ import annotations

import glob

import pytest

from tillroll.operators import cleaning
from tillroll.sources import FEED_SCHEMA, RAW_SCHEMA
from tillroll.streaming import feed_stream, incremental

CLEAN = (
    "row_id bigint, date string, customer_segment_raw string, order_amount_old double, "
    "cost double, is_return int, payment_method string, hour_of_day int"
)


@pytest.mark.parametrize("job", [
    cleaning.clean_rows,
])
def test_reading_tasks_keep_no_table_of_rows(spark, job):
    row = (1, "2024-01-02", "standard", "10", "5", "0", "card", "9")
    out = job(spark.createDataFrame([row, row], RAW_SCHEMA))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Exchange" in plan
    assert "Aggregate" not in plan.split("Exchange", 1)[1]
    assert out.count() == 1


def orders(n):
    return [(i, f"2024-0{i % 3 + 1}-02", "standard", f"{10 + i}", "5", "0", "card", "9") for i in range(n)]


def test_first_load_writes_one_file_per_month(spark, tmp_path):
    tables = feed_stream.FeedTables(str(tmp_path / "refresh"))
    raw = spark.createDataFrame(orders(300), RAW_SCHEMA).repartition(8)
    incremental.load_base_clean_table(raw, tables)
    assert len(glob.glob(f"{tables.clean}/epoch=-1/month_key=*/*.parquet")) == 3
    assert feed_stream.read_clean_feed(spark, tables).count() == 300


def test_feed_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    parsed = []
    parse = cleaning.parse_mixed_date
    monkeypatch.setattr(cleaning, "parse_mixed_date", lambda c: parsed.append(c) or parse(c))
    tables = feed_stream.FeedTables(str(tmp_path / "feed"))
    rows = orders(6) + orders(2) + [(9, "no day", None, "10", "5", "0", None, "9")]
    lines = spark.createDataFrame([(1, None, *r) for r in rows], FEED_SCHEMA)
    assert feed_stream.merge_clean_batch(lines, 0, tables).count() == 6
    assert len(parsed) == 1
    assert spark.read.parquet(tables.quarantine).count() == 1
    more = spark.createDataFrame([(2, None, *r) for r in orders(8)], FEED_SCHEMA)
    assert {r.row_id for r in feed_stream.merge_clean_batch(more, 1, tables).collect()} == {6, 7}
