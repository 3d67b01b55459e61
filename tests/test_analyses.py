"""Queries without a SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tillroll.operators.cleaning import CLEAN_TABLE_SQL, SILVER_NORMALISED_SQL
from tillroll.plans import jobs

FOLDER = "odd"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, FOLDER)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ("txn_log", "txn_feed", "feed_batches", "tier_rules"):
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')"
        )
    return con.execute(sql).df()


@pytest.fixture(scope="module")
def clean_pd(data_dir) -> pd.DataFrame:
    df = duck(data_dir, CLEAN_TABLE_SQL)
    return df.astype(object).where(pd.notna(df), None)


def test_approx_distinct_clean_rows_within_two_percent(spark, data_dir, clean_pd):
    est = jobs.approx_distinct_clean_rows(spark, data_dir).first()["distinct_rows"]
    assert abs(est - len(clean_pd)) <= 0.02 * len(clean_pd)


def test_frequent_segment_spellings(spark, data_dir):
    raw = duck(data_dir, "SELECT customer_segment FROM txn_log")
    n = len(raw)
    exact = Counter(None if pd.isna(v) else v for v in raw["customer_segment"])
    got = {r["customer_segment"]: r["rows"] for r in
           jobs.approx_frequent_segment_spellings(spark, data_dir).collect()}
    for v, f in exact.items():
        if f >= 0.01 * n:
            assert v in got
    for v, f in got.items():
        assert exact[v] >= 0.009 * n
        assert abs(f - exact[v]) <= 0.001 * n


def test_audit_sample_by_month(spark, data_dir, clean_pd):
    sample = jobs.audit_sample_by_month(spark, data_dir, k=50).toPandas()
    months = clean_pd["date"].map(lambda d: d[6:10] + "-" + d[3:5])
    sizes = months.value_counts()
    got = sample["month_key"].value_counts()
    for m, n in sizes.items():
        assert got.get(m, 0) == min(50, n)
    clean_keys = Counter(tuple(r) for r in clean_pd.itertuples(index=False))
    rows = sample.drop(columns=["month_key"]).astype(object).where(pd.notna(sample.drop(columns=["month_key"])), None)
    drawn = Counter(tuple(r) for r in rows.itertuples(index=False))
    assert all(c == 1 for c in drawn.values())
    assert all(k in clean_keys for k in drawn)


def _union_find_clusters(clean: pd.DataFrame):
    parent = list(range(len(clean)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    content_cols = ["date", "customer_segment_raw", "order_amount_old", "cost", "hour_of_day", "payment_method"]
    first_by_id, first_by_content = {}, {}
    for i, r in enumerate(clean.itertuples(index=False)):
        rid = r.row_id
        if rid is not None and rid != 0:
            union(i, first_by_id.setdefault(rid, i))
        key = tuple(getattr(r, c) for c in content_cols)
        union(i, first_by_content.setdefault(key, i))
    members = defaultdict(list)
    for i in range(len(clean)):
        members[find(i)].append(i)
    size, min_id = {}, {}
    for root, idx in members.items():
        ids = [clean.iloc[i]["row_id"] for i in idx]
        ids = [x for x in ids if x is not None and x != 0]
        size[root] = len(idx)
        min_id[root] = min(ids) if ids else None
    out = clean.copy()
    out["cluster_size"] = [size[find(i)] for i in range(len(clean))]
    out["cluster_row_id"] = [min_id[find(i)] for i in range(len(clean))]
    return out


def test_duplicate_clusters_match_union_find(spark, data_dir, clean_pd):
    expected = _union_find_clusters(clean_pd)
    actual = jobs.duplicate_clusters(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_segment_matching(spark, data_dir):
    norm = duck(data_dir, SILVER_NORMALISED_SQL)
    counts = Counter(v for v in norm["customer_segment_raw"] if not pd.isna(v))
    tiers = ["platinum", "premium", "standard"]
    rows = []
    for v, n in counts.items():
        if v in tiers:
            continue
        letters = "".join(ch for ch in v if "a" <= ch <= "z")
        d = {t: _levenshtein(letters, t) for t in tiers}
        best = min(d.values())
        match = next(t for t in tiers if d[t] == best) if best <= 2 else None
        rows.append((v, match, best, n))
    expected = pd.DataFrame(rows, columns=["customer_segment_raw", "matched_tier", "distance", "rows"])
    actual = jobs.fuzzy_segment_matching(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)


def test_robust_amount_outliers(spark, data_dir, clean_pd):
    rows = []
    for seg, grp in clean_pd.groupby(clean_pd["customer_segment_raw"].map(lambda v: ("", v)), dropna=False):
        kept = [float(x) for x in grp["order_amount_old"]]
        total = len(kept)
        while True:
            m = sum(kept) / len(kept)
            sd = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
            nxt = [x for x in kept if abs(x - m) <= 3 * sd]
            if len(nxt) == len(kept):
                break
            kept = nxt
        rows.append((seg[1], len(kept), total - len(kept), m, sd))
    expected = pd.DataFrame(rows, columns=["customer_segment_raw", "kept_orders", "outlier_orders", "mean_amount", "stddev_amount"])
    actual = jobs.robust_amount_outliers(spark, data_dir).toPandas()
    assert_same_rows(actual, expected, digits=7)


def test_rules_table_kpis_equal_fixed_rules(spark, data_dir):
    got = {r["kpi_name"]: r["kpi_value"] for r in jobs.rules_table_kpis(spark, data_dir).collect()}
    k6 = jobs.kpi_high_value_gmv_share(spark, data_dir).first()["kpi_value"]
    k7 = jobs.kpi_below_target_margin_rate(spark, data_dir).first()["kpi_value"]
    assert got == {"kpi_6": k6, "kpi_7": k7}


def _rank_ok(values_sorted, v, target, n, tol=0.01):
    """v is a value whose rank range (repeats counted) comes within tol*n of target."""
    import bisect

    lo = bisect.bisect_left(values_sorted, v)
    hi = bisect.bisect_right(values_sorted, v)
    if lo == hi:
        return False
    return lo - tol * n <= target <= hi + tol * n


def test_approx_quantiles_have_bounded_rank_error(spark, data_dir, clean_pd):
    amounts = sorted(float(x) for x in clean_pd["order_amount_old"])
    n = len(amounts)
    med = jobs.approx_median_order_amount(spark, data_dir).first()[0]
    assert _rank_ok(amounts, med, n / 2, n)
    rows = jobs.approx_order_amount_quantiles(spark, data_dir).orderBy("quantile").collect()
    assert [r["quantile"] for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9]
    assert all(a["order_amount"] <= b["order_amount"] for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert _rank_ok(amounts, r["order_amount"], r["quantile"] * n, n)


def test_approx_monthly_medians_and_distinct_ids(spark, data_dir, clean_pd):
    months = clean_pd["date"].map(lambda d: d[6:10] + "-" + d[3:5])
    by_month = {m: sorted(float(x) for x in g) for m, g in clean_pd["order_amount_old"].groupby(months)}
    for r in jobs.approx_median_order_amount_by_month(spark, data_dir).collect():
        vals = by_month[r["month_key"]]
        assert _rank_ok(vals, r["median_order_amount"], len(vals) / 2, len(vals))
    ids = {m: len(set(x for x in g if x is not None)) for m, g in clean_pd["row_id"].groupby(months)}
    for r in jobs.approx_distinct_row_ids_by_month(spark, data_dir).collect():
        assert abs(r["distinct_row_ids"] - ids[r["month_key"]]) <= 0.05 * ids[r["month_key"]]
