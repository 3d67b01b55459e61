"""The distributed exact quantile operator against numpy on awkward distributions.

The values are made up for the test: a hot value holding a third of the rows,
single-row groups, NULLs, repeated values, negative values and a weighted
histogram input.
"""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.operators.quantiles import approx_quantiles, exact_quantiles

QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _data(seed: int = 1):
    rng = np.random.default_rng(seed)
    rows = []
    # Group a: a third of the rows share one value.
    vals = np.concatenate([np.full(3000, 42.5), rng.normal(50, 20, 6000).round(2)])
    rows += [("a", float(v)) for v in vals]
    # Group b: single row; group c: two rows (even count); group d: NULLs and negatives.
    rows += [("b", 7.0), ("c", 1.0), ("c", 2.0)]
    rows += [("d", None)] * 5 + [("d", float(v)) for v in rng.integers(-50, 50, 501)]
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_data(), "g string, v double").repartition(7)


def test_grouped_exact_quantiles_match_numpy(frame):
    got = {(r["g"], r["quantile"]): r["value"] for r in exact_quantiles(frame, "v", QS, by=["g"], buckets=16).collect()}
    for g, vals in {k: [v for gg, v in _data() if gg == k and v is not None] for k in "abcd"}.items():
        for q in QS:
            want = float(np.quantile(np.array(vals), q, method="linear"))
            assert got[(g, q)] == pytest.approx(want, rel=1e-12, abs=1e-12), (g, q)


def test_ungrouped_and_weighted_forms_agree(spark, frame):
    vals = np.array([v for _, v in _data() if v is not None])
    got = {r["quantile"]: r["value"] for r in exact_quantiles(frame, "v", QS).collect()}
    for q in QS:
        assert got[q] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)
    hist = frame.where("v IS NOT NULL").groupBy("v").count()
    weighted = {r["quantile"]: r["value"] for r in exact_quantiles(hist, "v", QS, weight="count").collect()}
    assert weighted == pytest.approx(got)


def test_approx_quantiles_stay_within_rank_error(frame):
    vals = np.sort(np.array([v for g, v in _data() if g == "a"]))
    n = len(vals)
    for r in approx_quantiles(frame.where("g = 'a'"), "v", [0.1, 0.5, 0.9]).collect():
        lo = np.searchsorted(vals, r["value"], side="left")
        hi = np.searchsorted(vals, r["value"], side="right")
        assert lo - 0.01 * n <= r["quantile"] * n <= hi + 0.01 * n


def test_count_column_holds_each_groups_number_of_values(frame):
    got = exact_quantiles(frame, "v", [0.5], by=["g"], count="n").collect()
    assert {r["g"]: r["n"] for r in got} == {"a": 9000, "b": 1, "c": 2, "d": 501}
