"""Exact-size sampling and outlier trimming on built tables; the rows are made up for the test."""

from __future__ import annotations

import math

import pytest

from tillroll.operators.sampling import sample_per_group


def test_sample_sizes_are_exact_for_small_equal_and_large_groups(spark):
    rows = [("m1", i) for i in range(10)] + [("m2", i) for i in range(50)] + [("m3", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    got = sample_per_group(df, ["g"], 50).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append(r["i"])
    assert {g: len(v) for g, v in by.items()} == {"m1": 10, "m2": 50, "m3": 50}
    assert all(len(set(v)) == len(v) for v in by.values())
    assert set(by["m1"]) == set(range(10)) and set(by["m2"]) == set(range(50))
    other = {r["i"] for r in sample_per_group(df, ["g"], 50, seed=99).collect() if r["g"] == "m3"}
    assert other != set(by["m3"])


def _trim(values):
    kept = list(values)
    while True:
        m = sum(kept) / len(kept)
        sd = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if abs(x - m) <= 3 * sd]
        if len(nxt) == len(kept):
            return len(kept), len(values) - len(kept), m, sd
        kept = nxt
