"""Boundary cases of the cleaning rules and KPIs on small tables built here.

The rows below are made up for the test; each comment says what it checks.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.sources.tables import RAW_SCHEMA

EDGE_ROWS = [
    (1, "2024-01-05", "standard", "100", "60", "0", "card", "0"),  # margin exactly 0.40 meets target; hour 0
    (2, "15.01.2024", " Premium ", "200", "140", "1", "wallet", "23"),  # margin exactly 0.30; padding; hour 23
    (3, "2024.01.20", "platnum", "100", "75", "0", "card", "12"),  # margin exactly 0.25 misses (platinum)
    (3, "20-01-2024", "PLATINUM", "100.0", "75.00", "0", "card", "12"),  # same row once normalised
    (4, "2024-1-9", "standrad!", "5", "4", "0", "cash", "9"),  # unpadded date; repaired typo; minimum amount
    (5, "29.02.2024", "premuim", "300", "240", "0", "card", "10"),  # leap day; typo
    (6, " 2024-02-10 ", "standrad!!", "98", "10", "1", "card", "11"),  # padded date; two marks: not repaired
    (7, "2024-02-11", "standard", "7", "4.2", "0", "wallet", "8"),  # margin 0.3999999 as a double: misses
    (8, "2024-04-01", None, "50", "20", "1.0", None, "7"),  # NULL tier and method kept; flag 1.0
    (9, "2024-04-02", "gold", "40", "50", "0", "cash", "6"),  # unknown tier, negative margin kept
    (9, "2024-04-02", "gold", "41", "50", "0", "cash", "6"),  # same id, other amount: both kept
    (10, "03.04.2024", "premium!", "60", "30", "0", "Cash", "5"),  # day first; tier not repaired; method case
    (11, "2024-04-02", "gold", "40", "50", "0", "cash", "6"),  # other id, same values as row 9: kept
    (12, None, "standard", "10", "5", "0", "card", "1"),  # dropped: NULL date
    (13, "2024-02-30", "standard", "10", "5", "0", "card", "1"),  # dropped: impossible date
    (14, "2024/03/01", "standard", "10", "5", "0", "card", "1"),  # dropped: slashes
    (15, "2024-03-01", "standard", "4.99", "1", "0", "card", "1"),  # dropped: amount under 5
    (16, "2024-03-01", "standard", "abc", "5", "0", "card", "1"),  # dropped: amount not a number
    (17, "2024-03-01", "standard", "10", "0", "0", "card", "1"),  # dropped: zero cost
    (18, "2024-03-01", "standard", "10", "5", "2", "card", "1"),  # dropped: return flag 2
    (19, "2024-03-01", "standard", "10", "5", "0", "card", "24"),  # dropped: hour 24
    (20, "2024-03-01", "standard", "10", "-1", "0", "card", "-1"),  # dropped: two rules
    (21, "2024-03-01", "standard", None, None, None, "card", None),  # dropped: four rules
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return C.clean_rows(raw).cache()


def test_text_form_and_rounding(spark):
    from tillroll.functions.formatting import kpi_text

    values = [(1.005, 2, "1.0"), (10.075, 2, "10.07"), (0.000123, 6, "0.000123"), (252.5, 2, "252.5"),
              (3.0, 2, "3.0"), (12345678.9, 6, "12345678.9"), (-0.4296304, 6, "-0.42963"), (2.5, 0, "3.0")]
    df = spark.createDataFrame([(v, p) for v, p, _ in values], "v double, p int")
    for (v, p, want) in values:
        got = df.where(F.col("v") == v).select(kpi_text(F.col("v"), p)).first()[0]
        assert got == want, (v, p, got)


def test_parsing_never_raises_and_reads_forms(spark):
    from tillroll.functions.parsing import lenient_double, lenient_int, parse_mixed_date

    rows = [("2024-1-9", "1.5", "1.0"), ("03.04.2024", " 7 ", "12.5"), ("2024/01/09", "1,000", "true"),
            ("01-09-24", "$5", "noon"), ("2023-02-30", "NaN", "-1"), ("", "12d", "7.0"),
            ("2024-01-09 10:00", "1e3", " 3 "), (None, None, None)]
    df = spark.createDataFrame(rows, "d string, a string, h string").select(
        parse_mixed_date("d").cast("string").alias("d"), lenient_double("a").alias("a"),
        lenient_int("h").alias("h"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == ["2024-01-09", "2024-04-03", None, None, None, None, None, None]
    assert [g[2] for g in got] == [1, 13, None, None, -1, 7, 3, None]
    a = [g[1] for g in got]
    assert a[0] == 1.5 and a[1] == 7.0 and a[2] is None and a[3] is None and a[4] != a[4]
    assert a[5] is None and a[6] == 1000.0 and a[7] is None


def test_single_step_operators_compose_to_silver_normalised(raw):
    composed = (
        raw.transform(C.parse_mixed_dates)
        .transform(C.standardise_text)
        .transform(C.safe_cast_columns, {"order_amount_old": "double", "cost": "double",
                                          "is_return": "int", "hour_of_day": "int"})
        .transform(C.format_dates)
        .transform(C.repair_category_typos)
        .transform(C.null_out_of_domain, "is_return", (0, 1))
        .select(*C.NORMALISED_COLUMNS)
    )
    assert sorted(map(tuple, composed.collect()), key=str) == sorted(map(tuple, C.normalise(raw).collect()), key=str)


def test_quality_checks_on_empty_input(spark):
    from tillroll.plans.pipeline import quality_checks

    rows = {(r["check"], r["item"]): r["value"]
            for r in quality_checks(spark.createDataFrame([], RAW_SCHEMA)).collect()}
    assert rows[("total_rows", None)] == 0
    assert rows[("kept_after_filter", None)] == 0
    assert rows[("distinct_rows", None)] == 0
    nullable = [k for k in rows if k[0].startswith(("null_", "bad_")) or k[0] == "date_parse_failures"]
    assert len(nullable) == 13 and all(rows[k] is None for k in nullable)
    assert not any(k[0] in ("segment_raw", "payment_method", "segment_normalised") for k in rows)
