"""Grouped KPI reports, recovery, revisions and return curves against plain Python."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll.operators import cleaning as C
from tillroll.operators import feed_history, recovery
from tillroll.operators.feed import LINE_COLUMNS, typed_feed_lines
from tillroll.plans import pipeline
from tillroll.sources import read_feed

FLOORS = {"standard": 0.40, "premium": 0.30, "platinum": 0.25}


def number(x: float, places: int) -> str:
    scaled = x * 10**places
    rounded = math.copysign(math.floor(abs(scaled) + 0.5), scaled) / 10**places
    text = f"{Decimal(repr(rounded)):f}"
    return text if "." in text else text + ".0"


def report_by_hand(orders: list[dict]) -> dict[tuple, str | None]:
    """The ten KPIs of clean orders: (kpi_name, kpi_key) to kpi_value."""
    month = lambda o: o["date"][6:] + "-" + o["date"][3:5]
    amounts = [o["order_amount_old"] for o in orders]
    gmv, by_month, methods, counts = math.fsum(amounts), defaultdict(list), defaultdict(list), defaultdict(int)
    for o in orders:
        by_month[month(o)].append(o["order_amount_old"])
        methods[o["payment_method"]].append(o["is_return"])
        counts[o["payment_method"], month(o)] += 1
    tiered = [o for o in orders if o["customer_segment_raw"] in FLOORS]
    missed = 0
    for o in tiered:
        margin, tier = (o["order_amount_old"] - o["cost"]) / o["order_amount_old"], o["customer_segment_raw"]
        missed += margin < FLOORS[tier] or (tier == "platinum" and margin == FLOORS[tier])
    sums = {m: math.fsum(a) for m, a in sorted(by_month.items())}
    last, shifts = list(sums.values()), []
    for method in methods:
        shares = [counts[method, m] / len(by_month[m]) for m in sums if counts[method, m]]
        shifts += [abs(b - a) for a, b in zip(shares, shares[1:])]
    high = math.fsum(o["order_amount_old"] for o in orders if o["customer_segment_raw"] in ("premium", "platinum"))
    out = {
        "kpi_1": number(gmv / len(orders), 2),
        "kpi_2": number(math.fsum(o["order_amount_old"] - o["cost"] for o in orders) / gmv, 6) if orders else None,
        "kpi_3": number(sum(o["is_return"] for o in orders) / len(orders), 6),
        "kpi_4": number(statistics.median(amounts), 2),
        "kpi_6": number(high / gmv, 6),
        "kpi_7": number(missed / len(tiered), 6) if tiered else None,
        "kpi_8": max(sums, key=lambda m: (sums[m], m)),
        "kpi_9": number((last[-1] - last[-2]) / last[-2], 6) if len(last) > 1 else None,
        "kpi_10": number(max(shifts), 6) if shifts else None,
    }
    return {(k, None): v for k, v in out.items()} | {
        ("kpi_5", m): number(sum(r) / len(r), 6) for m, r in methods.items()
    }


def assert_same_report(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        if value is None or key[0] == "kpi_8":
            assert found[key] == value, key
        else:  # a sum's last digit may fall on the other side of a half
            step = 0.01 if key[0] in ("kpi_1", "kpi_4") else 1e-6
            assert float(found[key]) == pytest.approx(float(value), abs=1.1 * step), key


def reports(rows, group: str) -> dict[str, dict]:
    out = defaultdict(dict)
    for r in rows:
        assert (r.kpi_name, r.kpi_key) not in out[r[group]]
        out[r[group]][r.kpi_name, r.kpi_key] = r.kpi_value
    return out


def counted_by_hand(rows: list[dict], left_out: str) -> list[dict]:
    """Orders that count when one cleaning step is left out, from parsed rows."""
    out = []
    for r in rows:
        amount, cost, hour = r["order_amount_old"], r["cost"], r["hour_of_day"]
        passes = (
            r["parsed_dt"] is not None
            and r["is_return"] in (0, 1)
            and amount is not None and (amount > 0 if left_out == "minimum_amount" else amount >= 5)
            and cost is not None and (left_out == "positive_cost" or cost > 0)
            and (left_out == "hour_range" or (hour is not None and 0 <= hour <= 23))
        )
        if passes:
            tier = r["tier"] if left_out == "typo_repair" else r["customer_segment_raw"]
            order = {c: r[c] for c in C.CLEAN_COLUMNS} | {"customer_segment_raw": tier}
            out.append(order)
    if left_out == "deduplication":
        return out
    return list({tuple(o.values()): o for o in out}.values())


def test_recovery_reads_further_spellings(spark, tmp_path):
    """Made-up rows: which spellings come back, and as what."""
    good = {"date": "2024-03-05", "tier": "premuim", "amount": "20", "cost": "4", "flag": "0", "hour": "7"}
    changes = [
        ({"date": "2024/3/5"}, {}), ({"date": " 3/5/2024\u00a0"}, {}), ({"date": "05.03.24"}, {}),
        ({"date": "2024-3-5T10:00"}, {}),
        ({"date": "13/5/2024"}, None), ({"date": "2023/02/30"}, None), ({"date": "5-3-2024 "}, "clean"),
        ({"amount": "$1,234.50"}, {"order_amount_old": 1234.5}),
        ({"amount": "1,234,567"}, {"order_amount_old": 1234567.0}), ({"cost": " $3 "}, {"cost": 3.0}),
        ({"amount": "1,23"}, None), ({"amount": "$$9"}, None), ({"amount": "$4"}, None),
        ({"flag": "Yes"}, {"is_return": 1}), ({"flag": " N\t"}, {"is_return": 0}), ({"flag": "9"}, None),
        ({"hour": "noon"}, None), ({"flag": "true", "date": None}, None), ({"cost": "0"}, None),
    ]
    rows = [(i, *(good | change).values()) for i, (change, _) in enumerate(changes)]
    rows = [(i, d, t, a, c, f, "card", h) for i, d, t, a, c, f, h in rows]
    rows += [rows[0], (6, "2024/03/05", *rows[6][2:])]  # a repeat; one that the clean table already has
    schema = "row_id long, date string, customer_segment string, order_amount_old string, cost string, " \
        "is_return string, payment_method string, hour_of_day string"
    raw = spark.createDataFrame(rows, schema)
    paths = [str(tmp_path / "recovered"), str(tmp_path / "failing")]
    found = pipeline.recover_rejected_rows(raw, C.clean_rows(raw), *paths)
    plain = {"date": "05-03-2024", "customer_segment_raw": "premium", "order_amount_old": 20.0, "cost": 4.0,
             "is_return": 0, "payment_method": "card", "hour_of_day": 7}
    expected = [{"row_id": i} | plain | new for i, (_, new) in enumerate(changes) if isinstance(new, dict)]
    assert sorted((r.asDict() for r in found.collect()), key=lambda r: r["row_id"]) == expected
    failing = spark.read.parquet(paths[1])
    assert sorted(r.row_id for r in failing.collect()) == [i for i, (_, new) in enumerate(changes) if new is None]
    assert failing.columns == recovery.reread_rejected(raw).drop("_typed").columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_equal_the_state_of_each_month(spark, data_root, folder):
    feed = read_feed(spark, f"{data_root}/{folder}/txn_feed.parquet")
    first, months = {}, set()
    for r in feed.collect():
        line = tuple(r[c] for c in LINE_COLUMNS)
        first[line] = min(first.get(line, r.ingest_time), r.ingest_time)
        months.add(r.ingest_time.strftime("%Y-%m"))
    lines = [line for line in first if line[1] is not None]
    numbered = spark.createDataFrame([(i, first[line], *line[1:]) for i, line in enumerate(lines)], feed.schema)
    typed = {r.batch_id: r.asDict() for r in typed_feed_lines(numbered).collect()}
    rank = [(first[line], line[0], [(v is not None, v or "") for v in line[2:]]) for line in lines]
    expected = defaultdict(list)
    for until in months:
        newest = {}
        for i, line in enumerate(lines):
            if first[line].strftime("%Y-%m") <= until:
                newest[line[1]] = max(newest.get(line[1], i), i, key=rank.__getitem__)
        for order in map(typed.__getitem__, newest.values()):
            if order["_passes"]:
                expected[until, order["date"][6:] + "-" + order["date"][3:5]].append(order)
    found = {(r.as_of_month, r.month_key): r for r in feed_history.monthly_kpi_revisions(feed).collect()}
    assert found.keys() == expected.keys()
    for key, orders in expected.items():
        assert found[key].orders == len(orders)
        assert found[key].gmv == pytest.approx(math.fsum(o["order_amount_old"] for o in orders))
        assert found[key].return_rate == pytest.approx(sum(o["is_return"] for o in orders) / len(orders))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_return_curve_equals_plain_python(spark, data_root, folder):
    feed = read_feed(spark, f"{data_root}/{folder}/txn_feed.parquet")
    typed = [r.asDict() for r in typed_feed_lines(feed.where("row_id is not null")).collect()]
    last = max(r.ingest_time for r in feed.collect()).date()
    lines = defaultdict(list)
    for r in typed:
        if r["_passes"]:
            lines[r["row_id"]].append(r)
    lengths = defaultdict(list)
    for own in lines.values():
        method = lambda r: (r["payment_method"] is not None, r["payment_method"] or "")
        start = min(own, key=lambda r: (r["ingest_time"], r["parsed_dt"], method(r)))
        back = [r["ingest_time"] for r in own if r["is_return"] == 1]
        end = min(back).date() if back else last
        lengths[start["payment_method"]].append((max(0, (end - start["parsed_dt"]).days), bool(back)))
    expected = {}
    for method, orders in lengths.items():
        kept = 1.0
        for days in sorted({d for d, back in orders if back}):
            at_risk, returned = sum(d >= days for d, _ in orders), orders.count((days, True))
            kept *= 1 - returned / at_risk
            expected[method, days] = (at_risk, returned, pytest.approx(1 - kept))
    found = feed_history.return_curve_by_payment(feed).collect()
    assert {(r.payment_method, r.days): (r.at_risk, r.returned, r.return_share) for r in found} == expected


def test_feed_histories_of_no_lines(spark, data_root):
    feed = read_feed(spark, f"{data_root}/odd/txn_feed.parquet").limit(0)
    assert feed_history.monthly_kpi_revisions(feed).count() == 0
    assert feed_history.return_curve_by_payment(feed).count() == 0
