"""Duplicate clusters on built graphs: long chains and a hot shared id.

The rows are made up for the test.
"""

from __future__ import annotations

from tillroll.operators import duplicates
from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.operators.duplicates import duplicate_clusters

SCHEMA = (
    "row_id bigint, date string, customer_segment_raw string, order_amount_old double, "
    "cost double, is_return int, payment_method string, hour_of_day int"
)


def _row(rid, amount, ret=0, method="card"):
    return (rid, "01-01-2024", "standard", float(amount), 1.0, ret, method, 10)


def test_long_chain_is_one_cluster(spark):
    rows = []
    # Pairs (2j, 2j+1) share ids; pairs (2j+1, 2j+2) share content but differ in is_return.
    for k in range(120):
        rid = 5000 + (k + 1) // 2
        amount = 100.0 + k // 2
        rows.append(_row(rid, amount, ret=k % 2))
    df = spark.createDataFrame(rows, SCHEMA)
    out = duplicate_clusters(df).collect()
    assert len(out) == 120
    assert {r["cluster_size"] for r in out} == {120}
    assert {r["cluster_row_id"] for r in out} == {5000}


def test_placeholder_and_null_ids_do_not_link(spark):
    rows = [_row(0, 1), _row(0, 2), _row(None, 3), _row(None, 4),
            _row(7, 5), _row(7, 6), _row(8, 6, ret=1), _row(9, 9), _row(0, 9, ret=1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["row_id"], r["order_amount_old"], r["is_return"]): (r["cluster_size"], r["cluster_row_id"])
           for r in duplicate_clusters(df).collect()}
    assert got[(0, 1.0, 0)] == (1, None)
    assert got[(None, 3.0, 0)] == (1, None)
    # 7 links its two rows by id; row 8 joins through equal content with (7, 6.0).
    assert got[(7, 5.0, 0)] == (3, 7) and got[(8, 6.0, 1)] == (3, 7)
    # Placeholder row with the same content as id 9 joins it through content only.
    assert got[(9, 9.0, 0)] == (2, 9) and got[(0, 9.0, 1)] == (2, 9)


def test_hot_id_holding_many_rows(spark):
    rows = [_row(42, 10.0 + i) for i in range(3000)] + [_row(1000 + i, 20000.0 + i) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    sizes = {}
    for r in duplicate_clusters(df).select(*CLEAN_COLUMNS, "cluster_size").collect():
        sizes.setdefault(r["row_id"] == 42, set()).add(r["cluster_size"])
    assert sizes == {True: {3000}, False: {1}}


def test_components_are_sought_among_shared_ids_only(spark, monkeypatch):
    seen = []
    find = duplicates.connected_labels

    def counted(edges, nodes):
        seen.append((edges.count(), nodes.count()))
        return find(edges, nodes)

    monkeypatch.setattr(duplicates, "connected_labels", counted)
    rows = [_row(100 + i, 1000 + i) for i in range(50)] + [_row(7, 5), _row(7, 6), _row(8, 6, ret=1), _row(9, 3), _row(10, 3)]
    out = duplicate_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert seen == [(2, 2)]
    got = {r["row_id"]: (r["cluster_size"], r["cluster_row_id"]) for r in out}
    assert len(out) == 55 and got[100] == (1, 100)
    assert got[7] == got[8] == (3, 7) and got[9] == got[10] == (2, 9)
