"""Physical plans: the shapes the operators are designed to produce."""

from __future__ import annotations

import os

import pytest

from tillroll.operators import cleaning as C
from tillroll.sources import read_transactions, table_path


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_transactions(spark, table_path(os.path.join(data_root, "sf0.001"), "txn_log"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_path_is_jvm_only_with_one_exchange(raw):
    plan = plan_of(C.clean_rows(raw))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
