"""Payroll by department and month against a replay up to the end of every month."""

from __future__ import annotations

import pytest

from relata.operators import relational
from relata.plans import payroll_history
from tests import replay
from tests.conftest import data_dirs


@pytest.mark.parametrize(("name", "first"), [("sf0.001", 1970 * 12), ("odd", 2025 * 12)])
def test_equals_monthly_replays(spark, name, first):
    if name not in data_dirs():
        pytest.skip("no such folder")
    rows = payroll_history.department_payroll_history(spark, data_dirs()[name]).collect()
    got = {(r.department_id, r.month.year * 12 + r.month.month - 1): (r.employees, r.payroll) for r in rows}
    assert len(got) == len(rows)
    want = replay.payroll_history(data_dirs()[name], first, 2026 * 12 + 11)
    assert {k: v for k, v in got.items() if k[1] >= first} == want


def test_more_rows_take_more_tasks(spark, monkeypatch):
    path = data_dirs()["sf0.001"]
    want = payroll_history.department_payroll_history(spark, path)
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    got = payroll_history.department_payroll_history(spark, path)
    assert len(got.inputFiles()) > 8
    assert sorted(got.collect()) == sorted(want.collect())
