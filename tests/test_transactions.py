"""Transactions with version checks against a replay that runs them one after another."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from relata.plans import transactions
from relata.sources.tables import SCHEMAS
from tests import replay
from tests.conftest import data_dirs


def _outputs(spark, data_dir, scratch):
    out = transactions.run_versioned_batches(spark, data_dir, f"{scratch}/out")
    batches = {r.batch_id: (r.changes, r.first_failure) for r in spark.read.parquet(out["batches"]).collect()}
    employees = {r.employee_id: r.asDict() for r in spark.read.parquet(out["employees"]).collect()}
    return batches, employees, spark.read.parquet(out["rejected"])


@pytest.mark.parametrize("name", data_dirs())
def test_equals_a_serial_replay(spark, scratch, name):
    batches, employees, rejected = _outputs(spark, data_dirs()[name], scratch)
    want, left = replay.versioned_batches(data_dirs()[name])
    assert batches == want and employees == left
    assert rejected.count() == sum(n for n, failure in want.values() if failure is not None)


def test_dependent_batches(spark, scratch, monkeypatch):
    """Made-up changes: a chain of versions, changes of an employee inserted in the same batch, one stale change."""
    monkeypatch.setattr(transactions, "BATCHES_PER_BLOCK", 3)
    at = dt.datetime(2026, 1, 1)
    person = lambda i, version: (i, "A", "B", "a@b", None, at, "J", Decimal(100), None, None, 1, version)
    spark.createDataFrame([person(1, 0), person(2, 5), person(3, None)], SCHEMAS["employees"]).write.parquet(f"{scratch}/employees.parquet")
    feed = [
        *[(i, 1, "raise", i, i - 1) for i in range(1, 9)],  # Each is based on what the one before left.
        (20, 9, "insert", 20, None), (21, 9, "update", 20, 77), (22, 9, "delete", 20, 77), (23, 9, "insert", 20, None), (24, 9, "raise", 20, None),
        (30, 9, "raise", 30, 1), (31, 2, "raise", 30, 5), (32, 2, "update", 30, 5), (33, 1, "update", 30, 8),
        (40, 1, "delete", 40, 9), (41, 2, "raise", 40, 6),  # The second is stale, so the first doesn't happen either.
        (50, 1, "delete", 50, 9), (51, 1, "update", 50, 9), (60, 3, "raise", 60, None), (70, 1, "insert", 70, None), (80, 2, "raise", 80, 7)]
    image = lambda kind: ("C", "D", "c@d", None, "01-JAN-2020", "K", Decimal(50), None, 2) if kind in ("insert", "update") else (None,) * 9
    rows = [(c, e, kind, b, at, at, base, *image(kind), Decimal(1) if kind == "raise" else None) for c, e, kind, b, base in feed]
    spark.createDataFrame(rows, SCHEMAS["employee_changes"]).coalesce(1).write.parquet(f"{scratch}/employee_changes.parquet")
    batches, employees, _ = _outputs(spark, scratch, scratch)
    assert {b: f for b, (_, f) in batches.items() if f is not None} == {40: 41, 50: 51, 60: 60, 70: 70}
    assert {i: (r["version"], r["salary"]) for i, r in employees.items()} == {1: (9, 50), 2: (8, 51), 3: (None, 100), 9: (2, 52)}
