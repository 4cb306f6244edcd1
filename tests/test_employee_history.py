"""Periods of employees against a replay up to every commit."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.plans import employee_history
from relata.sources.tables import EMPLOYEE_COLUMNS, SCHEMAS
from tests import replay
from tests.conftest import data_dirs


def _assert_same(got, want):
    as_row = lambda start, end, row: (start, end, *[row[c] for c in EMPLOYEE_COLUMNS])
    order = lambda r: (r[2], r[0] is not None, r[0])
    assert sorted((as_row(r.valid_from, r.valid_to, r) for r in got.collect()), key=order) == sorted((as_row(*w) for w in want), key=order)


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_equals_replays(spark, folder):
    path = data_dirs()[folder]
    _assert_same(employee_history.employee_history(spark, path), replay.history(replay.snapshot(path), replay.committed(path)))


def test_changes_that_commit_in_any_order(spark):
    # Made-up changes of 40 employees, committed without regard to their numbers, often at the same time.
    pick = random.Random(5)
    salary = lambda: pick.choice([None, Decimal("100.00"), Decimal("200.00")])
    opening = {k: dict.fromkeys(EMPLOYEE_COLUMNS) | {"employee_id": k, "salary": salary(), "version": pick.choice([None, 0, 3]),
                                                     "commission_pct": Decimal("0.10")} for k in range(25)}
    changes = []
    for number in range(600):
        kind = pick.choice(["insert", "update", "update", "raise", "raise", "raise", "raise", "delete"])
        change = dict.fromkeys(SCHEMAS["employee_changes"].fieldNames()) | {
            "change_id": number, "employee_id": pick.randrange(40), "kind": kind,
            "committed_at": dt.datetime(2026, 1, 1) + dt.timedelta(hours=pick.randrange(60))}
        if kind == "raise":
            change["amount"] = pick.choice([None, Decimal("5.00"), Decimal("0.00"), Decimal("-1.00")])
        elif kind != "delete":
            change |= {"salary": salary(), "last_name": pick.choice("ab")}
        changes.append(change)
    frame = lambda rows, name: spark.createDataFrame([tuple(r[c] for c in SCHEMAS[name].fieldNames()) for r in rows], SCHEMAS[name])
    feed = frame(changes, "employee_changes").withColumn("hire_date", F.lit(None).cast("timestamp_ntz"))
    _assert_same(employee_history.history(frame(opening.values(), "employees"), feed), replay.history(opening, changes))
