"""Change-feed jobs: SQL statements, and the ordered jobs against a plain-Python replay."""

from __future__ import annotations

import datetime as dt

import pytest

from relata.operators.changes import apply_diff
from relata.plans import feed
from relata.sources.tables import EMPLOYEE_COLUMNS
from tests import replay
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over, normalise

CASES = [
    (feed.employee_feed_upsert, feed.EMPLOYEE_FEED_UPSERT_SQL),
    (feed.employee_snapshot_diff, feed.EMPLOYEE_SNAPSHOT_DIFF_SQL),
    (feed.employee_readonly_save, feed.EMPLOYEE_READONLY_SAVE_SQL),
    (feed.employee_change_compaction, feed.EMPLOYEE_CHANGE_COMPACTION_SQL),
    (feed.employees_as_of, feed.EMPLOYEES_AS_OF_SQL),
    (feed.salary_average_as_of, feed.SALARY_AVERAGE_AS_OF_SQL),
    (feed.employee_versioned_merge, feed.EMPLOYEE_VERSIONED_MERGE_SQL),
    (feed.employee_change_batches, feed.EMPLOYEE_CHANGE_BATCHES_SQL),
    (feed.change_write_conflicts, feed.CHANGE_WRITE_CONFLICTS_SQL),
    (feed.new_employee_ids, feed.NEW_EMPLOYEE_IDS_SQL),
    (feed.change_hire_date_parse, feed.CHANGE_HIRE_DATE_PARSE_SQL),
    (feed.salary_raise_review, feed.SALARY_RAISE_REVIEW_SQL),
    (feed.salary_raise_apply, feed.SALARY_RAISE_APPLY_SQL),
    (feed.salary_increments, feed.SALARY_INCREMENTS_SQL),
    (feed.bulk_salary_update, feed.BULK_SALARY_UPDATE_SQL),
    (feed.rejected_batch_changes, feed.REJECTED_BATCH_CHANGES_SQL),
]
FOLDERS = sorted(data_dirs())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_dirs()[folder]
    assert_same_rows(query(spark, path), duckdb_over(path), sql)


def _table(state: dict) -> object:
    return normalise(tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in state.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_upsert_equals_replay(spark, folder):
    path = data_dirs()[folder]
    got = normalise(tuple(r) for r in feed.employee_feed_upsert(spark, path).select(*EMPLOYEE_COLUMNS).collect())
    assert got == _table(replay.replay(path, raises=False))


@pytest.mark.parametrize("folder", FOLDERS)
def test_as_of_equals_replay(spark, folder):
    path = data_dirs()[folder]
    at = dt.datetime(2026, 7, 1)
    got = normalise(tuple(r) for r in feed.employees_as_of(spark, path).collect())
    want = normalise(
        (r["employee_id"], r["last_name"], r["salary"], r["department_id"], r["version"])
        for r in replay.replay(path, at=at).values()
    )
    assert got == want


def test_as_of_carries_over_blocks_and_needs_no_python(spark, monkeypatch):
    monkeypatch.setattr(feed, "CHANGES_PER_BLOCK", 40)
    test_as_of_equals_replay(spark, "odd")
    plan = feed.employees_as_of(spark, data_dirs()["odd"])._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_read_only_employees_keep_their_row(spark, scratch):
    path = data_dirs()["odd"]
    out = feed.write_unlocked_changes(spark, path, f"{scratch}/out", job="ENG_DEV")
    table = {r.employee_id: r for r in spark.read.parquet(out["employees"]).collect()}
    old = {r.employee_id: r for r in feed.snapshot(spark, path).collect()}
    new = {r.employee_id: r for r in feed.employee_feed_upsert(spark, path).collect()}
    locked = {k for k, r in old.items() if r.job_id == "ENG_DEV"}
    assert any(old[k] != new[k] for k in locked & new.keys())
    assert table == {k: old[k] if k in locked else r for k, r in new.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_versioned_merge_equals_replay(spark, folder):
    path = data_dirs()[folder]
    got = {r.change_id: (r.employee_id, r.kind, r.outcome, r.current_version)
           for r in feed.employee_versioned_merge(spark, path).collect()}
    assert got == replay.versioned(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raise_apply_equals_replay(spark, folder):
    path = data_dirs()[folder]
    got = {r.change_id: (r.employee_id, r.salary_before, r.amount, r.accepted, r.salary_after)
           for r in feed.salary_raise_apply(spark, path).collect()}
    assert got == replay.raise_apply(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_diff_applied_to_old_gives_new(spark, folder):
    path = data_dirs()[folder]
    old = feed.snapshot(spark, path)
    new = feed.updated_snapshot(old, feed.feed(spark, path))
    diff = feed.employee_snapshot_diff(spark, path)
    rebuilt = apply_diff(old, new, diff, "employee_id")
    assert normalise(tuple(r) for r in rebuilt.collect()) == normalise(tuple(r) for r in new.collect())
    kinds = {r.change for r in diff.select("change").distinct().collect()}
    assert kinds <= {"inserted", "updated", "deleted"}


def test_salary_average_as_of_matches_state(spark):
    path = data_dirs()["sf0.01"]
    state = replay.replay(path, at=dt.datetime(2026, 7, 1))
    sal = [r["salary"] for r in state.values() if r["salary"] is not None]
    row = feed.salary_average_as_of(spark, path).first()
    assert (row.employees, row.with_salary) == (len(state), len(sal))
    assert abs(float(row.avg_salary) - float(sum(sal)) / len(sal)) < 1e-6
