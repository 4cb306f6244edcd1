"""Referential actions and reference-chain walks: SQL statements and built fixtures."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from relata.operators.referential import cascade_through_self_reference, chain_ends
from relata.plans import bank
from relata.plans import referential as rf
from relata.sources.tables import SCHEMAS
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (rf.location_delete_cascade, rf.LOCATION_DELETE_CASCADE_SQL),
    (rf.location_delete_set_null, rf.LOCATION_DELETE_SET_NULL_SQL),
    (rf.manager_delete_cascade, rf.MANAGER_DELETE_CASCADE_SQL),
    (rf.manager_hierarchy, rf.MANAGER_HIERARCHY_SQL),
    (rf.department_rekey_cascade, rf.DEPARTMENT_REKEY_CASCADE_SQL),
    (rf.department_rekey_set_null, rf.DEPARTMENT_REKEY_SET_NULL_SQL),
    (rf.department_delete_restrict, rf.DEPARTMENT_DELETE_RESTRICT_SQL),
    (rf.department_closure, rf.DEPARTMENT_CLOSURE_SQL),
    (rf.employee_rekey_restrict, rf.EMPLOYEE_REKEY_RESTRICT_SQL),
    (bank.booking_delete_cascade, bank.BOOKING_DELETE_CASCADE_SQL),
]


@pytest.mark.parametrize("folder", sorted(data_dirs()))
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_dirs()[folder]
    assert_same_rows(query(spark, path), duckdb_over(path), sql)


def test_self_reference_cascade_with_loop_and_self_loop(spark):
    # A chain 1 <- 2 <- 3 <- 7, a loop 4 <-> 5, and 6 managing itself.
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (7, 3), (6, 6)], "k long, ref long")
    seeds = nodes.where("k = 2")
    got = {r.k: r.depth for r in cascade_through_self_reference(nodes, "k", "ref", seeds).collect()}
    assert got == {2: 0, 3: 1, 7: 2}
    seeds = nodes.where("k in (4, 6)")
    got = {r.k: r.depth for r in cascade_through_self_reference(nodes, "k", "ref", seeds).collect()}
    assert got == {4: 0, 5: 1, 6: 0}


def test_self_reference_cascade_takes_few_rounds_for_a_long_chain(spark, monkeypatch):
    rounds = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: rounds.append(1) or checkpoint(df, *a))
    nodes = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") - 1).alias("ref"))
    got = {r.k: r.depth for r in cascade_through_self_reference(nodes, "k", "ref", nodes.where("k = 0")).collect()}
    assert got == {k: k for k in range(1000)}
    assert len(rounds) <= 2 + 2 * 12


def test_self_reference_cascade_with_shared_keys(spark):
    # Made-up graphs in which about a third of the keys have several references.
    for seed in range(3):
        pick = random.Random(seed)
        edges = [(pick.randrange(60), pick.choice([None, *range(60)])) for _ in range(80)]
        starts = {pick.randrange(60) for _ in range(3)}
        want, depth = dict.fromkeys(starts, 0), 0
        while depth in want.values():
            depth += 1
            want |= {k: depth for k, ref in edges if k not in want and want.get(ref) == depth - 1}
        nodes = spark.createDataFrame(edges, "k long, ref long")
        seeds = spark.createDataFrame([(k,) for k in starts], "k long")
        got = {r.k: r.depth for r in cascade_through_self_reference(nodes, "k", "ref", seeds).collect()}
        assert got == want


def test_chain_ends_tops_depths_and_loops(spark):
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 6), (7, 8), (8, 7), (9, 7)], "k long, ref long"
    )
    got = {r.k: (r.top, r.depth, r.looped) for r in chain_ends(nodes, "k", "ref").collect()}
    assert got == {
        1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False), 5: (5, 0, False),
        6: (None, None, True), 7: (None, None, True), 8: (None, None, True), 9: (None, None, True),
    }


def test_cascade_leaves_no_orphans(spark, scratch):
    path = data_dirs()["sf0.01"]
    out = f"{scratch}/out"
    rf.write_location_delete(spark, path, out)
    dep = spark.read.parquet(f"{out}/departments")
    emp = spark.read.parquet(f"{out}/employees")
    hist = spark.read.parquet(f"{out}/job_history")
    deleted = rf.plan_location_delete(spark, path)
    assert deleted["deleted_departments"].count() > 0
    assert dep.join(deleted["deleted_locations"], "location_id", "left_semi").count() == 0
    assert emp.join(deleted["deleted_departments"].select("department_id"), "department_id", "left_semi").count() == 0
    assert hist.join(deleted["deleted_employees"].select("employee_id"), "employee_id", "left_semi").count() == 0
    assert hist.join(deleted["deleted_departments"].select("department_id"), "department_id", "left_semi").count() == 0
    assert emp.where(F.col("department_id").isNull()).count() > 0


def _tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Writes made-up rows, padded with NULLs, as the named tables of a new folder."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([r + (None,) * (len(schema) - len(r)) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_closing_departments(spark, scratch):
    # 1's member 10 manages department 2; 2's member 20 leads 10 and 21; 3 has no staff, but history.
    day = dt.datetime(2020, 1, 1)
    person = lambda key, boss, unit: (key, None, "x", None, None, None, "J", None, None, boss, unit)
    path = _tables(
        spark, f"{scratch}/in", departments=[(1, "a", None), (2, "b", 10), (3, "c", 99)],
        employees=[person(10, 20, 1), person(20, None, 2), person(21, 20, 2), person(21, 20, 2), person(30, 20, None)],
        job_history=[(20, day, day, "J", 3), (20, day, day, "J", 3), (30, day, day, "J", 2), (10, day, day, "J", 2)])
    out = rf.write_department_closures(spark, path, f"{scratch}/out")
    assert sorted(map(tuple, spark.read.parquet(out["decision"]).collect())) == [
        (1, False, 0, 0, 0, 0), (2, True, 2, 1, 2, 2), (3, True, 0, 0, 1, 0)]
    assert [r.department_id for r in spark.read.parquet(out["departments"]).collect()] == [1]
    left = spark.read.parquet(out["employees"]).select("employee_id", "manager_id", "department_id")
    assert sorted(map(tuple, left.collect())) == [(10, None, 1), (30, None, None)]
    left = spark.read.parquet(out["job_history"]).select("employee_id", "department_id")
    assert sorted(map(tuple, left.collect())) == [(10, None), (30, None)]
