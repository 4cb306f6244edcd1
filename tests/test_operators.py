"""Generic operators on small built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from relata.operators.changes import apply_increments, delete_where, guarded_update, overlapping_pairs, update_where
from relata.operators.constraints import null_violations
from relata.operators.relational import natural_full_join, not_in, or_join
from relata.sources.loading import append_rows, conform, fill_defaults
from relata.sources.tables import SCHEMAS


def test_update_and_delete_where_keep_null_rule(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, None, 20), (3, "a", None)], "k long, j string, v int")
    up = {r.k: (r.v, r.updated) for r in update_where(df, F.col("j") == "a", {"v": F.col("v") * 2}).collect()}
    assert up == {1: (20, True), 2: (20, False), 3: (None, True)}
    assert sorted(r.k for r in delete_where(df, F.col("j") == "a").collect()) == [2]


def test_increments_sum_per_key_and_ignore_unknown(spark):
    df = spark.createDataFrame([(100, Decimal("10.00")), (101, None)], "k long, s decimal(8,2)")
    d = spark.createDataFrame([(100, Decimal("1000")), (100, Decimal("1")), (999, Decimal("5")), (101, Decimal("3"))],
                              "k long, amount decimal(8,2)")
    got = {r.k: r.s for r in apply_increments(df, d, "k", "s").collect()}
    assert got == {100: Decimal("1011.00"), 101: None}


def test_guarded_update_applies_passing_changes(spark):
    df = spark.createDataFrame([(1, 1000), (2, 1000)], "k long, salary int")
    ch = spark.createDataFrame([(1, 90), (2, 110), (3, 5)], "k long, amount int")
    rule = F.col("new_amount") * 100 / F.col("salary") < 10
    out = guarded_update(df, ch, "k", rule, {"salary": F.col("salary") + F.col("new_amount")})
    assert {r.k: r.salary for r in out["table"].collect()} == {1: 1090, 2: 1000}
    assert [r.k for r in out["rejected"].collect()] == [2]
    assert [r.k for r in out["missing"].collect()] == [3]


def test_null_violations_names_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "y", None), (3, "z", "w")], "id long, a string, b string")
    got = sorted((r.id, r.column_name) for r in null_violations(df, ["a", "b"], ["id"]).collect())
    assert got == [(1, "a"), (2, "b")]


def test_or_join_matches_either_key_once(spark):
    likes = spark.createDataFrame([(1, 2), (2, 2), (3, 4)], "a long, b long")
    people = spark.createDataFrame([(1,), (2,), (5,)], "p long")
    semi = sorted((r.a, r.b) for r in or_join(likes, ["a", "b"], people, "p", "left_semi").collect())
    assert semi == [(1, 2), (2, 2)]
    anti = [r.p for r in or_join(people, ["p"], likes.select(F.col("a").alias("x")).union(
        likes.select("b")), "x", "left_anti").collect()]
    assert anti == [5]
    inner = sorted((r.a, r.b, r.p) for r in or_join(likes, ["a", "b"], people, "p").collect())
    assert inner == [(1, 2, 1), (1, 2, 2), (2, 2, 2)]
    outer = sorted((r.a, r.b, r.p) for r in or_join(likes, ["a", "b"], people, "p", "left").collect())
    assert outer == [(1, 2, 1), (1, 2, 2), (2, 2, 2), (3, 4, None)]


def test_not_in_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    with_null = spark.createDataFrame([(1,), (None,)], "y long")
    assert not_in(left, "x", with_null, "y").count() == 0
    assert sorted(r.x for r in not_in(left, "x", with_null.dropna(), "y").collect()) == [2]
    empty = spark.createDataFrame([], "y long")
    assert not_in(left, "x", empty, "y").count() == 3


def test_outer_join_nesting_differs(spark):
    t1 = spark.createDataFrame([(1, 2)], "A int, B int")
    t2 = spark.createDataFrame([(2, 3)], "B int, C int")
    t3 = spark.createDataFrame([(4, 5)], "A int, C int")
    left = {tuple(r) for r in natural_full_join(natural_full_join(t1, t2), t3).select("A", "B", "C").collect()}
    right = {tuple(r) for r in natural_full_join(t1, natural_full_join(t2, t3)).select("A", "B", "C").collect()}
    assert left == {(1, 2, 3), (4, None, 5)}
    assert right == {(1, 2, None), (None, 2, 3), (4, None, 5)}


def test_conform_defaults_and_append(spark):
    schema = SCHEMAS["employees"]
    raw = spark.createDataFrame([("7", "Lee", "x@y", "oops")], "id string, last_name string, email string, salary string")
    c = conform(raw, schema, {"id": "employee_id"})
    row = c.first()
    assert row.employee_id == 7 and row.salary is None and c.schema == schema
    partial = spark.createDataFrame([(8, "Po")], "employee_id long, last_name string")
    filled = fill_defaults(partial, schema, {"version": F.lit(0)})
    assert filled.first().version == 0 and filled.columns == list(schema.fieldNames())
    assert append_rows(c, partial, {"version": F.lit(0)}).count() == 2


def test_salted_join_equals_plain_join(spark):
    from relata.operators.relational import salted_join

    # Key 0 is a hub with 300 rows, dealt to eight salts below.
    left = spark.createDataFrame([(i, 0 if i < 300 else i) for i in range(400)], "a long, b long")
    right = spark.createDataFrame([(0, j) for j in range(50)] + [(b, -b) for b in range(300, 400)], "b long, c long")
    got = sorted(tuple(r) for r in salted_join(left, right, "b", "a", block=40).select("a", "b", "c").collect())
    want = sorted(tuple(r) for r in left.join(right, "b").select("a", "b", "c").collect())
    assert got == want and len(got) == 300 * 50 + 100


def test_sequence_numbers_gap_free_with_empty_partitions(spark):
    from relata.operators.changes import assign_sequence_numbers

    rows = spark.createDataFrame([(i * 1000 + 7,) for i in (5, 3, 9, 1, 400)], "cid long")
    got = sorted((r.cid, r.assigned) for r in assign_sequence_numbers(rows, "cid", F.lit(100), partitions=16).collect())
    assert got == [(1007, 101), (3007, 102), (5007, 103), (9007, 104), (400007, 105)]
    empty = spark.createDataFrame([], "cid long")
    assert assign_sequence_numbers(empty, "cid", F.lit(100), partitions=4).count() == 0


def test_overlapping_pairs_of_very_unequal_spans(spark):
    # Made-up spans of two keys: seconds, days and one of decades; touching ends overlap, a reversed span does not.
    base = dt.datetime(1969, 12, 31, 23, 59, 50)
    rng = random.Random(4)
    spans = [(k % 2, k, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + rng.choice([0, 1, 2, 7, 90, 100_000])))
             for k, s in enumerate(rng.choices(range(0, 400), k=60))]
    spans += [(0, 100, base, base + dt.timedelta(days=20_000)), (0, 101, base + dt.timedelta(days=9), base), (0, 102, None, base)]
    df = spark.createDataFrame(spans, "k int, item long, s timestamp_ntz, e timestamp_ntz")
    got = sorted(map(tuple, overlapping_pairs(df, "k", "item", "s", "e").collect()))
    real = [r for r in spans if r[2] and r[2] <= r[3]]
    assert got == sorted((a[0], a[1], b[1]) for a in real for b in real
                         if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3])
