"""The ordered fold: state follows a key across batch boundaries; output comes in bounded slices."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import types as T

from relata.operators.fold import fold_by_key, fold_partition


def _running_sum():
    def start(_k):
        return {"total": 0}

    def step(st, r):
        st["total"] += r["v"]
        return [{"k": r["k"], "total": st["total"]}]

    def finish(k, st):
        return [{"k": k, "total": -st["total"]}]

    return start, step, finish


def test_key_spanning_batches_keeps_state():
    start, step, finish = _running_sum()
    batches = [pa.RecordBatch.from_pydict({"k": [1, 1], "v": [1, 2]}), pa.RecordBatch.from_pydict({"k": [1, 2], "v": [3, 10]})]
    schema = pa.schema([("k", pa.int64()), ("total", pa.int64())])
    out = [(r["k"], r["total"]) for b in fold_partition(batches, "k", start, step, finish, schema, chunk=2) for r in b.to_pylist()]
    assert out == [(1, 1), (1, 3), (1, 6), (1, -6), (2, 10), (2, -10)]


def test_output_slices_are_bounded_and_nulls_stay_null():
    start, step, finish = _running_sum()
    batches = [pa.RecordBatch.from_pydict({"k": list(range(10)), "v": [1] * 10})]
    schema = pa.schema([("k", pa.int64()), ("total", pa.int64()), ("note", pa.string())])
    out = list(fold_partition(batches, "k", start, step, finish, schema, chunk=3))
    assert sum(len(b) for b in out) == 20
    assert all(len(b) <= 3 for b in out)
    assert all(b["note"].null_count == len(b) and b["note"].type == pa.string() for b in out)


def test_fold_by_key_orders_within_key(spark):
    df = spark.createDataFrame([(1, 3, 5), (1, 1, 7), (2, 2, 1), (1, 2, 1)], "k long, seq long, v long")
    start, step, finish = _running_sum()
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("total", T.LongType())])
    got = [(r.k, r.total) for r in fold_by_key(df, "k", ["seq"], schema, start, step, finish).collect()]
    assert sorted(got) == sorted([(1, 7), (1, 8), (1, 13), (1, -13), (2, 1), (2, -1)])
    ones = [t for k, t in got if k == 1]
    assert ones == [7, 8, 13, -13]


def test_large_ids_and_far_dates_stay_exact(spark):
    rows = [(2**53 + 1, 1, None, dt.datetime(1600, 1, 1)), (2**53 + 1, 2, 2**62 + 1, dt.datetime(9999, 12, 31)), (2**53 + 2, 1, None, None)]
    df = spark.createDataFrame(rows, "k long, seq long, other long, day timestamp_ntz")
    got = fold_by_key(df, "k", ["seq"], df.schema, lambda k: None, lambda state, row: [row], lambda k, state: []).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == rows
