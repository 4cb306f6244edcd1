"""Streaming jobs: equal to their batch counterparts, across stops, restarts and replays."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from relata.plans import bank, feed
from relata.sources.tables import EMPLOYEE_COLUMNS, read_once, read_table
from relata.streaming import feed_stream, transfer_stream
from tests.conftest import data_dirs
from tests.oracle import normalise


def _split(table: pa.Table, order: list[str], parts: int) -> list[pa.Table]:
    t = table.sort_by([(c, "ascending") for c in order])
    step = -(-t.num_rows // parts)
    return [t.slice(i, step) for i in range(0, t.num_rows, step)]


def _drop(tables, folder: str, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(tables, start):
        pq.write_table(t, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_stream_restart_equals_batch(spark, scratch, folder):
    path = data_dirs()[folder]
    raw = pq.read_table(f"{path}/employee_changes.parquet")
    # Arrival order differs from log order: files hold changes sorted by employee, not change_id.
    parts = _split(raw, ["employee_id", "change_id"], 4)
    src, out = f"{scratch}/src", f"{scratch}/out"
    snap = read_once(spark, path, "employees")
    _drop(parts[:2], src, 0)
    q = feed_stream.run_feed_stream(spark, snap, feed_stream.change_stream(spark, src, files_per_batch=1),
                                    out, f"{out}/_ckpt", compact_every=3)
    q.awaitTermination()
    # After the stop, the rest arrives together with a replay of the first file.
    _drop(parts[2:] + parts[:1], src, 2)
    q = feed_stream.run_feed_stream(spark, snap, feed_stream.change_stream(spark, src, files_per_batch=1),
                                    out, f"{out}/_ckpt", compact_every=3)
    q.awaitTermination()
    # Five micro-batches: full tables after batches 0 and 3, deltas for 1, 2 and 4.
    assert sorted(os.listdir(f"{out}/full")) == ["epoch=0", "epoch=3"]
    got = feed_stream.current_table(spark, out).select(*EMPLOYEE_COLUMNS)
    want = feed.employee_feed_upsert(spark, path).select(*EMPLOYEE_COLUMNS)
    assert normalise(tuple(r) for r in got.collect()) == normalise(tuple(r) for r in want.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transfer_stream_restart_equals_batch(spark, scratch, folder):
    path = data_dirs()[folder]
    raw = pq.read_table(f"{path}/transfers.parquet")
    parts = _split(raw, ["received_at", "transfer_id"], 4)
    src, out = f"{scratch}/src", f"{scratch}/out"
    accounts = read_table(spark, path, "accounts")
    _drop(parts[:2], src, 0)
    q = transfer_stream.run_transfer_stream(
        accounts, transfer_stream.transfer_stream(spark, src, files_per_batch=1), f"{out}/o", f"{out}/_ckpt")
    q.awaitTermination()
    _drop(parts[2:] + [parts[1]], src, 2)
    # The stream keeps the balances that it opened with.
    accounts = accounts.withColumn("balance", accounts["balance"] + 1_000)
    q = transfer_stream.run_transfer_stream(
        accounts, transfer_stream.transfer_stream(spark, src, files_per_batch=1), f"{out}/o", f"{out}/_ckpt")
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/o")
    assert got.count() == got.select("transfer_id").distinct().count()
    want = bank.transfer_settlement(spark, path)
    assert normalise(tuple(r) for r in got.collect()) == normalise(tuple(r) for r in want.collect())


def test_tables_stored_as_folders(spark, scratch):
    path = data_dirs()["sf0.001"]
    for name in ("employees", "accounts"):
        read_table(spark, path, name).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("employee_changes", "transfers"):
        # Files in no order, more of them than a micro-batch of an ordered stream takes.
        read_table(spark, path, name).repartition(20).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda df: normalise(tuple(r) for r in df.collect())
    assert rows(transfer_stream.transfer_settlement_stream(spark, scratch)) == rows(bank.transfer_settlement(spark, path))
    got = feed_stream.employee_feed_stream(spark, scratch).select(*EMPLOYEE_COLUMNS)
    assert rows(got) == rows(feed.employee_feed_upsert(spark, path).select(*EMPLOYEE_COLUMNS))
