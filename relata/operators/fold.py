"""Ordered folds: exact sequential semantics per key, streamed through sorted partitions.

Some rules depend on everything before them: a version check sees the version the
previous change left, a raise is judged against the salary earlier raises made, a
transfer is refused when earlier transfers drained the sender. Such a rule is a fold
over one key's rows in order.

The fold is planned as one shuffle by key followed by a sort within each partition;
``mapInArrow`` then walks the partition's Arrow batches in order, carrying only the
state of the key it is on. Memory is bounded by one key's state, never by the number
of rows of a key -- a hot key streams from Spark's spilling sort -- and different keys
run in parallel across partitions. A single key is necessarily processed in order, by
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from relata.session import ship_package

Row = dict[str, Any]


def fold_partition(
    batches: Iterable[pa.RecordBatch],
    key: str,
    start: Callable[[Any], Any],
    step: Callable[[Any, Row], Iterable[Row]],
    finish: Callable[[Any, Any], Iterable[Row]],
    schema: pa.Schema,
    chunk: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """Fold the rows of a key-sorted partition, key by key.

    ``start(key)`` makes a key's state, ``step(state, row)`` consumes one row and
    returns output rows, ``finish(key, state)`` returns the key's closing rows.
    Output is emitted in chunks so no partition is held in memory.
    """
    out: list[Row] = []
    current: Any = None
    state: Any = None
    started = False

    def take(rows: Iterable[Row]) -> Iterator[pa.RecordBatch]:
        # Rows are flushed as they come, so a key with millions of closing rows
        # never sits in memory as one list.
        for r in rows:
            out.append(r)
            if len(out) >= chunk:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()

    # Arrow values keep 64-bit integers, and dates of any year, exact.
    for row in (r for batch in batches for r in batch.to_pylist()):
        k = row[key]
        if not started or k != current:
            if started:
                yield from take(finish(current, state))
            current, state, started = k, start(k), True
        yield from take(step(state, row))
    if started:
        yield from take(finish(current, state))
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    schema: T.StructType,
    start: Callable[[Any], Any],
    step: Callable[[Any, Row], Iterable[Row]],
    finish: Callable[[Any, Any], Iterable[Row]],
    partitions: int | None = None,
) -> DataFrame:
    """Fold each key's rows of ``df`` in ``order`` with ``start``/``step``/``finish``.

    One hash shuffle on ``key``, a sort within partitions, then the fold in Python
    workers over Arrow batches.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrow_schema = to_arrow_schema(schema)
    ship_package(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fold_partition(batches, key, start, step, finish, arrow_schema)

    return df.repartition(n, key).sortWithinPartitions(key, *order).mapInArrow(run, schema)
