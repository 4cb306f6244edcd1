"""Pack documents into fixed matrices of token ids with as few cuts and as little padding as possible.

Only documents longer than a sequence are split. All pieces of a block are placed longest
first, each into the open sequence with the least room that still takes it; a segment tree
over the possible amounts of room finds that sequence in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tokens import END_OF_DOCUMENT, shared_encoder, vocabulary_path
from relata.llm.words import pieces
from relata.session import ship_package
from relata.sources.tables import read_table

SEQUENCE_TOKENS = 2_048
PADDING = 0
#: Tokens packed together: enough for a good fit, and the most that a task holds besides one document.
BLOCK_TOKENS = 2_000_000


class RoomTree:
    """Which amounts of room, from 0 to ``size``, open sequences have."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += by
            node >>= 1

    def least(self, room: int) -> int | None:
        """The least room of any open sequence that is at least ``room``."""
        node = room + self._leaves
        if not self._open[node]:
            # Up to the first right neighbour that has any, then down along its left side.
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """The sequence of each piece, none longer than ``size``, and the number of sequences."""
    tree, by_room = RoomTree(size), [[] for _ in range(size + 1)]
    where, count = np.zeros(len(lengths), np.int64), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tree.least(length)
        if room is None:
            sequence, room, count = count, size, count + 1
        else:
            sequence = by_room[room].pop()
            tree.change(room, -1)
        where[piece] = sequence
        by_room[room - length].append(sequence)
        tree.change(room - length, 1)
    return where, count


_SCHEMA = ("ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, starts array<long>, n_tokens int")


def _matrix(docs: list[tuple[list[int], np.ndarray, np.ndarray]], size: int) -> pa.RecordBatch:
    """A block's documents (their ids, all token ids, where each starts) as rows of ``size`` tokens."""
    ids = np.concatenate([i for _, i, _ in docs])
    names = pa.array([n for own, _, _ in docs for n in own], pa.int64())
    counts = np.concatenate([np.diff(s) for _, _, s in docs])
    parts = -(-counts // size)
    doc = np.repeat(np.arange(len(counts)), parts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
    length = np.minimum(counts[doc] - start, size)
    begin = (np.cumsum(counts) - counts)[doc] + start

    where, rows = best_fit(length, size)
    order = np.argsort(where, kind="stable")
    doc, start, length, begin, where = doc[order], start[order], length[order], begin[order], where[order]
    per_row = np.bincount(where, minlength=rows)
    ahead = np.cumsum(length) - length
    first = np.concatenate(([0], np.cumsum(per_row)))
    offset = ahead - ahead[first[:-1]][where]
    matrix, positions, count = np.full(rows * size, PADDING, np.int32), np.zeros(rows * size, np.int32), np.arange(size, dtype=np.int32)
    for to, begins, n in zip((where * size + offset).tolist(), begin.tolist(), length.tolist(), strict=True):
        matrix[to:to + n] = ids[begins:begins + n]
        positions[to:to + n] = count[:n]
    lists = lambda values: pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)
    fixed = lambda m: pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(np.arange(rows + 1, dtype=np.int32) * size * 4), pa.py_buffer(m)])
    return pa.RecordBatch.from_pydict({
        "ids": fixed(matrix), "positions": fixed(positions), "segment_ends": lists(pa.array((offset + length).astype(np.int32))),
        "doc_ids": lists(names.take(pa.array(doc))), "starts": lists(pa.array(start)), "n_tokens": pa.array(np.bincount(where, length, rows), pa.int32())})


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, size: int) -> Iterator[pa.RecordBatch]:
    encoder, held, tokens = shared_encoder(vocabulary), [], 0
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            ids, starts = encoder.encode(texts, END_OF_DOCUMENT)
            held.append((batch["doc_id"].slice(start, len(texts)).to_pylist(), ids, starts))
            tokens += len(ids)
            if tokens >= BLOCK_TOKENS:
                yield _matrix(held, size)
                held, tokens = [], 0
    if tokens:
        yield _matrix(held, size)


def pack_best_fit(docs: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Sequences of ``size`` token ids: one matrix row each, with what a training step needs to keep documents apart.

    ``ids`` and ``positions`` are little-endian 32-bit integers; positions count from 0 within each
    segment. ``segment_ends`` are cumulative segment lengths, ``doc_ids`` and ``starts`` say which part
    of which document a segment is. Every token lies in exactly one segment. Null and empty texts are
    one end-of-document id; repeated rows are packed each; an empty table gives no sequences.
    """
    ship_package(docs.sparkSession)
    packed = docs.select("doc_id", "text").mapInArrow(
        partial(_pack, vocabulary=vocabulary or vocabulary_path(), size=size), _SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def packed_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into matrices of 2,048 token ids a row."""
    return pack_best_fit(read_table(spark, data_dir, "documents"))
