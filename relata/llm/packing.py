"""Pack documents into training sequences by joining all token ids and cutting at fixed lengths.

Two passes: the first encodes every text once and writes the ids with their place in their
partition; sums over the partitions' totals then give every document its place in the whole
stream, and the second pass cuts each document where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.steps import written
from relata.llm.tokens import END_OF_DOCUMENT, shared_encoder, vocabulary_path
from relata.llm.words import pieces
from relata.session import ship_package
from relata.sources.tables import read_table

SEQUENCE_TOKENS = 2_048


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Every document's ids, and how many ids of its partition stand before it."""
    encoder, before = shared_encoder(vocabulary), 0
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            ids, starts = encoder.encode(texts, END_OF_DOCUMENT)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(start, len(texts)), pa.array(before + starts[:-1]), pa.array(np.diff(starts)),
                pa.Array.from_buffers(pa.large_binary(), len(texts),
                                      [None, pa.py_buffer(starts * 4), pa.py_buffer(ids)]).cast(pa.binary()),
            ], ["doc_id", "before", "doc_tokens", "ids"])
            before += len(ids)


def _cut(batches: Iterator[pa.RecordBatch], size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of each document between the ends of sequences."""
    for batch in batches:
        first, count = batch["first"].to_numpy(), batch["doc_tokens"].to_numpy()
        parts = (first + count - 1) // size - first // size + 1
        doc = np.repeat(np.arange(len(first)), parts)
        sequence = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts) + (first // size)[doc]
        begin = np.maximum(first[doc], sequence * size)
        end = np.minimum((first + count)[doc], (sequence + 1) * size)
        start = begin - first[doc]
        ids = batch["ids"]
        own = [ids[d].as_buffer()[4 * a:4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), (start + end - begin).tolist(), strict=True)]
        out = {
            "doc_id": batch["doc_id"].take(pa.array(doc)), "start": pa.array(start), "length": pa.array(end - begin),
            "ids_crc32": pa.array([zlib.crc32(b) for b in own], pa.int64()), "doc_tokens": pa.array(count[doc]),
            "sequence_id": pa.array(sequence), "offset": pa.array(begin - sequence * size),
        }
        if with_ids:
            whole = np.frombuffer(b"".join(own), np.int32)
            out["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(end - begin))), pa.int32()), pa.array(whole))
        yield pa.RecordBatch.from_pydict(out)


def pack(docs: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents in sequences of ``size`` tokens; only the last sequence can be shorter.

    A document is its ids and the end-of-document id, so null and empty texts are one token. A piece
    says which document it is from and where it starts there, and its sequence and place in it.
    Repeated rows are packed each; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoded = docs.select("doc_id", "text").mapInArrow(
        partial(_encode, vocabulary=vocabulary or vocabulary_path()),
        "doc_id long, before long, doc_tokens long, ids binary")
    encoded = written(encoded.withColumn("part", F.spark_partition_id()), "token-ids")
    # One row per partition of the first pass.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("ahead"))
    placed = encoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("ahead") + F.col("before")).alias("first"), "doc_tokens", "ids")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(partial(_cut, size=size, with_ids=with_ids), schema + (", ids array<int>" if with_ids else ""))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), with_ids=False)
