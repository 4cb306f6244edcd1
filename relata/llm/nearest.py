"""Exact search for the vectors with the greatest inner products, by scanning coarse copies of them.

Components are whole numbers. Each vector also has a coarse copy of one byte per component, which
says in which box of a grid the vector lies. A scan of the coarse copies bounds every score from above
and below, and drops the vectors that can't be among the best. Of the others the most promising are read
exactly, and then only those whose upper bound still reaches the last place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.steps import written
from relata.session import ship_package, scratch_location
from relata.sources.tables import read_table

#: Whole steps that a component of 1 has.
SCALE = 256
#: Components of the queries that are searched for in one scan, about. A query counts for 64 more.
BLOCK_COMPONENTS = 1 << 20
#: Vectors that one task compares with a block of queries.
_TASK_VECTORS = 32_768
#: Scores that a task bounds at a time.
_BOUNDED = 4_000_000


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector) with each component x as floor(SCALE * x).

    Rows without an id or a vector, or with a component that is null, infinite or not a number, are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def coarse_copies(vectors: DataFrame, places: int) -> DataFrame:
    """One row for each different vector: the first ``places`` ids that have it, itself and its coarse copy.

    ``box`` holds each component without its last ``shift`` bits, as few as make it fit in a byte. The
    ids of a very common vector are cut down before they are shuffled; no search can return more of them.
    """
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    different = vectors.withColumn("place", first).where(F.col("place") <= places).groupBy("vector").agg(
        F.sort_array(F.collect_set("id")).alias("ids"))
    greatest = F.coalesce(F.array_max(F.transform("vector", F.abs)), F.lit(0))
    return different.withColumn("shift", F.greatest(F.length(F.bin(greatest)) - 7, F.lit(0))).withColumn(
        "box", F.expr("transform(vector, x -> cast(shiftright(x, shift) as tinyint))"))


def _rows(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lists of numbers as matrices, one for each length: the places of its rows, and the matrix."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        place = np.flatnonzero(sizes == size)
        yield place, flat[starts[place, None] + np.arange(size)]


class QueryBlock:
    """Queries in the order of their ids, by the length of their vectors; only vectors of equal length have a score."""

    def __init__(self, ids: np.ndarray, vectors: pa.Array):
        self.of_length = {matrix.shape[1]: (ids[place], matrix) for place, matrix in _rows(vectors)}

    def vectors(self, ids: np.ndarray, length: int) -> np.ndarray:
        """The vectors of the queries ``ids``, all of this length."""
        known, matrix = self.of_length[length]
        return matrix[np.searchsorted(known, ids)]


def _bound(batches: Iterator[pa.RecordBatch], block: Broadcast, places: int) -> Iterator[pa.RecordBatch]:
    """For each query, the vectors whose upper bound reaches the ``places``-th best lower bound seen so far."""
    best: dict[int, np.ndarray] = {}
    for batch in batches:
        keys, shifts = batch["key"].to_numpy(), batch["shift"].to_numpy()
        for place, boxes in _rows(batch["box"]):
            length = boxes.shape[1]
            if length not in block.value.of_length:
                continue
            ids, queries = block.value.of_length[length]
            queries = queries.astype(np.float32)
            best.setdefault(length, np.full((len(ids), places), -np.inf, np.float32))
            # A box reaches half its width to either side of its middle; rounding may add a little.
            middle, reach = queries.sum(axis=1) / 2, np.abs(queries).sum(axis=1) * np.float32(0.5 + 2e-5 * (length + 1))
            step = max(1, _BOUNDED // len(ids))
            for start in range(0, len(place), step):
                own = place[start:start + step]
                width = np.exp2(shifts[own]).astype(np.float32)
                score = (queries @ boxes[start:start + step].T.astype(np.float32) + middle[:, None]) * width
                slack = reach[:, None] * width
                lower = np.concatenate((best[length], score - slack), axis=1)
                best[length] = np.partition(lower, -places, axis=1)[:, -places:]
                query, found = np.nonzero(score + slack >= best[length].min(axis=1)[:, None])
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array(ids[query]), "key": pa.array(keys[own[found]]),
                    "most": pa.array((score + slack)[query, found].astype(np.float64))})


def _score(batches: Iterator[pa.RecordBatch], block: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score, query = np.zeros(len(batch), np.int64), batch["query"].to_numpy()
        for place, vectors in _rows(batch["vector"]):
            score[place] = np.einsum("ij,ij->i", block.value.vectors(query[place], vectors.shape[1]), vectors)
        yield pa.RecordBatch.from_arrays([batch["query"], pa.array(score), batch["ids"]], ["query", "score", "ids"])


def _search(copies: DataFrame, block: Broadcast, k: int) -> DataFrame:
    """(query, rank, id, score) of the ``k`` best for every query of the block."""
    places = k + 1  # The query's own vector may take one.
    likely = written(copies.select("key", "shift", "box").mapInArrow(
        partial(_bound, block=block, places=places), "query long, key long, most double"), "likely-vectors")

    def read(pairs: DataFrame) -> DataFrame:
        return copies.select("key", "ids", "vector").join(pairs, "key").select("query", "ids", "vector").mapInArrow(
            partial(_score, block=block), "query long, score long, ids array<long>")

    promising = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("most"), "key"))
    first = written(likely.withColumn("place", promising).where(F.col("place") <= places), "promising-vectors")
    # At most ``places`` rows for each query of a block.
    scored = written(read(F.broadcast(first.select("query", "key"))), "promising-scores")
    last = first.groupBy("query").agg(F.min(F.struct("most", -F.col("key"))).alias("last")).join(
        scored.groupBy("query").agg(F.min("score").alias("bar")), "query")
    rest = likely.join(F.broadcast(last), "query").where(F.struct("most", -F.col("key")) < F.col("last")).where("most >= bar")
    every = scored.union(read(rest.select("query", "key"))).select("query", "score", F.explode("ids").alias("id"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return every.where("id != query").withColumn("rank", best).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For every query (vec_id, embedding), the ``k`` other ``vectors`` (vec_id, embedding) of greatest inner product.

    Equal scores go to the smaller id. Null vectors and those with a null or non-finite component take no
    part, nor do rows without an id; vectors of different lengths are not compared. Repeated rows count
    once. Of one id with several vectors each can be found, and the smallest one asks. A query without any
    match, or an empty table, gives no rows. Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tasks = max(spark.sparkContext.defaultParallelism, vectors.count() // _TASK_VECTORS + 1)
    copies = written(coarse_copies(whole_vectors(vectors), k + 1).repartition(tasks, "ids").withColumn(
        "key", F.monotonically_increasing_id()), "coarse-vectors")
    asked = written(whole_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries")
    found = scratch_location(spark, "best-matches")
    blocks = asked.agg(F.coalesce(F.sum(F.size("vector") + 64), F.lit(0))).first()[0] // BLOCK_COMPONENTS + 1
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow().combine_chunks()
        ids, lists = (rows[c].combine_chunks() for c in ("id", "vector"))
        block = spark.sparkContext.broadcast(QueryBlock(ids.to_numpy(), lists))
        _search(copies, block, k).write.mode("append").parquet(found)
        block.destroy()
    return spark.read.schema("query long, rank int, id long, score long").parquet(found).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return best_matches(vectors, vectors.where("vec_id % 50 = 0"))
