"""How many tokens a corpus has under any context limit, from one exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.tokens import shared_encoder, vocabulary_path
from relata.llm.words import pieces
from relata.session import ship_package
from relata.sources.tables import read_table


def _count(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(vocabulary)
    for batch in batches:
        for _, texts in pieces(batch["text"]):
            _, starts = encoder.encode(texts)
            yield pa.RecordBatch.from_pydict({"length": pa.array(np.diff(starts))})


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens of each encoded length that occurs, with what a limit of that length means.

    Sums from the longest length down give ``longer``, the documents over the limit, and
    ``kept_tokens``, all tokens when every document is cut to ``length``; ``share`` is the part of
    documents that are at most that long, so the first length with a share of 0.5 or more is the
    median. Null and empty texts have length 0; repeated rows count each; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    lengths = docs.select("text").mapInArrow(partial(_count, vocabulary=vocabulary or vocabulary_path()), "length long")
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    # One row per length from here on, however many documents there are.
    above = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    longer, rest = F.coalesce(F.sum("documents").over(above), F.lit(0)), F.coalesce(F.sum(tokens).over(above), F.lit(0))
    return counts.select(
        "length", "documents", tokens.alias("tokens"), longer.alias("longer"),
        (F.sum(tokens).over(whole) - rest + longer * F.col("length")).alias("kept_tokens"),
        (1 - longer / F.sum("documents").over(whole)).alias("share"))


def tokens_within(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit: documents longer than it, and all tokens when documents are cut to it."""
    return histogram.select("length", "documents", F.explode(F.array(*map(F.lit, limits))).alias("limit")).groupBy("limit").agg(
        F.sum(F.when(F.col("length") > F.col("limit"), F.col("documents")).otherwise(0)).alias("longer"),
        F.sum(F.least("length", "limit") * F.col("documents")).alias("kept_tokens"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact histogram of the token lengths of all documents."""
    return length_histogram(read_table(spark, data_dir, "documents"))
