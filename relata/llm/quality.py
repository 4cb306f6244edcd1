"""Keep documents of good quality, judged by their text and by the company they keep.

A logistic model scores each text. The scores of a source, and of each language section within
it, are then averaged by grouped aggregation; how far a small group may depart from what stands
above it follows from how much groups differ at all (empirical Bayes). A document's own score is
combined with its group's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.steps import keyed, written
from relata.llm.words import SPACED, Words, pieces
from relata.session import ship_package
from relata.sources.tables import read_table

#: Labelled documents that the text model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: From the widest group to the narrowest; each is a part of the one before.
LEVELS = ("source", "lang")
#: A document is rejected when it is good with less than this probability.
LEAST_PROBABILITY = 0.5

FEATURES = ("one", "symbols", "capitals", "digits", "repeats", "distinct", "word_length", "bare_marks", "short")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text; an empty or null one has only the first and the last."""
    words = Words(texts, SPACED)
    n = np.maximum(np.diff(words.starts), 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    count = lambda flags: np.bincount(owner, flags, len(texts))
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words.hashes, owner))
    new = np.ones(len(owner), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order], new, len(texts))

    raw = pc.fill_null(texts, "")
    size = np.maximum(pc.utf8_length(raw).to_numpy(zero_copy_only=False), 1)
    share = lambda pattern: pc.count_substring_regex(raw, pattern).to_numpy(zero_copy_only=False) / size
    return np.stack([
        np.ones(len(texts)), np.minimum(share(r"[^\s\pL\pN.,;:'\"()?-]") * 5, 1), share(r"\p{Lu}"), share(r"\pN"),
        count(again) / n, distinct / n ** 0.9, np.minimum(size / n, 20) / 20,
        np.minimum(pc.count_substring_regex(raw, r"\s[^\s\pL\pN]+\s").to_numpy(zero_copy_only=False) / n * 2, 1), 1 / n,
    ], axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            values = text_features(texts)
            yield pa.RecordBatch.from_arrays([
                batch["good"].slice(start, len(texts)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel())),
            ], ["good", "features"])


def fit_text_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of FEATURES, fitted on the ``most`` labelled documents whose ids come first by hash.

    Without both good and bad examples, all weights are 0, and every text is as likely good as bad.
    """
    ship_package(docs.sparkSession)
    known = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("good", "text")
            .mapInArrow(_features, "good double, features array<double>").toPandas())
    weights = np.zeros(len(FEATURES))
    if rows["good"].nunique() < 2:
        return weights
    x, y = np.stack(rows["features"]), rows["good"].to_numpy()
    for _ in range(50):  # Newton's method, with a light pull towards 0
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _score(batches: Iterator[pa.RecordBatch], weights: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            own = batch.slice(start, len(texts))
            by_text = 1 / (1 + np.exp(-np.clip(text_features(texts) @ weights.value, -15, 15)))
            yield pa.RecordBatch.from_arrays([own["doc_id"], own["groups"], pa.array(by_text)], ["doc_id", "groups", "by_text"])


def _odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def judge_quality(docs: DataFrame, weights: np.ndarray, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Per document: the probability that it is good by its text, that of its group, and both together.

    ``levels`` names the columns of ``docs`` that divide it ever finer. A null there is a group like
    any other. Empty and null texts are judged by the model like short ones. Repeated rows count and
    are returned each; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    keys = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"g{i}") for i, c in enumerate(levels)])
    scored = docs.select("doc_id", "text", keys.alias("groups")).mapInArrow(
        partial(_score, weights=docs.sparkSession.sparkContext.broadcast(weights)),
        "doc_id long, groups struct<" + ", ".join(f"g{i}: string" for i in range(len(levels))) + ">, by_text double")
    scored = written(scored, "text-quality")

    overall = scored.agg(F.avg("by_text").alias("above"))
    above, rates = overall, None
    for i in range(len(levels)):
        own = [f"g{k}" for k in range(i + 1)]
        counts = scored.groupBy(*[F.col(f"groups.{k}").alias(k) for k in own]).agg(
            F.count("*").alias("n"), F.avg("by_text").alias("rate"), F.coalesce(F.var_samp("by_text"), F.lit(0.0)).alias("spread"))
        counts = counts.join(F.broadcast(above)) if i == 0 else counts.join(rates.withColumnRenamed("rate", "above"), own[:-1])
        # What groups differ by, beyond chance, tells how many documents the group above counts for.
        pull = counts.agg(
            (F.sum(F.col("spread") * F.col("n")) / F.sum("n")).alias("within"),
            F.greatest(F.sum(F.col("n") * (F.col("rate") - F.col("above")) ** 2 - F.col("spread")) / F.sum("n"), F.lit(1e-6)).alias("between"),
        ).select(F.greatest(F.col("within") / F.col("between"), F.lit(1.0)).alias("pull"))
        rates = counts.join(F.broadcast(pull)).select(
            *own, ((F.col("n") * F.col("rate") + F.col("pull") * F.col("above")) / (F.col("n") + F.col("pull"))).alias("rate"))
    own = [f"g{k}" for k in range(len(levels))]
    joined = scored.select("doc_id", "by_text", "groups.*").join(rates, own).join(F.broadcast(overall))
    odds = _odds(F.col("by_text")) + _odds(F.col("rate")) - _odds(F.col("above"))
    return joined.select("doc_id", "by_text", F.col("rate").alias("by_group"), (1 / (1 + F.exp(-odds))).alias("probability"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that are more likely poor than good.

    Each row without ``doc_id`` is judged as a document of its own.
    """
    rows = keyed(docs)
    texts = rows.select(F.col("key").alias("doc_id"), "row.text", *(f"row.{level}" for level in LEVELS))
    judged = judge_quality(texts, fit_text_model(docs, labels))
    poor = judged.where(F.col("probability") < LEAST_PROBABILITY).select(F.col("doc_id").alias("key")).distinct()
    return rows.join(poor, "key", "left_anti").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    judged = judge_quality(docs, fit_text_model(docs, read_table(spark, data_dir, "labels")))
    return judged.withColumn("kept", F.col("probability") >= LEAST_PROBABILITY)
