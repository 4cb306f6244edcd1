"""The language of web pages, from their text and from what surrounds it.

Three kinds of evidence are added as log probabilities: letter triples of the text, the language
that the markup declares, and how the host's other pages read. All but the first are learned from
the pages themselves by grouped counts. Hosts with few pages lean on the domain above them, that on
the one above it up to the last part of the name, and that on the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.steps import written
from relata.llm.words import LETTERS_AND_DIGITS, pieces
from relata.session import ship_package
from relata.sources.tables import read_table

#: Documents that the text model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: Pages that the shares of what stands above count for when those of a host, domain or declared language are estimated.
HOST_SMOOTHING = 20.0
#: Letters are not independent: the text's evidence is that of this many triples at most.
TEXT_WEIGHT = 200.0
_BUCKETS = 1 << 16
#: Parts that the pages of each host, domain or declared language are dealt to.
_PARTS = 64


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every triple of bytes within a text, and the text it is in. Case and punctuation don't count."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()).translate(LETTERS_AND_DIGITS), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = (text[:-2] == text[2:]) & (data[1:-1] != 32)
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)[inside], text[:-2][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            codes, text = _triples(texts)
            langs = np.array(batch["lang"].slice(start, len(texts)).to_pylist(), object)
            for lang in set(langs):
                found = np.bincount(codes[(langs == lang)[text]], minlength=_BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
    for lang, counts in totals.items():
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(bucket), pa.string()), "bucket": pa.array(bucket), "n": pa.array(counts[bucket])})


def fit_text_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (text, lang) and the log probability of every triple in each.

    Fitted on the ``most`` documents whose ids come first by hash, so that neither file order nor
    source decides which.
    """
    ship_package(docs.sparkSession)
    known = docs.where("text is not null and lang is not null")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    counts = (known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")
              .select("text", "lang").mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((_BUCKETS, len(langs)), 0.5)
    for k, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        table[own["bucket"], k] += own["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _read_text(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    table = model.value
    for batch in batches:
        for start, html in pieces(batch["html"], 2_000_000):
            text = pc.replace_substring_regex(html, r"(?is)<(script|style)\b.*?</(script|style)\s*>|<!--.*?-->|<[^>]*>", " ")
            codes, page = _triples(text)
            found = np.bincount(page, minlength=len(text))
            # Without any triples the sums would be whole numbers.
            scores = np.stack([np.bincount(page, table[codes, k], len(text)) for k in range(table.shape[1])], axis=1, dtype=np.float64)
            scores *= (np.minimum(found, TEXT_WEIGHT) / np.maximum(found, 1))[:, None]
            own = batch.slice(start, len(html))
            yield pa.RecordBatch.from_arrays([
                *(own[c] for c in ("page_id", "host", "declared")),
                pa.ListArray.from_arrays(pa.array(np.arange(len(html) + 1) * table.shape[1], pa.int32()), pa.array(scores.ravel())),
            ], ["page_id", "host", "declared", "scores"])


def _posterior(scores):
    """Log scores as probabilities that add up to 1."""
    shifted = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(shifted, lambda s: s / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """Per page: its most likely language, that probability, and the language by text alone.

    ``pages`` has page_id, url and html. Missing or unknown declarations, hosts and texts are evidence
    for nothing in particular, so a page with none of them gets the collection's most common language.
    Equal scores go to the language first in the alphabet. Without any known language all three results
    are null. Repeated rows are each returned.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    if not langs:
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in (("lang", "string"), ("probability", "double"), ("lang_by_text", "string"))]
        return pages.select("page_id", *unknown, declared.alias("declared"), host.alias("host"))
    read = pages.select("page_id", host.alias("host"), declared.alias("declared"), "html").mapInArrow(
        partial(_read_text, model=spark.sparkContext.broadcast(table)),
        "page_id long, host string, declared string, scores array<double>")
    read = written(read.withColumns({
        "by_text": _posterior(F.col("scores")), "part": F.pmod(F.xxhash64("page_id"), F.lit(_PARTS))}), "page-text-scores")

    each = range(len(langs))
    totals = [F.sum(F.col("by_text")[k]).alias(f"n{k}") for k in each]
    shares = read.agg(*totals, F.count("*").alias("pages"))
    share = [((F.col(f"n{k}") + 1) / (F.col("pages") + len(langs))).alias(f"s{k}") for k in each]
    base = shares.select(*share)

    def prior(column: str, above: Column) -> DataFrame:
        """Per value of ``column``: how the log of its languages' shares differs from that of all pages.

        ``above`` lists the groups that a value is in, the widest first and itself last; the shares of each
        are drawn towards those of the one before. Each part of a value's pages gets a row of its own, so
        that a large host or domain joins in many tasks.
        """
        parts = read.where(F.col(column) != "").groupBy(column, "part").agg(*totals, F.count("*").alias("pages"))
        levels = written(parts.select("*", F.posexplode(above).alias("level", "group")), f"{column}-groups")
        counted = [*(f"n{k}" for k in each), "pages"]
        # At most _PARTS rows a group.
        whole = Window.partitionBy("group")
        counts = levels.groupBy("group", "part").agg(*[F.sum(c).alias(c) for c in counted]).select(
            "group", "part", F.sum("pages").over(whole).alias("pages"), F.array(*[F.sum(c).over(whole) for c in counted[:-1]]).alias("found"))
        chains = levels.select(column, "part", "level", "group").join(counts, ["group", "part"]).groupBy(column, "part").agg(
            F.sort_array(F.collect_list(F.struct("level", "pages", "found"))).alias("chain"))
        # A group with no more pages than the one in it has the same ones, which count once.
        chain = F.filter("chain", lambda g, i: F.coalesce(g["pages"] != F.get(F.col("chain"), i + 1)["pages"], F.lit(True)))
        shares = F.aggregate(chain, F.array(*[f"s{k}" for k in each]), lambda share, g: F.zip_with(
            g["found"], share, lambda n, s: (n + HOST_SMOOTHING * s) / (g["pages"] + HOST_SMOOTHING)))
        return chains.join(F.broadcast(base)).select(column, "part", shares.alias("shares"), *[f"s{k}" for k in each]).select(
            column, "part", F.array(*[F.log(F.col("shares")[k]) - F.log(f"s{k}") for k in each]).alias(f"{column}_gain"))

    # com, example.com, www.example.com; numeric addresses have nothing above them.
    labels = F.split("host", r"\.")
    domains = F.when(F.col("host").rlike(r"^[0-9.]+$"), F.array("host")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), ".")))
    fused = read
    for column, above in (("declared", F.array("declared")), ("host", domains)):
        fused = fused.join(prior(column, above), [column, "part"], "left")
    fused = fused.join(F.broadcast(base))
    gains = [F.array(*[F.log(f"s{k}") for k in each]), *(F.coalesce(
        f"{c}_gain", F.array(*[F.lit(0.0)] * len(langs))) for c in ("declared", "host"))]
    names = F.array(*map(F.lit, langs))
    best = lambda p: names[F.array_position(p, F.array_max(p)).cast("int") - 1]
    total = F.array(*[sum((g[k] for g in gains), F.col("scores")[k]) for k in each])
    return fused.withColumn("probability", _posterior(total)).select(
        "page_id", best(F.col("probability")).alias("lang"), F.array_max("probability").alias("probability"),
        best(F.col("by_text")).alias("lang_by_text"), "declared", "host")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with the text model fitted on the documents of known language."""
    langs, table = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), langs, table)
