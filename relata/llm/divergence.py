"""How the words of a source depart from those of its language, and the sources of a language from each other.

Words are counted once per language and source; everything else works on the counts. Terms that are equally
frequent in a source and in its language depart equally, so each such pair of counts is judged once, and how
many terms share it tells which ranks they take. Only the terms behind the ranks asked for are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.steps import written
from relata.llm.words import Words, byte_table, pieces
from relata.session import ship_package
from relata.sources.tables import read_table

#: A term is kept when at least so many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Terms listed for each source.
TERM_RANKS = 50

#: Terms are runs of ASCII letters and characters beyond ASCII.
_LETTERS = byte_table(bytes(b for b in range(0x80) if not chr(b).isalpha()))
_KEYS = ["lang", "source", "term"]
#: Rows of counts that a task adds up at a time.
_BUFFERED = 1_000_000


def _summed(tables: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("documents", "sum")])
    return found.select([*_KEYS, "n_sum", "documents_sum"]).rename_columns([*_KEYS, "n", "documents"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            words = Words(texts, _LETTERS)
            text, word, times = words.tally()
            own = batch.slice(start, len(texts))
            waiting.append(_summed([pa.table({
                "lang": own["lang"].take(pa.array(text)), "source": own["source"].take(pa.array(text)),
                "term": words.spellings.take(pa.array(word)).cast(pa.string()),
                "n": pa.array(times), "documents": pa.array([1] * len(text), pa.int64())})]))
            rows += len(waiting[-1])
            if rows > _BUFFERED:
                waiting = [_summed(waiting)]
                rows = len(waiting[0])
                if rows > _BUFFERED // 2:
                    yield from waiting.pop().to_batches()
                    rows = 0
    if waiting:
        yield from _summed(waiting).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): how often a term stands in a source's texts, and in how many of them."""
    ship_package(docs.sparkSession)
    return docs.mapInArrow(_count, "lang string, source string, term string, n long, documents long").groupBy(*_KEYS).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str) -> Column:
    """Parts in a billion that a term with ``n`` of ``total`` occurrences has, each of the ``terms`` lifted by 5; exact."""
    return F.expr(f"1 + (1000000000BD * ({n} + 5)) div nullif({total} + 5 * terms, 0)")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def distinctive_terms(terms: DataFrame, groups: DataFrame, most: int = TERM_RANKS) -> DataFrame:
    """The ``most`` terms of each source that exceed their share in the language by the greatest difference."""
    cell = ["lang", "source", "n", "in_lang"]
    cells = terms.groupBy(*cell).agg(F.count("*").alias("terms_here")).join(groups, ["lang", "source"])
    cells = cells.withColumn("value", _share("n", "total") - _share("in_lang", "lang_total")).where("value > 0")
    # Cells of equal value rank together: all are needed if fewer than ``most`` terms have a greater value.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms_here").alias("terms_here"))
    greater = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    needed = values.withColumn("ahead", F.coalesce(F.sum("terms_here").over(greater), F.lit(0))).where(F.col("ahead") < most)
    chosen = cells.join(needed.select("lang", "source", "value"), ["lang", "source", "value"]).select(*cell, "value")
    return _ranked(terms.join(chosen, cell).withColumnRenamed("term", "item"), "term").where(F.col("rank") <= most)


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source, all others of its language by the sum of differences between their terms' shares.

    Most terms are missing in most sources. So the sum starts as if two sources had no term in common, from
    what each source's counts say alone, and only terms in both correct it.
    """
    groups = groups.withColumn("none", F.coalesce(_share("0", "total"), F.lit(0)))
    shares = terms.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    one, two = (groups.select("lang", F.col("source").alias(s), F.col("none").alias(f"none_{s}"), "terms") for s in ("a", "b"))
    pairs = one.join(two.drop("terms"), "lang").where("a != b")
    # Terms of a source by their share: what they add to its distance from a source without them.
    cells = shares.groupBy("lang", F.col("source").alias("a"), "share").agg(F.count("*").alias("cell_terms"))
    alone = pairs.join(cells, ["lang", "a"]).groupBy("lang", "a", "b").agg(
        F.sum(F.expr("cell_terms * (abs(share - none_b) - abs(none_a - none_b))")).alias("alone"))
    held = F.collect_list(F.struct("source", "share", "none"))
    both = (shares.groupBy("lang", "term").agg(held.alias("held")).select("lang", F.explode("held").alias("x"), "held")
            .select("lang", "x", F.explode("held").alias("y")).where("x.source < y.source")
            .groupBy("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b")).agg(F.sum(F.expr(
                "abs(x.share - y.share) - abs(x.share - y.none) - abs(x.none - y.share) + abs(x.none - y.none)")).alias("shared")))
    alone = alone.union(alone.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "alone"))
    shared = both.union(both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    sums = alone.union(shared).groupBy("lang", "a", "b").agg(F.sum("alone").alias("change"))
    value = F.col("terms") * F.abs(F.col("none_a") - F.col("none_b")) + F.coalesce("change", F.lit(0))
    return _ranked(pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", F.col("a").alias("source"), F.col("b").alias("item"), value.alias("value")), "pair")


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """For each source of a lang, its distance from the others (part ``pair``) and its most distinctive terms (``term``).

    Null texts, langs and sources count as empty text. Terms ignore the case of A-Z alone. A repeated row is
    a document of its own. A lang without terms in enough documents has distances of 0; an empty table
    gives no rows. Equal values are ranked by their name in UTF-8.
    """
    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written(term_counts(named), "term-counts")
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= least_documents).drop("documents")
    terms = written(counts.drop("documents").join(known, ["lang", "term"]), "kept-terms")
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.countDistinct("term").alias("terms"))
    groups = (named.select("lang", "source").distinct()
              .join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "terms"]))
    groups = written(groups, "source-totals")
    return source_distances(terms, groups).union(distinctive_terms(terms, groups))


def document_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return compare_sources(read_table(spark, data_dir, "documents"))
