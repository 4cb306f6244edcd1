"""Exact duplicates of texts, with frequent texts handled apart from the shuffle.

A Misra-Gries style summary over all digests names the few that may be frequent. Their exact
sizes and the document that stays are computed with map-side aggregation and broadcast, so
that the copies of a text which makes up a third of the corpus never meet in one task. All
other digests are shuffled and compared as usual; none of them can be frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.steps import written
from relata.sources.tables import read_table

#: Digests that the summary may name; the broadcast table has at most as many rows.
MOST_FREQUENT = 1_000
#: Counters of the summary: a digest with more than a few of this many parts of all rows is always found.
COUNTERS = 20_000


def text_digest(text: Column) -> Column:
    """SHA-256, in hexadecimal, of the text without ASCII white space; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return F.sha2(bare, 256)


def _keys(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"),
                       text_digest(docs["text"]).alias("digest"))


def frequent_copies(keys: DataFrame) -> DataFrame:
    """Verified size and staying document of the digests that the summary names: at most MOST_FREQUENT rows."""
    named = keys.agg(F.expr(f"approx_top_k(digest, {MOST_FREQUENT}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("digest"))
    return (keys.join(F.broadcast(named), "digest", "left_semi").groupBy("digest")
            .agg(F.count("*").alias("size"), F.min(F.struct(-F.col("length"), "doc_id")).alias("first"))
            .select(F.col("digest").alias("frequent"), "size", F.col("first.doc_id").alias("stays")))


def find_copies(docs: DataFrame) -> DataFrame:
    """Per document: the document that stays of all with its text, and their number.

    Texts are equal when they agree after removing ASCII white space. The longest original text
    stays, then the smallest ``doc_id``, a null one first. Null texts equal empty ones. Repeated rows of one
    ``doc_id`` each count and are each returned; an empty table gives no rows.
    """
    keys = written(_keys(docs), "text-digests")
    joined = keys.join(F.broadcast(frequent_copies(keys)), F.col("digest") == F.col("frequent"), "left")
    frequent = joined.where("frequent is not null")
    alike = Window.partitionBy("digest")
    rest = joined.where("frequent is null").withColumns({
        "size": F.count("*").over(alike),
        "stays": F.first("doc_id").over(alike.orderBy(F.desc("length"), "doc_id")),
    })
    return frequent.unionByName(rest).select(
        "doc_id", F.col("stays").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("stays")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row for each distinct text: the one that ``find_copies`` lets stay.

    Of repeated rows with the staying ``doc_id``, one is returned.
    """
    frequent = frequent_copies(written(_keys(docs), "text-digests"))
    # The row travels as one value, so its columns can have any name.
    rows = docs.select(F.struct("*").alias("row"), text_digest(docs["text"]).alias("digest"))
    left = (rows.join(F.broadcast(frequent), F.col("digest") == F.col("frequent"), "left")
            .where("frequent is null or row.doc_id <=> stays").select("row", "digest"))
    best = Window.partitionBy("digest").orderBy(F.desc(F.length("row.text")), "row.doc_id")
    return left.withColumn("place", F.row_number().over(best)).where("place = 1").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_copies(read_table(spark, data_dir, "documents"))
