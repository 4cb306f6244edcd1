"""Find benchmark passages in training documents, and remove the documents or the passages.

The benchmark's word windows are gathered into blocks of bounded size. Each block is
broadcast as a sorted table of hashes and one pass over the documents' own windows looks
them up; a hit counts only after the words themselves have been compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.words import LETTERS_AND_DIGITS, Words, pieces
from relata.session import ship_package
from relata.sources.tables import read_table

WINDOW_WORDS = 13
#: Most benchmark windows in one broadcast block: at most some 200 MB with their words.
BLOCK_WINDOWS = 1_000_000
#: A document is contaminated when at least this share of its words, one in so many, is hit.
CONTAMINATED_ONE_IN = 20

_WORD = re.compile("[^\\x00-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7f]+")
_FILTER_BITS = 22


class WindowBlock:
    """Part of the benchmark's windows: hashes in order, and the words and items of each."""

    def __init__(self, windows: dict[tuple[int, int], tuple[str, set[str]]]):
        """``windows``: by length and hash, the spelled words and the items that hold them."""
        self.lengths = sorted({length for length, _ in windows})
        self.hashes, self.spelled, self.items, self.seen = {}, {}, {}, {}
        for length in self.lengths:
            own = sorted((h, *v) for (n, h), v in windows.items() if n == length)
            self.hashes[length] = np.array([h for h, _, _ in own], np.uint64)
            self.spelled[length] = [s for _, s, _ in own]
            self.items[length] = [sorted(i) for _, _, i in own]
            # A bitmap of the lowest bits spares most windows the search.
            self.seen[length] = np.zeros(1 << _FILTER_BITS, bool)
            self.seen[length][self._low(self.hashes[length])] = True

    @staticmethod
    def _low(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)

    def find(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, length and items of every window of ``words`` that the block holds."""
        for length in self.lengths:
            place, value = words.windows(length)
            near = self.seen[length][self._low(value)]
            place, value = place[near], value[near]
            at = np.minimum(np.searchsorted(self.hashes[length], value), len(self.hashes[length]) - 1)
            for p, i in zip(place[self.hashes[length][at] == value].tolist(),
                            at[self.hashes[length][at] == value].tolist(), strict=True):
                if words.spelled(p, p + length) == self.spelled[length][i]:
                    yield p, length, self.items[length][i]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[WindowBlock]:
    """The windows of every item, in blocks of BLOCK_WINDOWS, read item by item.

    An item with fewer words than a window, but not none, is one window of that length.
    """
    found: dict[tuple[int, int], tuple[str, set[str]]] = {}
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        words = Words(pa.array([row[1]]), LETTERS_AND_DIGITS)
        length = min(WINDOW_WORDS, len(words.hashes))
        for place, value in zip(*(a.tolist() for a in words.windows(length)), strict=True) if length else ():
            found.setdefault((length, value), (words.spelled(place, place + length), set()))[1].add(row[0] or "")
            if len(found) >= BLOCK_WINDOWS:
                yield WindowBlock(found)
                found = {}
    if found:
        yield WindowBlock(found)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """The same words as disjoint spans in order."""
    whole: list[list[int]] = []
    for first, last in sorted(spans):
        if whole and first <= whole[-1][1]:
            whole[-1][1] = max(whole[-1][1], last)
        else:
            whole.append([first, last])
    return whole


def _scan(batches: Iterator[pa.RecordBatch], block: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts each document's words and adds the block's hits: spans of hit words, and items."""
    for batch in batches:
        for start, texts in pieces(pc.struct_field(batch["row"], "text")):
            own = batch.slice(start, len(texts))
            words = Words(texts, LETTERS_AND_DIGITS)
            hits, items = own["hits"].to_pylist(), own["items"].to_pylist()
            found = list(block.value.find(words))
            owners = np.searchsorted(words.starts, [p for p, _, _ in found], "right") - 1
            for doc, (place, length, of) in zip(owners.tolist(), found, strict=True):
                first = place - int(words.starts[doc])
                hits[doc].append([first, first + length])
                items[doc].extend(of)
            yield pa.RecordBatch.from_arrays([
                own["row"], pa.array(np.diff(words.starts)),
                pa.array([_merged(h) for h in hits], pa.list_(pa.list_(pa.int64()))),
                pa.array([sorted({*i}) for i in items], pa.list_(pa.string())),
            ], ["row", "n_words", "hits", "items"])


def _scanned(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one value, with its number of words, spans of hit words and items found."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<array<long>>)").alias("hits"),
                       F.expr("cast(array() as array<string>)").alias("items"))
    blocks = [spark.sparkContext.broadcast(b) for b in benchmark_blocks(benchmark)]
    for block in blocks or [spark.sparkContext.broadcast(WindowBlock({}))]:
        rows = rows.mapInArrow(partial(_scan, block=block), rows.schema)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return rows.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr(f"n_hit > 0 and {CONTAMINATED_ONE_IN} * n_hit >= n_words"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside any occurrence of a benchmark window, and the items found.

    Words are runs of letters, digits and characters beyond ASCII, without regard to the case of
    A-Z. Null and empty texts have no words and are clean; items without words match nothing.
    Repeated rows are judged and returned each; ``hits`` holds the spans of hit words.
    """
    return _scanned(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "hits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the contaminated documents."""
    return _scanned(docs, benchmark).where("not contaminated").select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, with every benchmark passage cut out of the texts."""

    @F.udf("string")
    def cut(text: str, hits: list[list[int]]) -> str:
        places = [m.span() for m in _WORD.finditer(text)] if hits else []
        for first, last in reversed(hits):
            text = text[:places[first][0]] + text[places[last - 1][1]:]
        return text

    return _scanned(docs, benchmark).select(F.col("row").withField("text", cut("row.text", "hits")).alias("row")).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
