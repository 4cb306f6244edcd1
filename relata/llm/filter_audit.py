"""What each of several document filters removes, in every order in which they could run.

Each document has a mask of the filters it fails, and counting documents by mask is all that depends on
the size of the corpus. For each part of it, the counts are then put into a decision diagram: one level per
filter, one branch for passing and one for failing, and the counts at the ends. Swapping two neighbouring
levels gives the diagram of another order, so a walk through all orders needs one swap each. In each
diagram the path of documents that pass everything shows what every step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.words import Words, pieces
from relata.session import ship_package
from relata.sources.tables import read_table

#: A: few words. B: many repeated words. C: many capitals. D: symbols of markup or code. E: an earlier document has the text.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"

_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
#: What the diagrams count: documents, and those of them that are labelled good and toxic.
_WEIGHTS = ("documents", "good", "toxic")


def text_failures(texts: pa.Array) -> np.ndarray:
    """For each text, which of the filters A to D it fails: bit 0 for A, bit 1 for B and so on."""
    texts = pc.fill_null(texts, "")
    words = Words(texts, _SPACES)
    count = np.diff(words.starts)
    distinct = np.bincount(words.tally()[0], minlength=len(texts))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy(zero_copy_only=False)
    symbols = pc.match_substring_regex(texts, f"[{SYMBOLS.decode()}]").to_numpy(zero_copy_only=False)
    fails = (count < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * count,
             100 * capitals > MOST_CAPITALS_PERCENT * sizes, symbols)
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            own = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(own[c] for c in ("doc_id", "part", "digest")), pa.array(text_failures(texts), pa.int32())],
                ["doc_id", "part", "digest", "mask"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): how many documents of each ``lang`` fail exactly the filters of ``mask``.

    A null text or lang counts as empty. A text is repeated when a smaller doc_id has it too, whatever its
    lang; a row without doc_id repeats nothing and is repeated by nothing. Of several labels of a
    document, the highest counts. Texts never meet: each task first counts its rows by the text's digest, so
    that all copies of a common text become a few rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), "text").mapInArrow(
        _judge, "doc_id long, part string, digest string, mask int")
    marked = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    alike = ["digest", "part", "mask", "good", "toxic"]
    rows = judged.join(marked, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # Repeated rows of one doc_id don't repeat each other, so they are counted as one entry first.
    entries = rows.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    kinds = entries.groupBy(*alike).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    kinds = kinds.withColumn("new", F.col("nameless") + F.when(F.col("first.doc_id") == earliest, F.col("first.n")).otherwise(0))
    halves = kinds.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("new").alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("new")).alias("n")))).alias("half"))
    count = lambda c: F.sum(F.when(F.col(c), F.col("half.n")).otherwise(0)).alias(c)
    return halves.where("half.n > 0").groupBy("part", F.col("half.mask").alias("mask")).agg(
        F.sum("half.n").alias("documents"), count("good"), count("toxic"))


class Diagram:
    """A decision diagram over filters, whose ends hold counts; equal nodes are stored once.

    A node branches into documents that pass its level's filter and those that fail it.
    """

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        """``counts`` by mask, in which bit i belongs to the filter i."""
        self.order = list(filters)
        self._numbers: dict[tuple, int] = {}
        self._branches: list[tuple[int, int] | None] = []
        self._totals: list[tuple[int, ...]] = []
        nothing, last = (0,) * len(_WEIGHTS), len(filters) - 1
        # The ends from left to right: the first level decides the highest bit of their place.
        masks = (sum(1 << i for i in range(last + 1) if place >> (last - i) & 1) for place in range(2 << last))
        level = [self._node(None, counts.get(mask, nothing)) for mask in masks]
        while len(level) > 1:
            level = [self._branch(*pair) for pair in zip(level[::2], level[1::2], strict=True)]
        self.root = level[0]

    def _node(self, branches: tuple[int, int] | None, total: tuple[int, ...]) -> int:
        number = self._numbers.setdefault((branches, total), len(self._totals))
        if number == len(self._totals):
            self._branches.append(branches)
            self._totals.append(total)
        return number

    def _branch(self, passing: int, failing: int) -> int:
        total = zip(self._totals[passing], self._totals[failing], strict=True)
        return self._node((passing, failing), tuple(map(sum, total)))

    def swap(self, level: int) -> None:
        """Exchange a level with the next one. What is below both stays as it is."""
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

        def rebuilt(node: int, above: int) -> int:
            passing, failing = self._branches[node]
            if above:
                return self._branch(rebuilt(passing, above - 1), rebuilt(failing, above - 1))
            (passes, fails_second), (fails_first, fails) = self._branches[passing], self._branches[failing]
            return self._branch(self._branch(passes, fails_first), self._branch(fails_second, fails))

        self.root = rebuilt(self.root, level)

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Along the path of those that pass everything: each filter, the counts it keeps and those it removes."""
        node = self.root
        for name in self.order:
            node, failing = self._branches[node]
            yield name, self._totals[node], self._totals[failing]


def swaps(n: int) -> Iterator[int]:
    """Levels to exchange with the next one, one after another, so that each order of ``n`` levels comes up once."""
    if n < 2:
        return
    down, inner = True, swaps(n - 1)
    while True:
        # The last of the levels walks through all others, which then change places once.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if (other := next(inner, None)) is None:
            return
        yield other + down
        down = not down


_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def compare_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of FILTERS, for the masks and counts of one part."""
    diagram = Diagram(FILTERS, {mask: tuple(n) for mask, *n in counts[["mask", *_WEIGHTS]].itertuples(index=False)})
    orders = [("".join(diagram.order), list(diagram.steps()))]
    for level in swaps(len(FILTERS)):
        diagram.swap(level)
        orders.append(("".join(diagram.order), list(diagram.steps())))
    fails, alone, removed = {}, {}, dict.fromkeys(FILTERS, 0)
    for _, steps in orders:
        # The first filter meets all that fail it, the last one only those that fail nothing else.
        fails[steps[0][0]], alone[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for name, _, lost in steps:
            removed[name] += lost[0]
    part = counts["part"].iloc[0]
    return pd.DataFrame([
        (part, order, step, kept[0], lost[0], fails[name] - lost[0], alone[name], lost[1], lost[2], removed[name])
        for order, steps in orders for step, (name, kept, lost) in enumerate(steps, 1)
    ], columns=[column.split()[0] for column in _AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every lang and order of FILTERS, what each step keeps and removes.

    ``redundant`` counts documents that fail the step's filter but were removed before, ``unique_fails`` those
    that fail no other, ``shapley`` what the filter removes over all orders together. An empty table gives no rows.
    """
    # A part has at most 32 rows by now.
    return failure_counts(docs, labels).groupBy("part").applyInPandas(compare_orders, _AUDIT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters interact on all documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
