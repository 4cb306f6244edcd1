"""Groups of texts that share most of their word sequences (n-grams).

Each text is the set of its n-grams in one global order, rare ones before frequent ones. Similar
sets must share an n-gram near their start, so documents meet in a group for each such n-gram; the
groups of near copies of one text are mostly the same, and are named after one document so that
they fall together. In a group, the sets are kept in a prefix tree: a search adds up the overlap
once for all sets that begin alike, leaves a branch when what remains can't reach the threshold,
and skips branches whose documents are all linked with the searching one already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.steps import keyed, written
from relata.llm.words import SPACED, Words, pieces
from relata.session import ship_package
from relata.sources.tables import read_table

#: An n-gram in one of this many documents or more is frequent: at most so many times the mean size of a set are.
FREQUENT_ONE_IN = 512
#: Counters of the summaries that find frequent words and n-grams in a task.
COUNTERS = 50_000
#: N-grams in one prefix tree; a larger group is spread over several.
TREE_GRAMS = 2_000_000
#: Similar sets must have one gram in common per so many of their own, near their start, and one more.
GRAMS_PER_MATCH = 20
#: Size of the broadcast filter of documents that must be compared.
SLOTS = 1 << 20
#: The highest bits of an n-gram's number are its rank, the others its hash.
_RANK_BITS = 6


class GramOrder:
    """One order for the n-grams of all texts, in which those come first that few texts should share.

    Frequent n-grams come last. Among the others, the more frequent an n-gram's words are, the later it
    comes. Any order gives the same links; this one keeps unlike texts from meeting.
    """

    def __init__(self, length: int, frequent: np.ndarray, words: np.ndarray, levels: np.ndarray):
        """``frequent``: hashes of n-grams, in order. ``words``: hashes in order, with log frequencies ``levels``."""
        self.length, self.frequent, self.words, self.levels = length, frequent, words, levels

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The n-grams of each text as ordered numbers; none for a text without words."""
        words = Words(texts, SPACED)
        place, grams = words.windows(self.length, whole_if_shorter=True)
        grams >>= np.uint64(_RANK_BITS)
        last = (1 << _RANK_BITS) - 1
        level = np.concatenate(([0], np.cumsum(words.look_up(self.words, self.levels))))
        ends = np.searchsorted(place, words.starts)
        stop = np.minimum(place + self.length, np.repeat(words.starts[1:], np.diff(ends)))
        rank = (level[stop] - level[place]) * (last - 1) // (self.length * max(1, self.levels.max(initial=1)))
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, grams), len(self.frequent) - 1)
            rank[self.frequent[at] == grams] = last
        grams |= rank.astype(np.uint64) << np.uint64(64 - _RANK_BITS)
        return [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


class _Summary:
    """A Misra-Gries summary: no count is too high, and none too low by more than a small part of all."""

    def __init__(self):
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        both, place = np.unique(np.concatenate((self.keys, keys)), return_inverse=True)
        total = np.bincount(place, np.concatenate((self.counts, counts)), len(both)).astype(np.int64)
        if len(both) > COUNTERS:
            total -= np.partition(total, len(both) - COUNTERS - 1)[len(both) - COUNTERS - 1]
        self.keys, self.counts = both[total > 0], total[total > 0]


def _summarise(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Counts of the task's frequent words, and of texts with each frequent n-gram."""
    words, grams, plain = _Summary(), _Summary(), GramOrder(length, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64))
    for batch in batches:
        for _, texts in pieces(batch["text"]):
            words.add(*Words(texts, SPACED).counts())
            grams.add(*np.unique(np.concatenate(plain.sets(texts)), return_counts=True))
    for name, summary in (("word", words), ("gram", grams)):
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array([name] * len(summary.keys), pa.string()), "key": pa.array(summary.keys.view(np.int64)),
            "n": pa.array(summary.counts)})


def gram_order(docs: DataFrame, length: int) -> GramOrder:
    """The order that fits all of ``docs``; its tables have a bounded size whatever their number."""
    sums = (docs.select("text").mapInArrow(partial(_summarise, length=length), "kind string, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    least = max(docs.count() / FREQUENT_ONE_IN, 2)
    grams = sums.where((F.col("kind") == "gram") & (F.col("n") >= least)).select("key").toPandas()
    words = sums.where("kind = 'word'").orderBy(F.desc("n"), "key").limit(COUNTERS).toPandas()
    keys, n = words["key"].to_numpy(np.int64).view(np.uint64), words["n"].to_numpy(np.int64)
    order = np.argsort(keys)
    levels = (np.log2(n / n.min()).astype(np.int64) + 1 if len(n) else n)[order]
    return GramOrder(length, np.sort(grams["key"].to_numpy(np.int64).view(np.uint64)), keys[order], levels)


def _sets(batches: Iterator[pa.RecordBatch], order: Broadcast) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start, texts in pieces(batch["text"]):
            yield batch.slice(start, len(texts)), order.value.sets(texts)


def _starts(batches: Iterator[pa.RecordBatch], share: tuple[int, int], order: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per document: the size of its set, a digest of it, and its first n-grams.

    So many are taken that a similar set has one of them per GRAMS_PER_MATCH of its own, and one more.
    """
    part, whole = share
    for own, sets in _sets(batches, order):
        starts = [s[:len(s) - -(-len(s) * part // whole) + 1 + len(s) // GRAMS_PER_MATCH] if len(s) else s for s in sets]
        ends = np.concatenate(([0], np.cumsum([len(s) for s in starts])))
        yield pa.RecordBatch.from_pydict({
            "doc_id": own["doc_id"], "size": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "start": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(starts).view(np.int64)))})


class _Branch:
    """A node of the prefix tree: the n-grams that lead to it, and what is below it."""

    __slots__ = ("grams", "next", "doc", "least", "most", "one")

    def __init__(self, grams: np.ndarray, size: int, doc: int | None, one: int | None):
        self.grams, self.next, self.doc = grams, {}, doc
        self.least = self.most = size
        self.one = one  # a document, if all below are linked with it


class GramTree:
    """Sets of n-grams in a prefix tree, and which of their documents are linked so far."""

    def __init__(self, share: tuple[int, int]):
        self.part, self.whole = share
        self._root = _Branch(np.zeros(0, np.uint64), 0, None, None)
        self._above: dict[int, int] = {}

    def group(self, doc: int) -> int:
        above = self._above
        above.setdefault(doc, doc)
        while above[doc] != doc:
            above[doc] = above[above[doc]]
            doc = above[doc]
        return doc

    def join(self, a: int, b: int) -> None:
        self._above[self.group(a)] = self.group(b)

    def add(self, doc: int, grams: np.ndarray) -> None:
        node, at, size = self._root, 0, len(grams)
        first = not node.next
        while True:
            node.least, node.most = (size, size) if first else (min(node.least, size), max(node.most, size))
            if first:
                node.one = doc
            elif node.one is not None and self.group(node.one) != self.group(doc):
                node.one = None
            first = False
            if at == size:
                node.doc = doc
                return
            below = node.next.get(grams[at])
            if below is None:
                node.next[grams[at]] = _Branch(grams[at:], size, doc, doc)
                return
            shared = min(len(below.grams), size - at)
            other = np.flatnonzero(below.grams[:shared] != grams[at:at + shared])
            shared = int(other[0]) if len(other) else shared
            if shared < len(below.grams):
                fork = _Branch(below.grams[:shared], below.least, None, below.one)
                fork.most = below.most
                below.grams = below.grams[shared:]
                fork.next[below.grams[0]] = below
                node.next[fork.grams[0]] = below = fork
            node, at = below, at + shared

    def _overlap(self, grams: np.ndarray, branch: _Branch, overlap: int, depth: int) -> int | None:
        """The overlap at the end of the branch; None if no set there can be similar to ``grams``."""
        size, part, whole = len(grams), self.part, self.whole
        if whole * branch.most < part * size or part * branch.least > whole * size:
            return None
        needed = -(-part * (size + branch.least) // (part + whole))
        head = size - needed + 8
        for piece in (branch.grams[:head], branch.grams[head:]):
            if len(piece):
                at = np.searchsorted(grams, piece)
                overlap += int(np.count_nonzero(grams[np.minimum(at, size - 1)] == piece))
                depth += len(piece)
                if overlap + min(branch.most - depth, size - int(at[-1])) < needed:
                    return None
        return overlap

    def links(self, doc: int, grams: np.ndarray) -> Iterator[int]:
        """Documents similar to this one, but none that earlier links connect with it."""
        size = len(grams)
        path = [(self._root, iter(self._root.next.values()), 0, 0)]
        while path:
            node, below, overlap, depth = path[-1]
            branch = None if node.one is not None and self.group(node.one) == self.group(doc) else next(below, None)
            if branch is None:
                path.pop()
                continue
            if branch.one is not None and self.group(branch.one) == self.group(doc):
                continue
            shared = self._overlap(grams, branch, overlap, depth)
            if shared is None:
                continue
            depth += len(branch.grams)
            if branch.doc is not None and self.whole * shared >= self.part * (size + depth - shared) \
                    and self.group(branch.doc) != self.group(doc):
                self.join(doc, branch.doc)
                yield branch.doc
            if branch.next:
                path.append((branch, iter(branch.next.values()), shared, depth))


def _link(batches: Iterator[pa.RecordBatch], share: tuple[int, int], order: Broadcast) -> Iterator[pa.RecordBatch]:
    """Links found in each tree. Rows come tree by tree, stored documents before those that only search."""
    rows = (row for own, sets in _sets(batches, order) for row in zip(*(own[c].to_pylist() for c in (
        "tree", "part", "doc_id", "linked", "stored", "searches")), sets, strict=True))
    for _, members in groupby(rows, key=lambda row: row[:2]):
        tree, found = GramTree(share), []
        for _, _, doc, linked, stored, searches, grams in members:
            tree.join(doc, linked)
            if searches:
                found.extend((doc, other) for other in tree.links(doc, grams))
            if stored:
                tree.add(doc, grams)
        if found:
            a, b = zip(*found, strict=True)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component) of every document in ``links`` (a, b) but the smallest of each component, which names it.

    Each round ties the neighbours of every document to the smallest of them, first the larger ones,
    then the smaller ones, until all are tied to the smallest of their component.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = written(small.where("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before = now


def near_copies(docs: DataFrame, length: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Per document: the size of its set of ``length``-word n-grams and the smallest doc_id linked with it.

    Two documents are linked when their sets have at least ``share`` (part, whole) of all their
    n-grams in common; links carry on from document to document. A text with fewer words is one
    n-gram; one without words, or null, is linked with nothing. White space alone separates words, and
    the case of A-Z doesn't count. Repeated rows are each returned; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    order = spark.sparkContext.broadcast(gram_order(texts, length))
    keys = written(texts.mapInArrow(partial(_starts, share=share, order=order),
                                    "doc_id long, size long, digest binary, start array<long>"), "gram-sets")

    # Documents with the same set are one from here on.
    sets = keys.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("start").alias("start"))
    entries = sets.select("doc_id", F.explode("start").alias("gram"))
    shared = entries.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    met = written(entries.join(shared, "gram"), "shared-grams")
    name = F.xxhash64("doc_id")
    members = (met.join(met.groupBy("gram").agg(F.min(name).alias("tree")), "gram")
               .groupBy("doc_id", "tree").agg(F.count("*").alias("shared")).join(keys.select("doc_id", "size").distinct(), "doc_id"))
    # Similar documents share so many of these n-grams that one of their common groups has at least an
    # equal part of them, counted by either's groups. Others met by chance.
    part, whole = share
    least = F.expr(f"1 + ceil(size * {part} / {whole}) div {GRAMS_PER_MATCH}")
    groups = F.count("*").over(Window.partitionBy("doc_id"))
    members = members.withColumn("groups", groups).where(F.col("shared") * F.col("groups") >= least)
    members = written(members.select("doc_id", "tree", "size", name.alias("name")), "gram-groups")
    parts = members.groupBy("tree").agg(
        F.ceil(F.sum("size") / TREE_GRAMS).alias("parts"), F.min("name").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = members.join(parts, "tree").select(
        "doc_id", "tree", "parts", F.pmod(F.xxhash64("doc_id", "tree"), "parts").alias("part"), (F.col("name") == F.col("centre")).alias("central"))

    def search(rows: DataFrame) -> DataFrame:
        """``rows``: doc_id, tree, part, linked, stored, searches."""
        # A table of at most SLOTS numbers keeps most texts that are in no tree out of the shuffle.
        slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
        near = texts.join(F.broadcast(rows.select(slot.alias("slot")).distinct()), slot == F.col("slot"), "left_semi")
        dealt = near.join(rows, "doc_id").repartition("tree", "part")
        return dealt.sortWithinPartitions("tree", "part", F.desc("stored")).mapInArrow(
            partial(_link, share=share, order=order), "a long, b long")

    # One document of a group is in each part of it, and so connects them.
    own = members.withColumn("part", F.explode(F.when(F.col("central"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                                               .otherwise(F.array("part"))))
    links = written(search(own.select("doc_id", "tree", "part", F.col("doc_id").alias("linked"),
                                      F.lit(True).alias("stored"), F.lit(True).alias("searches"))), "near-copy-links")
    # In a group of several parts, whoever isn't connected with that document must search the other parts too.
    split = members.where("parts > 1")
    if not split.isEmpty():
        so_far = connected(links)
        split = written(split.join(so_far, "doc_id", "left").withColumn("linked", F.coalesce("component", "doc_id")), "split-groups")
        centre = split.where("central").select("tree", F.col("linked").alias("centre"))
        apart = split.join(centre, "tree").where("linked != centre").select(
            "doc_id", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"), "part", "linked")
        apart = apart.where("other != part").select(
            "doc_id", "tree", F.col("other").alias("part"), "linked", F.lit(False).alias("stored"), F.lit(True).alias("searches"))
        stored = split.join(apart.select("tree").distinct(), "tree", "left_semi").select(
            "doc_id", "tree", "part", "linked", F.lit(True).alias("stored"), F.lit(False).alias("searches"))
        links = links.union(search(stored.unionByName(apart)))
    components = connected(links)

    first = keys.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return (keys.select("doc_id", "size", "digest").join(first, "digest")
            .join(components.withColumnRenamed("doc_id", "first"), "first", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first")).alias("component_id")))


def drop_near_copies(docs: DataFrame, length: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``docs``, all columns, with the document of the smallest doc_id of each group of near copies.

    Each row without ``doc_id`` is a document of its own and comes after those with one.
    """
    rows = keyed(docs)
    copies = (near_copies(rows.select(F.col("key").alias("doc_id"), "row.text"), length, share)
              .where("component_id != doc_id").select(F.col("doc_id").alias("key")).distinct())
    return rows.join(copies, "key", "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_copies(read_table(spark, data_dir, "documents"), 3, (9, 10))
