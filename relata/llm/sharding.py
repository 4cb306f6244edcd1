"""Shards of equal size that keep linked documents together.

Every document starts in a shard of its own lot. Balanced label propagation then moves linked ones to the
shard where most of their neighbours are, by exchange or into free room, until nothing moves. Groups that are
still split, or for which a shard has become too small, are repaired: each is put whole into a shard with room
for it, the largest first, and spread by further propagation if there is none. Unlinked documents fill the
shards up to equal size. Links and ids are joined and aggregated, never the texts or pairs of documents.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.exact_copies import frequent_copies
from relata.llm.near_copies import connected
from relata.llm.steps import written
from relata.sources.tables import read_table

SHARDS = 16
#: Rounds without a move after which propagation ends: each draws new lots for who may move.
_IDLE_ROUNDS = 3
#: Rows that one task numbers at a time.
_NUMBERED = 250_000


def _lot(key: Column, lots: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(0)), F.lit(lots)).cast("int")


def text_links(docs: DataFrame) -> DataFrame:
    """A link from each document to the first one with the same text: a star, not all pairs. Null texts count as empty."""
    keys = written(docs.select("doc_id", F.lit(0).alias("length"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "text-groups")
    # The first document of a very common text is broadcast, so that its copies don't meet in one task.
    frequent = frequent_copies(keys).select("frequent", "stays")
    keys = keys.join(F.broadcast(frequent), F.col("digest") == F.col("frequent"), "left")
    rest = keys.where("frequent is null").select("doc_id", "digest")
    rest = rest.join(rest.groupBy("digest").agg(F.min("doc_id").alias("stays"), F.max("doc_id").alias("last")).where("stays < last"), "digest")
    return keys.where("frequent is not null").select("doc_id", "stays").union(rest.select("doc_id", "stays")).where("doc_id > stays").select(
        F.col("doc_id").alias("id"), F.col("stays").alias("neighbour")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every document in ``links`` (id, neighbour): (id, group), named after the smallest id that links lead to."""
    found = connected(links.select(F.col("id").alias("a"), F.col("neighbour").alias("b")))
    centres = found.select("component").distinct()
    return found.select(F.col("doc_id").alias("id"), F.col("component").alias("group")).union(centres.select("component", "component"))


def pack_groups(sizes: dict[int, int], room: list[int], even: bool) -> tuple[Counter, list[tuple], list[int]]:
    """Shards for groups, of which ``sizes`` has the number per size, the largest first.

    Returns how many groups of a size each shard takes whole {(size, shard): groups}, the parts
    (size, number, start, end, shard) of groups that no shard can take, and the room left.
    Such groups have the last numbers of their size. ``even`` picks the emptiest shard and so spreads
    the groups; otherwise the fullest that can take a group does, which fits more of them.
    """
    room, whole, parts, spread = list(room), Counter(), [], Counter()
    queue = [(-size, size, -1, groups) for size, groups in sizes.items()]
    heapq.heapify(queue)
    while queue:
        left, size, number, groups = heapq.heappop(queue)
        left, taken = -left, 1
        fits = [s for s, free in enumerate(room) if free >= left]
        if fits and number < 0:
            to = (max if even else min)(fits, key=room.__getitem__)
            taken = min(-(-groups // len(room)) if even else groups, room[to] // left)
            whole[size, to] += taken
            room[to] -= taken * left
        else:
            to = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            if number < 0:
                spread[size] += 1
                number = sizes[size] - spread[size]
            part = min(left, room[to])
            parts.append((size, number, size - left, size - left + part, to))
            room[to] -= part
            if part < left:
                heapq.heappush(queue, (part - left, size, number, 1))
        if taken < groups:
            heapq.heappush(queue, (-left, size, -1, groups - taken))
    return whole, parts, room


def _table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A small table of whole numbers, made without Python on the executors."""
    names = columns.split()
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(
        F.lit(json.dumps([dict(zip(names, row)) for row in rows])), f"array<struct<{', '.join(f'{n}: long' for n in names)}>>")))


def _allowed(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many rows may go from one shard to another: as many as come back, and what free room takes."""
    allowed, room = {(a, b): min(n, wishes.get((b, a), 0)) for (a, b), n in wishes.items()}, list(room)
    for _ in room:  # Rows that leave make room for others.
        for (a, b), n in wishes.items():
            more = max(min(n - allowed[a, b], room[b]), 0)
            allowed[a, b] += more
            room[a] += more
            room[b] -= more
    return allowed


def propagate(links: DataFrame, labels: DataFrame, room: list[int]) -> DataFrame:
    """``labels`` (id, rows, shard) after balanced label propagation over ``links`` (id, neighbour).

    ``room`` has the rows that each shard can take beyond those in ``labels``. Where one
    neighbour would leave the shard that the other seeks, only one of them moves in a round. So every
    round with a move leaves fewer links between shards, and the rounds end.
    """
    spark, shards = links.sparkSession, len(room)
    links = written(links.union(links.select("neighbour", "id")), "shard-links")
    held = lambda: {r["shard"]: r["held"] for r in labels.groupBy("shard").agg(F.sum("rows").alias("held")).collect()}
    before, round_, idle = held(), 0, 0
    while idle < _IDLE_ROUNDS:
        round_ += 1
        votes = (links.join(labels.select(F.col("id").alias("neighbour"), F.col("shard").alias("target")), "neighbour")
                 .groupBy("id", "target").agg(F.count("*").alias("votes")))
        wishes = votes.join(labels, "id").groupBy("id", "rows", "shard").agg(
            F.coalesce(F.max(F.when(F.col("target") == F.col("shard"), F.col("votes"))), F.lit(0)).alias("here"),
            F.max(F.when(F.col("target") != F.col("shard"), F.struct("votes", "target"))).alias("best")).where("best.votes > here")
        wishes = written(wishes.select("id", "rows", "shard", F.col("best.target").alias("target"),
                                       F.xxhash64("id", F.lit(round_)).alias("lot")), "shard-wishes")
        if wishes.isEmpty():
            break
        theirs = wishes.select(F.col("id").alias("neighbour"), F.col("shard").alias("left"),
                               F.col("target").alias("sought"), F.col("lot").alias("other"))
        waits = (links.join(theirs, "neighbour").join(wishes, "id").where("left = target or sought = shard")
                 .where("struct(other, neighbour) < struct(lot, id)").select("id").distinct())
        movers = wishes.join(waits, "id", "left_anti").select(
            "id", "rows", "target", (F.col("shard") * shards + F.col("target")).alias("way"), F.lit(0).alias("rank"))
        movers = written(movers, "shard-movers")
        ways = {divmod(r["way"], shards): r["n"] for r in movers.groupBy("way").agg(F.sum("rows").alias("n")).collect()}
        now = held()
        allowed = _allowed(ways, [free + before.get(s, 0) - now.get(s, 0) for s, free in enumerate(room)])
        if not any(allowed.values()):
            idle += 1
            continue
        limits = _table(spark, [(a * shards + b, n) for (a, b), n in allowed.items()], "way most")
        moved = (_numbered(movers, "way", movers.count(), ["id"], "rows").join(F.broadcast(limits), "way")
                 .where("place + rows <= most").select("id", F.col("target").alias("new")))
        moved = written(moved, "shard-moves")
        idle = idle + 1 if moved.isEmpty() else 0
        labels = written(labels.join(moved, "id", "left").select("id", "rows", F.coalesce("new", "shard").alias("shard")), "shard-labels")
    return labels


def label_groups(links: DataFrame, sizes: DataFrame, quota: list[int]) -> DataFrame:
    """The shard of every linked document (id, shard, rank); rank 1 marks those of groups that no shard could take whole.

    ``sizes`` has the rows of every linked id, ``quota`` the rows that each shard can take.
    """
    spark, shards = links.sparkSession, len(quota)
    labels = written(sizes.select("id", "rows", _lot(F.col("id"), shards).alias("shard")), "first-labels")
    held = {r["shard"]: r["held"] for r in labels.groupBy("shard").agg(F.sum("rows").alias("held")).collect()}
    labels = propagate(links, labels, [most - held.get(s, 0) for s, most in enumerate(quota)])

    members = written(linked_groups(links).join(labels, "id"), "group-members")
    groups = members.groupBy("group").agg(
        F.sum("rows").alias("size"), F.min("shard").alias("shard"), (F.min("shard") < F.max("shard")).alias("split"))
    # Large groups come first, so that small ones make way where a shard holds too much.
    whole = _numbered(groups.where("not split").withColumn("rank", -F.length(F.bin("size"))), "shard", sum(quota), ["group"], "size")
    limits = _table(spark, list(enumerate(quota)), "shard most")
    kept = written(whole.join(F.broadcast(limits), "shard").where("place + size <= most").select("group", "shard", "size"), "whole-groups")
    used = {r["shard"]: r["used"] for r in kept.groupBy("shard").agg(F.sum("size").alias("used")).collect()}
    labels = members.join(kept.select("group"), "group", "left_semi").select("id", "shard", F.lit(0).alias("rank"))
    return labels.union(_repair(links, members.join(kept.select("group"), "group", "left_anti").select("id", "group", "rows"),
                                [most - used.get(s, 0) for s, most in enumerate(quota)]))


def _repair(links: DataFrame, members: DataFrame, quota: list[int]) -> DataFrame:
    """Shards for groups that propagation left split or without room, as ``label_groups`` returns them."""
    spark = links.sparkSession
    groups = members.groupBy("group").agg(F.sum("rows").alias("size")).withColumn("rank", F.lit(0))
    groups = written(_numbered(groups, "size", sum(quota), ["group"]).drop("rank"), "group-sizes")
    # All sizes together are at most the rows, so there are few different ones: 140,000 in ten billion rows.
    counts = {r["size"]: r["count"] for r in groups.groupBy("size").count().collect()}
    plans = [pack_groups(counts, quota, even) for even in (True, False)]
    whole, parts, room = min(plans, key=lambda plan: len({part[:2] for part in plan[1]}))
    runs, ends = [], Counter()
    for (size, shard), n in whole.items():
        runs.append((size, ends[size], ends[size] + n, shard))
        ends[size] += n
    together = groups.join(F.broadcast(_table(spark, runs, "size first last shard")), "size").where("place >= first and place < last")
    labels = members.join(together.select("group", "shard"), "group").select("id", "shard", F.lit(0).alias("rank"))
    if not parts:
        return labels
    parts = _table(spark, parts, "size place start end shard")
    apart = groups.join(F.broadcast(parts.select("size", "place").distinct()), ["size", "place"]).select(
        "group", "size", F.col("place").alias("number"))
    apart = members.join(F.broadcast(apart), "group").withColumn("rank", F.lit(0))
    apart = _numbered(apart, "group", sum(quota), ["id"], "rows").join(
        F.broadcast(parts.withColumnRenamed("place", "number")), ["size", "number"]).where("place >= start and place < end")
    apart = written(apart.select("id", "rows", "shard"), "spread-groups")
    apart = propagate(links.join(apart.select("id"), "id", "left_semi"), apart, room)
    return labels.union(apart.select("id", "shard", F.lit(1)))


def _numbered(rows: DataFrame, group: str, total: int, by: list[str], weight: str = "1") -> DataFrame:
    """``rows`` with ``place``: gapless numbers from 0 within ``group``, lower ``rank`` first, then in any fixed order.

    ``by`` tells rows apart; each takes ``weight`` numbers. Rows are numbered in blocks of bounded size
    dealt by a hash, and sums over the block sizes give each block its first number, so no task
    holds a whole group.
    """
    blocks = total // _NUMBERED + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*by), F.lit(blocks)))
    order = Window.partitionBy(group, "rank", "block").orderBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = rows.groupBy(group, "rank", "block").agg(F.sum(F.expr(weight)).alias("count"))
    ahead = Window.partitionBy(group).orderBy("rank", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "rank", "block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    return (rows.withColumn("own", F.sum(F.expr(weight)).over(order) - F.expr(weight)).join(starts, [group, "rank", "block"])
            .withColumn("place", F.col("start") + F.col("own")).drop("block", "own", "start"))


def assign_shards(docs: DataFrame, links: DataFrame | None = None, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` in one of ``shards`` shards whose row counts differ by one at most.

    ``links`` (id, neighbour) says which documents belong together, by default those of equal
    text. Groups that no shard can take whole are spread over several. ``slot`` numbers a shard's rows
    from 0. Null texts count as empty; repeated rows each take a slot; an empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    total = rows.count()
    links = text_links(docs) if links is None else links.select(
        F.greatest("id", "neighbour").alias("id"), F.least("id", "neighbour").alias("neighbour")).where("id > neighbour").distinct()
    links = written(links, "document-links")
    linked = links.select("id").union(links.select(F.col("neighbour").alias("id"))).distinct()
    sizes = rows.select(F.col("doc_id").alias("id")).join(linked, "id").groupBy("id").agg(F.count("*").alias("rows"))
    labels = label_groups(links, sizes, [total // shards + (s < total % shards) for s in range(shards)])

    # Linked documents keep their shard; unlinked ones start anywhere and level the counts.
    placed = rows.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce(F.col("shard").cast("int"), _lot(F.col("doc_id"), shards)).alias("shard"),
        F.coalesce("rank", F.lit(2)).alias("rank"))
    row = ["doc_id", "size", "text_crc32"]
    placed = written(_numbered(placed, "shard", total, row), "shard-places")
    every = docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    fair = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    held = (every.join(placed.groupBy("shard").agg(F.count("*").alias("held")), "shard", "left")
            .select("shard", F.coalesce("held", F.lit(0)).alias("held"), fair.alias("fair")))
    stays = placed.join(F.broadcast(held), "shard").where("place < fair").select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
    surplus = (placed.join(F.broadcast(held), "shard").where("place >= fair")
               .select("doc_id", "size", "text_crc32", F.lit(0).alias("all"), F.lit(0).alias("rank")))
    # One row per shard: which numbers of the surplus it takes.
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    free = held.withColumn("room", F.greatest(F.col("fair") - F.col("held"), F.lit(0))).select(
        F.col("shard").alias("to"), "held", "room", F.coalesce(F.sum("room").over(ahead), F.lit(0)).alias("from"))
    moves = _numbered(surplus, "all", total, row).join(
        F.broadcast(free.where("room > 0")), F.expr("place >= from and place < from + room")).select(
        "doc_id", "size", "text_crc32", F.col("to").alias("shard"), (F.col("held") + F.col("place") - F.col("from")).alias("slot"))
    return stays.unionByName(moves).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies of a text together."""
    return assign_shards(read_table(spark, data_dir, "documents"))
