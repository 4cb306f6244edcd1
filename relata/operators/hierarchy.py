"""Totals over everyone below a row of a hierarchy, however deep it is and even where it runs in circles.

Pairs of a row and each row below it would grow with the depth of the hierarchy, so none are made.
Every row knows the row it has climbed to and the totals of the levels climbed so far; each round doubles
both, so ``n`` levels take about ``log2(n)`` rounds of one grouping and two joins on unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def looped_rows(links: DataFrame) -> DataFrame:
    """The rows (``node``) of ``links`` (``node``, ``up``; one row a node) from which ``up`` leads back to themselves."""
    climbed, before = links.select("node", F.col("up").alias("at")), -1
    while True:
        ends = climbed.select(F.col("at").alias("node")).distinct()
        count = ends.count()
        # The places reached get fewer until only those are left that climbing further reaches again.
        if count in (0, before):
            return ends
        before = count
        climbed = climbed.join(climbed.select(F.col("node").alias("at"), F.col("at").alias("next")), "at").select(
            "node", F.col("next").alias("at")).checkpoint()


def loop_places(ring: DataFrame) -> DataFrame:
    """For rows that lie on loops (``node``, ``up``): ``loop``, the least node of the loop, and ``place``, the links up to it."""
    state = ring.select("node", F.col("up").alias("at"), F.struct(F.col("node").alias("loop"), F.lit(0).cast("long").alias("place")).alias("least"))
    reach = 1
    while True:
        ahead = state.select(F.col("node").alias("at"), F.col("at").alias("next"), F.struct(
            "least.loop", (F.col("least.place") + reach).alias("place")).alias("other"))
        state = state.join(ahead, "at").select(
            "node", F.col("next").alias("at"), F.least("least", "other").alias("least"), (F.col("other") < F.col("least")).alias("changed")).checkpoint()
        reach *= 2
        if state.where("changed").isEmpty():
            return state.select("node", "least.loop", "least.place")


def totals_below(nodes: DataFrame, key: str, ref: str, amount: str) -> DataFrame:
    """For every row with others below it: their number and levels and the sum of their ``amount``.

    A row is below all rows that following ``ref`` leads to, but never below itself; so in a loop everyone is
    below all others. Returns ``key``, ``direct`` (rows right below), ``below`` (all), ``levels`` (the most links
    that any of them needs) and ``total`` (NULL if no amount is known). References to unknown rows end
    a chain. ``nodes`` must hold one row per ``key``.
    """
    rows = nodes.select(F.col(key).alias("node"), F.col(ref).alias("up"), F.col(amount).cast("decimal(28,2)").alias("amount")).checkpoint()
    links = rows.join(rows.select(F.col("node").alias("up")), "up", "left_semi").select("node", "up")
    looped = looped_rows(links).checkpoint()
    known, total = F.count("amount").alias("known"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total")

    # Off the loops every row has one way up that ends, at the latest where it meets a loop.
    tree = links.join(looped, "node", "left_anti")
    first = rows.join(tree, ["node", "up"]).groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("below"), known, total)
    state = rows.select("node").join(tree.withColumnRenamed("up", "at"), "node", "left").join(first, "node", "left").select(
        "node", "at", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("below", "long"), ("known", "long"), ("total", "decimal(28,2)"))],
        F.when(F.col("below") > 0, 1).otherwise(0).cast("long").alias("levels")).checkpoint()
    reach = 1
    while not state.where("at is not null").isEmpty():
        more = state.where("at is not null and below > 0").groupBy(F.col("at").alias("node")).agg(
            *[F.sum(c).alias(f"_{c}") for c in ("below", "known", "total")], (F.max("levels") + reach).alias("_levels"))
        ahead = state.select(F.col("node").alias("at"), F.col("at").alias("next")).where("next is not null")
        state = state.join(more, "node", "left").join(ahead, "at", "left").select(
            "node", F.col("next").alias("at"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(state.schema[c].dataType).alias(c) for c in ("below", "known", "total")],
            F.greatest("levels", "_levels").alias("levels")).checkpoint()
        reach *= 2

    # On a loop, a row has below it the whole loop and all that hangs from it, but for itself.
    places = loop_places(links.join(looped, "node", "left_semi"))
    ring = places.join(state, "node").join(rows.select("node", "amount"), "node")
    sums = ring.groupBy("loop").agg(
        F.count(F.lit(1)).alias("length"), F.sum(F.col("below") + 1).alias("all_below"), (F.sum("known") + F.count("amount")).alias("all_known"),
        (F.sum("total") + F.coalesce(F.sum("amount"), F.lit(0))).alias("all_total"))
    # Whoever stands further from the least node passes this row on the way there; the others go once round.
    far = F.max(F.col("levels") + F.col("place"))
    along = Window.partitionBy("loop").orderBy("place")
    back = Window.partitionBy("loop").orderBy(F.desc("place"))
    ring = ring.join(sums, "loop").select(
        "node", (F.col("all_below") - 1).alias("below"), (F.col("all_known") - F.col("amount").isNotNull().cast("int")).alias("known"),
        (F.col("all_total") - F.coalesce("amount", F.lit(0))).cast("decimal(28,2)").alias("total"),
        (F.greatest(far.over(back), far.over(along.rowsBetween(Window.unboundedPreceding, -1)) + F.col("length")) - F.col("place")).alias("levels"))

    direct = links.where("node != up").groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("direct"))
    every = state.join(looped, "node", "left_anti").select("node", "below", "known", "total", "levels").unionByName(ring)
    return every.where("below > 0").join(direct, "node").select(
        F.col("node").alias(key), "direct", "below", F.col("levels").cast("int").alias("levels"), F.when(F.col("known") > 0, F.col("total")).alias("total"))
