"""Referential actions and reference-chain walks as set-based jobs.

Deletes cascade by semi joins in dependency order; SET NULL and ON UPDATE actions are
a left join to the affected parent keys. Self-references (an employee's manager) need
an unknown number of steps, so they run as fixpoint loops: each round is one join of
a frontier, the loop stops when a round adds nothing, and each round's result is
checkpointed to the cluster's shared checkpoint folder so the lineage stays short and
a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def referencing(child: DataFrame, fk: str, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` equals one of ``parent_keys[key]``."""
    keys = parent_keys.select(F.col(key).alias("_k"))
    return child.join(keys, F.col(fk) == F.col("_k"), "left_semi")


def not_referencing(child: DataFrame, fk: str, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows that survive when the parents in ``parent_keys`` are deleted."""
    keys = parent_keys.select(F.col(key).alias("_k"))
    return child.join(keys, F.col(fk) == F.col("_k"), "left_anti")


def mark_missing(child: DataFrame, fk: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``child`` with a boolean ``flag``: whether ``fk`` is filled but no row of ``parent`` has it as ``key``.

    ``key`` must be unique in ``parent``.
    """
    keys = parent.select(F.col(key).alias("_k"))
    missing = F.col(fk).isNotNull() & F.col("_k").isNull()
    return child.join(keys, F.col(fk) == F.col("_k"), "left").withColumn(flag, missing).drop("_k")


def set_null_where_referencing(child: DataFrame, fk: str, parent_keys: DataFrame, key: str,
                               flag: str = "cleared") -> DataFrame:
    """``ON DELETE/UPDATE SET NULL``: clear ``fk`` where it points at an affected parent.

    Adds a boolean ``flag`` column telling whether the row was cleared.
    """
    keys = parent_keys.select(F.col(key).alias("_k"), F.lit(True).alias("_hit")).distinct()
    j = child.join(keys, F.col(fk) == F.col("_k"), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.lit(None)).otherwise(F.col(c)).cast(child.schema[c].dataType).alias(c) if c == fk else F.col(c)
            for c in child.columns]
    return j.select(*cols, hit.alias(flag))


def remap_references(child: DataFrame, fk: str, key_map: DataFrame, old: str = "old_key",
                     new: str = "new_key") -> DataFrame:
    """``ON UPDATE CASCADE``: replace ``fk`` by the parent's new key where the parent was re-keyed.

    Adds ``_old_ref`` (the previous value, NULL when unchanged).
    """
    m = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    j = child.join(m, F.col(fk) == F.col("_old"), "left")
    cols = [F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == fk else F.col(c) for c in child.columns]
    return j.select(*cols, F.col("_old").alias("_old_ref"))


def cascade_through_self_reference(nodes: DataFrame, key: str, ref: str, seeds: DataFrame) -> DataFrame:
    """Rows reached from ``seeds`` by following ``ref -> key`` backwards, with their depth.

    A row is reached when it is a seed (depth 0) or its ``ref`` points at a reached row;
    ``depth`` is the fewest links from the row up to a seed. Rows of ``nodes`` that share a ``key``
    are one node with several references, reached through the nearest seed of any.

    Each round every open row looks at the row its reference has got to, takes over that row's
    distance to a seed, and moves its reference on to where that row's points. References so double
    their reach, and a chain of ``n`` links takes about ``log2(n)`` rounds. They stop at a key with several
    references, which has no single way on, and go one such key a round. A round that brings no row
    nearer to a seed is the last one, so loops end too.
    """
    found = seeds.select(F.col(key).alias("_node")).distinct().withColumn("depth", F.lit(0)).checkpoint()
    links = (
        nodes.select(F.col(key).alias("_node"), F.col(ref).alias("_at")).where("_node is not null and _at is not null").distinct()
        .join(found, "_node", "left_anti").withColumn("_links", F.lit(1))
    )
    forks = links.groupBy("_node").agg((F.count(F.lit(1)) > 1).alias("_fork"))
    links = links.join(forks, "_node").checkpoint()
    while True:
        # One row for each open node: where its only reference has got to, if it has but one.
        ahead = links.groupBy(F.col("_node").alias("_at")).agg(
            F.first("_fork").alias("_stop"), F.first("_at").alias("_next"), F.first("_links").alias("_more"))
        seen = links.join(found.select(F.col("_node").alias("_at"), "depth"), "_at", "left").join(ahead, "_at", "left")
        seen = seen.select("_node", "_fork", "_at", "_stop", "_next", "_more", "_links", (F.col("depth") + F.col("_links")).alias("depth")).checkpoint()
        near = seen.where("depth is not null").groupBy("_node").agg(F.min("depth").alias("_new"))
        merged = found.join(near, "_node", "full").select(
            "_node", F.least("depth", "_new").alias("depth"), F.coalesce(F.col("_new") < F.col("depth"), F.col("depth").isNull()).alias("_nearer")).checkpoint()
        if merged.where("_nearer").isEmpty():
            return merged.select(F.col("_node").alias(key), "depth")
        found = merged.drop("_nearer")
        # A node without a row in `ahead` ends its chain: nothing more is to be learnt from it.
        links = seen.where("_stop is not null").select(
            "_node", F.when(F.col("_stop"), F.col("_at")).otherwise(F.col("_next")).alias("_at"),
            (F.col("_links") + F.when(F.col("_stop"), 0).otherwise(F.col("_more"))).alias("_links"), "_fork")


def chain_ends(nodes: DataFrame, key: str, ref: str) -> DataFrame:
    """For every row, follow ``ref`` to the end of its chain by pointer jumping.

    A chain ends at a row whose ``ref`` is NULL or names no row. Returns ``key``,
    ``top`` (the row ending the chain), ``depth`` (links followed) and ``looped``
    (the chain visits a row twice; then ``top`` and ``depth`` are NULL).

    Each round every unfinished row jumps to its anchor's anchor, doubling the
    distance covered, so a chain of length ``n`` is resolved in ``log2(n)`` joins. A
    round that finishes no row proves that every unfinished row lies on or leads into
    a loop: chains are contiguous, so a longer chain would have finished a row in it.
    ``nodes`` must hold one row per ``key``.
    """
    ids = nodes.select(F.col(key).alias("_known"))
    step = nodes.join(ids, F.col(ref) == F.col("_known"), "left").select(
        F.col(key).alias("_node"), F.col("_known").alias("_next")
    )
    state = step.select(
        "_node",
        F.coalesce(F.col("_next"), F.col("_node")).alias("_anchor"),
        F.when(F.col("_next").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("_dist"),
        F.col("_next").isNull().alias("_done"),
    )
    # A row whose next row ends the chain is done after the first jump below.
    state = state.checkpoint()
    while True:
        active = state.where(~F.col("_done"))
        anchors = state.select(
            F.col("_node").alias("_anchor"), F.col("_anchor").alias("_a2"), F.col("_dist").alias("_d2"),
            F.col("_done").alias("_done2"),
        )
        jumped = active.join(anchors, "_anchor").select(
            "_node", F.col("_a2").alias("_anchor"), (F.col("_dist") + F.col("_d2")).alias("_dist"),
            F.col("_done2").alias("_done"),
        )
        state = state.where(F.col("_done")).unionByName(jumped).checkpoint()
        finished_now = jumped.where(F.col("_done")).limit(1).count()
        if finished_now == 0:
            break
    done = F.col("_done")
    return state.select(
        F.col("_node").alias(key),
        F.when(done, F.col("_anchor")).alias("top"),
        F.when(done, F.col("_dist")).cast("int").alias("depth"),
        (~done).alias("looped"),
    )


def keyed_text(*parts: Column) -> Column:
    """A composite key as ``a|b|...`` text."""
    return F.concat_ws("|", *[p.cast("string") for p in parts])
