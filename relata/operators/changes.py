"""Change processing: applying feeds, compaction, snapshot comparison, key assignment, conflicts.

Spark tables are immutable, so each operator returns the new table (and, where a
caller needs it, the affected rows) rather than changing rows in place. Where the
result of a sequence of changes can be stated per key from aggregates -- last image,
last delete, number of writes -- it is computed with partial aggregations, which
combine a hot key map-side; where a rule depends on the state each change meets,
see :mod:`relata.operators.fold`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def committed(changes: DataFrame, at: Column | str | None = None) -> DataFrame:
    """Changes of committed transactions (by ``at``, if given), once per ``change_id``.

    A NULL ``committed_at`` marks a rolled-back transaction. Rows with equal
    ``change_id`` are repeated deliveries of one change.
    """
    c = changes.where(F.col("committed_at").isNotNull())
    if at is not None:
        c = c.where(F.col("committed_at") <= (F.lit(at).cast("timestamp_ntz") if isinstance(at, str) else at))
    return c.dropDuplicates(["change_id"])


def apply_upserts(snapshot: DataFrame, changes: DataFrame, key: str, seq: str, kind: str,
                  image: Sequence[str], kept: Sequence[str] = (), version: str | None = None) -> DataFrame:
    """Apply whole-row upserts and deletes, in ``seq`` order per key, to ``snapshot``.

    ``kind`` is ``insert``, ``update`` or ``delete`` (other kinds are ignored). An
    insert or update replaces every ``image`` column, even with NULL, and inserts an
    absent key; a delete removes the key. Columns in ``kept`` keep the value of a row
    that lived through the changes and are NULL for a new one. ``version`` counts
    writes: 0 for a new key, else the previous version plus one per write (NULL stays
    NULL).

    The outcome per key follows from three aggregates -- the last change, the last
    delete, and the number of writes after it -- so the job is two partial
    aggregations and a join instead of a replay.
    """
    c = changes.where(F.col(kind).isin("insert", "update", "delete"))
    last_delete = c.groupBy(key).agg(F.max(F.when(F.col(kind) == "delete", F.col(seq))).alias("_last_del"))
    per_key = (
        c.join(last_delete, key)
        .groupBy(key)
        .agg(
            F.max_by(F.struct(F.col(kind).alias("_kind"), *[F.col(i) for i in image]), F.col(seq)).alias("_last"),
            F.sum(
                F.when((F.col(kind) != "delete") & (F.col("_last_del").isNull() | (F.col(seq) > F.col("_last_del"))), 1)
                .otherwise(0)
            ).alias("_writes"),
            F.max("_last_del").alias("_last_del"),
        )
    )
    s = snapshot.select(*[F.col(col).alias(f"_s_{col}") if col != key else F.col(col) for col in snapshot.columns],
                        F.lit(True).alias("_s_here"))
    j = s.join(per_key, key, "full")
    changed = F.col("_last").isNotNull()
    lived_through = F.col("_s_here").isNotNull() & F.col("_last_del").isNull()
    out = []
    for col in snapshot.columns:
        if col == key:
            out.append(F.col(key))
        elif col in image:
            out.append(F.when(changed, F.col(f"_last.{col}")).otherwise(F.col(f"_s_{col}")).alias(col))
        elif col == version:
            dtype = snapshot.schema[col].dataType
            out.append(
                F.when(~changed, F.col(f"_s_{col}"))
                .when(lived_through, F.col(f"_s_{col}") + F.col("_writes"))
                .otherwise(F.col("_writes") - 1)
                .cast(dtype).alias(col)
            )
        elif col in kept:
            out.append(F.when(~changed | lived_through, F.col(f"_s_{col}")).alias(col))
        else:
            out.append(F.when(~changed, F.col(f"_s_{col}")).alias(col))
    present = F.when(changed, F.col("_last._kind") != "delete").otherwise(F.col("_s_here").isNotNull())
    return j.where(present).select(*out)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose row differs between ``old`` and ``new``: ``inserted``, ``deleted`` or ``updated``.

    Columns compare NULL-safe (NULL equals NULL) and text exactly. Unchanged keys are absent.
    """
    cols = [c for c in old.columns if c != key]
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_n"))
    j = o.join(n, key, "full")
    same = reduce(lambda a, b: a & b, [F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in cols], F.lit(True))
    change = (
        F.when(F.col("_o").isNull(), F.lit("inserted"))
        .when(F.col("_n").isNull(), F.lit("deleted"))
        .when(~same, F.lit("updated"))
    )
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())


def apply_diff(old: DataFrame, new_rows: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply a diff: drop deleted and updated keys of ``old``, add the inserted and updated rows."""
    touched = diff.select(key)
    added = new_rows.join(diff.where(F.col("change") != "deleted").select(key), key, "left_semi")
    return old.join(touched, key, "left_anti").unionByName(added)


def compact_changes(changes: DataFrame, key: str, seq: str, carried: Sequence[str]) -> DataFrame:
    """The last change per key by ``seq``, with ``carried`` columns and the number of changes."""
    last = F.max_by(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in carried]), F.col(seq))
    return changes.groupBy(key).agg(last.alias("_last"), F.count(F.lit(1)).alias("changes")).select(
        key, f"_last.{seq}", *[f"_last.{c}" for c in carried], "changes"
    )


def assign_sequence_numbers(rows: DataFrame, order: str, start: Column, name: str = "assigned",
                            partitions: int | None = None) -> DataFrame:
    """Number ``rows`` by ascending ``order`` (unique) as ``start + 1``, ``start + 2``, ... without gaps.

    No global window: the rows are range-partitioned on ``order`` and sorted, each
    partition numbers its rows locally, and a per-partition count table -- one row
    per partition -- gives each partition its offset. The locally numbered table is
    checkpointed first so that counting and numbering see the same partitions.
    ``start`` is a one-row column expression source, e.g. a broadcast maximum.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, order).sortWithinPartitions(order)
    # The id holds the row's place within its partition in its lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    local = ranged.withColumns({"_pid": F.spark_partition_id(), "_local": place + 1}).checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # The count table has one row per partition, so this window is over a bounded table.
    w = F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(w, F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .select(*rows.columns, (start + F.col("_offset") + F.col("_local")).alias(name))
    )


def overlapping_pairs(spans: DataFrame, key: str, item: str, start: str, end: str) -> DataFrame:
    """Pairs ``(item_a < item_b)`` of one ``key`` whose closed intervals ``[start, end]`` overlap.

    A range join without a product over the key. Time is cut into buckets of every width that is a
    power of two seconds and that some span of the key needs; a span belongs to the narrowest width that is at
    least its length, and looks for others there and at each wider one. It touches two buckets of a
    width at most, so a long span among short ones makes no more copies than they do. A pair is kept
    only at the wider span's width, in the bucket where the overlap begins, so it appears once.
    """
    seconds = lambda c: F.unix_micros(F.col(c).cast("timestamp")) / F.lit(1e6)
    bucket = lambda c, level: F.floor(seconds(c) / F.pow(F.lit(2.0), level)).cast("long")
    level = F.ceil(F.log2(F.greatest(seconds(end) - seconds(start), F.lit(1.0)))).cast("int")
    own = spans.where(F.col(start) <= F.col(end)).select(key, item, start, end, level.alias("_own"))
    # At most some forty widths a key, from a second to the whole of time.
    levels = own.groupBy(key).agg(F.collect_set("_own").alias("_levels"))
    placed = own.join(levels, key).withColumn("_level", F.explode(F.filter("_levels", lambda l: l >= F.col("_own"))))
    placed = placed.withColumn("_bucket", F.explode(F.sequence(bucket(start, F.col("_level")), bucket(end, F.col("_level")))))

    def side(rows: DataFrame, mark: str) -> DataFrame:
        return rows.select(key, "_level", "_bucket", *[F.col(c).alias(f"_{n}{mark}") for n, c in (
            ("i", item), ("s", start), ("e", end), ("own", "_own"))])

    wide, other = side(placed.where("_level = _own"), "a"), side(placed, "b")
    return (
        wide.join(other, [key, "_level", "_bucket"])
        .where((F.col("_sa") <= F.col("_eb")) & (F.col("_sb") <= F.col("_ea")))
        # Two spans of one width meet in both roles.
        .where((F.col("_ownb") < F.col("_level")) & (F.col("_ia") != F.col("_ib")) | (F.col("_ia") < F.col("_ib")))
        .withColumn("_later", F.greatest("_sa", "_sb")).where(bucket("_later", F.col("_level")) == F.col("_bucket"))
        .select(key, F.least("_ia", "_ib").alias(f"{item}_a"), F.greatest("_ia", "_ib").alias(f"{item}_b"))
    )


def update_where(df: DataFrame, pred: Column, assignments: dict[str, Column], flag: str = "updated") -> DataFrame:
    """``UPDATE ... SET ... WHERE pred`` as one projection; ``flag`` tells which rows it touched.

    Assignments read the old values of the row. A NULL predicate changes nothing, as in
    SQL. Each assigned column keeps its declared type.
    """
    hit = F.coalesce(pred, F.lit(False))
    cols = [
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in assignments
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols, hit.alias(flag))


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """``DELETE ... WHERE pred``: keep the rows for which the predicate is not TRUE."""
    return df.where(~F.coalesce(pred, F.lit(False)))


def apply_increments(df: DataFrame, deltas: DataFrame, key: str, col: str, amount: str = "amount") -> DataFrame:
    """Add each key's total ``amount`` of ``deltas`` to ``col``; keys absent from ``df`` change nothing.

    Deltas are summed per key first (a partial aggregation), so the join sees one row per key.
    """
    total = deltas.where(F.col(amount).isNotNull()).groupBy(key).agg(F.sum(amount).alias("_inc"))
    j = df.join(total, key, "left")
    cols = [(F.col(c) + F.coalesce(F.col("_inc"), F.lit(0))).alias(c) if c == col else F.col(c) for c in df.columns]
    return j.select(*cols)


def guarded_update(df: DataFrame, changes: DataFrame, key: str, rule: Column,
                   assignments: dict[str, Column]) -> dict[str, DataFrame]:
    """Apply the ``changes`` that pass ``rule`` and return the others as rejected.

    ``changes`` hold one change per key; ``rule`` and ``assignments`` may refer to the
    target's columns and the change's columns (prefixed ``new_``). Returns ``table`` and
    ``rejected``.
    """
    c = changes.select(key, *[F.col(x).alias(f"new_{x}") for x in changes.columns if x != key],
                       F.lit(True).alias("_change"))
    j = df.join(c, key, "left").withColumn("_ok", F.coalesce(rule, F.lit(False)))
    applied = F.col("_change").isNotNull() & F.col("_ok")
    table = j.select(*[
        F.when(applied, assignments[x]).otherwise(F.col(x)).cast(df.schema[x].dataType).alias(x) if x in assignments
        else F.col(x)
        for x in df.columns
    ])
    rejected = j.where(F.col("_change").isNotNull() & ~F.col("_ok")).select(key, *[x for x in c.columns if x.startswith("new_")])
    missing = changes.join(df.select(key), key, "left_anti")
    return {"table": table, "rejected": rejected, "missing": missing}
