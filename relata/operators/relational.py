"""Join and comparison operators that keep SQL's NULL rules.

Spark covers inner, outer, semi and anti joins natively; the helpers here add the
forms SQL users write that need care on Spark:

* natural joins, whose key set is "all shared column names" and so changes with
  the nesting of a join chain;
* ``NOT IN`` with its rule that a single NULL on the right empties the result;
* ``> ALL`` / ``< ALL`` over "every other row", answered from per-group summaries
  instead of the quadratic self-comparison;
* the outer join written as a duplicate-removing union.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Column names present in both inputs, in the left input's order."""
    right_cols = set(right.columns)
    return [c for c in left.columns if c in right_cols]


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column name, emitting each shared column once.

    NULL keys never match. For a full outer join each shared column is the first
    non-NULL of the two sides, as ``NATURAL FULL OUTER JOIN`` defines it.
    """
    keys = shared_columns(left, right)
    if not keys:
        raise ValueError("natural join without shared columns would be a cartesian product")
    return left.join(right, keys, how)


def natural_full_join(left: DataFrame, right: DataFrame) -> DataFrame:
    return natural_join(left, right, "full")


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is ``NOT IN`` the values of ``right_col``.

    SQL semantics: one NULL among the right values makes the predicate unknown for
    every row, so nothing qualifies; a NULL on the left qualifies only when the right
    side is empty. Planned as an anti join plus a one-row summary of the right side,
    never as a nested loop.
    """
    values = right.select(F.col(right_col).alias("_v"))
    summary = values.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count("_v").alias("nn"))).scalar()
    kept = left.join(values.where(F.col("_v").isNotNull()), F.col(left_col) == F.col("_v"), "left_anti")
    return kept.where((summary["n"] == 0) | ((summary["nn"] == summary["n"]) & F.col(left_col).isNotNull()))


def strict_extreme_summary(df: DataFrame, keys: Sequence[str], value: str, largest: bool) -> DataFrame:
    """Per group, the value that is strictly beyond every other row's value.

    Follows ``x > ALL (others)`` (or ``< ALL``): a row alone in its group qualifies
    whatever its value, NULL included; otherwise the extreme must be held by exactly
    one row and no row of the group may be NULL. Returns one row per group with
    ``_extreme`` (NULL when nothing qualifies) and ``_qualifies``.

    Two partial aggregations and a join of the per-group extreme, so a hot group is
    combined map-side and never gathered into one task. For the whole table as one
    group see :func:`strictly_beyond_all_others`.
    """
    keys = list(keys)
    agg = F.max if largest else F.min
    first = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(value).alias("_nn"),
        agg(value).alias("_ext"),
    )
    at_extreme = (
        df.join(first.select(*keys, "_ext"), keys)
        .where(F.col(value) == F.col("_ext"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_at"))
    )
    s = first.join(at_extreme, keys, "left")
    qualifies = (F.col("_n") == 1) | ((F.col("_nn") == F.col("_n")) & (F.col("_at") == 1))
    return s.select(
        *keys,
        F.when(qualifies, F.col("_ext")).alias("_extreme"),
        qualifies.alias("_qualifies"),
    )


def strictly_beyond_all_others(df: DataFrame, value: str, largest: bool) -> DataFrame:
    """Rows whose ``value`` is strictly beyond every other row's (``> ALL`` / ``< ALL`` over the table).

    Same rule as :func:`strict_extreme_summary` with the whole table as the group,
    answered with scalar subqueries: no join, no product.
    """
    agg = F.max if largest else F.min
    s = df.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count(value).alias("nn"), agg(value).alias("ext"))).scalar()
    at = df.where(F.col(value) == s["ext"]).agg(F.count(F.lit(1))).scalar()
    return df.where((s["n"] == 1) | ((s["nn"] == s["n"]) & (at == 1) & (F.col(value) == s["ext"])))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """``UNION`` by position: all rows of all inputs, duplicates removed, NULL equal to NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()


def left_join_as_union(left: DataFrame, right: DataFrame, cond: Column, select: Sequence[Column],
                       padded: Sequence[Column]) -> DataFrame:
    """A left outer join written as matches ``UNION`` NULL-padded non-matches.

    ``select`` projects a matched pair, ``padded`` an unmatched left row; unlike a
    left join, the union removes duplicate output rows.
    """
    matched = left.join(right, cond, "inner").select(*select)
    unmatched = left.join(right, cond, "left_anti").select(*padded)
    return union_distinct(matched, unmatched)


def or_join(left: DataFrame, left_cols: Sequence[str], right: DataFrame, right_col: str,
            how: str = "inner") -> DataFrame:
    """Join on ``right_col = l1 OR right_col = l2 OR ...`` without a nested loop.

    One equi-join per alternative key; alternative ``i`` skips left rows whose key
    equals an earlier alternative's, so a pair matched through two equal keys is
    produced once and the result keeps bag semantics. Non-matching rows follow from
    chained anti joins. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    cols = list(left_cols)

    def not_earlier(i: int) -> Column:
        cond = F.lit(True)
        for j in range(i):
            cond = cond & ~F.col(cols[i]).eqNullSafe(F.col(cols[j]))
        return cond

    if how in ("left_anti", "left"):
        unmatched = left
        for c in cols:
            unmatched = unmatched.join(right.select(F.col(right_col).alias("_k")), F.col(c) == F.col("_k"), "left_anti")
        if how == "left_anti":
            return unmatched
    if how == "left_semi":
        keys = right.select(F.col(right_col).alias("_k")).distinct()
        flagged = left
        for i, c in enumerate(cols):
            flagged = flagged.join(keys.withColumnRenamed("_k", f"_k{i}"), F.col(c) == F.col(f"_k{i}"), "left")
        hit = reduce(lambda a, b: a | b, [F.col(f"_k{i}").isNotNull() for i in range(len(cols))])
        return flagged.where(hit).select(*left.columns)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    parts = [left.where(not_earlier(i)).join(r, F.col(c) == F.col(f"_r_{right_col}")) for i, c in enumerate(cols)]
    inner = reduce(DataFrame.unionByName, parts)
    out_cols = left.columns + [F.col(f"_r_{c}").alias(c if c not in left.columns else f"right_{c}") for c in right.columns]
    inner = inner.select(*out_cols)
    if how == "inner":
        return inner
    if how == "left":
        padded = unmatched.select(*left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(
            c if c not in left.columns else f"right_{c}") for c in right.columns])
        return inner.unionByName(padded)
    raise ValueError(f"unsupported join type {how}")


#: Rows that one task sorts or groups at a time: a few hundred MB.
ROWS_PER_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """How many tasks to deal ``rows`` to, so that more rows mean more tasks and not larger ones.

    None where an even share of each core is small enough: Spark then chooses the number itself.
    """
    if rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return None
    # A join keeps no fewer tasks than the session's number of shuffle partitions.
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt to ``tasks`` by ``keys``, or as it is if Spark is to choose their number."""
    return df.repartition(tasks, *keys) if tasks else df


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_by: str, block: int = 1_000,
                sizes: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Equi-join on ``key`` in which about ``block`` rows of ``left`` meet in one task, however many share a key.

    A key gets one salt per ``block`` left rows. Left rows are dealt to the salts by
    ``salt_by`` and the matching right rows are copied once per salt, a small part of the
    pairs that a frequent key produces anyway. The result equals ``left.join(right, key)``.
    ``sizes`` are rows to count the keys in, where that is cheaper than in ``left``; ``tasks``
    is the number of tasks that join, see :func:`tasks_for`.
    """
    counted = (left if sizes is None else sizes).groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_salts"))
    # Only keys with more than one block are listed, at most one for every ``block`` rows.
    salts, n = F.broadcast(counted.where("_salts > 1")), F.coalesce("_salts", F.lit(1))
    lt = left.join(salts, key, "left").withColumn("_salt", F.pmod(F.xxhash64(salt_by), n).cast("int")).drop("_salts")
    rt = right.join(salts, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_salts")
    return dealt(lt, tasks, key, "_salt").join(dealt(rt, tasks, key, "_salt"), [key, "_salt"]).drop("_salt")
