"""Constraint checks that return the violating rows instead of rejecting a statement.

Each check is a set-based query: a grouped count for keys and uniqueness, a filter for
row rules and declared domains, an anti join for references. The caller decides to
fail, to report, or to set the rows aside.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key value: ``rows`` (input rows, copies included) and ``distinct_rows``.

    Distinct rows are counted by grouping on the whole row first, so NULL fields
    compare equal, as they do for ``SELECT DISTINCT``.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.groupBy(*key).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row or have a NULL part."""
    return key_groups(df, key).where((F.col("rows") > 1) | any_null(key))


def unique_violations(df: DataFrame, col: str, owner: str) -> DataFrame:
    """Values of ``col`` held by two or more distinct ``owner`` ids; NULL values are exempt.

    Returns ``col``, ``owners`` (distinct owner ids) and ``rows`` (input rows holding it).
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count_distinct(owner).alias("owners"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("owners") > 1)
    )


def failing_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows for which a ``CHECK`` is FALSE, with the check's name in ``check_name``.

    Only FALSE fails: a check that is NULL because an operand is NULL passes.
    """
    parts = [df.where(~F.coalesce(cond, F.lit(True))).withColumn("check_name", F.lit(name)) for name, cond in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def too_long(col: str, limit: int) -> Column:
    """Text longer than ``limit`` Unicode characters; NULL passes."""
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def outside_precision(col: str, precision: int, scale: int) -> Column:
    """A number that does not fit ``DECIMAL(precision, scale)``; NULL passes."""
    bound = F.lit(10 ** (precision - scale)).cast(f"decimal({precision + 1},0)")
    rounded = F.round(F.col(col).cast("decimal(38,10)"), scale)
    return F.coalesce((F.abs(rounded) >= bound) | (rounded != F.col(col).cast("decimal(38,10)")), F.lit(False))


def orphans(child: DataFrame, cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str]) -> DataFrame:
    """Child rows whose reference is not NULL and matches no parent row.

    A NULL in any reference column exempts the row, as in SQL's default match rule.
    """
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)])
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(cols)])
    return child.where(~any_null(cols)).join(keys, cond, "left_anti")


def null_violations(df: DataFrame, cols: Sequence[str], key: Sequence[str]) -> DataFrame:
    """``NOT NULL``: one row per input row and required column that is NULL, with ``column_name``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(*key, F.explode(missing).alias("column_name"))
