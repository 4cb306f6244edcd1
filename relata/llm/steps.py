"""Written intermediate tables: a step that later steps read again is computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.session import scratch_location


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's checkpoint folder, which all executors share, and read back.

    A lost executor then costs no more than the tasks it was running.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """(key, row): each row of ``docs`` as one value, so that its columns can have any name, and a number for it.

    That is its doc_id, or for each row without one a number of its own above all ids. Only rows without
    ``doc_id`` are written, so that their numbers stay the same when read again.
    """
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    if docs.where("doc_id is null").isEmpty():
        return rows
    nameless = written(rows.where("key is null").withColumn("key", F.monotonically_increasing_id()), "rows-without-id")
    # The upper bits tell the task that numbered a row, the lower 33 count its rows from 0.
    task = F.shiftright("key", 33)
    ahead = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = nameless.groupBy(task.alias("task")).count().select("task", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    last = docs.agg(F.coalesce(F.max("doc_id"), F.lit(-1)).alias("last")).first()["last"]
    numbered = nameless.join(F.broadcast(starts), task == F.col("task")).select(
        (F.lit(last + 1) + F.col("start") + F.col("key").bitwiseAND(F.lit((1 << 33) - 1))).alias("key"), "row")
    return rows.where("key is not null").union(numbered)
