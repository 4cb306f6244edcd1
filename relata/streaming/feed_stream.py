"""Keep the employee table current from the HR change feed read as a stream.

Each micro-batch (``foreachBatch``) does three idempotent steps keyed by its batch id:

1. append the batch's committed changes to a change log (``log/epoch=<id>``);
2. recompute the rows of the employees the batch touches from the snapshot and the
   whole log of those employees, so a change that arrives after a later one still
   takes its place in ``change_id`` order, and a change delivered twice counts once;
3. write the table after the batch, merge-on-read: the rows of the touched employees
   (a tombstone for a deleted one) go to ``delta/epoch=<id>``, and every
   ``compact_every`` batches the whole table is written to ``full/epoch=<id>``. The
   table after batch ``n`` is the latest full table up to ``n`` overlaid with the
   newer deltas, newest row per employee winning.

A micro-batch therefore costs the size of what it touches, not of the table, apart
from the periodic compaction. Each start of the query writes below its own
``run=<id>`` subfolders and never replaces what an earlier run wrote. A batch replayed
after a restart yields the same rows again, and readers count such copies once, so
with Spark's checkpoint telling the restarted query where to resume, every change is
applied exactly once. The final table equals the batch
job :func:`relata.plans.feed.run_feed_upsert` over the same snapshot and feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions.dates import parse_day_month_year
from relata.operators.changes import committed
from relata.plans.feed import updated_snapshot
from relata.session import scratch_location
from relata.sources.tables import SCHEMAS, read_once, stream_path


LOG_SCHEMA = T.StructType(SCHEMAS["employee_changes"].fields
                          + [T.StructField("epoch", T.LongType()), T.StructField("run", T.StringType())])


def change_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The parquet files of ``source`` as a stream of changes with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["employee_changes"]).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_as_of_batch(spark: SparkSession, output_dir: str, epoch: int | None = None) -> DataFrame:
    """The employee table after micro-batch ``epoch`` (default: the latest written)."""
    full = spark.read.parquet(f"{output_dir}/full").drop("run")
    if epoch is not None:
        full = full.where(F.col("epoch") <= epoch)
    base_epoch = full.select(F.max("epoch")).first()[0]
    # Runs that wrote the same batch wrote the same rows: count them once.
    base = full.where(F.col("epoch") == base_epoch).dropDuplicates(["employee_id"]).withColumn("_deleted", F.lit(False))
    deltas = spark.read.parquet(f"{output_dir}/delta").drop("run").where(F.col("epoch") > base_epoch)
    if epoch is not None:
        deltas = deltas.where(F.col("epoch") <= epoch)
    cols = [c for c in base.columns if c not in ("epoch", "_deleted")]
    newest = base.unionByName(deltas).groupBy("employee_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "employee_id"], "_deleted"), F.col("epoch")).alias("_row"))
    return newest.where(~F.col("_row._deleted")).select(
        "employee_id", *[F.col(f"_row.{c}").alias(c) for c in cols if c != "employee_id"])


def current_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The employee table written by the latest micro-batch."""
    return table_as_of_batch(spark, output_dir)


def _apply_batch(spark: SparkSession, snapshot: DataFrame, output_dir: str, batch: DataFrame, epoch: int,
                 compact_every: int, run: str) -> None:
    def place(kind: str) -> str:
        return f"{output_dir}/{kind}/epoch={epoch}/run={run}"

    changes = committed(batch)
    changes.write.parquet(place("log"))
    log = (
        spark.read.schema(LOG_SCHEMA).parquet(f"{output_dir}/log")
        .where(F.col("epoch") <= epoch).drop("epoch", "run").dropDuplicates(["change_id"])
    )
    touched = changes.select("employee_id").distinct()
    history = log.join(touched, "employee_id", "left_semi").withColumn(
        "hire_date", parse_day_month_year(F.col("hire_date")))
    fresh = updated_snapshot(snapshot.join(touched, "employee_id", "left_semi"), history)
    if epoch == 0 or epoch % compact_every == 0:
        previous = snapshot if epoch == 0 else table_as_of_batch(spark, output_dir, epoch - 1)
        table = previous.join(touched, "employee_id", "left_anti").unionByName(fresh)
        table.write.parquet(place("full"))
        # Every full table has a (possibly empty) delta beside it, so readers always find both.
        _empty_delta(snapshot).write.parquet(place("delta"))
        return
    gone = touched.join(fresh.select("employee_id"), "employee_id", "left_anti")
    tombstones = gone.select(
        "employee_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in snapshot.schema.fields
                         if f.name != "employee_id"])
    delta = fresh.withColumn("_deleted", F.lit(False)).unionByName(tombstones.withColumn("_deleted", F.lit(True)))
    delta.write.parquet(place("delta"))


def _empty_delta(snapshot: DataFrame) -> DataFrame:
    return snapshot.limit(0).withColumn("_deleted", F.lit(False))


def run_feed_stream(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, output_dir: str,
                    checkpoint_dir: str, available_now: bool = True, compact_every: int = 16):
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    run = f"r{uuid.uuid4().hex[:12]}"

    def each(batch: DataFrame, epoch: int) -> None:
        _apply_batch(spark, snapshot, output_dir, batch, epoch, compact_every, run)

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def employee_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table kept by the stream once the whole change feed of ``data_dir`` has been read."""
    out = scratch_location(spark, "feed-stream")
    q = run_feed_stream(spark, read_once(spark, data_dir, "employees"),
                        change_stream(spark, stream_path(data_dir, "employee_changes")), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return current_table(spark, out)
