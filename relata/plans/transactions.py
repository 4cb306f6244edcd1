"""Replaying the HR change feed as transactions that check the versions they were based on.

A stale change undoes its whole transaction, and later ones meet a table without it, so outcomes depend on
each other. Running one transaction after another would take as many steps as the busiest employee has
transactions. Instead all are judged at once against the outcomes found so far, over and over until none
changes. What an accepted transaction leaves behind follows from itself alone, because it was based on the
versions it met; so after each round at least one more transaction, counted in order, is settled for good. In
practice a handful of rounds settle all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.changes import apply_upserts
from relata.plans.feed import EMPLOYEE_SCHEMA, IMAGE_COLUMNS, feed, snapshot
from relata.session import scratch_location
from relata.sources.sinks import write_outputs

#: Transaction numbers that one task looks through for an employee.
BATCHES_PER_BLOCK = 1_000_000


def batch_demands(changes: DataFrame) -> DataFrame:
    """Per transaction and employee: what it needs the employee to be, and what it leaves if all goes well.

    ``never`` is the first change that fails in any case, ``first_insert`` the one that fails if the employee is
    present. ``first_write`` fails if it is absent or doesn't have version ``base``, and ``other_base`` is the
    first one based on another version. ``left`` has the employee's presence and version afterwards.
    """
    own = Window.partitionBy("batch_id", "employee_id").orderBy("change_id")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place, whole = F.row_number().over(own), F.col("kind").isin("insert", "delete")
    rows = changes.select("batch_id", "employee_id", "change_id", "kind", "base_version", place.alias("place"))
    rows = rows.withColumn("reset", F.last(F.when(whole, F.struct("kind", "place")), ignorenulls=True).over(so_far))
    rows = rows.withColumn("before", F.lag("reset").over(own)["kind"])
    inserts, unmet = F.col("kind") == "insert", F.col("before").isNull()
    write = F.when(unmet & ~inserts, F.col("change_id"))
    rows = rows.withColumn("base", F.first(F.when(write.isNotNull(), F.struct("base_version")), ignorenulls=True).over(so_far)["base_version"])
    at = lambda wrong: F.min(F.when(wrong, F.col("change_id")))
    return rows.groupBy("batch_id", "employee_id").agg(
        F.count("*").alias("changes"),
        at(F.when(inserts, F.col("before") == "insert").otherwise(F.col("before") == "delete")).alias("never"),
        at(inserts & unmet).alias("first_insert"), F.min(write).alias("first_write"), F.min_by("base", write).alias("base"),
        at(write.isNotNull() & ~F.col("base_version").eqNullSafe(F.col("base"))).alias("other_base"),
        F.max_by(F.struct(
            (F.coalesce(F.col("reset.kind"), F.lit("")) != "delete").alias("present"),
            (F.when(F.col("reset").isNull(), F.col("base")).otherwise(0) + F.col("place") - F.coalesce("reset.place", F.lit(0))).alias("version"),
        ), "change_id").alias("left"))


def _first_failure(met: Column) -> Column:
    """The first change of a transaction that fails for an employee who is as in ``met`` when it begins."""
    stale = F.when(F.col("base") == met["version"], F.col("other_base")).otherwise(F.col("first_write"))
    return F.least("never", F.when(met["present"], F.least("first_insert", stale)).otherwise(F.col("first_write")))


def judge_batches(snap: DataFrame, demands: DataFrame, root: str) -> DataFrame:
    """(batch_id, changes, first_failure) for every transaction; ``demands`` are those of ``batch_demands``.

    Each round is written below ``root``, so a lost executor costs only its own tasks.
    """
    spark = demands.sparkSession
    block = F.expr(f"batch_id div {BATCHES_PER_BLOCK}")
    opening = snap.select("employee_id", F.struct(F.lit(True).alias("present"), F.col("version").cast("int").alias("version")).alias("opening"))
    absent = F.struct(F.lit(False).alias("present"), F.lit(None).cast("int").alias("version"))
    write_outputs(spark, root, {"demands": demands.join(opening, "employee_id", "left").withColumns({
        "opening": F.coalesce("opening", absent), "block": block})})
    demands = spark.read.parquet(f"{root}/demands")

    def judged(met: Column, rows: DataFrame, number: int) -> DataFrame:
        found = rows.withColumn("met", met).groupBy("batch_id").agg(
            F.sum("changes").alias("changes"), F.min(_first_failure(F.col("met"))).alias("first_failure"), F.first("accepted").alias("before"))
        return spark.read.parquet(write_outputs(spark, root, {f"round={number}": found})[f"round={number}"])

    number, outcomes = 0, judged(F.col("opening"), demands.withColumn("accepted", F.lit(False)), 0)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # What was found stands if it accepts the same transactions as the round before.
    while not outcomes.where("before != (first_failure is null)").isEmpty():
        number += 1
        rows = demands.join(outcomes.select("batch_id", F.col("first_failure").isNull().alias("accepted")), "batch_id")
        rows = rows.withColumn("kept", F.when(F.col("accepted"), F.col("left")))
        # The last accepted transaction before this one, in this block of numbers or in those before.
        blocks = rows.groupBy("employee_id", "block").agg(F.max_by("kept", F.when(F.col("accepted"), F.col("batch_id"))).alias("carried"))
        carried = F.last("carried", ignorenulls=True).over(earlier.partitionBy("employee_id").orderBy("block"))
        within = F.last("kept", ignorenulls=True).over(earlier.partitionBy("employee_id", "block").orderBy("batch_id"))
        outcomes = judged(F.coalesce(within, "carried", "opening"), rows.join(
            blocks.withColumn("carried", carried), ["employee_id", "block"]), number)
    return outcomes


def apply_batches(snap: DataFrame, changes: DataFrame, left: DataFrame) -> DataFrame:
    """The employee table after accepted ``changes``; ``left`` has each touched employee's final version."""
    changes = changes.withColumn("place", F.struct("batch_id", "change_id"))
    after = apply_upserts(snap, changes, "employee_id", "place", "kind", IMAGE_COLUMNS, kept=("commission_pct",))
    ends = changes.groupBy("employee_id").agg(F.max(F.when(F.col("kind") != "raise", F.col("place"))).alias("end"))
    raised = (changes.where("kind = 'raise'").join(ends, "employee_id").where("end is null or place > end")
              .groupBy("employee_id").agg(F.sum("amount").alias("raised")))
    rows = after.join(raised, "employee_id", "left").join(left.withColumnRenamed("version", "new_version"), "employee_id", "left")
    new = {"salary": F.col("salary") + F.coalesce("raised", F.lit(0)), "version": F.coalesce("new_version", "version")}
    return rows.select(*[new.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in EMPLOYEE_SCHEMA])


def run_versioned_batches(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write every transaction's outcome, the employee table after the accepted ones, and the
    changes of the rejected ones."""
    snap, changes = snapshot(spark, input_dir), feed(spark, input_dir)
    found = judge_batches(snap, batch_demands(changes), f"{output_dir}/rounds")
    out = write_outputs(spark, output_dir, {"batches": found.select(
        "batch_id", "changes", F.col("first_failure").isNull().alias("accepted"), "first_failure")})
    accepted = spark.read.parquet(out["batches"]).where("accepted").select("batch_id")
    left = (spark.read.parquet(f"{output_dir}/rounds/demands").join(accepted, "batch_id").groupBy("employee_id")
            .agg(F.max_by("left.version", "batch_id").alias("version")))
    return out | write_outputs(spark, output_dir, {
        "employees": apply_batches(snap, changes.join(accepted, "batch_id", "left_semi"), left),
        "rejected": changes.join(accepted, "batch_id", "left_anti")})


def employee_versioned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: its changes, whether it was accepted, and the first change that failed, as the job writes them."""
    return spark.read.parquet(run_versioned_batches(spark, data_dir, scratch_location(spark, "versioned-batches"))["batches"])
