"""Every committed state of every employee, kept as periods, so that one table answers for any past moment.

A change takes its place in the feed by its number but shows only from its commit on, so one that commits late
slips in below changes that readers already saw. Each part of a row is therefore told as steps in commit time:
which whole-row change is on top, which raises it has not overwritten, and what has counted towards the version.
The steps of a moment are summed and running sums over an employee's moments give the row at each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.changes import overlapping_pairs
from relata.plans.feed import EMPLOYEE_SCHEMA, IMAGE_COLUMNS, feed, snapshot
from relata.session import scratch_location
from relata.sources.sinks import write_outputs

_LAST_PLACE = (1 << 63) - 1


def placed(changes: DataFrame) -> DataFrame:
    """``changes`` with what lies before and after each of them in the feed of its employee.

    ``place`` counts the whole-row changes up to here and ``latest`` is their last commit. Of later changes,
    ``overwritten``, ``deleted`` and ``raised`` are the first commits of a whole-row change, a delete and a raise.
    """
    at = lambda kinds: F.when(kinds, F.col("committed_at"))
    whole, employee = F.col("kind") != "raise", Window.partitionBy("employee_id")
    before = employee.orderBy("change_id")
    after = employee.orderBy(F.desc("change_id")).rowsBetween(Window.unboundedPreceding, -1)
    return changes.withColumns({
        "place": F.count(at(whole)).over(before), "latest": F.max(at(whole)).over(before), "overwritten": F.min(at(whole)).over(after),
        "deleted": F.min(at(F.col("kind") == "delete")).over(after), "raised": F.min(at(~whole)).over(after)})


def counted_raises(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """(employee_id, at, applied): how many more raises count towards the version from ``at`` on.

    A raise counts while the whole-row change below it leaves a known salary and no delete above it is committed.
    The change below is another one once a change in between commits late.
    """
    paid = (F.col("kind") != "delete") & F.col("salary").isNotNull()
    whole = changes.where("kind != 'raise'").select("employee_id", "change_id", "place", "committed_at", "raised", paid.alias("paid"))
    raises = changes.where("kind = 'raise' and amount is not null")
    # A raise was overtaken by a late change if it was committed while that one was still to come.
    late = whole.where("raised < committed_at").select("employee_id", "change_id", F.col("raised").alias("start"), F.col("committed_at").alias("end"))
    early = raises.where("latest > committed_at").select("employee_id", "change_id", F.col("committed_at").alias("start"), F.col("committed_at").alias("end"))
    pairs = overlapping_pairs(late.union(early), "employee_id", "change_id", "start", "end")
    below = whole.select("employee_id", F.col("change_id").alias("change_id_a"), "place", F.col("committed_at").alias("at"), "paid")
    above = raises.select("employee_id", F.col("change_id").alias("change_id_b"), "committed_at")
    slipped_in = pairs.join(below, ["employee_id", "change_id_a"]).join(above, ["employee_id", "change_id_b"]).where("at > committed_at").select(
        "employee_id", F.col("change_id_b").alias("change_id"), "at", "place", "paid")

    # At its commit, a raise lies on the last change below it that was committed by then.
    missing = slipped_in.groupBy("employee_id", "change_id").agg(F.collect_set("place").alias("missing"))
    there = F.array_except(F.sequence(F.col("place") - F.size("missing"), "place"), "missing")
    first = raises.join(missing, ["employee_id", "change_id"], "left").select(
        "employee_id", "change_id", F.col("committed_at").alias("at"), F.when(F.col("missing").isNull(), F.col("place")).otherwise(F.array_max(there)).alias("place"))
    bases = whole.select("employee_id", "place", "paid").union(
        snap.select("employee_id", F.lit(0).cast("long"), F.col("salary").isNotNull()))
    first = first.join(bases, ["employee_id", "place"], "left").select("employee_id", "change_id", "at", "place", F.coalesce("paid", F.lit(False)).alias("paid"))
    ended = raises.where("deleted is not null").select(
        "employee_id", "change_id", F.col("deleted").alias("at"), F.lit(_LAST_PLACE).alias("place"), F.lit(False).alias("paid"))
    steps = Window.partitionBy("employee_id", "change_id").orderBy("at", "place")
    counts = first.union(slipped_in).union(ended).withColumn("counts", F.max(F.struct("place", "paid")).over(steps)["paid"].cast("int"))
    return counts.select("employee_id", "at", (F.col("counts") - F.lag("counts", 1, 0).over(steps)).alias("applied")).where("applied != 0")


def history(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """The periods of all employees, from the rows of ``snap`` and committed ``changes``, one row a change.

    One row per employee and longest period without a change in any column. ``valid_from`` is NULL if the period
    began before the feed, ``valid_to``, which is no longer part of it, if it still lasts.
    """
    # Read seven times below.
    changes = placed(changes).checkpoint()
    image = F.struct("change_id", "kind", *IMAGE_COLUMNS).alias("top")

    def while_not(end: str, rows: DataFrame, name: str, value: str) -> list[DataFrame]:
        """``value`` counts for ``name`` from the commit of each row up to the time ``end``."""
        lasting = rows.where(F.col(end).isNull() | (F.col(end) > F.col("committed_at")))
        return [lasting.select("employee_id", F.col("committed_at").alias("at"), F.expr(value).alias(name)),
                lasting.where(F.col(end).isNotNull()).select("employee_id", F.col(end).alias("at"), (-F.expr(value)).alias(name))]

    opening = snap.withColumns({"change_id": F.lit(-1).cast("long"), "kind": F.lit("snapshot"), "at": F.lit(None).cast("timestamp_ntz")})
    parts = [
        opening.select("employee_id", "at", image, F.struct("commission_pct", "version").alias("opening")),
        changes.where("kind != 'raise'").select("employee_id", F.col("committed_at").alias("at"), image, (F.col("kind") == "delete").cast("int").alias("deletes")),
        *while_not("deleted", changes.where("kind in ('insert', 'update')"), "writes", "1"),
        *while_not("overwritten", changes.where("kind = 'raise' and amount is not null"), "raised", "cast(amount as decimal(18, 2))"),
        counted_raises(snap, changes),
    ]
    sums = ("deletes", "writes", "raised", "applied")
    steps = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("employee_id", "at").agg(
        F.max("top").alias("top"), F.max("opening").alias("opening"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    moments = Window.partitionBy("employee_id").orderBy(F.asc_nulls_first("at"))
    so_far = moments.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select("employee_id", "at", *[F.max(c).over(so_far).alias(c) for c in ("top", "opening")], *[F.sum(c).over(so_far).alias(c) for c in sums])

    since_opening = F.col("opening").isNotNull() & (F.col("deletes") == 0)
    new = {
        "salary": F.col("top.salary") + F.col("raised"), "commission_pct": F.when(since_opening, F.col("opening.commission_pct")),
        "version": F.when(since_opening, F.col("opening.version")).otherwise(-1) + F.col("writes") + F.col("applied"),
    }
    columns = [f for f in EMPLOYEE_SCHEMA if f.name != "employee_id"]
    row = F.struct(*[(new[f.name] if f.name in new else F.col(f"top.{f.name}")).cast(f.dataType).alias(f.name) for f in columns])
    rows = states.select("employee_id", "at", F.when(F.col("top.kind") != "delete", row).alias("row"))
    changed = rows.withColumn("_before", F.lag("row").over(moments)).where(~F.col("row").eqNullSafe(F.col("_before")))
    periods = changed.select("employee_id", F.col("at").alias("valid_from"), F.lead("at").over(moments).alias("valid_to"), "row")
    return periods.where("row is not null").select("employee_id", "valid_from", "valid_to", "row.*")


def write_employee_history(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the periods of all employees, from the snapshot and the committed feed."""
    return write_outputs(spark, output_dir, {"history": history(snapshot(spark, input_dir), feed(spark, input_dir))})


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed state of every employee with the time it was valid, as the job writes it."""
    return spark.read.parquet(write_employee_history(spark, data_dir, scratch_location(spark, "employee-history"))["history"])
