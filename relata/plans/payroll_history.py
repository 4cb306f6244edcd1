"""Payroll and head count of every department and month, from past positions, past salaries and the change feed.

What is true of an employee at the end of a month is kept as runs of months: how their row stands, where
they worked, what they were paid. The ends of all runs cut an employee's time into pieces in which nothing
changes. Each piece adds to a department in its first month and takes away in the month after its last, and
running sums over the months then give every figure, so nobody is counted month by month.

Months are numbered, and month k is judged at 00:00 on the first day of month k + 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.relational import dealt, tasks_for
from relata.plans.feed import feed, snapshot
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import read_table

LAST_MONTH = dt.date(2026, 12, 1)
#: From this month on, salaries are those of the employee table; before, those of the pay history.
FEED_START = dt.date(2026, 1, 1)


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def month_after(time: Column | str) -> Column:
    """The first month that ends after ``time``: the one it lies in."""
    return F.year(time) * 12 + F.month(time) - 1


def month_by(time: Column | str) -> Column:
    """The first month that ends at ``time`` or later."""
    time = F.col(time) if isinstance(time, str) else time
    return month_after(time) - (time == F.date_trunc("month", time)).cast("int")


def row_runs(snap: DataFrame, changes: DataFrame, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Months in which each employee's row stands as one change, or the snapshot, left it, and raises count.

    Returns (employee_id, first, end, row) and (employee_id, first, end, raised); ``end`` is the month after the
    last. A row lasts until a whole-row change with a higher number is committed, and so does a raise on it,
    so changes that commit late still take their place. Of each month only the last such change matters.
    Employees are dealt to ``tasks`` once and stay there.
    """
    row = F.struct("change_id", "kind", "department_id", "hire_date", "salary")
    changes = changes.withColumn("month", month_by("committed_at"))
    opening = snap.withColumns({"change_id": F.lit(-1).cast("long"), "kind": F.lit("snapshot"), "month": F.lit(0)})
    whole = changes.where("kind != 'raise'").select("employee_id", "month", row.alias("row")).union(
        opening.select("employee_id", "month", row.alias("row")))
    last = dealt(whole, tasks, "employee_id").groupBy("employee_id", "month").agg(F.max("row").alias("row"))
    by_month = Window.partitionBy("employee_id").orderBy("month")
    # A change that commits after a later one never shows.
    shown = last.withColumn("top", F.max("row.change_id").over(by_month)).where("row.change_id = top")
    runs = shown.select("employee_id", F.col("month").alias("first"), F.lead("month").over(by_month).alias("end"), "row")
    tops = shown.groupBy("employee_id").agg(F.sort_array(F.collect_list(F.struct("month", "top"))).alias("tops"))
    raises = dealt(changes.where("kind = 'raise' and amount is not null"), tasks, "employee_id").join(tops, "employee_id").withColumn(
        "end", F.get(F.filter("tops", lambda t: t["top"] > F.col("change_id")), F.lit(0))["month"])
    return runs.where("row.kind != 'delete'"), raises.groupBy("employee_id", F.col("month").alias("first"), "end").agg(F.sum("amount").alias("raised"))


def staff_pieces(runs: DataFrame, raises: DataFrame, positions: DataFrame, pay: DataFrame, last: int, feed_start: int,
                 tasks: int | None = None) -> DataFrame:
    """(department_id, first, end, salary): runs of months in which an employee counts for a department unchanged."""
    past = dealt(positions, tasks, "employee_id").groupBy("employee_id", month_after("start_date").alias("first"), month_after("end_date").alias("end")).agg(
        F.max(F.struct("start_date", "end_date", "department_id")).alias("position"))
    paid = dealt(pay, tasks, "employee_id").groupBy("employee_id", month_after("valid_from").alias("first")).agg(
        F.max(F.struct("valid_from", "pay_id", "salary")).alias("paid")).withColumn("end", F.lit(None).cast("int"))
    facts = runs
    for more in (raises, past, paid):
        facts = facts.unionByName(more, allowMissingColumns=True)
    facts = facts.withColumn("end", F.least(F.coalesce("end", F.lit(last + 1)), F.lit(last + 1))).where("first < end")
    # An employee has hardly more facts, and no more cuts, than there are months.
    staff = dealt(facts, tasks, "employee_id").groupBy("employee_id").agg(F.collect_list(F.struct("first", "end", "row", "position", "paid", "raised")).alias("facts"))
    cuts = F.flatten(F.transform("facts", lambda f: F.array(f["first"], f["end"], month_after(f["row"]["hire_date"]))))
    cuts = F.filter(F.array_union(cuts, F.array(F.lit(feed_start))), lambda cut: cut <= last + 1)
    pieces = staff.withColumn("cuts", F.array_sort(cuts)).select("facts", "cuts", F.posexplode("cuts").alias("place", "cut")).select(
        "cut", F.get("cuts", F.col("place") + 1).alias("next"), F.filter("facts", lambda f: (f["first"] <= F.col("cut")) & (F.col("cut") < f["end"])).alias("now"))
    known = pieces.where("next is not null").select(
        "cut", "next", *(F.expr(f"array_max(transform(now, f -> f.{name}))").alias(name) for name in ("row", "position", "paid")),
        F.expr("aggregate(now, cast(0 as decimal(18, 2)), (sum, f) -> cast(sum + coalesce(f.raised, 0) as decimal(18, 2)))").alias("raised"))
    hired = F.when(month_after("row.hire_date") <= F.col("cut"), F.col("row.department_id"))
    salary = F.when(F.col("cut") < feed_start, F.col("paid.salary")).otherwise(F.col("row.salary") + F.col("raised"))
    return known.where("row is not null").select(
        F.when(F.col("position").isNotNull(), F.col("position.department_id")).otherwise(hired).alias("department_id"),
        F.col("cut").alias("first"), F.col("next").alias("end"), salary.alias("salary")).where("department_id is not null")


def monthly_totals(pieces: DataFrame, tasks: int | None = None) -> DataFrame:
    """(department_id, month, employees, payroll) for every month in which a department has staff."""
    steps = pieces.select("department_id", "salary", F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("month"), F.lit(-1).alias("sign")))).alias("step"))
    sums = {"employees": F.col("step.sign"), "paid": F.when(F.col("salary").isNotNull(), F.col("step.sign")),
            "payroll": F.col("salary").cast("decimal(18,2)") * F.col("step.sign")}
    steps = dealt(steps, tasks, "department_id", "step.month").groupBy("department_id", F.col("step.month").alias("month")).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()))
    months = Window.partitionBy("department_id").orderBy("month")
    totals = dealt(steps, tasks, "department_id").select("department_id", "month", F.lead("month").over(months).alias("next"), *(F.sum(c).over(months).alias(c) for c in sums))
    return totals.where("employees > 0").select(
        "department_id", F.explode(F.sequence("month", F.col("next") - 1)).alias("number"), F.col("employees").cast("long").alias("employees"),
        F.when(F.col("paid") > 0, F.col("payroll")).cast("decimal(18,2)").alias("payroll")).select(
        "department_id", F.make_date(F.expr("number div 12").cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month"), "employees", "payroll")


def write_payroll_history(spark: SparkSession, input_dir: str, output_dir: str, last: dt.date = LAST_MONTH) -> dict[str, str]:
    """Batch job: write payroll and head count per department and month, up to the month ``last``."""
    facts = ("employees", "employee_changes", "job_history", "pay_history")
    tasks = tasks_for(spark, sum(read_table(spark, input_dir, name).count() for name in facts))
    runs, raises = row_runs(snapshot(spark, input_dir), feed(spark, input_dir), tasks)
    pieces = staff_pieces(runs, raises, read_table(spark, input_dir, "job_history"), read_table(spark, input_dir, "pay_history"),
                          _number(last), _number(FEED_START), tasks)
    return write_outputs(spark, output_dir, {"history": monthly_totals(pieces, tasks)})


def department_payroll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees and payroll of every department and month, as the job writes them."""
    return spark.read.parquet(write_payroll_history(spark, data_dir, scratch_location(spark, "payroll-history"))["history"])
