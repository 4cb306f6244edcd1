"""Loading the whole HR database so that its keys, checks and references hold.

Rows that cannot stand are set aside with the rules they break; optional references to rows
that are missing or set aside are cleared.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import timestamp_text
from relata.operators.referential import keyed_text, mark_missing
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import SCHEMAS, read_once, read_table

#: Columns that may not be NULL.
REQUIRED = {
    "locations": ("location_id", "city"),
    "departments": ("department_id", "department_name"),
    "employees": ("employee_id", "last_name", "email", "hire_date", "job_id"),
    "job_history": ("employee_id", "start_date", "end_date", "job_id"),
}
#: References that are cleared when their target is missing.
CLEARED = {
    "departments": ("manager_id", "location_id"),
    "employees": ("manager_id", "department_id"),
    "job_history": ("department_id",),
}


def check_clearable(required: Mapping[str, tuple[str, ...]], cleared: Mapping[str, tuple[str, ...]]) -> None:
    """Raise ValueError if a column that must be filled is one that a missing target clears."""
    both = [f"{table}.{c}" for table, columns in cleared.items() for c in columns if c in required.get(table, ())]
    if both:
        raise ValueError(f"required columns cannot be cleared: {', '.join(both)}")


def _judged(rows: DataFrame, rules: Mapping[str, Column], cleared: Mapping[str, Column]) -> DataFrame:
    """``rows`` with the names of the rules that each breaks and of its references that must be cleared."""
    named = lambda flags: F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]).cast("array<string>"))
    return rows.withColumn("broken_rules", named(rules)).withColumn(
        "cleared", F.when(F.size("broken_rules") == 0, named(cleared)).otherwise(F.array().cast("array<string>")))


def _repaired(judged: DataFrame, table: str) -> DataFrame:
    """The rows that stay, with dangling references cleared."""
    return judged.where(F.size("broken_rules") == 0).select(*[
        F.when(~F.array_contains("cleared", c), F.col(c)).alias(c) if c in CLEARED[table] else F.col(c)
        for c in SCHEMAS[table].names])


def write_repaired_tables(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the four repaired tables, the rows set aside, and a report of every repair."""
    check_clearable(REQUIRED, CLEARED)
    locations, departments = read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "departments")
    # A fixed code list, so its broadcast has a known size.
    jobs = F.broadcast(read_table(spark, data_dir, "job_titles").select("job_id"))

    emp = mark_missing(read_once(spark, data_dir, "employees"), "job_id", jobs, "job_id", "no_job")
    wrong = {"salary_not_positive": F.col("salary") <= 0, "job_unknown": F.col("no_job")}
    kept = emp.where(~F.coalesce(wrong["salary_not_positive"], F.lit(False)) & ~F.col("no_job")).select("employee_id")
    emp = mark_missing(emp, "manager_id", kept, "employee_id", "no_manager")
    emp = mark_missing(emp, "department_id", departments, "department_id", "no_department")
    out = write_outputs(spark, output_dir, {"judged_employees": _judged(
        emp, wrong, {"manager_id": F.col("no_manager"), "department_id": F.col("no_department")}
    ).drop("no_job", "no_manager", "no_department")})
    judged = {"employees": spark.read.parquet(out["judged_employees"])}
    kept = judged["employees"].where(F.size("broken_rules") == 0).select("employee_id")

    hist = read_table(spark, data_dir, "job_history").distinct()
    hist = hist.withColumn("alike", F.count("*").over(Window.partitionBy("employee_id", "start_date")))
    hist = mark_missing(hist, "job_id", jobs, "job_id", "no_job")
    hist = mark_missing(hist, "employee_id", kept, "employee_id", "no_employee")
    hist = mark_missing(hist, "department_id", departments, "department_id", "no_department")
    dep = mark_missing(departments, "manager_id", kept, "employee_id", "no_manager")
    dep = mark_missing(dep, "location_id", locations, "location_id", "no_location")
    out |= write_outputs(spark, output_dir, {
        "judged_job_history": _judged(hist, {
            "dates_not_in_order": F.col("end_date") <= F.col("start_date"), "job_unknown": F.col("no_job"),
            "employee_unknown": F.col("no_employee"), "key_repeated": F.col("alike") > 1,
        }, {"department_id": F.col("no_department")}).drop("alike", "no_job", "no_employee", "no_department"),
        "judged_departments": _judged(
            dep, {}, {"manager_id": F.col("no_manager"), "location_id": F.col("no_location")}).drop("no_manager", "no_location"),
    })
    judged |= {t: spark.read.parquet(out[f"judged_{t}"]) for t in ("job_history", "departments")}

    keys = {"employees": F.col("employee_id").cast("string"), "departments": F.col("department_id").cast("string"),
            "job_history": keyed_text(F.col("employee_id"), timestamp_text(F.col("start_date")))}
    report = reduce(DataFrame.unionByName, [
        rows.select(F.lit(t).alias("table_name"), keys[t].alias("row_key"), F.explode(
            F.when(F.size("broken_rules") > 0, F.array(F.lit("*"))).otherwise(F.col("cleared"))).alias("column_name"))
        for t, rows in judged.items()]).groupBy("table_name", "row_key", "column_name").agg(F.count("*").alias("rows"))
    return out | write_outputs(spark, output_dir, {
        "locations": locations, **{t: _repaired(rows, t) for t, rows in judged.items()},
        **{f"rejected_{t}": judged[t].where(F.size("broken_rules") > 0).drop("cleared") for t in ("employees", "job_history")},
        "report": report,
    })


def hr_repaired_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside and references cleared while loading the HR tables, as the job reports them."""
    return spark.read.parquet(write_repaired_tables(spark, data_dir, scratch_location(spark, "repaired-load"))["report"])


HR_REPAIRED_LOAD_SQL = """
WITH e AS (SELECT *, coalesce(salary <= 0, false) OR job_id NOT IN (SELECT job_id FROM job_titles) AS bad
           FROM (SELECT DISTINCT * FROM employees)),
k AS (SELECT employee_id FROM e WHERE NOT bad),
h AS (SELECT *, end_date <= start_date OR job_id NOT IN (SELECT job_id FROM job_titles)
                OR employee_id NOT IN (SELECT employee_id FROM k)
                OR count(*) OVER (PARTITION BY employee_id, start_date) > 1 AS bad,
             CAST(employee_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d %H:%M:%S') AS row_key
      FROM (SELECT DISTINCT * FROM job_history)),
f AS (
  SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, '*' AS column_name FROM e WHERE bad
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'manager_id' FROM e
    WHERE NOT bad AND manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM k)
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'department_id' FROM e
    WHERE NOT bad AND department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
  UNION ALL SELECT 'job_history', row_key, '*' FROM h WHERE bad
  UNION ALL SELECT 'job_history', row_key, 'department_id' FROM h
    WHERE NOT bad AND department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
  UNION ALL SELECT 'departments', CAST(department_id AS VARCHAR), 'manager_id' FROM departments
    WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM k)
  UNION ALL SELECT 'departments', CAST(department_id AS VARCHAR), 'location_id' FROM departments
    WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations))
SELECT table_name, row_key, column_name, count(*) AS rows FROM f GROUP BY ALL
"""
