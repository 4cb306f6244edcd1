"""New hires reported by a recruiting system, loaded as employees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.changes import assign_sequence_numbers
from relata.session import scratch_location
from relata.sources.loading import append_rows, fill_defaults
from relata.sources.sinks import write_outputs
from relata.sources.tables import SCHEMAS, read_once, read_table

LOAD_DATE = dt.date(2026, 12, 31)
#: The employee column that each column of a hire becomes.
EMPLOYEE_NAMES = {
    "given_name": "first_name", "family_name": "last_name", "phone": "phone_number", "job": "job_id", "pay": "salary",
    "boss_id": "manager_id", "unit_id": "department_id",
}


def judge_hires(hires: DataFrame, employees: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """``hires`` with ``broken_rules``, the names of the employee table's rules that each of them breaks."""
    known = {"job": jobs.select("job_id"), "boss_id": employees.select("employee_id"), "unit_id": departments.select("department_id")}
    judged = hires
    for column, keys in known.items():
        found = keys.toDF(f"_{column}").distinct()
        judged = judged.join(found, F.col(column) == F.col(f"_{column}"), "left")
    unknown = lambda c: F.col(c).isNotNull() & F.col(f"_{c}").isNull()
    rules = {
        "last_name_missing": F.col("family_name").isNull(),
        "job_missing": F.col("job").isNull(),
        "job_unknown": unknown("job"),
        "salary_not_positive": F.col("pay") <= 0,
        "manager_unknown": unknown("boss_id"),
        "department_unknown": unknown("unit_id"),
        "first_name_too_long": F.length("given_name") > 20,
        "last_name_too_long": F.length("family_name") > 25,
        "phone_number_too_long": F.length("phone") > 20,
    }
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return judged.select(*hires.columns, broken.alias("broken_rules"))


def write_new_hires(spark: SparkSession, data_dir: str, output_dir: str, load_date: dt.date = LOAD_DATE) -> dict[str, str]:
    """Batch job: write refused hires with the rules they break, the accepted ones, and the employees with these appended."""
    employees = read_once(spark, data_dir, "employees")
    judged = judge_hires(read_once(spark, data_dir, "new_hires"), employees.select("employee_id"),
                         read_table(spark, data_dir, "departments"), read_table(spark, data_dir, "job_titles"))
    out = write_outputs(spark, output_dir, {"judged": judged})
    judged = spark.read.parquet(out["judged"])

    accepted = judged.where(F.size("broken_rules") == 0).select("hire_no", *EMPLOYEE_NAMES).withColumnsRenamed(EMPLOYEE_NAMES)
    highest = read_table(spark, data_dir, "employees").agg(F.coalesce(F.max("employee_id"), F.lit(0))).scalar()
    numbered = assign_sequence_numbers(accepted, "hire_no", highest, "employee_id")
    rows = numbered.withColumn("email", F.concat(F.lit("emp"), "employee_id", F.lit("@hr.co")))
    schema = SCHEMAS["employees"]
    defaults = {"hire_date": F.lit(load_date), "version": F.lit(0)}
    loaded = fill_defaults(rows, type(schema)([SCHEMAS["new_hires"]["hire_no"], *schema.fields]), defaults)
    out |= write_outputs(spark, output_dir, {
        "refused": judged.where(F.size("broken_rules") > 0).select("hire_no", "broken_rules"), "loaded": loaded})
    new = spark.read.parquet(out["loaded"]).drop("hire_no")
    return out | write_outputs(spark, output_dir, {"employees": append_rows(employees, new)})


def new_hire_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted new hires as the employee rows that the job appends, by the number of the hire."""
    out = write_new_hires(spark, data_dir, scratch_location(spark, "new-hires"))
    return spark.read.parquet(out["loaded"])


NEW_HIRE_LOAD_SQL = """
WITH h AS (
  SELECT DISTINCT * FROM new_hires
  WHERE family_name IS NOT NULL AND job IN (SELECT job_id FROM job_titles) AND coalesce(pay > 0, true)
    AND (boss_id IS NULL OR boss_id IN (SELECT employee_id FROM employees))
    AND (unit_id IS NULL OR unit_id IN (SELECT department_id FROM departments))
    AND coalesce(length(given_name) <= 20, true) AND coalesce(length(phone) <= 20, true) AND length(family_name) <= 25),
k AS (SELECT *, (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY hire_no) AS employee_id FROM h)
SELECT hire_no, employee_id, given_name AS first_name, family_name AS last_name, 'emp' || employee_id || '@hr.co' AS email,
       phone AS phone_number, TIMESTAMP '2026-12-31' AS hire_date, job AS job_id, pay AS salary,
       CAST(NULL AS DECIMAL(2, 2)) AS commission_pct, boss_id AS manager_id, unit_id AS department_id, 0 AS version
FROM k
"""
