"""Integrity checks of the loaded HR tables and the validated employee load.

The HR source declares keys, unique emails, row checks and foreign keys, but
the extracts arrive unchecked. These jobs find every violation as rows, so a load can
quarantine them instead of failing on the first one, and so a summary can be counted
per constraint.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import case_insensitive_key, timestamp_text
from relata.operators.changes import overlapping_pairs
from relata.operators.constraints import (
    failing_checks,
    null_violations,
    orphans,
    outside_precision,
    primary_key_violations,
    too_long,
    unique_violations,
)
from relata.operators.referential import mark_missing
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import EMPLOYEE_COLUMNS, read_once, read_table


def _history_key(prefix: str = "") -> Column:
    return F.concat_ws("|", F.col(f"{prefix}employee_id").cast("string"), timestamp_text(F.col(f"{prefix}start_date")))


def _text_or_null_marker(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


# --------------------------------------------------------------------------- keys and uniqueness

def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of employees and job_history that are NULL or occur in several rows."""
    e = primary_key_violations(read_table(spark, data_dir, "employees"), ["employee_id"]).select(
        F.lit("employees").alias("table_name"), _text_or_null_marker(F.col("employee_id")).alias("key_text"),
        "rows", "distinct_rows",
    )
    jh = primary_key_violations(read_table(spark, data_dir, "job_history"), ["employee_id", "start_date"]).select(
        F.lit("job_history").alias("table_name"),
        F.concat_ws("|", _text_or_null_marker(F.col("employee_id")),
                    _text_or_null_marker(timestamp_text(F.col("start_date")))).alias("key_text"),
        "rows", "distinct_rows",
    )
    return e.unionByName(jh)


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS key_text, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM employees x WHERE x.employee_id = e.employee_id)) AS distinct_rows
FROM employees e GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'job_history', CAST(employee_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d %H:%M:%S'), count(*),
       count(DISTINCT (end_date, job_id, department_id))
FROM job_history GROUP BY employee_id, start_date HAVING count(*) > 1
"""


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact email texts shared by two or more employees; NULL emails are exempt."""
    e = read_once(spark, data_dir, "employees", columns=["employee_id", "email"])
    return unique_violations(e, "email", "employee_id").select("email", F.col("owners").alias("employees"))


CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, count(DISTINCT employee_id) AS employees FROM employees
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT employee_id) > 1
"""


def email_duplicates_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails that collide once padding is removed and case folded, with their spellings."""
    e = read_once(spark, data_dir, "employees", where=F.col("email").isNotNull(),
                  columns=["employee_id", "email"])
    return (
        e.withColumn("email_normalized", case_insensitive_key(F.col("email")))
        .groupBy("email_normalized")
        .agg(F.count_distinct("employee_id").alias("employees"), F.count_distinct("email").alias("spellings"))
        .where(F.col("employees") > 1)
    )


EMAIL_DUPLICATES_IGNORING_CASE_SQL = """
SELECT lower(trim(email)) AS email_normalized, count(DISTINCT employee_id) AS employees,
       count(DISTINCT email) AS spellings
FROM employees WHERE email IS NOT NULL
GROUP BY lower(trim(email)) HAVING count(DISTINCT employee_id) > 1
"""


# --------------------------------------------------------------------------- row rules and domains

def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing ``salary > 0`` or ``end_date > start_date``; copies are listed separately."""
    e = failing_checks(read_table(spark, data_dir, "employees"), {"salary_positive": F.col("salary") > 0}).select(
        F.lit("employees").alias("table_name"), "check_name", "employee_id",
        F.lit(None).cast("timestamp_ntz").alias("start_date"), F.col("salary").cast("string").alias("value_text"),
    )
    jh = failing_checks(
        read_table(spark, data_dir, "job_history"), {"dates_ordered": F.col("end_date") > F.col("start_date")}
    ).select(
        F.lit("job_history").alias("table_name"), "check_name", "employee_id", "start_date",
        timestamp_text(F.col("end_date")).alias("value_text"),
    )
    return e.unionByName(jh)


CHECK_ROW_RULES_SQL = """
SELECT 'employees' AS table_name, 'salary_positive' AS check_name, employee_id,
       CAST(NULL AS TIMESTAMP) AS start_date, CAST(salary AS VARCHAR) AS value_text
FROM employees WHERE salary <= 0
UNION ALL
SELECT 'job_history', 'dates_ordered', employee_id, start_date, strftime(end_date, '%Y-%m-%d %H:%M:%S')
FROM job_history WHERE end_date <= start_date
"""

# Declared text lengths of the HR source, in characters: (table, column, limit).
TEXT_LIMITS = (
    ("employees", "first_name", 20),
    ("employees", "last_name", 25),
    ("employees", "email", 25),
    ("employees", "phone_number", 20),
    ("employees", "job_id", 10),
    ("departments", "department_name", 30),
    ("locations", "street_address", 40),
    ("locations", "postal_code", 12),
    ("locations", "city", 30),
    ("locations", "state_province", 25),
)
# Declared decimal types of the HR source: (table, column, precision, scale).
DECIMAL_TYPES = (
    ("employees", "salary", 8, 2),
    ("employees", "commission_pct", 2, 2),
    ("job_titles", "min_salary", 6, 0),
    ("job_titles", "max_salary", 6, 0),
)
ROW_KEYS = {"employees": "employee_id", "departments": "department_id", "locations": "location_id",
            "job_titles": "job_id"}


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their declared length, decimal precision or the job-code list.

    Each table is read once; all its rules are tested on the row.
    """
    tables = {t: read_table(spark, data_dir, t) for t in ROW_KEYS}
    # A fixed code list, so its broadcast has a known size.
    jobs = F.broadcast(tables["job_titles"].select("job_id"))
    tables["employees"] = mark_missing(tables["employees"], "job_id", jobs, "job_id", "_no_job")
    rules = [(t, c, too_long(c, n)) for t, c, n in TEXT_LIMITS] + [
        ("employees", "job_id", F.col("_no_job")), ("locations", "country_id", F.char_length("country_id") != 2),
        *((t, c, outside_precision(c, p, s)) for t, c, p, s in DECIMAL_TYPES)]

    def report(table: str) -> DataFrame:
        failing = F.array_compact(F.array(*[
            F.when(fails, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value_text")))
            for t, c, fails in rules if t == table]))
        return tables[table].select(F.col(ROW_KEYS[table]).cast("string").alias("row_key"), F.explode(failing).alias("f")).select(
            F.lit(table).alias("table_name"), "f.column_name", "row_key", "f.value_text")

    return reduce(DataFrame.unionByName, map(report, tables)).distinct()


CHECK_DOMAIN_SQL = """
WITH limits(t, c, n) AS (VALUES
  ('employees','first_name',20),('employees','last_name',25),('employees','email',25),
  ('employees','phone_number',20),('employees','job_id',10),('departments','department_name',30),
  ('locations','street_address',40),('locations','postal_code',12),('locations','city',30),
  ('locations','state_province',25))
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, 'first_name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, first_name AS value_text FROM employees WHERE length(first_name) > 20
  UNION ALL SELECT 'employees', 'last_name', CAST(employee_id AS VARCHAR), last_name FROM employees WHERE length(last_name) > 25
  UNION ALL SELECT 'employees', 'email', CAST(employee_id AS VARCHAR), email FROM employees WHERE length(email) > 25
  UNION ALL SELECT 'employees', 'phone_number', CAST(employee_id AS VARCHAR), phone_number FROM employees WHERE length(phone_number) > 20
  UNION ALL SELECT 'employees', 'job_id', CAST(employee_id AS VARCHAR), job_id FROM employees WHERE length(job_id) > 10
  UNION ALL SELECT 'employees', 'job_id', CAST(employee_id AS VARCHAR), job_id FROM employees WHERE job_id NOT IN (SELECT job_id FROM job_titles)
  UNION ALL SELECT 'departments', 'department_name', CAST(department_id AS VARCHAR), department_name FROM departments WHERE length(department_name) > 30
  UNION ALL SELECT 'locations', 'street_address', CAST(location_id AS VARCHAR), street_address FROM locations WHERE length(street_address) > 40
  UNION ALL SELECT 'locations', 'postal_code', CAST(location_id AS VARCHAR), postal_code FROM locations WHERE length(postal_code) > 12
  UNION ALL SELECT 'locations', 'city', CAST(location_id AS VARCHAR), city FROM locations WHERE length(city) > 30
  UNION ALL SELECT 'locations', 'state_province', CAST(location_id AS VARCHAR), state_province FROM locations WHERE length(state_province) > 25
  UNION ALL SELECT 'locations', 'country_id', CAST(location_id AS VARCHAR), country_id FROM locations WHERE length(country_id) <> 2
)
"""


# --------------------------------------------------------------------------- references

def _references(spark: SparkSession, data_dir: str):
    """(name, child table, child column, parent table, parent column) of every HR foreign key."""
    return (
        ("employees.department_id", "employees", "department_id", "departments", "department_id"),
        ("employees.manager_id", "employees", "manager_id", "employees", "employee_id"),
        ("employees.job_id", "employees", "job_id", "job_titles", "job_id"),
        ("departments.manager_id", "departments", "manager_id", "employees", "employee_id"),
        ("departments.location_id", "departments", "location_id", "locations", "location_id"),
        ("job_history.employee_id", "job_history", "employee_id", "employees", "employee_id"),
        ("job_history.job_id", "job_history", "job_id", "job_titles", "job_id"),
        ("job_history.department_id", "job_history", "department_id", "departments", "department_id"),
    )


def _parent(tables: dict[str, DataFrame], name: str) -> DataFrame:
    # job_titles is a fixed code list, so its broadcast has a known size.
    return F.broadcast(tables[name]) if name == "job_titles" else tables[name]


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing parent values per reference, with the number of child rows holding each."""
    names = ("employees", "departments", "job_history", "locations", "job_titles")
    tables = {t: read_table(spark, data_dir, t) for t in names}
    parts = []
    for ref, child, col, parent, pcol in _references(spark, data_dir):
        parts.append(
            orphans(tables[child], [col], _parent(tables, parent), [pcol])
            .groupBy(F.col(col).cast("string").alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
            .select(F.lit(ref).alias("reference"), "missing_value", "child_rows")
        )
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'employees.department_id' AS reference, CAST(department_id AS VARCHAR) AS missing_value, count(*) AS child_rows
  FROM employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY department_id
UNION ALL SELECT 'employees.manager_id', CAST(manager_id AS VARCHAR), count(*)
  FROM employees WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees) GROUP BY manager_id
UNION ALL SELECT 'employees.job_id', job_id, count(*)
  FROM employees WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_titles) GROUP BY job_id
UNION ALL SELECT 'departments.manager_id', CAST(manager_id AS VARCHAR), count(*)
  FROM departments WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees) GROUP BY manager_id
UNION ALL SELECT 'departments.location_id', CAST(location_id AS VARCHAR), count(*)
  FROM departments WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations) GROUP BY location_id
UNION ALL SELECT 'job_history.employee_id', CAST(employee_id AS VARCHAR), count(*)
  FROM job_history WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees) GROUP BY employee_id
UNION ALL SELECT 'job_history.job_id', job_id, count(*)
  FROM job_history WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_titles) GROUP BY job_id
UNION ALL SELECT 'job_history.department_id', CAST(department_id AS VARCHAR), count(*)
  FROM job_history WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY department_id
"""


# --------------------------------------------------------------------------- all constraints at once

def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared key, unique, check and foreign-key violation of the HR tables, per row key."""
    e = read_table(spark, data_dir, "employees")
    jh = read_table(spark, data_dir, "job_history")
    d = read_table(spark, data_dir, "departments")
    loc = read_table(spark, data_dir, "locations")
    jobs = F.broadcast(read_table(spark, data_dir, "job_titles"))
    emp_key = F.col("employee_id").cast("string")
    dept_key = F.col("department_id").cast("string")
    hist_key = _history_key()

    def broken(table: str, rows: DataFrame, key: Column, rules: dict[str, Column]) -> DataFrame:
        """Rows of one table that break each rule, all tested in one pass."""
        names = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in rules.items()]))
        return rows.select(key.alias("row_key"), F.explode(names).alias("constraint_name")).groupBy(
            "constraint_name", "row_key").agg(F.count(F.lit(1)).alias("occurrences")).select(
            F.lit(table).alias("table_name"), "constraint_name", "row_key", "occurrences")

    def with_orphans(rows: DataFrame, references: dict[str, tuple[str, DataFrame, str]]) -> tuple[DataFrame, dict[str, Column]]:
        for name, (column, parent, parent_key) in references.items():
            rows = mark_missing(rows, column, parent, parent_key, name)
        return rows, {name: F.col(name) for name in references}

    people = e.select("employee_id").distinct()
    staff, staff_orphans = with_orphans(e, {
        "fk_job": ("job_id", jobs, "job_id"), "fk_department": ("department_id", d, "department_id"),
        "fk_manager": ("manager_id", people, "employee_id")})
    past, past_orphans = with_orphans(jh, {
        "fk_employee": ("employee_id", people, "employee_id"), "fk_job": ("job_id", jobs, "job_id"),
        "fk_department": ("department_id", d, "department_id")})
    units, unit_orphans = with_orphans(d, {
        "fk_manager": ("manager_id", people, "employee_id"), "fk_location": ("location_id", loc, "location_id")})

    emp_pk = e.groupBy("employee_id").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1").select(
        F.lit("employees").alias("table_name"), F.lit("pk_employee").alias("constraint_name"),
        emp_key.alias("row_key"), "occurrences",
    )
    emails = unique_violations(e, "email", "employee_id").select(
        F.lit("employees").alias("table_name"), F.lit("uk_email").alias("constraint_name"),
        F.col("email").alias("row_key"), F.col("rows").alias("occurrences"),
    )
    hist_pk = jh.groupBy("employee_id", "start_date").agg(F.count(F.lit(1)).alias("occurrences")).where(
        "occurrences > 1"
    ).select(
        F.lit("job_history").alias("table_name"), F.lit("pk_job_history").alias("constraint_name"),
        hist_key.alias("row_key"), "occurrences",
    )
    parts = [
        emp_pk,
        emails,
        broken("employees", staff, emp_key, {"ck_salary": F.col("salary") <= 0} | staff_orphans),
        hist_pk,
        broken("job_history", past, hist_key, {"ck_dates": F.col("end_date") <= F.col("start_date")} | past_orphans),
        broken("departments", units, dept_key, unit_orphans),
    ]
    return reduce(DataFrame.unionByName, parts)


def violation_summary(violations: DataFrame) -> DataFrame:
    """Violating row keys and violating input rows per table and constraint."""
    return violations.groupBy("table_name", "constraint_name").agg(
        F.count(F.lit(1)).alias("row_keys"), F.sum("occurrences").alias("rows")
    )


def run_constraint_report(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write every violation, then the per-constraint summary counted from it."""
    out = write_outputs(spark, output_dir, {"violations": constraint_violations(spark, input_dir)})
    out.update(write_outputs(spark, output_dir, {"summary": violation_summary(spark.read.parquet(out["violations"]))}))
    return out


def hr_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per violated key, unique, check or foreign-key constraint and row key, with its input rows."""
    out = run_constraint_report(spark, data_dir, scratch_location(spark, "constraint-report"))
    return spark.read.parquet(out["violations"])


HR_CONSTRAINT_VIOLATIONS_SQL = """
WITH hk AS (SELECT *, CAST(employee_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d %H:%M:%S') AS k FROM job_history)
SELECT 'employees' AS table_name, 'pk_employee' AS constraint_name, CAST(employee_id AS VARCHAR) AS row_key, count(*) AS occurrences
  FROM employees GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'employees', 'uk_email', email, count(*) FROM employees WHERE email IS NOT NULL
  GROUP BY email HAVING count(DISTINCT employee_id) > 1
UNION ALL SELECT 'employees', 'ck_salary', CAST(employee_id AS VARCHAR), count(*) FROM employees WHERE salary <= 0 GROUP BY employee_id
UNION ALL SELECT 'employees', 'fk_job', CAST(employee_id AS VARCHAR), count(*) FROM employees
  WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_titles) GROUP BY employee_id
UNION ALL SELECT 'employees', 'fk_department', CAST(employee_id AS VARCHAR), count(*) FROM employees
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY employee_id
UNION ALL SELECT 'employees', 'fk_manager', CAST(employee_id AS VARCHAR), count(*) FROM employees
  WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees) GROUP BY employee_id
UNION ALL SELECT 'job_history', 'pk_job_history', k, count(*) FROM hk GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'job_history', 'ck_dates', k, count(*) FROM hk WHERE end_date <= start_date GROUP BY k
UNION ALL SELECT 'job_history', 'fk_employee', k, count(*) FROM hk
  WHERE employee_id NOT IN (SELECT employee_id FROM employees) GROUP BY k
UNION ALL SELECT 'job_history', 'fk_job', k, count(*) FROM hk
  WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_titles) GROUP BY k
UNION ALL SELECT 'job_history', 'fk_department', k, count(*) FROM hk
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY k
UNION ALL SELECT 'departments', 'fk_manager', CAST(department_id AS VARCHAR), count(*) FROM departments
  WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees) GROUP BY department_id
UNION ALL SELECT 'departments', 'fk_location', CAST(department_id AS VARCHAR), count(*) FROM departments
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations) GROUP BY department_id
"""


# --------------------------------------------------------------------------- validated load

# The source's declared rules for one employee row: (rule name, column, character limit).
EMPLOYEE_LENGTH_RULES = (
    ("first_name_length", "first_name", 20),
    ("last_name_length", "last_name", 25),
    ("email_length", "email", 25),
    ("phone_number_length", "phone_number", 20),
)


def flag_employee_rules(employees: DataFrame, job_titles: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees (copies once) with ``broken_rules``: the names of the declared rules each breaks."""
    e = employees.distinct()
    jobs = F.broadcast(job_titles.select(F.col("job_id").alias("_job")).distinct())
    depts = departments.select(F.col("department_id").alias("_dept")).distinct()
    managers = e.select(F.col("employee_id").alias("_mgr")).distinct()
    email_owners = (
        e.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_email"))
        .agg(F.count_distinct("employee_id").alias("_owners"))
    )
    j = (
        e.join(jobs, F.col("job_id") == F.col("_job"), "left")
        .join(depts, F.col("department_id") == F.col("_dept"), "left")
        .join(managers, F.col("manager_id") == F.col("_mgr"), "left")
        .join(email_owners, F.col("email") == F.col("_email"), "left")
    )
    ok = {
        "salary_positive": F.coalesce(F.col("salary") > 0, F.lit(True)),
        "job_known": F.col("_job").isNotNull(),
        "department_known": F.col("department_id").isNull() | F.col("_dept").isNotNull(),
        "manager_known": F.col("manager_id").isNull() | F.col("_mgr").isNotNull(),
        "email_unique": F.coalesce(F.col("_owners") <= 1, F.lit(True)),
    }
    for rule, col, limit in EMPLOYEE_LENGTH_RULES:
        ok[rule] = ~too_long(col, limit)
    broken = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in ok.items()]))
    return j.select(*EMPLOYEE_COLUMNS, broken.alias("broken_rules"))


def load_validated_employees(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: read the raw HR files, write ``clean`` employees and a ``quarantine`` with rule names.

    Clean rows keep every column unchanged. Returns the written locations.
    """
    flagged = flag_employee_rules(
        read_table(spark, input_dir, "employees"),
        read_table(spark, input_dir, "job_titles"),
        read_table(spark, input_dir, "departments"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    out = {"clean": f"{output_dir}/clean", "quarantine": f"{output_dir}/quarantine"}
    try:
        flagged.where(F.size("broken_rules") == 0).select(*EMPLOYEE_COLUMNS).write.parquet(out["clean"])
        flagged.where(F.size("broken_rules") > 0).write.parquet(out["quarantine"])
    finally:
        flagged.unpersist()
    return out


def employees_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean employee table: rows breaking no declared rule, as the validated load writes them."""
    out = load_validated_employees(spark, data_dir, scratch_location(spark, "validated-load"))
    return spark.read.parquet(out["clean"])


EMPLOYEES_VALIDATED_LOAD_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT * FROM e
WHERE coalesce(salary > 0, true)
  AND job_id IN (SELECT job_id FROM job_titles)
  AND (department_id IS NULL OR department_id IN (SELECT department_id FROM departments))
  AND (manager_id IS NULL OR manager_id IN (SELECT employee_id FROM e))
  AND (email IS NULL OR NOT EXISTS (SELECT 1 FROM e o WHERE o.email = e.email AND o.employee_id <> e.employee_id))
  AND coalesce(length(first_name) <= 20, true) AND coalesce(length(last_name) <= 25, true)
  AND coalesce(length(email) <= 25, true) AND coalesce(length(phone_number) <= 20, true)
"""


# --------------------------------------------------------------------------- change-feed images

# Columns an employee row cannot lack.
REQUIRED_EMPLOYEE_COLUMNS = ("last_name", "email", "hire_date", "job_id")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update images of the change feed that lack a required column (empty text is not NULL)."""
    c = read_once(spark, data_dir, "employee_changes", where=F.col("kind").isin("insert", "update"),
                  columns=["change_id", *REQUIRED_EMPLOYEE_COLUMNS])
    return null_violations(c, REQUIRED_EMPLOYEE_COLUMNS, ["change_id"])


CHECK_REQUIRED_FIELDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE kind IN ('insert', 'update'))
SELECT change_id, 'last_name' AS column_name FROM c WHERE last_name IS NULL
UNION ALL SELECT change_id, 'email' FROM c WHERE email IS NULL
UNION ALL SELECT change_id, 'hire_date' FROM c WHERE hire_date IS NULL
UNION ALL SELECT change_id, 'job_id' FROM c WHERE job_id IS NULL
"""


def hr_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating row keys and input rows per table and constraint of the HR tables."""
    out = run_constraint_report(spark, data_dir, scratch_location(spark, "constraint-report"))
    return spark.read.parquet(out["summary"])


HR_VIOLATION_SUMMARY_SQL = f"""
SELECT table_name, constraint_name, count(*) AS row_keys, sum(occurrences) AS rows
FROM ({HR_CONSTRAINT_VIOLATIONS_SQL}) v GROUP BY table_name, constraint_name
"""


def salary_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose salary lies outside the min_salary..max_salary band of their job.

    A NULL salary or a NULL bound never violates; employees of unknown jobs are left to
    the job-code checks. The job list is fixed and small, so it is broadcast.
    """
    e = read_once(spark, data_dir, "employees", columns=["employee_id", "job_id", "salary"])
    jobs = F.broadcast(read_table(spark, data_dir, "job_titles").select("job_id", "min_salary", "max_salary"))
    j = e.join(jobs, "job_id")
    below = F.coalesce(F.col("salary") < F.col("min_salary"), F.lit(False))
    above = F.coalesce(F.col("salary") > F.col("max_salary"), F.lit(False))
    return j.where(below | above).select(
        "employee_id", "job_id", "salary", "min_salary", "max_salary",
        F.when(below, F.lit("below")).otherwise(F.lit("above")).alias("side"),
    )


SALARY_BAND_VIOLATIONS_SQL = """
SELECT e.employee_id, e.job_id, e.salary, j.min_salary, j.max_salary,
       CASE WHEN e.salary < j.min_salary THEN 'below' ELSE 'above' END AS side
FROM (SELECT DISTINCT employee_id, job_id, salary FROM employees) e JOIN job_titles j ON e.job_id = j.job_id
WHERE e.salary < j.min_salary OR e.salary > j.max_salary
"""


def job_history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct job periods of one employee that overlap in time.

    Periods are distinct job_history rows with ``start_date < end_date``; two periods
    overlap when each starts before the other ends (touching ends do not count). A
    bucketed range join on the employee and the month, never a product of an employee's
    periods.
    """
    h = (
        read_table(spark, data_dir, "job_history").where(F.col("start_date") < F.col("end_date"))
        .select("employee_id", "start_date", "end_date").distinct()
        .withColumn("period", F.concat_ws("|", timestamp_text(F.col("start_date")), timestamp_text(F.col("end_date"))))
    )
    pairs = overlapping_pairs(h, "employee_id", "period", "start_date", "end_date")
    a = h.select("employee_id", F.col("period").alias("period_a"), F.col("start_date").alias("start_a"),
                 F.col("end_date").alias("end_a"))
    b = h.select("employee_id", F.col("period").alias("period_b"), F.col("start_date").alias("start_b"),
                 F.col("end_date").alias("end_b"))
    return (
        pairs.join(a, ["employee_id", "period_a"]).join(b, ["employee_id", "period_b"])
        .where((F.col("start_a") < F.col("end_b")) & (F.col("start_b") < F.col("end_a")))
        .select("employee_id", "start_a", "end_a", "start_b", "end_b")
    )


JOB_HISTORY_OVERLAPS_SQL = """
WITH h AS (SELECT DISTINCT employee_id, start_date, end_date FROM job_history WHERE start_date < end_date),
k AS (SELECT *, strftime(start_date, '%Y-%m-%d %H:%M:%S') || '|' || strftime(end_date, '%Y-%m-%d %H:%M:%S') AS p FROM h)
SELECT a.employee_id, a.start_date AS start_a, a.end_date AS end_a, b.start_date AS start_b, b.end_date AS end_b
FROM k a JOIN k b ON a.employee_id = b.employee_id AND a.p < b.p
WHERE a.start_date < b.end_date AND b.start_date < a.end_date
"""
