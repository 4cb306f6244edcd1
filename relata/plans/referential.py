"""Deletes and re-keys of HR rows with their declared referential actions, and the manager chain.

The HR source declares what happens to dependants when a parent row goes or changes
key: offices cascade to departments, departments to employees and job history,
managers to their reports. These jobs compute every affected row first and then
write the surviving tables, so no survivor is left pointing at a deleted row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import timestamp_text
from relata.operators.hierarchy import totals_below
from relata.operators.referential import (
    cascade_through_self_reference,
    chain_ends,
    keyed_text,
    not_referencing,
    referencing,
    remap_references,
    set_null_where_referencing,
)
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import read_once, read_table

UNKNOWN_COUNTRY = "ZQ"
REKEYED_DEPARTMENT_NAME = "Legal"
REKEY_OFFSET = 400_000_000_000


def _history_key() -> F.Column:
    return keyed_text(F.col("employee_id"), timestamp_text(F.col("start_date")))


# --------------------------------------------------------------------------- delete cascade

def plan_location_delete(spark: SparkSession, data_dir: str, country_id: str = UNKNOWN_COUNTRY) -> dict[str, DataFrame]:
    """Deleted and surviving rows when the offices of ``country_id`` are deleted with ON DELETE CASCADE.

    Followed references: departments.location_id, employees.department_id,
    job_history.employee_id and job_history.department_id. Copies count once.
    """
    loc = read_table(spark, data_dir, "locations").distinct()
    dep = read_table(spark, data_dir, "departments").distinct()
    emp = read_once(spark, data_dir, "employees")
    hist = read_table(spark, data_dir, "job_history").distinct()

    loc_del = loc.where(F.col("country_id") == country_id)
    dep_del = referencing(dep, "location_id", loc_del, "location_id")
    emp_del = referencing(emp, "department_id", dep_del, "department_id")
    hist_flag = (
        hist.join(emp_del.select(F.col("employee_id").alias("_e"), F.lit(True).alias("_by_emp")),
                  F.col("employee_id") == F.col("_e"), "left")
        .join(dep_del.select(F.col("department_id").alias("_d"), F.lit(True).alias("_by_dep")),
              F.col("department_id") == F.col("_d"), "left")
        .withColumn("_gone", F.coalesce(F.col("_by_emp"), F.col("_by_dep"), F.lit(False)))
    )
    return {
        "deleted_locations": loc_del,
        "deleted_departments": dep_del,
        "deleted_employees": emp_del,
        "deleted_job_history": hist_flag.where("_gone").select(*hist.columns),
        "locations": loc.where(~F.coalesce(F.col("country_id") == country_id, F.lit(False))),
        "departments": not_referencing(dep, "location_id", loc_del, "location_id"),
        "employees": not_referencing(emp, "department_id", dep_del, "department_id"),
        "job_history": hist_flag.where(~F.col("_gone")).select(*hist.columns),
    }


def deleted_rows_report(p: dict[str, DataFrame]) -> DataFrame:
    """Rows deleted by the cascade, per table and row key."""

    def report(table: str, df: DataFrame, key) -> DataFrame:
        return df.groupBy(key.alias("row_key")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "row_key", "rows"
        )

    return reduce(DataFrame.unionByName, [
        report("locations", p["deleted_locations"], F.col("location_id").cast("string")),
        report("departments", p["deleted_departments"], F.col("department_id").cast("string")),
        report("employees", p["deleted_employees"], F.col("employee_id").cast("string")),
        report("job_history", p["deleted_job_history"], _history_key()),
    ])


def write_location_delete(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the four surviving tables and the report of deleted rows."""
    p = plan_location_delete(spark, data_dir)
    tables = {t: p[t] for t in ("locations", "departments", "employees", "job_history")}
    return write_outputs(spark, output_dir, {**tables, "deleted": deleted_rows_report(p)})


def location_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows deleted by removing the offices of the unknown country, as reported by the job."""
    out = write_location_delete(spark, data_dir, scratch_location(spark, "location-delete"))
    return spark.read.parquet(out["deleted"])


LOCATION_DELETE_CASCADE_SQL = """
WITH l AS (SELECT DISTINCT * FROM locations WHERE country_id = 'ZQ'),
     d AS (SELECT DISTINCT * FROM departments WHERE location_id IN (SELECT location_id FROM l)),
     e AS (SELECT DISTINCT * FROM employees WHERE department_id IN (SELECT department_id FROM d)),
     h AS (SELECT DISTINCT * FROM job_history
           WHERE employee_id IN (SELECT employee_id FROM e) OR department_id IN (SELECT department_id FROM d))
SELECT 'locations' AS table_name, CAST(location_id AS VARCHAR) AS row_key, count(*) AS rows FROM l GROUP BY 2
UNION ALL SELECT 'departments', CAST(department_id AS VARCHAR), count(*) FROM d GROUP BY 2
UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), count(*) FROM e GROUP BY 2
UNION ALL SELECT 'job_history', CAST(employee_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d %H:%M:%S'), count(*)
  FROM h GROUP BY 2
"""


def location_delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments after deleting the unknown country's offices with ON DELETE SET NULL."""
    loc_del = read_table(spark, data_dir, "locations").where(F.col("country_id") == UNKNOWN_COUNTRY)
    dep = read_table(spark, data_dir, "departments")
    return set_null_where_referencing(dep, "location_id", loc_del, "location_id").select(
        "department_id", "location_id", "cleared"
    )


LOCATION_DELETE_SET_NULL_SQL = """
SELECT department_id,
       CASE WHEN location_id IN (SELECT location_id FROM locations WHERE country_id = 'ZQ') THEN NULL ELSE location_id END AS location_id,
       coalesce(location_id IN (SELECT location_id FROM locations WHERE country_id = 'ZQ'), false) AS cleared
FROM departments
"""


# --------------------------------------------------------------------------- manager self-reference

def manager_delete_seeds(employees: DataFrame) -> DataFrame:
    """Vice-presidents hired before 1995: the employees whose delete starts the cascade."""
    return employees.where((F.col("job_id") == "ADM_VICE") & (F.col("hire_date") < F.lit("1995-01-01").cast("timestamp_ntz")))


def managed_cascade(employees: DataFrame) -> DataFrame:
    """Employees deleted with the seeds through manager_id ON DELETE CASCADE, with their depth."""
    return cascade_through_self_reference(
        employees, "employee_id", "manager_id", manager_delete_seeds(employees)
    ).select("employee_id", F.col("depth").cast("int"))


def write_manager_delete(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the deleted employees with their depth, then the surviving employees."""
    e = read_once(spark, data_dir, "employees")
    out = write_outputs(spark, output_dir, {"deleted": managed_cascade(e)})
    gone = spark.read.parquet(out["deleted"])
    out.update(write_outputs(spark, output_dir, {"employees": not_referencing(e, "employee_id", gone, "employee_id")}))
    return out


def manager_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees deleted through the manager self-reference, as written by the job."""
    out = write_manager_delete(spark, data_dir, scratch_location(spark, "manager-delete"))
    return spark.read.parquet(out["deleted"])


MANAGER_DELETE_CASCADE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id, job_id, hire_date FROM employees),
r(employee_id, depth) AS (
  SELECT employee_id, 0 FROM e WHERE job_id = 'ADM_VICE' AND hire_date < TIMESTAMP '1995-01-01'
  UNION
  SELECT c.employee_id, r.depth + 1 FROM e c JOIN r ON c.manager_id = r.employee_id
  WHERE r.depth < (SELECT count(*) FROM e)
)
SELECT employee_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY employee_id
"""


def manager_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's top manager and depth, or ``looped`` when the manager chain cycles."""
    e = read_once(spark, data_dir, "employees").select("employee_id", "manager_id")
    return chain_ends(e, "employee_id", "manager_id").select(
        "employee_id", F.col("top").alias("top_id"), "depth", "looped"
    )


MANAGER_HIERARCHY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id FROM employees),
n AS (SELECT count(*) AS n FROM e),
walk(start_id, cur, depth) AS (
  SELECT employee_id, employee_id, 0 FROM e
  UNION ALL
  SELECT w.start_id, m.employee_id, w.depth + 1
  FROM walk w JOIN e c ON c.employee_id = w.cur JOIN e m ON m.employee_id = c.manager_id
  WHERE w.depth <= (SELECT n FROM n)
)
SELECT start_id AS employee_id,
       CASE WHEN max(depth) > (SELECT n FROM n) THEN NULL ELSE arg_max(cur, depth) END AS top_id,
       CAST(CASE WHEN max(depth) > (SELECT n FROM n) THEN NULL ELSE max(depth) END AS INTEGER) AS depth,
       max(depth) > (SELECT n FROM n) AS looped
FROM walk GROUP BY start_id
"""


def manager_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manager's organisation: direct reports, all staff below, levels of management and the staff's payroll."""
    e = read_once(spark, data_dir, "employees", columns=["employee_id", "manager_id", "salary"])
    return totals_below(e, "employee_id", "manager_id", "salary").select(
        "employee_id", F.col("direct").alias("direct_reports"), F.col("below").alias("staff"), "levels",
        F.col("total").cast("decimal(18,2)").alias("payroll"))


# --------------------------------------------------------------------------- re-keying departments

def department_key_map(departments: DataFrame, name: str = REKEYED_DEPARTMENT_NAME,
                       offset: int = REKEY_OFFSET) -> DataFrame:
    """Old and new keys of the departments named exactly ``name``."""
    return departments.where(F.col("department_name") == name).select(
        F.col("department_id").alias("old_key"), (F.col("department_id") + F.lit(offset)).alias("new_key")
    ).distinct()


def plan_department_rekey(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Departments, employees and job history after the re-key with ON UPDATE CASCADE."""
    dep = read_table(spark, data_dir, "departments")
    key_map = department_key_map(dep)
    return {
        "key_map": key_map,
        "departments": remap_references(dep, "department_id", key_map).drop("_old_ref"),
        "employees": remap_references(read_once(spark, data_dir, "employees"), "department_id", key_map),
        "job_history": remap_references(read_table(spark, data_dir, "job_history").distinct(), "department_id", key_map),
    }


def rekey_report(p: dict[str, DataFrame]) -> DataFrame:
    """Per child table and re-keyed department: the new key and the child rows carried over."""

    def report(table: str) -> DataFrame:
        return (
            p[table].where(F.col("_old_ref").isNotNull())
            .groupBy(F.col("_old_ref").alias("old_department_id"), F.col("department_id").alias("new_department_id"))
            .agg(F.count(F.lit(1)).alias("rows_changed"))
            .select(F.lit(table).alias("table_name"), "old_department_id", "new_department_id", "rows_changed")
        )

    return report("employees").unionByName(report("job_history"))


def write_department_rekey(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write departments, employees and job history with the new keys, and the report."""
    p = plan_department_rekey(spark, data_dir)
    tables = {t: p[t].drop("_old_ref") for t in ("departments", "employees", "job_history")}
    return write_outputs(spark, output_dir, {**tables, "report": rekey_report(p)})


def department_rekey_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table and re-keyed department: the new key and the child rows carried over."""
    out = write_department_rekey(spark, data_dir, scratch_location(spark, "department-rekey"))
    return spark.read.parquet(out["report"])


DEPARTMENT_REKEY_CASCADE_SQL = """
WITH m AS (SELECT DISTINCT department_id AS old_id, department_id + 400000000000 AS new_id
           FROM departments WHERE department_name = 'Legal')
SELECT 'employees' AS table_name, m.old_id AS old_department_id, m.new_id AS new_department_id, count(*) AS rows_changed
FROM (SELECT DISTINCT * FROM employees) e JOIN m ON e.department_id = m.old_id GROUP BY m.old_id, m.new_id
UNION ALL
SELECT 'job_history', m.old_id, m.new_id, count(*)
FROM (SELECT DISTINCT * FROM job_history) h JOIN m ON h.department_id = m.old_id GROUP BY m.old_id, m.new_id
"""


def department_rekey_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department was re-keyed, under ON UPDATE SET NULL, with the old key."""
    key_map = department_key_map(read_table(spark, data_dir, "departments"))
    e = read_once(spark, data_dir, "employees")
    return referencing(e, "department_id", key_map, "old_key").select(
        "employee_id", F.col("department_id").alias("old_department_id")
    )


DEPARTMENT_REKEY_SET_NULL_SQL = """
SELECT employee_id, department_id AS old_department_id FROM (SELECT DISTINCT * FROM employees)
WHERE department_id IN (SELECT department_id FROM departments WHERE department_name = 'Legal')
"""


def plan_department_delete(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Requested department deletes checked against RESTRICT references."""
    dep = read_table(spark, data_dir, "departments")
    requested = dep.where(F.col("department_name") == REKEYED_DEPARTMENT_NAME).select("department_id").distinct()
    emp = referencing(read_once(spark, data_dir, "employees"), "department_id", requested, "department_id")
    hist = referencing(read_table(spark, data_dir, "job_history").distinct(), "department_id", requested, "department_id")
    e_refs = emp.groupBy("department_id").agg(F.count(F.lit(1)).alias("employee_refs"))
    h_refs = hist.groupBy("department_id").agg(F.count(F.lit(1)).alias("history_refs"))
    decision = (
        requested.join(e_refs, "department_id", "left").join(h_refs, "department_id", "left")
        .select(
            "department_id",
            F.coalesce("employee_refs", F.lit(0)).alias("employee_refs"),
            F.coalesce("history_refs", F.lit(0)).alias("history_refs"),
        )
        .withColumn("allowed", (F.col("employee_refs") == 0) & (F.col("history_refs") == 0))
    )
    allowed = decision.where("allowed").select("department_id")
    return {
        "decision": decision,
        "departments": not_referencing(dep, "department_id", allowed, "department_id"),
        "refused": decision.where(~F.col("allowed")),
    }


def write_department_delete(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the decisions, the departments left after the allowed deletes, and the refusals."""
    p = plan_department_delete(spark, data_dir)
    out = write_outputs(spark, output_dir, {"decision": p["decision"]})
    decision = spark.read.parquet(out["decision"])
    allowed = decision.where("allowed").select("department_id")
    dep = read_table(spark, data_dir, "departments")
    out.update(write_outputs(spark, output_dir, {
        "departments": not_referencing(dep, "department_id", allowed, "department_id"),
        "refused": decision.where(~F.col("allowed")),
    }))
    return out


def department_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested department delete: its references and whether RESTRICT allows it, as written."""
    out = write_department_delete(spark, data_dir, scratch_location(spark, "department-delete"))
    return spark.read.parquet(out["decision"])


DEPARTMENT_DELETE_RESTRICT_SQL = """
WITH r AS (SELECT DISTINCT department_id FROM departments WHERE department_name = 'Legal')
SELECT r.department_id,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM employees) e WHERE e.department_id = r.department_id) AS employee_refs,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM job_history) h WHERE h.department_id = r.department_id) AS history_refs,
       (SELECT count(*) FROM employees e WHERE e.department_id = r.department_id) = 0
         AND (SELECT count(*) FROM job_history h WHERE h.department_id = r.department_id) = 0 AS allowed
FROM r
"""


# --------------------------------------------------------------------------- closing departments

def judge_department_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: whether it could be deleted alone, and the rows that this would delete or clear.

    Its staff go with it, and their job history with them; other references to the department or its
    staff are cleared. But a department's manager can't be deleted, so a department whose staff manage
    another one stays, and nothing of it changes.
    """
    dep = read_table(spark, data_dir, "departments")
    emp = read_once(spark, data_dir, "employees", columns=["employee_id", "manager_id", "department_id"])
    staff = emp.where("department_id is not null").select(F.col("employee_id").alias("member"), F.col("department_id").alias("home"))
    hist = read_table(spark, data_dir, "job_history").distinct().join(staff, F.col("employee_id") == F.col("member"), "left")
    elsewhere = ~F.col("home").eqNullSafe(F.col("department_id"))
    # One row for everything that counts for a department, so that a single aggregation judges all.
    found = {
        "requested": dep.select("department_id"),
        "managing": dep.join(staff, F.col("manager_id") == F.col("member")).where(elsewhere).select("home"),
        "employees_deleted": staff.select("home"),
        "history_deleted": hist.select("home"),
        "history_cleared": hist.where(elsewhere).select("department_id"),
        "managers_cleared": emp.join(staff, F.col("manager_id") == F.col("member")).where(elsewhere).select("home"),
    }
    rows = reduce(DataFrame.union, [df.withColumn("what", F.lit(what)) for what, df in found.items()])
    counts = rows.groupBy("department_id").agg(*[F.count(F.when(F.col("what") == what, 1)).alias(what) for what in found])
    allowed = F.col("managing") == 0
    return counts.where("requested > 0").select("department_id", allowed.alias("allowed"), *[
        F.when(allowed, F.col(c)).otherwise(0).alias(c)
        for c in ("employees_deleted", "history_deleted", "history_cleared", "managers_cleared")])


def write_department_closures(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the decisions, the refused requests, and the three tables after all allowed deletes."""
    out = write_outputs(spark, output_dir, {"decision": judge_department_closures(spark, data_dir)})
    decision = spark.read.parquet(out["decision"])
    closed = decision.where("allowed").select("department_id")
    emp = read_once(spark, data_dir, "employees")
    out |= write_outputs(spark, output_dir, {
        "deleted_employees": referencing(emp, "department_id", closed, "department_id").select("employee_id")})
    gone = spark.read.parquet(out["deleted_employees"])
    left = not_referencing(emp, "department_id", closed, "department_id")
    hist = not_referencing(read_table(spark, data_dir, "job_history").distinct(), "employee_id", gone, "employee_id")
    return out | write_outputs(spark, output_dir, {
        "refused": decision.where(~F.col("allowed")),
        "departments": not_referencing(read_table(spark, data_dir, "departments"), "department_id", closed, "department_id"),
        "employees": set_null_where_referencing(left, "manager_id", gone, "employee_id").drop("cleared"),
        "job_history": set_null_where_referencing(hist, "department_id", closed, "department_id").drop("cleared"),
    })


def department_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: whether it may be deleted and what goes with it, as the job writes it."""
    out = write_department_closures(spark, data_dir, scratch_location(spark, "department-closure"))
    return spark.read.parquet(out["decision"])


DEPARTMENT_CLOSURE_SQL = """
WITH e AS (SELECT DISTINCT employee_id, manager_id, department_id FROM employees),
h AS (SELECT DISTINCT j.*, e.department_id AS home FROM job_history j LEFT JOIN e ON e.employee_id = j.employee_id),
m AS (SELECT b.department_id AS home, e.department_id FROM e JOIN e b ON b.employee_id = e.manager_id),
r AS (SELECT e.department_id FROM departments d JOIN e ON e.employee_id = d.manager_id WHERE e.department_id <> d.department_id),
a AS (SELECT department_id, NOT EXISTS (SELECT 1 FROM r WHERE r.department_id = d.department_id) AS allowed FROM departments d)
SELECT department_id, allowed,
       CASE WHEN allowed THEN (SELECT count(*) FROM e WHERE e.department_id = a.department_id) ELSE 0 END AS employees_deleted,
       CASE WHEN allowed THEN (SELECT count(*) FROM h WHERE h.home = a.department_id) ELSE 0 END AS history_deleted,
       CASE WHEN allowed THEN (SELECT count(*) FROM h WHERE h.department_id = a.department_id
                               AND h.home IS DISTINCT FROM h.department_id) ELSE 0 END AS history_cleared,
       CASE WHEN allowed THEN (SELECT count(*) FROM m WHERE m.home = a.department_id
                               AND m.home IS DISTINCT FROM m.department_id) ELSE 0 END AS managers_cleared
FROM a
"""


# --------------------------------------------------------------------------- re-keying employees

def judge_employee_rekey(spark: SparkSession, data_dir: str, offset: int = REKEY_OFFSET) -> DataFrame:
    """Per employee: the rows that reference its key, and the key it has after asking for one ``offset`` higher.

    References restrict: a referenced employee keeps its key, and so does one whose new key is taken.
    """
    keys = read_once(spark, data_dir, "employees", columns=["employee_id", "manager_id"])

    def references(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(column).alias("employee_id")).agg(F.count(F.lit(1)).alias(name))

    counted = {
        "employee_refs": references(keys, "manager_id", "employee_refs"),
        "department_refs": references(read_table(spark, data_dir, "departments").distinct(), "manager_id", "department_refs"),
        "history_refs": references(read_table(spark, data_dir, "job_history").distinct(), "employee_id", "history_refs"),
    }
    judged = keys.select("employee_id")
    for refs in counted.values():
        judged = judged.join(refs, "employee_id", "left")
    taken = keys.select((F.col("employee_id") - offset).alias("employee_id"), F.lit(True).alias("_taken"))
    judged = judged.join(taken, "employee_id", "left").fillna(0, list(counted))
    free = F.col("_taken").isNull()
    return judged.withColumn("allowed", reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counted], free)).select(
        "employee_id", *counted, "allowed",
        F.when(F.col("allowed"), F.col("employee_id") + offset).otherwise(F.col("employee_id")).alias("new_employee_id"))


def write_employee_rekey(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the decisions, the refused requests, and the employees with the allowed new keys."""
    out = write_outputs(spark, output_dir, {"decision": judge_employee_rekey(spark, data_dir)})
    decision = spark.read.parquet(out["decision"])
    e = read_once(spark, data_dir, "employees")
    moved = e.join(decision.select("employee_id", "new_employee_id"), "employee_id").select(
        F.col("new_employee_id").alias("employee_id"), *e.columns[1:])
    return out | write_outputs(spark, output_dir, {"refused": decision.where(~F.col("allowed")), "employees": moved})


def employee_rekey_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: its references, whether RESTRICT allows the new key, and the key afterwards, as written."""
    out = write_employee_rekey(spark, data_dir, scratch_location(spark, "employee-rekey"))
    return spark.read.parquet(out["decision"])


EMPLOYEE_REKEY_RESTRICT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
m AS (SELECT manager_id AS k, count(*) AS n FROM e GROUP BY k),
d AS (SELECT manager_id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM departments) GROUP BY k),
h AS (SELECT employee_id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM job_history) GROUP BY k),
j AS (SELECT e.employee_id, coalesce(m.n, 0) AS employee_refs, coalesce(d.n, 0) AS department_refs,
             coalesce(h.n, 0) AS history_refs, e.employee_id + 400000000000 IN (SELECT employee_id FROM e) AS taken
      FROM e LEFT JOIN m ON m.k = e.employee_id LEFT JOIN d ON d.k = e.employee_id LEFT JOIN h ON h.k = e.employee_id),
a AS (SELECT *, employee_refs + department_refs + history_refs = 0 AND NOT taken AS allowed FROM j)
SELECT employee_id, employee_refs, department_refs, history_refs, allowed,
       CASE WHEN allowed THEN employee_id + 400000000000 ELSE employee_id END AS new_employee_id
FROM a
"""
