"""HR queries: payroll figures, department groupings, quantified comparisons and the join forms.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over the
``employees``, ``departments``, ``job_titles`` and ``locations`` tables of
``data_dir``. Employees are counted once per whole-row copy. Grouped figures are
aggregated per ``department_id`` before the department join, so the join sees one
row per department instead of one per employee.

The ``*_SQL`` constants state the same results in plain SQL over the tables as
views; they are the independent statement the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.relational import (
    left_join_as_union,
    natural_full_join,
    natural_join,
    not_in,
    strict_extreme_summary,
    strictly_beyond_all_others,
    union_distinct,
)
from relata.session import scratch_location
from relata.sources.tables import read_once, read_table


def _employees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_once(spark, data_dir, "employees", columns=["employee_id", *columns] if columns else None)


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _per_department(employees: DataFrame, *aggs) -> DataFrame:
    return employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(*aggs)


# --------------------------------------------------------------------------- payroll figures

def salary_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, average salary (6 decimals, half up), highest id and departments in use."""
    e = _employees(spark, data_dir)
    return e.agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("salary").cast("decimal(12,6)").alias("avg_salary"),
        F.max("employee_id").alias("max_employee_id"),
        F.count_distinct("department_id").alias("departments"),
    )


SALARY_OVERVIEW_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT count(*) AS employees, CAST(round(avg(salary), 6) AS DECIMAL(12,6)) AS avg_salary,
       max(employee_id) AS max_employee_id, count(DISTINCT department_id) AS departments
FROM e
"""


def department_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest salary per exact department name (names shared by departments merge)."""
    per = _per_department(_employees(spark, data_dir), F.min("salary").alias("lo"), F.max("salary").alias("hi"))
    d = _departments(spark, data_dir).select("department_id", "department_name")
    return (
        per.join(d, "department_id")
        .groupBy("department_name")
        .agg(F.min("lo").alias("min_salary"), F.max("hi").alias("max_salary"))
    )


DEPARTMENT_SALARY_RANGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT d.department_name, min(e.salary) AS min_salary, max(e.salary) AS max_salary
FROM e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_name
"""


def departments_over_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Departments with more than ``n`` employees, with that count."""
    per = _per_department(_employees(spark, data_dir), F.count(F.lit(1)).alias("employees"))
    d = _departments(spark, data_dir).select("department_id", "department_name")
    return per.where(F.col("employees") > n).join(d, "department_id").select("department_id", "department_name", "employees")


DEPARTMENTS_OVER_N_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT d.department_id, d.department_name, count(*) AS employees
FROM e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
HAVING count(*) > 20
"""


def departments_below_average_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose highest salary is below the company-wide average salary.

    Compared exactly as ``max * count < sum``, so no rounding of the average can
    move a department across the line. The company total is a scalar subquery.
    """
    e = _employees(spark, data_dir)
    total = e.agg(F.struct(F.sum("salary").alias("sum"), F.count("salary").alias("cnt"))).scalar()
    per = _per_department(e, F.max("salary").alias("max_salary"))
    d = _departments(spark, data_dir).select("department_id", "department_name")
    return (
        per.where(F.col("max_salary") * total["cnt"] < total["sum"])
        .join(d, "department_id")
        .select("department_id", "department_name", "max_salary")
    )


DEPARTMENTS_BELOW_AVERAGE_MAX_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT d.department_id, d.department_name, max(e.salary) AS max_salary
FROM e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
HAVING max(e.salary) * (SELECT count(salary) FROM e) < (SELECT sum(salary) FROM e)
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department with employees: its name (a function of the key), head count and payroll."""
    per = _per_department(
        _employees(spark, data_dir), F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("total_salary")
    )
    d = _departments(spark, data_dir).select("department_id", "department_name")
    return per.join(d, "department_id").select("department_id", "department_name", "headcount", "total_salary")


DEPARTMENT_HEADCOUNT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT d.department_id, d.department_name, count(*) AS headcount,
       CAST(sum(e.salary) AS DECIMAL(18,2)) AS total_salary
FROM e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


# --------------------------------------------------------------------------- correlated and quantified

def department_top_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department with its highest salary (NULL when it has none), highest first."""
    per = _per_department(_employees(spark, data_dir), F.max("salary").alias("max_salary"))
    d = _departments(spark, data_dir).select("department_id", "department_name")
    return d.join(per, "department_id", "left").orderBy(F.desc_nulls_last("max_salary"), "department_id")


DEPARTMENT_TOP_SALARY_SQL = """
WITH highest AS (SELECT department_id, max(salary) AS max_salary FROM employees GROUP BY department_id)
SELECT department_id, department_name, max_salary FROM departments LEFT JOIN highest USING (department_id)
ORDER BY max_salary DESC NULLS LAST
"""


def department_sole_top_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the salary strictly above every other employee's there (``> ALL``).

    NULL when two share the top, when another salary there is NULL, or when the
    department is empty; a sole employee's salary always qualifies, even NULL.
    """
    e = _employees(spark, data_dir).where(F.col("department_id").isNotNull())
    top = strict_extreme_summary(e, ["department_id"], "salary", largest=True)
    d = _departments(spark, data_dir).select("department_id", "department_name")
    return d.join(top, "department_id", "left").select(
        "department_id", "department_name", F.col("_extreme").alias("max_salary")
    )


DEPARTMENT_SOLE_TOP_SALARY_SQL = """
WITH ranked AS (
  SELECT department_id, salary, rank() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS FIRST) AS place
  FROM (SELECT DISTINCT employee_id, department_id, salary FROM employees)
), sole AS (
  SELECT department_id, min(salary) AS max_salary FROM ranked WHERE place = 1 GROUP BY department_id HAVING count(*) = 1
)
SELECT department_id, department_name, max_salary FROM departments LEFT JOIN sole USING (department_id)
"""


def lowest_paid_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee paid less than every other employee (``< ALL``); no row on a tie."""
    e = _employees(spark, data_dir, "salary")
    return strictly_beyond_all_others(e, "salary", largest=False).select("employee_id", "salary")


LOWEST_PAID_EMPLOYEE_SQL = """
SELECT employee_id, salary FROM (
  SELECT employee_id, salary, rank() OVER (ORDER BY salary NULLS FIRST) AS place,
         count(*) OVER (PARTITION BY salary) AS alike, count(*) OVER () AS staff
  FROM (SELECT DISTINCT employee_id, salary FROM employees)
) WHERE place = 1 AND alike = 1 AND (salary IS NOT NULL OR staff = 1)
"""


def employees_never_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose id is ``NOT IN`` the department managers, NULL rule kept."""
    e = _employees(spark, data_dir, "last_name")
    return not_in(e, "employee_id", _departments(spark, data_dir), "manager_id")


EMPLOYEES_NEVER_MANAGERS_SQL = """
SELECT employee_id, last_name FROM (SELECT DISTINCT * FROM employees) e
WHERE employee_id NOT IN (SELECT manager_id FROM departments)
"""


def hire_years_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and hire dates of employees hired in 1996, ``UNION`` those hired in 1997."""
    e = read_table(spark, data_dir, "employees")
    cols = ["first_name", "last_name", "hire_date"]
    return union_distinct(e.where(_in_year("hire_date", 1996)).select(*cols),
                          e.where(_in_year("hire_date", 1997)).select(*cols))


def _in_year(col: str, year: int):
    """``year(col) = year`` as a range, which the parquet scan can use to skip row groups."""
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col(col) >= start) & (F.col(col) < end)


HIRE_YEARS_UNION_SQL = """
SELECT DISTINCT first_name, last_name, hire_date FROM employees
WHERE hire_date >= DATE '1996-01-01' AND hire_date < DATE '1998-01-01'
"""


# --------------------------------------------------------------------------- lookups

def employee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees fetched by a table of keys: everyone who manages a department."""
    keys = _departments(spark, data_dir).select(F.col("manager_id").alias("_k")).where(F.col("_k").isNotNull())
    return (
        _employees(spark, data_dir, "first_name", "last_name", "job_id", "department_id")
        .join(keys, F.col("employee_id") == F.col("_k"), "left_semi")
        .select("employee_id", "first_name", "last_name", "job_id", "department_id")
    )


EMPLOYEE_LOOKUP_SQL = """
SELECT employee_id, first_name, last_name, job_id, department_id
FROM (SELECT DISTINCT * FROM employees) e
WHERE employee_id IN (SELECT manager_id FROM departments WHERE manager_id IS NOT NULL)
"""


def employees_by_first_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Employees with a given first name, bound as a named query parameter.

    Without ``name``, the parameter is the first name of the lowest employee id that
    has one -- a one-row aggregate fetched to the driver.
    """
    e = read_table(spark, data_dir, "employees").select("employee_id", "first_name", "last_name", "email")
    if name is None:
        row = e.where(F.col("first_name").isNotNull()).agg(F.min_by("first_name", "employee_id").alias("n")).first()
        name = row["n"] if row else None
    if name is None:
        return e.limit(0)
    return spark.sql(
        "SELECT DISTINCT employee_id, first_name, last_name, email FROM {e} WHERE first_name = :name",
        args={"name": name},
        e=e,
    )


EMPLOYEES_BY_FIRST_NAME_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT employee_id, first_name, last_name, email FROM e
WHERE first_name = (SELECT first_name FROM e WHERE first_name IS NOT NULL ORDER BY employee_id LIMIT 1)
"""


def distinct_job_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (job, department) combinations held by employees; NULL is a value."""
    return read_table(spark, data_dir, "employees").select("job_id", "department_id").distinct()


DISTINCT_JOB_DEPARTMENTS_SQL = "SELECT DISTINCT job_id, department_id FROM employees"


# --------------------------------------------------------------------------- join forms

def employees_departments_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of employees and departments keeping both key columns."""
    e = _employees(spark, data_dir, "last_name", "manager_id", "department_id").alias("e")
    d = _departments(spark, data_dir).alias("d")
    return e.join(d, F.col("e.department_id") == F.col("d.department_id")).select(
        F.col("e.employee_id"), F.col("e.last_name"), F.col("e.manager_id"), F.col("e.department_id"),
        F.col("d.department_id").alias("dept_department_id"), F.col("d.department_name"),
        F.col("d.manager_id").alias("dept_manager_id"), F.col("d.location_id"),
    )


EMPLOYEES_DEPARTMENTS_INNER_SQL = """
SELECT e.employee_id, e.last_name, e.manager_id, e.department_id, d.department_id AS dept_department_id,
       d.department_name, d.manager_id AS dept_manager_id, d.location_id
FROM (SELECT DISTINCT * FROM employees) e JOIN departments d ON e.department_id = d.department_id
"""


def employees_departments_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural join on all shared names: department_id and manager_id must both match."""
    e = _employees(spark, data_dir, "last_name", "department_id", "manager_id")
    d = _departments(spark, data_dir)
    return natural_join(e, d).select("department_id", "manager_id", "employee_id", "last_name", "department_name", "location_id")


EMPLOYEES_DEPARTMENTS_NATURAL_SQL = """
SELECT department_id, manager_id, employee_id, last_name, department_name, location_id
FROM (SELECT employee_id, last_name, department_id, manager_id FROM (SELECT DISTINCT * FROM employees)) e
NATURAL JOIN departments d
"""


def employees_departments_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on department_id only, key emitted once, both manager columns kept."""
    e = _employees(spark, data_dir, "department_id", "manager_id")
    d = _departments(spark, data_dir).select(
        "department_id", "department_name", F.col("manager_id").alias("dept_manager_id")
    )
    return e.join(d, ["department_id"]).select("department_id", "employee_id", "manager_id", "department_name", "dept_manager_id")


EMPLOYEES_DEPARTMENTS_USING_SQL = """
SELECT department_id, e.employee_id, e.manager_id, d.department_name, d.manager_id AS dept_manager_id
FROM (SELECT DISTINCT * FROM employees) e JOIN departments d USING (department_id)
"""


def employee_department_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department and the department's office."""
    e = _employees(spark, data_dir, "department_id")
    d = _departments(spark, data_dir).select("department_id", "location_id", "department_name")
    loc = read_table(spark, data_dir, "locations").select("location_id", "city", "country_id")
    return e.join(d, "department_id").join(loc, "location_id").select(
        "employee_id", "department_id", "location_id", "department_name", "city", "country_id"
    )


EMPLOYEE_DEPARTMENT_LOCATION_SQL = """
SELECT e.employee_id, e.department_id, d.location_id, d.department_name, l.city, l.country_id
FROM (SELECT DISTINCT * FROM employees) e
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
"""


def departments_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department with its manager's names, NULL when the manager is NULL or unknown."""
    d = _departments(spark, data_dir).select("department_id", "department_name", "manager_id")
    e = _employees(spark, data_dir, "first_name", "last_name")
    return d.join(e, d.manager_id == e.employee_id, "left").select("department_id", "department_name", "first_name", "last_name")


DEPARTMENTS_WITH_MANAGER_SQL = """
SELECT d.department_id, d.department_name, e.first_name, e.last_name
FROM departments d LEFT JOIN (SELECT DISTINCT * FROM employees) e ON d.manager_id = e.employee_id
"""


def departments_with_manager_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department-manager outer join as matches UNION NULL-padded non-matches."""
    d = _departments(spark, data_dir).select("department_name", "manager_id")
    e = _employees(spark, data_dir, "first_name", "last_name")
    return left_join_as_union(
        d, e, d.manager_id == e.employee_id,
        select=[d.department_name, e.first_name, e.last_name],
        padded=[F.col("department_name"), F.lit(None).cast("string").alias("first_name"),
                F.lit(None).cast("string").alias("last_name")],
    )


DEPARTMENTS_WITH_MANAGER_UNION_SQL = """
SELECT d.department_name, e.first_name, e.last_name
FROM departments d JOIN employees e ON d.manager_id = e.employee_id
UNION
SELECT d.department_name, NULL, NULL FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = d.manager_id)
"""


def departments_employees_natural_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural full outer join of departments and employees on department_id and manager_id."""
    d = _departments(spark, data_dir)
    e = _employees(spark, data_dir, "last_name", "department_id", "manager_id")
    return natural_full_join(d, e).select(
        "department_id", "manager_id", "department_name", "location_id", "employee_id", "last_name"
    )


DEPARTMENTS_EMPLOYEES_NATURAL_FULL_SQL = """
SELECT department_id, manager_id, department_name, location_id, employee_id, last_name
FROM departments NATURAL FULL OUTER JOIN
     (SELECT employee_id, last_name, department_id, manager_id FROM (SELECT DISTINCT * FROM employees))
"""


def hr_full_join_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both nestings of locations, departments and employees under natural full joins.

    The shared names are recomputed at each step, so ``(L ⟗ D) ⟗ E`` and
    ``L ⟗ (D ⟗ E)`` differ: natural outer joins are not associative.
    """
    loc = read_table(spark, data_dir, "locations").select("location_id", "city")
    dep = _departments(spark, data_dir).select("department_id", "location_id", "manager_id")
    emp = _employees(spark, data_dir).select("employee_id", "department_id", "manager_id")
    cols = ["location_id", "city", "department_id", "manager_id", "employee_id"]
    left = natural_full_join(natural_full_join(loc, dep), emp).select(F.lit("left").alias("nesting"), *cols)
    right = natural_full_join(loc, natural_full_join(dep, emp)).select(F.lit("right").alias("nesting"), *cols)
    return left.unionByName(right)


HR_FULL_JOIN_NESTING_SQL = """
WITH l AS (SELECT location_id, city FROM locations),
     d AS (SELECT department_id, location_id, manager_id FROM departments),
     e AS (SELECT employee_id, department_id, manager_id FROM (SELECT DISTINCT * FROM employees))
SELECT 'left' AS nesting, location_id, city, department_id, manager_id, employee_id
FROM (l NATURAL FULL OUTER JOIN d) NATURAL FULL OUTER JOIN e
UNION ALL
SELECT 'right', location_id, city, department_id, manager_id, employee_id
FROM l NATURAL FULL OUTER JOIN (d NATURAL FULL OUTER JOIN e)
"""


def details_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee details view: employee, department, job, location, country and region.

    Inner joins, so an employee without a matching department, job or office is
    absent. ``job_titles`` is a fixed code list and is broadcast; the other joins are
    left to adaptive planning, which broadcasts only what it measures to be small.
    """
    e = _employees(spark, data_dir)
    d = _departments(spark, data_dir).select("department_id", "department_name", "location_id")
    j = read_table(spark, data_dir, "job_titles").select("job_id", "job_title")
    loc = read_table(spark, data_dir, "locations").select(
        "location_id", "city", "state_province", "country_id", "country_name", "region_name"
    )
    return (
        e.join(F.broadcast(j), "job_id")
        .join(d, "department_id")
        .join(loc, "location_id")
        .select(
            "employee_id", "job_id", "manager_id", "department_id", "location_id", "country_id", "first_name",
            "last_name", "salary", "commission_pct", "department_name", "job_title", "city", "state_province",
            "country_name", "region_name",
        )
    )


def run_employee_details(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: materialise the details view as a parquet table at ``output_dir``."""
    details_view(spark, input_dir).write.parquet(output_dir)
    return output_dir


def employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee details table (employee, department, job, office, country, region), materialised by the job."""
    return spark.read.parquet(run_employee_details(spark, data_dir, scratch_location(spark, "employee-details")))


EMPLOYEE_DETAILS_SQL = """
SELECT e.employee_id, e.job_id, e.manager_id, e.department_id, d.location_id, l.country_id, e.first_name,
       e.last_name, e.salary, e.commission_pct, d.department_name, j.job_title, l.city, l.state_province,
       l.country_name, l.region_name
FROM (SELECT DISTINCT * FROM employees) e
JOIN departments d ON e.department_id = d.department_id
JOIN job_titles j ON e.job_id = j.job_id
JOIN locations l ON d.location_id = l.location_id
"""
