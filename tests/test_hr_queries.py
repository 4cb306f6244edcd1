"""HR queries against their SQL statements on every test table folder."""

from __future__ import annotations

import pytest

from relata.plans import hr
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (hr.salary_overview, hr.SALARY_OVERVIEW_SQL),
    (hr.department_salary_range, hr.DEPARTMENT_SALARY_RANGE_SQL),
    (hr.departments_over_n, hr.DEPARTMENTS_OVER_N_SQL),
    (hr.departments_below_average_max, hr.DEPARTMENTS_BELOW_AVERAGE_MAX_SQL),
    (hr.department_headcount, hr.DEPARTMENT_HEADCOUNT_SQL),
    (hr.department_top_salary, hr.DEPARTMENT_TOP_SALARY_SQL),
    (hr.department_sole_top_salary, hr.DEPARTMENT_SOLE_TOP_SALARY_SQL),
    (hr.lowest_paid_employee, hr.LOWEST_PAID_EMPLOYEE_SQL),
    (hr.employees_never_managers, hr.EMPLOYEES_NEVER_MANAGERS_SQL),
    (hr.hire_years_union, hr.HIRE_YEARS_UNION_SQL),
    (hr.employee_lookup, hr.EMPLOYEE_LOOKUP_SQL),
    (hr.employees_by_first_name, hr.EMPLOYEES_BY_FIRST_NAME_SQL),
    (hr.distinct_job_departments, hr.DISTINCT_JOB_DEPARTMENTS_SQL),
    (hr.employees_departments_inner, hr.EMPLOYEES_DEPARTMENTS_INNER_SQL),
    (hr.employees_departments_natural, hr.EMPLOYEES_DEPARTMENTS_NATURAL_SQL),
    (hr.employees_departments_using, hr.EMPLOYEES_DEPARTMENTS_USING_SQL),
    (hr.employee_department_location, hr.EMPLOYEE_DEPARTMENT_LOCATION_SQL),
    (hr.departments_with_manager, hr.DEPARTMENTS_WITH_MANAGER_SQL),
    (hr.departments_with_manager_union, hr.DEPARTMENTS_WITH_MANAGER_UNION_SQL),
    (hr.departments_employees_natural_full, hr.DEPARTMENTS_EMPLOYEES_NATURAL_FULL_SQL),
    (hr.hr_full_join_nesting, hr.HR_FULL_JOIN_NESTING_SQL),
    (hr.employee_details, hr.EMPLOYEE_DETAILS_SQL),
]


@pytest.mark.parametrize("folder", sorted(data_dirs()))
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_dirs()[folder]
    assert_same_rows(query(spark, path), duckdb_over(path), sql)
