"""Constraint checks against their SQL statements, and planted violations on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.operators.constraints import failing_checks, orphans, primary_key_violations
from relata.plans import integrity as ig
from relata.sources.tables import SCHEMAS
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (ig.check_primary_keys, ig.CHECK_PRIMARY_KEYS_SQL),
    (ig.check_unique_email, ig.CHECK_UNIQUE_EMAIL_SQL),
    (ig.email_duplicates_ignoring_case, ig.EMAIL_DUPLICATES_IGNORING_CASE_SQL),
    (ig.check_row_rules, ig.CHECK_ROW_RULES_SQL),
    (ig.check_domain, ig.CHECK_DOMAIN_SQL),
    (ig.check_foreign_keys, ig.CHECK_FOREIGN_KEYS_SQL),
    (ig.hr_constraint_violations, ig.HR_CONSTRAINT_VIOLATIONS_SQL),
    (ig.employees_validated_load, ig.EMPLOYEES_VALIDATED_LOAD_SQL),
    (ig.check_required_fields, ig.CHECK_REQUIRED_FIELDS_SQL),
    (ig.hr_violation_summary, ig.HR_VIOLATION_SUMMARY_SQL),
    (ig.salary_band_violations, ig.SALARY_BAND_VIOLATIONS_SQL),
    (ig.job_history_overlaps, ig.JOB_HISTORY_OVERLAPS_SQL),
]


@pytest.mark.parametrize("folder", sorted(data_dirs()))
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_dirs()[folder]
    assert_same_rows(query(spark, path), duckdb_over(path), sql)


def test_planted_violations_are_found_and_nothing_else(spark):
    emp = SCHEMAS["employees"]
    t = dt.datetime(2020, 1, 1)
    # Made-up employees for the test: a shared email, a lower-case job code, a zero salary,
    # an unknown manager and a whole-row copy.
    rows = [
        (1, "Ann", "Lee", "a@x", None, t, "ENG_DEV", Decimal("10.00"), None, None, 10, 0),
        (2, "Bob", "Lee", "a@x", None, t, "eng_dev", Decimal("0.00"), None, 1, 10, 0),
        (3, "Cy", "Po", "c@x", None, t, "ENG_DEV", None, None, 99, None, None),
        (3, "Cy", "Po", "c@x", None, t, "ENG_DEV", None, None, 99, None, None),
    ]
    e = spark.createDataFrame(rows, emp)
    jobs = spark.createDataFrame([("ENG_DEV", "Dev", Decimal(1), None)], SCHEMAS["job_titles"])
    depts = spark.createDataFrame([(10, "Eng", None, None)], SCHEMAS["departments"])
    flagged = {r.employee_id: sorted(r.broken_rules) for r in ig.flag_employee_rules(e, jobs, depts).collect()}
    assert flagged == {
        1: ["email_unique"],
        2: ["email_unique", "job_known", "salary_positive"],
        3: ["manager_known"],
    }
    pk = primary_key_violations(e, ["employee_id"]).collect()
    assert [(r.employee_id, r.rows, r.distinct_rows) for r in pk] == [(3, 2, 1)]
    # Only FALSE fails a check; the NULL salary passes.
    bad = failing_checks(e, {"salary_positive": F.col("salary") > 0}).select("employee_id").collect()
    assert [r.employee_id for r in bad] == [2]
    # NULL references are exempt from the foreign key.
    orph = orphans(e, ["department_id"], depts, ["department_id"]).count()
    assert orph == 0
