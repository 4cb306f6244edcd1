"""Loading new hires: the job against its SQL statement, and each rule on built rows."""

from __future__ import annotations

import pytest

from relata.plans import hiring
from relata.sources.tables import SCHEMAS
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_matches_sql(spark, folder):
    path = data_dirs()[folder]
    assert_same_rows(hiring.new_hire_load(spark, path), duckdb_over(path), hiring.NEW_HIRE_LOAD_SQL)


def test_appends_to_the_employee_table(spark, scratch):
    path = data_dirs()["odd"]
    out = hiring.write_new_hires(spark, path, f"{scratch}/out")
    count = lambda name: spark.read.parquet(out[name]).count()
    before = spark.read.parquet(f"{path}/employees.parquet").distinct().count()
    assert spark.read.parquet(out["employees"]).schema == SCHEMAS["employees"]
    assert count("employees") == before + count("loaded") and count("judged") == count("loaded") + count("refused")


def test_rules(spark):
    hires = [
        (1, "Ana", "Li", None, None, "DEV", None, None, None),
        (2, None, None, None, "1" * 21, None, 0, 7, 7),
        (3, "é" * 20, "é" * 25, None, "1" * 20, "DEV", 1, 1, 10),
        (4, "é" * 21, "é" * 26, None, None, "dev", -1, 1, 10),
    ]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = hiring.judge_hires(
        frame(hires, "hire_no long, given_name string, family_name string, mail string, phone string, job string, pay int, boss_id long, unit_id long"),
        frame([(1,)], "employee_id long"), frame([(10,), (10,)], "department_id long"), frame([("DEV",)], "job_id string"))
    assert {r.hire_no: r.broken_rules for r in got.collect()} == {
        1: [], 3: [],
        2: ["last_name_missing", "job_missing", "salary_not_positive", "manager_unknown", "department_unknown", "phone_number_too_long"],
        4: ["job_unknown", "salary_not_positive", "first_name_too_long", "last_name_too_long"],
    }
