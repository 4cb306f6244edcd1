"""The repaired load: against its SQL statement, and on made-up rows with a result worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from relata.plans import repair
from relata.sources.tables import SCHEMAS
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_matches_sql(spark, folder):
    path = data_dirs()[folder]
    assert_same_rows(repair.hr_repaired_load(spark, path), duckdb_over(path), repair.HR_REPAIRED_LOAD_SQL)


def test_refuses_to_clear_a_required_column():
    repair.check_clearable(repair.REQUIRED, repair.CLEARED)
    with pytest.raises(ValueError, match="job_history.employee_id"):
        repair.check_clearable(repair.REQUIRED, {"job_history": ("employee_id", "department_id")})


def test_repairs(spark, scratch):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    person = lambda key, job, pay, boss, unit: (key, None, "x", "x", None, early, job, pay and Decimal(pay), None, boss, unit)
    rows = {
        "job_titles": [("J", "x", None)], "locations": [(5,)],
        "departments": [(1, "a", 12, 5), (2, "b", 10, 6), (3, "c", None, None)],
        # 11 is paid nothing and 12 has an unknown job, so their reports lose their manager.
        "employees": [person(10, "J", None, 11, 1), person(11, "J", "0", None, 1), person(12, "j", "1", None, 1),
                      person(13, "J", "1", 10, 9), person(13, "J", "1", 10, 9)],
        "job_history": [(10, early, late, "J", 9), (10, late, early, "J", 1), (11, early, late, "J", 1),
                        (13, early, late, "J", 1), (13, early, late, "J", 2), (13, late, late + (late - early), "J", None)],
    }
    for name, values in rows.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([r + (None,) * (len(schema) - len(r)) for r in values], schema).write.parquet(
            f"{scratch}/in/{name}.parquet")
    out = repair.write_repaired_tables(spark, f"{scratch}/in", f"{scratch}/out")
    first, second = "2020-01-01 00:00:00", "2021-01-01 00:00:00"
    assert {tuple(r) for r in spark.read.parquet(out["report"]).collect()} == {
        ("employees", "11", "*", 1), ("employees", "12", "*", 1), ("employees", "10", "manager_id", 1),
        ("employees", "13", "department_id", 1), ("departments", "1", "manager_id", 1), ("departments", "2", "location_id", 1),
        ("job_history", f"10|{first}", "department_id", 1), ("job_history", f"10|{second}", "*", 1),
        ("job_history", f"11|{first}", "*", 1), ("job_history", f"13|{first}", "*", 2)}
    left = spark.read.parquet(out["employees"])
    assert left.schema == SCHEMAS["employees"]
    assert sorted((r.employee_id, r.manager_id, r.department_id) for r in left.collect()) == [(10, None, 1), (13, 10, None)]
    rejected = {(r.employee_id, r.start_date): r.broken_rules for r in spark.read.parquet(out["rejected_job_history"]).collect()}
    assert rejected == {(10, late): ["dates_not_in_order"], (11, early): ["employee_unknown"], (13, early): ["key_repeated"]}
