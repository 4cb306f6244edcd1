"""Physical-plan checks: no products or nested loops where a summary or equi-join answers."""

from __future__ import annotations

import pytest

from relata.operators.relational import or_join
from relata.plans import feed, hr, integrity, social
from tests.conftest import data_dirs

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    hr.lowest_paid_employee, hr.department_sole_top_salary, social.isolated_members, social.friends_of_friends,
    social.same_grade_only, social.like_introducers, social.mutual_likes,
], ids=lambda q: q.__name__)
def test_no_product_or_nested_loop(spark, query):
    plan = _plan(query(spark, data_dirs()["sf0.01"]))
    assert not any(b in plan for b in BANNED), plan


def test_disjunctive_join_is_equi_joins(spark):
    likes = spark.createDataFrame([(1, 2), (3, 4)], "a long, b long")
    people = spark.createDataFrame([(1,), (4,)], "p long")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plan = _plan(or_join(likes, ["a", "b"], people, "p", how))
        assert not any(b in plan for b in BANNED), (how, plan)


@pytest.mark.parametrize("query,pushed", [
    (hr.hire_years_union, "GreaterThanOrEqual(hire_date"), (hr.employees_by_first_name, "EqualTo(first_name"),
    (feed.salary_raise_review, "EqualTo(kind"),
], ids=["hire_date", "first_name", "kind"])
def test_filters_reach_the_scan(spark, query, pushed):
    plan = query(spark, data_dirs()["sf0.01"])._jdf.queryExecution().sparkPlan()
    scans = [str(line) for line in plan.toString().splitlines() if "PushedFilters" in line]
    assert any(pushed in scan.split("PushedFilters")[1] for scan in scans), scans


def test_domain_rules_read_each_table_once(spark):
    plan = integrity.check_domain(spark, data_dirs()["odd"])._jdf.queryExecution().optimizedPlan().toString()
    # Job titles are read once more, as the list of known codes.
    assert plan.count("Relation ") == 5
