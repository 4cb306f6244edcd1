"""Totals over everyone below a manager, against a walk up from each employee."""

from __future__ import annotations

import random

import pytest

from relata.operators.hierarchy import totals_below
from relata.plans import referential
from tests.conftest import data_dirs
from tests.replay import snapshot


def _organisations(people: dict[int, tuple]) -> dict[int, tuple]:
    """(direct, staff, levels, payroll) by manager, of (manager, salary) by employee."""
    found: dict[int, list] = {}
    for k, (up, salary) in people.items():
        links, seen = 1, {k}
        while up in people and up not in seen:
            found.setdefault(up, []).append((links, salary))
            seen.add(up)
            up, links = people[up][0], links + 1
    return {m: (sum(n == 1 for n, _ in below), len(below), max(n for n, _ in below),
                sum(s for _, s in below if s is not None) if any(s is not None for _, s in below) else None)
            for m, below in found.items()}


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_manager_organisations(spark, folder):
    path = data_dirs()[folder]
    got = {r[0]: tuple(r[1:]) for r in referential.manager_organisations(spark, path).collect()}
    assert got == _organisations({k: (r["manager_id"], r["salary"]) for k, r in snapshot(path).items()})


@pytest.mark.parametrize("seed", range(3))
def test_loops_and_long_chains(spark, seed):
    # Made-up staff: a chain of 70, a loop of 9 with branches, people who manage themselves, random managers.
    pick = random.Random(seed)
    ups = {k: k - 1 for k in range(1, 70)} | {100 + k: 100 + (k + 1) % 9 for k in range(9)}
    ups |= {200: 200, 201: 201, 202: 201, 203: None, 204: 999}
    ups |= {300 + k: pick.choice([104, 107, 300 + pick.randrange(40), 300 + pick.randrange(40)]) for k in range(40)}
    people = {k: (up, pick.choice([None, 5, -7, 100])) for k, up in ups.items()}
    nodes = spark.createDataFrame([(k, *v) for k, v in people.items()], "k long, up long, pay int")
    got = {r[0]: tuple(r[1:]) for r in totals_below(nodes, "k", "up", "pay").collect()}
    assert got == _organisations(people)
