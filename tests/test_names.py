"""Names compared without accents and case, against plain Python over the same rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from relata.functions.text import fold_text, with_folded
from relata.plans import names
from tests.conftest import data_dirs
from tests.replay import rows, snapshot


def _folded(text: str) -> str:
    out = ""
    for c in unicodedata.normalize("NFD", "".join("s" if c in "ßẞ" else c for c in text)):
        out += "" if unicodedata.category(c) == "Mn" else c.upper()
    while out.endswith(" "):
        out = out[:-1]
    return out


def test_folding(spark):
    # Made-up spellings: composed and decomposed accents, letters of their own, spaces, ligatures.
    cases = {"Müße ": "MUSE", "MüSSE": "MUSSE", "ẞ": "S", "øłœ": "ØŁŒ", " Ana\t": " ANA\t", "ﬁn": "FIN", "İi": "II", "": "",
             "  ": "", "Å": "A", "plain  ": "PLAIN", "é ́ ": "E", "́": ""}
    df = spark.createDataFrame([(t,) for t in [*cases, None]], "t string")
    got = {r.t: r.f for r in with_folded(df, {"f": "t"}).collect()}
    assert got == cases | {None: None}
    assert {t: fold_text(t) for t in cases} == cases


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_collisions(spark, folder):
    path = data_dirs()[folder]
    want = defaultdict(Counter)
    for table, columns in names.NAME_COLUMNS.items():
        for r in snapshot(path).values() if table == "employees" else rows(path, table):
            for c in columns:
                if r[c] is not None:
                    want[table, c, _folded(r[c])][r[c]] += 1
    got = sorted(map(tuple, names.name_collisions(spark, path).collect()))
    assert got == sorted((*k, len(v), sum(v.values())) for k, v in want.items() if len(v) > 1)
    assert got


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_rehires(spark, scratch, folder):
    path = data_dirs()[folder]
    staff = defaultdict(list)
    for r in snapshot(path).values():
        if r["first_name"] is not None and r["last_name"] is not None:
            staff[_folded(r["first_name"]), _folded(r["last_name"])].append(r)
    hires = {r["hire_no"]: r for r in rows(path, "new_hires")}
    want = sorted(
        (h["hire_no"], e["employee_id"], (h["given_name"], h["family_name"]) == (e["first_name"], e["last_name"]))
        for h in hires.values() if h["given_name"] is not None and h["family_name"] is not None
        for e in staff[_folded(h["given_name"]), _folded(h["family_name"])])
    out = names.write_rehire_matches(spark, path, f"{scratch}/out")
    assert sorted(map(tuple, spark.read.parquet(out["matches"]).collect())) == want
    left = spark.read.parquet(out["unmatched"])
    matched = {w[0] for w in want}
    assert {r.hire_no: r.asDict() for r in left.collect()} == {k: h for k, h in hires.items() if k not in matched}
