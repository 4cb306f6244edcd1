"""A plain-Python replay of the HR change feed: the brute-force statement of the ordered jobs."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

MONTHS = {m: i + 1 for i, m in enumerate(
    ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"])}
IMAGE = ("first_name", "last_name", "email", "phone_number", "hire_date", "job_id", "salary", "manager_id",
         "department_id")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{2})-([A-Za-z]{3})-([0-9]{4})", text.strip())
    if not m or m.group(2).upper() not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(3)), MONTHS[m.group(2).upper()], int(m.group(1)))
    except ValueError:
        return None


def snapshot(data_dir: str) -> dict[int, dict]:
    return {r["employee_id"]: r for r in rows(data_dir, "employees")}


def committed(data_dir: str, at=None) -> list[dict]:
    seen = {}
    for r in rows(data_dir, "employee_changes"):
        if r["committed_at"] is None or (at is not None and r["committed_at"] > at):
            continue
        seen[r["change_id"]] = dict(r, hire_date=parse_date(r["hire_date"]))
    return sorted(seen.values(), key=lambda r: r["change_id"])


def replay(data_dir: str, at=None, raises=True) -> dict[int, dict]:
    return applied({k: dict(v) for k, v in snapshot(data_dir).items()}, committed(data_dir, at), raises)


def applied(state: dict[int, dict], changes: list[dict], raises=True) -> dict[int, dict]:
    """``state`` after ``changes``, one after another."""
    for c in changes:
        k, kind, row = c["employee_id"], c["kind"], state.get(c["employee_id"])
        if kind in ("insert", "update"):
            image = {f: c[f] for f in IMAGE}
            if row is None:
                state[k] = {"employee_id": k, **image, "commission_pct": None, "version": 0}
            else:
                row.update(image)
                row["version"] = None if row["version"] is None else row["version"] + 1
        elif kind == "delete":
            state.pop(k, None)
        elif kind == "raise" and raises and row is not None:
            if row["salary"] is not None and c["amount"] is not None:
                row["salary"] += c["amount"]
                row["version"] = None if row["version"] is None else row["version"] + 1
    return state


def history(opening: dict[int, dict], changes: list[dict]) -> list[tuple]:
    """Every employee's periods: (valid_from, valid_to, row), each found by a replay up to its first commit."""
    out, by_employee = [], {k: [] for k in opening}
    for c in changes:
        by_employee.setdefault(c["employee_id"], []).append(c)
    for k, own in by_employee.items():
        periods = [(None, opening.get(k))]
        for t in sorted({c["committed_at"] for c in own}):
            start = {k: dict(opening[k])} if k in opening else {}
            row = applied(start, [c for c in own if c["committed_at"] <= t]).get(k)
            if row != periods[-1][1]:
                periods.append((t, row))
        ends = [t for t, _ in periods[1:]] + [None]
        out += [(t, end, row) for (t, row), end in zip(periods, ends) if row is not None]
    return out


def versioned(data_dir: str) -> dict[int, tuple]:
    state = {k: dict(v) for k, v in snapshot(data_dir).items()}
    out = {}
    for c in committed(data_dir):
        k, kind, row = c["employee_id"], c["kind"], state.get(c["employee_id"])
        met = row["version"] if row else None
        if kind == "insert":
            if row:
                outcome = "conflict"
            else:
                outcome = "applied"
                state[k] = {"employee_id": k, **{f: c[f] for f in IMAGE}, "commission_pct": None, "version": 0}
        elif row is None:
            outcome = "missing"
        elif met is None or c["base_version"] is None or met != c["base_version"]:
            outcome = "conflict"
        else:
            outcome = "applied"
            if kind == "update":
                row.update({f: c[f] for f in IMAGE})
                row["version"] = met + 1
            elif kind == "raise":
                if row["salary"] is not None and c["amount"] is not None:
                    row["salary"] += c["amount"]
                row["version"] = met + 1
            else:
                del state[k]
        out[c["change_id"]] = (k, kind, outcome, met)
    return out


def allowed(salary, amount) -> bool:
    if salary is None or amount is None or amount < 0:
        return False
    s, a = int(salary), int(amount)
    if s == 0:
        return False
    return int(a * 100 / s) < 10


def raise_apply(data_dir: str) -> dict[int, tuple]:
    salary = {k: v["salary"] for k, v in snapshot(data_dir).items()}
    out = {}
    for c in committed(data_dir):
        if c["kind"] != "raise":
            continue
        k = c["employee_id"]
        if k not in salary:
            out[c["change_id"]] = (k, None, c["amount"], False, None)
            continue
        before = salary[k]
        ok = allowed(before, c["amount"])
        if ok:
            salary[k] = before + c["amount"]
        out[c["change_id"]] = (k, before, c["amount"], ok, salary[k])
    return out


def versioned_batches(data_dir: str) -> tuple[dict[int, tuple], dict[int, dict]]:
    """Transactions one after another: (changes, first failure) of each, and the employees after the last."""
    state = {k: dict(v) for k, v in snapshot(data_dir).items()}
    batches: dict[int, list] = {}
    for c in committed(data_dir):
        batches.setdefault(c["batch_id"], []).append(c)
    out = {}
    for batch in sorted(batches):
        begun = {c["employee_id"]: state.get(c["employee_id"]) for c in batches[batch]}
        now, inserted, failed = {k: v and dict(v) for k, v in begun.items()}, set(), None
        for c in batches[batch]:
            k, row = c["employee_id"], now[c["employee_id"]]
            if (row is not None) if c["kind"] == "insert" else (row is None or k not in inserted and (
                    c["base_version"] is None or begun[k]["version"] != c["base_version"])):
                failed = c["change_id"]
                break
            if c["kind"] == "insert":
                now[k] = {"employee_id": k, **{f: c[f] for f in IMAGE}, "commission_pct": None, "version": 0}
                inserted.add(k)
            elif c["kind"] == "delete":
                now[k] = None
                inserted.discard(k)
            else:
                if c["kind"] == "update":
                    row.update({f: c[f] for f in IMAGE})
                elif row["salary"] is not None and c["amount"] is not None:
                    row["salary"] += c["amount"]
                row["version"] += 1
        if failed is None:
            state.update(now)
        out[batch] = (len(batches[batch]), failed)
    return out, {k: v for k, v in state.items() if v is not None}


def payroll_history(data_dir: str, first: int, last: int) -> dict[tuple, tuple]:
    """Head count and payroll per department and month number, month by month from a replay up to its end."""
    positions, pay = {}, {}
    for r in rows(data_dir, "job_history"):
        positions.setdefault(r["employee_id"], []).append(r)
    for r in rows(data_dir, "pay_history"):
        pay.setdefault(r["employee_id"], []).append(r)
    out: dict[tuple, tuple] = {}
    opening, start = snapshot(data_dir), min(c["committed_at"] for c in committed(data_dir))
    for number in range(first, last + 1):
        t = dt.datetime((number + 1) // 12, (number + 1) % 12 + 1, 1)
        for k, row in (replay(data_dir, t) if t >= start else opening).items():
            held = [(p["start_date"], p["end_date"], p["department_id"] is not None, p["department_id"] or 0)
                    for p in positions.get(k, []) if p["start_date"] < t <= p["end_date"]]
            if held:
                department = max(held)[3] if max(held)[2] else None
            else:
                department = row["department_id"] if row["hire_date"] is not None and row["hire_date"] < t else None
            if department is None:
                continue
            salary = row["salary"]
            if number < 2026 * 12:
                paid = [(p["valid_from"], p["pay_id"], p["salary"]) for p in pay.get(k, []) if p["valid_from"] < t]
                salary = max(paid, key=lambda p: p[:2])[2] if paid else None
            staff, total = out.get((department, number), (0, None))
            out[department, number] = staff + 1, total if salary is None else (total or 0) + salary
    return out
