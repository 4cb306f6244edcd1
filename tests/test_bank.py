"""Bank jobs: settlement against a plain-Python replay, conservation laws, and the audit's SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relata.plans import bank
from relata.sources.tables import SCHEMAS
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over
from tests.replay import rows

FOLDERS = sorted(data_dirs())


def settle_by_hand(data_dir: str):
    accounts = {a["iban"]: a for a in rows(data_dir, "accounts")}
    balance = {k: a["balance"] for k, a in accounts.items()}
    transfers = {t["transfer_id"]: t for t in rows(data_dir, "transfers")}
    out = {}
    for t in sorted(transfers.values(), key=lambda t: (t["received_at"], t["transfer_id"])):
        f, to, amt = t["from_iban"], t["to_iban"], t["amount"]
        if amt is None or amt <= 0:
            reason = "bad_amount"
        elif f not in accounts or to not in accounts:
            reason = "unknown_account"
        elif f == to:
            reason = "same_account"
        elif accounts[f]["ledger_id"] != accounts[to]["ledger_id"]:
            reason = "cross_ledger"
        elif balance[f] < amt:
            reason = "insufficient_funds"
        else:
            reason = None
            balance[f] -= amt
            balance[to] += amt
        out[t["transfer_id"]] = (reason is None, reason, balance.get(f))
    return out, balance


@pytest.mark.parametrize("folder", FOLDERS)
def test_settlement_equals_replay(spark, folder):
    path = data_dirs()[folder]
    want, closing = settle_by_hand(path)
    got = {r.transfer_id: (r.accepted, r.reason, r.from_balance_after)
           for r in bank.transfer_settlement(spark, path).collect()}
    assert got == want
    bal = {r.iban: r.closing_balance for r in bank.account_final_balances(spark, path).collect()}
    assert bal == closing


@pytest.mark.parametrize("folder", FOLDERS)
def test_money_is_conserved_per_ledger(spark, folder):
    b = bank.account_final_balances(spark, data_dirs()[folder])
    bad = b.groupBy("ledger_id").agg((F.sum("opening_balance") - F.sum("closing_balance")).alias("d")).where("d != 0")
    assert bad.count() == 0


def test_transfers_fixture(spark):
    # Made-up accounts for the test.
    accounts = spark.createDataFrame(
        [("A", "Alice", 10, 1, dt.datetime(2026, 1, 1)), ("B", "Bob", 0, 1, dt.datetime(2026, 1, 1))],
        SCHEMAS["accounts"])
    t0 = dt.datetime(2026, 3, 1)
    three = spark.createDataFrame(
        [(i, "A", "B", 5, t0, t0 + dt.timedelta(seconds=i)) for i in (1, 2, 3)], SCHEMAS["transfers"])
    got = [(r.transfer_id, r.accepted, r.from_balance_after)
           for r in bank.settle(accounts, three)["outcomes"].orderBy("transfer_id").collect()]
    assert got == [(1, True, 5), (2, True, 0), (3, False, 0)]
    double = spark.createDataFrame([(i, "A", "B", 10, t0, t0) for i in (1, 2)], SCHEMAS["transfers"])
    bal = {r.iban: r.closing_balance for r in bank.settle(accounts, double)["balances"].collect()}
    assert bal == {"A": 0, "B": 10}


@pytest.mark.parametrize("folder", FOLDERS)
def test_balance_audit_matches_sql(spark, folder):
    path = data_dirs()[folder]
    assert_same_rows(bank.balance_audit(spark, path), duckdb_over(path), bank.BALANCE_AUDIT_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refusal_summary_counts_replay(spark, folder):
    path = data_dirs()[folder]
    want, _ = settle_by_hand(path)
    amounts = {t["transfer_id"]: t["amount"] for t in rows(path, "transfers")}
    per = {}
    for tid, (ok, reason, _) in want.items():
        if not ok:
            n, a = per.get(reason, (0, 0))
            per[reason] = (n + 1, a + (amounts[tid] or 0))
    got = {r.reason: (r.transfers, r.amount or 0) for r in bank.transfer_refusal_summary(spark, path).collect()}
    assert got == per


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_positions_end_at_closing_balances(spark, folder):
    path = data_dirs()[folder]
    pos = bank.ledger_daily_positions(spark, path)
    last = {r.iban: r.closing_balance for r in pos.groupBy("iban").agg(
        F.max_by("closing_balance", "day").alias("closing_balance")).collect()}
    _, closing = settle_by_hand(path)
    assert last and all(closing[iban] == bal for iban, bal in last.items())
    # Money only moves inside a ledger, so each ledger's daily nets sum to zero.
    assert pos.groupBy("ledger_id", "day").agg(F.sum("net").alias("s")).where("s != 0").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", [
    (bank.transfer_settlement, bank.TRANSFER_SETTLEMENT_SQL),
    (bank.account_final_balances, bank.ACCOUNT_FINAL_BALANCES_SQL),
    (bank.transfer_refusal_summary, bank.TRANSFER_REFUSAL_SUMMARY_SQL),
    (bank.ledger_daily_positions, bank.LEDGER_DAILY_POSITIONS_SQL),
], ids=["transfer_settlement", "account_final_balances", "transfer_refusal_summary", "ledger_daily_positions"])
def test_settlement_matches_recursive_sql(spark, folder, query, sql):
    path = data_dirs()[folder]
    assert_same_rows(query(spark, path), duckdb_over(path), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_matches_sql(spark, folder):
    path = data_dirs()[folder]
    assert_same_rows(bank.balance_reconciliation(spark, path), duckdb_over(path), bank.BALANCE_RECONCILIATION_SQL)


def test_bookings_go_with_their_parents(spark):
    # 1 <- 2 <- 3; 4 and 5 name each other; 6 names itself; 7 shares the entry number of 1; 8 has another ledger.
    bookings = [(1, 1, 1, None), (2, 1, 2, 1), (3, 1, 3, 2), (4, 1, 4, 5), (5, 1, 5, 4), (6, 1, 6, 6), (7, 1, 1, None), (8, 2, 2, 1)]
    b = spark.createDataFrame(bookings, "booking_id long, ledger_id long, entry_no long, parent_no long")
    got = {r.booking_id: r.depth for r in bank.dependent_bookings(b, b.where("booking_id in (5, 7)")).collect()}
    assert got == {7: 0, 2: 1, 3: 2, 5: 0, 4: 1}
