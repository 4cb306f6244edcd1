"""Bank jobs: settling transfer requests in order, closing balances, and the unchecked-posting audit.

A transfer is settled only if the sender's balance covers it at the moment it is
processed, so whether it succeeds depends on every earlier transfer of the accounts
involved. Accounts settle together in ledgers that transfers may not cross; the
refusals that need no balance (bad amount, unknown account, same account, crossing
ledgers) are decided set-based, and each ledger's transfers are then settled in
``(received_at, transfer_id)`` order by an ordered fold whose state is that ledger's
balances. Ledgers settle in parallel; the money in each ledger is conserved.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from relata.operators.fold import Row, fold_by_key
from relata.operators.referential import cascade_through_self_reference, not_referencing
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import read_once, read_table

ORDER = ["received_at", "transfer_id"]

SETTLE_SCHEMA = T.StructType([
    T.StructField("row_type", T.StringType()),
    T.StructField("transfer_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("from_balance_after", T.LongType()),
    T.StructField("ledger_id", T.LongType()),
    T.StructField("idx", T.LongType()),
    T.StructField("closing_balance", T.LongType()),
    T.StructField("sent", T.LongType()),
    T.StructField("received", T.LongType()),
])


def index_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts (once per iban) with ``idx``, a dense number 0, 1, ... within their ledger.

    The ordered fold then keeps a ledger's balances in typed arrays indexed by ``idx``
    (24 bytes per account) and the shuffled transfers carry integers, not IBAN text.
    """
    w = Window.partitionBy("ledger_id").orderBy("iban")
    return accounts.dropDuplicates(["iban"]).withColumn("idx", (F.row_number().over(w) - 1).cast("long"))


def classify_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Transfers (once each) with the refusal reason that needs no balance, the sender's ledger and
    the two accounts' indices (see :func:`index_accounts`).

    Reasons, first that applies: ``bad_amount``, ``unknown_account``, ``same_account``,
    ``cross_ledger``; NULL leaves the decision to the balance check.
    """
    # Copies agree on every column: a narrow distinct stays a hash aggregation.
    t = transfers.select("transfer_id", "from_iban", "to_iban", "amount", "received_at").distinct()
    a_from = accounts.select(F.col("iban").alias("from_iban"), F.col("ledger_id").alias("_lf"),
                             F.col("idx").alias("from_idx"))
    a_to = accounts.select(F.col("iban").alias("to_iban"), F.col("ledger_id").alias("_lt"), F.col("idx").alias("to_idx"))
    j = t.join(a_from, "from_iban", "left").join(a_to, "to_iban", "left")
    reason = (
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("bad_amount"))
        .when(F.col("_lf").isNull() | F.col("_lt").isNull(), F.lit("unknown_account"))
        .when(F.col("from_iban") == F.col("to_iban"), F.lit("same_account"))
        .when(F.col("_lf") != F.col("_lt"), F.lit("cross_ledger"))
    )
    return j.select("transfer_id", "from_idx", "to_idx", "amount", "received_at",
                    F.col("_lf").alias("ledger_id"), reason.alias("reason"))


def _settle_start(_ledger: Any) -> dict[str, Any]:
    return {"balance": array("q"), "sent": array("q"), "received": array("q")}


def _settle_step(st: dict[str, Any], r: Row) -> list[Row]:
    bal = st["balance"]
    if r["_event"] == 0:
        # Opening balances arrive first, in index order.
        bal.append(r["amount"])
        st["sent"].append(0)
        st["received"].append(0)
        return []
    sender, receiver, amount, reason = r["from_idx"], r["to_idx"], r["amount"], r["reason"]
    if reason is None:
        if bal[sender] >= amount:
            bal[sender] -= amount
            bal[receiver] += amount
            st["sent"][sender] += 1
            st["received"][receiver] += 1
        else:
            reason = "insufficient_funds"
    return [{"row_type": "transfer", "transfer_id": r["transfer_id"], "accepted": reason is None, "reason": reason,
             "from_balance_after": bal[sender]}]


def _settle_finish(ledger: Any, st: dict[str, Any]) -> Iterator[Row]:
    for i, closing in enumerate(st["balance"]):
        yield {"row_type": "account", "ledger_id": ledger, "idx": i, "closing_balance": closing,
               "sent": st["sent"][i], "received": st["received"][i]}


def settle(accounts: DataFrame, transfers: DataFrame) -> dict[str, DataFrame]:
    """Settle ``transfers`` against ``accounts``: per-transfer outcomes and per-account closing figures."""
    indexed = index_accounts(accounts)
    c = classify_transfers(indexed, transfers)
    opening = indexed.select(
        "ledger_id", F.lit(0).alias("_event"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("long").alias("transfer_id"), F.col("idx").alias("from_idx"),
        F.lit(None).cast("long").alias("to_idx"), F.col("balance").cast("long").alias("amount"),
        F.lit(None).cast("string").alias("reason"),
    )
    known_sender = c.where(F.col("ledger_id").isNotNull()).select(
        "ledger_id", F.lit(1).alias("_event"), "received_at", "transfer_id", "from_idx", "to_idx",
        F.col("amount").cast("long").alias("amount"), "reason",
    )
    folded = fold_by_key(opening.unionByName(known_sender), "ledger_id", ["_event", *ORDER, "from_idx"],
                         SETTLE_SCHEMA, _settle_start, _settle_step, _settle_finish)
    # Requests from unknown senders need no balance: refused outright, no sender balance.
    unknown_sender = c.where(F.col("ledger_id").isNull()).select(
        F.lit("transfer").alias("row_type"), "transfer_id", F.lit(False).alias("accepted"), "reason",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in SETTLE_SCHEMA.fields[4:]],
    )
    replay = folded.unionByName(unknown_sender)
    return {"replay": replay, "accounts": indexed,
            "outcomes": outcomes_of(replay), "balances": balances_of(replay, indexed)}


def outcomes_of(replay: DataFrame) -> DataFrame:
    return replay.where(F.col("row_type") == "transfer").select(
        "transfer_id", "accepted", "reason", "from_balance_after")


def balances_of(folded: DataFrame, indexed: DataFrame) -> DataFrame:
    """Closing figures per account, the indices mapped back to IBANs."""
    closing = folded.where(F.col("row_type") == "account").select(
        "ledger_id", "idx", "closing_balance", "sent", "received")
    return closing.join(indexed.select("ledger_id", "idx", "iban", F.col("balance").cast("long").alias("opening_balance")),
                        ["ledger_id", "idx"]).select(
        "iban", "ledger_id", "opening_balance", "closing_balance", "sent", "received")


def run_settlement(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: settle the transfer requests of ``input_dir``; write every outcome, the closing
    account balances and the refused transfers with their reasons.

    The ordered replay is written once; the outputs are read from it.
    """
    s = settle(read_table(spark, input_dir, "accounts"), read_table(spark, input_dir, "transfers"))
    out = write_outputs(spark, output_dir, {"replay": s["replay"]})
    replayed = spark.read.parquet(out["replay"])
    outcomes = outcomes_of(replayed)
    out.update(write_outputs(spark, output_dir, {
        "outcomes": outcomes,
        # The account index is a deterministic numbering, recomputed rather than stored.
        "balances": balances_of(replayed, index_accounts(read_table(spark, input_dir, "accounts"))),
        "refused": outcomes.where(~F.col("accepted")),
    }))
    return out


def transfer_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer request: accepted or the refusal reason, and the sender's balance after it."""
    out = run_settlement(spark, data_dir, scratch_location(spark, "settlement"))
    return spark.read.parquet(out["outcomes"])


# The ordered settlement as a recursive walk per ledger carrying a map of balances;
# the statements below finish it in different ways.
SETTLEMENT_WALK_SQL = """
WITH RECURSIVE
a AS (SELECT * FROM accounts),
t AS (SELECT DISTINCT transfer_id, from_iban, to_iban, amount, received_at FROM transfers),
k AS (SELECT t.*, af.ledger_id AS lf,
             CASE WHEN t.amount IS NULL OR t.amount <= 0 THEN 'bad_amount'
                  WHEN af.iban IS NULL OR ato.iban IS NULL THEN 'unknown_account'
                  WHEN t.from_iban = t.to_iban THEN 'same_account'
                  WHEN af.ledger_id <> ato.ledger_id THEN 'cross_ledger' END AS pre
      FROM t LEFT JOIN a af ON af.iban = t.from_iban LEFT JOIN a ato ON ato.iban = t.to_iban),
q AS (SELECT *, row_number() OVER (PARTITION BY lf ORDER BY received_at, transfer_id) AS rn FROM k WHERE lf IS NOT NULL),
m AS (SELECT ledger_id, MAP(list(iban), list(CAST(balance AS BIGINT))) AS bal FROM a GROUP BY ledger_id),
walk(ledger_id, rn, bal, transfer_id, accepted, reason, from_balance_after) AS (
  SELECT ledger_id, 0, bal, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT)
  FROM m
  UNION ALL
  SELECT ledger_id, rn, new_bal, transfer_id, reason IS NULL, reason, new_bal[from_iban]
  FROM (SELECT w.ledger_id, q.rn, q.transfer_id, q.from_iban,
               CASE WHEN q.pre IS NOT NULL THEN q.pre
                    WHEN w.bal[q.from_iban] >= q.amount THEN NULL ELSE 'insufficient_funds' END AS reason,
               CASE WHEN q.pre IS NULL AND w.bal[q.from_iban] >= q.amount
                    THEN map_concat(w.bal, MAP([q.from_iban], [w.bal[q.from_iban] - q.amount]),
                                    MAP([q.to_iban], [w.bal[q.to_iban] + q.amount]))
                    ELSE w.bal END AS new_bal
        FROM walk w JOIN q ON q.lf = w.ledger_id AND q.rn = w.rn + 1) step
)"""

TRANSFER_SETTLEMENT_SQL = SETTLEMENT_WALK_SQL + """
SELECT transfer_id, accepted, reason, from_balance_after FROM walk WHERE rn > 0
UNION ALL
SELECT transfer_id, false, pre, CAST(NULL AS BIGINT) FROM k WHERE lf IS NULL
"""

ACCOUNT_FINAL_BALANCES_SQL = SETTLEMENT_WALK_SQL + """,
fin AS (SELECT ledger_id, bal FROM walk QUALIFY rn = max(rn) OVER (PARTITION BY ledger_id)),
closing AS (SELECT unnest(map_keys(bal)) AS iban, unnest(map_values(bal)) AS closing_balance FROM fin),
moved AS (SELECT t.from_iban, t.to_iban FROM t JOIN walk w ON w.transfer_id = t.transfer_id
          WHERE w.rn > 0 AND w.accepted)
SELECT a.iban, a.ledger_id, CAST(a.balance AS BIGINT) AS opening_balance, c.closing_balance,
       (SELECT count(*) FROM moved WHERE moved.from_iban = a.iban) AS sent,
       (SELECT count(*) FROM moved WHERE moved.to_iban = a.iban) AS received
FROM a JOIN closing c ON c.iban = a.iban
"""

TRANSFER_REFUSAL_SUMMARY_SQL = f"""
WITH o AS ({TRANSFER_SETTLEMENT_SQL}),
t AS (SELECT DISTINCT transfer_id, amount FROM transfers)
SELECT o.reason, count(*) AS transfers, sum(CAST(t.amount AS BIGINT)) AS amount
FROM o JOIN t ON o.transfer_id = t.transfer_id WHERE NOT o.accepted GROUP BY o.reason
"""


def account_final_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: opening and closing balance and the accepted transfers sent and received."""
    out = run_settlement(spark, data_dir, scratch_location(spark, "settlement"))
    return spark.read.parquet(out["balances"])


def balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that would go below zero if every valid transfer were posted without a balance check.

    Each posting debits the sender and credits the receiver in ``(received_at,
    transfer_id)`` order. The running balance is a two-level prefix sum, so one busy
    account is not one task: postings are cut into hourly blocks per account, a running
    sum runs inside each block, and a window over the per-block totals (one row per
    account and hour) gives each block its opening offset.
    """
    accounts = read_table(spark, data_dir, "accounts").select("iban", F.col("balance").cast("long").alias("opening"))
    t = read_once(spark, data_dir, "transfers",
                  where=(F.col("amount") > 0) & (F.col("from_iban") != F.col("to_iban")),
                  columns=["transfer_id", "from_iban", "to_iban", "amount", "received_at"])
    known = accounts.select(F.col("iban").alias("_k"))
    t = t.join(known, F.col("from_iban") == F.col("_k"), "left_semi").join(known, F.col("to_iban") == F.col("_k"), "left_semi")
    block = F.date_trunc("hour", F.col("received_at")).alias("_block")
    postings = t.select(F.col("from_iban").alias("iban"), (-F.col("amount")).cast("long").alias("delta"), *ORDER, block
                        ).unionByName(
        t.select(F.col("to_iban").alias("iban"), F.col("amount").cast("long").alias("delta"), *ORDER, block))
    inside = Window.partitionBy("iban", "_block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = postings.withColumn("_run", F.sum("delta").over(inside))
    blocks = running.groupBy("iban", "_block").agg(F.sum("delta").alias("_block_total"))
    before = Window.partitionBy("iban").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.join(accounts, "iban").select(
        "iban", "_block", (F.col("opening") + F.coalesce(F.sum("_block_total").over(before), F.lit(0))).alias("_offset"))
    balances = running.join(offsets, ["iban", "_block"]).withColumn("balance", F.col("_offset") + F.col("_run"))
    per_account = balances.groupBy("iban").agg(
        F.min("balance").alias("_low"),
        F.min_by("received_at", F.when(F.col("balance") < 0, F.struct(*ORDER))).alias("_first"),
        F.sum("delta").alias("_total"),
    )
    j = accounts.join(per_account, "iban", "left")
    lowest = F.least(F.col("opening"), F.coalesce(F.col("_low"), F.col("opening")))
    first = F.when(F.col("opening") < 0, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_first"))
    return j.where(lowest < 0).select(
        "iban", lowest.alias("lowest_balance"), first.alias("first_overdraft_at"),
        (F.col("opening") + F.coalesce(F.col("_total"), F.lit(0))).alias("closing_balance"),
    )


BALANCE_AUDIT_SQL = """
WITH a AS (SELECT iban, CAST(balance AS BIGINT) AS opening FROM accounts),
t AS (SELECT DISTINCT * FROM transfers WHERE amount > 0 AND from_iban <> to_iban
        AND from_iban IN (SELECT iban FROM a) AND to_iban IN (SELECT iban FROM a)),
p AS (SELECT from_iban AS iban, -CAST(amount AS BIGINT) AS delta, received_at, transfer_id FROM t
      UNION ALL SELECT to_iban, CAST(amount AS BIGINT), received_at, transfer_id FROM t),
r AS (SELECT p.*, a.opening + sum(delta) OVER (PARTITION BY p.iban ORDER BY received_at, transfer_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
      FROM p JOIN a ON a.iban = p.iban),
s AS (SELECT iban, min(bal) AS low, sum(delta) AS total,
             arg_min(received_at, (received_at, transfer_id)) FILTER (WHERE bal < 0) AS first_neg
      FROM r GROUP BY iban)
SELECT a.iban, least(a.opening, coalesce(s.low, a.opening)) AS lowest_balance,
       CASE WHEN a.opening < 0 THEN NULL ELSE s.first_neg END AS first_overdraft_at,
       a.opening + coalesce(s.total, 0) AS closing_balance
FROM a LEFT JOIN s ON a.iban = s.iban
WHERE least(a.opening, coalesce(s.low, a.opening)) < 0
"""


def transfer_refusal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused transfer requests and their total amount per refusal reason."""
    t = read_once(spark, data_dir, "transfers").select("transfer_id", "amount")
    refused = transfer_settlement(spark, data_dir).where(~F.col("accepted")).join(t, "transfer_id")
    return refused.groupBy("reason").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum(F.col("amount").cast("long")).alias("amount"))


def ledger_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day balance of every account on each day it moved money, after settlement.

    Accepted transfers are netted per account and day (a partial aggregation), then a
    running sum over each account's days -- a window over a handful of rows per account
    -- turns the opening balance into closing positions.
    """
    accepted = transfer_settlement(spark, data_dir).where("accepted").select("transfer_id")
    t = read_once(spark, data_dir, "transfers",
                  columns=["transfer_id", "from_iban", "to_iban", "amount", "received_at"])
    moved = t.join(accepted, "transfer_id")
    day = F.to_date(F.col("received_at")).alias("day")
    legs = moved.select(F.col("from_iban").alias("iban"), (-F.col("amount")).cast("long").alias("delta"), day).unionByName(
        moved.select(F.col("to_iban").alias("iban"), F.col("amount").cast("long").alias("delta"), day))
    daily = legs.groupBy("iban", "day").agg(F.sum("delta").alias("net"), F.count(F.lit(1)).alias("postings"))
    accounts = read_table(spark, data_dir, "accounts").select("iban", "ledger_id", F.col("balance").cast("long").alias("_open"))
    w = Window.partitionBy("iban").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.join(accounts, "iban").select(
        "iban", "ledger_id", "day", "net", "postings", (F.col("_open") + F.sum("net").over(w)).alias("closing_balance"))


LEDGER_DAILY_POSITIONS_SQL = SETTLEMENT_WALK_SQL + """,
moved AS (SELECT t.* FROM t JOIN walk w ON w.transfer_id = t.transfer_id WHERE w.rn > 0 AND w.accepted),
legs AS (SELECT from_iban AS iban, -CAST(amount AS BIGINT) AS delta, CAST(received_at AS DATE) AS day FROM moved
         UNION ALL SELECT to_iban, CAST(amount AS BIGINT), CAST(received_at AS DATE) FROM moved),
daily AS (SELECT iban, day, sum(delta) AS net, count(*) AS postings FROM legs GROUP BY iban, day)
SELECT d.iban, a.ledger_id, d.day, d.net, d.postings,
       CAST(a.balance AS BIGINT) + sum(d.net) OVER (PARTITION BY d.iban ORDER BY d.day) AS closing_balance
FROM daily d JOIN a ON a.iban = d.iban
"""


# --------------------------------------------------------------------------- bookings

def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance is not their past balance plus the bookings since, or that have no past balance."""
    past = read_table(spark, data_dir, "past_balances").select("iban", F.col("balance").cast("long").alias("_past"), "taken_at")
    booked = read_once(spark, data_dir, "bookings", columns=["booking_id", "iban", "amount", "booked_at"])
    since = booked.join(past, "iban").where(F.col("booked_at") >= F.col("taken_at")).groupBy("iban").agg(
        F.sum("amount").alias("_since"))
    accounts = read_table(spark, data_dir, "accounts").select("iban", F.col("balance").cast("long").alias("balance"))
    expected = F.col("_past") + F.coalesce("_since", F.lit(0))
    return (
        accounts.join(past.drop("taken_at"), "iban", "left").join(since, "iban", "left")
        .select("iban", "balance", expected.alias("expected_balance"), (F.col("balance") - expected).alias("difference"))
        .where(F.col("difference").isNull() | (F.col("difference") != 0))
    )


BALANCE_RECONCILIATION_SQL = """
WITH b AS (SELECT DISTINCT booking_id, iban, amount, booked_at FROM bookings)
SELECT a.iban, a.balance, x.expected AS expected_balance, a.balance - x.expected AS difference
FROM accounts a LEFT JOIN (
  SELECT p.iban, any_value(p.balance) + coalesce(sum(b.amount), 0) AS expected
  FROM past_balances p LEFT JOIN b ON b.iban = p.iban AND b.booked_at >= p.taken_at GROUP BY p.iban
) x ON x.iban = a.iban
WHERE a.balance IS DISTINCT FROM x.expected
"""


def dependent_bookings(bookings: DataFrame, seeds: DataFrame) -> DataFrame:
    """``seeds`` and every booking that names one of them as parent, directly or through others, with its depth.

    The reference has two parts, (ledger_id, parent_no) to (ledger_id, entry_no). Bookings that
    share an entry number stand for one parent, which is gone as soon as one of them is.
    """
    entry = lambda number: F.when(F.col("ledger_id").isNotNull() & F.col(number).isNotNull(), F.struct(
        "ledger_id", F.col(number).alias("entry_no")))
    refs = bookings.select("booking_id", "ledger_id", "entry_no", entry("entry_no").alias("_entry"), entry("parent_no").alias("_parent"))
    first = seeds.select(entry("entry_no").alias("_entry"))
    gone = cascade_through_self_reference(
        refs.where(F.col("_entry").isNotNull()), "_entry", "_parent", first.where(F.col("_entry").isNotNull()))
    below = refs.join(gone.select(F.col("_entry").alias("_parent"), (F.col("depth") + 1).alias("depth")), "_parent")
    both = below.select("booking_id", "ledger_id", "entry_no", "depth").unionByName(
        seeds.select("booking_id", "ledger_id", "entry_no", F.lit(0).alias("depth")))
    return both.groupBy("booking_id", "ledger_id", "entry_no").agg(F.min("depth").alias("depth"))


def write_booking_delete(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the bookings deleted with those of unknown accounts, then the surviving ones."""
    b = read_once(spark, data_dir, "bookings")
    seeds = not_referencing(b, "iban", read_table(spark, data_dir, "accounts"), "iban")
    out = write_outputs(spark, output_dir, {"deleted": dependent_bookings(b, seeds)})
    gone = spark.read.parquet(out["deleted"])
    return out | write_outputs(spark, output_dir, {"bookings": not_referencing(b, "booking_id", gone, "booking_id")})


def booking_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of unknown accounts and all that depend on them, as deleted by the job."""
    out = write_booking_delete(spark, data_dir, scratch_location(spark, "booking-delete"))
    return spark.read.parquet(out["deleted"])


BOOKING_DELETE_CASCADE_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT booking_id, ledger_id, entry_no, parent_no, iban FROM bookings),
r AS (
  SELECT booking_id, ledger_id, entry_no, 0 AS depth, [booking_id] AS path FROM b WHERE iban NOT IN (SELECT iban FROM accounts)
  UNION ALL
  SELECT c.booking_id, c.ledger_id, c.entry_no, r.depth + 1, list_append(r.path, c.booking_id)
  FROM b c JOIN r ON c.ledger_id = r.ledger_id AND c.parent_no = r.entry_no
  WHERE NOT list_contains(r.path, c.booking_id)
)
SELECT booking_id, ledger_id, entry_no, min(depth) AS depth FROM r GROUP BY ALL
"""
