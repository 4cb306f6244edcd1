"""Settle transfer requests as they arrive on a stream, balances kept as checkpointed state.

Requests are de-duplicated by ``transfer_id`` (a replay after a restart is never
settled twice), classified against the accounts (a stream-static join that also carries
each account's opening balance and ledger), and grouped by the sender's ledger into
``applyInPandasWithState``. The opening balances are the stream's initial state: the
first start stores them beside the checkpoint, and every restart reads them from there,
whatever has become of the accounts table since. The state of a ledger is the balance of
every account of it that a request has named. Within a micro-batch requests are settled
in ``(received_at, transfer_id)`` order. The source must deliver its files in the order
of ``received_at``; a request that comes late is settled when it arrives. Outcomes are
appended to a parquet table by the exactly-once file sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from relata.session import scratch_location, ship_package
from relata.sources.tables import SCHEMAS, read_table, stream_path

OUTCOME_SCHEMA = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("from_balance_after", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("ibans", T.ArrayType(T.StringType())),
    T.StructField("balances", T.ArrayType(T.LongType())),
])


#: Groups that requests without a known sender are dealt to; they need no balances.
UNKNOWN_SENDER_GROUPS = 64


def transfer_stream(spark: SparkSession, source: str, files_per_batch: int | None = 16) -> DataFrame:
    """Transfer requests from the parquet files of ``source``, at most ``files_per_batch`` in a micro-batch.

    Without a limit, all files that are there come at once and their order doesn't matter.
    """
    reader = spark.readStream.schema(SCHEMAS["transfers"]).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def opening_accounts(accounts: DataFrame, checkpoint_dir: str) -> DataFrame:
    """The accounts as they were when the stream of ``checkpoint_dir`` first started, stored there by that start."""
    spark, folder = accounts.sparkSession, f"{checkpoint_dir.rstrip('/')}-opening-accounts"
    # A start that broke off while writing left a folder without _SUCCESS, which is passed over.
    complete = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    files = complete.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.globStatus(complete):
        accounts.select("iban", "ledger_id", "balance").write.parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.parquet(files.globStatus(complete)[0].getPath().getParent().toString())


def _classified(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    a_from = accounts.select(F.col("iban").alias("from_iban"), F.col("ledger_id").alias("ledger_id"),
                             F.col("balance").cast("long").alias("from_opening"))
    a_to = accounts.select(F.col("iban").alias("to_iban"), F.col("ledger_id").alias("_lt"),
                           F.col("balance").cast("long").alias("to_opening"))
    j = requests.dropDuplicates(["transfer_id"]).join(a_from, "from_iban", "left").join(a_to, "to_iban", "left")
    reason = (
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("bad_amount"))
        .when(F.col("ledger_id").isNull() | F.col("_lt").isNull(), F.lit("unknown_account"))
        .when(F.col("from_iban") == F.col("to_iban"), F.lit("same_account"))
        .when(F.col("ledger_id") != F.col("_lt"), F.lit("cross_ledger"))
    )
    part = F.when(F.col("ledger_id").isNull(), F.pmod(F.xxhash64("transfer_id"), F.lit(UNKNOWN_SENDER_GROUPS))).otherwise(0)
    return j.select("ledger_id", part.alias("part"), "transfer_id", "received_at", "from_iban", "to_iban",
                    F.col("amount").cast("long").alias("amount"), "from_opening", "to_opening", reason.alias("reason"))


def clean(value: Any) -> Any:
    """A pandas value as a Python one: missing values as ``None``, whole numbers as integers."""
    if value is None or pd.isna(value):
        return None
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value.item() if hasattr(value, "item") else value


def _settle_group(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "transfer_id"])
    if key[0] is None:
        yield pd.DataFrame({"transfer_id": pdf["transfer_id"], "accepted": False, "reason": pdf["reason"],
                            "from_balance_after": None})
        return
    bal: dict[str, Any] = {}
    if state.exists:
        ibans, balances = state.get
        bal = dict(zip(ibans, balances))
    out = []
    for r in pdf.to_dict("records"):
        r = {k: clean(v) for k, v in r.items()}
        sender, receiver, amount, reason = r["from_iban"], r["to_iban"], r["amount"], r["reason"]
        bal.setdefault(sender, r["from_opening"])
        if reason is None:
            bal.setdefault(receiver, r["to_opening"])
            if bal[sender] >= amount:
                bal[sender] -= amount
                bal[receiver] += amount
            else:
                reason = "insufficient_funds"
        out.append((r["transfer_id"], reason is None, reason, bal[sender]))
    state.update((list(bal.keys()), [int(v) for v in bal.values()]))
    yield pd.DataFrame(out, columns=OUTCOME_SCHEMA.fieldNames())


def settlement_stream(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """The stream of settlement outcomes for a stream of transfer requests."""
    ship_package(requests.sparkSession)
    return _classified(accounts, requests).groupBy("ledger_id", "part").applyInPandasWithState(
        _settle_group, OUTCOME_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_transfer_stream(accounts: DataFrame, requests: DataFrame, output_dir: str, checkpoint_dir: str,
                        available_now: bool = True):
    """Start settling ``requests``; a stream that ``checkpoint_dir`` knows goes on where it stopped."""
    accounts = opening_accounts(accounts, checkpoint_dir)
    writer = (
        settlement_stream(accounts, requests).writeStream.format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def transfer_settlement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer request read from the stream: accepted or the refusal reason, and the sender's balance after it."""
    out = scratch_location(spark, "transfer-stream")
    # The files of a stored table are in no order, so they make one micro-batch.
    requests = transfer_stream(spark, stream_path(data_dir, "transfers"), files_per_batch=None)
    q = run_transfer_stream(read_table(spark, data_dir, "accounts"), requests, f"{out}/outcomes", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/outcomes")
