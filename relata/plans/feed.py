"""Jobs over the HR change feed: applying it, reading it as of a time, merging with version
checks, accepting whole transactions, comparing snapshots and judging salary raises.

The feed (``employee_changes``) logs inserts, updates, raises and deletes of
employees in ``change_id`` order, grouped into transactions (``batch_id``). A NULL
``committed_at`` marks a rolled-back transaction; rows with one ``change_id`` are
repeated deliveries. Every job first keeps committed changes once each.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions.dates import parse_day_month_year
from relata.functions.payroll import raise_allowed
from relata.operators.changes import (
    apply_upserts,
    assign_sequence_numbers,
    committed,
    compact_changes,
    diff_snapshots,
    overlapping_pairs,
    update_where,
)
from relata.operators.fold import Row, fold_by_key
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import EMPLOYEE_COLUMNS, SCHEMAS, read_once, read_table

# Columns of an employee row image carried by inserts and updates.
IMAGE_COLUMNS = (
    "first_name", "last_name", "email", "phone_number", "hire_date", "job_id", "salary", "manager_id", "department_id",
)
AS_OF = "2026-07-01 00:00:00"
#: Change numbers that one task looks through for an employee.
CHANGES_PER_BLOCK = 1_000_000
READ_ONLY_JOB = "ADM_CHIEF"
EMPLOYEE_SCHEMA = SCHEMAS["employees"]


def feed(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Committed changes (by ``at``), once each, with the image's hire date parsed."""
    c = committed(read_table(spark, data_dir, "employee_changes"), at)
    return c.withColumn("hire_date", parse_day_month_year(F.col("hire_date")))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_once(spark, data_dir, "employees")


# --------------------------------------------------------------------------- whole-row upserts

def updated_snapshot(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot after the inserts, updates and deletes of ``changes`` (raises ignored)."""
    return apply_upserts(
        snap, changes, key="employee_id", seq="change_id", kind="kind", image=IMAGE_COLUMNS,
        kept=("commission_pct",), version="version",
    )


def run_feed_upsert(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Batch job: apply the committed feed of ``input_dir`` to its snapshot and write the new one."""
    updated_snapshot(snapshot(spark, input_dir), feed(spark, input_dir)).write.parquet(output_dir)
    return output_dir


def employee_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee snapshot after the committed feed's whole-row upserts and deletes, as the job writes it."""
    return spark.read.parquet(run_feed_upsert(spark, data_dir, scratch_location(spark, "feed-upsert")))


def employee_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees inserted, updated or deleted between the snapshot and the state after the feed."""
    old = snapshot(spark, data_dir)
    return diff_snapshots(old, updated_snapshot(old, feed(spark, data_dir)), "employee_id")


EMPLOYEE_FEED_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes
           WHERE committed_at IS NOT NULL AND kind IN ('insert', 'update', 'delete')),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(hire_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                     THEN CAST(try_strptime(upper(trim(hire_date)), '%d-%b-%Y') AS TIMESTAMP) END AS hd,
             max(CASE WHEN kind = 'delete' THEN change_id END) OVER (PARTITION BY employee_id) AS last_del,
             row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) AS rn
      FROM c),
w AS (SELECT employee_id, count(*) FILTER (WHERE kind <> 'delete' AND (last_del IS NULL OR change_id > last_del)) AS writes
      FROM p GROUP BY employee_id),
l AS (SELECT p.*, w.writes FROM p JOIN w USING (employee_id) WHERE rn = 1),
s AS (SELECT DISTINCT * FROM employees)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, commission_pct,
       manager_id, department_id, version
FROM s WHERE employee_id NOT IN (SELECT employee_id FROM l)
UNION ALL
SELECT l.employee_id, l.first_name, l.last_name, l.email, l.phone_number, l.hd, l.job_id, l.salary,
       CASE WHEN s.employee_id IS NOT NULL AND l.last_del IS NULL THEN s.commission_pct END,
       l.manager_id, l.department_id,
       CAST(CASE WHEN s.employee_id IS NOT NULL AND l.last_del IS NULL THEN s.version + l.writes
                 ELSE l.writes - 1 END AS SMALLINT)
FROM l LEFT JOIN s ON s.employee_id = l.employee_id
WHERE l.kind <> 'delete'
"""

EMPLOYEE_SNAPSHOT_DIFF_SQL = f"""
WITH old AS (SELECT DISTINCT * FROM employees), new AS ({EMPLOYEE_FEED_UPSERT_SQL})
SELECT coalesce(o.employee_id, n.employee_id) AS employee_id,
       CASE WHEN o.employee_id IS NULL THEN 'inserted' WHEN n.employee_id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM old o FULL OUTER JOIN new n ON o.employee_id = n.employee_id
WHERE o.employee_id IS NULL OR n.employee_id IS NULL
   OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
   OR o.email IS DISTINCT FROM n.email OR o.phone_number IS DISTINCT FROM n.phone_number
   OR o.hire_date IS DISTINCT FROM n.hire_date OR o.job_id IS DISTINCT FROM n.job_id
   OR o.salary IS DISTINCT FROM n.salary OR o.commission_pct IS DISTINCT FROM n.commission_pct
   OR o.manager_id IS DISTINCT FROM n.manager_id OR o.department_id IS DISTINCT FROM n.department_id
   OR o.version IS DISTINCT FROM n.version
"""


def write_unlocked_changes(spark: SparkSession, data_dir: str, output_dir: str, job: str = READ_ONLY_JOB) -> dict[str, str]:
    """Batch job: write the employee table after the feed, where employees of ``job`` keep the row they had.

    Only edits are held back: such employees are still inserted and deleted. ``changes`` lists every
    employee that the feed changes and whether that was saved.
    """
    old = snapshot(spark, data_dir)
    out = write_outputs(spark, output_dir, {"proposed": updated_snapshot(old, feed(spark, data_dir))})
    new = spark.read.parquet(out["proposed"])
    locked = read_once(spark, data_dir, "employees", F.col("job_id") == job)
    held = locked.select("employee_id", F.lit(True).alias("held"))
    changes = diff_snapshots(old, new, "employee_id").join(held, "employee_id", "left").select(
        "employee_id", "change", ((F.col("change") != "updated") | F.col("held").isNull()).alias("saved"))
    saved = new.join(held, "employee_id", "left_anti").unionByName(locked.join(new, "employee_id", "left_semi"))
    return out | write_outputs(spark, output_dir, {"changes": changes, "employees": saved})


def employee_readonly_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees that the feed changes, and whether the change was saved, as the job writes them."""
    return spark.read.parquet(write_unlocked_changes(spark, data_dir, scratch_location(spark, "readonly-save"))["changes"])


EMPLOYEE_READONLY_SAVE_SQL = f"""
SELECT employee_id, change,
       change <> 'updated' OR employee_id NOT IN (SELECT employee_id FROM employees WHERE job_id = 'ADM_CHIEF') AS saved
FROM ({EMPLOYEE_SNAPSHOT_DIFF_SQL}) d
"""


def employee_change_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last committed change per employee and its number of committed changes."""
    c = committed(read_table(spark, data_dir, "employee_changes"))
    return compact_changes(c, "employee_id", "change_id", ["kind", "committed_at"])


EMPLOYEE_CHANGE_COMPACTION_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL)
SELECT employee_id, max(change_id) AS change_id, arg_max(kind, change_id) AS kind,
       arg_max(committed_at, change_id) AS committed_at, count(*) AS changes
FROM c GROUP BY employee_id
"""


# --------------------------------------------------------------------------- ordered replays

def _events(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows (ordered first) and changes as one event table keyed by employee."""
    s = snap.select(
        "employee_id", F.lit(-1).cast("long").alias("change_id"), F.lit("snapshot").alias("kind"),
        F.lit(None).cast("smallint").alias("base_version"), *IMAGE_COLUMNS, "commission_pct", "version",
        F.lit(None).cast("decimal(8,2)").alias("amount"),
    )
    c = changes.select(
        "employee_id", "change_id", "kind", "base_version", *IMAGE_COLUMNS,
        F.lit(None).cast("decimal(2,2)").alias("commission_pct"), F.lit(None).cast("smallint").alias("version"),
        "amount",
    )
    return s.unionByName(c)


def _split_touched(snap: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    ids = changes.select("employee_id").distinct()
    return snap.join(ids, "employee_id", "left_semi"), snap.join(ids, "employee_id", "left_anti")


def _image(r: Row) -> dict[str, Any]:
    return {c: r[c] for c in IMAGE_COLUMNS}


def _start(_key: Any) -> dict[str, Any]:
    return {"row": None}


def _effective_raises(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """Per employee with raises: ``raised``, the amounts since its row was last written whole, and
    ``applied``, how many raises took effect since it was last deleted.

    A raise takes effect if the salary is known at that time, which the whole-row change before it
    tells, or the snapshot if there is none. That change is looked up within blocks of change numbers
    and carried from block to block, so an employee with very many changes is spread over tasks.
    """
    c = changes.select(
        "employee_id", "change_id", "kind", "amount", F.expr(f"change_id div {CHANGES_PER_BLOCK}").alias("block"),
        F.when(F.col("kind") != "raise", (F.col("kind") != "delete") & F.col("salary").isNotNull()).alias("paid"))
    written = F.when(F.col("kind") != "raise", F.col("change_id"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = c.groupBy("employee_id", "block").agg(F.max_by("paid", written).alias("paid"))
    carried = blocks.select("employee_id", "block", F.last("paid", ignorenulls=True).over(
        earlier.partitionBy("employee_id").orderBy("block")).alias("carried"))
    before = F.last("paid", ignorenulls=True).over(earlier.partitionBy("employee_id", "block").orderBy("change_id"))
    raises = c.join(carried, ["employee_id", "block"]).withColumn("known", F.coalesce(before, "carried")).where(
        (F.col("kind") == "raise") & F.col("amount").isNotNull())
    ends = c.groupBy("employee_id").agg(
        F.max(written).alias("written"), F.max(F.when(F.col("kind") == "delete", F.col("change_id"))).alias("deleted"))
    counts = raises.join(ends, "employee_id").groupBy("employee_id").agg(
        F.sum(F.when(F.col("written").isNull() | (F.col("change_id") > F.col("written")), F.col("amount"))).alias("raised"),
        F.count(F.when(F.col("known") & (F.col("deleted").isNull() | (F.col("change_id") > F.col("deleted"))), 1)).alias("later"),
        F.count(F.when(F.col("known").isNull() & F.col("deleted").isNull(), 1)).alias("first"))
    paid = snap.where("salary is not null").select("employee_id", F.lit(1).alias("paid"))
    return counts.join(paid, "employee_id", "left").select(
        "employee_id", "raised", (F.col("later") + F.col("first") * F.coalesce("paid", F.lit(0))).alias("applied"))


def replay(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """The employee table after applying ``changes`` in ``change_id`` order, raises included."""
    after = updated_snapshot(snap, changes).join(_effective_raises(snap, changes), "employee_id", "left")
    new = {"salary": F.col("salary") + F.coalesce("raised", F.lit(0)), "version": F.col("version") + F.coalesce("applied", F.lit(0))}
    return after.select(*[new.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in EMPLOYEE_SCHEMA])


def employees_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """The employee table a reader sees at ``at``: only changes committed by then count."""
    return replay(snapshot(spark, data_dir), feed(spark, data_dir, at)).select(
        "employee_id", "last_name", "salary", "department_id", "version"
    )


def salary_average_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """Head count and average salary as committed at ``at`` -- never a dirty read."""
    return employees_as_of(spark, data_dir, at).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("with_salary"),
        F.avg("salary").cast("decimal(14,6)").alias("avg_salary"),
    )


EMPLOYEES_AS_OF_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes
           WHERE committed_at IS NOT NULL AND committed_at <= TIMESTAMP '2026-07-01 00:00:00'),
s AS (SELECT DISTINCT * FROM employees),
e AS (SELECT c.*, s.employee_id IS NOT NULL AS in_snap, s.salary AS snap_salary,
             max(CASE WHEN kind = 'delete' THEN change_id END) OVER (PARTITION BY c.employee_id) AS last_del,
             last_value(CASE WHEN kind IN ('insert', 'update') THEN c.salary IS NOT NULL END IGNORE NULLS)
               OVER (PARTITION BY c.employee_id ORDER BY change_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upsert_salary_known
      FROM c LEFT JOIN s ON s.employee_id = c.employee_id),
life AS (SELECT employee_id, any_value(in_snap) AS in_snap, max(last_del) AS last_del,
                min(CASE WHEN kind IN ('insert', 'update') AND (last_del IS NULL OR change_id > last_del)
                         THEN change_id END) AS created
         FROM e GROUP BY employee_id),
r AS (SELECT e.employee_id,
             count(*) FILTER (WHERE kind IN ('insert', 'update') AND (e.last_del IS NULL OR change_id > e.last_del)) AS writes,
             count(*) FILTER (WHERE kind = 'raise' AND amount IS NOT NULL
                              AND ((life.in_snap AND life.last_del IS NULL)
                                   OR (life.created IS NOT NULL AND change_id > life.created))
                              AND coalesce(upsert_salary_known,
                                           CASE WHEN life.in_snap AND life.last_del IS NULL THEN snap_salary IS NOT NULL END,
                                           false)) AS applied
      FROM e JOIN life USING (employee_id) GROUP BY e.employee_id),
lastev AS (SELECT * FROM e WHERE kind <> 'raise'
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1),
tail AS (SELECT e.employee_id, sum(e.amount) AS raised
         FROM e LEFT JOIN lastev l USING (employee_id)
         WHERE e.kind = 'raise' AND e.amount IS NOT NULL AND (l.change_id IS NULL OR e.change_id > l.change_id)
         GROUP BY e.employee_id),
ids AS (SELECT employee_id FROM s UNION SELECT employee_id FROM c),
fin AS (
  SELECT i.employee_id,
         CASE WHEN l.employee_id IS NOT NULL THEN l.kind <> 'delete' ELSE s.employee_id IS NOT NULL END AS present,
         CASE WHEN l.employee_id IS NOT NULL THEN l.last_name ELSE s.last_name END AS last_name,
         CASE WHEN l.employee_id IS NOT NULL THEN l.salary ELSE s.salary END AS base_salary,
         CASE WHEN l.employee_id IS NOT NULL THEN l.department_id ELSE s.department_id END AS department_id,
         s.employee_id IS NOT NULL AND lf.last_del IS NULL AS lived_through, s.version AS snap_version,
         coalesce(r.writes, 0) AS writes, coalesce(r.applied, 0) AS applied, coalesce(t.raised, 0) AS raised
  FROM ids i LEFT JOIN lastev l USING (employee_id) LEFT JOIN s USING (employee_id)
  LEFT JOIN life lf USING (employee_id) LEFT JOIN r USING (employee_id) LEFT JOIN tail t USING (employee_id))
SELECT employee_id, last_name, CAST(base_salary + raised AS DECIMAL(8,2)) AS salary, department_id,
       CAST(CASE WHEN lived_through THEN snap_version + writes + applied ELSE writes - 1 + applied END AS SMALLINT) AS version
FROM fin WHERE present
"""

SALARY_AVERAGE_AS_OF_SQL = f"""
SELECT count(*) AS employees, count(salary) AS with_salary,
       CAST(round(avg(salary), 6) AS DECIMAL(14,6)) AS avg_salary
FROM ({EMPLOYEES_AS_OF_SQL}) a
"""


VERSIONED_SCHEMA = T.StructType(
    [
        T.StructField("row_type", T.StringType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("current_version", T.ShortType()),
    ]
    + list(EMPLOYEE_SCHEMA.fields)
)


def _versioned_step(st: dict[str, Any], r: Row) -> list[Row]:
    """Apply a change only if the version it read is still current (optimistic locking)."""
    kind, row = r["kind"], st["row"]
    if kind == "snapshot":
        st["row"] = {c: r[c] for c in EMPLOYEE_COLUMNS}
        return []
    met = row["version"] if row is not None else None
    if kind == "insert":
        if row is not None:
            outcome = "conflict"
        else:
            outcome = "applied"
            st["row"] = {"employee_id": r["employee_id"], **_image(r), "commission_pct": None, "version": 0}
    elif row is None:
        outcome = "missing"
    elif met is None or r["base_version"] is None or met != r["base_version"]:
        outcome = "conflict"
    else:
        outcome = "applied"
        if kind == "update":
            row.update(_image(r))
            row["version"] = met + 1
        elif kind == "raise":
            if row["salary"] is not None and r["amount"] is not None:
                row["salary"] = row["salary"] + r["amount"]
            row["version"] = met + 1
        elif kind == "delete":
            st["row"] = None
        else:
            outcome = "conflict"
    return [{"row_type": "change", "change_id": r["change_id"], "kind": kind, "outcome": outcome,
             "current_version": met, "employee_id": r["employee_id"]}]


def _versioned_finish(_key: Any, st: dict[str, Any]) -> list[Row]:
    return [{"row_type": "state", **st["row"]}] if st["row"] is not None else []


def plan_versioned_merge(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ordered replay under version checks, and the employees no change touches."""
    snap, changes = snapshot(spark, data_dir), feed(spark, data_dir)
    touched, untouched = _split_touched(snap, changes)
    folded = fold_by_key(_events(touched, changes), "employee_id", ["change_id"], VERSIONED_SCHEMA,
                         _start, _versioned_step, _versioned_finish)
    return {"replay": folded, "untouched": untouched}


def run_versioned_merge(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write every change's outcome, the merged employee table and the changes not applied.

    The replay is written once; the three outputs are read from it.
    """
    p = plan_versioned_merge(spark, input_dir)
    out = write_outputs(spark, output_dir, {"replay": p["replay"]})
    replayed = spark.read.parquet(out["replay"])
    outcomes = replayed.where(F.col("row_type") == "change").select(
        "change_id", "employee_id", "kind", "outcome", "current_version")
    out.update(write_outputs(spark, output_dir, {
        "outcomes": outcomes,
        "conflicts": outcomes.where(F.col("outcome") != "applied"),
        "employees": replayed.where(F.col("row_type") == "state").select(*EMPLOYEE_COLUMNS).unionByName(p["untouched"]),
    }))
    return out


def employee_versioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed change: applied, conflict or missing, and the version it met, as written by the job."""
    out = run_versioned_merge(spark, data_dir, scratch_location(spark, "versioned-merge"))
    return spark.read.parquet(out["outcomes"])


EMPLOYEE_VERSIONED_MERGE_SQL = """
WITH RECURSIVE
s AS (SELECT DISTINCT employee_id, version FROM employees),
c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL),
n AS (SELECT change_id, employee_id, kind, base_version,
             row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS rn FROM c),
start AS (SELECT n.*, s.employee_id IS NOT NULL AS here, s.version AS ver
          FROM n LEFT JOIN s USING (employee_id) WHERE n.rn = 1),
walk(employee_id, rn, change_id, kind, outcome, current_version, here_after, ver_after) AS (
  SELECT employee_id, rn, change_id, kind, outcome, CASE WHEN here THEN ver END,
         CASE WHEN outcome <> 'applied' THEN here WHEN kind = 'delete' THEN false ELSE true END,
         CAST(CASE WHEN outcome <> 'applied' THEN ver WHEN kind = 'delete' THEN NULL
                   WHEN kind = 'insert' THEN 0 ELSE ver + 1 END AS SMALLINT)
  FROM (SELECT *, CASE WHEN kind = 'insert' THEN CASE WHEN here THEN 'conflict' ELSE 'applied' END
                       WHEN NOT here THEN 'missing'
                       WHEN ver IS NOT NULL AND base_version IS NOT NULL AND ver = base_version THEN 'applied'
                       ELSE 'conflict' END AS outcome FROM start) a
  UNION ALL
  SELECT employee_id, rn, change_id, kind, outcome, CASE WHEN here THEN ver END,
         CASE WHEN outcome <> 'applied' THEN here WHEN kind = 'delete' THEN false ELSE true END,
         CAST(CASE WHEN outcome <> 'applied' THEN ver WHEN kind = 'delete' THEN NULL
                   WHEN kind = 'insert' THEN 0 ELSE ver + 1 END AS SMALLINT)
  FROM (SELECT n.*, w.here_after AS here, w.ver_after AS ver,
               CASE WHEN n.kind = 'insert' THEN CASE WHEN w.here_after THEN 'conflict' ELSE 'applied' END
                    WHEN NOT w.here_after THEN 'missing'
                    WHEN w.ver_after IS NOT NULL AND n.base_version IS NOT NULL AND w.ver_after = n.base_version
                         THEN 'applied'
                    ELSE 'conflict' END AS outcome
        FROM walk w JOIN n ON n.employee_id = w.employee_id AND n.rn = w.rn + 1) b
)
SELECT change_id, employee_id, kind, outcome, current_version FROM walk
"""


# --------------------------------------------------------------------------- transactions

def change_failures(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """Committed changes with ``fails``: a write to an absent employee, an insert of a present
    one, or a raise the payroll rule refuses against the snapshot salary."""
    s = snap.select("employee_id", F.col("salary").alias("_salary"), F.lit(True).alias("_here"))
    j = changes.join(s, "employee_id", "left")
    absent = F.col("_here").isNull()
    fails = (
        F.when(F.col("kind").isin("update", "raise", "delete") & absent, True)
        .when((F.col("kind") == "insert") & ~absent, True)
        .when((F.col("kind") == "raise") & ~raise_allowed(F.col("_salary"), F.col("amount")), True)
        .otherwise(False)
    )
    return j.withColumn("fails", fails).drop("_salary", "_here")


def batch_summary(checked: DataFrame) -> DataFrame:
    """Per transaction: its changes, the failing ones, and whether it is accepted."""
    return checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"), F.sum(F.col("fails").cast("long")).alias("failing")
    ).withColumn("accepted", F.col("failing") == 0)


def run_change_batches(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: judge every committed transaction, apply only accepted ones to the employee
    table, and write rejected transactions with their failing changes."""
    snap, changes = snapshot(spark, input_dir), feed(spark, input_dir)
    out = write_outputs(spark, output_dir, {"checked": change_failures(snap, changes)})
    checked = spark.read.parquet(out["checked"])
    rejected = checked.where("fails").select("batch_id").distinct()
    out.update(write_outputs(spark, output_dir, {
        "batches": batch_summary(checked),
        "rejected": checked.where("fails").select("batch_id", "change_id", "employee_id", "kind"),
        "employees": replay(snap, checked.drop("fails").join(rejected, "batch_id", "left_anti")),
    }))
    return out


def employee_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed transaction: its changes, the failing ones, and whether it is accepted."""
    out = run_change_batches(spark, data_dir, scratch_location(spark, "change-batches"))
    return spark.read.parquet(out["batches"])


EMPLOYEE_CHANGE_BATCHES_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL),
s AS (SELECT DISTINCT employee_id, salary FROM employees),
j AS (
  SELECT c.batch_id,
         CASE WHEN c.kind IN ('update','raise','delete') AND s.employee_id IS NULL THEN 1
              WHEN c.kind = 'insert' AND s.employee_id IS NOT NULL THEN 1
              WHEN c.kind = 'raise' AND NOT coalesce(
                   c.amount IS NOT NULL AND s.salary IS NOT NULL AND c.amount >= 0 AND trunc(s.salary) <> 0
                   AND trunc(CAST(trunc(c.amount) AS BIGINT) * 100 / CAST(trunc(s.salary) AS DOUBLE)) < 10, false) THEN 1
              ELSE 0 END AS fails
  FROM c LEFT JOIN s ON c.employee_id = s.employee_id)
SELECT batch_id, count(*) AS changes, sum(fails) AS failing, sum(fails) = 0 AS accepted FROM j GROUP BY batch_id
"""


def change_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees written (update, raise, delete) by two transactions whose spans overlap.

    A span runs from a transaction's first change to its commit.
    """
    c = committed(read_table(spark, data_dir, "employee_changes"))
    spans = c.groupBy("batch_id").agg(F.min("changed_at").alias("start"), F.max("committed_at").alias("end"))
    writes = (
        c.where(F.col("kind").isin("update", "raise", "delete")).select("employee_id", "batch_id").distinct()
        .join(spans, "batch_id")
    )
    return overlapping_pairs(writes, "employee_id", "batch_id", "start", "end").select(
        "employee_id", F.col("batch_id_a").alias("batch_a"), F.col("batch_id_b").alias("batch_b")
    )


CHANGE_WRITE_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL),
s AS (SELECT batch_id, min(changed_at) AS st, max(committed_at) AS en FROM c GROUP BY batch_id),
w AS (SELECT DISTINCT employee_id, batch_id FROM c WHERE kind IN ('update', 'raise', 'delete'))
SELECT a.employee_id, a.batch_id AS batch_a, b.batch_id AS batch_b
FROM w a JOIN w b ON a.employee_id = b.employee_id AND a.batch_id < b.batch_id
JOIN s sa ON sa.batch_id = a.batch_id JOIN s sb ON sb.batch_id = b.batch_id
WHERE sa.st <= sb.en AND sb.st <= sa.en
"""


# --------------------------------------------------------------------------- keys and dates

def new_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for committed inserts, numbered by change_id from the highest employee id upwards."""
    # Copies agree on every column: filter before they are removed.
    inserts = committed(read_table(spark, data_dir, "employee_changes").where(F.col("kind") == "insert"))
    top = read_table(spark, data_dir, "employees").agg(F.max("employee_id").alias("_top"))
    rows = inserts.select("change_id").crossJoin(F.broadcast(top))
    return assign_sequence_numbers(rows, "change_id", F.col("_top"), "assigned_id").select("change_id", "assigned_id")


NEW_EMPLOYEE_IDS_SQL = """
SELECT change_id, (SELECT max(employee_id) FROM employees) + row_number() OVER (ORDER BY change_id) AS assigned_id
FROM (SELECT DISTINCT change_id FROM employee_changes WHERE committed_at IS NOT NULL AND kind = 'insert')
"""


def change_hire_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's text hire dates parsed as ``DD-MON-YYYY``, flagged when they do not parse."""
    c = read_once(spark, data_dir, "employee_changes", where=F.col("hire_date").isNotNull(),
                  columns=["change_id", "hire_date"])
    parsed = parse_day_month_year(F.col("hire_date"))
    return c.select("change_id", F.col("hire_date").alias("hire_date_text"), parsed.alias("parsed"),
                    parsed.isNotNull().alias("valid"))


CHANGE_HIRE_DATE_PARSE_SQL = """
WITH c AS (SELECT DISTINCT change_id, hire_date FROM employee_changes WHERE hire_date IS NOT NULL),
p AS (SELECT change_id, hire_date,
             CASE WHEN regexp_full_match(trim(hire_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                  THEN CAST(try_strptime(upper(trim(hire_date)), '%d-%b-%Y') AS TIMESTAMP) END AS parsed
      FROM c)
SELECT change_id, hire_date AS hire_date_text, parsed, parsed IS NOT NULL AS valid FROM p
"""


# --------------------------------------------------------------------------- salary raises

def _raises(spark: SparkSession, data_dir: str) -> DataFrame:
    return committed(read_table(spark, data_dir, "employee_changes").where(F.col("kind") == "raise"))


def salary_raise_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed raise with the snapshot salary and whether the payroll rule allows it."""
    s = snapshot(spark, data_dir).select("employee_id", "salary")
    r = _raises(spark, data_dir).select("change_id", "employee_id", "amount")
    return r.join(s, "employee_id", "left").select(
        "change_id", "employee_id", "salary", "amount", raise_allowed(F.col("salary"), F.col("amount")).alias("allowed")
    )


SALARY_RAISE_REVIEW_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL AND kind = 'raise'),
s AS (SELECT DISTINCT employee_id, salary FROM employees)
SELECT c.change_id, c.employee_id, s.salary, c.amount,
       coalesce(c.amount IS NOT NULL AND s.salary IS NOT NULL AND c.amount >= 0 AND trunc(s.salary) <> 0
                AND trunc(CAST(trunc(c.amount) AS BIGINT) * 100 / CAST(trunc(s.salary) AS DOUBLE)) < 10, false) AS allowed
FROM c LEFT JOIN s ON c.employee_id = s.employee_id
"""


def raise_is_allowed(salary: Any, amount: Any) -> bool:
    """The payroll rule on Python values; the same rule as :func:`relata.functions.payroll.raise_allowed`."""
    if salary is None or amount is None or amount < 0:
        return False
    s, a = int(salary), int(amount)
    if s == 0:
        return False
    q = abs(a * 100) // abs(s)
    if (a * 100 < 0) != (s < 0):
        q = -q
    return q < 10


RAISE_SCHEMA = T.StructType([
    T.StructField("row_type", T.StringType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("salary_before", T.DecimalType(8, 2)),
    T.StructField("amount", T.DecimalType(8, 2)),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("salary_after", T.DecimalType(8, 2)),
])


def _raise_start(_key: Any) -> dict[str, Any]:
    return {"here": False, "salary": None}


def _raise_step(st: dict[str, Any], r: Row) -> list[Row]:
    if r["kind"] == "snapshot":
        st["here"], st["salary"] = True, r["salary"]
        return []
    before = st["salary"] if st["here"] else None
    ok = st["here"] and raise_is_allowed(before, r["amount"])
    if ok:
        st["salary"] = before + r["amount"]
    return [{"row_type": "raise", "change_id": r["change_id"], "employee_id": r["employee_id"],
             "salary_before": before, "amount": r["amount"], "accepted": ok,
             "salary_after": st["salary"] if st["here"] else None}]


def _raise_finish(key: Any, st: dict[str, Any]) -> list[Row]:
    return [{"row_type": "state", "employee_id": key, "salary_after": st["salary"]}] if st["here"] else []


def plan_raise_apply(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Raises applied one after another per employee, each judged on the salary it meets."""
    snap = snapshot(spark, data_dir)
    raises = _raises(spark, data_dir)
    touched, untouched = _split_touched(snap, raises)
    events = touched.select(
        "employee_id", F.lit(-1).cast("long").alias("change_id"), F.lit("snapshot").alias("kind"), "salary",
        F.lit(None).cast("decimal(8,2)").alias("amount"),
    ).unionByName(raises.select("employee_id", "change_id", "kind", F.lit(None).cast("decimal(8,2)").alias("salary"),
                                "amount"))
    folded = fold_by_key(events, "employee_id", ["change_id"], RAISE_SCHEMA, _raise_start, _raise_step, _raise_finish)
    return {"replay": folded, "touched": touched, "untouched": untouched}


SALARY_RAISE_APPLY_SQL = """
WITH RECURSIVE
s AS (SELECT DISTINCT employee_id, salary FROM employees),
c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL AND kind = 'raise'),
n AS (SELECT change_id, employee_id, amount,
             row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS rn FROM c),
walk(employee_id, rn, change_id, salary_before, amount, accepted, salary_after) AS (
  SELECT employee_id, rn, change_id, salary_before, amount, ok,
         CAST(CASE WHEN ok THEN salary_before + amount ELSE salary_before END AS DECIMAL(8,2))
  FROM (SELECT n.employee_id, n.rn, n.change_id, CAST(s.salary AS DECIMAL(8,2)) AS salary_before, n.amount,
               coalesce(n.amount IS NOT NULL AND s.salary IS NOT NULL AND n.amount >= 0 AND trunc(s.salary) <> 0
                        AND trunc(CAST(trunc(n.amount) AS BIGINT) * 100 / CAST(trunc(s.salary) AS DOUBLE)) < 10,
                        false) AS ok
        FROM n JOIN s USING (employee_id) WHERE n.rn = 1) first_raise
  UNION ALL
  SELECT employee_id, rn, change_id, salary_before, amount, ok,
         CAST(CASE WHEN ok THEN salary_before + amount ELSE salary_before END AS DECIMAL(8,2))
  FROM (SELECT n.employee_id, n.rn, n.change_id, w.salary_after AS salary_before, n.amount,
               coalesce(n.amount IS NOT NULL AND w.salary_after IS NOT NULL AND n.amount >= 0
                        AND trunc(w.salary_after) <> 0
                        AND trunc(CAST(trunc(n.amount) AS BIGINT) * 100 / CAST(trunc(w.salary_after) AS DOUBLE)) < 10,
                        false) AS ok
        FROM walk w JOIN n ON n.employee_id = w.employee_id AND n.rn = w.rn + 1) next_raise
)
SELECT change_id, employee_id, salary_before, amount, accepted, salary_after FROM walk
UNION ALL
SELECT change_id, employee_id, CAST(NULL AS DECIMAL(8,2)), amount, false, CAST(NULL AS DECIMAL(8,2))
FROM n WHERE employee_id NOT IN (SELECT employee_id FROM s)
"""


def run_raise_apply(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write every raise's outcome, the employee table with new salaries, and the rejected raises."""
    p = plan_raise_apply(spark, input_dir)
    out = write_outputs(spark, output_dir, {"replay": p["replay"]})
    replayed = spark.read.parquet(out["replay"])
    raises = replayed.where(F.col("row_type") == "raise").drop("row_type")
    new_salary = replayed.where(F.col("row_type") == "state").select("employee_id", F.col("salary_after").alias("_new"))
    table = p["touched"].join(new_salary, "employee_id").withColumn("salary", F.col("_new")).drop("_new")
    out.update(write_outputs(spark, output_dir, {
        "raises": raises,
        "rejected": raises.where(~F.col("accepted")),
        "employees": table.unionByName(p["untouched"]),
    }))
    return out


def salary_raise_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raise: the salary it met, whether it was accepted, and the salary after it, as written by the job."""
    out = run_raise_apply(spark, data_dir, scratch_location(spark, "raise-apply"))
    return spark.read.parquet(out["raises"])


def salary_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary plus the total of its committed raises, no rule applied."""
    inc = (
        _raises(spark, data_dir).where(F.col("amount").isNotNull())
        .groupBy("employee_id").agg(F.sum("amount").alias("_inc"))
    )
    s = snapshot(spark, data_dir).select("employee_id", F.col("salary").alias("salary_before"))
    increment = F.coalesce(F.col("_inc"), F.lit(0)).cast("decimal(18,2)")
    return s.join(inc, "employee_id", "left").select(
        "employee_id", "salary_before", increment.alias("increment"),
        (F.col("salary_before") + increment).cast("decimal(18,2)").alias("salary_after"),
    )


SALARY_INCREMENTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL AND kind = 'raise' AND amount IS NOT NULL),
i AS (SELECT employee_id, sum(amount) AS inc FROM c GROUP BY employee_id)
SELECT e.employee_id, e.salary AS salary_before, CAST(coalesce(i.inc, 0) AS DECIMAL(18,2)) AS increment,
       CAST(e.salary + coalesce(i.inc, 0) AS DECIMAL(18,2)) AS salary_after
FROM (SELECT DISTINCT * FROM employees) e LEFT JOIN i ON e.employee_id = i.employee_id
"""


def bulk_salary_update(spark: SparkSession, data_dir: str, job: str = "ENG_DEV") -> DataFrame:
    """One set-based update: every ``job`` holder gets 1.5 times the salary and an ``x``-prefixed email."""
    e = snapshot(spark, data_dir)
    updated = update_where(e, F.col("job_id") == job, {
        "salary": F.round(F.col("salary") * F.lit(1.5).cast("decimal(2,1)"), 2),
        "email": F.concat(F.lit("x"), F.col("email")),
    })
    return updated.select("employee_id", "salary", "email", "updated")


BULK_SALARY_UPDATE_SQL = """
SELECT employee_id,
       CASE WHEN job_id = 'ENG_DEV' THEN CAST(round(salary * 1.5, 2) AS DECIMAL(8,2)) ELSE salary END AS salary,
       CASE WHEN job_id = 'ENG_DEV' THEN 'x' || email ELSE email END AS email,
       coalesce(job_id = 'ENG_DEV', false) AS updated
FROM (SELECT DISTINCT * FROM employees)
"""


def rejected_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failing changes of every rejected transaction, as the transaction job reports them."""
    out = run_change_batches(spark, data_dir, scratch_location(spark, "change-batches"))
    return spark.read.parquet(out["rejected"])


REJECTED_BATCH_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM employee_changes WHERE committed_at IS NOT NULL),
s AS (SELECT DISTINCT employee_id, salary FROM employees)
SELECT c.batch_id, c.change_id, c.employee_id, c.kind
FROM c LEFT JOIN s ON c.employee_id = s.employee_id
WHERE (c.kind IN ('update','raise','delete') AND s.employee_id IS NULL)
   OR (c.kind = 'insert' AND s.employee_id IS NOT NULL)
   OR (c.kind = 'raise' AND NOT coalesce(
        c.amount IS NOT NULL AND s.salary IS NOT NULL AND c.amount >= 0 AND trunc(s.salary) <> 0
        AND trunc(CAST(trunc(c.amount) AS BIGINT) * 100 / CAST(trunc(s.salary) AS DOUBLE)) < 10, false))
"""
