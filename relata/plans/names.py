"""Names compared as the source database does, whose collation ignores accents, case and trailing spaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import with_folded
from relata.operators.relational import salted_join
from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import COPY_KEYS, read_once, read_table

#: The columns that hold names people type, by table.
NAME_COLUMNS = {
    "job_titles": ("job_title",), "locations": ("city", "country_name"), "departments": ("department_name",),
    "employees": ("first_name", "last_name"), "accounts": ("owner",), "people": ("name",), "films": ("title", "director"),
}


def colliding(texts: DataFrame, text: str, within: list[str]) -> DataFrame:
    """Folded texts that come from several different ones: (*within, folded, spellings, rows).

    Texts are compared with those that agree in the columns ``within``. Equal texts are counted before they
    are folded, so a frequent name is folded once.
    """
    counted = texts.where(F.col(text).isNotNull()).groupBy(*within, text).agg(F.count(F.lit(1)).alias("rows"))
    folded = with_folded(counted, {"folded": text}).groupBy(*within, "folded")
    return folded.agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows")).where("spellings > 1")


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of a column that differ as they stand but are one value to the source database.

    A unique key or a grouping on such a column means something else there than here.
    """
    def names(table: str, columns: tuple[str, ...]) -> DataFrame:
        keys = COPY_KEYS.get(table)
        rows = read_once(spark, data_dir, table, columns=[*keys, *columns]) if keys else read_table(spark, data_dir, table)
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])
        return rows.select(F.lit(table).alias("table_name"), F.inline(pairs))

    every = reduce(DataFrame.union, [names(table, columns) for table, columns in NAME_COLUMNS.items()])
    return colliding(every, "text", ["table_name", "column_name"])


def match_names(hires: DataFrame, employees: DataFrame) -> DataFrame:
    """Pairs of a hire and an employee whose first and last names are equal when folded; a missing name equals none.

    ``same_spelling`` tells whether both names are also equal as they stand.
    """
    def named(rows: DataFrame, key: str, first: str, last: str, spelling: str) -> DataFrame:
        known = with_folded(rows.where(F.col(first).isNotNull() & F.col(last).isNotNull()), {"_first": first, "_last": last})
        return known.select(key, F.struct("_first", "_last").alias("_name"), F.struct(F.col(first).alias("f"), F.col(last).alias("l")).alias(spelling))

    staff = named(employees, "employee_id", "first_name", "last_name", "_theirs")
    new = named(hires, "hire_no", "given_name", "family_name", "_own")
    # A name that many employees share meets its hires in several tasks.
    pairs = salted_join(staff, new, "_name", "employee_id")
    return pairs.select("hire_no", "employee_id", (F.col("_own") == F.col("_theirs")).alias("same_spelling"))


def write_rehire_matches(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write hires with the employees they may already be, then the hires that match nobody, as they came."""
    hires = read_once(spark, data_dir, "new_hires")
    employees = read_once(spark, data_dir, "employees", columns=["employee_id", "first_name", "last_name"])
    out = write_outputs(spark, output_dir, {"matches": match_names(hires, employees)})
    return out | write_outputs(spark, output_dir, {
        "unmatched": hires.join(spark.read.parquet(out["matches"]), "hire_no", "left_anti")})


def rehire_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """New hires who may already be employees, by name, as the job writes them before the load."""
    return spark.read.parquet(write_rehire_matches(spark, data_dir, scratch_location(spark, "rehires"))["matches"])
