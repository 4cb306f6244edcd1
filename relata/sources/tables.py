"""Declared schemas of the HR, bank, film and social tables and a reader that applies them.

Every table is read with its declared schema rather than an inferred one, so a file
whose columns drift fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_COLUMNS = (
    "employee_id", "first_name", "last_name", "email", "phone_number", "hire_date",
    "job_id", "salary", "commission_pct", "manager_id", "department_id", "version",
)

SCHEMAS: dict[str, T.StructType] = {
    "job_titles": _schema(
        ("job_id", _S), ("job_title", _S), ("min_salary", T.DecimalType(6, 0)), ("max_salary", T.DecimalType(6, 0))
    ),
    "locations": _schema(
        ("location_id", _L), ("street_address", _S), ("postal_code", _S), ("city", _S), ("state_province", _S),
        ("country_id", _S), ("country_name", _S), ("region_id", _I), ("region_name", _S),
    ),
    "departments": _schema(("department_id", _L), ("department_name", _S), ("manager_id", _L), ("location_id", _L)),
    "employees": _schema(
        ("employee_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone_number", _S),
        ("hire_date", _TS), ("job_id", _S), ("salary", T.DecimalType(8, 2)), ("commission_pct", T.DecimalType(2, 2)),
        ("manager_id", _L), ("department_id", _L), ("version", T.ShortType()),
    ),
    "job_history": _schema(
        ("employee_id", _L), ("start_date", _TS), ("end_date", _TS), ("job_id", _S), ("department_id", _L)
    ),
    "employee_changes": _schema(
        ("change_id", _L), ("employee_id", _L), ("kind", _S), ("batch_id", _L), ("changed_at", _TS),
        ("committed_at", _TS), ("base_version", T.ShortType()), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("phone_number", _S), ("hire_date", _S), ("job_id", _S), ("salary", T.DecimalType(8, 2)),
        ("manager_id", _L), ("department_id", _L), ("amount", T.DecimalType(8, 2)),
    ),
    "accounts": _schema(("iban", _S), ("owner", _S), ("balance", _I), ("ledger_id", _L), ("opened_at", _TS)),
    "transfers": _schema(
        ("transfer_id", _L), ("from_iban", _S), ("to_iban", _S), ("amount", _I), ("requested_at", _TS),
        ("received_at", _TS),
    ),
    "bookings": _schema(
        ("booking_id", _L), ("ledger_id", _L), ("entry_no", _L), ("parent_no", _L), ("iban", _S), ("amount", _I),
        ("booked_at", _TS),
    ),
    "past_balances": _schema(("iban", _S), ("balance", _I), ("taken_at", _TS)),
    "pay_history": _schema(("pay_id", _L), ("employee_id", _L), ("valid_from", _TS), ("salary", T.DecimalType(8, 2))),
    "new_hires": _schema(
        ("hire_no", _L), ("given_name", _S), ("family_name", _S), ("mail", _S), ("phone", _S), ("job", _S),
        ("pay", T.DecimalType(8, 2)), ("boss_id", _L), ("unit_id", _L),
    ),
    "films": _schema(("film_id", _L), ("title", _S), ("release_year", _I), ("director", _S)),
    "people": _schema(("person_id", _L), ("name", _S), ("grade", _I)),
    "person_links": _schema(("src_id", _L), ("dst_id", _L), ("kind", _S), ("created_at", _TS)),
    "film_ratings": _schema(("reviewer_id", _L), ("film_id", _L), ("stars", _I), ("rated_on", T.DateType())),
}

# Key columns that identify a row; rows equal in these columns are whole copies.
COPY_KEYS: dict[str, list[str]] = {
    "employees": ["employee_id"],
    "employee_changes": ["change_id"],
    "transfers": ["transfer_id"],
    "bookings": ["booking_id"],
    "new_hires": ["hire_no"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Where a stream finds the files of a table, which may be one file or a folder of them.

    A stream reads folders and patterns but no single file, so this is a pattern that only the table matches.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_once(spark: SparkSession, data_dir: str, name: str, where: Column | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table counting whole-row copies once.

    Where rows that agree on the table's copy key are known to be whole copies, the
    de-duplication shuffles on that key only; otherwise on the whole row. A ``where``
    filter is applied before the de-duplication -- copies agree on every column, so the
    result is the same -- which lets it reach the parquet scan.

    With ``columns`` (which must include the copy key), only those columns are read
    and de-duplicated as whole rows: equivalent, because copies agree on every column,
    and it stays a hash aggregation on a narrow row instead of a sort-based one.
    """
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        missing = set(COPY_KEYS.get(name, [])) - set(columns)
        if missing:
            raise ValueError(f"columns must include the copy key {sorted(missing)}")
        return df.select(*columns).distinct()
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.distinct()
