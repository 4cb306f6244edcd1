"""Shaping rows to a declared table: conforming columns, defaults for omitted ones, appends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename source columns (``renames``: source name to table name) and cast them to ``schema``.

    Columns the schema does not name are dropped; columns the source lacks are NULL.
    Casts are ``try_cast``, so a value that does not fit becomes NULL instead of failing
    the job -- pair with the domain checks to report such values.
    """
    renames = dict(renames or {})
    src = {renames.get(c, c): c for c in df.columns}
    return df.select(*[
        (F.col(src[f.name]).try_cast(f.dataType) if f.name in src else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def fill_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Give columns the rows omit their default; an explicit NULL in a present column stays NULL."""
    out = df
    for f in schema.fields:
        if f.name not in df.columns:
            out = out.withColumn(f.name, (defaults[f.name] if f.name in defaults else F.lit(None)).cast(f.dataType))
    return out.select(*schema.fieldNames())


def append_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """``INSERT INTO table (cols) VALUES ...`` or ``... SELECT``: the table with ``rows`` appended by name."""
    return table.unionByName(fill_defaults(rows, table.schema, defaults or {}))
