"""Text keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import ship_package


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def case_insensitive_key(text: Column) -> Column:
    """The key a case-insensitive database compares: padding removed, Unicode lower case."""
    return F.lower(strip_white_space(text))


def timestamp_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def fold_text(text: str) -> str:
    """``text`` without accents, case and trailing spaces: ``Müße `` becomes ``MUSE``.

    Sharp s counts as one s. Letters that have no accent to lose, such as ø and ł, stay apart from o and l.
    """
    letters = unicodedata.normalize("NFD", text.replace("ß", "s").replace("ẞ", "s"))
    return "".join(c for c in letters if unicodedata.category(c) != "Mn").upper().rstrip(" ")


def _fold_all(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def with_folded(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a new column for each text column (``columns``: new name to text column), folded as by :func:`fold_text`.

    Spark's collations ignore accents too, but also take ø for o and ß for ss. Plain ASCII texts never leave
    the JVM. NULL stays NULL.
    """
    ship_package(df.sparkSession)
    fold = F.pandas_udf(_fold_all, "string")
    plain = lambda c: F.octet_length(c) == F.char_length(c)
    return df.withColumns({
        name: F.coalesce(F.when(plain(c), F.upper(F.rtrim(c))), fold(F.when(~plain(c), F.col(c)))) for name, c in columns.items()})
