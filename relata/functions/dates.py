"""Parsing of day-month-year text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relata.functions.text import strip_white_space

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

_SHAPE = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{4})$"


def parse_day_month_year(text: Column) -> Column:
    """Parse ``DD-MON-YYYY`` (month in any case, surrounding white space ignored) to a midnight timestamp.

    Any other shape, an unknown month or a date that does not exist gives NULL;
    the parse never raises, so one bad value cannot fail a job.
    """
    t = strip_white_space(text)
    ok = t.rlike(_SHAPE)
    day = F.regexp_extract(t, _SHAPE, 1)
    month = F.upper(F.regexp_extract(t, _SHAPE, 2))
    year = F.regexp_extract(t, _SHAPE, 3)
    month_num = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month).cast("int")
    y, d = year.cast("int"), day.cast("int")
    # Built from numbers, not through a date formatter: a day that does not exist gives NULL.
    parsed = F.try_make_timestamp_ntz(y, month_num, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok & (month_num > 0) & (y >= 1), parsed)
