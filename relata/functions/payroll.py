"""The payroll rule for proposed salary raises, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raise_allowed(salary: Column, amount: Column) -> Column:
    """Whether a raise of ``amount`` on ``salary`` is allowed.

    Both values are truncated toward zero to whole units; the raise is allowed when
    neither is NULL, the amount is not negative, the truncated salary is not zero and
    ``trunc(amount) * 100 / trunc(salary)``, truncated toward zero, is below 10.
    A raise of exactly ten percent is refused. A negative salary allows any
    non-negative raise, as the rule is written. Never NULL.
    """
    s = salary.cast("long")
    a = amount.cast("long")
    # Both operands are whole numbers far below 2**53, so the double quotient is exact
    # enough that truncating it equals integer division toward zero.
    pct = F.when(s != 0, ((a * 100) / s).cast("long"))
    ok = amount.isNotNull() & salary.isNotNull() & (amount >= 0) & (s != 0) & (pct < 10)
    return F.coalesce(ok, F.lit(False))
