"""Validity rules for provider readings and laboratory values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnoflow.functions.dates import as_col
from limnoflow.functions.units import MISSING_QUALIFIERS, NO_DATA_VALUE


def is_counted(value: str | Column = "value", qualifier: str | Column = "qualifier") -> Column:
    """A reading counts when it has a value, is not qualified missing and is not the sentinel.

    The sentinel test is ``|value + 99999| >= 1``; NaN counts as missing.
    """
    v = as_col(value)
    q = as_col(qualifier)
    return (
        v.isNotNull()
        & ~F.isnan(v)
        & ~F.coalesce(q.isin(*MISSING_QUALIFIERS), F.lit(False))
        & (F.abs(v - F.lit(NO_DATA_VALUE)) >= 1)
    )


def masked_value(value: str | Column = "value", qualifier: str | Column = "qualifier") -> Column:
    """The value where the reading counts, else null."""
    return F.when(is_counted(value, qualifier), as_col(value))


PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_plain_decimal(text: str | Column) -> Column:
    """Trimmed text as a double if it is a plain decimal with a dot; otherwise null.

    Censored values (``<0.004``), ``ND``, empty text and comma decimals are null.
    """
    t = F.trim(as_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    col = as_col(c)
    return F.when(~F.isnan(col), col)


def finite_or_null(c: str | Column) -> Column:
    """Null for NaN and for positive or negative infinity."""
    col = as_col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
