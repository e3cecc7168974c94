"""Numeric column helpers that keep SQL null semantics intact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that comparisons and aggregates treat it as missing.

    Spark orders NaN above every number, so without this ``NaN > 41`` is true.
    """
    c = as_column(c)
    return F.when(~F.isnan(c), c)


def non_finite_to_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL."""
    c = as_column(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_present(c: Column | str) -> Column:
    """True when a value is neither NULL nor NaN (never NULL itself)."""
    c = as_column(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: Column | str, numeric: bool = True) -> Column:
    c = as_column(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def clip(c: Column | str, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to ``[lower, upper]``; NULL and NaN stay NULL.

    ``least``/``greatest`` skip NULLs (``least(greatest(NULL, 1), 6)`` is 1), so
    the bounds are applied with ``when`` instead.
    """
    c = nan_to_null(c)
    out = c
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(float(lower))).otherwise(out)
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(float(upper))).otherwise(out)
    return out
