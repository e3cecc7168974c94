"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import as_column


def strip_upper(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines) and upper-case.

    ``trim`` only removes spaces, so a regular expression is used.
    """
    return F.upper(F.regexp_replace(as_column(c), r"^\s+|\s+$", ""))
