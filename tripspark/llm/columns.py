"""Column helpers shared by the operators that are built from DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def lower_words(text: Column) -> Column:
    """The lower-cased words of a text: runs of characters other than blanks, tabs and line ends."""
    blanks = F.lit(" \t\n\x0b\x0c\r")
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), blanks)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
