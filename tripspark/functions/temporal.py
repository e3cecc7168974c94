"""Calendar features of wall-clock (``timestamp_ntz``) trip times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import as_column

# Observed US federal holidays on a fixed date: (month, day, first year or None).
# A Saturday date is observed on the Friday before, a Sunday date on the Monday after,
# and the weekend date itself is not a holiday.
FIXED_DATE_HOLIDAYS = [
    (1, 1, None),     # New Year's Day
    (6, 19, 2021),    # Juneteenth, from 2021
    (7, 4, None),     # Independence Day
    (11, 11, None),   # Veterans Day
    (12, 25, None),   # Christmas Day
]

# Holidays on the n-th weekday of a month: (month, weekday with Monday 0, first day,
# last day, first year or None). The holiday is the weekday that falls between the days.
WEEKDAY_HOLIDAYS = [
    (1, 0, 15, 21, 1986),   # Martin Luther King Jr. Day, third Monday of January
    (2, 0, 15, 21, None),   # Presidents' Day, third Monday of February
    (5, 0, 25, 31, None),   # Memorial Day, last Monday of May
    (9, 0, 1, 7, None),     # Labor Day, first Monday of September
    (10, 0, 8, 14, None),   # Columbus Day, second Monday of October
    (11, 3, 22, 28, None),  # Thanksgiving, fourth Thursday of November
]

# Seasons by month and parts of the day by hour, as labels.
SEASON_BY_MONTHS = [("winter", (12, 1, 2)), ("spring", (3, 4, 5)), ("summer", (6, 7, 8)), ("autumn", (9, 10, 11))]
PART_OF_DAY_BY_HOURS = [("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23)]

# ISO-8601 request times: date, 'T' or one space, HH:MM or HH:MM:SS with an optional
# fraction, then an optional 'Z' or +-HH:MM offset, which is ignored (wall clock).
ISO_REQUEST_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:\d{2})?$"


def hour(ts) -> Column:
    return F.hour(as_column(ts)).cast("int")


def weekday_monday0(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(as_column(ts)).cast("int")


def month(ts) -> Column:
    return F.month(as_column(ts)).cast("int")


def day_of_month(ts) -> Column:
    return F.dayofmonth(as_column(ts)).cast("int")


def quarter(ts) -> Column:
    return F.quarter(as_column(ts)).cast("int")


def day_of_year(ts) -> Column:
    return F.dayofyear(as_column(ts)).cast("int")


def iso_week(ts) -> Column:
    """ISO-8601 week number (2016-01-01 is in week 53)."""
    return F.weekofyear(as_column(ts)).cast("int")


def season(ts) -> Column:
    m = F.month(as_column(ts))
    out = None
    for label, months in SEASON_BY_MONTHS:
        cond = m.isin(*months)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def part_of_day(ts) -> Column:
    h = F.hour(as_column(ts))
    out = None
    for label, lo, hi in PART_OF_DAY_BY_HOURS:
        cond = h.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _on(d: Column, month_: int, day: int, since: int | None) -> Column:
    cond = (F.month(d) == month_) & (F.dayofmonth(d) == day)
    return cond & (F.year(d) >= since) if since else cond


def is_federal_holiday(ts) -> Column:
    """1 on observed US federal holidays, else 0; a missing time gives 0."""
    d = F.to_date(as_column(ts))
    wd = F.weekday(d)
    dom = F.dayofmonth(d)
    conds = []
    for m, day, since in FIXED_DATE_HOLIDAYS:
        conds.append(_on(d, m, day, since) & (wd <= 4))
        conds.append((wd == 4) & _on(F.date_add(d, 1), m, day, since))
        conds.append((wd == 0) & _on(F.date_sub(d, 1), m, day, since))
    for m, weekday, first, last, since in WEEKDAY_HOLIDAYS:
        cond = (F.month(d) == m) & (wd == weekday) & dom.between(first, last)
        conds.append(cond & (F.year(d) >= since) if since else cond)
    any_cond = conds[0]
    for c in conds[1:]:
        any_cond = any_cond | c
    return F.coalesce(any_cond.cast("int"), F.lit(0))


def parse_wall_clock(text) -> Column:
    """ISO text to ``timestamp_ntz``, ignoring a trailing 'Z' or offset.

    Malformed or impossible text (month 13, hour 25) gives NULL, not an error.
    """
    text = as_column(text)
    wall = F.concat(F.regexp_extract(text, ISO_REQUEST_TIME, 1), F.lit(" "),
                    F.regexp_extract(text, ISO_REQUEST_TIME, 2))
    return F.when(text.rlike(ISO_REQUEST_TIME), wall.try_cast("timestamp_ntz"))


def parse_strict_wall_clock(text) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to ``timestamp_ntz``; anything else is NULL."""
    text = as_column(text)
    pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def leading_hour(text) -> Column:
    """Hour of an ISO time text (characters 12-13), ignoring any offset; NULL if unparsable."""
    return F.hour(parse_wall_clock(text)).cast("int")
