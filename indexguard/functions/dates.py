"""Run-date arithmetic as column expressions.

Day numbering follows Spark: ``dayofweek`` is 1 = Sunday ... 7 = Saturday and
``weekday`` is 0 = Monday ... 6 = Sunday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp without time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def is_weekday(d: Column) -> Column:
    """True Monday to Friday."""
    return F.weekday(d) < 5


def previous_weekday(d: Column) -> Column:
    """The weekday before ``d``: Saturday, Sunday and Monday all give Friday."""
    dow = F.dayofweek(d)
    return F.date_sub(d, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))


def next_weekday(d: Column) -> Column:
    """The weekday after ``d``: Friday, Saturday and Sunday all give Monday."""
    wd = F.weekday(d)
    return F.date_add(d, F.when(wd >= 4, 7 - wd).otherwise(1))


def t_minus_1(d: Column) -> Column:
    """The SQL form of T-1: three days back on Monday, otherwise one (Sunday gives Saturday)."""
    return F.date_sub(d, F.when(F.dayofweek(d) == 2, 3).otherwise(1))


def three_weekday_horizon(d: Column) -> Column:
    """Three weekdays ahead ignoring holidays: +3 days Monday and Tuesday, +5 Wednesday to Friday,
    NULL at weekends."""
    wd = F.weekday(d)
    return F.when(wd <= 1, F.date_add(d, 3)).when(wd <= 4, F.date_add(d, 5))


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed fractional minutes; NULL when either side is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def previous_weekday_of(day: dt.date) -> dt.date:
    """Driver-side twin of :func:`previous_weekday` for building labels and paths."""
    back = {0: 3, 6: 2}.get(day.weekday(), 1)
    return day - dt.timedelta(days=back)
