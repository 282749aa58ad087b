"""Validity and comparison predicates with the null conventions the checks need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexguard.functions.dates import date_lit


def valid_on(day: dt.date, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Inclusive validity on ``day``; a NULL ``valid_to`` never matches."""
    d = date_lit(day)
    return (F.col(valid_from) <= d) & (F.col(valid_to) >= d)


def valid_after(day: dt.date, valid_to: str = "valid_to") -> Column:
    """Unexpired at run time on ``day``: ``valid_to`` after the day, future versions included.

    A version ending on the run date has expired by the afternoon run; NULL never matches.
    """
    return F.col(valid_to) > date_lit(day)


def valid_through(day: dt.date, valid_to: str = "valid_to") -> Column:
    """``valid_to`` on or after ``day``, future versions included; NULL never matches."""
    return F.col(valid_to) >= date_lit(day)


def differs_null_safe(a: Column, b: Column) -> Column:
    """Two NULLs agree; one NULL beside a value differs."""
    return ~a.eqNullSafe(b)


def strict_match(a: Column, b: Column) -> Column:
    """Equal and both present; any NULL is a mismatch."""
    return F.coalesce(a == b, F.lit(False))


def is_not_exactly(col: Column, value: str) -> Column:
    """Not equal to ``value`` byte for byte, NULL included."""
    return ~col.eqNullSafe(F.lit(value))


def contains_any(col: Column, words) -> Column:
    """Case-sensitive substring match against any of ``words``; NULL gives false."""
    cond = F.lit(False)
    for word in words:
        cond = cond | F.coalesce(col.contains(word), F.lit(False))
    return cond
