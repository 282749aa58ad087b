"""Text helpers: Unicode stripping and message rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, tabs and no-break spaces included
    (``trim`` removes only spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def render_list(items: Column, quote: bool = False) -> Column:
    """Render an array as ``[a, b]``; with ``quote`` each item is written as ``'a'``."""

    def item(x: Column) -> Column:
        text = x.cast("string")
        return F.concat(F.lit("'"), text, F.lit("'")) if quote else text

    return F.concat(F.lit("["), F.array_join(F.transform(items, item), ", "), F.lit("]"))


def python_str(col: Column) -> Column:
    """Render a scalar as Python's ``str`` does: NULL as ``None``."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def whole_number(col: Column) -> Column:
    """A number rounded to a whole number, halves to even, as text."""
    return F.bround(col, 0).cast("decimal(38,0)").cast("string")
