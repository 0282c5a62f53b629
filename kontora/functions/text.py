"""Text expressions: comparison keys and normalisations of source text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(c: Column) -> Column:
    """Comparison key that ignores letter case and trailing blanks."""
    return F.upper(F.rtrim(c))


def text_equals(c: Column, value: str) -> Column:
    return text_key(c) == F.lit(value.rstrip().upper())


def digits_only(c: Column) -> Column:
    """Keep only ASCII digits; an empty result becomes NULL."""
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(d != "", d)


def squeeze_blanks_upper(c: Column) -> Column:
    """Remove every blank and upper-case; an empty result becomes NULL."""
    d = F.upper(F.regexp_replace(c, r"\s", ""))
    return F.when(d != "", d)


def code_points(c: Column) -> Column:
    """Length in Unicode code points, combining marks and blanks included."""
    return F.char_length(c)


def changed(old: Column, new: Column) -> Column:
    """Differs, where a NULL on either side is never a change."""
    return old.isNotNull() & new.isNotNull() & (old != new)


def changed_null_safe(old: Column, new: Column) -> Column:
    """Differs, where NULL against a value is a change and NULL against NULL is not."""
    return ~old.eqNullSafe(new)
