"""Type coercions used when text or numbers move into typed tables.

Strict casts raise on bad input (the session runs in ANSI mode); the ``try_``
forms give null where the source promises nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_long(c: Column | str) -> Column:
    """Digits as text to a long; empty text gives null, other bad text raises."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("long")).otherwise(c.cast("long"))


def text_to_float32(c: Column | str) -> Column:
    """Decimal text to a 32-bit float; empty text gives null, other bad text raises."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("float")).otherwise(c.cast("float"))


def maybe_long(c: Column | str) -> Column:
    """Text to a long where it holds one, else null."""
    return _col(c).try_cast("long")


def round_to_int(c: Column | str) -> Column:
    """A fraction to the nearest integer, halves away from zero: 2.5 -> 3, -2.5 -> -3.

    A plain cast would truncate, so round first.
    """
    return F.round(_col(c)).cast("int")


def empty_if_null(c: Column | str) -> Column:
    """CSV text has no null: an absent field is the empty string."""
    return F.coalesce(_col(c), F.lit(""))
