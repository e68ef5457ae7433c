"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def desc_text_key(col: Column | str) -> Column:
    """A string whose ascending order is the descending binary order of ``col``.

    Each hex digit of the UTF-8 bytes is complemented and a terminator that
    sorts after every hex digit is appended, so a prefix sorts after the longer
    string. This lets a single ``min``/``min_by`` aggregate express orderings
    that mix ascending and descending text, which keeps "newest row per key"
    a partially aggregated (map-side combined) operation instead of a window.
    """
    c = as_col(col)
    return F.concat(F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def desc_time(col: Column | str) -> list[Column]:
    """Sort-key parts for a timestamp or date, newest first, NULL last."""
    c = as_col(col)
    micros = F.unix_micros(c.cast("timestamp"))
    return [c.isNull(), -micros]


def desc_text(col: Column | str) -> list[Column]:
    """Sort-key parts for text in descending binary order, NULL last."""
    c = as_col(col)
    return [c.isNull(), desc_text_key(c)]
