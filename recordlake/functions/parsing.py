"""Typing helpers for text received in CSV drops, and time-zone-free calendar math.

All calendar helpers work on epoch micro-seconds and day numbers, so results
are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.common import as_col

MICROS_PER_DAY = 86_400_000_000

# A received date: month '/' day '/' four-digit year, nothing else.
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def yes_no(col: Column | str) -> Column:
    """'yes' (any case) is true, 'no' (any case) is false, anything else NULL.

    No trimming and no abbreviations: ' yes', 'Y', 'N/A' and '' give NULL.
    This is deliberately not a cast, which would also accept 'y' or '1'.
    """
    low = F.lower(as_col(col))
    return F.when(low == F.lit("yes"), F.lit(True)).when(low == F.lit("no"), F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def parse_date(col: Column | str, fmt: str = "M/d/yyyy", shape: str | None = US_DATE_SHAPE) -> Column:
    """Text to date, NULL for anything that is not a real date of that format.

    ``try_to_date`` never throws under ANSI mode; ``shape`` first rejects text
    the lenient parser would otherwise accept (outer spaces, 2- or 5-digit years).
    """
    c = as_col(col)
    parsed = F.try_to_date(c, fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed).otherwise(F.lit(None).cast("date"))


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_to_timestamp(col: Column | str) -> Column:
    """A date as the timestamp of its midnight in UTC, so it can be averaged."""
    return F.timestamp_micros(F.unix_date(as_col(col)).cast("long") * F.lit(MICROS_PER_DAY))


def year_month(col: Column | str) -> list[Column]:
    """Partition columns ``year`` and ``month`` of a timestamp in UTC."""
    d = utc_date(col)
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def month_bucket(col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(as_col(col), "month")
