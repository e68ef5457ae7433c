"""Column profile as one struct, usable inside any aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.common import as_col


def column_stats(col: Column | str) -> Column:
    """``struct(min, max, avg, count, countDistinct)`` of a timestamp column.

    ``avg`` is the mean of the values as epoch seconds (a double). NULLs are
    ignored; with no values min, max and avg are NULL and both counts are 0.
    Cast dates to timestamps first (see ``date_to_timestamp``).
    """
    c = as_col(col)
    return F.struct(
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.avg(F.unix_micros(c) / F.lit(1_000_000.0)).alias("avg"),
        F.count(c).alias("count"),
        F.count_distinct(c).alias("countDistinct"),
    )
