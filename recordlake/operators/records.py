"""Row-level operators: validity filters, newest-per-key, keyed difference, top-k.

"Newest row per key" is written as an arg-min aggregate (``min`` over a
struct of sort key and row) rather than a ``row_number`` window. An aggregate combines on
the map side before the shuffle, so a key holding a third of all rows still
reaches the reducer as one row per map task; a window would send every row
of that key to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlake.functions.common import as_col, desc_text, desc_time


def keep_valid(df: DataFrame, not_null: list[str], non_empty: list[str]) -> DataFrame:
    """Rows whose ``not_null`` columns are set and whose ``non_empty`` columns are neither NULL nor ''.

    White space alone passes: a narrative of blanks is still a narrative. The text test
    is ``coalesce(length(c), 0) > 0``: one reference to the column and no
    inferred NOT NULL filter, so an expensive expression behind ``c`` (such as
    redaction pushed into the filter) is evaluated once.
    """
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in non_empty:
        cond = cond & (F.coalesce(F.length(F.col(c)), F.lit(0)) > F.lit(0))
    return df.where(cond)


def keep_first(df: DataFrame, keys: list[str], order: list[Column], tie_break: list[str] | None = None) -> DataFrame:
    """One row per key: the row whose sort key is least, compared left to right.

    The sort key is the ``order`` parts (see ``recordlake.functions.desc_time``
    and ``desc_text``) followed by the ``tie_break`` columns
    ascending with NULL last. NULL keys form one group. With a tie-break that
    covers every column the result does not depend on row order or
    partitioning.

    Implemented as ``min`` over one struct holding the sort key and then the
    row: a partial (map-side) aggregate, in which the tie-break columns
    double as the row's payload, so each value is carried once.
    """
    cols = df.columns
    # Constant within a group, the keys add nothing to the order.
    tie_break = [c for c in tie_break or [] if c not in keys]
    fields = [p.alias(f"_k{i}") for i, p in enumerate(order)]
    for j, c in enumerate(tie_break):
        fields += [F.col(c).isNull().alias(f"_n{j}"), F.col(c).alias(f"_v_{c}")]
    fields += [F.col(c).alias(f"_v_{c}") for c in cols if c not in tie_break and c not in keys]
    best = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.min(F.struct(*fields)).alias("_best"))
    # Keys come from the grouping, so Spark knows that the result is still partitioned by them.
    return best.select(*[F.col(f"_key_{c}" if c in keys else f"_best._v_{c}").alias(c) for c in cols])


def keep_latest(df: DataFrame, keys: str | list[str], order: str, tiebreak: list[str] | None = None) -> DataFrame:
    """Newest row per key: greatest ``order`` (NULL last), then least ``tiebreak`` columns.

    Without ``tiebreak`` every other column breaks ties, so the winner never
    depends on row order. NULL keys form one group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ties = tiebreak if tiebreak is not None else tie_break_columns(df, skip=[*keys, order])
    dtype = dict(df.dtypes)[order]
    if dtype in ("timestamp", "timestamp_ntz", "date"):
        first = desc_time(order)
    elif dtype == "string":
        first = desc_text(order)
    else:
        first = [F.col(order).isNull(), -F.col(order)]
    return keep_first(df, keys, first, ties)


def stamp(df: DataFrame, name: str, at=None) -> DataFrame:
    """Add an audit time column: ``at`` if given, else the query's current time (one value per query)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of a column subset (NULL is a value)."""
    return df.select(*cols).distinct()


def tie_break_columns(df: DataFrame, skip: list[str] | None = None) -> list[str]:
    """Every column except ``skip``, in table order: a total tie-break."""
    skip = set(skip or [])
    return [c for c in df.columns if c not in skip]


def new_rows(staged: DataFrame, committed: DataFrame | None, key: str | list[str]) -> DataFrame:
    """Staged rows whose key is absent from ``committed``; all pass if there is no target.

    A plain anti join on the key column only (the target is pruned to it). NULL
    keys always pass an anti join, so validate first.
    """
    if committed is None:
        return staged
    keys = [key] if isinstance(key, str) else list(key)
    return staged.join(committed.select(*keys), keys, "left_anti")


def top_values(df: DataFrame, col: str, k: int, drop_null: bool = False, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts and rank from 1.

    Ties go to the smaller value in binary order, NULL after every value.
    Counting is a partial aggregate; ranking happens on at most ``k`` rows
    after a top-k (``TakeOrderedAndProject``), so no window sees the data.
    """
    src = df.where(F.col(col).isNotNull()) if drop_null else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    ordering = [F.col(count_name).desc(), F.col(col).asc_nulls_last()]
    top = counts.orderBy(*ordering).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
    return ranked.select("rank", col, count_name)


def recent_per_group(df: DataFrame, by: str | list[str], order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= n`` on a literal lets Spark insert a group limit before
    the shuffle (``WindowGroupLimit``), so each map task sends at most ``n``
    rows per group even when one group is huge.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= F.lit(n))


def sort_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Global sort before writing, so Parquet min/max statistics skip files on reads by key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def cluster_by(df: DataFrame, cols: list[str], skewed: bool = True) -> DataFrame:
    """Co-locate rows by ``cols`` for writing.

    With few, skewed values (products, issues) a plain hash repartition puts
    a whole product into one file; ``rebalance`` lets adaptive execution split
    hot partitions while keeping rows of one value together where it can.
    """
    if skewed:
        return df.hint("rebalance", *[as_col(c) for c in cols])
    return df.repartition(*[as_col(c) for c in cols])
