"""Profiling aggregates: counts, distinct counts, shares, summaries, histograms, samples.

All of them are single aggregates or aggregates of aggregates, so Spark
combines partial results on the map side; nothing collects rows to the
driver. Global bounds (histogram range, totals) are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions import month_bucket


def row_counts(df: DataFrame, **conditions: Column) -> DataFrame:
    """One row: ``total`` and one count per named condition (NULL counts as false)."""
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    return df.agg(*aggs)


def distinct_counts(df: DataFrame, total: str | None = None, **key_sets: list[str]) -> DataFrame:
    """One row: the number of distinct values of each key set, NULL counting as a value.

    ``count(DISTINCT struct(...))`` counts a struct with NULL fields (it is a
    non-NULL value), which is what makes NULL a value here. With ``total``,
    the row count comes first under that name, from the same aggregate.
    """
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_distinct(F.struct(*cols)).alias(name) for name, cols in key_sets.items()]
    return df.agg(*aggs)


def count_by(df: DataFrame, keys: str | list[str], name: str = "n") -> DataFrame:
    """Rows per key; NULL keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Distinct values of one column and their frequencies."""
    return count_by(df, col, name)


def singleton_rate(df: DataFrame, key: str) -> DataFrame:
    """One row: distinct keys (NULL is one), keys seen exactly once, and their share."""
    per_key = count_by(df, key)
    return per_key.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") == F.lit(1)).alias("singles"),
    ).withColumn("share", F.try_divide(F.col("singles").cast("double"), F.col("customers").cast("double")))


def monthly_counts(df: DataFrame, date_col: str, by: str, name: str = "n") -> DataFrame:
    """Rows per (first day of month, ``by``), largest first.

    Order: ``n`` descending, month ascending with NULL first, ``by`` ascending.
    """
    counts = df.groupBy(month_bucket(date_col).alias("bucket"), F.col(by)).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col("bucket").asc_nulls_first(), F.col(by).asc_nulls_last())


def pivot_counts(df: DataFrame, row: str, col: Column, values: list | None = None) -> DataFrame:
    """Wide count table: one row per ``row`` value, one column per ``col`` value, 0 for gaps.

    Pass ``values`` to skip the extra job that finds the distinct column values
    (and to fix the column order). The aggregation itself is a normal
    partial + final aggregate keyed by (row, col).
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, values) if values is not None else grouped.pivot(col)
    out = pivoted.agg(F.count(F.lit(1)))
    return out.fillna(0, subset=[c for c in out.columns if c != row])


def row_shares(counts: DataFrame, row: str | list[str], count_col: str = "n", name: str = "share") -> DataFrame:
    """Each count divided by the total of its ``row`` group.

    The total comes from an aggregate joined back on the group key, not a
    window, so a hot group is summed on the map side.
    """
    rows = [row] if isinstance(row, str) else list(row)
    totals = counts.groupBy(*[F.col(r).alias(f"_g{i}") for i, r in enumerate(rows)]).agg(F.sum(count_col).alias("_total"))
    cond = None
    for i, r in enumerate(rows):
        part = F.col(r).eqNullSafe(F.col(f"_g{i}"))
        cond = part if cond is None else cond & part
    joined = counts.join(totals, cond, "inner")
    return joined.select(*counts.columns, (F.col(count_col) / F.col("_total")).alias(name))


def describe_numbers(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """One row: count, mean, sample stddev, min, exact quartiles and max of a numeric column.

    Quartiles interpolate linearly at position 1 + q(m - 1) over the sorted
    values (``percentile`` keeps value frequencies, so many repeated values
    cost little memory).
    """
    c = F.col(col)
    return df.agg(
        F.count(c).alias(count_name),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("stddev"),
        F.min(c).alias("min"),
        F.percentile(c, F.lit(0.25)).alias("p25"),
        F.percentile(c, F.lit(0.5)).alias("p50"),
        F.percentile(c, F.lit(0.75)).alias("p75"),
        F.max(c).alias("max"),
    )


def describe_dates(df: DataFrame, col: str) -> DataFrame:
    """One row over the non-NULL dates: count, distinct days, most common day (earliest on ties), first, last, NULLs."""
    per_day = df.groupBy(F.col(col).alias("day")).agg(F.count(F.lit(1)).alias("k"))
    known = per_day.where(F.col("day").isNotNull())
    top = F.min_by(F.struct(F.col("day"), F.col("k")), F.struct(-F.col("k"), F.col("day")))
    summary = known.agg(
        F.sum("k").cast("long").alias("n"),
        F.count(F.lit(1)).alias("days"),
        top.alias("_top"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    nulls = per_day.where(F.col("day").isNull()).select(F.sum("k")).scalar()
    return summary.select(
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        F.col("days"),
        F.col("_top.day").alias("top"),
        F.col("_top.k").alias("top_n"),
        F.col("first"),
        F.col("last"),
        F.coalesce(nulls, F.lit(0)).cast("long").alias("nulls"),
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the least and greatest value, every bin listed (0 included).

    A value v falls in bin floor(bins (v - lo) / (hi - lo)) + 1, the maximum in
    the last bin; a constant column gives a single bin. NULLs are ignored.
    Bounds come from one scalar subquery; counting is a partial aggregate;
    the ``bins`` output rows come from ``range``, not from the data.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    raw = F.floor(F.lit(float(bins)) * (F.col("v") - lo) / (hi - lo)) + F.lit(1)
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where(lo.isNotNull() & ((hi > lo) | (F.col("bin") == F.lit(1))))
    edges = grid.select(
        "bin",
        F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - F.lit(1)) * (hi - lo) / F.lit(float(bins))).alias("lower"),
        F.when(hi == lo, hi).otherwise(lo + F.col("bin") * (hi - lo) / F.lit(float(bins))).alias("upper"),
    )
    out = edges.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")).orderBy("bin")


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 519753, replace: bool = True) -> DataFrame:
    """Seeded Bernoulli/Poisson sample; with ``replace`` a row may appear several times.

    The same seed and partitioning repeat the same sample.
    """
    return df.sample(withReplacement=replace, fraction=fraction, seed=seed)


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k, repeatable)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
