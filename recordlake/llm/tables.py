"""Helpers that the operators share: written intermediate tables, text keys and distributed row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlake.session import fresh_dir

ASCII_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, with no lineage to lose."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is (plain ``lower`` does the same where all are ASCII)."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes: together a key for texts that stays unique over any corpus."""
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]


def numbered(df: DataFrame, group: str, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """``df`` with gapless numbers from 0 in each ``group``, in column ``name``.

    Rows are numbered by ``bucket``, then ``order``. Only the rows of one
    (group, bucket) meet in a task, so buckets should hold a bounded number.
    """
    df = df.withColumn("_bucket", bucket)
    sizes = df.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(F.col(group).alias("_group"), F.col("_bucket").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    joined = df.withColumn("_place", place).join(before, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_of")))
    return joined.withColumn(name, F.col("_before") + F.col("_place")).drop("_bucket", "_group", "_of", "_before", "_place")


def ranked(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """``df`` with gapless numbers from 0 by ``order`` in column ``name``, within each value of ``groups``.

    Rows are sorted over the whole cluster and only counted per task, so many
    tasks number a group of any size. ``groups`` may be empty and hold no nulls.
    """
    by = [*map(F.col, groups), *order]
    placed = written(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    runs = placed.groupBy(*groups, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*groups, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(runs, [*groups, "_part"]).withColumn(name, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")
