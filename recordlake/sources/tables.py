"""Parquet tables of the lake: scans that tolerate a missing target, and sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a folder, as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """Parquet scan; a missing path counts as an empty table.

    With ``schema`` the result is an empty DataFrame of that schema when the
    path is missing (an empty partitioned write leaves no inferable schema, so
    targets that may be empty should always be read with one). Without it a
    missing path gives None. Only a missing path is tolerated; other errors
    propagate.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def read_existing(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A target table read with ``schema``, or None when it is missing or holds no data files.

    Lets a writer skip comparing against a target that does not exist yet.
    """
    if read_table(spark, path) is None:
        return None
    return read_table(spark, path, schema)


def append_table(df: DataFrame, path: str) -> None:
    """Append to a Parquet table."""
    df.write.mode("append").parquet(path)


def append_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Append to a Parquet table laid out in folders by ``by`` (e.g. year, month).

    Rows are first rebalanced on ``by``: adaptive execution packs small
    folders into few tasks and splits a large one over several, so each
    folder gets a few well-sized files rather than one per input task.
    """
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table."""
    df.write.mode("overwrite").parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it has fewer partitions than cores.

    A table stored as one large row group scans as a single task, so
    CPU-heavy row work after it (redaction, hashing) would run on one core.
    Large tables already scan as many partitions and are left as they are,
    so this adds a shuffle only where it buys parallelism.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
