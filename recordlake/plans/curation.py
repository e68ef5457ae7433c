"""Curation jobs: the stages of ``recordlake.plans.stages`` run over landed drops.

Batches are landing days in ascending order: each day is committed against
the pool built so far, so the first valid version of a complaint wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import utc_date
from recordlake.operators.entities import ENTITY_FIELDS, collection_schema
from recordlake.operators.records import keep_first
from recordlake.plans.complaints import (
    COMMITTED_COLUMNS,
    DEFAULT_SALT,
    DEFAULT_SEED,
    LANDING_COLUMNS,
    csv_only,
    ingest,
    newest_order,
    refine,
)
from recordlake.plans.drops_reports import _CLEAN_SQL, _DATE_SQL, _INGEST_CTE, _YES_NO_SQL
from recordlake.plans.stages import CurationRun, LakeLayout
from recordlake.session import fresh_dir
from recordlake.sources.landing import parse_csv_content
from recordlake.sources.tables import read_table, table_path


def pool_schema(extra: list[str] | None = None) -> str:
    """DDL of the pool written by these jobs: the commit columns plus text extras."""
    types = {
        "landed_at": "timestamp",
        "date_received": "date",
        "disputed": "boolean",
        "timely_response": "boolean",
        "ingested_at": "timestamp",
        "tags_trusted_labels": "boolean",
        "committed_at": "timestamp",
    }
    cols = [f"{c} {types.get(c, 'string')}" for c in COMMITTED_COLUMNS]
    cols += [f"{c} string" for c in extra or []]
    return ", ".join(cols)


def curate(
    spark: SparkSession,
    drops: DataFrame,
    lake_root: str,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
    at: dt.datetime | None = None,
    one_batch: bool = False,
) -> LakeLayout:
    """Curate landed rows into the lake, every landing day as its own batch, in one pass.

    The daily rules, stated over all pending days at once:

    * raw, trusted and refined staged tables are written with the landing day
      of each row; each stage reads the previous one back and removes it once written;
    * validation keeps the newest valid row per (day, complaint id);
    * a collection stores a complaint id on the first day it is the newest
      row of its entity, and never an id it already holds;
    * the pool gets each new complaint id once, in the version of the first
      day it was valid, with ``committed_at`` that day's greatest refined
      ``landed_at`` (the run clock of that day);
    * the pool is appended last.

    This equals running the days one after another in ascending order (see
    ``curate_day_by_day``), in a fixed number of Spark jobs however many days
    are pending. With ``one_batch`` all rows form a single batch instead
    (a later correction then wins) and ``at`` overrides the clock.
    Rows of files not ending in '.csv' are ignored; a batch without any valid
    row adds nothing.
    """
    run = CurationRun(spark, lake_root)
    run.ingest(drops, salt, seed, one_batch)
    run.finish(at)
    return run.lake


def landing_days(batch: DataFrame) -> list[dt.date]:
    """The distinct UTC landing days of '.csv' rows, ascending (a short list)."""
    days = csv_only(batch).select(utc_date("landed_at").alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def curate_day_by_day(
    spark: SparkSession,
    drops: DataFrame,
    lake_root: str,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
) -> LakeLayout:
    """The daily curation run one landing day at a time, oldest first.

    Gives the same tables as ``curate``; useful to catch up a backlog with
    bounded work per run. Each day's rows are selected with a range predicate
    on ``landed_at``, which Parquet scans push down.
    """
    lake = LakeLayout(lake_root)
    for day in landing_days(drops):
        start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        rows = drops.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end)))
        curate(spark, rows, lake_root, salt, seed)
    return lake


def rebuild(
    spark: SparkSession,
    sources: list[DataFrame],
    out_root: str,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
) -> LakeLayout:
    """Recompute the pool and collections from archived and still-landing drops as one batch.

    ``sources`` are the scans of the archive and of the landing folder (or any
    other drop tables); they are treated as a single batch, so a later
    correction wins here, unlike in the daily flow. ``out_root`` must be a
    fresh location: existing tables are never written over.
    """
    lake = LakeLayout(out_root)
    if read_table(spark, lake.pool) is not None:
        raise FileExistsError(f"rebuild target already holds a pool: {lake.pool}")
    batch = sources[0]
    for more in sources[1:]:
        batch = batch.unionByName(more, allowMissingColumns=True)
    clock = batch.agg(F.max("landed_at")).first()[0]
    return curate(spark, batch, out_root, salt, seed, at=clock, one_batch=True)


def read_pool(spark: SparkSession, lake: LakeLayout, extra: list[str] | None = None) -> DataFrame:
    """The pool a job wrote, with the commit columns (plus extras) in order."""
    return read_table(spark, lake.pool, pool_schema(extra)).select(*COMMITTED_COLUMNS, *(extra or []))


def read_collection(spark: SparkSession, lake: LakeLayout, name: str) -> DataFrame:
    """A collection a job wrote (empty when none was written)."""
    return read_table(spark, lake.collection(name), collection_schema(ENTITY_FIELDS[name]))


def curate_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the daily curation over all landed drops into a fresh lake; return its pool."""
    drops = spark.read.parquet(table_path(lake_dir, "complaint_drops"))
    lake = curate(spark, drops, fresh_dir(spark, "curate-daily"))
    return read_pool(spark, lake)


def rebuild_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild the pool and collections from all drops as one batch into a fresh lake.

    ``committed_at`` is the run clock: the greatest ``landed_at`` of the drops.
    """
    drops = spark.read.parquet(table_path(lake_dir, "complaint_drops"))
    return read_pool(spark, rebuild(spark, [drops], fresh_dir(spark, "rebuild")))


def landing_file_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """'.csv' landing files parsed by header, with ``file_name`` as ``drop_file``."""
    files = spark.read.parquet(table_path(lake_dir, "landing_files")).where(F.col("file_name").endswith(".csv"))
    rows = parse_csv_content(files, LANDING_COLUMNS, keep=["file_name", "landed_at"])
    return rows.withColumnRenamed("file_name", "drop_file")


def curate_landing_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the daily curation from raw landing CSV files through to the pool (``company`` kept)."""
    lake = curate(spark, landing_file_rows(spark, lake_dir), fresh_dir(spark, "curate-landing"))
    return read_pool(spark, lake, extra=["company"])


def single_pass_pool(drops: DataFrame, salt: str = DEFAULT_SALT, seed: int = DEFAULT_SEED) -> DataFrame:
    """The pool the daily flow ends with, computed in one pass (no per-day loop).

    A complaint keeps the newest version from the first landing day on which
    it was valid; ``committed_at`` is that day's greatest refined ``landed_at``.
    Used to check the day-by-day job and as a fast recomputation.
    """
    refined = refine(
        ingest(csv_only(drops), salt, seed).where(
            F.col("complaint_id").isNotNull() & F.col("consumer_message").isNotNull() & (F.col("consumer_message") != F.lit(""))
        )
    )
    refined = refined.withColumn("_day", utc_date("landed_at"))
    clocks = refined.groupBy(F.col("_day").alias("_clock_day")).agg(F.max("landed_at").alias("committed_at"))
    order, ties = newest_order(refined.drop("_day"))
    first = keep_first(refined, ["complaint_id"], [F.col("_day").isNull(), F.col("_day")] + order, ties)
    joined = first.join(F.broadcast(clocks), first["_day"] == clocks["_clock_day"], "inner")
    return joined.select(*COMMITTED_COLUMNS)


__all__ = [
    "LakeLayout",
    "curate",
    "curate_day_by_day",
    "curate_daily",
    "curate_landing_files",
    "landing_days",
    "landing_file_rows",
    "read_pool",
    "rebuild",
    "rebuild_lake",
    "single_pass_pool",
]


# SQL statements (DuckDB) of the pools the jobs end with, stated in one pass.

CURATION_ORDER_SQL = """ingested_at DESC NULLS LAST, drop_file DESC NULLS LAST, landed_at NULLS LAST,
               customer_name NULLS LAST, consumer_message NULLS LAST, date_received NULLS LAST, product NULLS LAST,
               sub_product NULLS LAST, issue NULLS LAST, sub_issue NULLS LAST, resolution NULLS LAST, tags NULLS LAST,
               via NULLS LAST, state NULLS LAST, zip_code NULLS LAST, disputed NULLS LAST, timely_response NULLS LAST,
               tags_trusted_labels NULLS LAST, tags_split NULLS LAST"""

_REFINED_COLUMNS_SQL = f"""drop_file, landed_at, complaint_id, customer_name, consumer_message,
         {_DATE_SQL.format(c='date_received')} AS date_received,
         product, sub_product, issue, sub_issue, resolution, tags, via, state, zip_code,
         {_YES_NO_SQL.format(c='disputed')} AS disputed, {_YES_NO_SQL.format(c='timely_response')} AS timely_response,
         ingested_at, tags_trusted_labels, tags_split, {_CLEAN_SQL.format(c='consumer_message')} AS text_cleaned"""

CURATE_DAILY_SQL = f"""WITH {_INGEST_CTE},
valid AS (SELECT *, CAST(landed_at AS DATE) AS day FROM ingested
          WHERE complaint_id IS NOT NULL AND consumer_message IS NOT NULL AND consumer_message <> ''),
clocks AS (SELECT day, max(landed_at) AS committed_at FROM valid GROUP BY day),
firsts AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY day ASC, {CURATION_ORDER_SQL}) AS rn FROM valid)
  WHERE rn = 1)
SELECT {_REFINED_COLUMNS_SQL}, clocks.committed_at
FROM firsts JOIN clocks USING (day)"""

REBUILD_LAKE_SQL = f"""WITH {_INGEST_CTE},
valid AS (SELECT * FROM ingested
          WHERE complaint_id IS NOT NULL AND consumer_message IS NOT NULL AND consumer_message <> ''),
firsts AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY {CURATION_ORDER_SQL}) AS rn FROM valid)
  WHERE rn = 1)
SELECT {_REFINED_COLUMNS_SQL}, (SELECT max(landed_at) FROM complaint_drops) AS committed_at
FROM firsts"""
