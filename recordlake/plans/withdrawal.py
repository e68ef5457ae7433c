"""Withdraw faulty drops: the lake as if their landing days had brought nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.operators.entities import ENTITY_FIELDS, PARTITION_COLUMNS
from recordlake.plans.complaints import DEFAULT_SALT, DEFAULT_SEED
from recordlake.plans.curation import CURATE_DAILY_SQL, curate, read_collection
from recordlake.plans.stages import LakeLayout
from recordlake.session import fresh_dir
from recordlake.sources.tables import append_partitioned, append_table, read_table, table_path

KEPT, WITHDRAWN = "complaint_drops", "withdrawn_drops"


def withdraw(
    spark: SparkSession,
    drops: DataFrame,
    lake: LakeLayout,
    out_root: str,
    first: dt.date,
    until: dt.date,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the lake without the drops of the landing days from ``first`` to before ``until`` (UTC); returns what became of their complaints.

    ``drops`` are all drops that ``lake`` was curated from, day by day. The new lake in ``out_root``, a fresh
    location, holds pool and collections as the daily curation gives them from the other drops, the archive
    ``complaint_drops`` of these, from which rebuilds start, and the withdrawn rows apart in ``withdrawn_drops``.

    Days before ``first`` never saw the faulty drops, so their rows are copied; only later days are curated again.
    Output: complaint_id, outcome ('replaced' or 'removed'), and drop_file and landed_at of the row that took the place.
    """
    new = LakeLayout(out_root)
    if read_table(spark, new.pool) is not None:
        raise FileExistsError(f"withdrawal target already holds a pool: {new.pool}")
    start, end = (F.lit(dt.datetime.combine(d, dt.time(0), tzinfo=dt.timezone.utc)) for d in (first, until))
    faulty = (F.col("landed_at") >= start) & (F.col("landed_at") < end)
    archive = f"{out_root.rstrip('/')}/archive"
    append_table(drops.where(~faulty), table_path(archive, KEPT))
    append_table(drops.where(faulty), table_path(archive, WITHDRAWN))
    pool = read_table(spark, lake.pool)
    append_table(pool.where(F.col("landed_at") < start), new.pool)
    for name in ENTITY_FIELDS:
        append_partitioned(read_collection(spark, lake, name).where(F.col("ingested_at") < start), new.collection(name), PARTITION_COLUMNS)
    kept = spark.read.schema(drops.schema).parquet(table_path(archive, KEPT))
    curate(spark, kept.where(F.col("landed_at") >= end), out_root, salt, seed)
    now = read_table(spark, new.pool).select("complaint_id", "drop_file", "landed_at")
    outcome = F.when(F.col("landed_at").isNull(), "removed").otherwise("replaced").alias("outcome")
    return pool.where(faulty).select("complaint_id").join(now, "complaint_id", "left").select("complaint_id", outcome, "drop_file", "landed_at")


def withdraw_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Withdraw the drops that landed in March 2024: each complaint that lost its pool row, and the row that took its place."""
    drops = spark.read.parquet(table_path(lake_dir, "complaint_drops"))
    lake = curate(spark, drops, fresh_dir(spark, "before-withdrawal"))
    return withdraw(spark, drops, lake, fresh_dir(spark, "withdrawal"), dt.date(2024, 3, 1), dt.date(2024, 4, 1))


_FAULTY_SQL = "(landed_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00')"
WITHDRAW_DROPS_SQL = f"""WITH pool AS ({CURATE_DAILY_SQL}),
others AS (SELECT * FROM complaint_drops WHERE NOT {_FAULTY_SQL}),
replaced AS (WITH complaint_drops AS (SELECT * FROM others) SELECT * FROM ({CURATE_DAILY_SQL}))
SELECT p.complaint_id, CASE WHEN r.complaint_id IS NULL THEN 'removed' ELSE 'replaced' END AS outcome, r.drop_file, r.landed_at
FROM (SELECT complaint_id FROM pool WHERE {_FAULTY_SQL}) p LEFT JOIN replaced r USING (complaint_id)"""
