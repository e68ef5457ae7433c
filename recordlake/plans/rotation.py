"""Move a lake to new pseudonyms: another salt, another length, or both."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import pseudonymize
from recordlake.operators.entities import ENTITY_FIELDS, PARTITION_COLUMNS
from recordlake.plans.complaints import DEFAULT_SALT, csv_only
from recordlake.plans.curation import CURATE_DAILY_SQL, curate, read_collection, read_pool
from recordlake.plans.stages import LakeLayout
from recordlake.session import fresh_dir
from recordlake.sources.files import file_system
from recordlake.sources.tables import append_partitioned, append_table, read_table, table_path

NAMED = ["complaint_id", "customer_name"]


@dataclass(frozen=True)
class Pseudonyms:
    """How a lake's pseudonyms are made."""

    salt: str
    length: int = 12

    def of(self, col: str) -> Column:
        return pseudonymize(col, self.salt, length=self.length)


def renamed(rows: DataFrame, drops: DataFrame, old: Pseudonyms, new: Pseudonyms) -> DataFrame:
    """The rows of a lake table under new pseudonyms, each taken from the drop row that the table's row was made from.

    That drop row is found by landing time and old pseudonyms, and by its file if the table names it, so old
    pseudonyms that stand for several raw values are told apart. A row without a drop row gets a NULL complaint id.
    """
    return _linked(rows, _links(_keys(rows), drops, old, new))


def _keys(rows: DataFrame) -> list[str]:
    """The columns of a lake table by which its rows' drop rows are found."""
    return [c for c in ("ingested_at", "drop_file", *NAMED) if c in rows.columns]


def _links(keys: list[str], drops: DataFrame, old: Pseudonyms, new: Pseudonyms) -> DataFrame:
    """New pseudonyms for each value of ``keys`` that the drops give under old ones: (_ingested_at, ..., _new)."""
    values = {"ingested_at": F.col("landed_at"), "drop_file": F.col("drop_file")} | {c: old.of(c) for c in NAMED}
    made = F.struct(*[new.of(c).alias(c) for c in NAMED if c in keys])
    return csv_only(drops).where("complaint_id is not null").groupBy(*[values[c].alias(f"_{c}") for c in keys]).agg(F.min(made).alias("_new"))


def _linked(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the new pseudonyms that ``links`` has for them."""
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "customer_name" else F.col(c) == F.col(f"_{c}") for c in _keys(rows)]
    return rows.join(links, same, "left").select(*[F.col(f"_new.{c}").alias(c) if c in NAMED else F.col(c) for c in rows.columns])


def rotate(spark: SparkSession, lake: LakeLayout, drops: DataFrame, out_root: str, old: Pseudonyms, new: Pseudonyms) -> LakeLayout:
    """Write pool and collections to a fresh location under new pseudonyms; all other values stay, tags too.

    ``drops`` are the archived drops that the lake was curated from, with raw ids and names. Old pseudonyms meet new ones
    only within the joins: no written table holds both. The run fails if a row has no new pseudonym.
    The old lake stays as it is; remove it once readers have moved.
    """
    target = LakeLayout(out_root)
    if read_table(spark, target.pool) is not None:
        raise FileExistsError(f"rotation target already holds a pool: {target.pool}")
    old_rows = {name: read_collection(spark, lake, name) for name in ENTITY_FIELDS}
    # Most collections find their drop rows by the same columns: one join serves them all.
    for keys in {tuple(_keys(rows)) for rows in old_rows.values()}:
        alike = {name: rows for name, rows in old_rows.items() if tuple(_keys(rows)) == keys}
        tagged = [rows.withColumn("_table", F.lit(name)) for name, rows in alike.items()]
        moved = _linked(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged), _links(list(keys), drops, old, new)).persist()
        for name, rows in alike.items():
            append_partitioned(moved.where(F.col("_table") == name).select(*rows.columns), target.collection(name), PARTITION_COLUMNS)
        moved.unpersist()
    for name in ENTITY_FIELDS:
        _check(read_collection(spark, target, name), target.collection(name))
    append_table(renamed(read_table(spark, lake.pool), drops, old, new), target.pool)
    _check(read_table(spark, target.pool), target.pool)
    return target


def _check(rows: DataFrame, path: str) -> None:
    missing = rows.where("complaint_id is null").count()
    if missing:
        raise ValueError(f"{missing} rows of {path} come from none of the given drops, so they have no new pseudonyms")


def rotate_pseudonyms(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The pool of the daily curation, moved from 12 characters under one salt to 32 under another."""
    drops = spark.read.parquet(table_path(lake_dir, "complaint_drops"))
    old_root = fresh_dir(spark, "old-pseudonyms")
    old = curate(spark, drops, old_root)
    lake = rotate(spark, old, drops, fresh_dir(spark, "new-pseudonyms"), Pseudonyms(DEFAULT_SALT), Pseudonyms("lake-salt-02", 32))
    fs, folder = file_system(spark, old_root)
    fs.delete(folder, True)
    return read_pool(spark, lake)


ROTATE_PSEUDONYMS_SQL = f"""WITH pool AS ({CURATE_DAILY_SQL}),
links AS (
  SELECT DISTINCT drop_file AS f, landed_at AS t, substr(sha256('lake-salt-01' || complaint_id), 1, 12) AS c, substr(sha256('lake-salt-01' || customer_name), 1, 12) AS n,
         substr(sha256('lake-salt-02' || complaint_id), 1, 32) AS new_id, substr(sha256('lake-salt-02' || customer_name), 1, 32) AS new_name
  FROM complaint_drops)
SELECT pool.* REPLACE (new_id AS complaint_id, new_name AS customer_name)
FROM pool JOIN links ON drop_file = f AND landed_at = t AND complaint_id = c AND customer_name IS NOT DISTINCT FROM n"""
