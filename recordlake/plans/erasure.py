"""Erase a customer from every table of the lake, on request.

Nothing is changed in place: all tables are written anew without the customer,
checked for traces, and then made the current version in one step. Readers find
the tables through ``current_tables`` and never see some old and some new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import pseudonymize
from recordlake.plans.complaints import DEFAULT_SALT
from recordlake.session import fresh_dir
from recordlake.sources.files import Journal
from recordlake.sources.tables import table_path

TABLES = ("complaint_drops", "complaint_pool", "complaint_vectors", "encoder_runs")
RECORD = "struct<complaint_id:string,committed_at:timestamp>"


def current_tables(spark: SparkSession, lake_root: str) -> str:
    """The folder of the lake's current table version: that of the last erasure, or the lake itself."""
    versions = Journal(spark, f"{lake_root.rstrip('/')}/versions").names("current")
    return Journal(spark, f"{lake_root.rstrip('/')}/versions").read("current", versions[-1])["path"] if versions else lake_root


def _raw_id(table: str, salt: str) -> Column:
    """A row's complaint as a pseudonym; the archived drops hold raw ids."""
    return pseudonymize("complaint_id", salt) if table == "complaint_drops" else F.col("complaint_id")


def _named(table: str, names: list[str], salt: str) -> Column:
    name = pseudonymize("customer_name", salt) if table == "complaint_drops" else F.col("customer_name")
    return F.coalesce(name.isin(names), F.lit(False))


def _complaints(tables: dict[str, DataFrame], names: list[str], salt: str) -> DataFrame:
    """(erased): ids of all complaints that drops or pool hold under one of the names."""
    found = [tables[t].where(_named(t, names, salt)).select(_raw_id(t, salt).alias("erased")) for t in ("complaint_drops", "complaint_pool")]
    return found[0].union(found[1]).where("erased is not null").distinct()


def _without(table: str, rows: DataFrame, ids: DataFrame, names: list[str], salt: str) -> DataFrame:
    """The rows of a table that stay; of training runs, all rows with the records that stay."""
    if table != "encoder_runs":
        kept = rows.where(~_named(table, names, salt)) if "customer_name" in rows.columns else rows
        return kept.join(ids, _raw_id(table, salt) == F.col("erased"), "left_anti")
    runs = rows.withColumn("_run", F.monotonically_increasing_id()).checkpoint(eager=True)
    records = runs.select("_run", F.posexplode("records").alias("_at", "_record"))
    records = records.join(ids, F.col("_record.complaint_id") == F.col("erased"), "left_anti")
    lists = records.groupBy("_run").agg(F.sort_array(F.collect_list(F.struct("_at", "_record")))["_record"].alias("_left"))
    left = F.when(F.col("records").isNotNull(), F.coalesce("_left", F.array().cast(f"array<{RECORD}>")))
    return runs.join(lists, "_run", "left").withColumn("records", left).drop("_run", "_left")


def _size(table: str, rows: DataFrame) -> int:
    """Rows, or for training runs the records in them."""
    counted = F.sum(F.when(F.col("records").isNull(), 0).otherwise(F.size("records"))) if table == "encoder_runs" else F.count("*")
    return rows.agg(counted).first()[0] or 0


def erase(spark: SparkSession, tables: dict[str, DataFrame], lake_root: str, names: list[str], salt: str = DEFAULT_SALT) -> DataFrame:
    """Write a new version of ``tables`` under ``lake_root`` without the customer of these pseudonyms; returns the counts.

    A complaint is the customer's if a drop or the pool has it under one of the
    names; it goes from every table, with all rows of its id. The new version
    becomes current only if no trace is left in it. Returns (table_name,
    removed, kept), counting rows, or single records of ``encoder_runs``.
    """
    ids = _complaints(tables, names, salt).checkpoint(eager=True)
    version = f"{lake_root.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    counts = []
    for table, rows in tables.items():
        path = table_path(version, table)
        _without(table, rows, ids, names, salt).write.parquet(path)
        written = spark.read.parquet(path)
        kept = _size(table, written)
        if _size(table, _without(table, written, ids, names, salt)) != kept:
            raise RuntimeError(f"{path} still holds rows of the customer; the lake is unchanged")
        counts.append((table, _size(table, rows) - kept, kept))
    journal = Journal(spark, f"{lake_root.rstrip('/')}/versions")
    journal.write("current", f"{len(journal.names('current')):08d}", {"path": version})
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")


def erase_customer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Erase one customer, who filed under two pseudonyms, from all four tables; one row of counts per table."""
    names = ["5f0c1e9a7b24", spark.range(1).select(pseudonymize(F.lit("Oriel Vantasker"), DEFAULT_SALT)).first()[0]]
    tables = {t: spark.read.parquet(table_path(lake_dir, t)) for t in TABLES}
    return erase(spark, tables, fresh_dir(spark, "erasure"), names)


ERASE_CUSTOMER_SQL = """WITH names AS (SELECT unnest(['5f0c1e9a7b24', substr(sha256('lake-salt-01' || 'Oriel Vantasker'), 1, 12)]) AS name),
drops AS (SELECT substr(sha256('lake-salt-01' || complaint_id), 1, 12) AS id, substr(sha256('lake-salt-01' || customer_name), 1, 12) AS name FROM complaint_drops),
ids AS (SELECT id FROM drops WHERE name IN (FROM names) AND id IS NOT NULL
        UNION SELECT complaint_id FROM complaint_pool WHERE customer_name IN (FROM names)),
rows AS (
  SELECT 'complaint_drops' AS table_name, coalesce(name IN (FROM names), false) OR coalesce(id IN (FROM ids), false) AS gone FROM drops
  UNION ALL SELECT 'complaint_pool', coalesce(customer_name IN (FROM names), false) OR complaint_id IN (FROM ids) FROM complaint_pool
  UNION ALL SELECT 'complaint_vectors', complaint_id IN (FROM ids) FROM complaint_vectors
  UNION ALL SELECT 'encoder_runs', coalesce(r.complaint_id IN (FROM ids), false) FROM (SELECT unnest(records) AS r FROM encoder_runs))
SELECT t AS table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept
FROM (SELECT unnest(['complaint_drops', 'complaint_pool', 'complaint_vectors', 'encoder_runs']) AS t) LEFT JOIN rows ON t = table_name GROUP BY t"""
