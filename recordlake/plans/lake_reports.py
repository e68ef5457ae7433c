"""Reports on what the daily curation keeps: how collections grow, and which corrections the pool left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import utc_date
from recordlake.operators.entities import ENTITY_FIELDS
from recordlake.plans.curation import CURATE_DAILY_SQL, CURATION_ORDER_SQL, REBUILD_LAKE_SQL, curate, curate_daily, read_collection, rebuild_lake
from recordlake.plans.drops_reports import _INGEST_CTE
from recordlake.session import fresh_dir
from recordlake.sources.tables import table_path

# What a sender may correct.
CORRECTED_COLUMNS = [
    "customer_name", "consumer_message", "date_received", "product", "sub_product", "issue", "sub_issue",
    "resolution", "tags", "via", "state", "zip_code", "disputed", "timely_response",
]


def growth(rows: DataFrame, fields: list[str]) -> DataFrame:
    """(year, month, rows_added, new_entities) of one collection.

    An entity is new on the first day that adds a row of it; NULL is a value.
    Entities are found by one aggregate over the whole collection, however many
    batches it took, as a day adds at most one row of each.
    """
    added = rows.groupBy("year", "month").agg(F.count("*").alias("rows_added"))
    first = rows.groupBy(*fields).agg(F.min(F.struct(utc_date("ingested_at").alias("day"), "year", "month")).alias("first"))
    new = first.groupBy("first.year", "first.month").agg(F.count("*").alias("new_entities"))
    return added.join(new, ["year", "month"], "left").fillna(0, ["new_entities"])


def collection_growth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and new entities that each collection gained per ingestion month of the daily curation."""
    lake = curate(spark, spark.read.parquet(table_path(lake_dir, "complaint_drops")), fresh_dir(spark, "growth"))
    parts = [growth(read_collection(spark, lake, name), fields).withColumn("collection", F.lit(name)) for name, fields in ENTITY_FIELDS.items()]
    return reduce(DataFrame.unionByName, parts).select("collection", "year", "month", "rows_added", "new_entities")


def _growth_sql(name: str, fields: list[str]) -> str:
    keys = ", ".join(fields)
    return f"""
SELECT '{name}' AS collection, year(day)::INT AS year, month(day)::INT AS month, count(*) AS rows_added, count(*) FILTER (first_row = 1) AS new_entities
FROM (SELECT day, row_number() OVER (PARTITION BY {keys} ORDER BY day) AS first_row
      FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY day) AS first_day
            FROM (SELECT *, row_number() OVER (PARTITION BY day, {keys} ORDER BY ingested_at DESC, complaint_id) AS newest FROM valid)
            WHERE newest = 1)
      WHERE first_day = 1)
GROUP BY ALL"""


COLLECTION_GROWTH_SQL = f"""WITH {_INGEST_CTE},
valid AS (
  SELECT * FROM (
    SELECT *, CAST(landed_at AS DATE) AS day, row_number() OVER (PARTITION BY complaint_id, CAST(landed_at AS DATE) ORDER BY {CURATION_ORDER_SQL}) AS rn
    FROM ingested WHERE complaint_id IS NOT NULL AND consumer_message <> '')
  WHERE rn = 1)
{" UNION ALL ".join(_growth_sql(name, fields) for name, fields in ENTITY_FIELDS.items())}"""


def changed_cells(old: DataFrame, new: DataFrame, key: str, columns: list[str], names: tuple[str, str] = ("old_value", "new_value")) -> DataFrame:
    """(key, column_name, and both values as text) for every cell that differs between two versions of a table.

    Rows are matched on ``key``, which is unique and in both. NULL equals NULL and differs from every value.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"a.{c}").cast("string").alias(names[0]), F.col(f"b.{c}").cast("string").alias(names[1])) for c in columns])
    joined = old.select(key, *columns).alias("a").join(new.select(key, *columns).alias("b"), key)
    return joined.select(key, F.inline(F.filter(cells, lambda c: ~c[names[0]].eqNullSafe(c[names[1]]))))


def missed_corrections(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every value of the insert-only pool that a rebuild from all drops would change."""
    return changed_cells(curate_daily(spark, lake_dir), rebuild_lake(spark, lake_dir), "complaint_id", CORRECTED_COLUMNS, ("pool_value", "rebuilt_value"))


MISSED_CORRECTIONS_SQL = f"""WITH pool AS ({CURATE_DAILY_SQL}), rebuilt AS ({REBUILD_LAKE_SQL})
""" + " UNION ALL ".join(
    f"SELECT complaint_id, '{c}' AS column_name, CAST(p.{c} AS VARCHAR) AS pool_value, CAST(r.{c} AS VARCHAR) AS rebuilt_value "
    f"FROM pool p JOIN rebuilt r USING (complaint_id) WHERE p.{c} IS DISTINCT FROM r.{c}"
    for c in CORRECTED_COLUMNS
)
