"""Every version of each complaint, with the time that it held.

The pool keeps a complaint as it was first committed. The history keeps all versions, so that
a complaint can be seen as it was known on any day. Layout::

    <root>/added=<n>-<id>/is_open=<true|false>    versions written when days were added
    <root>/journal/added/<n>                      the days held by then, and the folders that count

Closed versions are never written again: adding days reads and rewrites open versions only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlake.functions import utc_date
from recordlake.plans.complaints import DEFAULT_SALT, DEFAULT_SEED, csv_only, ingest, refine, validate
from recordlake.plans.curation import CURATION_ORDER_SQL, _REFINED_COLUMNS_SQL, landing_days, pool_schema
from recordlake.plans.drops_reports import _INGEST_CTE
from recordlake.plans.lake_reports import CORRECTED_COLUMNS
from recordlake.plans.stages import LANDING_DAY
from recordlake.session import fresh_dir
from recordlake.sources.files import Journal
from recordlake.sources.tables import spread, table_path

HISTORY_COLUMNS = ["complaint_id", "version", *CORRECTED_COLUMNS, "valid_from", "valid_to"]


def _schema() -> str:
    types = {c.split()[0]: c for c in pool_schema().split(", ")} | {"version": "version int", "valid_from": "valid_from timestamp", "valid_to": "valid_to timestamp"}
    return ", ".join([types[c] for c in HISTORY_COLUMNS] + ["added string", "is_open boolean"])


class History:
    """The versions of all complaints under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.journal = Journal(spark, f"{self.root}/journal")

    def _state(self) -> dict:
        entries = self.journal.names("added")
        return self.journal.read("added", entries[-1]) if entries else {"days": [], "folders": []}

    def _rows(self, folders: list[str]) -> DataFrame:
        """All versions in the folders, with ``is_open`` and the folder that holds them."""
        if not folders:
            return self.spark.createDataFrame([], _schema())
        return self.spark.read.schema(_schema()).option("basePath", self.root).parquet(*[f"{self.root}/added={f}" for f in folders])

    def versions(self) -> DataFrame:
        """One row per version; ``valid_to`` is NULL for the one that holds now."""
        folders = self._state()["folders"]
        rows = self._rows(folders)
        # An open version was carried on into the next folder.
        return rows.where(~F.col("is_open") | (F.col("added") == F.lit(folders[-1] if folders else ""))).select(*HISTORY_COLUMNS)

    def as_of(self, at: dt.datetime) -> DataFrame:
        """Each complaint as it was known at a time."""
        time = F.lit(at).cast("timestamp")
        return self.versions().where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))

    def add(self, drops: DataFrame, salt: str = DEFAULT_SALT, seed: int = DEFAULT_SEED) -> None:
        """Add all landing days of the drops that the history doesn't hold yet, each day whole.

        A complaint's row of a day is the newest valid one. It starts a version if it differs from the
        row before it, and closes the version before. Days that the history holds change nothing;
        a new day before its last one is an error, as later versions are numbered already.
        """
        state = self._state()
        days = [d for d in landing_days(drops) if d.isoformat() not in state["days"]]
        if not days:
            return
        if state["days"] and days[0].isoformat() < state["days"][-1]:
            raise ValueError(f"{days[0]} is older than {state['days'][-1]}, the last day of the history")
        start = dt.datetime.combine(days[0], dt.time(0), tzinfo=dt.timezone.utc)
        raw = ingest(csv_only(spread(drops.where(F.col("landed_at") >= F.lit(start)))), salt, seed)
        rows = refine(validate(raw.withColumn(LANDING_DAY, utc_date("landed_at")), [LANDING_DAY]))
        folder = f"{len(self.journal.names('added')):08d}-{uuid.uuid4().hex[:6]}"
        held = self._rows(state["folders"][-1:]).where("is_open")
        _versions(held, rows).write.partitionBy("is_open").parquet(f"{self.root}/added={folder}")
        entry = {"days": state["days"] + [d.isoformat() for d in days], "folders": state["folders"] + [folder]}
        self.journal.write("added", folder.partition("-")[0], entry)


def _versions(held: DataFrame, rows: DataFrame) -> DataFrame:
    """The open versions ``held``, gone on with by the rows of later days: at most one a day and complaint."""
    both = held.select("complaint_id", "version", *CORRECTED_COLUMNS, "valid_from").unionByName(
        rows.select("complaint_id", F.lit(None).cast("int").alias("version"), *CORRECTED_COLUMNS, F.col("landed_at").alias("valid_from"))
    )
    in_order = Window.partitionBy("complaint_id").orderBy("valid_from")
    values = F.struct(*CORRECTED_COLUMNS)
    changes = both.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before")))
    first = F.coalesce(F.first("version").over(in_order), F.lit(1))
    numbered = changes.withColumns({"version": (first + F.row_number().over(in_order) - 1).cast("int"), "valid_to": F.lead("valid_from").over(in_order)})
    return numbered.select(*HISTORY_COLUMNS, F.col("valid_to").isNull().alias("is_open"))


def complaint_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every version of each landed complaint, with the time from and to which it held."""
    history = History(spark, fresh_dir(spark, "history"))
    history.add(spark.read.parquet(table_path(lake_dir, "complaint_drops")))
    return history.versions()


_VALUES_SQL = ", ".join(CORRECTED_COLUMNS)
COMPLAINT_HISTORY_SQL = f"""WITH {_INGEST_CTE},
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_id, CAST(landed_at AS DATE) ORDER BY {CURATION_ORDER_SQL}) AS rn
    FROM ingested WHERE complaint_id IS NOT NULL AND consumer_message <> '')
  WHERE rn = 1),
refined AS (SELECT {_REFINED_COLUMNS_SQL} FROM newest),
packed AS (SELECT *, row({_VALUES_SQL}) AS vals FROM refined),
marked AS (SELECT *, lag(vals) OVER w IS DISTINCT FROM vals AS starts FROM packed WINDOW w AS (PARTITION BY complaint_id ORDER BY landed_at))
SELECT complaint_id, CAST(row_number() OVER w AS INT) AS version, {_VALUES_SQL}, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY complaint_id ORDER BY landed_at)"""
