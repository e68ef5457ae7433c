"""The daily curation as separate jobs, from tables and from a folder of CSV files, and what became of each record and file.

Every job can stop anywhere and be started again: the stages go on from the
lake's journal, and a folder run from the list of files that it wrote first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import utc_date
from recordlake.plans.complaints import DEFAULT_SALT, DEFAULT_SEED, LANDING_COLUMNS
from recordlake.plans.curation import CURATION_ORDER_SQL
from recordlake.plans.drops_reports import _INGEST_CTE
from recordlake.plans.stages import LANDING_DAY, RECORD_ID, STAGES, CurationRun, LakeLayout
from recordlake.session import fresh_dir
from recordlake.sources.files import Journal, move_all
from recordlake.sources.landing import read_csv_files_by_layout
from recordlake.sources.tables import read_table, table_path

FILE_SCHEMA = "path string, file_name string, modified timestamp, landed_at timestamp, archived_to string"
ACCOUNT_SCHEMA = "file_name string, landed_at timestamp, records long"


def run_stage(spark: SparkSession, lake_root: str, run_id: str, stage: str, drops: DataFrame | None = None) -> None:
    """One stage of a run as a job of its own; ``ingest`` takes the landed ``drops``, the others what the stage before wrote."""
    run = CurationRun(spark, lake_root, run_id, keep_staged=True)
    if stage == "ingest":
        run.ingest(drops)
    else:
        getattr(run, stage)()


def record_outcomes(spark: SparkSession, lake_root: str, run_id: str) -> DataFrame:
    """Where every raw record of a finished run ended up: (drop_file, landed_at, complaint_id, outcome).

    Outcomes: 'no id', 'no message', 'superseded' by a newer row of its day and
    id, 'already committed' on an earlier day, and 'committed'. The run must
    have kept its staged tables.
    """
    run = CurationRun(spark, lake_root, run_id)
    pool = spark.read.parquet(run.lake.pool).select("complaint_id", utc_date("landed_at").alias("_day"))
    valid = run.staged("trusted").select(RECORD_ID, LANDING_DAY, "complaint_id").join(pool, "complaint_id")
    valid = valid.select(RECORD_ID, (F.col(LANDING_DAY) == F.col("_day")).alias("_committed"))
    outcome = (
        F.when(F.col("complaint_id").isNull(), "no id")
        .when(F.coalesce(F.length("consumer_message"), F.lit(0)) == 0, "no message")
        .when(F.col("_committed").isNull(), "superseded")
        .when(F.col("_committed"), "committed")
        .otherwise("already committed")
    )
    return run.staged("raw").join(valid, RECORD_ID, "left").select("drop_file", "landed_at", "complaint_id", outcome.alias("outcome"))


def run_daily_stages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Run the five curation stages as five jobs over all landed drops, and tell where each record ended up."""
    root, run_id = fresh_dir(spark, "daily-stages"), "daily"
    drops = spark.read.parquet(table_path(lake_dir, "complaint_drops"))
    for stage in STAGES:
        run_stage(spark, root, run_id, stage, drops)
    return record_outcomes(spark, root, run_id)


RUN_DAILY_STAGES_SQL = f"""WITH {_INGEST_CTE},
judged AS (SELECT *, CAST(landed_at AS DATE) AS day, complaint_id IS NOT NULL AND coalesce(consumer_message, '') <> '' AS valid FROM ingested),
ranked AS (SELECT *, row_number() OVER (PARTITION BY complaint_id, day, valid ORDER BY {CURATION_ORDER_SQL}) AS rn,
                  min(CASE WHEN valid THEN day END) OVER (PARTITION BY complaint_id) AS first_day FROM judged)
SELECT drop_file, landed_at, complaint_id,
       CASE WHEN complaint_id IS NULL THEN 'no id' WHEN NOT valid THEN 'no message' WHEN rn > 1 THEN 'superseded'
            WHEN day > first_day THEN 'already committed' ELSE 'committed' END AS outcome
FROM ranked"""


def _landed_at(path: Column, modified: Column) -> Column:
    return modified


def landed_files(spark: SparkSession, landing_dir: str, landed_at: Callable[[Column, Column], Column] = _landed_at, glob: str = "*") -> DataFrame:
    """(path, file_name, modified, landed_at) of the files in a folder and those below it. No file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(landing_dir)
    name, modified = F.regexp_extract("path", r"([^/]+)$", 1), F.col("modificationTime")
    return files.select("path", name.alias("file_name"), modified.alias("modified"), landed_at(F.col("path"), modified).alias("landed_at"))


def _attempt(run: CurationRun, table: str) -> str:
    """A new folder for a table of this run; it counts once it is in the journal."""
    return f"{run.lake.root.rstrip('/')}/{table}/{run.run_id}.{uuid.uuid4().hex[:6]}"


def _finish_files(spark: SparkSession, run: CurationRun, landing_dir: str, landed_at: Callable[[Column, Column], Column], salt: str, seed: int) -> None:
    """Take a folder run from wherever it is to its end."""
    files = spark.read.schema(FILE_SCHEMA).parquet(run.journal.read("files", run.run_id)["path"])
    # Another file may have landed under the name of one that was archived before a stop.
    there = files.join(landed_files(spark, landing_dir), ["path", "modified"], "left_semi")
    # One path per file of the run: metadata, which Spark's listing of the scan holds too.
    moves = [(r["path"], r["archived_to"]) for r in there.select("path", "archived_to").collect()]
    if not run.done("ingest"):
        rows = read_csv_files_by_layout(spark, [path for path, _ in moves], LANDING_COLUMNS, landed_at)
        if rows is not None:
            run.ingest(rows.withColumnRenamed("file_name", "drop_file"), salt, seed)
    if not run.done("counted"):
        raw = run.staged("raw")
        out = _attempt(run, "accounts")
        counts = files.select("file_name", "landed_at", F.lit(0).cast("long").alias("records"))
        if raw is not None:
            counts = counts.unionByName(raw.groupBy(F.col("drop_file").alias("file_name"), "landed_at").agg(F.count("*").alias("records")))
        counts.groupBy("file_name", "landed_at").agg(F.sum("records").alias("records")).write.parquet(out)
        run.journal.write("counted", run.run_id, {"path": out})
    move_all(spark, moves)
    run.finish()
    run.journal.write("filed", run.run_id, {})


def curate_folder(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    archive_dir: str,
    landed_at: Callable[[Column, Column], Column] = _landed_at,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
) -> LakeLayout:
    """The daily job from a folder of CSV files to the pool: read every '.csv' file, archive it, curate its records.

    Files keep their place below the folder in the archive, where none is
    overwritten, and are moved once the raw table is written; others stay. Each
    landing day is a batch of its own, days ascending. ``landed_at`` gives a
    file's landing time from its path and modification time (default: the
    latter). A folder without such files changes nothing. A run that stopped is
    finished first, with the files it had begun with.
    """
    lake = LakeLayout(lake_root)
    journal = Journal(spark, lake.journal)
    for run_id in sorted(set(journal.names("files")) - set(journal.names("filed"))):
        _finish_files(spark, CurationRun(spark, lake_root, run_id), landing_dir, landed_at, salt, seed)
    files = landed_files(spark, landing_dir, landed_at, "*.csv")
    if not files.limit(1).count():
        return lake
    run = CurationRun(spark, lake_root)
    folder = landing_dir.rstrip("/").rpartition("/")[2]
    inside = F.substring_index("path", f"/{folder}/", -1)
    path = _attempt(run, "files")
    files.withColumn("archived_to", F.concat(F.lit(f"{archive_dir.rstrip('/')}/"), inside)).write.parquet(path)
    run.journal.write("files", run.run_id, {"path": path})
    _finish_files(spark, run, landing_dir, landed_at, salt, seed)
    return lake


def file_accounts(spark: SparkSession, landing_dir: str, lake_root: str, landed_at: Callable[[Column, Column], Column] = _landed_at) -> DataFrame:
    """One row per file that a folder job read or left: (file_name, landed_at, archived, records, committed).

    ``records`` were read from the file, and ``committed`` of the pool's rows
    came from it. Both are 0 for files still in the folder.
    """
    lake = LakeLayout(lake_root)
    journal = Journal(spark, lake.journal)
    paths = [journal.read("counted", run_id)["path"] for run_id in journal.names("counted")]
    read = spark.read.schema(ACCOUNT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ACCOUNT_SCHEMA)
    pool = read_table(spark, lake.pool, "drop_file string, landed_at timestamp")
    committed = pool.groupBy(F.col("drop_file").alias("file_name"), "landed_at").agg(F.count("*").alias("committed"))
    archived = read.join(committed, ["file_name", "landed_at"], "left").fillna(0, ["committed"]).withColumn("archived", F.lit(True))
    left = landed_files(spark, landing_dir, landed_at).select("file_name", "landed_at", F.lit(0).cast("long").alias("records"), F.lit(0).cast("long").alias("committed"), F.lit(False).alias("archived"))
    return archived.unionByName(left).select("file_name", "landed_at", "archived", "records", "committed")
