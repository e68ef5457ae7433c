"""Incremental ingestion and curation of landing folders with Structured Streaming.

Each landed file is processed once: the file source records processed files
in the checkpoint, however old they are. Once a run has ended, the files it read
are moved to the archive folder, none over another, so the landing folder holds
only what still has to be read. Runs use ``trigger(availableNow=True)``: process
everything landed so far, then stop, the shape of a scheduled daily job.

A file is known by its path. One sent again under the name of an earlier file
would never be read, so a run that finds such a file raises an error naming it
before it processes or archives anything.

Sinks are idempotent per micro-batch, so a restart that replays the last
batch adds nothing twice:

* raw ingestion overwrites a folder named after the batch id;
* curation keeps a journal of the batches it has landed and the stages it has
  done (see ``recordlake.plans.stages``).

A micro-batch may hold a part of a landing day, or several days. Curation
therefore lands the rows of every batch in the raw zone by day, and runs the
stages over a day only when it is over.

The committed pool is the deduplication state; no watermark is used, since a
watermark would forget old ids and let a late resend be committed twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlake.plans.complaints import DEFAULT_SALT, DEFAULT_SEED, LANDING_COLUMNS, ingest
from recordlake.plans.curation import LakeLayout, read_pool
from recordlake.plans.stages import curate_landed_days, land_batch
from recordlake.sources.files import move_all
from recordlake.sources.landing import parse_csv_content, read_csv_files_by_layout
from recordlake.sources.tables import read_table

# The fixed schema of Spark's whole-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Rows of a landing table that holds one CSV file each.
CONTENT_SCHEMA = "file_name string, landed_at timestamp, content string"
# Beyond the age of any file: a late one is read however old it is.
ANY_AGE = "36500d"


def _same_path(path: Column) -> Column:
    """One spelling of a local path, which Spark writes with one or three slashes."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _landed_again(spark: SparkSession, landing_dir: str, log_dir: str, glob: str) -> DataFrame:
    """(path, changed) of the landed files whose names the log has: changed since they were read, or not."""
    read = read_table(spark, log_dir, "path string, modified timestamp").groupBy("path").agg(F.max("modified").alias("modified"))
    landed = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(landing_dir)
    landed = landed.select(_same_path(F.col("path")).alias("path"), "modificationTime")
    return landed.join(read, "path").select("path", (F.col("modificationTime") > F.col("modified")).alias("changed"))


def _refuse_resent(spark: SparkSession, landing_dir: str, log_dir: str, glob: str) -> None:
    """Raise if a landed file has changed since an earlier run read one of its name."""
    changed = _landed_again(spark, landing_dir, log_dir, glob).where("changed")
    names = [r["path"] for r in changed.select("path").orderBy("path").limit(20).collect()]
    if names:
        raise ValueError(f"landed again under the name of a file already read; rename to have them read: {names}")


def _archive_read(spark: SparkSession, landing_dir: str, archive_dir: str, log_dir: str, glob: str) -> None:
    """Move every file that was read from the landing folder to its place under the archive folder."""
    # One path per file that landed since the last run: metadata, which Spark's own listing holds too.
    paths = [r["path"] for r in _landed_again(spark, landing_dir, log_dir, glob).where("not changed").collect()]
    folder = landing_dir.rstrip("/").rpartition("/")[2]
    inside = lambda path: path.rpartition(f"/{folder}/")[2] if f"/{folder}/" in path else path.rpartition("/")[2]
    move_all(spark, [(path, f"{archive_dir.rstrip('/')}/{inside(path)}") for path in paths])


def _process(
    spark: SparkSession,
    fmt: str,
    schema: StructType | str,
    handle: Callable[[DataFrame, str], object],
    landing_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    glob: str = "*",
    max_files: int | None = None,
) -> None:
    """Call ``handle`` with every micro-batch of the files landed so far and its name, log which files were read, and archive them.

    A batch has the same name whenever it is handed over, and no other batch has it.
    """
    log_dir = f"{checkpoint_dir.rstrip('/')}.files"
    _refuse_resent(spark, landing_dir, log_dir, glob)
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "binaryFile":
        # Paths and times alone: no file is read whole.
        files = reader.option("recursiveFileLookup", "true").load(landing_dir).select("path", F.col("modificationTime").alias("modified"))
    else:
        files = reader.load(landing_dir).select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"))
    # The stream's id lives in its checkpoint; it is known once the stream has started.
    stream_id: Future[str] = Future()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch, f"{stream_id.result()}-{batch_id}")
        read = batch.select("path", "modified").distinct().select(_same_path(F.col("path")).alias("path"), "modified")
        read.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    query = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    stream_id.set_result(query.id)
    query.awaitTermination()
    # Only now is every batch in the checkpoint, so that none needs its files again.
    _archive_read(spark, landing_dir, archive_dir, log_dir, glob)


def _landed_rows(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    """The records of a micro-batch of CSV files, with one Spark scan per header layout."""
    # One path per landed file of this micro-batch: metadata, bounded by the trigger size.
    rows = read_csv_files_by_layout(spark, [r["path"] for r in files.select("path").collect()], LANDING_COLUMNS)
    return None if rows is None else rows.withColumnRenamed("file_name", "drop_file")


def ingest_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
    max_files_per_trigger: int | None = 1000,
) -> None:
    """Ingest every '.csv' file of a landing folder into the raw zone, once per file.

    Files of any size stream through. Records are pseudonymised, redacted and
    tagged; ``landed_at`` is the file's modification time and ``drop_file`` its
    name. Each micro-batch is written to ``raw_dir/batch=<id>`` in overwrite
    mode, so a replayed batch replaces its own earlier attempt.
    """

    def handle(files: DataFrame, batch: str) -> None:
        rows = _landed_rows(spark, files)
        if rows is not None:
            ingest(rows, salt, seed).write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/batch={batch}")

    _process(spark, "binaryFile", BINARY_FILE_SCHEMA, handle, landing_dir, archive_dir, checkpoint_dir, "*.csv", max_files_per_trigger)


def ingest_content_stream(
    spark: SparkSession, landing_dir: str, raw_dir: str, archive_dir: str, checkpoint_dir: str, salt: str = DEFAULT_SALT, seed: int = DEFAULT_SEED
) -> None:
    """``ingest_landing_stream`` for a sender that lands Parquet files of (file_name, landed_at, content) rows.

    Each row is a whole CSV file; rows may share a name.
    """

    def handle(files: DataFrame, batch: str) -> None:
        rows = parse_csv_content(files.where(F.col("file_name").endswith(".csv")), LANDING_COLUMNS, keep=["file_name", "landed_at"])
        rows = rows.withColumnRenamed("file_name", "drop_file")
        ingest(rows, salt, seed).write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/batch={batch}")

    _process(spark, "parquet", CONTENT_SCHEMA, handle, landing_dir, archive_dir, checkpoint_dir)


def curate_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    archive_dir: str,
    checkpoint_dir: str,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
    before: dt.date | None = None,
    max_files_per_trigger: int | None = 1000,
) -> LakeLayout:
    """The daily job from a folder of CSV files to the pool: read what landed, archive it, curate the days that are over.

    A file's landing day is that of its modification time. Days from ``before``
    on (default: today, in UTC) wait for a later run, as more of them may land.
    """

    def handle(files: DataFrame, batch: str) -> None:
        rows = _landed_rows(spark, files)
        if rows is not None:
            land_batch(spark, lake_root, rows, batch, salt, seed)

    _process(spark, "binaryFile", BINARY_FILE_SCHEMA, handle, landing_dir, archive_dir, checkpoint_dir, "*.csv", max_files_per_trigger)
    curate_landed_days(spark, lake_root, before)
    return LakeLayout(lake_root)


def curate_drop_stream(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    archive_dir: str,
    checkpoint_dir: str,
    schema: StructType | str,
    salt: str = DEFAULT_SALT,
    seed: int = DEFAULT_SEED,
    max_files_per_trigger: int | None = None,
    before: dt.date | None = None,
) -> LakeLayout:
    """Curate landed Parquet files of drop rows, one landing day after the other, once each day is over.

    However files are dealt out to micro-batches, the pool becomes what the
    daily batch job makes of the same rows. Days from ``before`` on (default:
    today, in UTC) wait for a later run.
    """

    def handle(rows: DataFrame, batch: str) -> None:
        land_batch(spark, lake_root, rows.drop("path", "modified"), batch, salt, seed)

    _process(spark, "parquet", schema, handle, landing_dir, archive_dir, checkpoint_dir, max_files=max_files_per_trigger)
    curate_landed_days(spark, lake_root, before)
    return LakeLayout(lake_root)


def read_curated_pool(spark: SparkSession, lake_root: str) -> DataFrame:
    """The pool written by a curation stream."""
    return read_pool(spark, LakeLayout(lake_root))
