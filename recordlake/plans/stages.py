"""The curation stages as steps that write: ingest, validate, refine, extract, commit.

Layout of a lake folder written by these steps::

    <root>/raw/complaints.staged/run=<id>        raw staged rows of one run
    <root>/trusted/complaints.staged/run=<id>    valid, newest per id
    <root>/refined/complaints.staged/run=<id>    typed, cleaned, each file sorted by id
    <root>/refined/collections/<name>.parquet    entity collections, by year/month
    <root>/refined/complaints.parquet            the insert-only pool
    <root>/journal/<stage>/<id>                  what a finished stage wrote
    <root>/archive/...                           staged tables whose next stage is done

Each step reads the table that the step before it wrote, and puts that input
away once its own output is written. A step that the journal has as done is not
done again, so a run that stopped anywhere goes on from there, in the same
process or another: every attempt writes a folder of its own that counts only
once it is in the journal, and the anti joins against pool and collections make
it harmless to append a batch again.

Whole records are shuffled once in a run, by complaint id, to be validated. That
brings all days of a complaint together, so its first day is marked there and
then, and the later steps take the records as they are stored.

Staged tables tell the landing days apart by a column. Folders by day would hold
a small file for each task and day, as every task has rows of all days. Only rows
that wait for their day to be over (``land_batch``) lie in folders by day.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlake.functions import utc_date, year_month
from recordlake.operators.entities import ENTITY_FIELDS, PARTITION_COLUMNS, collection_schema, extract_entities
from recordlake.operators.records import keep_first, keep_valid, new_rows, tie_break_columns
from recordlake.plans.complaints import COMMITTED_COLUMNS, DEFAULT_SALT, DEFAULT_SEED, csv_only, ingest, refine, validate
from recordlake.sources.files import Journal, exists, file_system, move, names_in
from recordlake.sources.tables import append_partitioned, append_table, read_existing, spread, table_path

LANDING_DAY = "landing_day"
# Tells fully equal raw rows apart; not stored in the pool.
RECORD_ID = "record_id"
# Whether a row is of the first day of its run on which its complaint is valid; not stored in the pool.
FIRST_DAY = "first_day"
STAGES = ("ingest", "validate", "refine", "extract", "commit")
# The stage that writes each zone.
WRITTEN_BY = {"raw": "ingest", "trusted": "validate", "refined": "refine"}
LANDED = "landed"
# Staged text compresses so well that a scan task of the usual size would have over a million rows to sort.
# Spark counts 4 MB for opening a file, so that it gives a task about thirty files of this many rows.
STAGED_FILE_ROWS = 10_000


@dataclass(frozen=True)
class LakeLayout:
    """Paths of the curated lake under one root folder."""

    root: str

    def zone(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/complaints.staged"

    def staged(self, zone: str, run_id: str) -> str:
        return f"{self.zone(zone)}/run={run_id}"

    def archived(self, path: str) -> str:
        """Where a folder of the lake goes once it is used up."""
        root = self.root.rstrip("/")
        return f"{root}/archive{path.removeprefix(root)}"

    @property
    def journal(self) -> str:
        return f"{self.root.rstrip('/')}/journal"

    @property
    def pool(self) -> str:
        return table_path(f"{self.root.rstrip('/')}/refined", "complaints")

    def collection(self, name: str) -> str:
        return table_path(f"{self.root.rstrip('/')}/refined/collections", name)


def _raw_rows(drops: DataFrame, salt: str, seed: int, one_batch: bool = False) -> DataFrame:
    """Ingested rows of '.csv' files with their landing day and an id of their own."""
    day = F.lit(dt.date(1970, 1, 1)) if one_batch else utc_date("landed_at")
    record = F.concat(F.lit(f"{uuid.uuid4().hex[:8]}-"), F.monotonically_increasing_id().cast("string"))
    return ingest(csv_only(spread(drops)), salt, seed).withColumn(RECORD_ID, record).withColumn(LANDING_DAY, day)


def _read_staged(spark: SparkSession, base: str, entry: dict) -> DataFrame:
    """The rows of a journal entry's folders under ``base``."""
    schema = StructType.fromJson(json.loads(entry["schema"]))
    return spark.read.schema(schema).option("basePath", base).parquet(*entry["paths"]).select(*schema.names)


class CurationRun:
    """One run of the stages over a lake, each landing day of its rows a batch of its own.

    Call the steps in order, or ``finish`` for all that are left. A step
    without input does nothing; a batch without any valid row passes through
    all of them and adds nothing. Give the ``run_id`` of an earlier run to go on
    with it. ``keep_staged`` archives used staged tables that would be removed;
    those that an earlier process wrote are always archived.
    """

    def __init__(self, spark: SparkSession, lake_root: str, run_id: str | None = None, keep_staged: bool = False):
        self.spark, self.lake, self.keep_staged = spark, LakeLayout(lake_root), keep_staged
        # Sorts by the time of the start.
        self.run_id = run_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        self.journal = Journal(spark, self.lake.journal)
        self._made: set[str] = set()

    def done(self, stage: str) -> bool:
        return self.journal.read(stage, self.run_id) is not None

    def staged(self, zone: str) -> DataFrame | None:
        """The staged table that this run wrote to ``zone``, archived or not, with the columns it was written with."""
        entry = self.journal.read(WRITTEN_BY[zone], self.run_id)
        if entry is None:
            return None
        there = [p for p in entry["paths"] if exists(self.spark, p)]
        away = [self.lake.archived(p) for p in entry["paths"] if p not in there]
        parts = [_read_staged(self.spark, base, entry | {"paths": paths}) for base, paths in ((self.lake.zone(zone), there), (self.lake.archived(self.lake.zone(zone)), away)) if paths]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _write(self, zone: str, rows: DataFrame) -> None:
        """Write a staged table, each task the rows it has: it is soon read and removed, so moving them first doesn't pay."""
        path = f"{self.lake.staged(zone, self.run_id)}/attempt={uuid.uuid4().hex[:6]}"
        rows.write.option("compression", "zstd").option("maxRecordsPerFile", STAGED_FILE_ROWS).parquet(path)
        self.journal.write(WRITTEN_BY[zone], self.run_id, {"paths": [path], "schema": rows.schema.json()})
        self._made.add(zone)

    def _put_away(self, zone: str) -> None:
        """Remove the used staged table of ``zone`` if this object wrote it, else archive it."""
        entry = self.journal.read(WRITTEN_BY[zone], self.run_id)
        own = self.lake.staged(zone, self.run_id)
        for path in entry["paths"] if entry else ():
            if path.startswith(f"{own}/"):
                if zone in self._made and not self.keep_staged:
                    fs, folder = file_system(self.spark, own)
                    fs.delete(folder, True)
                    continue
                path = own
            elif path.startswith(self.lake.zone("raw")) and "/attempt=" in path and f"/{LANDING_DAY}=" not in path:
                path = path.rpartition("/")[0]
            move(self.spark, path, self.lake.archived(path))

    def ingest(self, drops: DataFrame, salt: str = DEFAULT_SALT, seed: int = DEFAULT_SEED, one_batch: bool = False) -> None:
        """Write the rows of '.csv' files to the raw zone; with ``one_batch`` all days are one batch."""
        if not self.done("ingest"):
            self._write("raw", _raw_rows(drops, salt, seed, one_batch))

    def take(self, paths: list[str], schema: str) -> None:
        """Take raw rows that ``land_batch`` wrote as this run's, in place of ``ingest``."""
        self.journal.write("ingest", self.run_id, {"paths": paths, "schema": schema})

    def validate(self) -> None:
        """Write the newest valid row per batch and complaint id to the trusted zone."""
        if not self.done("ingest"):
            return
        if not self.done("validate"):
            # Each batch's choice is made among rows that are together already, and so is that of the first batch.
            valid = validate(keep_valid(self.staged("raw"), ["complaint_id"], ["consumer_message"]).repartition("complaint_id"), [LANDING_DAY])
            days = Window.partitionBy("complaint_id").orderBy(LANDING_DAY)
            self._write("trusted", valid.withColumn(FIRST_DAY, F.row_number().over(days) == 1))
        self._put_away("raw")

    def refine(self) -> None:
        """Write typed and cleaned rows to the refined zone, each file sorted by complaint id."""
        if not self.done("validate"):
            return
        if not self.done("refine"):
            # Sorted first, as cleaned text would double what is sorted.
            self._write("refined", refine(self.staged("trusted").sortWithinPartitions("complaint_id")))
        self._put_away("trusted")

    def extract(self, names: list[str] | None = None) -> None:
        """Append the run's new entities to the collections (all, or those in ``names``), by year and month.

        A collection stores a complaint id on the first day it is the newest
        row of its entity, and never an id it already holds.
        """
        if not self.done("refine") or self.done("extract"):
            return
        refined = self.staged("refined")
        for name in names or ENTITY_FIELDS:
            path, fields = self.lake.collection(name), ENTITY_FIELDS[name]
            existing = read_existing(self.spark, path, collection_schema(fields))
            append_partitioned(_first_day_entities(refined, fields, existing), path, PARTITION_COLUMNS)
        if names is None:
            self.journal.write("extract", self.run_id, {})

    def commit(self, committed: DataFrame | None = None, at: dt.datetime | None = None) -> None:
        """Append to the pool each complaint id that neither it nor ``committed`` holds yet.

        An id comes in the version of its first valid day, stamped with ``at``
        or else with that day's greatest refined ``landed_at``.
        """
        if not self.done("refine"):
            return
        if not self.done("commit"):
            own = read_existing(self.spark, self.lake.pool, "complaint_id string")
            delta = _first_day_commits(self.staged("refined"), [own, committed], at)
            # Materialised in the shared checkpoint folder before it is appended to the table it
            # was anti-joined against, so no recomputation can see its own rows. A new pool was joined against none.
            append_table(delta if own is None else delta.checkpoint(eager=True), self.lake.pool)
            self.journal.write("commit", self.run_id, {})
        self._put_away("refined")

    def finish(self, at: dt.datetime | None = None) -> None:
        """All steps after ingestion that aren't done yet."""
        self.validate()
        self.refine()
        self.extract()
        self.commit(at=at)


def unfinished_runs(spark: SparkSession, lake_root: str) -> list[str]:
    """Ids of the runs that ingested rows but didn't commit them yet, oldest first."""
    journal = Journal(spark, LakeLayout(lake_root).journal)
    return sorted(set(journal.names("ingest")) - set(journal.names("commit")))


def land_batch(spark: SparkSession, lake_root: str, rows: DataFrame, name: str, salt: str = DEFAULT_SALT, seed: int = DEFAULT_SEED) -> None:
    """Write landed rows to the raw zone, by landing day, to wait there until their days are over.

    A batch of a ``name`` that was written before is left out, so a stream may hand it over again.
    """
    lake = LakeLayout(lake_root)
    journal = Journal(spark, lake.journal)
    if journal.read(LANDED, name) is None:
        raw = _raw_rows(rows, salt, seed)
        path = f"{lake.staged('raw', name)}/attempt={uuid.uuid4().hex[:6]}"
        append_partitioned(raw, path, [LANDING_DAY])
        journal.write(LANDED, name, {"paths": [path], "schema": raw.schema.json()})


def curate_landed_days(spark: SparkSession, lake_root: str, before: dt.date | None = None) -> None:
    """Curate all landed rows of days before ``before`` (default: today, in UTC), each day whole.

    Runs that stopped half-way are finished first. Rows of later days stay for a later call.
    """
    for run_id in unfinished_runs(spark, lake_root):
        CurationRun(spark, lake_root, run_id).finish()
    lake, last = LakeLayout(lake_root), f"{LANDING_DAY}={before or dt.datetime.now(dt.timezone.utc).date()}"
    journal = Journal(spark, lake.journal)
    waiting = {n.removeprefix("run=") for n in names_in(spark, lake.zone("raw"))} & set(journal.names(LANDED))
    paths, schema = [], None
    for name in sorted(waiting):
        entry = journal.read(LANDED, name)
        [path] = entry["paths"]
        days = [n for n in names_in(spark, path) if n.startswith(f"{LANDING_DAY}=")]
        over = [d for d in days if d < last]
        if over:
            schema = entry["schema"]
            whole = over == days and not exists(spark, lake.archived(path))
            paths += [path] if whole else [f"{path}/{d}" for d in over]
    if paths:
        run = CurationRun(spark, lake_root)
        run.take(paths, schema)
        run.finish()


def _first_day_entities(refined: DataFrame, fields: list[str], existing: DataFrame | None) -> DataFrame:
    """Collection rows of all pending days: newest per (day, entity), first day per complaint id."""
    cols = ["complaint_id", *fields, "date_received", "ingested_at"]
    per_day = extract_entities(refined.select(LANDING_DAY, *cols), [LANDING_DAY, *fields]).select(LANDING_DAY, *cols)
    # A complaint id is the newest row of at most one entity per day; a later
    # day's row for an id already stored is excluded, so the first day wins.
    first = keep_first(per_day, ["complaint_id"], [F.col(LANDING_DAY)], tie_break_columns(per_day, skip=[LANDING_DAY]))
    out = first.select(*cols, *year_month("ingested_at"))
    return new_rows(out, existing, "complaint_id").select(*cols, "year", "month")


def _first_day_commits(refined: DataFrame, held: list[DataFrame | None], at: dt.datetime | None) -> DataFrame:
    """Pool rows to append: each id that none of ``held`` has, once, stamped with its day's clock."""
    clocks = refined.groupBy(F.col(LANDING_DAY).alias("_clock_day")).agg(F.max("landed_at").alias("_clock"))
    fresh = refined.where(FIRST_DAY)
    for pool in held:
        fresh = new_rows(fresh, pool, "complaint_id")
    # One clock row per landing day of the batch: a calendar-bounded table.
    stamped = fresh.join(F.broadcast(clocks), fresh[LANDING_DAY] == clocks["_clock_day"])
    stamp = F.lit(at).cast("timestamp") if at is not None else F.col("_clock")
    extras = [c for c in refined.columns if c not in (*COMMITTED_COLUMNS, LANDING_DAY, RECORD_ID, FIRST_DAY)]
    return stamped.withColumn("committed_at", stamp).select(*COMMITTED_COLUMNS, *extras)
