"""Landing streams: late and re-sent files, restarts, crashes and batches without a valid row.

The names, messages and ids in the CSV files are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from recordlake.plans import curation
from recordlake.plans.stages import CurationRun
from recordlake.streaming import curate_drop_stream, curate_landing_stream, ingest_landing_stream, read_curated_pool
from tests.compare import spark_rows

HEADER = "Complaint ID,Customer Name,Consumer Message,Date Received\n"


def _sorted(df):
    return sorted(spark_rows(df), key=str)


def _land(folder: str, name: str, rows: str, days_old: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + rows)
    then = time.time() - 86_400 * days_old
    os.utime(path, (then, then))


def _folders(root: str) -> list[str]:
    return [f"{root}/{part}" for part in ("landing", "out", "archive", "checkpoint")]


def test_late_files_are_read_and_resent_names_refused(spark, scratch):
    landing, raw, archive, checkpoint = _folders(scratch)
    names = lambda: sorted(r.drop_file for r in spark.read.parquet(raw).collect())
    _land(landing, "a.csv", "1,Ann,one,1/2/2024\n", days_old=1)
    ingest_landing_stream(spark, landing, raw, archive, checkpoint)
    _land(landing, "b.csv", "2,Bo,two,1/2/2024\n", days_old=31)
    ingest_landing_stream(spark, landing, raw, archive, checkpoint)
    assert names() == ["a.csv", "b.csv"]
    _land(landing, "b.csv", "3,Cy,three,1/2/2024\n")
    with pytest.raises(ValueError, match="b.csv"):
        ingest_landing_stream(spark, landing, raw, archive, checkpoint)
    assert os.listdir(landing) == ["b.csv"] and sorted(os.listdir(archive)) == ["a.csv", "b.csv"] and names() == ["a.csv", "b.csv"]


def test_folder_of_csv_files_to_the_pool(spark, scratch):
    landing, lake, archive, checkpoint = _folders(scratch)
    run = lambda: curate_landing_stream(spark, landing, lake, archive, checkpoint)
    _land(landing, "empty.csv", ",Ann,no id,1/2/2024\n5,Bo,,1/2/2024\n", days_old=3)
    run()
    assert read_curated_pool(spark, lake).count() == 0
    _land(landing, "a.csv", "1,Ann,first,1/2/2024\n2,Bo,second,x\n", days_old=2)
    run()
    _land(landing, "b.csv", "1,Ann,corrected,1/2/2024\n3,Cy,third,1/2/2024\n", days_old=1)
    run()
    run()
    assert sorted(r.text_cleaned for r in read_curated_pool(spark, lake).collect()) == ["first", "second", "third"]
    _land(landing, "today.csv", "4,Di,fourth,1/2/2024\n")
    run()
    assert read_curated_pool(spark, lake).count() == 3
    _land(landing, "late.csv", "4,Di,corrected,1/2/2024\n5,Ed,fifth,1/2/2024\n")
    curate_landing_stream(spark, landing, lake, archive, checkpoint, before=dt.date.today() + dt.timedelta(days=2))
    assert read_curated_pool(spark, lake).count() == 5
    assert os.listdir(landing) == [] and sorted(os.listdir(archive)) == ["a.csv", "b.csv", "empty.csv", "late.csv", "today.csv"]


def _crashing(patched, step: str, after: bool) -> None:
    """Make a stage stop with an error, before or after it has done its work."""
    whole = getattr(CurationRun, step)

    def stopped(self, *args, **more):
        if after:
            whole(self, *args, **more)
        raise RuntimeError(f"stopped in {step}")

    patched.setattr(CurationRun, step, stopped)


def test_days_spread_over_batches_and_crashes_change_nothing(spark, data_root, scratch, monkeypatch):
    landing, lake, archive, checkpoint = _folders(scratch)
    sf_dir = f"{data_root}/odd"
    drops = spark.read.parquet(f"{sf_dir}/complaint_drops.parquet")
    # Every file holds rows of all days, and every micro-batch reads one or two files.
    run = lambda: curate_drop_stream(spark, landing, lake, archive, checkpoint, drops.schema, max_files_per_trigger=2)
    drops.repartition(4, "complaint_id").write.parquet(landing)
    for step, after in (("validate", True), ("extract", False), ("extract", True), ("_put_away", False)):
        with monkeypatch.context() as patched, pytest.raises(Exception, match=f"stopped in {step}"):
            _crashing(patched, step, after)
            run()
    run()
    assert _sorted(read_curated_pool(spark, lake)) == _sorted(curation.curate_daily(spark, sf_dir))
    for name in ("users", "channels"):
        ids = curation.read_collection(spark, curation.LakeLayout(lake), name).select("complaint_id")
        assert ids.count() == ids.distinct().count()
    assert not [n for n in os.listdir(landing) if n.endswith(".parquet")]
