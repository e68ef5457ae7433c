"""The daily stages as separate jobs, the folder job with its archive, and both after stops.

The names, messages and ids in the CSV files are made up for the test.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from recordlake.plans import curation, daily_jobs
from recordlake.plans.stages import STAGES, CurationRun
from tests.compare import assert_same, duck, spark_rows

HEADER = "Complaint ID,Customer Name,Consumer Message,Date Received\n"


def _sorted(df):
    return sorted(spark_rows(df), key=str)


def _stop(patched, what: str, after: bool) -> None:
    """Make a method of the run stop with an error, before or after it has done its work."""
    whole = getattr(CurationRun, what)

    def stopped(self, *args, **more):
        if after:
            whole(self, *args, **more)
        raise RuntimeError("stopped")

    patched.setattr(CurationRun, what, stopped)


def test_outcomes_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        assert_same(daily_jobs.run_daily_stages(spark, sf_dir), duck(sf_dir), daily_jobs.RUN_DAILY_STAGES_SQL)


def test_stops_change_no_outcome(spark, data_root, scratch, monkeypatch):
    sf_dir = f"{data_root}/odd"
    drops = spark.read.parquet(f"{sf_dir}/complaint_drops.parquet")
    for stage in STAGES:
        # Once before the journal knows of the stage's table, once before its input is put away, once after.
        for what, after in (("_write", False), ("_put_away", False), (stage, True)):
            with monkeypatch.context() as patched:
                _stop(patched, what, after)
                try:
                    daily_jobs.run_stage(spark, scratch, "r", stage, drops)
                except RuntimeError:
                    pass
        daily_jobs.run_stage(spark, scratch, "r", stage, drops)
        daily_jobs.run_stage(spark, scratch, "r", stage, drops)
    assert_same(daily_jobs.record_outcomes(spark, scratch, "r"), duck(sf_dir), daily_jobs.RUN_DAILY_STAGES_SQL)
    assert _sorted(curation.read_pool(spark, curation.LakeLayout(scratch))) == _sorted(curation.curate_daily(spark, sf_dir))
    assert not [z for z in ("raw", "trusted", "refined") if os.listdir(f"{scratch}/{z}/complaints.staged")]


def test_a_stage_without_input_does_nothing(spark, scratch):
    for stage in STAGES[1:]:
        daily_jobs.run_stage(spark, scratch, "none", stage)
    assert os.listdir(scratch) == []


def _land(folder: str, name: str, text: str, day: int) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(f"{folder}/{name}", (86_400 * day, 86_400 * day))


def _files(folder: str) -> list[str]:
    return sorted(os.path.relpath(os.path.join(top, n), folder) for top, _, names in os.walk(folder) for n in names if not n.endswith(".crc"))


def test_every_file_is_accounted_for(spark, scratch, monkeypatch):
    landing, lake, archive = (f"{scratch}/{name}" for name in ("landing", "lake", "archive"))
    run = lambda: daily_jobs.curate_folder(spark, landing, lake, archive)
    accounts = lambda: {(r.file_name, r.landed_at.day): (r.archived, r.records, r.committed) for r in daily_jobs.file_accounts(spark, landing, lake).collect()}
    _land(landing, "notes.txt", "not data", 1)
    run()
    assert accounts() == {("notes.txt", 2): (False, 0, 0)}
    _land(landing, "a.csv", HEADER + "1,Ann,first,1/2/2024\n1,Ann,first,1/2/2024\n2,Bo,,x\n", 2)
    _land(landing, "b.csv", HEADER + "1,Ann,corrected,1/2/2024\n3,Cy,third,1/2/2024\n", 3)
    _land(landing, "more/b.csv", HEADER, 4)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        _stop(patched, "validate", False)
        run()
    # These land between the stop and the restart, one under the name of an archived file.
    _land(landing, "a.csv", HEADER + "4,Di,fourth,1/2/2024\n", 5)
    _land(landing, "c.CSV", HEADER + "5,Ed,fifth,1/2/2024\n", 5)
    run()
    run()
    wanted = {("a.csv", 3): (True, 3, 1), ("b.csv", 4): (True, 2, 1), ("b.csv", 5): (True, 0, 0), ("a.csv", 6): (True, 1, 1), ("notes.txt", 2): (False, 0, 0), ("c.CSV", 6): (False, 0, 0)}
    assert accounts() == wanted
    assert _files(landing) == ["c.CSV", "notes.txt"] and _files(archive) == ["a.csv", "a.csv.1", "b.csv", "more/b.csv"]
    assert Counter(r.text_cleaned for r in curation.read_pool(spark, curation.LakeLayout(lake)).collect()) == Counter(["first", "third", "fourth"])
