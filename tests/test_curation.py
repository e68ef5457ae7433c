"""Curation jobs: day-by-day commits, rebuild and landing-file curation."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import functions as F

from recordlake.plans import curation as C
from recordlake.plans import drops_reports as D
from recordlake.plans import stages
from recordlake.plans.complaints import LANDING_COLUMNS, SOURCE_COLUMNS
from recordlake.plans.stages import CurationRun
from recordlake.sources.landing import conform_name_text
from tests.compare import assert_same, duck, spark_rows


def test_curate_daily_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        assert_same(C.curate_daily(spark, sf_dir), duck(sf_dir), C.CURATE_DAILY_SQL)


def test_curate_daily_matches_single_pass(spark, data_root):
    sf_dir = f"{data_root}/odd"
    drops = spark.read.parquet(f"{sf_dir}/complaint_drops.parquet")
    got = sorted(spark_rows(C.curate_daily(spark, sf_dir)), key=str)
    want = sorted(spark_rows(C.single_pass_pool(drops)), key=str)
    assert got == want


def test_rebuild_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        assert_same(C.rebuild_lake(spark, sf_dir), duck(sf_dir), C.REBUILD_LAKE_SQL)


def test_one_pass_equals_day_by_day(spark, data_root):
    from recordlake.session import fresh_dir

    drops = spark.read.parquet(f"{data_root}/odd/complaint_drops.parquet")
    one = C.curate(spark, drops, fresh_dir(spark, "one-pass"))
    daily = C.curate_day_by_day(spark, drops, fresh_dir(spark, "day-by-day"))
    assert sorted(spark_rows(C.read_pool(spark, one)), key=str) == sorted(spark_rows(C.read_pool(spark, daily)), key=str)
    for name in ("users", "products", "sub_products", "addresses", "channels"):
        a = sorted(spark_rows(C.read_collection(spark, one, name)), key=str)
        b = sorted(spark_rows(C.read_collection(spark, daily, name)), key=str)
        assert a == b, name


def test_rerun_adds_nothing(spark, sf0001, scratch):
    drops = spark.read.parquet(f"{sf0001}/complaint_drops.parquet")
    lake = C.curate(spark, drops, scratch)
    first = C.read_pool(spark, lake).count()
    C.curate(spark, drops, scratch)
    assert C.read_pool(spark, lake).count() == first
    pool = C.read_pool(spark, lake)
    assert pool.select("complaint_id").distinct().count() == first
    # The staged folders of finished runs are gone; collections exist.
    for name in ("users", "products", "sub_products", "addresses", "channels"):
        assert spark.read.parquet(lake.collection(name)).count() > 0


def _python_parse(content: str) -> list[dict]:
    reader = csv.reader(io.StringIO(content, newline=""))
    rows = list(reader)
    if not rows:
        return []
    header = [conform_name_text(h) for h in rows[0]]
    out = []
    for rec in rows[1:]:
        if not rec:
            continue
        values = {h: (v if v != "" else None) for h, v in zip(header, rec)}
        out.append({c: values.get(c) for c in LANDING_COLUMNS})
    return out


def test_read_landing_files_matches_python_csv(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        files = spark.read.parquet(f"{sf_dir}/landing_files.parquet").where(F.col("file_name").endswith(".csv")).collect()
        want = []
        for f in files:
            for rec in _python_parse(f.content):
                want.append(tuple([f.file_name] + [rec[c] for c in LANDING_COLUMNS]))
        got = [tuple([r.file_name] + [r[c] for c in LANDING_COLUMNS]) for r in D.read_landing_files(spark, sf_dir).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_curate_landing_files_keeps_company(spark, sf001):
    pool = C.curate_landing_files(spark, sf001)
    assert pool.columns[-1] == "company"
    assert pool.count() == pool.select("complaint_id").distinct().count() > 0


def test_curate_landing_files_matches_sql_over_python_parse(spark, sf001):
    import pandas as pd

    files = spark.read.parquet(f"{sf001}/landing_files.parquet").where(F.col("file_name").endswith(".csv")).collect()
    records = []
    for f in files:
        for rec in _python_parse(f.content):
            records.append({"drop_file": f.file_name, "landed_at": f.landed_at, **rec})
    frame = pd.DataFrame.from_records(records)
    con = duck(sf001)
    con.register("parsed", frame)
    con.execute("CREATE OR REPLACE VIEW complaint_drops AS SELECT drop_file, CAST(landed_at AS TIMESTAMPTZ) AS landed_at, "
                + ", ".join(LANDING_COLUMNS[:-1]) + " FROM parsed")
    got = C.curate_landing_files(spark, sf001).drop("company")
    assert_same(got, con, C.CURATE_DAILY_SQL)


def test_a_batch_without_a_valid_row_adds_nothing(spark, sf0001, scratch):
    drops = spark.read.parquet(f"{sf0001}/complaint_drops.parquet")
    lake = C.curate(spark, drops.withColumn("consumer_message", F.lit("")), scratch)
    assert C.read_pool(spark, lake).count() == 0
    C.curate(spark, drops, scratch)
    assert C.read_pool(spark, lake).count() > 0


def test_stages_write_their_tables_and_remove_their_input(spark, sf0001, scratch):
    run = CurationRun(spark, scratch)
    run.ingest(spark.read.parquet(f"{sf0001}/complaint_drops.parquet"), one_batch=True)
    zones = lambda: [z for z in ("raw", "trusted", "refined") if os.path.isdir(run.lake.staged(z, run.run_id))]
    assert zones() == ["raw"]
    run.validate()
    assert zones() == ["trusted"]
    run.refine()
    assert zones() == ["refined"]
    ids = run.staged("refined").select("complaint_id")
    held = ids.limit(1).checkpoint()
    run.extract(["users"])
    assert os.path.isdir(run.lake.collection("users")) and not os.path.isdir(run.lake.collection("channels"))
    n = ids.count()
    run.commit(held)
    assert zones() == [] and C.read_pool(spark, run.lake).count() == n - 1


def test_refinement_cleans_each_record_once_and_writes_in_order(spark, data_root, scratch, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        cleaned.add(1)
        return text

    refine = stages.refine
    monkeypatch.setattr(stages, "refine", lambda rows: refine(rows.withColumn("consumer_message", counted("consumer_message"))))
    run = CurationRun(spark, scratch, keep_staged=True)
    run.ingest(spark.read.parquet(f"{data_root}/sf0.01/complaint_drops.parquet"))
    run.validate()
    run.refine()
    refined = run.staged("refined")
    assert cleaned.value == refined.count() > 0
    files = refined.groupBy(F.input_file_name()).agg(F.collect_list("complaint_id").alias("ids"))
    assert all(r.ids == sorted(r.ids) for r in files.collect())


def test_whole_records_are_shuffled_once(spark, sf0001, scratch, monkeypatch):
    plans, write, append = {}, CurationRun._write, stages.append_table
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(stages, "spread", lambda rows: rows)
    monkeypatch.setattr(CurationRun, "_write", lambda self, zone, rows: (plans.update({zone: plan(rows)}), write(self, zone, rows)))
    monkeypatch.setattr(stages, "append_table", lambda rows, path: (plans.update(pool=plan(rows)), append(rows, path)))
    C.curate(spark, spark.read.parquet(f"{sf0001}/complaint_drops.parquet"), scratch)
    assert {zone: text.count("partitioning(complaint_id") for zone, text in plans.items()} == {"raw": 0, "trusted": 1, "refined": 0, "pool": 0}
    assert sum(plans[zone].count("Exchange ") for zone in ("raw", "trusted", "refined")) == 1


def _many_days(spark, days):
    """Ten complaints for each landing day, made up for the test."""
    texts = [F.lit("some text").alias(c) for c in SOURCE_COLUMNS if c != "complaint_id"]
    landed = F.timestamp_seconds(F.col("id") % days * 86400).alias("landed_at")
    return spark.range(10 * days).select(F.lit("a.csv").alias("drop_file"), landed, F.col("id").cast("string").alias("complaint_id"), *texts)


def test_staged_files_are_as_many_as_the_rows_need_however_many_days(spark, scratch, monkeypatch):
    monkeypatch.setattr(stages, "STAGED_FILE_ROWS", 100)
    run = CurationRun(spark, scratch, keep_staged=True)
    run.ingest(_many_days(spark, 200))
    run.validate()
    run.refine()
    for zone in ("raw", "trusted", "refined"):
        files = [r["count"] for r in run.staged(zone).groupBy(F.input_file_name()).count().collect()]
        assert sum(files) == 2000 and max(files) <= 100 and len(files) < 200, zone
        assert run.staged(zone).select(stages.LANDING_DAY).distinct().count() == 200


def test_staged_records_are_not_dealt_out_again(spark, scratch, monkeypatch):
    plans, write, append = {}, CurationRun._write, stages.append_table
    plan = lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(CurationRun, "_write", lambda self, zone, rows: (plans.update({zone: plan(rows)}), write(self, zone, rows)))
    monkeypatch.setattr(stages, "append_table", lambda rows, path: (plans.update(pool=plan(rows)), append(rows, path)))
    C.curate(spark, _many_days(spark, 3), scratch)
    assert "Exchange" not in plans["refined"]
    assert "RoundRobinPartitioning" not in plans["pool"]
