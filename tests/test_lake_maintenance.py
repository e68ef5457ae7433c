"""Complaint history, customer resolution, withdrawn drops, new pseudonyms and the choice of an encoder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordlake.functions import pseudonymize
from recordlake.operators.encoder import load_encoder, newest_encoder_path
from recordlake.operators.entities import ENTITY_FIELDS
from recordlake.operators.graph import connected_components
from recordlake.plans import curation, customers, encoder_jobs, history, rotation, withdrawal
from recordlake.plans.complaints import COMMITTED_COLUMNS, DEFAULT_SALT
from recordlake.plans.lake_reports import CORRECTED_COLUMNS
from recordlake.session import fresh_dir
from tests.compare import _key, assert_same, duck, spark_rows


def rows_of(df):
    return sorted(spark_rows(df), key=_key)


@pytest.fixture(scope="module")
def drops(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/complaint_drops.parquet")


@pytest.fixture(scope="module")
def lake(spark, drops):
    return curation.curate(spark, drops, fresh_dir(spark, "lake"))


def test_queries_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        con = duck(sf_dir)
        assert_same(history.complaint_history(spark, sf_dir), con, history.COMPLAINT_HISTORY_SQL)
        assert_same(customers.resolve_customers(spark, sf_dir), con, customers.RESOLVE_CUSTOMERS_SQL)
        assert_same(withdrawal.withdraw_drops(spark, sf_dir), con, withdrawal.WITHDRAW_DROPS_SQL)
        assert_same(rotation.rotate_pseudonyms(spark, sf_dir), con, rotation.ROTATE_PSEUDONYMS_SQL)


def test_history_grows_by_days_and_agrees_with_pool_and_rebuild(spark, drops, lake):
    whole, grown = (history.History(spark, fresh_dir(spark, "history")) for _ in range(2))
    assert grown.versions().columns == history.HISTORY_COLUMNS and not grown.versions().count()
    whole.add(drops)
    days = curation.landing_days(drops)
    for cut in (days[len(days) // 3], days[len(days) // 2], None):
        grown.add(drops if cut is None else drops.where(F.to_date("landed_at") < F.lit(cut)))
        grown.add(drops.where(F.to_date("landed_at") < F.lit(cut or dt.date(2100, 1, 1))))
    versions = rows_of(whole.versions())
    assert rows_of(grown.versions()) == versions
    columns = ["complaint_id", *CORRECTED_COLUMNS]
    assert rows_of(whole.versions().where("version = 1").select(columns)) == rows_of(curation.read_pool(spark, lake).select(columns))
    rebuilt = curation.rebuild(spark, [drops], fresh_dir(spark, "rebuilt"))
    assert rows_of(whole.versions().where("valid_to is null").select(columns)) == rows_of(curation.read_pool(spark, rebuilt).select(columns))
    changed = whole.versions().where("version = 2").first()
    assert {r.complaint_id: r.version for r in whole.as_of(changed.valid_from - dt.timedelta(seconds=1)).collect()}[changed.complaint_id] == 1
    assert whole.as_of(dt.datetime(2000, 1, 1)).count() == 0
    with pytest.raises(ValueError, match="older"):
        grown.add(drops.withColumn("landed_at", F.lit(dt.datetime(2001, 1, 1))))


def test_components_of_paths_stars_and_rings(spark):
    path = [(f"p{i:03}", f"p{i + 1:03}") for i in range(60)]
    star = [("s500", f"s{i:03}") for i in range(40)]
    ring = [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)]
    found = connected_components(spark.createDataFrame(path + star + ring + [("x", "x"), ("y", None)], "a string, b string"))
    want = {n: n[0] + "000" if n[0] != "r" else "r0" for pair in path + star + ring for n in pair}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_names_join_by_spelling_by_complaint_and_by_chains(spark):
    # Names made up for the test.
    rows = [("1", "Ann Lee"), ("2", "ANN  LEE "), ("2", "A. Lee"), ("3", "A. Lee"), ("3", "Anna"), (" ", "Bo"), (" ", "Cy"), (None, "Bo"), ("4", "　"), ("5", None), ("6", "Ánn Lee")]
    drops = spark.createDataFrame(rows, "complaint_id string, customer_name string").withColumn("drop_file", F.lit("a.csv"))
    found = {r.customer_name: r for r in customers.resolve(drops.union(drops.withColumn("drop_file", F.lit("a.txt")))).collect()}
    names = sorted({n for _, n in rows if n and n.strip()})
    short = dict(zip(names, spark.createDataFrame([(n,) for n in names], "n string").select(pseudonymize("n", DEFAULT_SALT)).toPandas().iloc[:, 0]))
    ann = {short[n] for n in ("Ann Lee", "ANN  LEE ", "A. Lee", "Anna")}
    assert set(found) == set(short.values()) and sum(r.records for r in found.values()) == 9
    assert {found[n].customer_id for n in ann} == {min(ann)}
    assert all(found[short[n]].customer_id == short[n] for n in ("Bo", "Cy", "Ánn Lee"))
    assert customers.resolve(drops.limit(0)).count() == 0


def test_withdrawing_leaves_the_lake_of_the_other_drops(spark, drops, lake):
    period = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    root, again = fresh_dir(spark, "withdrawn"), fresh_dir(spark, "again")
    gone = withdrawal.withdraw(spark, drops, lake, root, *period)
    assert {r.outcome for r in gone.collect()} == {"replaced", "removed"}
    month = F.date_format("landed_at", "yyyy-MM") == "2024-03"
    others = curation.curate(spark, drops.where(~month), fresh_dir(spark, "others"))
    new = curation.LakeLayout(root)

    def same_lake(a, b):
        assert rows_of(curation.read_pool(spark, a)) == rows_of(curation.read_pool(spark, b))
        for name in ENTITY_FIELDS:
            assert rows_of(curation.read_collection(spark, a, name)) == rows_of(curation.read_collection(spark, b, name)), name

    same_lake(new, others)
    kept, apart = (spark.read.parquet(f"{root}/archive/{t}.parquet") for t in (withdrawal.KEPT, withdrawal.WITHDRAWN))
    assert apart.count() == drops.where(month).count() > 0 and rows_of(kept) == rows_of(drops.where(~month))
    assert withdrawal.withdraw(spark, kept, new, again, *period).count() == 0
    same_lake(curation.LakeLayout(again), others)
    with pytest.raises(FileExistsError):
        withdrawal.withdraw(spark, drops, lake, root, *period)


def test_new_pseudonyms_keep_links_and_tags(spark, drops, lake):
    old, new = rotation.Pseudonyms(DEFAULT_SALT), rotation.Pseudonyms("another salt", 20)
    moved = rotation.rotate(spark, lake, drops, fresh_dir(spark, "moved"), old, new)
    before, after = curation.read_pool(spark, lake), curation.read_pool(spark, moved)
    same = [c for c in COMMITTED_COLUMNS if c not in rotation.NAMED]
    assert rows_of(before.select(same)) == rows_of(after.select(same))
    fresh = curation.read_pool(spark, curation.curate(spark, drops, fresh_dir(spark, "fresh"), salt="another salt"))
    cut = after.withColumns({c: F.substring(c, 1, 12) for c in rotation.NAMED})
    assert rows_of(cut.select(rotation.NAMED)) == rows_of(fresh.select(rotation.NAMED))
    for name in ENTITY_FIELDS:
        held = curation.read_collection(spark, moved, name)
        assert held.count() == curation.read_collection(spark, lake, name).count()
        assert held.join(after, "complaint_id", "left_anti").count() == 0
    with pytest.raises(ValueError, match="none of the given drops"):
        rotation.rotate(spark, lake, drops.limit(0), fresh_dir(spark, "failed"), old, new)


def test_collections_that_match_alike_are_matched_to_the_drops_together(spark, drops, lake, monkeypatch):
    matched, csv_only = [], rotation.csv_only
    monkeypatch.setattr(rotation, "csv_only", lambda rows: matched.append(rows) or csv_only(rows))
    rotation.rotate(spark, lake, drops, fresh_dir(spark, "together"), rotation.Pseudonyms(DEFAULT_SALT), rotation.Pseudonyms("another salt", 20))
    # Users by name, the other collections without it, and the pool.
    assert len(matched) == 3


def test_short_pseudonyms_that_collided_are_told_apart(spark):
    # Rows made up for the test: one character leaves 16 pseudonyms for 40 ids.
    drops = spark.range(40).select(F.lit("a.csv").alias("drop_file"), F.timestamp_seconds("id").alias("landed_at"), F.concat(F.lit("id"), "id").alias("complaint_id"), F.lit(None).cast("string").alias("customer_name"))
    old, new = rotation.Pseudonyms("a", 1), rotation.Pseudonyms("b", 32)
    rows = drops.select("drop_file", F.col("landed_at").alias("ingested_at"), *[old.of(c).alias(c) for c in rotation.NAMED])
    moved = rotation.renamed(rows, drops, old, new)
    assert rows_of(moved.select("ingested_at", "complaint_id")) == rows_of(drops.select("landed_at", new.of("complaint_id")))


def test_the_better_encoder_is_the_newest_run(spark, data_root):
    pool = spark.read.parquet(f"{data_root}/odd/complaint_pool.parquet")
    root = fresh_dir(spark, "models")
    first = encoder_jobs.select(spark, pool, root).collect()
    assert [r.model_name for r in first] == list(encoder_jobs.MODELS) and len({r.test_rows for r in first}) == 1
    [chosen] = [r for r in first if r.chosen]
    assert chosen.agreed == max(r.agreed for r in first) and 0 < chosen.agreed <= chosen.test_rows
    log = encoder_jobs.read_log(spark, root)
    assert {r.model_name for r in log.collect()} == set(encoder_jobs.MODELS)
    path = newest_encoder_path(log)
    assert f"/{chosen.model_name}/" in path
    assert encoder_jobs.product_agreement(pool, load_encoder(path)) == (chosen.test_rows, chosen.agreed)
    pairs = [r.word for r in load_encoder(log.where("model_name = 'word2vec_bigrams'").first().model_weights_path).stages[-1].getVectors().collect()]
    assert any(" " in w for w in pairs) and any(" " not in w for w in pairs)
    with pytest.raises(ValueError, match="empty"):
        encoder_jobs.select(spark, pool.where("tags_split = 'test'"), root)
