"""Encoder: run log reports against SQL, training invariants, save/load and encoding."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from recordlake.operators.encoder import encode_text, load_encoder
from recordlake.plans import encoder_jobs as E
from recordlake.plans.complaints import training_subset
from recordlake.plans.pool_reports import POOL_COLUMN_STATS_SQL
from tests.compare import assert_same, duck, same


@pytest.mark.parametrize("name", ["latest_training", "latest_training_per_model", "training_lineage"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_reports_match_sql(spark, data_root, name, folder):
    sf_dir = f"{data_root}/{folder}"
    assert_same(getattr(E, name)(spark, sf_dir), duck(sf_dir), getattr(E, name.upper() + "_SQL"))


def test_train_logs_stats_and_records(spark, sf001, scratch):
    pool = spark.read.parquet(f"{sf001}/complaint_pool.parquet")
    row = E.train(spark, pool, scratch).collect()
    assert len(row) == 1
    row = row[0]
    subset = training_subset(pool)
    want_ids = sorted(r.complaint_id for r in subset.select("complaint_id").collect())
    assert [r.complaint_id for r in row.records] == want_ids
    assert row.model_name == "word2vec"
    con = duck(sf001)
    con.execute("CREATE OR REPLACE VIEW complaint_pool AS SELECT * FROM read_parquet('%s/complaint_pool.parquet') "
                "WHERE tags_trusted_labels AND tags_split = 'train'" % sf001)
    want = con.execute(POOL_COLUMN_STATS_SQL).fetchall()[0]
    for got_struct, want_struct in zip((row.date_received_stats, row.committed_at_stats), want):
        g = got_struct.asDict()
        assert g["count"] == want_struct["count"] and g["countDistinct"] == want_struct["countDistinct"]
        assert same(g["avg"], want_struct["avg"])
    lineage = spark.read.parquet(E.lineage_path(scratch))
    assert sorted(r.complaint_id for r in lineage.collect()) == want_ids


def test_saved_model_encodes_like_fitted(spark, sf001, scratch):
    pool = spark.read.parquet(f"{sf001}/complaint_pool.parquet")
    E.train(spark, pool, scratch)
    path = spark.read.parquet(E.log_path(scratch)).first().model_weights_path
    model = load_encoder(path)
    encoded = encode_text(pool, model).select("complaint_id", "features")
    rows = encoded.collect()
    assert len(rows) == pool.count()
    assert all(len(r.features) == 128 for r in rows)
    again = {r.complaint_id: r.features for r in encode_text(pool, load_encoder(path)).select("complaint_id", "features").collect()}
    assert all(np.allclose(r.features, again[r.complaint_id]) for r in rows)


def test_empty_training_subset_fails_and_logs_nothing(spark, sf001, scratch):
    pool = spark.read.parquet(f"{sf001}/complaint_pool.parquet").where(F.lit(False))
    with pytest.raises(ValueError):
        E.train(spark, pool, scratch)
    assert E.read_log(spark, scratch) is None


def test_message_tokens_have_no_stop_words(spark, sf001):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    pool = {r.complaint_id: r.text_cleaned for r in spark.read.parquet(f"{sf001}/complaint_pool.parquet").collect()}
    for r in E.message_tokens(spark, sf001).collect():
        words = [w for w in pool[r.complaint_id].split() if w]
        assert r.tokens == [w for w in words if w not in stop]


def test_weekly_job_encodes_whole_pool(spark, sf001):
    out = E.weekly_train_and_encode(spark, sf001)
    pool = spark.read.parquet(f"{sf001}/complaint_pool.parquet")
    assert out.count() == pool.count() == out.select("complaint_id").distinct().count()
    assert out.where(F.size("features") != 128).count() == 0


def test_tiny_training_set_still_gets_a_vocabulary(spark, sf0001, scratch):
    pool = spark.read.parquet(f"{sf0001}/complaint_pool.parquet")
    row = E.train(spark, pool, scratch).collect()[0]
    assert "'min_count': " in row.training
    model = load_encoder(row.model_weights_path)
    assert encode_text(pool.limit(3), model).where(F.size("features") != 128).count() == 0


def test_training_without_tokens_fails(spark, sf001, scratch):
    pool = spark.read.parquet(f"{sf001}/complaint_pool.parquet").withColumn("text_cleaned", F.lit(""))
    with pytest.raises(ValueError):
        E.train(spark, pool, scratch)
    assert E.read_log(spark, scratch) is None


def test_check_logged_encoder_compares_five_complaints(spark, sf001):
    rows = E.check_logged_encoder(spark, sf001).collect()
    assert len(rows) == 10
    ids = sorted(r.complaint_id for r in spark.read.parquet(f"{sf001}/complaint_pool.parquet").select("complaint_id").collect())[:5]
    assert {r.i for r in rows} | {r.j for r in rows} == set(ids)
    assert all(r.i < r.j and -1 - 1e-9 <= r.dot <= 1 + 1e-9 for r in rows)
