"""Collection growth, missed corrections, erasure and the product classifier."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordlake.functions import pseudonymize
from recordlake.plans import classification, curation, erasure, lake_reports
from recordlake.plans.complaints import DEFAULT_SALT
from recordlake.session import fresh_dir
from tests.compare import assert_same, duck, spark_rows


def test_growth_and_corrections_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        con = duck(sf_dir)
        assert_same(lake_reports.collection_growth(spark, sf_dir), con, lake_reports.COLLECTION_GROWTH_SQL)
        assert_same(lake_reports.missed_corrections(spark, sf_dir), con, lake_reports.MISSED_CORRECTIONS_SQL)


def test_changed_cells_tell_null_from_empty(spark):
    rows = lambda *r: spark.createDataFrame(r, "id int, a string, b boolean")
    found = lake_reports.changed_cells(rows((1, None, True), (2, "x", None), (3, "é", False)), rows((1, "", True), (2, "x", None), (3, "e", True)), "id", ["a", "b"])
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", None, ""), (3, "a", "é", "e"), (3, "b", "false", "true")]


def test_erasing_a_customer(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf_dir = f"{data_root}/{folder}"
        assert_same(erasure.erase_customer(spark, sf_dir), duck(sf_dir), erasure.ERASE_CUSTOMER_SQL)
    lake = fresh_dir(spark, "erase-twice")
    names = [r[0] for r in spark.read.parquet(f"{sf_dir}/complaint_drops.parquet").where("customer_name is not null").select(pseudonymize("customer_name", DEFAULT_SALT)).limit(3).collect()]
    read = lambda root: {t: spark.read.parquet(f"{root}/{t}.parquet") for t in erasure.TABLES}
    assert erasure.current_tables(spark, lake) == lake
    first = {r.table_name: r for r in erasure.erase(spark, read(sf_dir), lake, names).collect()}
    left = read(erasure.current_tables(spark, lake))
    again = {r.table_name: r for r in erasure.erase(spark, left, lake, names).collect()}
    assert first["complaint_drops"].removed > 0 and {r.removed for r in again.values()} == {0}
    assert {t: r.kept for t, r in again.items()} == {t: r.kept for t, r in first.items()}
    # What was erased doesn't come back when the lake is rebuilt from the drops that are left.
    before = curation.read_pool(spark, curation.rebuild(spark, [read(sf_dir)["complaint_drops"]], fresh_dir(spark, "before")))
    after = curation.read_pool(spark, curation.rebuild(spark, [left["complaint_drops"]], fresh_dir(spark, "after")))
    gone = before.join(after, "complaint_id", "left_anti").count()
    assert gone > 0 and after.where(F.col("customer_name").isin(names)).count() == 0


def test_without_training_rows_there_is_no_output(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/complaint_pool.parquet").withColumn("features", F.array(F.lit(1.0))).withColumn("tags_trusted_labels", F.lit(False))
    found = classification.train_and_classify(spark, rows, fresh_dir(spark, "models"))
    assert found.columns == classification.OUTPUT and spark_rows(found) == []
