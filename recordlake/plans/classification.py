"""Predict products of complaints from their vectors, learned from the labels that were checked by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.operators.classifier import classify, fit_classifier
from recordlake.operators.encoder import new_run_id
from recordlake.session import fresh_dir
from recordlake.sources.tables import append_table, table_path

OUTPUT = ["complaint_id", "product", "tags_trusted_labels", "tags_split", "predicted_product"]


def classifier_log(models_root: str) -> str:
    return table_path(f"{models_root.rstrip('/')}/logs", "classifier_trainings")


def _labelled(rows: DataFrame, split: str) -> DataFrame:
    return rows.where(F.col("tags_trusted_labels") & (F.col("tags_split") == split) & F.col("product").isNotNull())


def train_and_classify(spark: SparkSession, encoded: DataFrame, models_root: str) -> DataFrame:
    """Learn products from the trusted training rows of ``encoded``, save the model, and predict one for every row.

    The log of trainings gets a row with the model's path, the numbers of
    training and test rows, and how many test rows were predicted right. No
    labels but those of training rows are learned from; without any there is no
    model, no log row and no output.
    """
    train = _labelled(encoded, "train").select("features", "product")
    n_train = train.count()
    if not n_train:
        return spark.createDataFrame([], encoded.select(*OUTPUT[:-1], F.lit("").alias(OUTPUT[-1])).schema)
    path = f"{models_root.rstrip('/')}/classifiers/product/run={new_run_id()}"
    fit_classifier(train, "features", "product").write().save(path)
    predicted = classify(encoded, PipelineModel.load(path), "features", "predicted_product").select(*OUTPUT)
    right = F.count_if(F.col("predicted_product") == F.col("product"))
    checked = _labelled(predicted, "test").agg(F.count("*").alias("test_rows"), right.alias("predicted_right"))
    now = dt.datetime.now(dt.timezone.utc)
    append_table(checked.select(F.lit(path).alias("model_path"), F.lit(now).alias("trained_at"), F.lit(n_train).alias("training_rows"), "test_rows", "predicted_right", F.try_divide("predicted_right", "test_rows").alias("share_right")), classifier_log(models_root))
    return predicted


def classify_complaints(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A product for every encoded complaint, predicted from its vector."""
    vectors = spark.read.parquet(table_path(lake_dir, "complaint_vectors"))
    pool = spark.read.parquet(table_path(lake_dir, "complaint_pool")).select(*OUTPUT[:-1])
    return train_and_classify(spark, pool.join(vectors, "complaint_id"), fresh_dir(spark, "models"))
