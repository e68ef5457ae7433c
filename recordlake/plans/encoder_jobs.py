"""Weekly encoder jobs and reports on the training log.

Layout under a models folder::

    <models>/encoders/<model_name>/run=<run_id>    one saved PipelineModel per run
    <models>/logs/encoder_trainings.parquet        one row per run (appended)
    <models>/logs/encoder_lineage.parquet          one row per run and training record

Jobs take explicit folders; the ``(spark, lake_dir)`` reports run them into
fresh folders under the shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.operators.encoder import (
    FEATURES,
    content_tokens,
    effective_min_count,
    encode_text,
    fit_encoder,
    latest_run,
    latest_run_per_model,
    lineage_rows,
    load_encoder,
    new_run_id,
    newest_encoder_path,
    run_lineage,
    save_encoder,
    training_record,
)
from recordlake.operators.records import cluster_by
from recordlake.operators.similarity import pairwise_similarity, propagate_labels
from recordlake.plans.complaints import POOL_COLUMNS, training_subset
from recordlake.session import fresh_dir
from recordlake.sources.tables import append_table, overwrite_table, read_table, table_path

MODEL_NAME = "word2vec"
# The kinds of encoder, and whether they know pairs of neighbouring words.
MODELS = {MODEL_NAME: False, "word2vec_bigrams": True}
TRAINING_PROC = "encoder.fit"
ENCODER_SEED = 42


def log_path(models_root: str) -> str:
    return table_path(f"{models_root.rstrip('/')}/logs", "encoder_trainings")


def lineage_path(models_root: str) -> str:
    return table_path(f"{models_root.rstrip('/')}/logs", "encoder_lineage")


@dataclass(frozen=True)
class SavedEncoder:
    """An encoder that was trained and saved, but isn't in the log yet."""

    model_name: str
    run_id: str
    path: str
    params: str


def training_rows(pool: DataFrame) -> DataFrame:
    """The rows to train on, written to the checkpoint folder; without any, the run fails."""
    rows = training_subset(pool).select("complaint_id", "text_cleaned", "date_received", "committed_at")
    rows = rows.checkpoint(eager=True)
    if not rows.limit(1).count():
        raise ValueError("the training subset is empty: no trusted complaint in the train split")
    return rows


def fit_and_save(rows: DataFrame, models_root: str, model_name: str = MODEL_NAME, min_count: int = 5, seed: int = ENCODER_SEED, num_partitions: int = 8) -> SavedEncoder:
    """Fit one of ``MODELS`` on the training rows and save it under a path of its own."""
    run_id = new_run_id()
    min_count = effective_min_count(rows, "text_cleaned", min_count)
    model = fit_encoder(rows, "text_cleaned", FEATURES, seed, min_count, num_partitions, bigrams=MODELS[model_name])
    path = f"{models_root.rstrip('/')}/encoders/{model_name}/run={run_id}"
    save_encoder(model, path)
    params = (
        "{'model': {'input_col': 'text_cleaned', 'stop_words': 'english', 'features': %d, "
        "'min_count': %d, 'seed': %d, 'num_partitions': %d}}" % (FEATURES, min_count, seed, num_partitions)
    )
    return SavedEncoder(model_name, run_id, path, params)


def log_run(rows: DataFrame, run: SavedEncoder, models_root: str, trained_at: dt.datetime) -> None:
    """Append a run to the training log, and the rows that it learned from to the lineage table."""
    record = training_record(rows, run.model_name, run.path, TRAINING_PROC, run.params, trained_at)
    append_table(lineage_rows(rows, run.run_id, run.model_name, run.path, trained_at), lineage_path(models_root))
    append_table(record, log_path(models_root))


def train(spark: SparkSession, pool: DataFrame, models_root: str, min_count: int = 5, seed: int = ENCODER_SEED, num_partitions: int = 8) -> DataFrame:
    """Fit a new encoder on the training subset, save it, append its log row; returns the log row.

    An empty training subset, or one without any content token, fails the run
    before anything is written. Words must occur ``min_count`` times to enter
    the vocabulary, or as often as the most frequent word when none does.
    Training runs in ``num_partitions`` parallel tasks.
    """
    rows = training_rows(pool)
    trained_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run = fit_and_save(rows, models_root, MODEL_NAME, min_count, seed, num_partitions)
    log_run(rows, run, models_root, trained_at)
    return spark.read.parquet(log_path(models_root)).where(F.col("model_weights_path") == F.lit(run.path))


def product_agreement(pool: DataFrame, encoder: PipelineModel) -> tuple[int, int]:
    """How many trusted test complaints have a product, and how many of them share it with the most similar training complaint.

    The search is exact, so its work is the number of test rows times that of training rows.
    """
    labelled = pool.where("tags_trusted_labels and tags_split in ('train', 'test') and product is not null")
    learned = (F.col("tags_split") == F.lit("train")).alias("learned")
    encoded = encode_text(labelled.select("complaint_id", "product", "text_cleaned", learned), encoder).drop("text_cleaned").checkpoint(eager=True)
    nearest = propagate_labels(encoded, "complaint_id", "features", "product", "learned")
    return encoded.where("not learned").count(), nearest.where("product = propagated_product").count()


def select(spark: SparkSession, pool: DataFrame, models_root: str) -> DataFrame:
    """Train every kind of encoder, and make the one with the greater product agreement the log's newest run.

    Returns (model_name, test_rows, agreed, chosen). A tie goes to the kind named first in ``MODELS``.
    All runs are saved and logged; the log gets the chosen one last and with the latest time.
    """
    rows = training_rows(pool)
    runs = [fit_and_save(rows, models_root, name) for name in MODELS]
    scores = {run: product_agreement(pool, load_encoder(run.path)) for run in runs}
    chosen = max(runs, key=lambda run: scores[run][1])
    log = read_log(spark, models_root)
    # A logged time may lie ahead of this machine's clock.
    latest = log.agg(F.unix_seconds(F.max("trained_at"))).first()[0] if log is not None else None
    now = max(int(dt.datetime.now(dt.timezone.utc).timestamp()), (latest or 0) + 1)
    for later, run in enumerate([r for r in runs if r != chosen] + [chosen]):
        log_run(rows, run, models_root, dt.datetime.fromtimestamp(now + later, dt.timezone.utc))
    return spark.createDataFrame([(r.model_name, *scores[r], r == chosen) for r in runs], "model_name string, test_rows long, agreed long, chosen boolean")


def select_encoder(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare both kinds of encoder on the pool's trusted complaints and put the better one in use."""
    return select(spark, _pool(spark, lake_dir), fresh_dir(spark, "models"))


def encode_table(spark: SparkSession, pool: DataFrame, log: DataFrame, out_path: str) -> str:
    """Re-encode the whole pool with the newest logged encoder and overwrite ``out_path``.

    Rows are co-located by product and issue for the write; ``rebalance``
    lets adaptive execution split the hot products. Returns the model path used.
    """
    path = newest_encoder_path(log)
    encoded = encode_text(pool, load_encoder(path))
    overwrite_table(cluster_by(encoded, ["product", "issue"]), out_path)
    return path


def _pool(spark: SparkSession, lake_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(lake_dir, "complaint_pool"))


def _train_after(spark: SparkSession, lake_dir: str, pool: DataFrame) -> DataFrame:
    """Append a new run to a copy of the given training log; returns its log row.

    The weights that the given rows name may be overwritten or gone, and their
    times may lie ahead of the clock, so the row appended last is the newest.
    """
    models = fresh_dir(spark, "models")
    append_table(_runs(spark, lake_dir), log_path(models))
    return train(spark, pool, models)


def train_encoder(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train and log a new encoder on the pool's training subset; returns the appended log row."""
    return train(spark, _pool(spark, lake_dir), fresh_dir(spark, "models"))


def weekly_train_and_encode(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Weekly job: train and log a new encoder, then re-encode the whole pool with the newest one."""
    models = fresh_dir(spark, "models")
    pool = _pool(spark, lake_dir)
    train(spark, pool, models)
    out = table_path(fresh_dir(spark, "encoded"), "complaints_encoded")
    encode_table(spark, pool, spark.read.parquet(log_path(models)), out)
    return spark.read.parquet(out).select(*POOL_COLUMNS, "features")


def encode_pool(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Encode every pool complaint with the encoder that the training log got last."""
    pool = _pool(spark, lake_dir)
    out = table_path(fresh_dir(spark, "encoded"), "complaints_encoded")
    encode_table(spark, pool, _train_after(spark, lake_dir, pool), out)
    return spark.read.parquet(out).select(*POOL_COLUMNS, "features")


def check_logged_encoder(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the encoder that the training log got last, encode five pool complaints (least ids), compare them pairwise."""
    pool = _pool(spark, lake_dir)
    model = load_encoder(newest_encoder_path(_train_after(spark, lake_dir, pool)))
    sample = pool.orderBy("complaint_id").limit(5)
    return pairwise_similarity(encode_text(sample, model), "complaint_id", "features")


def message_tokens(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Content tokens of every pool narrative: complaint_id, tokens (no English stop words)."""
    tokens = content_tokens(_pool(spark, lake_dir).select("complaint_id", "text_cleaned"), "text_cleaned", "tokens")
    return tokens.select("complaint_id", "tokens")


def _runs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(lake_dir, "encoder_runs"))


def latest_training(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The most recent training run(s), without the records list."""
    return latest_run(_runs(spark, lake_dir))


LATEST_TRAINING_SQL = """
SELECT * EXCLUDE (records) FROM encoder_runs WHERE trained_at = (SELECT max(trained_at) FROM encoder_runs)
"""


def latest_training_per_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The most recent training run(s) of each model, without the records list."""
    return latest_run_per_model(_runs(spark, lake_dir))


LATEST_TRAINING_PER_MODEL_SQL = """
SELECT r.* EXCLUDE (records) FROM encoder_runs r
JOIN (SELECT model_name, max(trained_at) AS t FROM encoder_runs GROUP BY model_name) m
  ON r.model_name IS NOT DISTINCT FROM m.model_name AND r.trained_at = m.t
"""


def training_lineage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per run and training record."""
    return run_lineage(_runs(spark, lake_dir))


TRAINING_LINEAGE_SQL = """
SELECT model_name, model_weights_path, trained_at, r.complaint_id, r.committed_at
FROM (SELECT model_name, model_weights_path, trained_at, unnest(records) AS r FROM encoder_runs)
"""


def read_log(spark: SparkSession, models_root: str) -> DataFrame | None:
    """The training log of a models folder, or None when nothing was trained yet."""
    return read_table(spark, log_path(models_root))
