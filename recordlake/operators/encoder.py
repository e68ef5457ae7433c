"""Text encoder: content tokens, Word2Vec training, run log and encoding, with MLlib.

The encoder is a ``PipelineModel``: whitespace tokens of cleaned text,
English stop words removed, and a 128-feature Word2Vec. Fitting is MLlib's
distributed Word2Vec (the vocabulary x features matrix lives on the driver;
``num_partitions`` spreads training). Encoding is a plain ``transform``, so
it is a narrow, per-row projection on the executors.

Each training run saves its model under a path of its own and appends one
log row: parameters, time, statistics of the training rows and the
(complaint_id, committed_at) records it used. Lineage is also written as a
table with one row per run and record, which stays whole at any size.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RegexTokenizer, SQLTransformer, StopWordsRemover, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import column_stats, date_to_timestamp

FEATURES = 128
# Each content token, followed by the pair that it forms with the next one.
WITH_PAIRS = """SELECT *, flatten(transform(content_tokens, (word, i) ->
  IF(i + 1 < size(content_tokens), array(word, concat(word, ' ', content_tokens[i + 1])), array(word)))) AS _terms FROM __THIS__"""


def token_stages(text_col: str, tokens_col: str = "content_tokens") -> list:
    """Tokenizer and English stop-word remover (no fitting needed)."""
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"\s+", toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="_tokens", outputCol=tokens_col, stopWords=StopWordsRemover.loadDefaultStopWords("english")),
    ]


def content_tokens(df: DataFrame, text_col: str, tokens_col: str = "content_tokens") -> DataFrame:
    """Whitespace tokens of ``text_col`` without English stop words; NULL text gives no tokens."""
    src = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    out = PipelineModel(token_stages("_text", tokens_col)).transform(src)
    return out.drop("_text", "_tokens")


def fit_encoder(
    df: DataFrame,
    text_col: str = "text_cleaned",
    size: int = FEATURES,
    seed: int = 42,
    min_count: int = 5,
    num_partitions: int = 1,
    bigrams: bool = False,
) -> PipelineModel:
    """Fit tokens → stop words → Word2Vec(size) on ``text_col``; with ``bigrams`` it also learns pairs of neighbouring words.

    An empty vocabulary (no token reaching ``min_count``) makes the fit fail,
    as does an empty input; callers check for rows first.
    """
    src = df.select(F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    w2v = Word2Vec(
        vectorSize=size,
        seed=seed,
        minCount=min_count,
        numPartitions=num_partitions,
        inputCol="_terms" if bigrams else "content_tokens",
        outputCol="_features_vec",
    )
    pairs = [SQLTransformer(statement=WITH_PAIRS)] if bigrams else []
    return Pipeline(stages=token_stages(text_col) + pairs + [w2v]).fit(src)


def effective_min_count(df: DataFrame, text_col: str, min_count: int) -> int:
    """``min_count``, lowered to the highest token frequency when no token reaches it.

    Small training sets would otherwise leave Word2Vec without a vocabulary.
    One distributed aggregate over the content tokens; raises when the
    texts hold no token at all.
    """
    tokens = content_tokens(df.select(text_col), text_col, "_t").select(F.explode("_t").alias("_w"))
    top = tokens.groupBy("_w").count().agg(F.max("count")).first()[0]
    if top is None:
        raise ValueError("the training texts hold no content token")
    return int(min(min_count, top))


def save_encoder(model: PipelineModel, path: str) -> None:
    """Persist a model; the path must be new (one path per training run)."""
    model.write().save(path)


def load_encoder(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def encode_text(df: DataFrame, model: PipelineModel, text_col: str = "text_cleaned", out_col: str = "features") -> DataFrame:
    """Add ``out_col``: the encoder's vector of each row as ``array<double>``.

    Text with no known word gives an all-zero vector; NULL text is read as ''.
    """
    src = df.withColumn("_text_in", F.col(text_col)).withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    out = model.transform(src)
    out = out.withColumn(out_col, vector_to_array("_features_vec")).withColumn(text_col, F.col("_text_in"))
    return out.drop("_tokens", "content_tokens", "_terms", "_features_vec", "_text_in")


def training_record(
    rows: DataFrame,
    model_name: str,
    model_path: str,
    training_proc: str,
    training: str,
    trained_at: dt.datetime,
) -> DataFrame:
    """One log row: identity and parameters of the run, statistics and records of the training rows.

    Statistics are ``column_stats`` of the received date (as midnight UTC)
    and of ``committed_at``. ``records`` holds (complaint_id, committed_at) of
    every row, ordered by complaint_id. It is one value of about 40 bytes a row,
    which Spark holds up to some 50 million rows; the lineage table has no such limit.
    """
    records = F.sort_array(F.collect_list(F.struct("complaint_id", "committed_at")))
    return rows.agg(
        F.lit(model_name).alias("model_name"),
        F.lit(model_path).alias("model_weights_path"),
        F.lit(training_proc).alias("training_proc"),
        F.lit(training).alias("training"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        column_stats(date_to_timestamp("date_received")).alias("date_received_stats"),
        column_stats("committed_at").alias("committed_at_stats"),
        records.alias("records"),
    )


def lineage_rows(rows: DataFrame, run_id: str, model_name: str, model_path: str, trained_at: dt.datetime) -> DataFrame:
    """One row per training record of a run, for the lineage table."""
    return rows.select(
        F.lit(run_id).alias("run_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(model_path).alias("model_weights_path"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        "complaint_id",
        "committed_at",
    )


def latest_run(log: DataFrame, model: str | None = None, keep_records: bool = False) -> DataFrame:
    """Every run at the newest ``trained_at`` (overall, or of one model); ties return all."""
    runs = log if model is None else log.where(F.col("model_name") == F.lit(model))
    newest = runs.select(F.max("trained_at")).scalar()
    out = runs.where(F.col("trained_at") == newest)
    return out if keep_records else out.drop("records")


def latest_run_per_model(log: DataFrame, keep_records: bool = False) -> DataFrame:
    """The newest run(s) of each model name, NULL names forming one group."""
    newest = log.groupBy(F.col("model_name").alias("_m")).agg(F.max("trained_at").alias("_t"))
    joined = log.join(newest, log["model_name"].eqNullSafe(newest["_m"]) & (log["trained_at"] == newest["_t"]))
    out = joined.drop("_m", "_t")
    return out if keep_records else out.drop("records")


def run_lineage(log: DataFrame) -> DataFrame:
    """One row per record of each run: model, weights path, run time, complaint id, commit time."""
    return log.select("model_name", "model_weights_path", "trained_at", F.inline("records")).select(
        "model_name", "model_weights_path", "trained_at", "complaint_id", "committed_at"
    )


def newest_encoder_path(log: DataFrame, model: str | None = None) -> str:
    """Weights path of the newest logged run (ties: greatest path)."""
    runs = log if model is None else log.where(F.col("model_name") == F.lit(model))
    row = runs.select("trained_at", "model_weights_path").orderBy(F.col("trained_at").desc(), F.col("model_weights_path").desc()).first()
    if row is None:
        raise ValueError("the training log holds no run")
    return row["model_weights_path"]


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
