"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, as a table written
and read again, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.languages import UNDETERMINED, fit_languages, held_out, identify_languages
from recordlake.llm.near_duplicates import near_duplicates
from recordlake.llm.packing import pack_documents
from recordlake.llm.repeated_lines import drop_repeated_lines
from recordlake.llm.tables import written
from recordlake.sources.tables import table_path


# The columns that stages read or change.
USED = ("doc_id", "text", "lang", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with numbered names for all other columns, which thus clash with none that an operator adds."""
    return docs.toDF(*[c if c in USED else f"column {i}" for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that have none in ``lang``; those without text or without a single letter go.

    Without labels to learn from, ``lang`` stays null.
    """
    names, docs = docs.columns, _apart(docs)
    network = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    # Only these score 0. A text with letters stays even if there were no labels to learn languages from.
    found = identify_languages(docs, network).where("score > 0")
    learned = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", learned)).select(*docs.columns).toDF(*names)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds already; documents left without text go.

    A null text stays as an empty one; rows that repeat an id are one document.
    """
    names, docs = docs.columns, _apart(docs)
    kept = drop_repeated_lines(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")])
    kept = kept.where((F.col("n_dropped") == 0) | (F.btrim("text") != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns).toDF(*names)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id, or without any if none has one.

    Rows with null or repeated ids are documents of their own.
    """
    names, docs = docs.columns, _apart(docs)
    # Written, so that every row has the same key whenever it is read.
    keyed = written(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed")
    grouped = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = grouped.join(keyed.select("_key", "doc_id"), "_key").groupBy("component_id").agg(first.alias("first")).select("first._key")
    return keyed.join(kept, "_key", "left_semi").select(*docs.columns).toDF(*names)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their training sequence and place in it.

    A null text has the end token alone; rows with a null or repeated id are documents of their own.
    """
    return pack_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
