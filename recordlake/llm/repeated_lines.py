"""Drop lines that repeat across documents: hash every line, count its documents, reassemble what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.tables import ASCII_SPACE, ascii_lower, text_key, written
from recordlake.sources.tables import table_path

MIN_CHARS = 10
MIN_DOCS = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): whole texts without the lines that other documents hold already.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased. A line of at least ``min_chars`` characters found in at
    least ``min_docs`` documents stays, with all its repeats, only in the
    document of the smallest id holding it. A null or empty text is one empty
    line. Rows without an id keep all their lines; rows that repeat an id are
    one document, of which each keeps its own other lines. Of the other columns those in ``keep`` come along, after these four.
    """
    rest = F.struct(*keep) if keep else F.lit(None)
    # Tells rows that repeat an id apart.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"), rest.alias("_rest"))
    key = ascii_lower(F.btrim(F.col("line"), F.lit(ASCII_SPACE)))
    first, second = text_key(F.col("key"))
    lines = docs.where("doc_id is not null").select("doc_id", "_text", F.posexplode(_lines(F.col("text"))).alias("at", "line")).select("doc_id", "_text", "at", key.alias("key"))
    hashed = written(lines.where(F.char_length("key") >= min_chars).select("doc_id", "_text", "at", first.alias("h1"), second.alias("h2")), "lines")
    repeated = hashed.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("holder")).where(F.col("n_docs") >= min_docs)
    # Written, so that the join deals both sides anew and Spark can split the rows of a very common line.
    dropped = hashed.join(written(repeated, "repeated"), ["h1", "h2"]).where(F.col("doc_id") > F.col("holder"))
    places = dropped.groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_of")).agg(F.collect_set("at").alias("_dropped"))
    joined = docs.join(places, (F.col("doc_id") == F.col("_doc")) & (F.col("_text") == F.col("_of")), "left").withColumn("_lines", _lines(F.col("text")))
    stays = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(stays, lambda i: F.get("_lines", i)), "\n")
    return joined.select(
        "doc_id",
        F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"),
        *[F.col("_rest")[c].alias(c) for c in keep or []],
    )


def corpus_repeated_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of the text that stays."""
    kept = drop_repeated_lines(spark.read.parquet(table_path(lake_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
