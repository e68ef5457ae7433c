"""Mix sources to target weights by repeating or thinning out their documents.

The tokens of every source are added up and shared out anew by weight. What a
source is to give, divided by what it has, is its repetition rate: a document
comes out as many times as the rate has wholes, and once more with the
probability of the fraction that is left, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.tables import ranked, written
from recordlake.sources.tables import table_path

# No document is repeated more often.
MOST_REPEATS = 3
SEED = 0


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, total: float | None = None, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: ``total`` (default: all they hold) shared by weight.

    No target exceeds ``most_repeats`` times the source's size. What that
    leaves over is shared again by weight among the others, until none is above.
    Sources without weight get nothing; so do all where no weight is positive.
    """
    sources = written(sources, "sources")
    most = F.col("source_size") * float(most_repeats)
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    # ``level`` is the share of one unit of weight; it only rises, so a source that is full stays full.
    level, n_full = 0.0, -1
    while True:
        full = F.col("weight") * level > most
        seen = sources.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if seen[0] == n_full or not seen[2]:
            break
        n_full, level = seen[0], (total - (seen[1] or 0.0)) / seen[2]
    return sources.withColumn("target", F.least(most, F.col("weight") * level).cast("double"))


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often a document comes out at ``rate``: the same for one ``key`` and ``seed`` in every run."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def mixed_sizes(docs: DataFrame, weights: DataFrame | None = None, most_repeats: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix takes every document.

    ``weights`` has source and weight; a source that it lacks is left out.
    Without it, sources in code point order, null last, weigh 1, 2, 3 and so on
    in turn. Null texts count as empty; a null ``source`` is one like any other;
    rows that repeat an id are taken equally often. Other columns are ignored.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = ranked(sources, [], [F.col("source").asc_nulls_last()], "place").withColumn("weight", F.col("place") % 3 + 1).drop("place")
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna({"weight": 0})
    sources = written(target_sizes(sources, most_repeats=most_repeats), "targets").select(F.col("source").alias("_source"), "source_size", "target")
    joined = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return joined.withColumn("copies", copies(rate, F.col("doc_id"), seed))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most_repeats: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as ``mixed_sizes`` says, numbered in ``copy`` from 1.

    Rows without an id are drawn together. A ``copy`` column is replaced.
    """
    taken = mixed_sizes(docs, weights, most_repeats, seed).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    kept = docs.drop("copy", "copies")
    return kept.join(taken, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_id", "_source", "copies")


def corpus_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document, repeats counted."""
    mixed = mixed_sizes(spark.read.parquet(table_path(lake_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
