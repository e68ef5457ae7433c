"""Nearest neighbours by collision counting over sorted single projections.

Vectors are projected on random lines, each a sorted array. Around a query's
own projection a window opens on every line and widens step by step (virtual
rehashing). A vector inside the window on enough lines is verified: its true
distance is computed. The search ends once the k-th best distance is within
the radius that the windows stand for, so a nearer vector is missed only if it
collides far less often than its distance makes likely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlake.sources.tables import table_path

K = 10
LINES = 60
# A window of this width per unit of radius holds a vector at that radius with probability 0.83; ...
WIDTH = 2.74
# ... a vector is verified when it collides on this share of the lines.
SHARE = 0.66
GROWTH = 1.3
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, finite throughout, not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, distance) of the ``k`` nearest rows found for each query, never its own id."""
    lines = np.random.Generator(np.random.PCG64(11)).standard_normal((rows.shape[1], LINES))
    places = rows @ lines
    order = np.argsort(places, axis=0)
    places = np.take_along_axis(places, order, axis=0).T.copy()
    order = order.T.copy()
    centres = queries @ lines
    need = int(np.ceil(SHARE * LINES))
    spread = float(np.median(places[:, -1] - places[:, 0])) or 1.0
    out = []
    for q in range(len(queries)):
        low = np.array([np.searchsorted(p, c) for p, c in zip(places, centres[q])])
        high = low.copy()
        hits = np.zeros(len(rows), np.int32)
        seen = row_ids == query_ids[q]
        wanted = min(k, int((~seen).sum()))
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        radius = spread / len(rows) ** 0.5
        while wanted:
            half = WIDTH * radius / 2
            fresh = []
            for i in range(LINES):
                a, b = np.searchsorted(places[i], (centres[q, i] - half, centres[q, i] + half))
                fresh += [order[i, a : low[i]], order[i, high[i] : b]]
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            hits += np.bincount(np.concatenate(fresh), minlength=len(rows)).astype(np.int32)
            everything = bool((high - low).min() == len(rows))
            found = np.flatnonzero((hits >= need) & ~seen)
            if len(found):
                seen[found] = True
                best = np.concatenate([best, np.sqrt(((rows[found] - queries[q]) ** 2).sum(axis=1))])
                best_ids = np.concatenate([best_ids, row_ids[found]])
                top = np.lexsort((best_ids, best))[:k]
                best, best_ids = best[top], best_ids[top]
            if everything or len(best) == wanted and best[-1] <= radius:
                break
            radius *= GROWTH
        out.append((np.full(len(best), query_ids[q]), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = K, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both have vec_id and embedding. Vectors that are null, all zero or not
    finite, and rows without an id, take no part; vectors are compared within
    their length; a query never finds its own id, and rows that repeat an id
    count once. Ties go to the smaller id, ranks start at 1. Every block of
    queries meets every block of rows.
    """
    kind = "dim int, vec_id long, vector array<double>"
    ready = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.size("embedding").alias("dim"), F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows, asked = ready(vectors), ready(queries)
    row_blocks = -(-rows.count() // rows_per_block) or 1
    query_blocks = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = rows.withColumn("row_block", own(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", own(query_blocks)).withColumn("row_block", every(row_blocks))
    keys = ["dim", "row_block", "query_block"]

    def search(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        if some.num_rows and all_rows.num_rows:
            asked_for, queries_at = np.unique(some["vec_id"].to_numpy(), return_index=True)
            ids, rows_at = np.unique(all_rows["vec_id"].to_numpy(), return_index=True)
            found = nearest_in_block(_matrix(some["vector"])[queries_at], asked_for, _matrix(all_rows["vector"])[rows_at], ids, k)
        else:
            found = ([], [], [])
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "vec_id", "score"])

    near = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector among all embeddings."""
    vectors = spark.read.parquet(table_path(lake_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
