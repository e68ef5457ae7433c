"""Clustering, 2-D projection and label cohesion of embedded rows, with MLlib.

Vectors arrive as ``array<double>`` and are converted to MLlib vectors with
``array_to_vector`` (JVM-side). Model fitting is distributed by MLlib; only
model parameters (k centres, two principal axes) live on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlake.functions import l2_normalize

# Rounding may tell equal distances apart by less than this.
NEARER_BY = 1e-9


def _nearest_center_task(centers: np.ndarray, labels: np.ndarray):
    """Assign each row of a pandas batch to its nearest centre; one that isn't nearer than its old one doesn't count."""
    order = np.argsort(labels, kind="stable")
    centers, labels = centers[order], labels[order]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(cluster=pd.Series([], dtype="int32"))
                continue
            mat = np.stack([np.asarray(v, dtype="float64") for v in pdf["vec"]])
            dist = (mat * mat).sum(axis=1)[:, None] - 2.0 * mat @ centers.T + (centers * centers).sum(axis=1)[None, :]
            nearest, rows = np.argmin(dist, axis=1), np.arange(len(dist))
            # A row stays where it is unless another centre is clearly nearer, or ties could go on for ever.
            own = np.searchsorted(labels, pdf["_old"])
            stays = dist[rows, own] - dist[rows, nearest] <= NEARER_BY
            yield pdf.assign(cluster=labels[np.where(stays, own, nearest)].astype("int32"))

    return run


def cluster_vectors(df: DataFrame, id_col: str, vec_col: str, k: int, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """k-means on unit-length vectors: ``id_col`` and ``cluster`` (0..k-1).

    MLlib's k-means (k-means|| start, tolerance 0) is followed by Lloyd passes
    until the assignment is stable: every row is nearest to the mean of its
    own cluster. Each pass is one distributed mean per cluster (MLlib
    ``Summarizer``) and a vectorised nearest-centre assignment; only the at
    most k centres travel to the driver and back.
    """
    # Written once to the checkpoint folder: k-means makes many passes over it.
    rows = df.select(F.col(id_col).cast("string").alias("id"), l2_normalize(vec_col).alias("vec")).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="cluster").fit(
        rows.select("id", array_to_vector("vec").alias("features"))
    )
    assigned = model.transform(rows.select("id", "vec", array_to_vector("vec").alias("features"))).select(
        "id", "vec", F.col("cluster").cast("int").alias("cluster")
    )
    assigned = assigned.checkpoint(eager=True)
    while True:
        means = assigned.groupBy("cluster").agg(Summarizer.mean(array_to_vector("vec")).alias("center")).collect()
        centers = np.array([r["center"].toArray() for r in means])
        labels = np.array([r["cluster"] for r in means])
        moved = assigned.withColumnRenamed("cluster", "_old").mapInPandas(
            _nearest_center_task(centers, labels), "id string, vec array<double>, _old int, cluster int"
        )
        if moved.where(F.col("cluster") != F.col("_old")).count() == 0:
            break
        assigned = moved.select("id", "vec", "cluster").checkpoint(eager=True)
    return assigned.select(F.col("id").alias(id_col), F.col("cluster").cast("int").alias("cluster"))


def project_2d(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Two coordinates per row: projections of its unit vector on the top two principal axes.

    MLlib's PCA fits the covariance matrix (centred) and projects without
    centring, so ``x = v . e1`` and ``y = v . e2``. The input is written to
    the checkpoint folder first: fitting makes several passes over it.
    """
    rows = df.select(F.col(id_col), array_to_vector(l2_normalize(vec_col)).alias("features")).checkpoint(eager=True)
    model = PCA(k=2, inputCol="features", outputCol="xy").fit(rows)
    xy = vector_to_array(F.col("xy"))
    return model.transform(rows).select(F.col(id_col), xy[0].alias("x"), xy[1].alias("y"))


def label_cohesion(df: DataFrame, label_col: str, cluster_col: str, trusted_col: str) -> DataFrame:
    """On trusted rows: each label's share per cluster, labels ranked by their largest share.

    Output: label, cluster, n, share (n over the label's trusted rows),
    top_share (the label's largest share) and label_rank (1 = most cohesive;
    ties by label). NULL labels are left out.
    """
    trusted = df.where(F.col(trusted_col) & F.col(label_col).isNotNull())
    counts = trusted.groupBy(label_col, cluster_col).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(F.col(label_col).alias("_l")).agg(F.sum("n").alias("_total"), F.max("n").alias("_top"))
    joined = counts.join(totals, counts[label_col] == totals["_l"])
    out = joined.select(
        label_col,
        cluster_col,
        "n",
        (F.col("n") / F.col("_total")).alias("share"),
        (F.col("_top") / F.col("_total")).alias("top_share"),
    )
    # One row per label (a short list), so the global ranking window is small.
    ranks = out.select(label_col, "top_share").distinct()
    ranks = ranks.withColumn("label_rank", F.dense_rank().over(Window.orderBy(F.col("top_share").desc(), F.col(label_col))).cast("int"))
    return out.join(ranks.select(label_col, "label_rank"), label_col).orderBy("label_rank", F.col("share").desc(), cluster_col)


def cluster_purity(df: DataFrame, label_col: str, cluster_col: str, trusted_col: str) -> DataFrame:
    """On trusted rows: each cluster's size, its most common label, and that label's share.

    Output: cluster, n (trusted rows), top_label (ties go to the least label),
    top_n and purity (top_n / n). The mirror view of ``label_cohesion``: a
    pure cluster holds one label. NULL labels are left out.
    """
    trusted = df.where(F.col(trusted_col) & F.col(label_col).isNotNull())
    counts = trusted.groupBy(cluster_col, label_col).agg(F.count(F.lit(1)).alias("k"))
    best = F.min_by(F.struct(F.col(label_col).alias("label"), F.col("k")), F.struct(-F.col("k"), F.col(label_col)))
    per_cluster = counts.groupBy(cluster_col).agg(F.sum("k").alias("n"), best.alias("_top"))
    return per_cluster.select(
        cluster_col,
        "n",
        F.col("_top.label").alias("top_label"),
        F.col("_top.k").alias("top_n"),
        (F.col("_top.k") / F.col("n")).alias("purity"),
    ).orderBy(cluster_col)
