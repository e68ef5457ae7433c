"""Similarity, clustering and label-quality reports over encoded complaints.

The similarity working set is bounded on purpose: the 299 most recently
received encoded complaints of each product. Exact all-pairs work (pairwise
scores, neighbours, propagation) runs on that set; ``nearest_neighbors_pool``
is the exact search over the whole table and ``approx_nearest_neighbors`` the
search through coarse cells that scales with it.

Each report takes ``(spark, lake_dir)`` and reads ``complaint_pool.parquet``
and ``complaint_vectors.parquet`` under that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.operators.clustering import cluster_purity, cluster_vectors, label_cohesion, project_2d
from recordlake.operators.profile import value_counts
from recordlake.operators.records import recent_per_group
from recordlake.operators.similarity import (
    approx_nearest_neighbors as approx_search,
    nearest_neighbors as exact_search,
    normalize_table,
    pairwise_similarity,
    propagate_labels,
)
from recordlake.sources.tables import table_path

# Size of the similarity working set per product: ranks below 300, that is
# 299 rows per product, enough to compare labels while keeping the exact
# all-pairs work bounded.
RECENT_PER_PRODUCT = 299
NEIGHBORS = 5
PRODUCT_CLUSTERS = 8
ISSUE_CLUSTERS = 32


def vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(lake_dir, "complaint_vectors"))


def recent_per_product(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 299 most recently received encoded complaints of each product, ranked from 1."""
    pool = spark.read.parquet(table_path(lake_dir, "complaint_pool")).select(
        "complaint_id", "product", "issue", "date_received", "tags_trusted_labels"
    )
    encoded = pool.join(vectors(spark, lake_dir).select("complaint_id"), "complaint_id", "left_semi")
    order = [F.col("date_received").desc_nulls_last(), F.col("complaint_id").asc()]
    return recent_per_group(encoded, "product", order, RECENT_PER_PRODUCT)


RECENT_PER_PRODUCT_SQL = """
SELECT complaint_id, product, issue, date_received, tags_trusted_labels, CAST(rank AS INTEGER) AS rank FROM (
  SELECT p.complaint_id, product, issue, date_received, tags_trusted_labels,
         row_number() OVER (PARTITION BY product ORDER BY date_received DESC NULLS LAST, p.complaint_id ASC) AS rank
  FROM complaint_pool p WHERE p.complaint_id IN (SELECT complaint_id FROM complaint_vectors))
WHERE rank <= 299
"""


def working_set(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The working set with its feature vectors."""
    return recent_per_product(spark, lake_dir).join(vectors(spark, lake_dir), "complaint_id")


def label_value_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Working-set complaints with and without trusted labels."""
    return value_counts(recent_per_product(spark, lake_dir), "tags_trusted_labels")


LABEL_VALUE_COUNTS_SQL = f"""
WITH w AS ({RECENT_PER_PRODUCT_SQL})
SELECT tags_trusted_labels, count(*) AS n FROM w GROUP BY tags_trusted_labels
"""


def normalize_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every encoded vector scaled to unit length (all-zero stays zero)."""
    return normalize_table(vectors(spark, lake_dir), "complaint_id", "features")


def pairwise_similarity_recent(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cosine of every pair of working-set complaints, i < j, ordered by i, j."""
    return pairwise_similarity(working_set(spark, lake_dir), "complaint_id", "features")


PAIRWISE_SIMILARITY_RECENT_SQL = f"""
WITH w AS ({RECENT_PER_PRODUCT_SQL}),
v AS (SELECT w.complaint_id AS id, CAST(features AS DOUBLE[]) AS f FROM w JOIN complaint_vectors USING (complaint_id))
SELECT a.id AS i, b.id AS j,
       CASE WHEN list_dot_product(a.f, a.f) = 0 OR list_dot_product(b.f, b.f) = 0 THEN 0.0
            ELSE list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) END AS dot
FROM v a JOIN v b ON a.id < b.id ORDER BY i, j
"""


def nearest_neighbors_recent(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five most similar other working-set complaints of each working-set complaint."""
    return exact_search(working_set(spark, lake_dir), "complaint_id", "features", NEIGHBORS)


def nearest_neighbors_pool(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exactly the five most similar other complaints of every encoded complaint."""
    return exact_search(vectors(spark, lake_dir), "complaint_id", "features", NEIGHBORS)


def approx_nearest_neighbors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """About five similar other complaints of every encoded complaint, from the coarse cells nearest to it, with exact scores."""
    return approx_search(vectors(spark, lake_dir), "complaint_id", "features", NEIGHBORS)


def propagate_product_labels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each untrusted working-set complaint gets the product of its most similar trusted one."""
    return propagate_labels(working_set(spark, lake_dir), "complaint_id", "features", "product", "tags_trusted_labels")


def propagate_issue_labels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each untrusted working-set complaint gets the issue of its most similar trusted one."""
    return propagate_labels(working_set(spark, lake_dir), "complaint_id", "features", "issue", "tags_trusted_labels")


def cluster_recent_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The unit-length working-set vectors in 8 k-means clusters."""
    return cluster_vectors(working_set(spark, lake_dir), "complaint_id", "features", PRODUCT_CLUSTERS)


def cluster_recent_issues(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The unit-length working-set vectors in 32 k-means clusters."""
    return cluster_vectors(working_set(spark, lake_dir), "complaint_id", "features", ISSUE_CLUSTERS)


def project_recent_2d(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Two principal-axis coordinates per working-set complaint, for a scatter view."""
    return project_2d(working_set(spark, lake_dir), "complaint_id", "features")


def product_label_cohesion(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each product's share of trusted complaints per cluster (of 8), products ranked by largest share."""
    ws = recent_per_product(spark, lake_dir)
    clusters = cluster_recent_products(spark, lake_dir)
    return label_cohesion(ws.join(clusters, "complaint_id"), "product", "cluster", "tags_trusted_labels")


def issue_label_cohesion(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each issue's share of trusted complaints per cluster (of 32), issues ranked by largest share."""
    ws = recent_per_product(spark, lake_dir)
    clusters = cluster_recent_issues(spark, lake_dir)
    return label_cohesion(ws.join(clusters, "complaint_id"), "issue", "cluster", "tags_trusted_labels")


def _label_agreement(propagated: DataFrame, label: str) -> DataFrame:
    """Per own label: untrusted complaints, how many got their own label back, and that share."""
    same = F.col(label).eqNullSafe(F.col(f"propagated_{label}"))
    return propagated.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(same).alias("agree"),
    ).withColumn("agreement", F.col("agree") / F.col("n"))


def product_label_agreement(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often an untrusted complaint's product equals that of its most similar trusted complaint, per product."""
    return _label_agreement(propagate_product_labels(spark, lake_dir), "product")


def issue_label_agreement(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often an untrusted complaint's issue equals that of its most similar trusted complaint, per issue."""
    return _label_agreement(propagate_issue_labels(spark, lake_dir), "issue")


def product_cluster_purity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each of the 8 working-set clusters, how dominant its most common trusted product is."""
    ws = recent_per_product(spark, lake_dir)
    clusters = cluster_recent_products(spark, lake_dir)
    return cluster_purity(ws.join(clusters, "complaint_id"), "product", "cluster", "tags_trusted_labels")


def issue_cluster_purity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each of the 32 working-set clusters, how dominant its most common trusted issue is."""
    ws = recent_per_product(spark, lake_dir)
    clusters = cluster_recent_issues(spark, lake_dir)
    return cluster_purity(ws.join(clusters, "complaint_id"), "issue", "cluster", "tags_trusted_labels")
