"""Reports over the committed complaint pool.

Each report takes ``(spark, lake_dir)``, reads ``complaint_pool.parquet`` under
that folder and returns a lazy DataFrame. Where plain SQL can state the
result, the matching SQL (DuckDB dialect, tables registered as views under
their names) sits next to the report as ``<NAME>_SQL`` for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import column_stats, date_to_timestamp, month_bucket
from recordlake.operators.association import association_matrix, significant_pairs
from recordlake.operators.profile import (
    count_by,
    describe_dates,
    describe_numbers,
    distinct_counts,
    histogram,
    monthly_counts,
    pivot_counts,
    preview,
    row_counts,
    row_shares,
    sample_rows,
    singleton_rate,
)
from recordlake.operators.records import recent_per_group, top_values
from recordlake.plans.complaints import POOL_COLUMNS
from recordlake.plans.complaints import training_subset as select_training_rows
from recordlake.sources.tables import table_path

# Categorical attributes compared pairwise by the association report.
ASSOCIATION_COLUMNS = ["state", "via", "resolution", "disputed", "timely_response", "product", "issue"]
SAMPLE_SEED = 519753


def pool(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The committed pool."""
    return spark.read.parquet(table_path(lake_dir, "complaint_pool"))


def category_association(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Chi-square strength and significance for every pair of seven attributes."""
    return association_matrix(pool(spark, lake_dir), ASSOCIATION_COLUMNS)


def significant_associations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Attribute pairs associated at the 5% level, each pair once."""
    return significant_pairs(category_association(spark, lake_dir), 0.05)


def channel_share_per_product(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Share of each product's complaints that arrived through each channel."""
    rows = pool(spark, lake_dir).where(F.col("product").isNotNull() & F.col("via").isNotNull())
    return row_shares(count_by(rows, ["product", "via"]), "product")


CHANNEL_SHARE_PER_PRODUCT_SQL = """
SELECT product, via, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM complaint_pool WHERE product IS NOT NULL AND via IS NOT NULL
GROUP BY product, via
"""


def pool_column_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Minimum, maximum, mean, count and distinct count of received and committed times."""
    df = pool(spark, lake_dir)
    return df.agg(
        column_stats(date_to_timestamp("date_received")).alias("date_received_stats"),
        column_stats("committed_at").alias("committed_at_stats"),
    )


POOL_COLUMN_STATS_SQL = """
WITH t AS (SELECT CAST(date_received AS TIMESTAMP) AT TIME ZONE 'UTC' AS d, committed_at AS c FROM complaint_pool)
SELECT {'min': min(d), 'max': max(d), 'avg': avg(epoch(d)), 'count': count(d), 'countDistinct': count(DISTINCT d)} AS date_received_stats,
       {'min': min(c), 'max': max(c), 'avg': avg(epoch(c)), 'count': count(c), 'countDistinct': count(DISTINCT c)} AS committed_at_stats
FROM t
"""


def distinct_locations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct (ZIP code, state) pairs with their pool row counts."""
    return count_by(pool(spark, lake_dir), ["zip_code", "state"])


DISTINCT_LOCATIONS_SQL = """
SELECT zip_code, state, count(*) AS n FROM complaint_pool GROUP BY zip_code, state
"""


def distinct_entity_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Complaints, distinct customers, locations and states in one row (NULL is a value)."""
    df = pool(spark, lake_dir)
    return distinct_counts(df, customers=["customer_name"], locations=["zip_code", "state"], states=["state"], total="complaints")


DISTINCT_ENTITY_COUNTS_SQL = """
SELECT count(*) AS complaints,
       count(DISTINCT {'v': customer_name}) AS customers,
       count(DISTINCT {'z': zip_code, 's': state}) AS locations,
       count(DISTINCT {'v': state}) AS states
FROM complaint_pool
"""


def state_monthly_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Complaints per received month and state, largest first."""
    rows = pool(spark, lake_dir).where(F.col("state").isNotNull())
    return monthly_counts(rows, "date_received", "state")


STATE_MONTHLY_COUNTS_SQL = """
SELECT CAST(date_trunc('month', date_received) AS DATE) AS bucket, state, count(*) AS n
FROM complaint_pool WHERE state IS NOT NULL
GROUP BY 1, 2 ORDER BY n DESC, bucket ASC NULLS FIRST, state ASC
"""


def state_month_pivot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Complaints per state (rows) by received month (one 'yyyy-MM' column each), 0 for gaps.

    Rows without a received date are counted in an 'unknown' column, so each
    row still sums to the state's complaints.
    """
    rows = pool(spark, lake_dir).where(F.col("state").isNotNull())
    month = F.coalesce(F.date_format(month_bucket("date_received"), "yyyy-MM"), F.lit("unknown"))
    rows = rows.select("state", month.alias("month"))
    return pivot_counts(rows, "state", "month").orderBy("state")


def pool_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Total, trusted, train and trusted-train complaint counts."""
    trusted = F.col("tags_trusted_labels")
    train = F.col("tags_split") == F.lit("train")
    return row_counts(pool(spark, lake_dir), trusted=trusted, train=train, trusted_train=trusted & train)


POOL_ROW_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE tags_trusted_labels) AS trusted,
       count(*) FILTER (WHERE tags_split = 'train') AS train,
       count(*) FILTER (WHERE tags_trusted_labels AND tags_split = 'train') AS trusted_train
FROM complaint_pool
"""


def complaints_per_customer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pool complaints per pseudonymised customer."""
    return count_by(pool(spark, lake_dir), "customer_name")


COMPLAINTS_PER_CUSTOMER_SQL = """
SELECT customer_name, count(*) AS n FROM complaint_pool GROUP BY customer_name
"""


def single_complaint_customers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many customers filed exactly one complaint, and their share of all customers."""
    return singleton_rate(pool(spark, lake_dir), "customer_name")


SINGLE_COMPLAINT_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_name, count(*) AS n FROM complaint_pool GROUP BY customer_name)
SELECT count(*) AS customers, count(*) FILTER (WHERE n = 1) AS singles,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n = 1)) / count(*) END AS share
FROM c
"""


def top_issues(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten most common issues among committed complaints (NULL kept)."""
    return top_values(pool(spark, lake_dir), "issue", 10)


TOP_ISSUES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, issue, n FROM (
  SELECT issue, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, issue ASC NULLS LAST) AS rank
  FROM complaint_pool GROUP BY issue)
WHERE rank <= 10 ORDER BY rank
"""


def top_zip_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The twenty ZIP codes with most committed complaints (unknown ZIP codes ignored)."""
    return top_values(pool(spark, lake_dir), "zip_code", 20, drop_null=True)


TOP_ZIP_CODES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, zip_code, n FROM (
  SELECT zip_code, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, zip_code ASC) AS rank
  FROM complaint_pool WHERE zip_code IS NOT NULL GROUP BY zip_code)
WHERE rank <= 20 ORDER BY rank
"""


def customer_count_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count, mean, spread, exact quartiles and extremes of complaints per customer."""
    counts = complaints_per_customer(spark, lake_dir)
    return describe_numbers(counts, "n", count_name="customers")


CUSTOMER_COUNT_SUMMARY_SQL = """
WITH c AS (SELECT customer_name, count(*) AS n FROM complaint_pool GROUP BY customer_name)
SELECT count(n) AS customers, avg(n) AS mean, stddev_samp(n) AS stddev, min(n) AS min,
       quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max
FROM c
"""


def date_received_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count, distinct days, most common day, first and last received dates, NULL count."""
    return describe_dates(pool(spark, lake_dir), "date_received")


DATE_RECEIVED_SUMMARY_SQL = """
WITH d AS (SELECT date_received AS day, count(*) AS k FROM complaint_pool GROUP BY 1),
     known AS (SELECT * FROM d WHERE day IS NOT NULL),
     top AS (SELECT day, k FROM known ORDER BY k DESC, day ASC LIMIT 1)
SELECT coalesce((SELECT sum(k) FROM known), 0)::BIGINT AS n,
       (SELECT count(*) FROM known) AS days,
       (SELECT day FROM top) AS top, (SELECT k FROM top) AS top_n,
       (SELECT min(day) FROM known) AS first, (SELECT max(day) FROM known) AS last,
       coalesce((SELECT sum(k) FROM d WHERE day IS NULL), 0)::BIGINT AS nulls
"""


def customer_count_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Complaints per customer in twenty equal-width bins."""
    return histogram(complaints_per_customer(spark, lake_dir), "n", 20)


_HISTOGRAM_SQL = """
WITH v AS ({values}),
     b AS (SELECT min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL),
     c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor(20 * (x - b.lo) / (b.hi - b.lo)) AS INTEGER) + 1, 20) END AS bin,
                  count(*) AS n
           FROM v, b WHERE x IS NOT NULL GROUP BY 1),
     g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i), b
           WHERE b.lo IS NOT NULL AND (b.hi > b.lo OR i = 1))
SELECT g.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (g.bin - 1) * (b.hi - b.lo) / 20 END AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + g.bin * (b.hi - b.lo) / 20 END AS upper,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin ORDER BY g.bin
"""

CUSTOMER_COUNT_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(
    values="SELECT CAST(count(*) AS DOUBLE) AS x FROM complaint_pool GROUP BY customer_name"
)


def date_received_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Received dates, as days since 1970-01-01, in twenty equal-width bins."""
    days = pool(spark, lake_dir).select(F.unix_date("date_received").alias("day"))
    return histogram(days, "day", 20)


DATE_RECEIVED_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(
    values="SELECT CAST(date_received - DATE '1970-01-01' AS DOUBLE) AS x FROM complaint_pool"
)


def sample_customer_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seeded 10% sample, with replacement, of per-customer complaint counts."""
    return sample_rows(complaints_per_customer(spark, lake_dir), 0.1, SAMPLE_SEED, replace=True)


def sample_received_dates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seeded 10% sample, with replacement, of received dates (NULL included)."""
    return sample_rows(pool(spark, lake_dir).select("date_received"), 0.1, SAMPLE_SEED, replace=True)


def preview_pool(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five committed complaints with the least ids."""
    return preview(pool(spark, lake_dir).select(*POOL_COLUMNS), 5, ["complaint_id"])


PREVIEW_POOL_SQL = """
SELECT complaint_id, customer_name, consumer_message, date_received, product, sub_product, issue, sub_issue,
       resolution, tags, via, state, zip_code, disputed, timely_response, ingested_at, tags_trusted_labels,
       tags_split, text_cleaned, committed_at
FROM complaint_pool ORDER BY complaint_id LIMIT 5
"""


def training_subset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Complaints the encoder trains on: trusted labels in the train split."""
    return select_training_rows(pool(spark, lake_dir).select(*POOL_COLUMNS))


TRAINING_SUBSET_SQL = """
SELECT complaint_id, customer_name, consumer_message, date_received, product, sub_product, issue, sub_issue,
       resolution, tags, via, state, zip_code, disputed, timely_response, ingested_at, tags_trusted_labels,
       tags_split, text_cleaned, committed_at
FROM complaint_pool WHERE tags_trusted_labels AND tags_split = 'train'
"""


def product_keywords(spark: SparkSession, lake_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words that most set each product's complaints apart, by chi-square.

    A complaint counts once for each of its words. Only words more common in
    the product than overall are ranked. Counting is a partial aggregate per
    product and word; no task holds the words of a product.
    """
    rows = spark.read.parquet(table_path(lake_dir, "complaint_pool")).where("product is not null").select("product", F.array_distinct(F.split("text_cleaned", " +")).alias("words"))
    products = rows.groupBy("product").agg(F.count("*").alias("p"))
    n = products.agg(F.sum("p")).first()[0] or 0
    both = rows.select("product", F.explode("words").alias("word")).where("word <> ''").groupBy("product", "word").agg(F.count("*").alias("a"))
    overall = both.groupBy("word").agg(F.sum("a").alias("w"))
    counts = both.join(overall, "word").join(products, "product").where(F.col("a") * n > F.col("p") * F.col("w"))
    a, p, w = (F.col(c).cast("double") for c in "apw")
    scored = counts.withColumn("chi2", n * (a * n - p * w) * (a * n - p * w) / (p * w * (n - p) * (n - w)))
    ranked = recent_per_group(scored, "product", [F.round("chi2", 6).desc(), F.col("word")], k)
    return ranked.select("product", "rank", "word", F.col("a").alias("complaints"), "chi2")


PRODUCT_KEYWORDS_SQL = """
WITH rows AS (SELECT product, list_distinct(regexp_extract_all(text_cleaned, '[^ ]+')) AS words FROM complaint_pool WHERE product IS NOT NULL),
held AS (SELECT product, word, count(*) AS a FROM (SELECT product, unnest(words) AS word FROM rows) GROUP BY ALL),
counts AS (SELECT *, (SELECT count(*) FROM rows)::DOUBLE AS n, (SELECT count(*) FROM rows r WHERE r.product = held.product)::DOUBLE AS p,
                  (sum(a) OVER (PARTITION BY word))::DOUBLE AS w FROM held),
scored AS (SELECT *, n * (a * n - p * w) * (a * n - p * w) / (p * w * (n - p) * (n - w)) AS chi2 FROM counts WHERE a / p > w / n)
SELECT product, rank::INT AS rank, word, a AS complaints, chi2
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY round(chi2, 6) DESC, word) AS rank FROM scored) WHERE rank <= 20
"""
