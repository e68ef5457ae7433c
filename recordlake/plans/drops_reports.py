"""Queries over landed complaint drops: column rules, curation stages and reports.

Each takes ``(spark, lake_dir)`` and reads ``complaint_drops.parquet`` (and,
for commit, ``complaint_pool.parquet``) under that folder. The stage queries
run their step and those before it into a fresh lake, all drops as one batch,
and return what the step wrote; the reports compute what they need without
writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import clean_text, parse_date, pseudonymize, redact, tag_fraction, assign_split, yes_no
from recordlake.operators.entities import ENTITY_FIELDS, collection_schema, extract_entities
from recordlake.operators.profile import monthly_counts
from recordlake.operators.records import sort_by_key, top_values
from recordlake.plans.complaints import (
    COMMITTED_COLUMNS,
    DEFAULT_SALT,
    DEFAULT_SEED,
    LANDING_COLUMNS,
    RAW_COLUMNS,
    REFINED_COLUMNS,
    commit,
    csv_only,
    ingest,
    refine,
    validate,
)
from recordlake.plans.stages import CurationRun
from recordlake.session import fresh_dir
from recordlake.sources.landing import parse_csv_content
from recordlake.sources.tables import read_table, spread, table_path


def drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every landed drop row, spread over the cores when the scan is narrow."""
    return spread(spark.read.parquet(table_path(lake_dir, "complaint_drops")))


def pseudonymize_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Complaint ids and customer names replaced by salted, truncated SHA-256 hashes."""
    df = drops(spark, lake_dir)
    return df.select(
        "drop_file",
        "landed_at",
        pseudonymize("complaint_id", DEFAULT_SALT).alias("complaint_id"),
        pseudonymize("customer_name", DEFAULT_SALT).alias("customer_name"),
    )


PSEUDONYMIZE_DROPS_SQL = """
SELECT drop_file, landed_at,
       substr(sha256('lake-salt-01' || complaint_id), 1, 12) AS complaint_id,
       substr(sha256('lake-salt-01' || customer_name), 1, 12) AS customer_name
FROM complaint_drops
"""


def redact_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Narratives with contacts, masks and numbers replaced by spaces."""
    df = drops(spark, lake_dir)
    return df.select("drop_file", "landed_at", "complaint_id", redact("consumer_message").alias("consumer_message"))


def clean_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Narratives lower-cased with punctuation and symbol runs turned into single spaces."""
    df = drops(spark, lake_dir)
    return df.select("drop_file", "landed_at", "complaint_id", "consumer_message", clean_text("consumer_message").alias("text_cleaned"))


def parse_flags(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The yes/no words of disputed and timely_response as booleans (unclear answers NULL)."""
    df = drops(spark, lake_dir)
    return df.select(
        "drop_file", "landed_at", "complaint_id", yes_no("disputed").alias("disputed"), yes_no("timely_response").alias("timely_response")
    )


PARSE_FLAGS_SQL = """
SELECT drop_file, landed_at, complaint_id,
       CASE WHEN lower(disputed) = 'yes' THEN TRUE WHEN lower(disputed) = 'no' THEN FALSE END AS disputed,
       CASE WHEN lower(timely_response) = 'yes' THEN TRUE WHEN lower(timely_response) = 'no' THEN FALSE END AS timely_response
FROM complaint_drops
"""


def parse_received_dates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Received-date text as dates; NULL unless it is a real month/day/four-digit-year date."""
    df = drops(spark, lake_dir)
    return df.select("drop_file", "landed_at", "complaint_id", "date_received", parse_date("date_received").alias("received"))


PARSE_RECEIVED_DATES_SQL = """
SELECT drop_file, landed_at, complaint_id, date_received,
       CASE WHEN regexp_full_match(date_received, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS received
FROM complaint_drops
"""


def tag_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repeatable trusted-label flag (about 10%) and train/test split, drawn from the pseudonymised id."""
    df = drops(spark, lake_dir).select("drop_file", "landed_at", pseudonymize("complaint_id", DEFAULT_SALT).alias("complaint_id"))
    return df.select(
        "drop_file",
        "landed_at",
        "complaint_id",
        tag_fraction("complaint_id", 0.1, DEFAULT_SEED).alias("tags_trusted_labels"),
        assign_split("complaint_id", 0.5, DEFAULT_SEED).alias("tags_split"),
    )


TAG_DROPS_SQL = """
WITH k AS (SELECT drop_file, landed_at, substr(sha256('lake-salt-01' || complaint_id), 1, 12) AS complaint_id FROM complaint_drops)
SELECT drop_file, landed_at, complaint_id,
       CAST(('0x' || substr(md5('trusted:0:' || coalesce(complaint_id, '')), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0 < 0.1 AS tags_trusted_labels,
       CASE WHEN CAST(('0x' || substr(md5('split:0:' || coalesce(complaint_id, '')), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0 < 0.5
            THEN 'train' ELSE 'test' END AS tags_split
FROM k
"""


def _refined_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    return refine(validate(ingest(csv_only(drops(spark, lake_dir)), DEFAULT_SALT, DEFAULT_SEED)))


def _run(spark: SparkSession, lake_dir: str, *steps: str) -> CurationRun:
    """A run over all drops as one batch, in a fresh lake, after ingestion and ``steps``."""
    run = CurationRun(spark, fresh_dir(spark, "stages"))
    run.ingest(spark.read.parquet(table_path(lake_dir, "complaint_drops")), one_batch=True)
    for step in steps:
        getattr(run, step)()
    return run


def ingest_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Land every '.csv' drop row in the raw zone: pseudonymised, redacted, stamped and tagged."""
    return _run(spark, lake_dir).staged("raw").select(*RAW_COLUMNS)


def validate_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the trusted staged table: valid ingested rows, newest per complaint id."""
    return _run(spark, lake_dir, "validate").staged("trusted").select(*RAW_COLUMNS)


def refine_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the refined staged table: typed dates and flags and cleaned text, ordered by id."""
    return sort_by_key(_run(spark, lake_dir, "validate", "refine").staged("refined").select(*REFINED_COLUMNS), "complaint_id")


def commit_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Commit the refined batch insert-only; returns the appended rows, none with an id the given pool holds."""
    run = _run(spark, lake_dir, "validate", "refine")
    run.commit(spark.read.parquet(table_path(lake_dir, "complaint_pool")))
    return spark.read.parquet(run.lake.pool).select(*COMMITTED_COLUMNS)


def daily_top_issues(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten most common issues among the rows a commit of the landed drops would add."""
    committed = spark.read.parquet(table_path(lake_dir, "complaint_pool"))
    return top_values(commit(_refined_batch(spark, lake_dir), committed), "issue", 10)


def _extract(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    run = _run(spark, lake_dir, "validate", "refine")
    run.extract([name])
    return read_table(spark, run.lake.collection(name), collection_schema(ENTITY_FIELDS[name]))


def extract_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Users collection of one refined batch: newest complaint per customer."""
    return _extract(spark, lake_dir, "users")


def extract_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Products collection of one refined batch: newest complaint per product."""
    return _extract(spark, lake_dir, "products")


def extract_sub_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sub-products collection of one refined batch: newest complaint per sub-product."""
    return _extract(spark, lake_dir, "sub_products")


def extract_addresses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Addresses collection of one refined batch: newest complaint per (ZIP code, state)."""
    return _extract(spark, lake_dir, "addresses")


def extract_channels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Channels collection of one refined batch: newest complaint per channel."""
    return _extract(spark, lake_dir, "channels")


def address_state_month_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Addresses-collection rows per received month and state (distinct addresses, not complaints)."""
    rows = extract_entities(_refined_batch(spark, lake_dir), ENTITY_FIELDS["addresses"]).where(F.col("state").isNotNull())
    return monthly_counts(rows, "date_received", "state")


def read_landing_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw '.csv' landing files merged by header name into one table of text columns."""
    files = spark.read.parquet(table_path(lake_dir, "landing_files"))
    files = files.where(F.col("file_name").endswith(".csv"))
    return parse_csv_content(files, LANDING_COLUMNS, keep=["file_name", "landed_at"])


# SQL statements of the stages above (DuckDB dialect). Each stage is a CTE
# built on the previous one, mirroring how the stages chain.
_REDACT_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace({c}, "
    r"'https?://\S+|www\.\S+', ' ', 'g'), "
    r"'[\w.+-]+@[\w-]+(\.[\w-]+)+', ' ', 'g'), "
    r"'\d{{1,3}}(\.\d{{1,3}}){{3}}', ' ', 'g'), "
    r"'\(?\d{{3}}\)?[-. ]\d{{3}}[-. ]\d{{4}}', ' ', 'g'), "
    r"'X+(\sX+)*', ' ', 'g'), "
    r"'\d+', ' ', 'g')"
)
_CLEAN_SQL = r"trim(regexp_replace(lower({c}), '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"
_YES_NO_SQL = "CASE WHEN lower({c}) = 'yes' THEN TRUE WHEN lower({c}) = 'no' THEN FALSE END"
_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)
_U_SQL = "CAST(('0x' || substr(md5('{p}:0:' || coalesce(complaint_id, '')), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0"

REDACT_MESSAGES_SQL = f"""
SELECT drop_file, landed_at, complaint_id, {_REDACT_SQL.format(c='consumer_message')} AS consumer_message
FROM complaint_drops
"""

CLEAN_MESSAGES_SQL = f"""
SELECT drop_file, landed_at, complaint_id, consumer_message, {_CLEAN_SQL.format(c='consumer_message')} AS text_cleaned
FROM complaint_drops
"""

_INGEST_CTE = f"""
hashed AS (
  SELECT drop_file, landed_at,
         substr(sha256('lake-salt-01' || complaint_id), 1, 12) AS complaint_id,
         substr(sha256('lake-salt-01' || customer_name), 1, 12) AS customer_name,
         {_REDACT_SQL.format(c='consumer_message')} AS consumer_message,
         date_received, product, sub_product, issue, sub_issue, resolution, tags, via, state, zip_code,
         disputed, timely_response, landed_at AS ingested_at
  FROM complaint_drops WHERE ends_with(drop_file, '.csv')),
ingested AS (
  SELECT *, {_U_SQL.format(p='trusted')} < 0.1 AS tags_trusted_labels,
         CASE WHEN {_U_SQL.format(p='split')} < 0.5 THEN 'train' ELSE 'test' END AS tags_split
  FROM hashed)"""

_VALIDATE_CTE = """
trusted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY complaint_id
      ORDER BY ingested_at DESC NULLS LAST, drop_file DESC NULLS LAST, landed_at NULLS LAST,
               customer_name NULLS LAST, consumer_message NULLS LAST, date_received NULLS LAST, product NULLS LAST,
               sub_product NULLS LAST, issue NULLS LAST, sub_issue NULLS LAST, resolution NULLS LAST, tags NULLS LAST,
               via NULLS LAST, state NULLS LAST, zip_code NULLS LAST, disputed NULLS LAST, timely_response NULLS LAST,
               tags_trusted_labels NULLS LAST, tags_split NULLS LAST) AS rn
    FROM ingested WHERE complaint_id IS NOT NULL AND consumer_message IS NOT NULL AND consumer_message <> '')
  WHERE rn = 1)"""

_REFINE_CTE = f"""
refined AS (
  SELECT drop_file, landed_at, complaint_id, customer_name, consumer_message,
         {_DATE_SQL.format(c='date_received')} AS date_received,
         product, sub_product, issue, sub_issue, resolution, tags, via, state, zip_code,
         {_YES_NO_SQL.format(c='disputed')} AS disputed, {_YES_NO_SQL.format(c='timely_response')} AS timely_response,
         ingested_at, tags_trusted_labels, tags_split, {_CLEAN_SQL.format(c='consumer_message')} AS text_cleaned
  FROM trusted)"""

_COMMIT_CTE = """
committed AS (
  SELECT *, (SELECT max(landed_at) FROM refined) AS committed_at FROM refined
  WHERE complaint_id NOT IN (SELECT complaint_id FROM complaint_pool WHERE complaint_id IS NOT NULL))"""

INGEST_DROPS_SQL = f"WITH {_INGEST_CTE} SELECT * FROM ingested"
VALIDATE_DROPS_SQL = f"WITH {_INGEST_CTE}, {_VALIDATE_CTE} SELECT * FROM trusted"
REFINE_DROPS_SQL = f"WITH {_INGEST_CTE}, {_VALIDATE_CTE}, {_REFINE_CTE} SELECT * FROM refined ORDER BY complaint_id"
COMMIT_DROPS_SQL = f"WITH {_INGEST_CTE}, {_VALIDATE_CTE}, {_REFINE_CTE}, {_COMMIT_CTE} SELECT * FROM committed"
DAILY_TOP_ISSUES_SQL = f"""WITH {_INGEST_CTE}, {_VALIDATE_CTE}, {_REFINE_CTE}, {_COMMIT_CTE}
SELECT CAST(rank AS INTEGER) AS rank, issue, n FROM (
  SELECT issue, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, issue ASC NULLS LAST) AS rank
  FROM committed GROUP BY issue)
WHERE rank <= 10 ORDER BY rank"""


def _extract_sql(fields: list[str]) -> str:
    keys = ", ".join(fields)
    return f"""WITH {_INGEST_CTE}, {_VALIDATE_CTE}, {_REFINE_CTE}
SELECT complaint_id, {keys}, date_received, ingested_at,
       CAST(year(ingested_at) AS INTEGER) AS year, CAST(month(ingested_at) AS INTEGER) AS month
FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ingested_at DESC NULLS LAST, complaint_id ASC) AS rn
      FROM refined)
WHERE rn = 1"""


EXTRACT_USERS_SQL = _extract_sql(["customer_name"])
EXTRACT_PRODUCTS_SQL = _extract_sql(["product"])
EXTRACT_SUB_PRODUCTS_SQL = _extract_sql(["sub_product"])
EXTRACT_ADDRESSES_SQL = _extract_sql(["zip_code", "state"])
EXTRACT_CHANNELS_SQL = _extract_sql(["via"])
ADDRESS_STATE_MONTH_COUNTS_SQL = f"""WITH addresses AS ({EXTRACT_ADDRESSES_SQL})
SELECT CAST(date_trunc('month', date_received) AS DATE) AS bucket, state, count(*) AS n
FROM addresses WHERE state IS NOT NULL
GROUP BY 1, 2 ORDER BY n DESC, bucket ASC NULLS FIRST, state ASC"""
