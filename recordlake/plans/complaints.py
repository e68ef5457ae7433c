"""The complaint curation stages as pure DataFrame → DataFrame functions.

Each stage needs a few named columns and passes every other column through,
so the same code runs on CSV drops that carry extra columns (``company``).
The jobs in ``recordlake.plans.curation`` chain these stages with their sinks.

Stage order: ingest (pseudonymise, redact, stamp, tag) → validate (valid
rows, newest per id) → refine (type dates and flags, clean text) → commit
(newest per id, minus ids already in the pool, stamp).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.functions import (
    assign_split,
    clean_text,
    desc_text,
    desc_time,
    parse_date,
    pseudonymize,
    redact,
    tag_fraction,
    yes_no,
)
from recordlake.operators.records import keep_first, keep_valid, new_rows, tie_break_columns

# The fifteen columns of a complaint record as received.
SOURCE_COLUMNS = [
    "complaint_id",
    "customer_name",
    "consumer_message",
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "resolution",
    "tags",
    "via",
    "state",
    "zip_code",
    "disputed",
    "timely_response",
]
# Columns read from landing CSV files: the fifteen plus one some senders add.
LANDING_COLUMNS = SOURCE_COLUMNS + ["company"]
FILE_COLUMNS = ["drop_file", "landed_at"]
TAG_COLUMNS = ["ingested_at", "tags_trusted_labels", "tags_split"]
RAW_COLUMNS = FILE_COLUMNS + SOURCE_COLUMNS + TAG_COLUMNS
REFINED_COLUMNS = RAW_COLUMNS + ["text_cleaned"]
COMMITTED_COLUMNS = REFINED_COLUMNS + ["committed_at"]
# The pool as stored: the lake's file columns are not kept.
POOL_COLUMNS = [c for c in COMMITTED_COLUMNS if c not in FILE_COLUMNS]

DEFAULT_SALT = "lake-salt-01"
DEFAULT_SEED = 0


def _ordered(df: DataFrame, known: list[str]) -> DataFrame:
    """Known columns in their canonical order, then any extra columns as they came."""
    extras = [c for c in df.columns if c not in known]
    return df.select(*[c for c in known if c in df.columns], *extras)


def csv_only(df: DataFrame, file_col: str = "drop_file") -> DataFrame:
    """Rows of files whose name ends in '.csv' (case counts)."""
    return df.where(F.col(file_col).endswith(".csv"))


def ingest(df: DataFrame, salt: str = DEFAULT_SALT, seed: int = DEFAULT_SEED, at: dt.datetime | Column | None = None) -> DataFrame:
    """Land records in the raw zone: one output row per input row, nothing filtered.

    ``complaint_id`` and ``customer_name`` become salted pseudonyms, the
    narrative is redacted, ``ingested_at`` is ``at`` (default: the row's own
    ``landed_at``, the clock of the batch that read its file), and the
    trusted-label flag and train/test split are drawn from the pseudonymised id.
    """
    if at is None:
        stamp = F.col("landed_at")
    elif isinstance(at, Column):
        stamp = at
    else:
        stamp = F.lit(at).cast("timestamp")
    out = df.withColumns(
        {
            "complaint_id": pseudonymize("complaint_id", salt),
            "customer_name": pseudonymize("customer_name", salt),
            "consumer_message": redact("consumer_message"),
        }
    )
    out = out.withColumns(
        {
            "ingested_at": stamp,
            "tags_trusted_labels": tag_fraction("complaint_id", 0.1, seed),
            "tags_split": assign_split("complaint_id", 0.5, seed),
        }
    )
    return _ordered(out, RAW_COLUMNS)


def newest_order(df: DataFrame) -> tuple[list[Column], list[str]]:
    """Newest first: greatest ``ingested_at``, then greatest ``drop_file``, then least other columns.

    Returns the sort-key parts and the tie-break columns for ``keep_first``.
    """
    first = desc_time("ingested_at") + (desc_text("drop_file") if "drop_file" in df.columns else [])
    return first, tie_break_columns(df, skip=["ingested_at", "drop_file"])


def validate(df: DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """Valid rows, then the newest row per ``complaint_id`` (within each ``batch_keys`` group).

    Validity is judged before choosing, so an older valid row beats a newer
    invalid one. The choice does not depend on row order.

    Written as one aggregate: within an id, valid rows sort before invalid
    ones, and an id whose first row is invalid had no valid row at all and is
    dropped afterwards. This is the same result as filtering first, but the
    message (often an expensive redaction upstream) is not re-evaluated in a
    pushed-down filter.
    """
    batch_keys = list(batch_keys or [])
    with_id = keep_valid(df, not_null=["complaint_id"], non_empty=[])
    empty = F.coalesce(F.length(F.col("consumer_message")), F.lit(0)) == F.lit(0)
    order, ties = newest_order(with_id.drop(*batch_keys))
    first = keep_first(with_id, ["complaint_id", *batch_keys], [empty] + order, ties)
    return keep_valid(first, not_null=[], non_empty=["consumer_message"])


def refine(df: DataFrame) -> DataFrame:
    """Type the received date and the two yes/no flags; add ``text_cleaned``.

    Sorting by id belongs to the sink (``sort_by_key``), not to this step.
    """
    out = df.withColumns(
        {
            "date_received": parse_date("date_received"),
            "disputed": yes_no("disputed"),
            "timely_response": yes_no("timely_response"),
            "text_cleaned": clean_text("consumer_message"),
        }
    )
    return _ordered(out, REFINED_COLUMNS)


def commit(staged: DataFrame, committed: DataFrame | None, at: dt.datetime | Column | None = None) -> DataFrame:
    """The rows to append to the pool: newest staged row per id, never an id already committed.

    Insert-only: the first committed version of a complaint always wins and
    later corrections are dropped. ``committed_at`` is ``at``; by default the
    greatest ``landed_at`` of the staged batch, computed once as a scalar
    subquery. A missing target (None) counts as empty.
    """
    latest = keep_first(staged, ["complaint_id"], *newest_order(staged))
    fresh = new_rows(latest, committed, "complaint_id")
    if at is None:
        stamp = staged.select(F.max("landed_at")).scalar()
    elif isinstance(at, Column):
        stamp = at
    else:
        stamp = F.lit(at).cast("timestamp")
    return _ordered(fresh.withColumn("committed_at", stamp), COMMITTED_COLUMNS)


def training_subset(pool: DataFrame) -> DataFrame:
    """Rows the encoder trains on: trusted labels and the 'train' split (NULL flags fail)."""
    return pool.where(F.col("tags_trusted_labels") & (F.col("tags_split") == F.lit("train")))
