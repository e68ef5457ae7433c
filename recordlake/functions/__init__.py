"""Column → Column functions: privacy, text, parsing, vectors and statistics."""

from recordlake.functions.common import as_col, desc_text, desc_text_key, desc_time
from recordlake.functions.parsing import date_to_timestamp, month_bucket, parse_date, utc_date, year_month, yes_no
from recordlake.functions.privacy import assign_split, pseudonymize, tag_fraction, unit_hash
from recordlake.functions.stats import column_stats
from recordlake.functions.text import REDACTION_PATTERNS, clean_text, redact
from recordlake.functions.vectors import cosine, dot, l2_norm, l2_normalize

__all__ = [
    "REDACTION_PATTERNS",
    "as_col",
    "assign_split",
    "clean_text",
    "column_stats",
    "cosine",
    "date_to_timestamp",
    "desc_text",
    "desc_text_key",
    "desc_time",
    "dot",
    "l2_norm",
    "l2_normalize",
    "month_bucket",
    "parse_date",
    "pseudonymize",
    "redact",
    "tag_fraction",
    "unit_hash",
    "utc_date",
    "year_month",
    "yes_no",
]
