"""Curation stages over landed drops against their SQL statements (DuckDB)."""

from __future__ import annotations

import pytest

from recordlake.plans import drops_reports as D
from tests.compare import assert_same, duck

WITH_SQL = [
    ("pseudonymize_drops", False),
    ("redact_messages", False),
    ("clean_messages", False),
    ("parse_flags", False),
    ("parse_received_dates", False),
    ("tag_drops", False),
    ("ingest_drops", False),
    ("validate_drops", False),
    ("refine_drops", True),
    ("commit_drops", False),
    ("daily_top_issues", True),
    ("extract_users", False),
    ("extract_products", False),
    ("extract_sub_products", False),
    ("extract_addresses", False),
    ("extract_channels", False),
    ("address_state_month_counts", True),
]


@pytest.mark.parametrize("name,ordered", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_matches_sql(spark, data_root, name, ordered, folder):
    sf_dir = f"{data_root}/{folder}"
    df = getattr(D, name)(spark, sf_dir)
    assert_same(df, duck(sf_dir), getattr(D, name.upper() + "_SQL"), ordered=ordered)
