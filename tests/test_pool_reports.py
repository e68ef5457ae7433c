"""Pool reports against their SQL statements, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from recordlake.plans import pool_reports as R
from tests.compare import assert_same, duck

WITH_SQL = [
    ("channel_share_per_product", False),
    ("pool_column_stats", False),
    ("distinct_locations", False),
    ("distinct_entity_counts", False),
    ("state_monthly_counts", True),
    ("pool_row_counts", False),
    ("complaints_per_customer", False),
    ("single_complaint_customers", False),
    ("top_issues", True),
    ("top_zip_codes", True),
    ("customer_count_summary", False),
    ("date_received_summary", False),
    ("customer_count_histogram", True),
    ("date_received_histogram", True),
    ("preview_pool", True),
    ("training_subset", False),
    ("product_keywords", False),
]


@pytest.mark.parametrize("name,ordered", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, ordered, folder):
    sf_dir = f"{data_root}/{folder}"
    df = getattr(R, name)(spark, sf_dir)
    assert_same(df, duck(sf_dir), getattr(R, name.upper() + "_SQL"), ordered=ordered)


def test_association_laws(spark, sf001):
    rows = {(r.a, r.b): r for r in R.category_association(spark, sf001).collect()}
    assert len(rows) == 49
    for (a, b), r in rows.items():
        m = rows[(b, a)]
        assert (r.n, r.r, r.c) == (m.n, m.c, m.r)
        assert abs(r.chi2 - m.chi2) < 1e-6
        if r.cramers_v is not None:
            assert -1e-12 <= r.cramers_v <= 1 + 1e-9
    sig = R.significant_associations(spark, sf001).collect()
    assert all(r.a < r.b and r.p_value < 0.05 for r in sig)


def test_samples_are_copies(spark, sf001):
    counts = {(r.customer_name, r.n) for r in R.complaints_per_customer(spark, sf001).collect()}
    sample = R.sample_customer_counts(spark, sf001).collect()
    assert all((r.customer_name, r.n) in counts for r in sample)
    m = len(counts)
    assert abs(len(sample) - 0.1 * m) <= 4 * (0.1 * m) ** 0.5 + 2


def test_pivot_rows_sum_to_state_counts(spark, sf001):
    wide = R.state_month_pivot(spark, sf001)
    months = [c for c in wide.columns if c != "state"]
    totals = {r.state: sum(r[c] for c in months) for r in wide.collect()}
    direct = {}
    for r in R.state_monthly_counts(spark, sf001).collect():
        direct[r.state] = direct.get(r.state, 0) + r.n
    assert totals == direct
