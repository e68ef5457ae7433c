"""Physical plans keep their scale properties: no row-at-a-time Python, no nested loops, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest

from recordlake.operators.entities import extract_entities
from recordlake.plans import drops_reports as D
from recordlake.plans import pool_reports as P
from recordlake.plans import vector_reports as V
from recordlake.plans.complaints import commit, ingest, refine, validate

ROW_LEVEL = [
    (P, "top_issues"),
    (P, "distinct_entity_counts"),
    (P, "channel_share_per_product"),
    (P, "category_association"),
    (P, "customer_count_histogram"),
    (D, "validate_drops"),
    (D, "commit_drops"),
    (D, "extract_users"),
    (D, "read_landing_files"),
    (V, "recent_per_product"),
    (V, "normalize_vectors"),
]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", ROW_LEVEL)
def test_no_row_python_and_no_nested_loops(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_are_pruned(spark, sf001):
    df = P.top_issues(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<issue:string>" in formatted
    ws = V.recent_per_product(spark, sf001)
    formatted = ws._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "WindowGroupLimit" in formatted
    assert "consumer_message" not in formatted


def test_newest_per_key_is_a_partial_aggregate(spark, sf001):
    drops = ingest(spark.read.parquet(f"{sf001}/complaint_drops.parquet"))
    plan = _plan(extract_entities(drops, ["customer_name"]))
    assert plan.count("SortAggregate") >= 2 and "Window" not in plan


def test_validation_and_commit_shuffle_the_rows_once(spark, sf001):
    drops = ingest(spark.read.parquet(f"{sf001}/complaint_drops.parquet"))
    committed = commit(refine(validate(drops)), None, dt.datetime(2024, 7, 1))
    assert committed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
