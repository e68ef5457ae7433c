"""Similarity, clustering and cohesion reports: SQL where it can state them, brute force elsewhere."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from recordlake.plans import vector_reports as V
from tests.compare import assert_same, duck


def _unit(v):
    v = np.asarray(v, dtype="float64")
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


def _brute_neighbors(ids, mats, k):
    """Exact neighbours by the documented ordering: rounded score desc, then id."""
    sims = mats @ mats.T
    out = {}
    for a, qa in enumerate(ids):
        cands = [(-round(float(sims[a, b]), 9), ids[b], float(sims[a, b])) for b in range(len(ids)) if b != a]
        cands.sort()
        out[qa] = [(c[1], c[2]) for c in cands[:k]]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_working_set_matches_sql(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    con = duck(sf_dir)
    assert_same(V.recent_per_product(spark, sf_dir), con, V.RECENT_PER_PRODUCT_SQL)
    assert_same(V.label_value_counts(spark, sf_dir), con, V.LABEL_VALUE_COUNTS_SQL)


def test_pairwise_matches_sql(spark, sf001):
    assert_same(V.pairwise_similarity_recent(spark, sf001), duck(sf001), V.PAIRWISE_SIMILARITY_RECENT_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_neighbors_match_brute_force(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    rows = V.vectors(spark, sf_dir).collect()
    ids = [r.complaint_id for r in rows]
    mats = np.stack([_unit(r.features) for r in rows])
    want = _brute_neighbors(ids, mats, 5)
    got = {}
    for r in V.nearest_neighbors_pool(spark, sf_dir).orderBy("complaint_id", "rank").collect():
        got.setdefault(r.complaint_id, []).append((r.neighbor_id, r.score))
    assert set(got) == set(want)
    for q in want:
        assert [n for n, _ in got[q]] == [n for n, _ in want[q]], q
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], atol=1e-9)


def test_normalized_vectors_are_unit_or_zero(spark, data_root):
    for r in V.normalize_vectors(spark, f"{data_root}/odd").collect():
        n = float(np.linalg.norm(r.features_norm))
        assert abs(n - 1.0) < 1e-9 or n == 0.0


def test_propagation_matches_brute_force(spark, sf001):
    ws = V.working_set(spark, sf001).collect()
    trusted = [r for r in ws if r.tags_trusted_labels is True]
    want = {}
    for r in ws:
        if r.tags_trusted_labels is not False:
            continue
        u = _unit(r.features)
        best = sorted((-round(float(u @ _unit(t.features)), 9), t.complaint_id, t.product) for t in trusted)[0]
        want[r.complaint_id] = (best[1], best[2])
    got = {r.complaint_id: (r.source_id, r.propagated_product) for r in V.propagate_product_labels(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("k,name", [(8, "cluster_recent_products"), (32, "cluster_recent_issues")])
def test_clusters_are_stable(spark, sf001, k, name):
    ws = {r.complaint_id: _unit(r.features) for r in V.working_set(spark, sf001).collect()}
    assign = {r.complaint_id: r.cluster for r in getattr(V, name)(spark, sf001).collect()}
    assert set(assign) == set(ws)
    assert all(0 <= c < k for c in assign.values())
    means = {c: np.mean([ws[i] for i, cc in assign.items() if cc == c], axis=0) for c in set(assign.values())}
    for i, c in assign.items():
        own = float(np.sum((ws[i] - means[c]) ** 2))
        assert all(own <= float(np.sum((ws[i] - m) ** 2)) + 1e-6 for m in means.values())


def test_projection_uses_top_principal_axes(spark, sf001):
    ws = {r.complaint_id: _unit(r.features) for r in V.working_set(spark, sf001).collect()}
    xy = {r.complaint_id: (r.x, r.y) for r in V.project_recent_2d(spark, sf001).collect()}
    ids = sorted(ws)
    mat = np.stack([ws[i] for i in ids])
    vals, vecs = np.linalg.eigh(np.cov(mat, rowvar=False))
    e1, e2 = vecs[:, -1], vecs[:, -2]
    for axis, e in ((0, e1), (1, e2)):
        got = np.array([xy[i][axis] for i in ids])
        want = mat @ e
        # Fixed up to sign and an added constant.
        diff_same = np.ptp(got - want)
        diff_flip = np.ptp(got + want)
        assert min(diff_same, diff_flip) < 1e-6


def test_cohesion_shares_sum_to_one(spark, sf001):
    rows = V.product_label_cohesion(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r["product"]] = totals.get(r["product"], 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_label_agreement_counts_propagation(spark, sf001):
    props = V.propagate_product_labels(spark, sf001).collect()
    want = {}
    for r in props:
        n, a = want.get(r["product"], (0, 0))
        want[r["product"]] = (n + 1, a + (r["product"] == r.propagated_product))
    got = {r["product"]: (r.n, r.agree) for r in V.product_label_agreement(spark, sf001).collect()}
    assert got == want
