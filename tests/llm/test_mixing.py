"""The weighted mix of sources, against a plain Python version on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from recordlake.llm import mixing
from tests.llm.rows import LONG, ODD, documents


def _rows(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string, target int, copies int")


def _targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share all by weight; fill up what is above its bound, share the rest again."""
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in full]
        level = (total - sum(full.values())) / sum(weights[s] for s in free)
        above = [s for s in free if weights[s] * level > most * sizes[s] + 1e-9]
        if not above:
            return full | {s: weights[s] * level for s in free}
        full |= {s: most * sizes[s] for s in above}


def test_targets_and_copies_follow_the_weights(spark):
    # Source "a" holds most rows; "d" and null are too small for their weight.
    rows = [(i, ("a", "a", "a", "b", "c")[i % 5], "word " * (1 + i % 7)) for i in range(4000)]
    rows += [(5000 + i, "d", "one two\tthree\nfour") for i in range(20)] + [(6000 + i, None, "x") for i in range(30)]
    df = _rows(spark, [(*r, "clash", 1, 2) for r in rows])
    found = mixing.mixed_sizes(df).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, source, text in rows:
        sizes[source] += len(text.split())
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    wanted = _targets(sizes, weights, 3)
    for r in found:
        taken[r.source] += r["size"] * r.copies
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        assert r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1) and r.copies <= 3
    assert sum(wanted.values()) == pytest.approx(sum(sizes.values()))
    for source, n in wanted.items():
        assert taken[source] == pytest.approx(n, rel=0.1)
    assert {r.copies for r in found if r.source in ("d", None)} == {3}
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_sizes(df.repartition(7)).collect()))


def test_the_mix_repeats_whole_rows(spark):
    df = _rows(spark, [(i, "ab"[i % 2], f"text {i}", "kept", 1, 2) for i in range(200)])
    weights = spark.createDataFrame([("a", 5.0), ("c", 1.0)], "source string, weight double")
    copies = {r.doc_id: r.copies for r in mixing.mixed_sizes(df, weights).collect()}
    rows = mixing.mix_sources(df, weights).collect()
    assert sorted((r.doc_id, r.copy) for r in rows) == sorted((i, k + 1) for i, n in copies.items() for k in range(n))
    assert {r["size"] for r in rows} == {"kept"} and {r.source for r in rows} == {"a"} and set(copies.values()) == {0, 2}


def test_odd_and_empty_tables(spark):
    df = documents(spark, ODD)
    found = mixing.mixed_sizes(df).collect()
    assert len(found) == len(ODD) and {r["size"] for r in found if r.doc_id == 6} == {len(LONG.split())}
    assert mixing.mixed_sizes(df.limit(0)).count() == 0 and mixing.mix_sources(df.limit(0)).count() == 0
    assert mixing.mixed_sizes(documents(spark, [(1, None), (2, " ")])).select("target", "copies").distinct().collect() == [(0.0, 0)]
