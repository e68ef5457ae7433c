"""Merkle proofs against a plain Python tree, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordlake.llm import manifest
from tests.llm.rows import ODD, documents


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest and, per leaf, its siblings to the left and right on every level."""
    paths, nodes = [[] for _ in leaves], [([i], leaf) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            for k, (own, _) in enumerate(run):
                for i in own:
                    paths[i].append(("".join(d for _, d in run[:k]), "".join(d for _, d in run[k + 1 :])))
            above.append((sum((own for own, _ in run), []), _h(*[d for _, d in run])))
        nodes = above
    return nodes[0][1], paths


@pytest.mark.parametrize("fanout, sizes", [(2, {None: 1, "a": 2, "b": 37, "ü": 5}), (3, {"a": 10}), (16, {None: 17, "a": 300, "b": 16, "c": 1, "z": 1}), (2, {"only": 1})])
def test_proofs_equal_a_plain_tree(spark, fanout, sizes):
    rows = [(1000 * g + i, source, None if i % 3 else "de", i, f"text {i}") for g, (source, n) in enumerate(sizes.items()) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in sorted(groups[s])], fanout) for s in order}
    root, upper = _tree([trees[s][0] for s in order], fanout)
    wanted = {r[0]: (_leaf(r), trees[s][0], root, trees[s][1][i] + upper[g]) for g, s in enumerate(order) for i, r in enumerate(sorted(groups[s]))}
    found = manifest.merkle_proofs(df, fanout=fanout).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found} == wanted
    assert len(found) == len(rows)


def test_only_changed_copies_fail(spark):
    rows = [(i, f"Text {i}" if i % 4 else None) for i in range(50)]
    df = documents(spark, rows).withColumn("copy", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r.doc_id: r for r in manifest.verified_copies(df).collect()}
    assert {i for i, r in found.items() if not r.verified} == {i for i in range(50) if i % 5 == 0 and i % 4}
    assert all((r.folded_root == r.root) == r.verified for r in found.values())


def test_odd_and_empty_tables(spark):
    df = documents(spark, [*ODD, (None, "no id"), (None, "no id")]).withColumn("copy", F.col("text"))
    found = manifest.verified_copies(df).collect()
    assert len(found) == len(ODD) + 2 and all(r.verified for r in found)
    assert manifest.verified_copies(df.limit(0)).count() == 0
