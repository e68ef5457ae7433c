"""Near duplicates, exact copies and repeated lines against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

import recordlake.llm.near_duplicates as near_duplicates_module
from recordlake.llm.exact_copies import TextTrie, corpus_exact_copies, exact_copies
from recordlake.llm.near_duplicates import corpus_near_duplicates, near_duplicates
from recordlake.llm.repeated_lines import corpus_repeated_lines, drop_repeated_lines
from tests.llm.rows import LONG, ODD, documents

FOLDED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACE = " \t\n\x0b\f\r"


def _texts(spark, sf_dir) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}


def _shingles(text: str) -> set:
    words = re.findall(rf"[^{SPACE}]+", text.translate(FOLDED))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _groups(sets: dict[int, set]) -> dict[int, int]:
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    for pair in {(a, b) for own in holders.values() for a in own for b in own if a < b}:
        a, b = (sets[x] for x in pair)
        if 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted(map(find, pair))
            root[high] = low
    return {d: find(d) for d in sets}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_equal_all_pairs(spark, data_root, folder):
    sets = {d: _shingles(t) for d, t in _texts(spark, f"{data_root}/{folder}").items()}
    want = {d: (len(sets[d]), c, c == d) for d, c in _groups(sets).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in corpus_near_duplicates(spark, f"{data_root}/{folder}").collect()}
    assert got == want


def test_near_duplicate_chain_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[i * 8 : i * 8 + 200])) for i in range(20)]
    got = near_duplicates(documents(spark, chain)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_copies_that_resemble_each_other_but_no_hub_are_linked(spark, monkeypatch):
    # A family around one text, and pairs further from it than from each other, compared in blocks of a few rows.
    monkeypatch.setattr(near_duplicates_module, "BLOCK_ROWS", 4)
    base = [f"w{i}" for i in range(200)]
    edited = lambda i, n: base[:-n] + [f"e{i}x{k}" for k in range(n)]
    rows = [(i, " ".join(edited(i, 8))) for i in range(40)] + [(100 + i, " ".join([*edited(i // 2, 60), f"last{i}"])) for i in range(20)]
    want = _groups({d: _shingles(t) for d, t in rows})
    assert len(set(want.values())) == 11
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, rows)).collect()} == want


def test_near_duplicates_of_odd_rows(spark):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, [*ODD, (None, "one two")])).collect()}
    n = len(_shingles(LONG))
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, n, 6), (8, 0, 8), (None, 1, 4)} <= got
    assert near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_equal_grouping(spark, data_root, folder):
    texts = {d: t.translate(FOLDED) for d, t in _texts(spark, f"{data_root}/{folder}").items()}
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[t].append(d)
    want = {d: (max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in texts.items()}
    got = {r.doc_id: tuple(r)[1:] for r in corpus_exact_copies(spark, f"{data_root}/{folder}").collect()}
    assert got == want


def test_exact_copies_of_odd_rows(spark):
    got = exact_copies(documents(spark, [*ODD, (None, "")])).collect()
    by_id = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got}
    assert len(got) == len(ODD) + 1
    assert by_id[11] == by_id[2] == (1, 4, False) and by_id[None] == (1, 4, False)
    assert by_id[4] == (4, 3, True) and by_id[5] == (4, 3, False) and by_id[6] == (6, 1, True)
    assert exact_copies(documents(spark, [])).count() == 0


@pytest.mark.parametrize("start", [b"", b"the same beginning of every text "])
def test_trie_spills_and_keeps_everything(start):
    trie = TextTrie(lambda a, b: a + b, limit=3000)
    texts = [start + f"{'abc'[i % 3]}{'x' * (i % 7)}{i % 50}".encode() for i in range(400)] + [start, b"", b"", start + b"a" * 5000]
    want = defaultdict(list)
    for i, text in enumerate(texts):
        trie.insert(text, [i])
        want[text].append(i)
        assert trie.size <= 3000 + len(text) + 200
    assert trie.spilled
    got = list(trie.items())
    assert len(got) == len(want) and {t: sorted(v) for t, v in got} == want


def _without_repeats(texts: dict[int, str]) -> dict[int, tuple]:
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(FOLDED)
    for d, t in texts.items():
        for line in t.split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(d)
    out = {}
    for d, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == d]
        out[d] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_lines_equal_plain_counting(spark, data_root, folder):
    want = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (t, n, k) in _without_repeats(_texts(spark, f"{data_root}/{folder}")).items()}
    got = {r.doc_id: tuple(r)[1:] for r in corpus_repeated_lines(spark, f"{data_root}/{folder}").collect()}
    assert got == want


def test_repeated_lines_of_odd_rows(spark):
    rows = [(1, "Same line here\nown\nsame line here "), (2, "\tSAME line here\nown"), (3, None), (4, "same line here"), (None, "same line here"), (5, "Åland is an island\n" + LONG), (6, "åland is an island\n" + LONG)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("own", 2, 1), 3: ("", 1, 0), 4: ("", 1, 1), None: ("same line here", 1, 0), 5: (rows[5][1], 2, 0), 6: ("åland is an island", 2, 1)}
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    rows = [(1, "a line in both documents"), (7, "a line in both documents\nonly in the first row"), (7, "only in the second row\na line in both documents")]
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(documents(spark, rows)).collect()) == [rows[0], (7, "only in the first row"), (7, "only in the second row")]
