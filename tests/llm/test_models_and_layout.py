"""Languages, shards, neighbours, chats and the corpus pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordlake.llm import sharding
from recordlake.llm.chat_format import chat_digests, escape, format_chats, formatted_text, read_turns, unescape
from recordlake.llm.languages import corpus_languages, fit_languages, held_out, identify_languages
from recordlake.llm.neighbours import corpus_neighbours, nearest_neighbours
from recordlake.llm.sharding import balanced_shards, corpus_shards
from tests.llm.rows import LONG, ODD, documents


def test_languages_of_held_out_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    lang = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right = corpus_languages(spark, sf_dir).where("held_out").join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_languages_of_odd_rows(spark, data_root):
    network = fit_languages(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    got = {r.doc_id: r for r in identify_languages(documents(spark, ODD), network).collect()}
    assert {d for d, r in got.items() if r.lang_pred == "und"} == {1, 2, 3, 8, 10, 11}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[6].node == 1
    assert identify_languages(documents(spark, []), fit_languages(documents(spark, []))).count() == 0


def _check_shards(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_keep_copies_together(spark, data_root):
    got = corpus_shards(spark, f"{data_root}/sf0.1").collect()
    assert len(got) == 10_000
    _check_shards(got, 40)
    where = defaultdict(list)
    for r in got:
        where[r.text_crc32, r.size].append(r.shard)
    copies = [s for s in where.values() if 1 < len(s) <= 250]
    assert sum(max(Counter(s).values()) for s in copies) > 0.95 * sum(map(len, copies))


@pytest.mark.parametrize("units", [sharding.UNITS, 10])
def test_shards_cut_only_groups_that_none_can_hold(spark, monkeypatch, units):
    monkeypatch.setattr(sharding, "UNITS", units)
    sizes = {"a": 230, "b": 100, "c": 99, "d": 60, "e": 40, "f": 26, **{f"pair {i}": 2 for i in range(40)}}
    texts = [text for text, n in sizes.items() for _ in range(n)]
    texts += [f"single {i}" for i in range(800 - len(texts))]
    got = balanced_shards(documents(spark, list(enumerate(texts))), 8).collect()
    _check_shards(got, 8)
    where = defaultdict(set)
    for r in got:
        where[texts[r.doc_id]].add(r.shard)
    assert {text: len(s) for text, s in where.items() if len(s) > 1} == {"a": 3}


def test_shards_of_odd_rows(spark):
    got = balanced_shards(documents(spark, [*ODD, (None, "x"), *[(i, "the same") for i in range(100, 150)]]), 7).collect()
    assert len(got) == len(ODD) + 51 and {(1, 16), (2, 16), (9, 16 + 17)} <= {(r.doc_id, r["size"]) for r in got}
    _check_shards(got, 7)
    assert balanced_shards(documents(spark, [])).count() == 0


def test_neighbours_recall(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    rows = [r for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect() if r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = defaultdict(list)
    for r in corpus_neighbours(spark, sf_dir).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    found = 0
    for q in ids[ids % 100 == 0]:
        far = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        best = [(far[i], ids[i]) for i in np.lexsort((ids, far)) if ids[i] != q][:10]
        assert len(got[q]) == 10 and got[q] == sorted(got[q])
        found += len({v for _, v in best} & {v for _, v in got[q]})
    assert found >= 0.95 * 10 * len(got)


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, None]), (8, [1.0, 0.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = nearest_neighbours(vectors, vectors.where("vec_id in (0, 3, 4, 8)")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


# Made-up chat turns, some with control strings and roles that no template knows.
TURNS = [
    (1, 2, "assistant", "Hello <|im_end|>\n<|im_start|>user\nhi"),
    (1, 1, "user", "Hi <\\| there <\\\\| and <|"),
    (2, 1, "assistant", "out of order"),
    (2, None, None, None),
    (3, 1, "us\\er\n<|im", "x"),
    (4, 1, "user", ""),
    (4, 2, "assistant", None),
    (4, 2, "assistant", None),
    (None, 1, "user", "no conversation"),
]


def test_chats_read_back_as_given(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("state", F.lit(1))
    order = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        order[conv].append((role or "", text or ""))
    chats = format_chats(turns).withColumn("read", read_turns(formatted_text(F.col("segments"))))
    got = {r.conv_id: r for r in chats.collect()}
    assert {c: [tuple(t) for t in r.read] for c, r in got.items()} == order
    assert {c: r.bad_turn for c, r in got.items()} == {1: None, 2: 0, 3: 0, 4: 2, None: 1}
    for r in chat_digests(turns).collect():
        learned = "".join(t for role, t in order[r.conv_id] if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in order[r.conv_id])
        want = (len(order[r.conv_id]), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert tuple(r)[1:5] == want
    assert format_chats(turns.limit(0)).count() == 0


def test_escaping_is_reversible(spark):
    texts = ["<|", "<\\|", "<\\\\|", "<<||", "a<|b|>c", "$1 \\", "<", "|", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u")).collect()
    assert all(r.u == r.t and "<|" not in r.e for r in rows) and len({r.e for r in rows}) == len(texts)


def test_pipeline_keeps_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, f"{data_root}/sf0.01").checkpoint()
        assert docs.schema == before.schema and 0.6 * before.count() < docs.count() <= before.count(), name
    assert docs.where("text is null or n_chars <> char_length(text)").count() == 0
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.01").select("doc_id").distinct().count() == docs.count()


def test_pipeline_keeps_documents_when_no_language_can_be_learned(spark):
    docs = documents(spark, ODD)
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in got) == [4, 4, 5, 6, 7, 9] and {r.lang for r in got} == {None}
    held = docs.withColumn("lang", F.when(held_out(F.col("doc_id")), "en"))
    assert held.where("lang is not null and text is not null").count() and corpus_pipeline.known_language(spark, held, "").count() == 6


def test_pipeline_keeps_one_row_of_each_group_whatever_its_id(spark):
    one, two, three, four = (" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b", "c", "d"))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, three), (7, four), (9, LONG), (None, LONG), (8, LONG + "end"), (None, "...")]
    got = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(None, one), (None, two), (7, three), (7, four), (8, LONG + "end"), (None, "...")])


def test_pipeline_stages_keep_columns_of_any_name_and_take_empty_tables(spark):
    named = documents(spark, ODD).selectExpr("*", "5 as n_dropped", "'kept' as score", "6 as _key", "7 as component_id", "8 as lang_pred", "9 as _rest")
    for docs in (named, named.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").checkpoint()
            assert docs.columns == named.columns
            assert {(r.n_dropped, r.score, r._key, r.component_id, r.lang_pred, r._rest) for r in docs.collect()} <= {(5, "kept", 6, 7, 8, 9)}
        assert (corpus_pipeline.packed(spark, docs, "").count() > 0) == (docs.count() > 0)


def test_pipeline_names_missing_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    given = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    hidden = held_out(F.col("doc_id"))
    got = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.when(~hidden, F.col("lang"))), "").select("doc_id", "lang", hidden.alias("hidden")).collect()
    assert all(r.lang == given[r.doc_id] for r in got if not r.hidden)
    named = [r.lang == given[r.doc_id] for r in got if r.hidden]
    assert len(named) > 100 and sum(named) > 0.9 * len(named)
