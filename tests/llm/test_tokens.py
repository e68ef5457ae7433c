"""Segmentation, token files and packing: brute force and exact round trips."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordlake.llm import simple8b
from recordlake.llm.packing import corpus_sequences, pack, pack_documents, token_pieces
from recordlake.llm.segmentation import BLANK, decode_texts, default_model_path, piece_model, segment_checksums, segment_texts
from recordlake.llm.token_files import corpus_token_files, read_token_files, write_token_files
from recordlake.llm.word_tokens import default_tokenizer_path, word_tokenizer
from recordlake.session import fresh_dir
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def _ids(tokenizer, texts):
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(alphabet=st.sampled_from("aB é́K'st.,!<|>\n\t ßİΣ中7 ") | st.characters(exclude_categories=["Cs"]), max_size=40), max_size=5))
def test_words_encode_as_whole_texts(texts):
    own = word_tokenizer(default_tokenizer_path())
    texts = [*texts, "<|endoftext|> a <|ENDOFTEXT|>don't"]
    got = [ids[a:b].tolist() for _, _, ids, at in own.encode(pa.array(texts)) for a, b in zip(at[:-1], at[1:])]
    assert got == [x.tolist() for x in _ids(own.tokenizer, texts)]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 1) | st.integers(0, 50_000), max_size=700))
def test_simple8b_round_trip(values):
    words, block_at = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words, block_at).tolist() == values
    if len(values) > simple8b.BLOCK:
        from_second = simple8b.decode(words[block_at[1] :], block_at[1:] - block_at[1])
        assert from_second.tolist() == values[simple8b.BLOCK :]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_token_files_hold_the_corpus_in_order(spark, data_root, tokenizer, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    want, start = {}, 0
    for row, ids in zip(rows, _ids(tokenizer, [r.text for r in rows])):
        ids = np.append(ids, 1).astype("<u4")
        want[row.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in corpus_token_files(spark, f"{data_root}/{folder}").collect()} == want


def test_token_files_of_odd_rows(spark, tokenizer):
    path = fresh_dir(spark, "odd-tokens")
    write_token_files(documents(spark, [*ODD, (None, "no id")]), path, per_chunk=50)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    rows = sorted([(-1, "no id"), *ODD], key=lambda r: r[0])
    assert [r.doc_id for r in got] == [None, *(d for d, _ in rows[1:])]
    assert [r.ids for r in got] == [[*ids.tolist(), 1] for ids in _ids(tokenizer, [t for _, t in rows])]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    empty = fresh_dir(spark, "no-tokens")
    write_token_files(documents(spark, []), empty)
    assert read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_hold_every_piece_once(spark, data_root, tokenizer, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = set()
    for row, ids in zip(rows, _ids(tokenizer, [r.text for r in rows])):
        ids = np.append(ids, 0).astype("<u4")
        want |= {(row.doc_id, at // 2048, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for at in range(0, len(ids), 2048)}
    got = corpus_sequences(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist() and sum(n for _, n in places) <= 2048
    assert len(held) <= -(-sum(r.length for r in got) // 2048) * 1.01 + 1


def test_packing_odd_rows(spark):
    got = pack_documents(documents(spark, [*ODD, (None, None)])).collect()
    assert {(None, 1), (1, 1), (2, 1)} <= {(r.doc_id, r.length) for r in got}
    assert pack_documents(documents(spark, [])).count() == 0
    with pytest.raises(Exception, match="piece lengths"):
        pack(token_pieces(documents(spark, ODD)), capacity=100).collect()


def _all_segmentations(model, text: str, n: int) -> list[float]:
    text, found = BLANK + text.replace(" ", BLANK), []

    def go(at: int, score: float) -> None:
        if at == len(text):
            found.append(score)
        for end in range(at + 1, min(len(text), at + model.longest) + 1):
            if text[at:end] in model.pieces:
                go(end, score + model.pieces[text[at:end]][1])
            elif end == at + 1:
                go(end, score + model.byte_score * len(text[at].encode()))

    go(0, 0.0)
    return sorted(found, reverse=True)[:n]


@settings(deadline=None, max_examples=60)
@given(st.text(alphabet=st.sampled_from("thean  .,é\n中\U0001f9ff"), min_size=1, max_size=11), st.integers(1, 6))
def test_n_best_equals_all_segmentations(text, n):
    model = piece_model(default_model_path())
    best = next(iter(model.segment(pa.array([text]), n)))[0]
    assert [s for s, _ in best] == _all_segmentations(model, text, n)
    assert len({tuple(ids.tolist()) for _, ids in best}) == len(best)
    assert {model.decode(ids).decode() for _, ids in best} == {text}


def test_long_unbroken_text_takes_little_memory():
    model = piece_model(default_model_path())
    text = "-" * 8_000
    tracemalloc.start()
    best = next(iter(model.segment(pa.array([text]), 4)))[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6 and len(best) == 4 and {model.decode(ids).decode() for _, ids in best} == {text}


def test_segmentations_decode_to_the_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    want = {r.doc_id: zlib.crc32((r.text or "").encode()) for r in docs.collect()}
    assert {r.doc_id: r.text_crc32 for r in segment_checksums(docs).collect()} == want


def test_segmenting_odd_rows(spark):
    rows = [*ODD, (None, "no id")]
    got = decode_texts(segment_texts(documents(spark, rows), 3)).collect()
    assert {(r.doc_id, r.text) for r in got} == {(d, t or "") for d, t in rows}
    assert segment_texts(documents(spark, [])).count() == 0
