"""N-best segmentation into SentencePiece pieces, and decoding.

The best segmentations of a text are those with the highest sums of piece
scores. Forward Viterbi scores give, for every place in the piece lattice, the
best score from the start up to it; an A-star search that runs backward from the
end uses them as an exact heuristic and so meets segmentations best first.

A text is cut wherever no piece spans two neighbouring characters. The units
between the cuts have lattices of their own, solved once per distinct unit and
many at a time; the N best of a text differ from its best in at most the N - 1
units whose second choice costs least.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.shingles import text_blocks
from recordlake.sources.tables import table_path

N_BEST = 4
BLOCK_BYTES = 4 << 20
UNITS_KEPT = 500_000
UNITS_AT_ONCE = 8_192
BLANK = "▁"

_STEP = 0x9E3779B97F4A7C15
_NONE = -1e30


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hash_row(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes (rows, length + 1) of rows of code points."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * np.uint64(_STEP) + codes[:, i] + np.uint64(1)
    return out


class PieceModel:
    """Pieces and scores of a SentencePiece model, and the units solved so far."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (i, float(model.get_score(i))) for i in plain}
        self.byte_ids = np.zeros(256, np.int64)
        text = [b""] * len(ids)
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.byte_ids[value], text[i] = i, bytes([value])
        for piece, (i, _) in self.pieces.items():
            text[i] = piece.replace(BLANK, " ").encode()
        # A character without a piece is spelled in bytes, which costs more than any piece.
        self.byte_score = min(s for _, s in self.pieces.values()) - 10
        self.text_length = np.array([len(t) for t in text])
        self.text_at = np.cumsum(self.text_length) - self.text_length
        self.text = np.frombuffer(b"".join(text), np.uint8)

        self.longest = max(map(len, self.pieces))
        found = []
        for piece, (i, score) in self.pieces.items():
            codes = np.array([[ord(c) for c in piece]], np.uint64)
            found.append((int(_hash_row(codes)[0, -1]), i, score))
        found.sort()
        self.hashes = np.array([h for h, _, _ in found], np.uint64)
        self.ids, self.scores = np.array([i for _, i, _ in found]), np.array([s for _, _, s in found])
        pairs = {(ord(a), ord(b)) for piece in self.pieces for a, b in zip(piece, piece[1:])}
        chars = sorted({c for pair in pairs for c in pair})
        self.char_class = np.zeros(0x110000, np.uint16)
        self.char_class[chars] = np.arange(1, len(chars) + 1)
        self.spanned = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        self.spanned[tuple(self.char_class[np.array(sorted(pairs)).T])] = True
        self.alternatives = lru_cache(maxsize=100_000)(self._alternatives)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.count = self.used = 0
        self.start, self.length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.score, self.second = np.zeros(1 << 16), np.zeros(1 << 16)
        self.pool = np.zeros(1 << 18, np.uint32)

    def _solve(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For units of one length: (ids in a row, ids per unit, best score, what the second best costs)."""
        n, size = codes.shape
        prefix = _hash_row(codes.astype(np.uint64))
        reach = min(size, self.longest)
        score, piece = np.full((reach + 1, n, size), _NONE), np.full((reach + 1, n, size), -1, np.int64)
        for k in range(1, reach + 1):
            wanted = prefix[:, k:] - prefix[:, : size - k + 1] * np.uint64(pow(_STEP, k, 1 << 64))
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            hit = self.hashes[at] == wanted
            score[k][:, : size - k + 1] = np.where(hit, self.scores[at], _NONE)
            piece[k][:, : size - k + 1] = np.where(hit, self.ids[at], -1)
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        score[1] = np.where(piece[1] < 0, self.byte_score * width, score[1])
        forward, backward = np.full((size + 1, n), _NONE), np.full((size + 1, n), _NONE)
        forward[0] = backward[size] = 0
        taken = np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            for k in range(1, min(reach, end) + 1):
                total = forward[end - k] + score[k][:, end - k]
                better = total > forward[end]
                forward[end][better], taken[end][better] = total[better], k
        for start in range(size - 1, -1, -1):
            for k in range(1, min(reach, size - start) + 1):
                np.maximum(backward[start], backward[start + k] + score[k][:, start], out=backward[start])
        ids, counts, end, rows = np.full((n, size), -1, np.int64), np.zeros(n, np.int64), np.full(n, size), np.arange(n)
        while len(rows):
            k = taken[end[rows], rows]
            end[rows] -= k
            found = piece[k, rows, end[rows]]
            # A character to be spelled in bytes is noted by its code point, below -1.
            ids[rows, end[rows]] = np.where(found < 0, -2 - codes[rows, end[rows]].astype(np.int64), found)
            counts[rows] += 1
            score[k, rows, end[rows]] = 2 * _NONE
            rows = rows[end[rows] > 0]
        # The second best uses a piece that the best doesn't.
        second = np.full(n, _NONE)
        for k in range(1, reach + 1):
            np.maximum(second, (forward[: size - k + 1] + score[k][:, : size - k + 1].T + backward[k:]).max(axis=0), out=second)
        return ids[ids != -1], counts, forward[size], np.where(second > _NONE / 2, forward[size] - second, np.inf)

    def _learn(self, units: list[bytes]) -> None:
        units.sort(key=len)
        at = 0
        while at < len(units):
            size = len(units[at]) // 4
            end = at + 1
            while end < len(units) and end - at < max(1, UNITS_AT_ONCE * 8 // size) and len(units[end]) == 4 * size:
                end += 1
            part = units[at:end]
            codes = np.frombuffer(b"".join(part), "<u4").reshape(-1, size)
            ids, counts, score, second = self._solve(codes)
            if (ids < 0).any():
                spelled = [[i] if i >= 0 else self.byte_ids[list(chr(-2 - i).encode())] for i in ids.tolist()]
                more = np.array([len(x) for x in spelled]) - 1
                counts = counts + np.add.reduceat(more, np.cumsum(counts) - counts)
                ids = np.concatenate(spelled)
            n, m = self.count, self.count + len(part)
            while m > len(self.start):
                self.start, self.length, self.score, self.second = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length, self.score, self.second))
            while self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.start[n:m], self.length[n:m] = self.used + np.cumsum(counts) - counts, counts
            self.score[n:m], self.second[n:m] = score, second
            self.pool[self.used : self.used + len(ids)] = ids
            self.known.update(zip(part, range(n, m)))
            self.used, self.count, at = self.used + len(ids), m, end

    def _alternatives(self, unit: bytes, n: int) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations of a unit, best first, as (score, ids)."""
        text = unit.decode("utf-32-le")
        into: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(len(text) + 1)]
        forward = [0.0] + [_NONE] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece, score = self.pieces.get(text[start:end], (None, _NONE))
                ids = (piece,)
                if piece is None and end - start == 1:
                    spelled = text[start].encode()
                    ids, score = tuple(self.byte_ids[list(spelled)].tolist()), self.byte_score * len(spelled)
                if ids != (None,):
                    into[end].append((start, ids, score))
                    forward[end] = max(forward[end], forward[start] + score)
        out: list[tuple[float, np.ndarray]] = []
        # Every entry can be completed at its exact score, so no more than those still wanted are kept.
        heap, order = [(-forward[-1], 0, len(text), 0.0, None)], 1
        while heap and len(out) < n:
            _, _, end, behind, path = heapq.heappop(heap)
            if not end:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((behind, np.array(ids, np.uint32)))
                continue
            for start, ids, score in into[end]:
                if forward[start] > _NONE / 2:
                    heap.append((-(forward[start] + score + behind), order, start, score + behind, (ids, path)))
                    order += 1
            heap = heapq.nsmallest(n - len(out), heap)
        # Among equally good ones, the one in the text's best segmentation comes first.
        entry = self.known[unit]
        best = self.pool[self.start[entry] : self.start[entry] + self.length[entry]].copy()
        return [(out[0][0], best), *(x for x in out if not np.array_equal(x[1], best))][:n]

    def segment(self, texts: pa.Array, n: int) -> Iterator[list[list[tuple[float, np.ndarray]]]]:
        """Blocks of rows; per row, its ``n`` best segmentations, best first. Null and empty texts have one, without ids."""
        for first, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
            codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            filled = np.diff(chars) > 0
            # A blank goes before every text that isn't empty.
            codes = np.insert(np.where(codes == 0x20, ord(BLANK), codes), chars[:-1][filled], ord(BLANK)).astype("<u4")
            chars = chars + np.concatenate([[0], np.cumsum(filled)])
            if not len(codes):
                yield [[(0.0, np.zeros(0, np.uint32))] for _ in range(end - first)]
                continue
            kind = self.char_class[codes]
            cut = np.ones(len(codes), bool)
            cut[1:] = ~self.spanned[kind[:-1], kind[1:]]
            cut[chars[chars < len(codes)]] = True
            at = np.flatnonzero(cut)
            ends = np.append(at, len(codes)).astype(np.int64) * 4
            units = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(codes)]).dictionary_encode()
            distinct = units.dictionary.to_pylist()
            if self.count > UNITS_KEPT:
                self._forget()
            self._learn([u for u in distinct if u not in self.known])
            index = units.indices.to_numpy()
            entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[index]
            length, second = self.length[entry], self.second[entry]
            total = np.concatenate([[0], np.cumsum(length)])
            ids = self.pool[np.arange(total[-1]) + np.repeat(self.start[entry] - total[:-1], length)]
            best = np.concatenate([[0], np.cumsum(self.score[entry])])
            bounds = np.searchsorted(at, chars).tolist()
            rows = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                own, score = ids[total[a] : total[b]], float(best[b] - best[a])
                near = np.argpartition(second[a:b], n - 1)[: n - 1] if b - a > n - 1 else np.arange(b - a)
                near = [(a + i, distinct[index[a + i]]) for i in np.sort(near).tolist() if second[a + i] < np.inf]
                rows.append(self._combine(own, score, near, total - total[a], n) if n > 1 else [(score, own)])
            yield rows

    def _combine(self, ids: np.ndarray, score: float, near: list[tuple[int, bytes]], places: np.ndarray, n: int) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best choices over the units that may differ from the best segmentation."""
        chosen: list[tuple[float, tuple]] = [(0.0, ())]
        for unit, text in near:
            options = self.alternatives(text, n)
            top = options[0][0]
            chosen = heapq.nsmallest(n, [(loss + top - s, (*path, (unit, i)) if i else path) for loss, path in chosen for i, (s, _) in enumerate(options)])
        texts, out = dict(near), []
        for loss, path in chosen:
            parts, at = [], 0
            for unit, i in path:
                parts += [ids[at : places[unit]], self.alternatives(texts[unit], n)[i][1]]
                at = places[unit + 1]
            out.append((score - loss, np.concatenate([*parts, ids[at:]]) if path else ids))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids."""
        length = self.text_length[ids]
        total = np.cumsum(length)
        at = np.arange(total[-1] if len(total) else 0) + np.repeat(self.text_at[ids] - total + length, length)
        return self.text[at].tobytes()[1:]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """This worker's model for ``path``; it keeps its units from task to task."""
    return PieceModel(path)


def segment_texts(docs: DataFrame, n: int = N_BEST, model_path: str | None = None) -> DataFrame:
    """(doc_id, rank, score, ids): the ``n`` best segmentations of every whole text, ranks from 1.

    A text with fewer segmentations has fewer rows; a null or empty one has
    one without ids. Other columns are ignored.
    """
    path = model_path or default_model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in piece_model(path).segment(batch.column(1), n):
                flat = [(at + i, rank, score, ids) for i, row in enumerate(rows) for rank, (score, ids) in enumerate(row, 1)]
                at += len(rows)
                of, rank, score, ids = zip(*flat)
                columns = [batch.column(0).take(pa.array(of)), pa.array(rank, pa.int32()), pa.array(score), pa.array(ids, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "rank", "score", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, rank int, score double, ids array<int>")


def decode_texts(segmented: DataFrame, model_path: str | None = None) -> DataFrame:
    """``segmented`` with ``text`` decoded from ``ids`` (null where ids are)."""
    path = model_path or default_model_path()

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda x: None if x is None else piece_model(path).decode(np.asarray(x, np.int64)).decode("utf-8", "replace"))

    return segmented.withColumn("text", text("ids"))


def segment_checksums(docs: DataFrame, n: int = N_BEST, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_crc32, scores, all_crc32, text_crc32): the ``n`` best in brief, one row per document.

    ``scores`` and ``all_crc32`` go over the segmentations, best first;
    ``text_crc32`` is of the text decoded from the last of them. Nulls are as
    in ``segment_texts``.
    """
    path = model_path or default_model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in piece_model(path).segment(batch.column(1), n):
                own = batch.column(0).slice(at, len(rows))
                at += len(rows)
                crc = [[zlib.crc32(ids.astype("<u4").data) for _, ids in row] for row in rows]
                text = [zlib.crc32(piece_model(path).decode(row[-1][1])) for row in rows]
                columns = [own, pa.array([len(row[0][1]) for row in rows], pa.int64()), pa.array([c[0] for c in crc], pa.int64())]
                columns += [pa.array([[s for s, _ in row] for row in rows], pa.list_(pa.float64())), pa.array(crc, pa.list_(pa.int64())), pa.array(text, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_crc32", "scores", "all_crc32", "text_crc32"])

    schema = "doc_id long, n_tokens long, ids_crc32 long, scores array<double>, all_crc32 array<long>, text_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def corpus_segmentations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The four best segmentations of every document, in checksums, and a checksum of the text decoded again."""
    return segment_checksums(spark.read.parquet(table_path(lake_dir, "documents")))
