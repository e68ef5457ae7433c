"""Language identification with a byte convolutional network, trained and applied in numpy.

A text is cut into windows of fixed length. In a window, filters of several
widths slide over embedded bytes, each keeps its largest response, and a
softmax over these gives the languages' probabilities. A text's languages are
weighed over all its windows, by the letters in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlake.llm.shingles import text_blocks
from recordlake.sources.tables import table_path

UNDETERMINED = "und"
WINDOW = 256
# Learned from at most so many texts of each language, and so many windows of each text.
TEXTS_PER_LANGUAGE = 1_500
WINDOWS_PER_TEXT = 6

WIDTHS, FILTERS, EMBEDDED = (2, 3, 4), 16, 8

# Bytes as symbols: one for everything that isn't a letter, 26 letters in one case, 32 for parts of longer characters.
SYMBOLS = 59
_SYMBOL = np.zeros(256, np.uint8)
for _i in range(26):
    _SYMBOL[[ord("a") + _i, ord("A") + _i]] = 1 + _i
_SYMBOL[128:] = 27 + (np.arange(128) & 31)


@dataclass
class ByteNetwork:
    """Embedding, filters per width, and the softmax layer over their largest responses."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]  # (width, EMBEDDED, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 1) -> ByteNetwork:
        draw = np.random.Generator(np.random.PCG64(seed))
        normal = lambda *shape: draw.standard_normal(shape, dtype=np.float32)
        filters = [normal(w, EMBEDDED, FILTERS) * (1 / np.sqrt(w * EMBEDDED)).astype(np.float32) for w in WIDTHS]
        return cls(languages, normal(SYMBOLS, EMBEDDED), filters, normal(len(WIDTHS) * FILTERS, len(languages)) * np.float32(0.1), np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.weights, self.bias]

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, the filters' responses at every place: (windows, places, FILTERS).

        A filter's response to a byte depends on the symbol alone, so it is
        looked up, for two neighbouring bytes at once.
        """
        pairs = windows[:, :-1].astype(np.int32) * SYMBOLS + windows[:, 1:]
        out = []
        for width, own in zip(WIDTHS, self.filters):
            single = np.einsum("se,wef->wsf", self.embedding, own)
            places, total = windows.shape[1] - width + 1, None
            for k in range(0, width, 2):
                if k + 1 < width:
                    table = (single[k][:, None] + single[k + 1][None]).reshape(-1, FILTERS)
                    part = np.take(table, pairs[:, k : k + places], axis=0)
                else:
                    part = np.take(single[k], windows[:, k : k + places], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy; only the place of a filter's largest response passes any on."""
        found = self.responses(windows)
        places = [r.argmax(axis=1) for r in found]
        pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(found, places)], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.weights + self.bias)
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        back = (error @ self.weights.T) * (pooled > 0)
        embedding, filters = np.zeros_like(self.embedding), []
        for i, (width, own) in enumerate(zip(WIDTHS, self.filters)):
            part, gradient = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(own)
            for k in range(width):
                symbols = np.take_along_axis(windows, places[i] + k, 1)
                gradient[k] = np.einsum("nf,nfe->ef", part, self.embedding[symbols])
                np.add.at(embedding, symbols, part[:, :, None] * own[k].T[None])
            filters.append(gradient)
        return [embedding, *filters, active.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, wanted: np.ndarray, languages: list[str], steps: int = 900, batch: int = 96, seed: int = 1) -> ByteNetwork:
    """Fit a network by Adam on rows of ``WINDOW`` symbols, each cut to a random length so that short texts are learned too."""
    network, draw = ByteNetwork.fresh(languages, seed), np.random.Generator(np.random.PCG64(seed))
    first = [np.zeros_like(p) for p in network.parameters()]
    second = [np.zeros_like(p) for p in network.parameters()]
    by_language = [np.flatnonzero(wanted == i) for i in range(len(languages))]
    for step in range(1, steps + 1):
        rows = np.array([draw.choice(by_language[i]) for i in draw.integers(0, len(languages), batch)])
        part = windows[rows, :128].copy()
        part[np.arange(128) >= np.exp(draw.uniform(np.log(8), np.log(160), batch))[:, None]] = 0
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(network.parameters(), network.gradients(part, wanted[rows]), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return network


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, row of each) covering every byte of every row; the last of a row is filled up with 0."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = (offsets[row] + start)[:, None] + np.arange(WINDOW)
    inside = at < offsets[row + 1][:, None]
    return np.where(inside, _SYMBOL[data[np.minimum(at, len(data) - 1)]], 0).astype(np.uint8) if len(row) else np.zeros((0, WINDOW), np.uint8), row


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            windows, row = text_windows(data, offsets)
            # Windows spread evenly over the text.
            counts = np.bincount(row, minlength=end - first)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            step = np.maximum(1, -(-counts // WINDOWS_PER_TEXT))[row]
            chosen = (place % step == 0) & (windows.astype(bool).sum(axis=1) >= 4)
            languages = batch.column(0).take(pa.array(first + row[chosen]))
            yield pa.RecordBatch.from_arrays([languages, pa.array([w.tobytes() for w in windows[chosen]], pa.binary())], ["lang", "window"])


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Learn from ``text`` and ``lang``, from at most ``per_language`` texts of each language chosen by a hash of ``doc_id``."""
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    draw = F.xxhash64("doc_id")
    order = Window.partitionBy("lang").orderBy(draw, "doc_id")
    # Of a large language only the lowest hashes, twice as many as needed, are ranked.
    share = known.groupBy(F.col("lang").alias("_lang")).agg((2.0 * per_language / F.count("*")).alias("_share"))
    low = known.select("lang", "doc_id").join(share, F.col("lang") == F.col("_lang")).where(draw / 2.0**64 + 0.5 <= F.col("_share"))
    chosen = low.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    texts = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("lang", "text")
    sample = texts.mapInArrow(_training_windows, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    if not len(sample):
        return ByteNetwork.fresh([UNDETERMINED])
    wanted, languages = pd.factorize(sample["lang"])
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, wanted, [str(x) for x in languages])


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "ignore")))


def identify_languages(docs: DataFrame, network: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` of each row alone.

    A null text and one without a letter are ``und`` with score 0. Existing
    columns of these two names are replaced; all others are kept, or only
    those named in ``keep``.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep is None or c in keep)]
    docs = docs.select(*kept, F.col("text").alias("_text"))
    schema = ", ".join([f"`{name}` {kind}" for name, kind in docs.drop("_text").dtypes] + ["lang_pred string", "score double"])
    names = np.array([*network.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(len(kept))):
                windows, row = text_windows(data, offsets)
                votes = np.zeros((end - first, len(network.languages)))
                for at in range(0, len(row), 512):
                    part = windows[at : at + 512]
                    np.add.at(votes, row[at : at + 512], network.probabilities(part) * part.astype(bool).sum(axis=1)[:, None])
                letters = votes.sum(axis=1)
                best = votes.argmax(axis=1)
                score = np.minimum(votes.max(axis=1) / np.maximum(letters, 1e-9), 1.0)
                # Symbols that aren't a-z may be letters or not.
                plain = np.concatenate([[0], np.cumsum((_SYMBOL[data] > 0) & (data < 128))])[offsets]
                for i in np.flatnonzero(np.diff(plain) == 0).tolist():
                    if not _has_letter(data[offsets[i] : offsets[i + 1]].tobytes()):
                        best[i], score[i] = len(network.languages), 0.0
                own = batch.slice(first, end - first).columns[:-1]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Every fourth document by a checksum of its id; these are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def corpus_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    docs = spark.read.parquet(table_path(lake_dir, "documents"))
    network = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, network, keep=["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
