"""Pack documents into fixed-length token sequences, choosing places by sums of squares.

Pieces are placed longest first. Among the open sequences with room, a piece
goes where the squared counts of open sequences per remaining gap add up to
least, which keeps a variety of gaps open; a new sequence is opened only when
no open one has room. Pieces are packed in groups of bounded size, each in a
task of its own; a group leaves at most a few sequences part empty.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.tables import written
from recordlake.llm.word_tokens import default_tokenizer_path, word_tokenizer
from recordlake.sources.tables import table_path

CAPACITY = 2048
END_ID = 0
PIECES_PER_GROUP = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Whole texts as token pieces: (doc_id, piece, start, length, ids_crc32).

    A document is its token ids and ``end_id``; only documents longer than
    ``capacity`` are cut. Null and empty texts have the end id alone. Rows
    with a null or repeated ``doc_id`` are documents of their own.
    """
    path = tokenizer_path or default_tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for row, end, ids, offsets in tokenizer.encode(batch.column(1)):
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(end - row), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                at = offsets[doc] + start
                crc = [zlib.crc32(ids[a:b].data) for a, b in zip(at.tolist(), (at + length).tolist())]
                own = batch.column(0).take(pa.array(row + doc))
                yield pa.RecordBatch.from_arrays([own, *(pa.array(x, pa.int64()) for x in (piece, start, length, crc))], ["doc_id", "piece", "start", "length", "ids_crc32"])
        # The worker lives on after this task, maybe for other work.
        tokenizer.forget()

    made = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, piece long, start long, length long, ids_crc32 long")
    return made.withColumn("piece", F.col("piece").cast("int"))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, for lengths in descending order."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int(np.searchsorted(-lengths, -capacity, "right"))
    sequence[:full] = np.arange(full)
    opened = full
    count = np.zeros(capacity + 1, np.int64)
    with_gap: dict[int, list[int]] = defaultdict(list)
    for i, size in enumerate(lengths[full:].tolist(), full):
        left = np.flatnonzero(count[size:])  # the gaps that would be left
        if len(left):
            # What moving one sequence from gap g to gap g - size adds to the sum of squares; a full one leaves it.
            change = 2 * (count[left] - count[left + size]) + 2
            if left[0] == 0:
                change[0] = 1 - 2 * count[size]
            gap = int(left[change.argmin()]) + size
            chosen = with_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            with_gap[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with the sequence that holds each one and its place there: columns sequence_id, offset.

    Needs a column ``length`` of 1 to ``capacity`` (longer ones are an error)
    and keeps all others; offsets in a sequence are gapless from 0.
    """
    # Written once: the number of groups depends on the count, and rows keep their place in it.
    sized = written(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-sized.count() // per_group) or 1
    schema = ", ".join([f"`{name}` {kind}" for name, kind in sized.dtypes] + ["sequence_id long", "offset long"])
    grouped = sized.withColumn("_group", F.monotonically_increasing_id() % groups)
    return grouped.groupBy("_group").applyInArrow(_pack_group(capacity), schema)


def _pack_group(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        names = [c for c in table.column_names if c != "_group"]
        order = [("length", "descending"), *((c, "ascending") for c in names if c != "length")]
        table = table.take(pc.sort_indices(table, sort_keys=order))
        lengths = table["length"].to_numpy()
        if len(lengths) and (lengths[0] > capacity or lengths[-1] < 1):
            raise ValueError(f"piece lengths must be 1 to {capacity}")
        sequence, offset = sum_of_squares(lengths, capacity)
        sequence += table["_group"][0].as_py() << 32
        return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize whole documents and pack their pieces into sequences of at most 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_path))


def corpus_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document's token pieces with their sequence and place in it."""
    return pack_documents(spark.read.parquet(table_path(lake_dir, "documents")))
