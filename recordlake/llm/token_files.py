"""Token ids of a corpus in ascending document order, in files coded with Simple-8b.

A token folder is a Parquet table whose rows are chunks of whole documents:

    part, chunk      place of the chunk; ids run on from chunk to chunk in this order
    first            ids in earlier chunks of the same part
    doc_ids, n_ids   the chunk's documents and how many ids each has
    words            little-endian 64-bit Simple-8b words of all the chunk's ids
    block_at         first word of each block of 256 ids (little-endian, 32 bits), to decode from any block on

Spark's own writer commits the files, so a lost executor leaves no half-written
chunk, and any file system that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlake.llm import simple8b
from recordlake.llm.word_tokens import default_tokenizer_path, word_tokenizer
from recordlake.session import fresh_dir
from recordlake.sources.tables import table_path

IDS_PER_CHUNK = 1 << 18
END_ID = 1

_CHUNK_SCHEMA = "part int, chunk int, first long, doc_ids array<long>, n_ids array<long>, words binary, block_at binary"


def _chunks(path: str, end_id: int, per_chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(path), TaskContext.get().partitionId()
        held: list[np.ndarray] = []
        docs: list[int | None] = []
        counts: list[int] = []
        chunk = first = 0

        def close() -> pa.RecordBatch:
            nonlocal chunk, first
            words, block_at = simple8b.encode(np.concatenate(held))
            row = {"part": part, "chunk": chunk, "first": first, "doc_ids": list(docs), "n_ids": list(counts)}
            row |= {"words": words.astype("<u8").tobytes(), "block_at": block_at.astype("<u4").tobytes()}
            chunk, first = chunk + 1, first + sum(counts)
            for x in (held, docs, counts):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_CHUNK)

        for batch in batches:
            ids_of = batch.column(0).to_pylist()
            for row, end, ids, offsets in tokenizer.encode(batch.column(1)):
                # The end id follows each document's own ids.
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                at = 0
                while at < end - row:
                    room = per_chunk - sum(counts)
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + room, "right")) - 1)
                    held.append(ids[offsets[at] : offsets[to]])
                    docs += ids_of[row + at : row + to]
                    counts += np.diff(offsets[at : to + 1]).tolist()
                    at = to
                    if sum(counts) >= per_chunk or at < end - row:
                        yield close()
        if docs:
            yield close()

    return run


_ARROW_CHUNK = pa.schema(
    [("part", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int64())), ("words", pa.binary()), ("block_at", pa.binary())]
)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID, per_chunk: int = IDS_PER_CHUNK) -> None:
    """Encode the whole ``text`` of every row and write all ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document. A null or empty text has the end id
    alone; a null ``doc_id`` comes first; rows of one id follow each other,
    ordered by a hash of their text. Other columns are ignored, and an empty
    table gives an empty folder.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    chunks = ordered.mapInArrow(_chunks(tokenizer_path or default_tokenizer_path(), end_id, per_chunk), _CHUNK_SCHEMA)
    chunks.write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, np.ndarray, np.ndarray]]:
    """Per chunk: its document ids, their first places, all ids and the offsets of the documents in them."""
    for batch in batches:
        for row in batch.to_pylist():
            words, block_at = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["block_at"], "<u4")
            ids = simple8b.decode(words, block_at).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(row["n_ids"], dtype=np.int64)])
            yield row["doc_ids"], (row["first"] + offsets[:-1]).tolist(), ids, offsets


def _read(spark: SparkSession, path: str, column: str, kind: pa.DataType, make: Callable[[np.ndarray], object]) -> DataFrame:
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(path)
    # One row for each part, that is for each task that wrote: its ids before it.
    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = chunks.join(F.broadcast(before), "part").withColumn("first", F.col("first") + F.col("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, ids, offsets in _documents(batches):
            made = [make(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            columns = [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(np.diff(offsets)), pa.array(made, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", column])

    spark_type = "array<long>" if pa.types.is_list(kind) else "long"
    return placed.select("doc_ids", "n_ids", "first", "words", "block_at").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column} {spark_type}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids and how many ids lie before it in the corpus."""
    return _read(spark, path, "ids", pa.list_(pa.int64()), lambda ids: ids.astype(np.int64))


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): as ``read_token_files``, with a CRC-32 of the 32-bit ids in their place."""
    return _read(spark, path, "ids_crc32", pa.int64(), lambda ids: zlib.crc32(ids.tobytes()))


def corpus_token_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place, length and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(lake_dir, "documents")), path)
    return read_token_checksums(spark, path)
