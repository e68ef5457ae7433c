"""Exact copies: Patricia tries of whole texts decide which row of each group of equal texts stays.

Every task first folds the copies among its own rows into one entry per text.
Only those entries travel, dealt by length and content hash, to the tasks that
own them, where a trie compares them byte for byte. A text held by a third of
all rows thus reaches its owner once per task, not once per row.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.tables import written
from recordlake.sources.tables import table_path

# Bytes of distinct text in a task's trie before entries are passed on or subtrees spilled.
TRIE_BYTES = 48 << 20
ROWS_OUT = 2_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, children: dict | None = None, value: list | None = None):
        self.label, self.children, self.value = label, children or {}, value


class TextTrie:
    """A compressed radix trie from byte strings to values, with its largest subtrees on disk when it is full.

    ``merge(old, new)`` joins the values of equal strings. A spilled subtree
    is a temporary file of its strings, known by the prefix that they share; it
    is read again, as a trie of its own, when the items are asked for.
    """

    def __init__(self, merge: Callable[[list, list], list], limit: int = TRIE_BYTES):
        self.merge, self.limit = merge, limit
        self.root = _Node(b"")
        self.size = 0
        self.spilled: dict[bytes, object] = {}
        self.prefix_lengths: list[int] = []

    def insert(self, text: bytes, value: list) -> list | None:
        """Add a string; returns its value if it was there already, for the caller to see."""
        for n in self.prefix_lengths:
            if text[:n] in self.spilled:
                pickle.dump((text[n:], value), self.spilled[text[:n]])
                return None
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], value=value)
                break
            if not text.startswith(child.label, at):
                keep = _shared(child.label, text[at : at + len(child.label)])
                upper = _Node(child.label[:keep], {child.label[keep]: child})
                child.label = child.label[keep:]
                node.children[text[at]] = child = upper
            node, at = child, at + len(child.label)
        else:
            if node.value is not None:
                node.value = self.merge(node.value, value)
                return node.value
            node.value = value
        self.size += len(text) + 200
        if self.size > self.limit:
            self._spill()
        return None

    def _spill(self) -> None:
        """Move the largest subtrees below the first fork to disk until half of the limit is free."""
        node, before = self.root, b""
        while len(node.children) == 1 and node.value is None:
            [node] = node.children.values()
            before += node.label
        sizes = {first: sum(len(text) + 200 for text, _ in self._walk(child, before)) for first, child in node.children.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= self.limit // 2:
                break
            prefix = before + bytes([first])
            file = self.spilled[prefix] = tempfile.TemporaryFile()
            for text, value in self._walk(node.children.pop(first), before):
                pickle.dump((text[len(prefix) :], value), file)
            self.size -= sizes[first]
        # Longest first: what was spilled earlier lies below what is spilled now.
        self.prefix_lengths = sorted({len(p) for p in self.spilled}, reverse=True)

    @staticmethod
    def _walk(node: _Node, before: bytes) -> Iterator[tuple[bytes, list]]:
        stack = [(node, before)]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.value is not None:
                yield text, node.value
            stack += [(child, text) for child in node.children.values()]

    def items(self) -> Iterator[tuple[bytes, list]]:
        """Every string once with its value; the trie can't be used after."""
        yield from self._walk(self.root, b"")
        self.root = _Node(b"")
        for prefix, file in self.spilled.items():
            part = TextTrie(self.merge, self.limit)
            file.seek(0)
            while True:
                try:
                    part.insert(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from ((prefix + text, value) for text, value in part.items())


_FOLDED = pa.schema([("doc_id", pa.int64()), ("entry", pa.int64()), ("text_sha256", pa.string()), ("text", pa.binary()), ("best", pa.int64()), ("n", pa.int64())])
_FOLDED_DDL = "doc_id long, entry long, text_sha256 string, text binary, best long, n long"


def _better(pick: Callable, a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else pick(a, b)


def _fold(pick: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per row its entry and digest; per entry, once, its text, best id and number of rows."""

    def merge(old: list, new: list) -> list:
        return [old[0], _better(pick, old[1], new[1]), old[2] + new[2]]

    def entries(trie: TextTrie) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for text, (entry, best, n) in trie.items():
            rows.append({"entry": entry, "text": text, "best": best, "n": n})
            size += len(text)
            if len(rows) >= ROWS_OUT or size > 8 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema=_FOLDED)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_FOLDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh = TaskContext.get().partitionId() << 36
        # Entries are passed on before the trie would spill.
        trie = TextTrie(merge, 1 << 62)
        for batch in batches:
            for at in range(0, len(batch), ROWS_OUT):
                rows = []
                part = batch.slice(at, ROWS_OUT)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary())):
                    text = (text.as_py() or b"").translate(_LOWER)
                    known = trie.insert(text, [fresh, doc_id, 1])
                    rows.append({"doc_id": doc_id, "entry": known[0] if known else fresh, "text_sha256": hashlib.sha256(text).hexdigest()})
                    fresh += known is None
                    if trie.size > TRIE_BYTES:
                        yield from entries(trie)
                        trie = TextTrie(merge, 1 << 62)
                yield pa.RecordBatch.from_pylist(rows, schema=_FOLDED)
        yield from entries(trie)

    return run


def _own(pick: Callable, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the entries of equal texts and tell each entry which id stays and how many rows share the text."""

    def merge(old: list, new: list) -> list:
        old[0].extend(new[0])
        return [old[0], _better(pick, old[1], new[1]), old[2] + new[2]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie(merge, limit)
        for batch in batches:
            entry, text, best, n = batch.columns
            for i in range(len(batch)):
                trie.insert(text[i].as_py(), [[entry[i].as_py()], best[i].as_py(), n[i].as_py()])
        out: list[tuple] = []
        for _, (own, best, n) in trie.items():
            out += [(x, best, n) for x in own]
            if len(out) >= ROWS_OUT:
                yield _owners(out)
                out = []
        yield _owners(out)

    return run


def _owners(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["own_entry", "keep_id", "group_size"])


def exact_copies(docs: DataFrame, keep: str = "smallest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For each row, the row that stays of all with its text: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when their bytes are after lower-casing A-Z; a null text
    counts as empty. ``keep`` is "smallest" or "largest", by ``doc_id``. Rows
    without an id never stay while another of the group has one; rows that
    repeat the id that stays are all marked kept. Other columns are ignored.
    """
    pick = {"smallest": min, "largest": max}[keep]
    folded = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_fold(pick), _FOLDED_DDL), "copies")
    entries = folded.where("text is not null").select("entry", "text", "best", "n")
    dealt = entries.repartition(F.octet_length("text"), F.xxhash64("text"))
    owners = dealt.mapInArrow(_own(pick, trie_bytes), "own_entry long, keep_id long, group_size long")
    rows = folded.where("text_sha256 is not null").select("doc_id", "entry", "text_sha256")
    joined = rows.join(owners, F.col("entry") == F.col("own_entry"))
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def corpus_exact_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which documents are copies of one another, keeping the one with the largest id."""
    return exact_copies(spark.read.parquet(table_path(lake_dir, "documents")), keep="largest")
