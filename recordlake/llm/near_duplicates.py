"""Near duplicates by MinHash: one-permutation signatures, banded buckets and star-shaped candidates.

One hash per shingle fills all bins of a signature: the smallest hash in a
bin's range is its value, and an empty bin borrows from another by a fixed
probing order (densification). Documents that agree on a band of bins meet in a
bucket. There only a hub is compared with the others, so a bucket gives fewer
pairs than it has members. The hub is the member that meets most documents
over all its buckets, since in a family of edited copies that is the text the
others came from.

Few buckets still hold more than one component after that. What is apart from a
bucket's main component is compared with all other members, block by block
inside tasks, and only links leave them: so nothing that met in a bucket goes
unseen, and no pair becomes a row. All links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.components import connected_components
from recordlake.llm.shingles import mix, shingle_sets
from recordlake.llm.tables import written
from recordlake.sources.tables import table_path

WIDTH = 5
PERCENT = 75
# 32 bands of 4 bins: a pair at 0.75 similarity misses every bucket five times in a million.
BANDS, BINS_PER_BAND = 32, 4
BINS = BANDS * BINS_PER_BAND
# Pairs of a star that differ in more of the 128 bits wait for the blocks; at 0.75 similarity that is one in a million.
MOST_DIFFERENT_BITS = 36
# Most rows on either side of a block of comparisons, about.
BLOCK_ROWS = 256

_RANDOM = np.random.Generator(np.random.PCG64(7))
_PROBE = np.array([_RANDOM.permutation(BINS) for _ in range(BINS)])
_WEIGHT = _RANDOM.integers(0, 1 << 63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of rows of ascending hashes: (rows, BINS). Rows without hashes stay zero."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    slot = row * BINS + (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.ones(len(slot), bool)
    least[1:] = slot[1:] != slot[:-1]
    values, filled = np.zeros(rows * BINS, np.uint64), np.zeros(rows * BINS, bool)
    values[slot[least]], filled[slot[least]] = hashes[least], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, BINS))
    for step in range(BINS):
        if not len(empty):
            break
        source = empty - empty % BINS + _PROBE[empty % BINS, step]
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    return values.reshape(rows, BINS)


def band_keys(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every band, one bit per bin) of rows of ascending hashes."""
    weighted = signatures(hashes, offsets) * _WEIGHT
    keys = mix(weighted.reshape(-1, BANDS, BINS_PER_BAND).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    return keys, np.packbits(weighted >> np.uint64(63) != 0, axis=1).view(np.int64)


def _key_lists(keys: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, hashes, offsets in shingle_sets(batch.column(1), WIDTH):
            sizes = np.diff(offsets)
            # Two order-free sums tell different sets apart.
            digests = [np.zeros(end - first, np.uint64) for _ in range(2)]
            if len(hashes):
                for digest, salt in zip(digests, (1, 2)):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)])
                    digest[:] = sums[offsets[1:]] - sums[offsets[:-1]]
            keys, bits = band_keys(hashes, offsets)
            columns = [batch.column(0).slice(first, end - first), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), *(pa.array(np.ascontiguousarray(b)) for b in bits.T), _key_lists(keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "d1", "d2", "bits1", "bits2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, hashes, offsets in shingle_sets(batch.column(1), WIDTH):
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), sets, _key_lists(band_keys(hashes, offsets)[0])], ["node", "shingles", "bands"])


def _sets_of(nodes: DataFrame, text: DataFrame) -> DataFrame:
    """(node, shingles, bands) of the documents in ``nodes``."""
    # Written, so that Spark knows how few documents are asked for and leaves all other texts where they are.
    asked = written(nodes.distinct(), "asked")
    return written(text.join(asked, F.col("doc_id") == F.col("node"), "left_semi").select("doc_id", "text").mapInArrow(_sets, "node long, shingles array<long>, bands array<long>"), "sets")


def _stars(held: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's hub and its other members, where set sizes and bits suggest a link."""
    hubs = held.groupBy("bucket").agg(F.max(F.struct("meets", (-F.col("node")).alias("least"), "n", "bits1", "bits2")).alias("hub"))
    met = held.join(hubs, "bucket").withColumn("centre", -F.col("hub.least")).where("node != centre")
    near = met.where(100 * F.least("n", "hub.n") >= PERCENT * F.greatest("n", "hub.n"))
    different = sum(F.bit_count(F.col(bits).bitwiseXOR(F.col(f"hub.{bits}"))) for bits in ("bits1", "bits2"))
    return near.where(different <= MOST_DIFFERENT_BITS).select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _confirmed(pairs: DataFrame, text: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), text)
    size_a, size_b = F.size("shingles_a").cast("long"), F.size("shingles_b").cast("long")
    both = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
    joined = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    return joined.where(100 * both >= PERCENT * (size_a + size_b - both)).select("a", "b")


def _blocks(held: DataFrame) -> DataFrame:
    """(bucket, slot, side, node, component, apart, asks) of all buckets in which components are apart.

    The members outside a bucket's main component ask all others. Both are
    dealt to slots, and every pair of slots is a block with its own copy of their rows.
    """
    parts = held.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts")).where("parts > 1")
    slots = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
    rows = held.select("bucket", "node", "component").join(buckets, "bucket").withColumns({"apart": F.col("component") != F.col("main.component"), "slots": slots(F.col("size")), "sides": slots(F.col("size") - F.col("main.size"))})
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = rows.withColumn("slot", own("slots")).withColumn("side", every("sides")).withColumn("asks", F.lit(False))
    asking = rows.where("apart").withColumn("side", own("sides")).withColumn("slot", every("slots")).withColumn("asks", F.lit(True))
    return asked.unionByName(asking).select("bucket", "slot", "side", "node", "component", "apart", "asks")


def _linked(table: pa.Table) -> pa.Table:
    """The links between components (a, b) in one block."""
    asks = table["asks"].to_numpy()
    node, component, apart = (table[c].to_numpy() for c in ("node", "component", "apart"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    shingles = table["shingles"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
    hashes = shingles.flatten().to_numpy().view(np.uint64)
    size = np.diff(offsets)
    band = int((bands[0] == table["bucket"][0].as_py()).argmax())
    members, found = np.flatnonzero(~asks), set()
    for i in np.flatnonzero(asks).tolist():
        own = hashes[offsets[i] : offsets[i + 1]]
        # Members outside the main component ask too, so one of the two is enough, in the first bucket that they share.
        other = members[(component[members] != component[i]) & (~apart[members] | (node[members] > node[i]))]
        other = other[100 * np.minimum(size[other], size[i]) >= PERCENT * np.maximum(size[other], size[i])]
        other = other[(bands[other] == bands[i]).argmax(axis=1) == band]
        for j in other.tolist():
            pair = (int(component[i]), int(component[j]))
            if pair not in found:
                theirs = hashes[offsets[j] : offsets[j + 1]]
                both = int((own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).sum())
                if 100 * both >= PERCENT * (len(own) + len(theirs) - both):
                    found.add(pair)
    return pa.table([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the component of their ``node``: itself where it has no links."""
    found = connected_components(links)
    return rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the near-duplicate group of every document.

    Documents are linked when their sets of distinct five-word shingles have a
    Jaccard similarity of 0.75 or more; ``component_id`` is the smallest id
    reachable over links. Documents without words are linked with nothing.
    Rows without an id join documents with exactly their set, or stand alone
    with a null component; rows that repeat an id are one node. Other columns
    are ignored.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = written(text.mapInArrow(_sketch, "doc_id long, n_shingles long, d1 long, d2 long, bits1 long, bits2 long, bands array<long>"), "sketches")
    # Documents of one set are one node, the smallest of their ids, so copies cost nothing from here on.
    classes = written(sketched.where("n_shingles > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("node")), "classes")
    nodes = sketched.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
    spread = nodes.where("n_shingles > 0").select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bits1", "bits2", F.explode("bands").alias("bucket"))
    met = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    held = written(spread.join(met, "bucket"), "buckets")
    meets = held.groupBy("node").agg(F.sum("size").alias("meets"))
    stars = written(_confirmed(written(_stars(held.drop("size").join(meets, "node")), "pairs"), text), "stars")
    blocks = written(_blocks(_with_components(held.select("bucket", "node"), stars)), "blocks")
    compared = blocks.join(_sets_of(blocks.select("node"), text), "node").groupBy("bucket", "slot", "side")
    links = stars.union(written(compared.applyInArrow(_linked, "a long, b long"), "links"))
    grouped = _with_components(classes, links)
    joined = sketched.join(grouped.drop("node"), ["d1", "d2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def corpus_near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(lake_dir, "documents")))
