"""Balanced label propagation: copies of a text move to one shard while all shards keep equal row counts.

Documents of equal text are linked. They start on even shards by a hash of
their row, and the members of a group vote for the shard that holds most of
them. Groups settle whole, largest first: on the shard they voted for if it has
room, else on the fullest one that has. Only a group that no shard has room for
is cut, into as few parts as the room allows. Unlinked documents fill what is left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recordlake.llm.tables import numbered, text_key, written
from recordlake.sources.tables import table_path

SHARDS = 40
# Groups with more than this fraction of all rows settle one by one, smaller ones in about as many bundles.
UNITS = 20_000
# Most rows numbered in one task, about.
TASK_ROWS = 5_000


def _between(place: Column, shares: list[tuple[int, int]]) -> Column:
    """The label of the interval that ``place`` falls in, for (label, length) intervals in a row from 0."""
    out, end = F.when(F.lit(False), F.lit(0)), 0
    for label, n in shares:
        end += n
        out = out.when(place < end, F.lit(label))
    return out


def _linked_groups(nodes: DataFrame, shards: int, rows: int) -> DataFrame:
    """(g1, g2, n, home, large, u1, u2): texts with copies, the shard they vote for, and the unit they settle in."""
    start = F.pmod(F.xxhash64("node", F.lit(7)), F.lit(shards)).cast("int")
    held = nodes.groupBy("g1", "g2", start.alias("home")).agg(F.count("*").alias("n"))
    voted = F.max_by("home", F.struct("n", F.xxhash64("g1", "g2", "home")))
    groups = held.groupBy("g1", "g2").agg(F.sum("n").alias("n"), voted.alias("home")).where("n > 1")
    groups = groups.withColumn("large", F.col("n") * UNITS > rows)
    bundle = F.pmod("g2", F.lit(max(1, UNITS // shards)))
    return groups.withColumns({"u1": F.when(F.col("large"), F.col("g1")).otherwise(F.col("home")), "u2": F.when(F.col("large"), F.col("g2")).otherwise(bundle)})


def _settled(units: Sequence[Row], quotas: list[int], at_home: bool) -> tuple[list[list[tuple[int, int]]], list[int]]:
    """The (shard, rows) parts of each unit, given largest first, and the room that stays in each shard."""
    room, settled = np.array(quotas), []
    for unit in units:
        parts, left = [], unit["n"]
        while left:
            if at_home and room[unit["home"]] >= left:
                shard = unit["home"]
            elif room.max() >= left:
                shard = int(np.where(room >= left, room, room.max() + 1).argmin())
            else:
                shard = int(room.argmax())
            part = min(left, int(room[shard]))
            parts.append((shard, part))
            room[shard] -= part
            left -= part
        settled.append(parts)
    return settled, room.tolist()


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every row in one of ``shards`` shards whose counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` a gapless number from
    0 in the shard. A null text counts as empty. Rows with null or repeated
    ids are rows of their own; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    g1, g2 = text_key(text)
    base = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), g1.alias("g1"), g2.alias("g2"))
    base = written(base.withColumn("node", F.monotonically_increasing_id()), "documents")
    rows = base.count()
    quotas = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    groups = written(_linked_groups(base, shards, rows), "groups")
    units = groups.groupBy("u1", "u2").agg(F.sum("n").alias("n"), F.min("home").alias("home")).collect()
    units.sort(key=lambda u: (-u["n"], u["u1"], u["u2"]))
    # Where votes crowd groups so that some are cut, the tightest places may hold more of them whole.
    settled, room = min((_settled(units, quotas, at_home) for at_home in (True, False)), key=lambda s: sum(map(len, s[0])))

    # Rows of a cut unit, and at last the unlinked ones, take their turn to fill (shard, rows) shares in a row.
    places, shares, starts = [], [], [0]
    for unit, parts in zip(units, settled):
        whole = len(parts) == 1
        places.append((unit["u1"], unit["u2"], parts[0][0] if whole else None, None if whole else len(starts) - 1))
        if not whole:
            shares += parts
            starts.append(starts[-1] + unit["n"])
    shares += enumerate(room)
    unit_places = F.broadcast(docs.sparkSession.createDataFrame(places, "u1 long, u2 long, shard int, turn int"))
    # Written, so that the join deals both sides anew and Spark can split the rows of a very common text.
    goes = written(groups.join(unit_places, ["u1", "u2"]).select(F.col("g1").alias("_g1"), F.col("g2").alias("_g2"), "large", "shard", "turn"), "places")
    nodes = written(base.join(goes, (F.col("g1") == F.col("_g1")) & (F.col("g2") == F.col("_g2")), "left").drop("_g1", "_g2"), "nodes")

    spread = rows // (shards * TASK_ROWS) + 1
    # Only a large group is dealt out row by row; in a bundle, copies stay next to each other.
    bucket = F.pmod(F.when(F.col("large"), F.xxhash64("node")).otherwise(F.col("g1")), F.lit(shards * spread))
    waiting = nodes.where("shard is null").withColumn("turn", F.coalesce("turn", F.lit(len(starts) - 1)))
    waiting = numbered(waiting, "turn", bucket, [F.col("g1"), F.col("g2"), F.col("node")], "place")
    place = F.get(F.array(*map(F.lit, starts)), F.col("turn")) + F.col("place")
    filled = waiting.withColumn("shard", _between(place, shares)).drop("place")
    nodes = written(nodes.where("shard is not null").unionByName(filled), "shards")
    nodes = numbered(nodes, "shard", F.pmod(F.xxhash64("node"), F.lit(spread)), [F.col("node")], "slot")
    return nodes.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def corpus_shards(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All documents on 40 shards of equal row counts, copies of a text together."""
    placed = balanced_shards(spark.read.parquet(table_path(lake_dir, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
