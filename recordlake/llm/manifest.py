"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

The rows of every group form a tree of digests, and the groups' tops form one
more tree above them. A node holds a segment: its siblings on the way to its
parent. By pointer jumping, every self-join of the nodes doubles the distance to
the ancestor that a node points at and puts their segments together, until all
point at the root. Leaves, most of the nodes, join last, so that their proofs
are made where they are used and never stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlake.llm.tables import ranked, written

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Characters of a digest in hex.
WIDTH = 64
# The tree above the groups; theirs are numbered from 0.
UPPER = -1


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: every value as text after its length in bytes and a colon, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The ancestor's digest that ``leaf`` and the siblings of ``path`` give."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["left"], own, step["right"]))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _node(tree: Column, level: int, at: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), at.cast("long").alias("at"))


def _step(members: Column, place: Column) -> Column:
    """The siblings on both sides of one member of a run."""
    left = F.substring(members, F.lit(1), (place * WIDTH).cast("int"))
    right = F.substring(members, (place * WIDTH + WIDTH + 1).cast("int"), F.length(members))
    return F.struct(left.alias("left"), right.alias("right"))


def _levels(nodes: DataFrame, widest: int, fanout: int) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, at, n, digest): runs of up to ``fanout`` members and their digests.

    ``n`` is the number of nodes on a tree's level; a tree ends where that is one.
    """
    levels = []
    while widest > 1:
        run = F.sort_array(F.collect_list(F.struct("at", "digest")))
        runs = nodes.where("n > 1").groupBy("tree", F.expr(f"at div {fanout}").alias("up")).agg(F.max("n").alias("n"), run.alias("run"))
        members = runs.select("tree", F.col("up").alias("at"), F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"), F.array_join("run.digest", "").alias("members"))
        nodes = written(members.withColumn("digest", digest(F.col("members"))), "level")
        levels.append(nodes)
        widest = -(-widest // fanout)
    return levels


def _top(level: int) -> Column:
    """A run's own node; the last of a group's tree is a leaf of the upper one."""
    tree = F.col("tree")
    return F.when((tree != UPPER) & (F.col("n") == 1), _node(F.lit(UPPER), 0, tree)).otherwise(_node(tree, level, F.col("at")))


def _links(runs: DataFrame, level: int, below: int, fanout: int) -> DataFrame:
    """(node, up, path, height) for the members of the runs on a level: where they point, and past which siblings."""
    members = runs.withColumn("place", F.explode(F.sequence(F.lit(0), (F.length("members") / WIDTH - 1).cast("int"))))
    node = _node(F.col("tree"), level - 1, F.col("at") * fanout + F.col("place"))
    return members.select(node.alias("node"), _top(level).alias("up"), F.array(_step(F.col("members"), F.col("place"))).alias("path"), F.lit(below + level - 1).alias("height"))


def _jumped(links: DataFrame, depth: int) -> DataFrame:
    """(node, path): all siblings between a node and the root."""
    distance = 1
    while distance < depth:
        links = written(links, "links")
        # Only nodes this high up are pointed at.
        ahead = links.where(F.col("height") >= distance).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        path = F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
        links = links.join(ahead, "up", "left").select("node", F.coalesce("next", "up").alias("up"), path.alias("path"), "height")
        distance *= 2
    return written(links.select("node", "path"), "paths")


def merkle_proofs(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, group: str = "source", order: str = "doc_id", keep: tuple[str, ...] = ("doc_id",), fanout: int = FANOUT) -> DataFrame:
    """One row per row of ``docs``: the columns of ``keep``, then leaf, subroot, root and path.

    ``leaf`` is the digest of ``columns``. In a group, leaves ascend by
    ``order`` (nulls first, equal ones by digest) and every ``fanout`` nodes in a
    row become one, until one is left, the ``subroot``. The groups' subroots, by
    group with null first, become the ``root`` likewise. ``path`` has a step
    (left, right) per level, the digests of a node's siblings; see ``folded``.
    Nulls have a digest of their own, repeated rows are leaves of their own, and
    an empty table has no rows.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(order).alias("order"), row_digest(*map(F.col, columns)).alias("digest"), F.struct(*keep).alias("kept"))
    rows = written(rows, "leaves")
    groups = written(ranked(rows.groupBy("group").agg(F.count("*").alias("n")), [], [F.col("group").asc_nulls_first()], "tree"), "groups")
    widest, n_groups = groups.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    trees = groups.withColumnRenamed("group", "_group")
    placed = rows.join(trees, F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group")
    leaves = ranked(placed, ["tree"], [F.col("order").asc_nulls_first(), F.col("digest")], "at").drop("order")

    nodes = ["tree", "at", "n", "digest"]
    lower = _levels(leaves.select(*nodes), widest, fanout)
    tops = reduce(DataFrame.unionByName, [level.select(*nodes).where("n = 1") for level in [leaves, *lower]])
    tops = written(tops.select(F.lit(UPPER).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).alias("n"), "digest"), "subroots")
    upper = _levels(tops, n_groups, fanout)
    root = (upper[-1] if upper else tops).select("digest").first()

    links = [_links(runs, i, 0, fanout) for i, runs in enumerate(lower, 1) if i > 1] + [_links(runs, i, len(lower), fanout) for i, runs in enumerate(upper, 1)]
    # Leaves look for their run, or, alone in their group, for its place among the groups.
    alone = leaves.where("n = 1").select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("string").alias("members"), _node(F.lit(UPPER), 0, F.col("tree")).alias("node"))
    runs = reduce(DataFrame.unionByName, [level.select("tree", F.col("at").alias("run"), "members", _top(1).alias("node")) for level in lower[:1]], alone)
    if links:
        paths = _jumped(reduce(DataFrame.unionByName, links), len(lower) + len(upper))
        runs = runs.join(paths, "node", "left")
    else:
        runs = runs.withColumn("path", F.lit(None).cast("array<struct<left:string,right:string>>"))
    own = F.when(F.col("members").isNull(), F.array()).otherwise(F.array(_step(F.col("members"), F.col("at") % fanout)))
    above = F.coalesce("path", F.array().cast("array<struct<left:string,right:string>>"))
    proofs = leaves.withColumn("run", F.expr(f"at div {fanout}")).join(runs.drop("node"), ["tree", "run"])
    proofs = proofs.select("kept", F.col("digest").alias("leaf"), "n", F.concat(own.cast("array<struct<left:string,right:string>>"), above).alias("path"))
    height = sum((F.col("n") > fanout**i).cast("int") for i in range(len(lower))) if lower else F.lit(0)
    subroot = folded(F.col("leaf"), F.slice("path", F.lit(1), height))
    return proofs.select(*[F.col("kept")[c].alias(c) for c in keep], "leaf", subroot.alias("subroot"), F.lit(root and root[0]).alias("root"), "path")


def verified_copies(docs: DataFrame, copy: str = "copy") -> DataFrame:
    """Check a copy of every text against the manifest of the originals.

    ``docs`` has the columns of ``documents`` and the copied text. Returns
    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): the
    original's digests and proof, and whether the copy leads to the same root.
    """
    received = row_digest(*[F.col(copy if c == "text" else c) for c in COLUMNS])
    proofs = merkle_proofs(docs.withColumn("_received", received), keep=("doc_id", "_received"))
    found = proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded(F.col("_received"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
