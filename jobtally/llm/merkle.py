"""Merkle manifest of a corpus: one root digest that vouches for every document, and its proofs.

The leaves of each source form a tree whose nodes have up to three children; the sources' roots form one
more tree. A tree is worked off by time-forward processing: nodes are labelled level by level from the
leaves, and a priority queue ordered by label delivers each digest to the parent in time for its turn. A
reversed sweep then delivers the proofs, from the root down to the leaves. The queue lies outside any
one task: only messages within a block of ARITY ** HEIGHT nodes wait in a task's heap, all others pass
through a shuffle that brings them to their block. So no task holds more than a block, however
large a source is, and a corpus needs one shuffle per HEIGHT levels and sweep.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtally.llm.tables import join_small

ARITY = 3
HEIGHT = 8


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as its UTF-8 byte count, ``:`` and its text, ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(width: int) -> int:
    """Levels above ``width`` nodes until one is left."""
    count = 0
    while width > 1:
        width, count = -(-width // ARITY), count + 1
    return count


def runs(width: int, height: int) -> list[range]:
    """Children of each inner node, by label: the nodes of the lowest level come first, the root last."""
    made, start = [], 0
    for _ in range(height):
        level = [range(a, min(a + ARITY, start + width)) for a in range(start, start + width, ARITY)]
        made += level
        start, width = start + width, len(level)
    return made


def sweep_up(leaves: list[str], below: list[range]) -> list[str]:
    """Digests of all nodes by label; children send theirs forward to their parent."""
    above = [len(leaves) + k for k, children in enumerate(below) for _ in children]
    known, queue = list(leaves), []
    for label in range(len(leaves) + len(below)):
        if label >= len(leaves):
            received = []
            while queue and queue[0][0] == label:
                received.append(heappop(queue)[2])
            known.append(_hash("".join(received)))
        if label < len(above):
            heappush(queue, (above[label], label, known[label]))
    return known


def sweep_down(known: list[str], below: list[range], proof: str) -> list[str]:
    """Proofs of the leaves, given the root's; each parent sends its own on, after the child's siblings.

    A proof has one ``left,right;`` per level: the digests that stand before and after the node in
    its run.
    """
    leaves = len(known) - len(below)
    proofs, queue = [""] * leaves, [(1 - len(known), proof)]
    for label in reversed(range(len(known))):
        suffix = heappop(queue)[1]
        if label < leaves:
            proofs[label] = suffix
            continue
        children = below[label - leaves]
        run = known[children.start:children.stop]
        for k, child in enumerate(children):
            heappush(queue, (-child, f"{''.join(run[:k])},{''.join(run[k + 1:])};{suffix}"))
    return proofs


def fold(digest: str, proof: str) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for level in proof.split(";")[:-1]:
        left, right = level.split(",")
        digest = _hash(left + digest + right)
    return digest


def block_runs(nodes: int, width: int, height: int) -> list[range]:
    """Inner nodes of a block of ``nodes`` that stand in a level of their tree ``width`` nodes wide."""
    return runs(nodes, height if width > ARITY ** height else levels(width))


def _number(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree`` (from 0) and the tree's ``width``; checkpointed.

    Range partitions hold the leaves in order, so a leaf's place is its place in the partition
    after the tree's leaves in earlier ones; no task needs a whole tree.
    """
    ordered = (leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
               .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    held = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("held").over(tree).alias("width")).checkpoint()
    return (join_small(ordered, starts, ["tree", "part"], "inner")
            .withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _climb(leaves: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels that blocks of nodes start from, lowest first, and the trees' roots."""
    block = ARITY ** height

    def root(key: tuple, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        width = nodes["width"][0].as_py()
        known = sweep_up(nodes["digest"].to_pylist(), block_runs(len(nodes), width, height))
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "width": [-(-width // block)], "digest": [known[-1]]})

    widest = leaves.agg(F.max("width")).first()[0] or 1
    layers = []
    while not layers or widest > 1:
        layers.append(leaves.withColumn("block", F.expr(f"place div {block}")))
        leaves = (layers[-1].select("tree", "place", "width", "digest", "block").groupBy("tree", "block")
                  .applyInArrow(root, "tree string, place long, width long, digest string").checkpoint())
        widest = -(-widest // block)
    return layers, leaves


def _descend(layers: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """Hand proofs down from ``roots(tree, proof, subroot, root)`` to the leaves."""
    def proofs(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("block").sort_by("place")  # the message to the block's root has no place and comes last
        nodes, message = rows.slice(0, len(rows) - 1), rows.slice(len(rows) - 1).to_pylist()[0]
        below = block_runs(len(nodes), nodes["width"][0].as_py(), height)
        made = sweep_down(sweep_up(nodes["digest"].to_pylist(), below), below, message["proof"])
        nodes = nodes.drop_columns(["proof", "subroot", "root"]).append_column("proof", pa.array(made, pa.string()))
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([message[name]] * len(nodes), pa.string()))
        return nodes

    sent = roots.withColumn("block", F.lit(0).cast("long"))
    for layer in reversed(layers):
        given = [f"{f.name} {f.dataType.simpleString()}" for f in layer.schema if f.name != "block"]
        sent = (layer.unionByName(sent.select("tree", "block", "proof", "subroot", "root"), allowMissingColumns=True)
                .groupBy("tree", "block").applyInArrow(proofs, ", ".join([*given, "proof string, subroot string, root string"])))
        if layer is not layers[0]:
            sent = sent.withColumn("block", F.col("place"))
    return sent


def build_manifest(docs: DataFrame, found: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Digest and prove every row of ``docs(doc_id, source, lang, n_chars, text)``.

    Each source's leaves are ordered by doc_id (null first, equal ones by digest) and have the root
    ``subroot``; the subroots ordered by source (null first, bytewise) lead to ``root``. Returns
    ``doc_id, source, leaf, subroot, root, proof`` (see :func:`sweep_down` and :func:`fold`) and
    ``found_leaf``, the digest of the row with the text ``found``, by default its own. Repeated rows are
    leaves of their own; an empty table gives no rows; other columns are ignored. One task folds
    ``height`` levels of a block at once.
    """
    def leaf(text: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text = F.col("text")
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
                         leaf(text).alias("digest"), "doc_id", "source", leaf(text if found is None else found).alias("found_leaf"))
    layers, subroots = _climb(_number(leaves, ["doc_id", "digest"]), height)
    tops = _number(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name")), ["name"])
    top_layers, root = _climb(tops, height)
    start = root.select("tree", F.lit("").alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    sources = _descend(top_layers, start, height).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return _descend(layers, sources.checkpoint(), height).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "found_leaf", "subroot", "root", "proof")


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that the digests in column ``leaf`` lead to by their proofs; equal to ``root`` if untouched."""
    @F.pandas_udf("string")
    def run(digests, proofs):
        return digests.combine(proofs, fold)

    return run(leaf, proof)
