"""A Merkle manifest of a dataset, with a proof for every row.

The rows of each source are the leaves of a tree in which every three neighbours have one
parent, and the roots of the sources are the leaves of one more tree. Whoever knows its
root can check any single row with the few digests of its proof.

A tree is kept as an append log. Builders take aligned runs of 3**8 leaves each and write
every node as soon as its last child is there, so a segment of the log holds whole
subtrees, children before parents. The roots of the segments are the leaves of the next
tier, which is built in the same way, until one segment is left. Where a node lies in its
segment follows from the sizes of the subtrees before it. So a proof needs no pointers
and no search: the places of all siblings are computed, and each segment is read once
for all of its leaves.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from runway.llm.ordering import numbered
from runway.llm.tables import written

#: Children of a node.
WIDTH = 3
#: Height of a segment's tree.
LEVELS = 8
#: Length of a digest in hexadecimal digits.
DIGITS = 64
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values as text, each after its length in bytes; null is a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _height(total: int, levels: int) -> int:
    """Levels above the leaves in each segment of a tree with ``total`` leaves."""
    height = 0
    while WIDTH**height < total and height < levels:
        height += 1
    return height


def _places(level: int, nodes: int, leaves: int, height: int) -> np.ndarray:
    """Where the nodes of one level lie in a segment of the log.

    A node is written after its last leaf and the nodes that this leaf completes below it.
    Before them come the leaves further left and all nodes that these complete.
    """
    last = np.minimum((np.arange(nodes) + 1) * WIDTH**level, leaves) - 1
    return sum(last // WIDTH**k for k in range(height + 1)) + level


def _append_log(leaves: list[str], height: int) -> list[str]:
    """The leaves and all nodes above them in the order in which they are completed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)

    def close(level: int) -> None:
        node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        add(node, level + 1)

    for leaf in leaves:
        add(leaf, 0)
        level = 0
        while level < height and len(waiting[level]) == WIDTH:
            close(level)
            level += 1
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def _build(group: pa.Table, levels: int) -> pa.Table:
    """One segment of the log from its leaves."""
    group = group.sort_by("place")
    total = group["total"][0].as_py()
    log = _append_log(group["digest"].to_pylist(), _height(total, levels))
    row = {"tree": group["tree"][0].as_py(), "segment": group["segment"][0].as_py(), "total": total, "leaves": len(group), "root": log[-1], "log": "".join(log)}
    return pa.Table.from_pylist([row])


def _segments(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """All tiers of the trees over ``tree, place, total, digest``; the last has one segment for each tree."""
    tiers, size = [], WIDTH**levels
    while True:
        built = nodes.select("tree", F.floor(F.col("place") / size).alias("segment"), "place", "total", "digest").groupBy("tree", "segment")
        tiers.append(written(built.applyInArrow(lambda group: _build(group, levels), "tree string, segment bigint, total bigint, leaves bigint, root string, log string"), "manifest-log"))
        largest = tiers[-1].agg(F.max("total")).first()[0]
        if largest is None or largest <= size:
            return tiers
        nodes = tiers[-1].select("tree", F.col("segment").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("root").alias("digest"))


def _extract(nodes: pa.Table, segment: pa.Table, levels: int) -> pa.Table:
    """``nodes`` with their proofs: the siblings within the segment, then those above it."""
    row = {c: segment[c][0].as_py() for c in ("leaves", "total", "log", "above", "subroot")}
    height, counts = _height(row["total"], levels), []
    before, after = [""], [""]
    for level in range(height):
        count = -(-row["leaves"] // WIDTH**level)
        counts.append((level, len(before)))
        level_nodes = [row["log"][at : at + DIGITS] for at in (_places(level, count, row["leaves"], height) * DIGITS).tolist()]
        for i in range(count):
            first = i - i % WIDTH
            before.append("".join(level_nodes[first:i]))
            after.append("".join(level_nodes[i + 1 : first + WIDTH]))
    own = nodes["place"].to_numpy() % WIDTH**levels
    above = len(before) + np.arange(len(row["above"]))
    before += [beside["before"] for beside in row["above"]]
    after += [beside["after"] for beside in row["above"]]
    at = [start + own // WIDTH**level for level, start in counts] + [np.full(len(own), k) for k in above]
    at = np.stack(at, axis=1).ravel() if at else np.zeros(0, np.int64)
    beside = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(pa.array(at)) for side in (before, after)], ["before", "after"])
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * (len(counts) + len(above)), pa.int32()), beside)
    return nodes.drop_columns(["tree", "segment"]).append_column("proof", proofs).append_column("subroot", pa.array([row["subroot"]] * len(own), pa.string()))


def _proofs(nodes: DataFrame, segments: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (``tree, place`` and more) with ``proof`` and ``subroot`` but without ``tree``."""
    nodes = nodes.withColumn("segment", F.floor(F.col("place") / WIDTH**levels)).select("tree", "segment", *[c for c in nodes.columns if c != "tree"])
    schema = nodes.drop("tree", "segment").schema.add("proof", DataType.fromDDL(PROOF)).add("subroot", "string")
    both = nodes.groupBy("tree", "segment").cogroup(segments.groupBy("tree", "segment"))
    return both.applyInArrow(lambda own, segment: _extract(own, segment, levels), schema)


def _leaf_proofs(nodes: DataFrame, tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Proofs of all ``nodes``; ``tops`` has what lies above each tree: ``tree, above, subroot``."""
    segments = tiers[-1].join(tops, "tree")
    for tier in reversed(tiers[:-1]):
        roots = tier.select("tree", F.col("segment").alias("place"), F.struct("tree", "segment").alias("of"))
        above = _proofs(roots, segments, levels).select("of.*", F.col("proof").alias("above"), "subroot")
        segments = tier.join(above, ["tree", "segment"])
    return _proofs(nodes, segments, levels)


@dataclass
class Manifest:
    """The root of a dataset (null if it has no rows) and the trees that lead to it."""

    root: str | None
    leaves: DataFrame
    tiers: list[DataFrame]
    sources: DataFrame
    source_tiers: list[DataFrame]
    levels: int

    def proofs(self) -> DataFrame:
        """All rows with ``subroot``, the root of their source, and ``proof``, their siblings level by level.

        ``folded(leaf, proof)`` gives ``root`` for every row that is as it was.
        """
        top = self.source_tiers[-1].select("tree", F.array().cast(PROOF).alias("above"), F.col("root").alias("subroot"))
        sources = _leaf_proofs(self.sources, self.source_tiers, top, self.levels)
        tops = sources.select(F.col("source").alias("tree"), F.col("proof").alias("above"), F.col("digest").alias("subroot"))
        found = _leaf_proofs(self.leaves, self.tiers, written(tops, "manifest-sources"), self.levels)
        names = [c for c in found.schema["row"].dataType.names if c not in ("subroot", "proof")]
        return found.select(*[F.col(f"row.`{c}`").alias(c) for c in names], "subroot", "proof")


def build_manifest(rows: DataFrame, source: str, order: list[str], leaf: str = "leaf", levels: int = LEVELS) -> Manifest:
    """Builds the trees over ``rows``, whose digests are in the column ``leaf``, and writes them to the shared folder.

    The leaves of a source ascend by ``order`` (nulls first), sources by their bytes, with
    null before all others. Rows that are equal in ``order`` ascend by digest; repeated
    rows are leaves of their own. All other columns travel with the digests, so select only
    those that are needed beside the proofs.
    """
    # The sign before each name tells a source without a name from one with an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    packed = rows.select(tree.alias("tree"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(f"`{leaf}`").alias("digest"))
    packed = written(packed.select("*", *[F.col(f"row.`{c}`").alias(f"_{i}") for i, c in enumerate(order)]), "manifest-leaves")
    keys = [f"_{i}" for i in range(len(order))]
    leaves = numbered(packed, "tree", [*keys, "digest"], "manifest-order").drop(*keys)
    tiers = _segments(leaves, levels)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = numbered(subroots, "tree", ["source"], "manifest-sources")
    source_tiers = _segments(sources, levels)
    top = source_tiers[-1].select("root").first()
    return Manifest(top and top["root"], leaves, tiers, sources, source_tiers, levels)
