"""Similarity join on word n-grams with rare-first prefix filtering.

Put the n-grams of all texts in one order, rarest first. If two sets have a Jaccard
similarity of at least 0.8, they have an n-gram in common among the first fifth of each
(and one more). Rare n-grams have few owners, so this leads to few pairs:

1. Texts with equal sets are one node. Documents are counted for each n-gram. N-grams that
   only one node has lead nowhere, but they take up places in its prefix. A text of which
   a fifth is its own has no partner, and is done with.
2. Nodes are joined on the n-grams of their prefixes. Three filters bound what two nodes
   can have in common: their lengths; the places of the n-gram, behind which both must
   have enough left; and, for these remainders, how many n-grams lie in each of 64 parts
   of the hash range.
3. What passes is compared once for each pair, set against set.

To halve the work, n-grams are only counted if their hash lies in the first part of the
range, a little more than prefixes need. They come first in the order. The others follow
by their hashes, and matter for a few short texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.set_links import classes, close_links, text_sets
from runway.llm.tables import written
from runway.llm.words import NOT_SPACE, slices

#: N-gram hashes have 48 bits. Those below this are counted, besides the share that prefixes need.
COUNTED_MORE = 0.12
PARTS = 64


def _prefix_size(n, percent: int):
    """How many of n n-grams, in the common order, must hold one of any similar set."""
    return n - (percent * n + 99) // 100 + 1


def _sketched(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, word_bytes: np.ndarray) -> DataFrame:
    """``id, n_shingles, node, parts, counted, grams`` of every document.

    ``grams`` are the n-grams that the prefix may hold: all that are counted, and more if they don't fill it.
    """
    bound = np.uint64(int((1 << 48) * (1 - percent / 100 + COUNTED_MORE)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, owner, counts, ids = text_sets(batch.column("text"), width, word_bytes)
                parts = np.bincount(owner * PARTS + (hashes & np.uint64(PARTS - 1)).astype(np.int64), minlength=len(batch) * PARTS)
                parts = np.minimum(parts, 255).astype(np.uint8).reshape(-1, PARTS)
                counted = np.bincount(owner[hashes < bound], minlength=len(batch))
                sizes = np.maximum(counted, np.where(counts > 0, _prefix_size(counts, percent), 0))
                ends = np.cumsum(counts)
                kept = np.arange(len(hashes)) < np.repeat(ends - counts + sizes, counts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(hashes[kept].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array([p.tobytes() for p in parts], pa.binary()), pa.array(counted, pa.int64()), lists],
                    ["id", "n_shingles", "node", "parts", "counted", "grams"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sketch, f"id {kind}, n_shingles bigint, node bigint, parts binary, counted bigint, grams array<bigint>"
    )


def _prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """``key, node, place``: the shared n-grams in the prefix of each node, and how many of its n-grams come before."""
    grams = nodes.select("node", "counted", F.posexplode("grams").alias("at", "key"))
    owners = grams.groupBy("key").agg(F.count("*").alias("owners")).where("owners > 1")
    rank = F.struct((F.col("at") >= F.col("counted")).alias("late"), F.when(F.col("at") < F.col("counted"), F.col("owners")).alias("owners"), "key")
    shared = grams.join(owners, "key").groupBy("node").agg(F.array_sort(F.collect_list(rank)).alias("shared"))
    sizes = nodes.select("node", "n_shingles", "counted", F.size("grams").alias("held"))
    own = F.col("held") - F.size("shared")
    prefix = F.greatest(F.expr(f"n_shingles - (({percent} * n_shingles + 99) div 100) + 1") - own, F.lit(0)).cast("int")
    before = F.when(F.col("held") == F.col("counted"), own).otherwise(0)
    found = shared.join(sizes, "node").select("node", before.alias("before"), F.posexplode(F.slice("shared", F.lit(1), prefix)).alias("at", "gram"))
    return found.select("gram.key", "node", (F.col("before") + F.col("at")).alias("place"))


def _may_be_similar(percent: int) -> Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """The length, positional and suffix filters."""

    def of(entries: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        n, place = entries["n_shingles"].to_numpy(), entries["place"].to_numpy()
        parts = np.frombuffer(b"".join(entries["parts"].to_pylist()), np.uint8).reshape(-1, PARTS)
        beyond = n - parts.sum(axis=1, dtype=np.int64)  # what the capped counts leave out

        def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            needed = -(-percent * (n[a] + n[b]) // (100 + percent))
            near = np.flatnonzero((np.minimum(n[a], n[b]) >= needed) & (np.minimum(n[a] - place[a], n[b] - place[b]) >= needed))
            out = np.zeros(len(a), bool)
            for some in np.array_split(near, 1 + len(near) // 100_000):
                x, y = a[some], b[some]
                out[some] = np.minimum(parts[x], parts[y]).sum(axis=1, dtype=np.int64) + np.minimum(beyond[x], beyond[y]) >= needed[some]
            return out

        return close

    return of


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, word_bytes: np.ndarray = NOT_SPACE
) -> DataFrame:
    """``id_col, n_shingles, node, component_id`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word n-grams have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest id that links lead to.
    ``node`` names the set. A text with fewer words than ``width`` has one n-gram, its whole
    sequence. Null, empty and wordless texts have an empty set and are linked with nothing.
    Repeated rows get the same result each. Rows with a null id take part only as copies of
    others; their component is null where no other row names it.
    """
    sketches = written(_sketched(docs, id_col, text_col, width, percent, word_bytes), "ngram-sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "parts", "counted", "grams")]
    )
    nodes = written(nodes, "ngram-nodes")
    prefixes = written(_prefixes(nodes, percent), "ngram-prefixes")
    owners = prefixes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = prefixes.join(owners, "key").join(nodes.select("node", "n_shingles", "parts"), "node")
    links = close_links(written(entries, "ngram-entries"), _may_be_similar(percent))
    found = classes(docs, nodes.select("node", "id"), written(links, "ngram-links"), id_col, text_col, width, percent, word_bytes)
    empty = F.col("n_shingles") == 0
    return sketches.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", "node", F.when(empty, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
