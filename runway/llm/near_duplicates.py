"""Near-duplicate documents through a multi-index over MinHash signatures.

1. Every text becomes its set of word shingles, and the set a signature of 60
   MinHash values of 16 bits each. Texts with equal sets are one node from here on.
2. A signature is cut into 10 chunks of 6 values. By the pigeonhole principle, two
   signatures that differ in at most 19 values have a chunk with at most one
   difference. Each chunk is indexed once for each value left out, so all such
   pairs share an index key. (At a similarity of 0.8 signatures differ in 12 values
   on average; a pair with more than 19 still meets in some chunk as a rule, and is
   missed with a probability of about 0.00003.)
3. Nodes that share a key are only taken together if their signatures differ in at most 19
   values, so that unlike texts which meet by chance don't form clusters. Within the
   clusters full sets are compared. No pair is ever a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.set_links import classes, close_links, text_sets
from runway.llm.tables import written
from runway.llm.words import ALPHANUMERIC, mixed, slices

CHUNKS, CHUNK_VALUES, VALUE_BYTES = 10, 6, 2
#: Values in which the signatures of linked texts may differ.
MOST_DIFFERENT = 2 * CHUNKS - 1


def _signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each non-empty set."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    seeds = mixed(np.arange(1, 1 + CHUNKS * CHUNK_VALUES, dtype=np.uint64))
    low = (mixed(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(seeds)), np.uint16)
    for k, seed in enumerate(seeds.tolist()):
        x = (low ^ np.uint32(seed & 0xFFFFFFFF)) * np.uint32(seed >> 32 | 1)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        out[:, k] = (np.minimum.reduceat(x, starts) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, width: int, word_bytes: np.ndarray) -> DataFrame:
    """``id, n_shingles, node, signature`` of every document; null signature for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, _, counts, ids = text_sets(batch.column("text"), width, word_bytes)
                rows = iter(_signatures(hashes, counts)) if len(hashes) else iter(())
                signature = [next(rows).tobytes() if n else None for n in counts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(signature, pa.binary())],
                    ["id", "n_shingles", "node", "signature"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sketch, f"id {kind}, n_shingles bigint, node bigint, signature binary"
    )


def _index_keys() -> F.Column:
    """All keys of a signature: each chunk with each of its values left out."""
    size = CHUNK_VALUES * VALUE_BYTES
    return F.array(*[
        F.xxhash64(
            F.lit(c * CHUNK_VALUES + left_out),
            F.substring("signature", c * size + 1, left_out * VALUE_BYTES),
            F.substring("signature", c * size + (left_out + 1) * VALUE_BYTES + 1, size - (left_out + 1) * VALUE_BYTES),
        )
        for c in range(CHUNKS)
        for left_out in range(CHUNK_VALUES)
    ])


def _alike(entries: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether signatures differ in no more values than allowed."""
    values = np.frombuffer(b"".join(entries["signature"].to_pylist()), np.uint16).reshape(-1, CHUNKS * CHUNK_VALUES)

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = np.array_split(np.arange(len(a)), 1 + len(a) // 100_000)
        return np.concatenate([(values[a[p]] != values[b[p]]).sum(axis=1) <= MOST_DIFFERENT for p in parts])

    return close


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    word_bytes: np.ndarray = ALPHANUMERIC,
) -> DataFrame:
    """``id_col, n_shingles, node, component_id`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id
    that links lead to. ``node`` names the set: equal sets have equal nodes. A text
    with fewer words than ``width`` has one shingle, its whole sequence. Null, empty
    and wordless texts have an empty set and are linked with nothing. Repeated rows
    get the same result each. Rows with a null id take part only as copies of others;
    their component is null where no other row names it.
    """
    sketches = written(shingle_sets(docs, id_col, text_col, width, word_bytes), "sketches")
    nodes = written(sketches.where("signature is not null").groupBy("node", "signature").agg(F.min("id").alias("id")), "nodes")
    entries = nodes.select("node", F.explode(_index_keys()).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    index = entries.join(shared.hint("merge"), "key").join(nodes.select("node", "signature").hint("merge"), "node")
    links = written(close_links(written(index, "index"), _alike), "near-links")
    found = classes(docs, nodes.select("node", "id"), links, id_col, text_col, width, percent, word_bytes)
    empty = F.col("n_shingles") == 0
    return sketches.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", "node", F.when(empty, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
