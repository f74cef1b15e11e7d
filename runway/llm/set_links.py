"""From texts that may be similar to classes of texts that are.

Both operators that look for similar texts find, each in its own way, keys that similar
texts share. What follows is the same for both: sketches tell which of the texts under a
key may really be similar, and whole sets of shingles confirm it.

No step makes a row for each pair. Under a key, texts are visited one after the other and
each is linked once with the text that it was reached from. What is linked so, directly or
through others, forms a cluster, and every pair of similar texts lies within one. The sets
of a cluster are compared with matrix products, block against block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.components import connected
from runway.llm.tables import written
from runway.llm.words import distinct, hash_words, mixed, shingles, slices

#: Members of a block, on average; two blocks are compared at a time.
BLOCK = 300
#: Shingles in each matrix product.
COLUMNS = 4096
#: Entries of a key that are visited together, on average, and entries in a task's group.
KEY_BLOCK, GROUP = 2_000, 20_000


def text_sets(texts: pa.Array, width: int, word_bytes: np.ndarray):
    """Distinct shingles of each text, their owners, counts, and the id of each set."""
    hashes, owner = distinct(*shingles(hash_words(texts, word_bytes), width))
    counts = np.bincount(owner, minlength=len(texts))
    totals = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes), out=totals[1:])
    ends = np.cumsum(counts)
    ids = mixed(totals[ends] - totals[ends - counts] + counts.astype(np.uint64)).view(np.int64)
    return hashes, owner, counts, ids


def _visited(key: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a, b`` that connect whatever close pairs connect under each key; ``key`` is sorted.

    In every round one entry of each key is compared with all that haven't been reached.
    """
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
    at, state = np.arange(len(key)), np.ones(len(key), np.int64)  # 0: reached, 1: not reached, 2: compared with all others
    links = [np.zeros((2, 0), np.int64)]
    while len(at):
        starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(of))))
        turn = np.minimum.reduceat(state * len(key) + at, starts) % len(key)
        state[at == turn[group]] = 2
        rest = np.flatnonzero(state == 1)
        near = close(turn[group[rest]], at[rest])
        links.append(np.stack((turn[group[rest]], at[rest]))[:, near])
        state[rest[near]] = 0
        open_groups = np.zeros(len(starts), bool)
        open_groups[group[rest[~near]]] = True
        kept = open_groups[group] & (state < 2)
        at, of, state = at[kept], of[kept], state[kept]
    return tuple(np.concatenate(links, axis=1))


def close_links(entries: DataFrame, close: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links ``a, b`` between nodes, such that all close pairs of nodes under one key are connected.

    ``entries`` are written and hold ``key, n, node``, where ``n`` counts the key's entries, and what
    ``close`` needs: from a table of entries it makes a test for two arrays of row numbers.
    """
    blocks = F.ceil(F.col("n") / KEY_BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    entries = entries.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    part = F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other"))
    groups = 1 + entries.count() // GROUP
    entries = entries.withColumn("part", part).withColumn("_group", F.pmod("part", F.lit(groups)))

    def connect(group: pa.Table) -> pa.Table:
        group = group.sort_by("part").combine_chunks()
        a, b = _visited(group["part"].to_numpy(), close(group))
        nodes = group["node"].combine_chunks()
        return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})

    return entries.drop("n", "_own", "_other", "key").groupBy("_group").applyInArrow(connect, "a bigint, b bigint")


def _confirmed(group: pa.Table, percent: int) -> pa.Table:
    """The similar pairs among the members of ``group``, reduced to one link a member."""
    lists = group.column("shingles").combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = uses[column] > 1
    owner, column = owner[several], (np.cumsum(uses > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        held = np.zeros((len(sizes), COLUMNS), np.float32)
        held[owner[part], column[part] - first] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sizes))
    while True:
        least = np.where(linked, label[None, :], len(sizes)).min(axis=1)
        if (least == label).all():
            break
        label = least
    nodes = group.column("node").combine_chunks()
    return pa.table({"a": nodes, "b": nodes.take(pa.array(label))})


def classes(docs: DataFrame, nodes: DataFrame, links: DataFrame, id_col: str, text_col: str, width: int, percent: int, word_bytes: np.ndarray) -> DataFrame:
    """``node, component_id`` for all ``nodes`` (``node, id``: a set and the smallest id that has it).

    Sets with a Jaccard similarity of at least ``percent`` / 100 are linked, if ``links``
    connect them; ``component_id`` is the smallest id that these confirmed links lead to.
    """

    def shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, _, counts, ids = text_sets(batch.column("text"), width, word_bytes)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(hashes.view(np.int64)))
                own = pa.array(ids == batch.column("node").to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "shingles"]).filter(own)

    clusters = connected(links)
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    ids = nodes.select("node", F.col("id").alias(id_col))
    wanted = written(clusters.join(blocks, "component").join(ids, "node"), "clusters")

    # The wanted documents grow with the corpus, so their ids are never broadcast.
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(wanted.select(id_col, "node").hint("merge"), id_col).select("node", "text")
    sets = texts.mapInArrow(shingle_lists, "node bigint, shingles array<bigint>")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = sets.join(wanted.select("node", "component", "blocks"), "node").withColumn("own", own)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    pairs = members.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "shingles")
    found = pairs.groupBy("component", "low", "high").applyInArrow(lambda group: _confirmed(group, percent), "a bigint, b bigint")
    labels = connected(written(found, "confirmed"))

    named = nodes.join(labels, "node", "left")
    named = written(named.select("node", "id", F.coalesce("component", "node").alias("component")), "named")
    first = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(first, "component").select("node", "component_id")
