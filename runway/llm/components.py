"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from runway.llm.tables import written

#: Links that a task contracts at a time.
MOST_LINKS = 1 << 20


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links of every node with the smallest one that the links ``a, b`` lead to; none of a node with itself."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
        a, b = a[a != b], b[a != b]
    hung = np.flatnonzero(least != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[least[hung]])], ["a", "b"])


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        held.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
        n += len(batch)
        if n >= MOST_LINKS:
            yield _stars(*map(np.concatenate, zip(*held)))
            held, n = [], 0
    if held:
        yield _stars(*map(np.concatenate, zip(*held)))


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (both bigint, written or cheap to read).

    A component is named by its smallest node. In every step each task first turns
    the links that it reads into stars. Then the smaller neighbours of a node, and after
    that its larger ones, are hung under its smallest one, until only stars are left.
    The number of links never grows, the steps grow with the logarithm of the size, and each is
    written to the shared folder. Links of a node with itself add the node alone.
    """
    alone = links.where("a = b").select("a", "b")
    while True:
        near = links.mapInArrow(_contracted, "a bigint, b bigint").withColumn("least", F.min("b").over(Window.partitionBy("a")))
        near = near.selectExpr("if(b = least, a, b) AS a", "least AS b")
        both = near.selectExpr("stack(2, a, b, b, a) AS (a, b)").withColumn("least", F.min("b").over(Window.partitionBy("a")))
        seen = Observation()
        both = both.observe(seen, F.count_if(F.expr("least < a AND b <> least")).alias("unsettled"))
        links = written(both.where("b > a").selectExpr("b AS a", "least(a, least) AS b"), "links")
        if not seen.get["unsettled"]:
            break
    named = links.union(links.select("b", "b")).union(alone)
    return named.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
