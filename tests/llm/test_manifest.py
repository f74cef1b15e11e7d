"""The manifest against a plain tree over all rows at once; rows are made up, odd ones included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from runway.llm.manifest import build_manifest, folded, proof_digest, row_digest


def digest(*values) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and what stands before and after each leaf's path at every level."""
    level, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, k in enumerate(at):
            first = k - k % 3
            paths[i].append(("".join(level[first:k]), "".join(level[k + 1 : first + 3])))
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
        at = [k // 3 for k in at]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_match_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "ä": 3, "b": 28, "c": 40, "a.b": 9}
    rows = [(100 * k + i, source, "é" * i if i % 5 else None) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "b", "no id"), (301, "b", "é"), (301, "b", "é")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, `the-text` string").repartition(5)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {source: sorted(((-1 if i is None else i), digest(*map(value, (i, t)))) for i, s, t in rows if s == source) for source in sizes}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([d for _, d in leaves[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    expected = sorted((s or "", d, trees[s][0], digest(*[b + a for b, a in path + above[names.index(s)]])) for s in names for (_, d), path in zip(leaves[s], trees[s][1]))

    built = build_manifest(df.withColumn("leaf", row_digest("doc_id", F.col("`the-text`"))), "source", ["doc_id"], levels=levels)
    assert built.root == root
    found = built.proofs().withColumns({"again": folded(F.col("leaf"), F.col("proof")), "beside": proof_digest(F.col("proof"))}).collect()
    assert {r.again for r in found} == {root}
    assert sorted((r.source or "", r.leaf, r.subroot, r.beside) for r in found) == expected


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, "s", "only")], "doc_id bigint, source string, proof string").withColumn("leaf", row_digest("doc_id"))
    only = build_manifest(rows, "source", ["doc_id"])
    found = only.proofs().first()
    assert found.leaf == found.subroot == only.root == digest("1:1") and found.proof == []
    none = build_manifest(rows.limit(0), "source", ["doc_id"])
    assert none.root is None and none.proofs().count() == 0
