"""The trie against one built from whole texts; all turns are made up here, odd rows included."""

from __future__ import annotations

import hashlib
import random

import pytest

from runway.llm import ordering
from runway.llm.conversation_trie import PRIME, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, `a-value` string"


def plain_trie(stored: dict[int, list], recipes: dict[int, tuple]) -> set[tuple]:
    rebuilt = {c: stored.get(b, [])[:h] + stored.get(c, [])[h:] for c, (b, h) in recipes.items()}
    members: dict[tuple, list[int]] = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), sum(map(leaf, below)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("run", [ordering.RUN, 2])
def test_trie_matches_whole_texts(spark, monkeypatch, run):
    monkeypatch.setattr(ordering, "RUN", run)
    rng = random.Random(4)
    stored = {c: [(rng.choice(["user", "assistant"]), rng.choice(["é", "b", "", "cc\n"])) for _ in range(rng.randint(1, 7))] for c in range(-20, 60) if c % 7}
    rows = [(c, i or None, role, text or None, 0, "") for c, turns in stored.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", 0, "")]
    recipes = {c: (c - c % 5, rng.randint(0, 9)) for c in [*stored, 1000]}
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    given = spark.createDataFrame([(c, b, h) for c, (b, h) in recipes.items()], "conv bigint, base bigint, head int")
    assert {tuple(r)[:8] for r in prefix_trie(turns, given).collect()} == plain_trie(stored, recipes)


def test_conversations_as_they_are(spark):
    stored = {1: [("u", "a"), ("a", "b")], 2: [("u", "a"), ("a", "c")], 9: [("u", "a")]}
    turns = spark.createDataFrame([(c, i, *t, 0, "") for c, ts in stored.items() for i, t in enumerate(ts)], SCHEMA)
    found = prefix_trie(turns).collect()
    assert {tuple(r)[:8] for r in found} == plain_trie(stored, {c: (0, 0) for c in stored})
    assert {(r.conv_id, r.depth): (r.turn_of, r.turn_place) for r in found} == {(1, 0): (None, None), (1, 1): (1, 0), (1, 2): (1, 1), (2, 2): (2, 1)}
    assert prefix_trie(turns.limit(0)).count() == 0


def test_equal_fingerprints_are_not_believed(spark):
    """With base 0 only the first turn counts, so different beginnings look alike until another base is taken."""
    stored = {1: [("u", "a"), ("a", "b")], 2: [("u", "a"), ("a", "c")]}
    turns = spark.createDataFrame([(c, i, *t, 0, "") for c, ts in stored.items() for i, t in enumerate(ts)], SCHEMA)
    assert {tuple(r)[:8] for r in prefix_trie(turns, base=PRIME).collect()} == plain_trie(stored, {c: (0, 0) for c in stored})
