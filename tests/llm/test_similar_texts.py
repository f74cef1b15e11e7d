"""Both operators that find similar texts against a comparison of all pairs; texts are made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from runway.llm import set_links
from runway.llm.near_duplicates import near_duplicates
from runway.llm.ngram_join import similar_documents
from runway.llm.words import NOT_SPACE


def made_up(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def texts_with_copies() -> list[str | None]:
    rng = random.Random(11)
    shared = made_up(rng, 60)  # a passage that unlike texts have in common
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "É é", "x" * 3000]
    for length, copies in ((300, 40), (40, 12), (12, 8), (3000, 3)):
        base = made_up(rng, length)
        for _ in range(copies):
            copy = list(base)
            for at in rng.sample(range(length), rng.randint(0, max(1, length // 40))):
                copy[at] = rng.choice(["", "changed", "Other"])
            texts.append(" ".join(copy[: rng.choice([length, length, int(length * 0.85)])]))
    texts += [" ".join(made_up(rng, 20) + shared + made_up(rng, 5)) for _ in range(30)]
    texts += [texts[12], (texts[12] or "").upper() + "\n"]
    rng.shuffle(texts)
    return texts


def compared(texts: list[str | None], width: int) -> dict[int, tuple[int, int]]:
    """Size of the set and smallest linked id for each text."""
    sets = []
    for text in texts:
        w = [x for x in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    first = list(range(len(texts)))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in texts:
        before = list(first)
        for i, j in pairs:
            first[i] = min(first[i], first[j])
        if first == before:
            break
    return {i: (len(s), first[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("find, width", [(similar_documents, 5), (similar_documents, 1), (near_duplicates, 2), (near_duplicates, 5)])
def test_classes_match_all_pairs(spark, find, width):
    texts = texts_with_copies()
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, node int, `a-key` int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find(docs, width=width, word_bytes=NOT_SPACE).collect()}
    assert found == compared(texts, width)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (3, "A b  c"), (None, "only here"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for find in (similar_documents, near_duplicates):
        got = [(r.doc_id, r.component_id) for r in find(docs, word_bytes=NOT_SPACE).collect()]
        assert sorted(got, key=str) == sorted([(None, 3), (7, 3), (7, 3), (3, 3), (None, None), (5, 5)], key=str)
        assert find(docs.limit(0)).count() == 0


def test_visits_connect_what_close_pairs_connect():
    rng = np.random.default_rng(3)
    key = np.sort(rng.integers(0, 30, 300))
    value = rng.integers(0, 60, 300)
    close = lambda a, b: np.abs(value[a] - value[b]) <= 2
    a, b = set_links._visited(key, close)
    assert (key[a] == key[b]).all() and close(a, b).all() and len(a) < len(key)
    label, expected = np.arange(300), np.arange(300)
    every = [(i, j) for i in range(300) for j in range(i) if key[i] == key[j] and abs(value[i] - value[j]) <= 2]
    for links, of in ((list(zip(a, b)), label), (every, expected)):
        for _ in range(60):
            for i, j in links:
                of[i] = of[j] = min(of[i], of[j])
    assert (label == expected).all()
