"""Texts are put together from the ids of words, each of which is encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from runway.llm import piece_encoding
from runway.llm.id_cache import WordIds
from runway.llm.words import NOT_SPACE, byte_pairs, cut_between, hash_words


def _recording(new: list[str], most: int = 1000) -> WordIds:
    """Ids are the code points of the words."""
    return WordIds(lambda words: new.extend(words) or [list(map(ord, word)) for word in words], most)


def test_signs_behind_words_are_encoded_once():
    new: list[str] = []
    texts = ["one, two. one. two,", None, "two", ".one é."]
    cuts = byte_pairs(lambda a, b: a < 128 and chr(a).isalpha() and chr(b) in ",.")
    ids, bounds = _recording(new).ids_of(hash_words(pa.array(texts), NOT_SPACE, fold_case=False, cuts=cuts))
    assert sorted(new) == [",", ".", ".one", "one", "two", "é."]
    assert ["".join(map(chr, ids[a:b])) for a, b in zip(bounds, bounds[1:])] == ["".join((text or "").split()) for text in texts]


def test_frequent_words_outlast_a_full_cache():
    new: list[str] = []
    cache = _recording(new, most=12)
    for text in ("often a1", "often a2", "often a3 a4", "often a1"):
        ids, _ = cache.ids_of(hash_words(pa.array([text]), NOT_SPACE, fold_case=False))
        assert "".join(map(chr, ids)) == text.replace(" ", "")
    assert new.count("often") == 1 and new.count("a1") == 2


def test_pieces_are_searched_once_for_a_word_and_the_signs_behind_it():
    new: list[str] = []
    texts = [" one, two. one. two,", " 3one  two\n", " ▁ one é, two"]
    cuts = byte_pairs(piece_encoding._between_spans)
    ids, bounds = _recording(new).ids_of(cut_between(pa.array(texts), cuts))
    assert sorted(new) == sorted([" one", ",", " two", ".", " 3", "one", "  two", "\n", " ▁ one", " é,"])
    assert ["".join(map(chr, ids[a:b])) for a, b in zip(bounds, bounds[1:])] == texts


def test_short_spans_have_the_ids_of_the_streaming_search():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = piece_encoding.PieceModel(file.read())
    rng = np.random.default_rng(3)
    letters = list("etaoinshrdlu▁") + ["th", "ing", "tion", "der", "ä"]
    for text in ("".join(rng.choice(letters, n)) for n in rng.integers(1, 20, 400)):
        assert model._short_ids(text) == [model.ids[piece] for piece in model.segments(text)]
    assert model._short_ids("a\U0001f9ff๛") is None
