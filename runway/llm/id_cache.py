"""Token ids of whole texts put together from the ids of their words.

Where a tokenizer treats the words of a text independently of each other, each distinct
word is encoded once per worker and the ids of a text are gathered with array operations.
Words are known by their hashes and become strings only when they are new.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from runway.llm.words import Words

#: Ids kept by a worker; when there are more, it forgets the words that it met in one batch only.
MOST_IDS = 4_000_000
#: New words encoded at a time; bounds what a tokenizer's own result objects take.
NEW_WORDS = 2_048


def gathered(ids: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``at`` of ``ids`` (list i is ``bounds[i]:bounds[i + 1]``) in a row, and where each begins."""
    sizes = bounds[at + 1] - bounds[at]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids[np.repeat(bounds[at] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class WordIds:
    """``encode`` turns a list of new words into one list of ids for each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = MOST_IDS):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)

    def forget_rare(self) -> None:
        """Keeps the words that were met again since the last time, unless they alone take more than half of the room."""
        kept = self.again[self.places]
        known, places = self.known[kept], self.places[kept]
        if (self.bounds[places + 1] - self.bounds[places]).sum() > self.most // 2:
            return self.forget()
        self.ids, self.bounds = gathered(self.ids, self.bounds, places)
        self.known, self.places, self.again = known, np.arange(len(known)), np.zeros(len(known), bool)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids, and all ids."""
        found = self.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin (one more at the end)."""
        if len(self.ids) > self.most:
            self.forget_rare()
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        self.again[self.places[at[~new]]] = True
        if new.any():
            data = words.data.tobytes()
            strings = [data[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            sizes, ids = map(np.concatenate, zip(*(self._encoded(strings[i : i + NEW_WORDS]) for i in range(0, len(strings), NEW_WORDS))))
            self.known = np.insert(self.known, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], len(self.bounds) - 1 + np.arange(len(sizes)))
            self.again = np.append(self.again, np.zeros(len(sizes), bool))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, ids))
        ids, ends = gathered(self.ids, self.bounds, self.places[np.searchsorted(self.known, hashes)][which])
        return ids, ends[words.bounds]
