"""Benchmark passages in training texts, found with an FM-index per training shard.

The word sequence of each shard of documents gets a suffix array, its
Burrows-Wheeler transform as a wavelet matrix, and every eighth suffix position.
All benchmark phrases are then searched backwards at once, their occurrences
located by walking to the next sampled position, and merged into removal spans.

Words that no phrase holds can't be inside an occurrence, so each shard indexes
only the stretches of benchmark words that are long enough for the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runway.llm.spans import SPANS, code_points, cut_out, span_lists
from runway.llm.tables import column
from runway.llm.words import ALPHANUMERIC, hash_words, slices

#: Every suffix position divisible by this is stored.
SAMPLE = 8
#: Characters of benchmark text held in memory at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000


class FMIndex:
    """Full-text index over symbols from 1 up; 0 separates stretches of text."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        self.n = n = len(text)
        order = _suffix_array(text)
        before = text[order - 1]
        before[order == 0] = 0
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))))
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.positions = sampled, order[sampled]
        self.sample_rank = np.cumsum(sampled) - 1
        self.levels = []
        for bit in range(int(n_symbols).bit_length() - 1, -1, -1):
            one = (before >> bit & 1).astype(bool)
            ones = np.zeros(n + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, n - int(ones[-1])))
            before = np.concatenate((before[~one], before[one]))
        self.base = self._down(np.arange(n_symbols + 1), np.zeros(n_symbols + 1, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            at = np.where(symbols >> bit & 1, zeros + ones[at], at - ones[at])
        return at

    def extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes that begin with ``symbols`` and go on as the row ``at`` would stand."""
        return self.first[symbols] + self._down(symbols, at) - self.base[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``phrase index, position`` of every occurrence of phrases of one length (one a row)."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for column in phrases.T[::-1]:
            low, high = self.extend(column[which], low), self.extend(column[which], high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(which, sizes), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        steps, at = np.zeros(len(rows), np.int64), rows.copy()
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            symbols, i = np.zeros(len(walking), np.int64), at[walking]
            for bit, ones, zeros in self.levels:
                one = ones[i + 1] > ones[i]
                symbols |= one.astype(np.int64) << bit
                i = np.where(one, zeros + ones[i], i - ones[i])
            at[walking] = self.first[symbols] + i - self.base[symbols]
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return self.positions[self.sample_rank[at]] + steps


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """By prefix doubling. Each separator is a symbol of its own, so no comparison passes one."""
    n, gaps = len(text), text == 0
    rank = text.astype(np.int64) + int(gaps.sum())
    rank[gaps] = np.arange(gaps.sum())
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step or None] = rank[step:] + 1 if step < n else 0
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


@dataclass
class Phrases:
    """A block of benchmark items as phrases: the distinct windows and the items that hold each."""

    vocabulary: np.ndarray  # sorted word hashes
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # symbols, bounds, items; one for each length
    items: pa.Array


def phrases_of(items: pa.Array, texts: pa.Array, width: int) -> Phrases:
    """All windows of ``width`` words of each item; an item of fewer words, but not none, is one window."""
    words = hash_words(texts, ALPHANUMERIC)
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    owner, counts = words.owners(), words.counts
    groups = []
    for size in np.unique(np.minimum(counts[counts > 0], width)).tolist():
        fits = (counts[owner] >= width) if size == width else counts[owner] == size
        starts = np.flatnonzero(fits & (np.arange(len(owner)) + size <= words.bounds[1:][owner]))
        windows, which = np.unique(symbols[starts[:, None] + np.arange(size)] + 1, axis=0, return_inverse=True)
        pairs = np.unique(np.stack((which.ravel(), owner[starts])), axis=1)
        groups.append((windows, np.searchsorted(pairs[0], np.arange(len(windows) + 1)), pairs[1]))
    return Phrases(vocabulary, groups, items)


def _occurrences(words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every phrase occurrence, and the text and item of each match."""
    none = np.zeros(0, np.int64)
    if not phrases.groups or not len(words.hashes):
        return none, none, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
    owner = words.owners()
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | ((symbols[1:] == 0) != (symbols[:-1] == 0))))
    stretch = np.cumsum(new) - 1
    long = np.bincount(stretch) >= min(len(g[0][0]) for g in phrases.groups)
    kept = np.flatnonzero((symbols > 0) & long[stretch])
    if not len(kept):
        return none, none, none, none
    breaks = np.flatnonzero(stretch[kept][1:] != stretch[kept][:-1]) + 1
    index = FMIndex(np.concatenate((np.insert(symbols[kept], breaks, 0), [0])), len(phrases.vocabulary))
    place = np.concatenate((np.insert(kept, breaks, -1), [-1]))
    starts, sizes, texts, items = [none], [none], [none], [none]
    for windows, bounds, holders in phrases.groups:
        which, position = index.search(windows)
        first = place[position]
        starts.append(first)
        sizes.append(np.full(len(first), windows.shape[1]))
        if len(first):
            text, window = np.unique(np.stack((owner[first], which)), axis=1)
            n = bounds[window + 1] - bounds[window]
            texts.append(np.repeat(text, n))
            items.append(holders[np.repeat(bounds[window] - np.cumsum(n) + n, n) + np.arange(n.sum())])
    return tuple(map(np.concatenate, (starts, sizes, texts, items)))


def _pass(docs: DataFrame, phrases: Phrases, item_type: str, cut: bool) -> DataFrame:
    """Adds what one block of phrases hits to what earlier blocks have hit; with ``cut``, texts lose all of it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = hash_words(batch.column("text"), ALPHANUMERIC)
                starts, sizes, texts, items = _occurrences(words, phrases)
                n = len(words.hashes)
                depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1)
                hit = np.cumsum(depth)[:n] > 0
                earlier = batch.column("hits")
                for i in np.flatnonzero(pa.compute.list_value_length(earlier).to_numpy(zero_copy_only=False) > 0):
                    for span in earlier[i].as_py():
                        hit[words.bounds[i] + span["start"] : words.bounds[i] + span["end"]] = True
                owner = words.owners()
                edge = np.concatenate(([True], (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1]))) if n else hit
                first = np.flatnonzero(edge & hit)
                last = np.flatnonzero(np.concatenate((edge[1:], [True])) & hit) if n else first
                of = owner[first]
                hits = span_lists(first - words.bounds[of], last + 1 - words.bounds[of], of, len(batch))
                if len(first):
                    spans = span_lists(
                        code_points(words.data, words.offsets, words.starts[first], of), code_points(words.data, words.offsets, words.ends[last], of), of, len(batch)
                    )
                else:
                    spans = hits
                pairs = np.unique(np.stack((texts, items)), axis=1) if len(texts) else np.zeros((2, 0), np.int64)
                found = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pairs[0], np.arange(len(batch) + 1)), pa.int32()), phrases.items.take(pa.array(pairs[1]))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), cut_out(batch.column("text"), spans) if cut else batch.column("text"), pa.array(words.counts, pa.int64()), hits, spans, batch.column("item_ids"), found],
                    ["row", "text", "n_words", "hits", "spans", "item_ids", "found"],
                )

    added = f"text string, n_words bigint, hits {SPANS}, spans {SPANS}, item_ids array<{item_type}>, found array<{item_type}>"
    schema = StructType([docs.schema["row"], *StructType.fromDDL(added).fields])
    return docs.mapInArrow(scan, schema).withColumn("item_ids", F.array_union("item_ids", "found")).drop("found")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    block_chars: int = BLOCK_CHARS,
    cut: bool = False,
) -> DataFrame:
    """Every row of ``docs`` in the column ``row``, with what it shares with the benchmark.

    ``n_words``; ``n_hit``, the words inside any occurrence; ``item_ids``, the items
    with an occurring window; ``spans``, the merged occurrences as ranges of code
    points. With ``cut``, ``text`` comes without them. Null and empty texts have no words; an empty benchmark hits nothing.
    The documents are not shuffled.
    """
    texts = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    item_type = texts.schema["item"].dataType.simpleString()
    blocks = 1 + int(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    row = F.struct(*[column(c) for c in docs.columns if c != text_col])
    out = docs.select(
        row.alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(SPANS).alias("hits"), F.array().cast(SPANS).alias("spans"), F.array().cast(f"array<{item_type}>").alias("item_ids"),
    )
    for block in range(blocks):
        table = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        items, held = (table.column(c).combine_chunks() for c in ("item", "text"))
        out = _pass(out, phrases_of(items, held, width), item_type, cut and block == blocks - 1)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return out.select("row", "text", "n_words", n_hit.alias("n_hit"), "item_ids", "spans")
