"""Passages and lines that repeat across documents, found by hashing lines and sentences.

A unit is a line or, within a line, a stretch that begins after a full stop or at a
capitalised word, so a passage pasted into the middle of a sentence still begins a
unit of its own. Units are compared by their words alone, without case and
punctuation. A short unit says little by itself ("The end."), so it is hashed together
with its neighbours: each digest covers the fewest whole units, forwards or backwards,
that hold at least ``min_words`` words.

Footers, notices and other boilerplate repeat as single lines between changing
neighbours. So each whole line of ``min_line_words`` words or more has a digest of its
own too, and goes with its line break. Shorter lines ("The end.") repeat by chance.

Digests are grouped over all documents. The document with the smallest id keeps the
passage, and it goes from all others; the spans refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.spans import SPANS, code_points, without_spans
from runway.llm.tables import column, packed, unpacked, written
from runway.llm.words import ALPHANUMERIC, Words, byte_set, hash_words, mixed, powers, slices

MIN_WORDS = 25
MIN_LINE_WORDS = 3
_STOPS = byte_set(lambda b: chr(b) in "\n.!?")


def _unit_starts(words: Words) -> np.ndarray:
    """Indexes of the words that begin a unit."""
    data, starts = words.data, words.starts
    stops = np.zeros(len(data) + 1, np.int32)
    np.cumsum(_STOPS[data], out=stops[1:])
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    after_stop = np.concatenate(([True], stops[starts[1:]] > stops[words.ends[:-1]]))
    new_text = np.zeros(len(starts), bool)
    new_text[words.bounds[:-1][words.counts > 0]] = True
    return np.flatnonzero(capital | after_stop | new_text)


def _blocks(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word + 1 and text of every block of units to hash."""
    units = _unit_starts(words)
    of = np.searchsorted(words.bounds, units, "right") - 1
    begin, end = words.bounds[of], words.bounds[of + 1]
    edges = np.append(units, len(words.hashes))
    ahead = np.minimum(edges[np.minimum(np.searchsorted(edges, units + min_words), len(units))], end)
    unit_end = edges[1:]
    behind = units[np.maximum(np.searchsorted(units, unit_end - min_words, "right") - 1, 0)]
    forwards, backwards = ahead - units >= min_words, (behind >= begin) & (unit_end - behind >= min_words)
    both = np.concatenate((np.stack((units, ahead, of))[:, forwards], np.stack((behind, unit_end, of))[:, backwards]), axis=1)
    key = np.unique(both[0] * (len(words.hashes) + 1) + both[1], return_index=True)[1]
    return tuple(both[:, key])


def _lines(words: Words, min_line_words: int, min_words: int) -> tuple[np.ndarray, ...]:
    """First word, last word + 1, text, first byte and last byte + 1 of whole lines.

    Lines of ``min_words`` words are left out, since blocks cover them.
    """
    breaks = np.flatnonzero(words.data == 10)
    before = np.searchsorted(breaks, words.starts)
    owner = words.owners()
    new = np.concatenate(([True], (before[1:] != before[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))
    kept = (last - first >= min_line_words) & (last - first < min_words)
    first, last = first[kept], last[kept]
    of, line = owner[first], before[first]
    after = np.concatenate(([0], breaks + 1, [len(words.data)]))
    return first, last, of, np.maximum(after[line], words.offsets[of]), np.minimum(after[line + 1], words.offsets[of + 1])


def _digests(words: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    up, down = powers(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * up[:-1], out=sums[1:])
    return mixed((sums[last] - sums[first]) * down[first]).view(np.int64)


def _digest_table(docs: DataFrame, min_words: int, min_line_words: int) -> DataFrame:
    """``digest, id, version, start, end, again_from`` of every block and line of every document.

    ``again_from`` is set for later occurrences in the same document: what lies
    from there to ``end`` repeats, the part before still belongs to the first one.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words = hash_words(batch.column("text"), ALPHANUMERIC)
                if not len(words.hashes):
                    continue
                first, last, of = _blocks(words, min_words)
                after = np.append(words.starts, len(words.data))
                ends = np.where(last < words.bounds[of + 1], after[last], words.offsets[of + 1])
                lines = _lines(words, min_line_words, min_words)
                first, last, of, starts, ends = map(np.concatenate, zip((first, last, of, after[first], ends), lines))
                digest = _digests(words, first, last)
                order = np.lexsort((first, digest, of))
                first, last, of, starts, ends, digest = (x[order] for x in (first, last, of, starts, ends, digest))
                new = np.concatenate(([True], (digest[1:] != digest[:-1]) | (of[1:] != of[:-1])))[: len(first)]
                original = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                over = last[original] > first  # the repeat begins within the first occurrence
                again = np.where(over, np.minimum(after[np.minimum(last[original], last)], ends), starts)
                start, end, again = (code_points(words.data, words.offsets, x, of) for x in (starts, ends, again))
                at = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest), batch.column("id").take(at), batch.column("version").take(at), pa.array(start), pa.array(end), pa.array(again, mask=new)],
                    ["digest", "id", "version", "start", "end", "again_from"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(blocks, f"digest bigint, id {kind}, version bigint, start bigint, end bigint, again_from bigint")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``id, version, removed`` of the documents that lose something.

    ``removed`` lists spans of code points of the original text; ``version`` is
    xxhash64 of the text, which tells apart different texts under one id.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    table = _digest_table(texts, min_words, min_line_words)
    shared = table.where("again_from is null").groupBy("digest").agg(F.min("id").alias("keeper"), F.max("id").alias("other")).where("keeper < other")
    # Written first, so that Spark knows its size: it broadcasts a small table and else may split a digest that very many documents share.
    across = table.join(written(shared.select("digest", "keeper"), "digests"), "digest").where("id > keeper").select("id", "version", "start", "end")
    within = table.where("again_from < end").select("id", "version", F.col("again_from").alias("start"), "end")
    spans = across.union(within)
    return spans.groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).cast(SPANS).alias("removed"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``docs`` without the passages and lines that a document with a smaller id, or the same text further up, holds too.

    Adds (or replaces) ``removed``, the spans taken out, in code points of the original text
    (null where nothing went). Null and empty texts and rows without an id stay as
    they are; repeated rows with the same id and text count as one document and get
    the same result each. The number of rows does not change.
    """
    spans = repeated_spans(docs, id_col, text_col, min_words, min_line_words)
    names = [c for c in docs.columns if c != "removed"]
    rows = docs.select(packed(docs, names), column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("version"))
    found = rows.join(spans, ["id", "version"], "left").select(*unpacked(names), "removed")
    return without_spans(found, text_col, "removed")
