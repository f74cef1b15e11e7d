"""SentencePiece encoding and decoding as a streaming Viterbi search.

The search goes through a text once. For each position it keeps the last piece of the
best segmentation that ends there, for as many positions as the longest piece has
characters, for no later piece can begin further back. Whenever all of these
survivors trace back to one boundary, the pieces before it are final, are handed out
and forgotten, so memory doesn't grow with the text.

What is "best" depends on the model. A unigram model wants the greatest sum of scores.
For a BPE model the best segmentation is the one that its merges produce; it is
found by the rule that a piece may follow another only if the merges leave the two
apart when applied to their joined text. Ids are those of the library in both cases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from runway.llm.id_cache import WordIds, gathered
from runway.llm.tables import with_text_columns
from runway.llm.words import byte_pairs, cut_between

SPACE = "▁"
#: Letters or other signs, with the spaces before them.
_SPANS = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[^\w{SPACE}]|[\d_¹²³])+)|{SPACE}+")
#: Longer spans are searched in a stream instead of being held whole.
LONGEST_KEPT = 48
#: Pairs of pieces that a worker remembers.
MOST_PAIRS = 1 << 19
#: Added to the lowest score of a unigram model for a character that no piece holds.
UNKNOWN_PENALTY = -10.0


class PieceModel:
    """The pieces of a SentencePiece model file, read from its bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        pieces = list(proto.pieces)
        self.unigram = proto.trainer_spec.model_type == 1
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type in (1, 4)}
        self.scores = {p.piece: p.score for p in pieces if p.type in (1, 4)}
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == 2)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(pieces) if p.type == 6}
        self.longest = max(map(len, self.ids))
        self.penalty = min(self.scores.values()) + UNKNOWN_PENALTY
        #: Whether all pieces lie within a span, so that every segmentation has boundaries between spans.
        self.parts = all(len(_SPANS.findall(p)) == 1 for p in self.ids)
        spelled = [b"" if p.type in (2, 3) else bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace(SPACE, " ").encode() for p in pieces]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.concatenate(([0], np.cumsum([len(b) for b in spelled])))
        #: Lengths of the pieces that end with the same four characters, longest first.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for size in sorted({len(p) for p in self.ids if len(p) > 3}):
            longer = {}
            for end in {p[-4:] for p in self.ids if len(p) == size}:
                found = (size, *self.lengths.get(end, (3, 2, 1)))
                self.lengths[end] = longer.setdefault(found, found)
        self.met: dict[int, bool] = {}
        self.span_ids = lru_cache(1 << 14)(self.encode)

    def apart(self, left: str, right: str) -> bool:
        """Whether the merges leave the two pieces apart; remembered by the pair's ids, which take little memory."""
        a, b = self.ids.get(left), self.ids.get(right)
        if a is None or b is None:
            return self._apart(left, right)
        found = self.met.get(a << 32 | b)
        return self._remembered(a << 32 | b, left, right) if found is None else found

    def _remembered(self, pair: int, left: str, right: str) -> bool:
        if len(self.met) >= MOST_PAIRS:
            self.met.clear()
        found = self.met[pair] = self._apart(left, right)
        return found

    def _apart(self, left: str, right: str) -> bool:
        get, none = self.scores.get, float("-inf")
        parts, border = list(left + right), len(left) - 1  # the pair that lies across the border
        scores = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while (best := max(scores)) > none:
            at = scores.index(best)
            if at == border:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = get(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = get(parts[at] + parts[at + 1], none)
        return len(parts) == 2

    def _short_ids(self, text: str) -> list[int] | None:
        """Ids of a short text for a BPE model, by the search of ``segments`` on ids; null if a sign is no piece."""
        get, met, lengths = self.ids.get, self.met.get, self.lengths.get
        last, begins = [0] * (len(text) + 1), [0] * (len(text) + 1)  # the last piece of what ends at each position
        for end in range(1, len(text) + 1):
            for size in lengths(text[end - 4 : end], (3, 2, 1)) if end > 3 else range(end, 0, -1):
                start = end - size
                if start < 0 or (piece := get(text[start:end])) is None:
                    continue
                if start:
                    pair = last[start] << 32 | piece
                    apart = met(pair)
                    if apart is None:
                        apart = self._remembered(pair, text[begins[start] : start], text[start:end])
                    if not apart:
                        continue
                last[end], begins[end] = piece, start
                break
            else:
                return None
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at = begins[at]
        return out[::-1]

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of the best segmentation, handed out as soon as they are final."""
        scores, longest, apart = self.scores, self.longest, self.apart
        begun = 0  # where the first piece begins that isn't final
        last, value = [""], [0.0]  # of the best segmentations that end at begun, begun + 1, ...
        for end in range(1, len(text) + 1):
            best = None
            for start in range(max(begun, end - longest), end):
                piece = text[start:end]
                if piece not in scores and end - start > 1:
                    continue
                if self.unigram:
                    total = value[start - begun] + scores.get(piece, self.penalty)
                    if best is None or total > best:
                        best, ends_with = total, piece
                elif not last[start - begun] or apart(last[start - begun], piece):
                    best, ends_with = 0.0, piece
                    break
            last.append(ends_with)
            value.append(best)
            if len(last) > 4 * longest or end == len(text):
                alive = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
                while len(alive) > 1:  # trace the furthest survivor back until all meet
                    furthest = max(alive)
                    alive.remove(furthest)
                    alive.add(furthest - len(last[furthest - begun]))
                final = at = alive.pop()
                pieces = []
                while at > begun:
                    pieces.append(last[at - begun])
                    at -= len(pieces[-1])
                yield from reversed(pieces)
                del last[: final - begun], value[: final - begun]
                begun = final

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which spaces are written as in the pieces."""
        if not self.unigram and len(text) <= LONGEST_KEPT and (found := self._short_ids(text)) is not None:
            return found
        out: list[int] = []
        for piece in self.segments(text):
            known = self.ids.get(piece)
            if known is not None:
                out.append(known)
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def word_ids(self, word: str) -> list[int]:
        """Ids of a text or, where no piece reaches over the end of a span, of one or more whole spans."""
        text = word.replace(" ", SPACE)
        if not self.parts:
            return self.encode(text)
        spans = _SPANS.findall(text)
        if len(spans) == 1:
            return self.encode(text)
        return list(chain.from_iterable(self.encode(s) if len(s) > LONGEST_KEPT else self.span_ids(s) for s in spans))

    def decoded(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each list of ids; list i is ``ids[bounds[i]:bounds[i + 1]]``."""
        data, ends = gathered(self.spelled, self.spelled_at, ids)
        ends = ends[bounds]
        if self.prefix:
            first = ends[:-1][np.diff(ends) > 0]
            first = first[data[first] == ord(" ")]
            data, ends = np.delete(data, first), ends - np.searchsorted(first, ends)
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _between_spans(a: int, b: int) -> bool:
    """Whether a span always ends between the two bytes; of characters beyond ASCII that isn't known."""
    if b == ord(" "):
        return a < 128 and a != b
    return a < 128 and b < 128 and a != ord(" ") and chr(a).isalpha() != chr(b).isalpha()


_loaded: dict[int, tuple[PieceModel, WordIds]] = {}


def _worker_model(model: bytes) -> tuple[PieceModel, WordIds]:
    """The model, parsed once per worker process."""
    if hash(model) not in _loaded:
        _loaded.clear()
        parsed = PieceModel(model)
        _loaded[hash(model)] = parsed, WordIds(lambda words: list(map(parsed.word_ids, words)))
    return _loaded[hash(model)]


def encoded(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None) -> DataFrame:
    """``df`` with the piece ids of each whole text, and, if asked for, the text decoded from them.

    Decoding gives the text back exactly, except that U+2581, the model's sign for a
    space, becomes a space. Null and empty texts have no ids and decode to an empty text.
    The driver reads ``model_file``; tasks get its bytes.
    """
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> list[pa.Array]:
        pieces, cache = _worker_model(model.value)
        cuts = byte_pairs(lambda a, b: pieces.parts and _between_spans(a, b))
        texts = pa.compute.fill_null(texts, "")
        if pieces.prefix:
            texts = pa.compute.if_else(pa.compute.equal(texts, ""), "", pa.compute.binary_join_element_wise(" ", texts, ""))
        ids, bounds = cache.ids_of(cut_between(texts, cuts))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return [lists, pieces.decoded(ids, bounds)] if decoded_col else [lists]

    added = StructType().add(ids_col, ArrayType(IntegerType()))
    return with_text_columns(df, text_col, added.add(decoded_col, "string") if decoded_col else added, encode)
