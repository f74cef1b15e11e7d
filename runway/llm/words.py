"""Word and shingle hashes of whole Arrow batches, computed on their UTF-8 bytes.

Texts are never turned into Python strings: a table of 256 entries says which
bytes belong to words, and prefix sums of a polynomial give the 64-bit hash of
every word (and of runs of words) with a few array operations. A-Z count as a-z unless asked otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the scratch memory (about 40 bytes per byte of text).
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_PRIME, _PRIME_BASES = (1 << 31) - 1, (1_203_915_697, 694_847_539)
_prime_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_set(pattern) -> np.ndarray:
    """The 256-entry table of the bytes for which ``pattern(byte)`` holds."""
    return np.array([bool(pattern(b)) for b in range(256)])


#: Letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = byte_set(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
#: Everything but ASCII white space.
NOT_SPACE = byte_set(lambda b: b != 32 and not 9 <= b <= 13)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mixed(np.arange(256, dtype=np.uint64) + np.uint64(0x1234567))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of a batch of texts. Those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray  # one 64-bit hash per word
    starts: np.ndarray  # byte offsets in ``data``
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # the UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in ``data``
    prefixes: dict[int, np.ndarray]  # hashes of the first k bytes of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each (one more at the end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Hashes of the words from ``starts`` to ``ends``, and of their first bytes."""
    hashes = np.empty(len(starts), np.uint64)
    heads = {k: np.empty(len(starts), np.uint64) for k in prefixes}
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + CHUNK_BYTES, "right")))
        size = int(ends[j - 1] - lo)
        up, down = powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[lo : lo + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        hashes[i:j] = mixed((sums[e] - sums[s]) * down[s])
        for k, out in heads.items():
            out[i:j] = mixed((sums[np.minimum(e, s + k)] - sums[s]) * down[s])
        i = j
    return hashes, heads


def _prime_powers(base: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < n:
        powers = np.concatenate((powers, powers * pow(base, len(powers), _PRIME) % _PRIME))
    return powers[:n]


def _exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words that stand for the words themselves: two of them, modulo a prime, in one.

    Sums modulo a power of two are faster, but are the same for some long regular words.
    Their tables of powers stay in memory, so fewer bytes are taken at a time.
    """
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + CHUNK_BYTES // 4, "right")))
        part = data[lo : ends[j - 1]].astype(np.int64) + 1
        s, e = starts[i:j] - lo, ends[i:j] - lo
        for base in _PRIME_BASES:
            if base not in _prime_tables or len(_prime_tables[base][0]) <= len(part):
                _prime_tables[base] = tuple(_prime_powers(b, len(part) + len(part) // 4 + 1) for b in (base, pow(base, -1, _PRIME)))
            up, down = _prime_tables[base]
            sums = np.zeros(len(part) + 1, np.int64)
            np.cumsum(part * up[: len(part)] % _PRIME, out=sums[1:])
            out[i:j] = out[i:j] << np.uint64(31) | ((sums[e] - sums[s]) % _PRIME * down[s] % _PRIME).astype(np.uint64)
        i = j
    return mixed(out)


def byte_pairs(pattern) -> np.ndarray:
    """The table of the pairs of neighbouring bytes for which ``pattern(first, second)`` holds."""
    return np.array([bool(pattern(a, b)) for a in range(256) for b in range(256)])


def _between(data: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For every byte but the first, whether it and the one before it are among ``pairs``."""
    return pairs[data[:-1].astype(np.uint16) << 8 | data[1:]]


def hash_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, prefixes: tuple[int, ...] = (), fold_case: bool = True, cuts: np.ndarray | None = None) -> Words:
    """Finds and hashes the words (longest runs of ``word_bytes``) of every text.

    Words are also cut between the pairs of bytes ``cuts``. Where case counts, the hashes are safe to stand for the words; prefixes aren't hashed then.
    """
    data, offsets = utf8(texts)
    inside = word_bytes[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    begun = offsets[:-1][offsets[:-1] < len(data)]
    before[begun] = False
    if cuts is not None and len(data):
        cut = _between(data, cuts)
        before[1:] &= ~cut
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    after[begun[begun > 0] - 1] = False
    if cuts is not None and len(data):
        after[:-1] &= ~cut
    ends = np.flatnonzero(inside & ~after) + 1
    del inside, before, after
    if fold_case:
        hashes, heads = _hashed(data, starts, ends, _FOLDED_VALUE, prefixes)
    else:
        hashes, heads = _exact_hashes(data, starts, ends), {}
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets, heads)


def cut_between(texts: pa.Array, cuts: np.ndarray) -> Words:
    """Every text cut between the pairs of bytes ``cuts``, with nothing left out; case counts."""
    data, offsets = utf8(texts)
    cut = np.zeros(len(data), bool)
    cut[1:] = _between(data, cuts)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts, len(data))[1:]
    return Words(_exact_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets, {})


def shingles(words: Words, width: int, partial: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text each belongs to.

    A text with fewer words (but not none) has its whole sequence as its one
    shingle. With ``partial``, the shorter runs at the beginning of each text
    count too, so that there are as many shingles as words.
    """
    owner = words.owners()
    at = np.arange(len(owner)) - words.bounds[owner]
    total = words.hashes.copy()
    for k in range(1, width):
        total[k:] += np.where(at[k:] >= k, words.hashes[:-k] * powers(width)[0][k], np.uint64(0))
    total = mixed(total)
    if partial:
        return total, owner
    full = (at >= width - 1) | (at == words.counts[owner] - 1) & (words.counts[owner] < width)
    return total[full], owner[full]


def distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, reduced to 48 bits and sorted, and their owners.

    Takes up to 65,536 texts. Two of a text's n shingles coincide with a
    probability of about n * n / 2**49.
    """
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    if len(key):
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return key & np.uint64((1 << 48) - 1), (key >> np.uint64(48)).astype(np.int64)


def slices(batch: pa.RecordBatch, text: str, most: int = 1 << 20, rows: int = 65536):
    """The batch in slices of up to ``most`` bytes of text (or one row), to bound memory."""
    _, offsets = utf8(batch.column(text))
    i = 0
    while i < batch.num_rows:
        j = min(max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1), i + rows, batch.num_rows)
        yield batch.slice(i, j - i)
        i = j
