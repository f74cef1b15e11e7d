"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The bound is the same for every text, so two fingerprints are samples of the two documents'
shingles that can be compared however unequal their lengths are. Resemblance and
containment can be estimated from them, and the fingerprint of a joined text is the union of
the fingerprints. The error shrinks with the length: a text of 400 words has about 100
hashes in its fingerprint, which gives similarities to within 0.05 or so. Of very short
texts few hashes are kept, or none.

A fingerprint is a string of 8-digit hexadecimal numbers, the kept hashes in ascending order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from runway.llm.tables import with_text_columns
from runway.llm.words import ALPHANUMERIC, hash_words, shingles

#: Share of all shingles that a fingerprint keeps.
FRACTION = 1 / 4
WIDTH = 5
_TOP = 0xFFFFFFFF


def text_sketches(texts: pa.Array) -> list[np.ndarray]:
    """The kept hashes of each text, distinct and ascending."""
    hashes, owner = shingles(hash_words(texts, ALPHANUMERIC), WIDTH, partial=True)
    hashes >>= np.uint64(32)
    kept = hashes < np.uint64(int(_TOP * FRACTION))
    key = np.unique((owner[kept].astype(np.uint64) << np.uint64(32)) | hashes[kept])
    bounds = np.searchsorted(key >> np.uint64(32), np.arange(len(texts) + 1))
    return np.split((key & np.uint64(_TOP)).astype(np.uint32), bounds[1:-1])


def as_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def _parsed(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u4")


def with_fingerprint(df: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text.

    Shingles are runs of five words without case and punctuation, and the shorter runs
    at the beginning. Null, empty and wordless texts have an empty fingerprint.
    The order of the rows within each partition is kept.
    """
    added = StructType().add(fingerprint_col, "string")
    return with_text_columns(df, text_col, added, lambda texts: [pa.array(map(as_text, text_sketches(texts)), pa.string())])


def resemblance_of(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts; 1 if neither has any hash to compare."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def containment_of(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second holds too; 0 if it has no hash to compare."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 0.0


def resemblance(a: str, b: str) -> F.Column:
    """Estimated Jaccard similarity from two columns of fingerprints."""
    return F.pandas_udf(lambda x, y: _series(resemblance_of, x, y), DoubleType())(a, b)


def containment(a: str, b: str) -> F.Column:
    """Estimated share of the first column's texts that the second column's hold too."""
    return F.pandas_udf(lambda x, y: _series(containment_of, x, y), DoubleType())(a, b)


def _series(compare, a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([compare(_parsed(x), _parsed(y)) for x, y in zip(a, b)], dtype="float64")


def merged(a: str, b: str) -> str:
    """The fingerprint of both texts' shingles together."""
    return as_text(np.union1d(_parsed(a), _parsed(b)))
