"""Reproducible per-row random numbers.

``keyed_uniform`` hashes a purpose, a seed and a row key into [0, 1). The value
depends only on the row, never on partitioning, task order or retries, so a
sample or split drawn with it is the same however the table is laid out and
survives lost executors. Repeated deliveries of one record share its key and
therefore always land on the same side of a split, which keeps copies of a
record from leaking between training and test data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.flight import ColumnOrName, as_col

_MANTISSA_BITS = 53


def _bits(key: ColumnOrName | Sequence[ColumnOrName], seed: int | Column, purpose: str) -> Column:
    keys = [as_col(k) for k in (key if isinstance(key, (list, tuple)) else [key])]
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("bigint")
    return F.shiftrightunsigned(F.xxhash64(F.lit(purpose), seed_c, *keys), 64 - _MANTISSA_BITS)


def keyed_below_sql(key: str | Sequence[str], seed: int, purpose: str, p: float) -> str:
    """SQL text of ``keyed_below`` for key columns given by name."""
    keys = ", ".join(f"`{k}`" for k in ([key] if isinstance(key, str) else key))
    threshold = math.ceil(float(p) * (1 << _MANTISSA_BITS))
    purpose_sql = purpose.replace("'", "''")
    return (f"(shiftrightunsigned(xxhash64('{purpose_sql}', CAST({int(seed)} AS BIGINT), {keys}), "
            f"{64 - _MANTISSA_BITS}) < CAST({threshold} AS BIGINT))")


def keyed_below(key: ColumnOrName | Sequence[ColumnOrName], seed: int, purpose: str, p: float) -> Column:
    """``keyed_uniform(key, seed, purpose) < p``, compared on the integer hash bits.

    The same rows as the double comparison (u is the 53-bit integer m / 2^53,
    exactly, so u < p exactly when m < ceil(p * 2^53)), with less generated code
    per draw, which matters when one pass draws for many seeds.
    """
    names = [key] if isinstance(key, str) else list(key)
    if all(isinstance(k, str) for k in names):
        return F.expr(keyed_below_sql(names, seed, purpose, p))
    threshold = math.ceil(float(p) * (1 << _MANTISSA_BITS))
    return _bits(key, seed, purpose) < F.lit(threshold).cast("bigint")


def keyed_uniform(key: ColumnOrName | Sequence[ColumnOrName], seed: int | Column, purpose: str) -> Column:
    """A uniform double in [0, 1) from ``xxhash64(purpose, seed, key...)``.

    ``purpose`` keeps independent draws apart (a sample and a split drawn with
    the same seed do not select the same rows).
    """
    return _bits(key, seed, purpose).cast("double") / float(1 << _MANTISSA_BITS)
