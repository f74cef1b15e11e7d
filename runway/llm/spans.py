"""Removal spans: half-open ranges of code points in the original text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runway.llm.tables import column, packed, unpacked

SPANS = "array<struct<start:bigint,end:bigint>>"


def code_points(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Byte positions ``at`` as code points counted from the beginning of the owning text."""
    begun = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begun[1:])
    return begun[at] - begun[offsets[owner]]


def span_lists(starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """One list of spans for each of ``n`` texts; the spans come sorted by text."""
    bounds = np.searchsorted(owner, np.arange(n + 1))
    both = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), both)


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without their spans."""
    hit = [i for i, n in enumerate(pa.compute.list_value_length(spans).to_pylist()) if n]
    if not hit:
        return texts
    left = list(map(_left, texts.take(pa.array(hit)).to_pylist(), spans.take(pa.array(hit)).to_pylist()))
    mask = np.zeros(len(texts), bool)
    mask[hit] = True
    return pa.compute.replace_with_mask(texts, pa.array(mask), pa.array(left, texts.type))


def without_spans(docs: DataFrame, text_col: str, spans_col: str) -> DataFrame:
    """``docs`` with the spans cut out of the text; rows without spans (or null) stay as they are.

    Spans may overlap and come in any order. A text keeps its type and the table its columns.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), cut_out(batch.column("text"), batch.column("spans"))], ["row", "text"])

    names = [c for c in docs.columns if c != text_col]
    rows = docs.select(packed(docs, names), column(text_col).alias("text"), column(spans_col).cast(SPANS).alias("spans"))
    found = dict(zip([*names, text_col], [*unpacked(names), F.col("text").alias(text_col)]))
    return rows.mapInArrow(cut, StructType(rows.schema.fields[:2])).select(*[found[c] for c in docs.columns])


def _left(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    return "".join(kept) + text[at:]
