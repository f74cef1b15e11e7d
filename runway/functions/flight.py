"""Per-row flight attributes as column expressions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_time(arr_delay: ColumnOrName = "arr_delay", threshold: int = 0) -> Column:
    """True when the arrival delay is at most ``threshold`` minutes; NULL stays NULL."""
    return as_col(arr_delay) <= F.lit(threshold)


def flight_code(carrier: ColumnOrName = "carrier", flight: ColumnOrName = "flight") -> Column:
    """Carrier as stored followed by the decimal flight number ('QA' and 15 give 'QA15').

    NULL when either part is NULL (Spark's ``concat`` semantics).
    """
    return F.concat(as_col(carrier), as_col(flight).cast("string"))
