"""Naming tables for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bind_view(df: DataFrame, name: str) -> DataFrame:
    """Bind ``name`` to ``df`` for SQL in the session, replacing any earlier binding.

    Returns the table read back through the name, so callers use exactly what
    SQL sees.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
