"""Literals and small tables built from values on the Spark driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_literal(value) -> str:
    """A Python value as Spark SQL literal text (booleans, numbers, strings)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_table(spark: SparkSession, columns: Sequence[tuple[str, str]], rows: Sequence[Sequence]) -> DataFrame:
    """A small table of parameters or results given on the Spark driver, built from literals.

    ``columns`` lists (name, Spark SQL type) pairs. The plan is a one-row
    range unfolded with ``inline``, so it stays in the JVM (no Python RDD).
    """
    if not rows:
        empty = spark.range(0)
        return empty.select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
