"""Profiling: row counts, schemas with measured NULLs, clock-value quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "num_rows") -> DataFrame:
    """The row count as a one-row table (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column`` as a one-row table."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark SQL type and NULL count.

    All NULL counts come from one aggregation pass; the per-column rows are
    unfolded from it, so the profile costs a single scan however wide the table.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def clock_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per HHMM clock column: all rows, NULLs, valid clocks, 2400 midnights and other invalid values."""
    parts = []
    for i, c in enumerate(columns):
        v = F.col(c)
        valid = (v >= 0) & (v <= 2359) & (F.pmod(v, F.lit(100)) < 60)
        parts += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(valid).alias(f"v{i}"),
            F.count_if(v == 2400).alias(f"m{i}"),
            F.count_if(v.isNotNull() & ~valid & (v != 2400)).alias(f"x{i}"),
        ]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *parts)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col("rows").alias("num_rows"), F.col(f"n{i}").alias("null_count"),
            F.col(f"v{i}").alias("valid_count"), F.col(f"m{i}").alias("midnight_2400_count"),
            F.col(f"x{i}").alias("invalid_count"),
        )
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows))


def lateness_buckets(df: DataFrame, event: str, reported: str, key: str,
                     bounds_minutes: Sequence[int], labels: Sequence[str]) -> DataFrame:
    """Per ``key``: records and how many reached the feed within each lateness bound.

    Lateness is ``reported - event`` in whole minutes (floored). A record falls
    in the first bucket whose bound it does not exceed; ``labels`` has one more
    entry than ``bounds_minutes`` for records later than the last bound, and one
    column ``early`` counts records reported before their event time. Records
    missing either time count in ``unknown``.
    """
    lateness = F.floor((F.unix_micros(F.col(reported)) - F.unix_micros(F.col(event))) / 60_000_000)
    counts = [F.count(F.lit(1)).alias("num_records"),
              F.count_if(lateness.isNull()).alias("unknown"),
              F.count_if(lateness < 0).alias("early")]
    lower = F.lit(0)
    for bound, label in zip(list(bounds_minutes) + [None], labels):
        cond = lateness >= lower
        if bound is not None:
            cond = cond & (lateness <= bound)
            lower = F.lit(bound + 1)
        counts.append(F.count_if(cond).alias(label))
    return df.groupBy(key).agg(*counts)


def case_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of a text column that differ only in case or surrounding blanks.

    One row per stored variant whose normalised form (trimmed, upper case) has
    more than one variant: normalised, variant, rows. One grouped aggregate
    over the table; the window then runs on its distinct variants only (one
    window partition holds the spellings of one code).
    """
    norm = F.upper(F.trim(F.col(column)))
    variants = df.where(F.col(column).isNotNull()).groupBy(norm.alias("normalized"), F.col(column).alias("variant")) \
        .agg(F.count(F.lit(1)).alias("num_rows"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return variants.withColumn("_n", spellings).where(F.col("_n") > 1).drop("_n")
