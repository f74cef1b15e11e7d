"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; the rank divided by
the size of the source places every row on a line from 0 to 1, where the sources
interleave in proportion. Cutting the line into equal pieces gives shards that differ
by one row at most and match the mixture to within a row or so of each source.

Ranks over a whole source, or over all rows, are built from blocks: rows are numbered
within small blocks of the line, and running totals of the block sizes are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together, on average.
BLOCK_ROWS = 20_000


def _ranked(rows: DataFrame, within: list[str], place: str, order: list[str], blocks: int, rank: str) -> DataFrame:
    """Numbers the rows from 0 by ``place`` (from 0 to 1) and ``order`` within each group of ``within``."""
    rows = rows.withColumn("_block", F.floor(F.col(place) * blocks))
    sizes = rows.groupBy(*within, "_block").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    number = F.row_number().over(Window.partitionBy(*within, "_block").orderBy(place, *order))
    return rows.withColumn(rank, number - 1).join(sizes, [*within, "_block"]).withColumn(rank, F.col(rank) + F.col("_before")).drop("_block", "_before")


def interleaved_shards(df: DataFrame, shards: int, source_col: str, key_cols: list[str], seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the gapless position in the shard.

    ``key_cols`` tell rows apart: the same keys and seed give the same shards under any
    partitioning. Rows with equal keys are interchangeable. Null is a source like any
    other. With fewer rows than shards, some shards stay empty. Select narrow rows first:
    all columns are shuffled.
    """
    total = df.count()
    blocks = 1 + total // BLOCK_ROWS
    rows = df.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")))
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *key_cols))
    rows = rows.withColumn("_place", F.shiftrightunsigned("_hash", 11) / F.lit(float(1 << 53)))
    order = ["_hash", *key_cols]
    rows = _ranked(rows, ["_source"], "_place", order, blocks, "_rank")
    rows = rows.join(df.groupBy(F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source")).agg(F.count("*").alias("_n")), "_source")
    rows = rows.withColumn("_place", (F.col("_rank") + 0.5) / F.col("_n")).withColumn("_all", F.lit(0))
    rows = _ranked(rows, ["_all"], "_place", order, blocks, "_position")
    shard = F.expr(f"_position * {shards} div {max(total, 1)}")
    rows = rows.withColumn("shard", shard.cast("int"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return rows.withColumn("slot", F.col("_position") - first).select(*df.columns, "shard", "slot")
