"""Exact quantiles of a column over a table of any size.

``percentile`` (exact) holds every value of a group in one aggregation buffer,
which does not scale. Here the values are first counted per distinct value
(a partially aggregated shuffle), then range-partitioned and sorted; each
partition's total and each value's running count within its partition give
every distinct value its global rank interval. Only one small table reaches a
single task: the per-partition totals, bounded by the number of partitions.
The ranked table is checkpointed so that the range partitioning, which Spark
draws from a sample, cannot change between the two reads of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.session import ensure_checkpoint_dir


def ranked_values(df: DataFrame, value: str) -> DataFrame:
    """Distinct non-NULL values with [start, end) positions in the sorted multiset, plus n."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    ordered = counts.orderBy(value).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ensure_checkpoint_dir(df.sparkSession)
    ranked = ordered.withColumn("_run", F.sum("_w").over(within)).checkpoint(eager=True)
    totals = ranked.groupBy("_part").agg(F.sum("_w").alias("_pw"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_pw").over(before), F.lit(0)).alias("_off"),
        F.sum("_pw").over(everything).alias("_n"),
    )
    # One row per partition of the sort: a bounded broadcast.
    return ranked.join(F.broadcast(offsets), "_part").select(
        F.col(value),
        (F.col("_off") + F.col("_run") - F.col("_w")).alias("_start"),
        (F.col("_off") + F.col("_run")).alias("_end"),
        F.col("_n"),
    )


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row: n and the quantiles at ``probs``, taken at position q * (n - 1) of the
    sorted non-NULL values with linear interpolation between neighbours (NULL when n = 0)."""
    ranked = ranked_values(df, value)
    cols = [F.max("_n").alias("n")]
    for q, name in zip(probs, names):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col(value)))
        v_hi = F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col(value)))
        frac = F.max(pos - lo)
        cols.append((v_lo + frac * (v_hi - v_lo)).cast("double").alias(name))
    out = ranked.agg(*cols)
    return out.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), *names)
