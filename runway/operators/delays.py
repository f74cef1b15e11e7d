"""Delay aggregates over a departure feed.

All aggregates here are algebraic (count, sum, mean, min, max, moments), so
Spark runs them as a partial aggregate before the shuffle and a final one after
it: a destination holding a tenth (or a third) of all rows costs one partial
row per task, never a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.functions.flight import flight_code, on_time


def count_and_mean(df: DataFrame, keys: Sequence[str], value: str = "dep_delay",
                   count_name: str = "num_departures", mean_name: str = "avg_dep_delay") -> DataFrame:
    """Per group: all rows (NULL values included) and the mean of non-NULL ``value``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))


def delay_by_origin(flights: DataFrame, dest: str) -> DataFrame:
    """Departures and mean departure delay per origin for one destination, lowest delay first.

    The destination filter reaches the Parquet scan as a pushed predicate, and
    only origin, dest and dep_delay are read.
    """
    return (
        count_and_mean(flights.where(F.col("dest") == F.lit(dest)), ["origin"])
        .orderBy(F.col("avg_dep_delay").asc_nulls_first(), F.col("origin"))
    )


def delay_by_dest_and_origin(flights: DataFrame) -> DataFrame:
    """``delay_by_origin`` for every destination at once, one row per (dest, origin)."""
    return count_and_mean(flights, ["dest", "origin"])


def on_time_rates(flights: DataFrame, keys: Sequence[str] = ("month", "origin")) -> DataFrame:
    """On-time, late and unknown arrival counts per group and the on-time share of known arrivals."""
    flag = on_time("arr_delay")
    n_on = F.count_if(flag)
    n_late = F.count_if(~flag)
    return (
        flights.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("num_flights"),
            n_on.alias("on_time"),
            n_late.alias("late"),
            F.count_if(F.col("arr_delay").isNull()).alias("unknown"),
        )
        .withColumn("on_time_share", F.try_divide(F.col("on_time").cast("double"), F.col("on_time") + F.col("late")))
    )


def daily_departures(flights: DataFrame) -> DataFrame:
    """Departures per (month, day) with the number lacking a departure delay, in date order."""
    return (
        flights.groupBy("month", "day")
        .agg(F.count(F.lit(1)).alias("num_departures"), F.count_if(F.col("dep_delay").isNull()).alias("missing_dep_delay"))
        .orderBy("month", "day")
    )


def top_k_by_mean(flights: DataFrame, key: str, value: str, k: int,
                  count_name: str, mean_name: str) -> DataFrame:
    """The ``k`` groups with the highest mean ``value``, ranked from 1 (ties by key).

    The grouped table has one row per key; the ranking runs on it, not on the
    rows of the feed, and Spark plans ``orderBy().limit(k)`` as a top-k that
    keeps only k rows per task.
    """
    grouped = (
        flights.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))
        .where(F.col(mean_name).isNotNull())
    )
    top = grouped.orderBy(F.col(mean_name).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(mean_name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name, mean_name).orderBy("rank")


def describe_by_group(df: DataFrame, key: str, value: str) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max of ``value`` per group."""
    return df.groupBy(key).agg(*_describe_aggs(value))


def _describe_aggs(value: str, cast: str | None = None) -> list[Column]:
    v = F.col(value)
    lo, hi = F.min(v), F.max(v)
    if cast:
        lo, hi = lo.cast(cast), hi.cast(cast)
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        lo.alias("min"),
        hi.alias("max"),
    ]


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One typed row per column: count, mean, sample stddev, min and max (as double).

    A single pass aggregates every column; the per-column rows are then
    unfolded from that one-row result with ``inline``.
    """
    parts = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        parts += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    one = df.agg(*parts)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows))


def column_sums(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Sums of integer columns as BIGINT (NULL when no value); overflow raises."""
    return df.agg(*[F.sum(F.col(c).cast("bigint")).alias(n) for c, n in zip(columns, names)])


def pair_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Number of complete (x, y) pairs and their Pearson correlation.

    NULL, never an error, with fewer than two pairs or a constant column.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cov = F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double"))
    sx = F.stddev_pop(F.col(x).cast("double"))
    sy = F.stddev_pop(F.col(y).cast("double"))
    r = F.try_divide(cov, sx * sy)
    return pairs.agg(F.count(F.lit(1)).alias("num_pairs"), F.when(F.count(F.lit(1)) >= 2, r).alias("corr"))


def scatter_bins(df: DataFrame, x: str, y: str, width: float) -> DataFrame:
    """Point counts of complete (x, y) pairs on a grid of ``width`` cells.

    Bins are floor(v / width), so -1 covers [-width, 0). The result grows with
    the number of occupied cells, not with the rows: what a chart needs, with
    nothing sampled away.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return (
        pairs.groupBy(
            F.floor(F.col(x) / F.lit(width)).cast("bigint").alias("x_bin"),
            F.floor(F.col(y) / F.lit(width)).cast("bigint").alias("y_bin"),
        ).agg(F.count(F.lit(1)).alias("num_points"))
    )


def approx_distinct_codes(flights: DataFrame, key: str = "origin", rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct flight codes and the row count.

    The sketch is a fixed-size buffer merged across tasks, so memory does not
    grow with the number of distinct codes.
    """
    return flights.groupBy(key).agg(
        F.approx_count_distinct(flight_code("carrier", "flight"), rsd).alias("approx_codes"),
        F.count(F.lit(1)).alias("num_rows"),
    )


def approx_quantiles_by_group(df: DataFrame, key: str, value: str, probs: Sequence[float],
                              names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, the exact non-NULL count and approximate quantiles of ``value``.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
    returns values that occur in the data; with accuracy A the rank error is at
    most n / A.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.groupBy(key).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return out.select(key, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
