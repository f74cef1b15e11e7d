"""Positions and running sums within groups of any size.

Neither ever needs a whole group in one task: a group's rows are cut into ranges, and
only one row for each range meets the other ranges of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.llm.tables import written

#: Rows of a group that are summed up in one task.
RUN = 10_000


def numbered(rows: DataFrame, group: str, order: list[str], purpose: str) -> DataFrame:
    """``rows`` with ``place``, their position (from 0) within their group by ``order``, and ``total``, its size.

    Rows that are equal in ``order`` follow each other in any order, but in the same one
    whenever the result is read, since the sorted rows are written. Nulls come first.
    """
    ordered = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = [group, *order, "_tie"]
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    ordered = written(ordered.withColumn("_at", F.monotonically_increasing_id()), purpose)
    ordered = ordered.withColumn("_range", F.shiftright("_at", 33))  # the upper bits number the partitions
    ranges = ordered.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    every = Window.partitionBy(group)
    earlier = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")
    ranges = ranges.select(group, "_range", shift.alias("_shift"), F.sum("_size").over(every).alias("total"))
    found = ordered.join(ranges, [group, "_range"])
    return found.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "total")


def running_sums(rows: DataFrame, group: str, place: str, sums: dict[str, str]) -> DataFrame:
    """``rows`` with, for each item ``column: name``, the sum of the column up to the row's place.

    ``place`` is a whole number, and no two rows of a group share one.
    """
    rows = rows.withColumn("_run", F.floor(F.col(place) / RUN))
    runs = rows.groupBy(group, "_run").agg(*[F.sum(c).alias(f"_before_{name}") for c, name in sums.items()])
    earlier = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_run", *[F.coalesce(F.sum(f"_before_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums.values()])
    here = Window.partitionBy(group, "_run").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: F.sum(c).over(here) for c, name in sums.items()}).join(runs, [group, "_run"])
    return rows.withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in sums.values()}).drop("_run", *[f"_before_{name}" for name in sums.values()])
