"""Keyed tables kept in hash buckets, so that a merge rewrites only the buckets its rows fall into.

A merge writes one version folder (see ``runway.sources.versions``) with the buckets that it
touched. A bucket's rows are those in the newest complete version that has the bucket, so
readers see either all or nothing of a merge, and the files of other buckets stay as they are.
The number of buckets is part of the folder names and is fixed by the first merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.sources.versions import child_folders, versions, write_version

COUNT, BUCKET = "_buckets", "_bucket"
DEFAULT_BUCKETS = 16


def bucket_folders(spark: SparkSession, table: str) -> tuple[int | None, dict[int, str]]:
    """(number of buckets, folder with the current rows of each bucket); (None, {}) for a new table."""
    count, newest = None, {}
    for version in sorted(versions(spark, table)[1]):
        folder = f"{table}/v={version}"
        counts = [name for name in child_folders(spark, folder) if name.startswith(f"{COUNT}=")]
        if not counts:
            raise ValueError(f"{folder} holds rows outside of buckets")
        count = int(counts[0].partition("=")[2])
        for name in child_folders(spark, f"{folder}/{counts[0]}"):
            newest[int(name.partition("=")[2])] = f"{folder}/{counts[0]}/{name}"
    return count, newest


def read_buckets(spark: SparkSession, table: str) -> DataFrame | None:
    """The current rows of the table, or None before the first merge."""
    _, newest = bucket_folders(spark, table)
    return spark.read.parquet(*newest.values()) if newest else None


def merge_into_buckets(batch: DataFrame, table: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                       num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Replace the buckets that ``batch`` touches by ``merge(their current rows, batch)``; return the whole table.

    ``merge`` must keep every key in its bucket. ``num_buckets`` counts only for a new table:
    choose it so that one task can write one bucket. A batch without rows changes nothing,
    unless the table is new. The Spark driver gets no more than the numbers of the buckets.
    """
    spark = batch.sparkSession
    count, newest = bucket_folders(spark, table)
    count = count or num_buckets
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int")
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]
    if not touched:
        return batch if not newest else read_buckets(spark, table)
    held = [newest[b] for b in touched if b in newest]
    merged = merge(spark.read.parquet(*held) if held else None, batch)
    rows = merged.withColumns({COUNT: F.lit(count), BUCKET: bucket}).repartition(len(touched), BUCKET)
    write_version(rows, table, partition_by=[COUNT, BUCKET])
    return read_buckets(spark, table)
