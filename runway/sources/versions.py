"""Tables kept as version folders: a new version never touches the one that is being read.

A version counts once its write has ended, which Spark marks with a ``_SUCCESS`` file. What
a failed write leaves behind is skipped and never reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, table: str) -> tuple[list[int], list[int]]:
    """(all version numbers, complete version numbers) of a versioned table folder."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return [], []
    seen, complete = [], []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            seen.append(int(name[2:]))
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                complete.append(int(name[2:]))
    return seen, complete


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]


def latest_version(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """The newest complete version of a versioned table and its rows (0, None when there is none)."""
    _, complete = versions(spark, table)
    if not complete:
        return 0, None
    v = max(complete)
    return v, spark.read.parquet(f"{table}/v={v}")


def write_version(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as the next version of ``table`` and read them back."""
    seen, _ = versions(rows.sparkSession, table)
    target = f"{table}/v={max(seen, default=0) + 1}"
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(target)
    return rows.sparkSession.read.parquet(target)
