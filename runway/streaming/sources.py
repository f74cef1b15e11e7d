"""Streaming sources and sink helpers."""

from __future__ import annotations

import contextlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_present(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files arriving at ``path``.

    ``path`` is a folder that new files land in, or a single Parquet file
    (streamed from its folder, filtered to that file name). New files are
    picked up in arrival order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


#: Keeps state on the executors' disks, so that it may outgrow their memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (from
    ``spark.sql.shuffle.partitions``) when it first starts and keeps it in its
    checkpoint. A query whose state has one entry per origin airport needs a
    handful, not the hundreds a batch shuffle of the whole feed wants; the
    setting is changed only while the query starts (it runs on its own copy
    of the session settings) and restored afterwards.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(int(partitions))
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_epoch_folder(spark: SparkSession, sink: str) -> str | None:
    """One complete attempt (a folder with a _SUCCESS marker) of the newest epoch below ``sink``."""
    jpath, fs = _fs(spark, sink)
    if not fs.exists(jpath):
        return None
    best = None
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if not (name.startswith("epoch=") and name[6:].isdigit()):
            continue
        attempts = sorted(
            a.getPath().getName() for a in fs.listStatus(st.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts and (best is None or int(name[6:]) > best[0]):
            best = (int(name[6:]), attempts[0])
    return None if best is None else f"{sink.rstrip('/')}/epoch={best[0]:012d}/{best[1]}"
