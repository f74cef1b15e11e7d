"""Streaming jobs over the departure feed: a running delay report and a de-duplicated table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators.layout import literal_table
from runway.streaming.sources import latest_epoch_folder, run_until_caught_up, state_partitions


def running_delay_by_origin(feed: DataFrame, dest: str) -> DataFrame:
    """Streaming aggregate behind the delay-by-origin report: per origin, rows, delay sum and count.

    The state is three numbers per origin, whatever the feed's size; a mean is
    derived when the result is read, never kept in state.
    """
    return (
        feed.where(F.col("dest") == F.lit(dest))
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("num_departures"),
             F.sum(F.col("dep_delay").cast("bigint")).alias("sum_dep_delay"),
             F.count("dep_delay").alias("num_dep_delay"))
    )


def write_epochs(aggregate: DataFrame, sink: str, checkpoint: str, partitions: int | None = None):
    """Start writing the complete aggregate after every micro-batch to ``sink/epoch=<batch id>``.

    Each attempt at a batch writes its own subfolder, so a batch replayed
    after a failure adds an identical copy beside the first instead of
    touching it; readers take one complete attempt of the newest epoch.
    ``partitions`` sets the number of state partitions on the first start.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{sink.rstrip('/')}/epoch={batch_id:012d}/attempt={attempt}")

    with state_partitions(aggregate.sparkSession, partitions):
        return (aggregate.writeStream.outputMode("complete")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(write)
                .trigger(availableNow=True)
                .start())


def read_delay_report(spark: SparkSession, sink: str) -> DataFrame:
    """The current report from the newest epoch: origin, departures and mean delay, lowest first."""
    folder = latest_epoch_folder(spark, sink)
    if folder is None:
        return literal_table(spark, [("origin", "string"), ("num_departures", "bigint"),
                                     ("avg_dep_delay", "double")], [])
    return (
        spark.read.parquet(folder)
        .select("origin", "num_departures",
                F.try_divide(F.col("sum_dep_delay").cast("double"), F.col("num_dep_delay")).alias("avg_dep_delay"))
        .orderBy(F.col("avg_dep_delay").asc_nulls_first(), F.col("origin"))
    )


# The report's state holds one entry per origin airport.
REPORT_STATE_PARTITIONS = 4


def stream_delay_report(feed: DataFrame, dest: str, sink: str, checkpoint: str,
                        partitions: int = REPORT_STATE_PARTITIONS) -> None:
    """Bring the report at ``sink`` up to date with everything that has arrived."""
    run_until_caught_up(write_epochs(running_delay_by_origin(feed, dest), sink, checkpoint, partitions))


def deduplicated_feed(feed: DataFrame, key: str = "flight_id", horizon: str | None = None,
                      event_time: str = "reported_at") -> DataFrame:
    """The feed with each key once.

    Without ``horizon`` every key ever seen stays in the state store (keyed
    across the shuffle partitions of the stateful operator; use the RocksDB
    provider for large state): exact, however late a copy arrives. With a
    ``horizon`` such as "30 days", keys expire once the watermark on
    ``event_time`` passes them, which bounds the state but lets a copy that
    arrives later than the horizon through, and drops rows older than it.
    """
    if horizon is None:
        return feed.dropDuplicates([key])
    return feed.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark([key])


def stream_deduplicated(feed: DataFrame, sink: str, checkpoint: str, key: str = "flight_id",
                        horizon: str | None = None, partitions: int | None = None) -> None:
    """Append first deliveries to the Parquet table at ``sink`` (exactly once, restartable).

    The state grows with the number of distinct keys, so by default it takes
    the session's shuffle partitions; ``partitions`` sets another count on the
    first start.
    """
    with state_partitions(feed.sparkSession, partitions):
        query = (deduplicated_feed(feed, key, horizon).writeStream.format("parquet")
                 .outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(sink))
    run_until_caught_up(query)
