"""How an arrival-time predictor does in service, hour by hour, from the stream of its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators.requests import INVALID_CLOCK, MALFORMED, OK, parse_request
from runway.streaming.feed import write_epochs
from runway.streaming.sources import latest_epoch_folder, run_until_caught_up

HOUR_MICROS = 3_600_000_000


def request_health(requests: DataFrame) -> DataFrame:
    """Per UTC hour of sending: requests by status and their summed waits; works on tables and streams.

    Two stateful steps follow each other. The first keeps the id of every request, so a
    repeated delivery counts once however late it comes. The second keeps five numbers for
    each hour. Neither has a watermark, so nothing is dropped for being late.
    """
    sent, received = F.unix_micros("sent_at"), F.unix_micros("received_at")
    seen = requests.select(
        "request_id", F.floor(sent / HOUR_MICROS).alias("hour"), parse_request(F.col("body"))["status"].alias("status"), (received - sent).alias("wait")
    ).dropDuplicates(["request_id"])
    counts = [F.count_if(F.col("status") == status).alias(f"num_{status}") for status in (OK, MALFORMED, INVALID_CLOCK)]
    return seen.groupBy("hour").agg(F.count("*").alias("num_requests"), *counts, F.sum("wait").alias("wait"))


def health_report(hours: DataFrame) -> DataFrame:
    """``hours`` with the beginning of each hour and the mean wait in seconds."""
    wait = F.col("wait") / F.col("num_requests") / 1e6
    return hours.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("sent_hour"), "num_requests", "num_ok", "num_malformed", "num_invalid_clock", wait.alias("mean_wait_seconds")
    )


def stream_health(requests: DataFrame, sink: str, checkpoint: str, partitions: int | None = None) -> None:
    """Bring the hourly counts at ``sink`` up to date with every request that has arrived.

    ``partitions`` sets the number of state partitions on the first start.
    """
    run_until_caught_up(write_epochs(request_health(requests), sink, checkpoint, partitions))


def read_health(spark: SparkSession, sink: str) -> DataFrame:
    """The newest report; an error if nothing has been streamed yet."""
    folder = latest_epoch_folder(spark, sink)
    if folder is None:
        raise FileNotFoundError(f"no finished batch in {sink}")
    return health_report(spark.read.parquet(folder))
