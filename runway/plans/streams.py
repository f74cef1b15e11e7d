"""Streaming jobs run to completion over a table: each streams the table, stops, restarts on the
same checkpoint (which must add nothing) and returns the sink's final content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.session import scratch_folder
from runway.sources.tables import read_table, table_path
from runway.streaming import feed as feed_streams
from runway.streaming.health import read_health, stream_health
from runway.streaming.once import read_once, stream_once
from runway.streaming.requests import read_answers, stream_request_answers
from runway.streaming.sources import parquet_stream


def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return parquet_stream(spark, table_path(data_dir, name), schema)


def stream_delay_by_origin(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The Boston delay-by-origin report kept current as the feed streams in, across a restart."""
    folder = folder or scratch_folder(spark, "stream_delay_by_origin")
    for _ in range(2):
        feed_streams.stream_delay_report(_source(spark, data_dir, "flights"), "BOS", f"{folder}/report",
                                         f"{folder}/checkpoint")
    return feed_streams.read_delay_report(spark, f"{folder}/report")


def stream_flights_dedup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The feed ingested as a stream into a table holding each flight_id once, across a restart."""
    folder = folder or scratch_folder(spark, "stream_flights_dedup")
    for _ in range(2):
        feed = _source(spark, data_dir, "flights")
        stream_once(feed, f"{folder}/table", f"{folder}/checkpoint", "flight_id", "time_hour")
    return read_once(spark, f"{folder}/table", feed.schema)


def score_request_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scoring requests answered as they stream in, once per request id, across a restart."""
    folder = folder or scratch_folder(spark, "score_request_stream")
    for _ in range(2):
        stream_request_answers(_source(spark, data_dir, "arrival_requests"), f"{folder}/answers",
                               f"{folder}/checkpoint")
    return read_answers(spark, f"{folder}/answers")


def stream_request_health(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Requests, failures and mean wait per hour, kept current as requests stream in, across a restart."""
    folder = folder or scratch_folder(spark, "stream_request_health")
    for _ in range(2):
        stream_health(_source(spark, data_dir, "arrival_requests"), f"{folder}/hours", f"{folder}/checkpoint")
    return read_health(spark, f"{folder}/hours")
