"""Streaming scoring of arrival-time requests, with the batch scorer's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runway.operators.requests import score_requests
from runway.streaming.once import read_once, stream_once

ANSWERS = T.StructType().add("request_id", "long").add("status", "string").add("pred_arr_time", "integer").add("response", "string")


def scored_request_stream(requests: DataFrame) -> DataFrame:
    """Answers for a stream of requests, with the time each was sent; bad requests are flagged.

    A repeated delivery is answered again here; the table that the answers go to keeps one.
    """
    return score_requests(requests, dedupe=False, keep=("sent_at",))


def stream_request_answers(requests: DataFrame, sink: str, checkpoint: str) -> None:
    """Append answers to the table at ``sink`` for everything that has arrived, one for each request id.

    Repeated deliveries of a request carry the time it was first sent, so they are found in
    the answers of that day, however late they come.
    """
    stream_once(scored_request_stream(requests), sink, checkpoint, "request_id", "sent_at")


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """All answers so far: request id, status, predicted clock and JSON response."""
    return read_once(spark, sink, ANSWERS)
