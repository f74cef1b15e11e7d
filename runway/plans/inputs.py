"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.operators.regression import complete_pairs
from runway.sources.tables import flights

X, Y, KEY = "dep_delay", "arr_delay", "flight_id"


def delay_pairs(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Departures with both delays (and ``extra`` columns) present: the rows a delay model uses."""
    return complete_pairs(flights(spark, data_dir), X, Y, extra)
