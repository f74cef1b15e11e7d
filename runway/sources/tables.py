"""Reading the feed tables.

Every table is one Parquet dataset named ``<name>.parquet`` below a data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order and types of the departure feed.
FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("dep_time", T.IntegerType()),
        T.StructField("sched_dep_time", T.IntegerType()),
        T.StructField("dep_delay", T.IntegerType()),
        T.StructField("arr_time", T.IntegerType()),
        T.StructField("sched_arr_time", T.IntegerType()),
        T.StructField("arr_delay", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("flight", T.IntegerType()),
        T.StructField("tailnum", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("air_time", T.IntegerType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("time_hour", T.TimestampType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# The 20 fields of a staged flights CSV file: the feed without reported_at.
CSV_FLIGHT_FIELDS = [f for f in FLIGHTS_SCHEMA.fields if f.name != "reported_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")
