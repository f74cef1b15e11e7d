"""Streams written into a table that holds every record once, without any streaming state.

Copies of a record agree in its own time (when a flight was due, when a request was sent),
however late they arrive. The table is laid out by the day of that time, so a micro-batch
looks its keys up only in the days that its own records belong to, and reads nothing but the
keys there. The written rows are the only memory: it costs no more after years than on the
first day, and a copy that comes months late is still recognised.

The lookup makes a repeated write harmless too. If a job dies while it publishes a batch, the
batch runs again, finds the rows that got through and adds the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.streaming.sources import is_present, run_until_caught_up

DAY = "_day"


def _day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def append_unseen(batch: DataFrame, table: str, key: str, time: str) -> None:
    """Append the rows of ``batch`` whose ``key`` the table doesn't hold yet on the day of ``time``.

    One shuffle brings new rows and known keys together; copies within a task are merged
    before it. Rows with a null key count as copies of each other within a day, and rows
    without a time form a day of their own. The Spark driver gets the list of days only.
    """
    spark = batch.sparkSession
    rows = batch.select(F.col(key).alias("key"), _day(time).alias(DAY), F.struct(*batch.columns).alias("row"))
    if is_present(spark, table):
        days = [day for day, in batch.select(_day(time)).distinct().collect()]
        touched = F.col(DAY).isin([day for day in days if day is not None])
        held = read_once(spark, table, batch.schema, with_day=True).where(touched | F.col(DAY).isNull() if None in days else touched)
        rows = rows.withColumn("held", F.lit(False)).unionByName(held.select(F.col(key).alias("key"), DAY, F.lit(True).alias("held")), allowMissingColumns=True)
        found = rows.groupBy("key", DAY).agg(F.bool_or("held").alias("held"), F.any_value("row", F.lit(True)).alias("row")).where(~F.col("held"))
    else:
        found = rows.groupBy("key", DAY).agg(F.any_value("row").alias("row"))
    found.select("row.*", DAY).hint("rebalance", F.col(DAY)).write.mode("append").partitionBy(DAY).parquet(table)


def stream_once(records: DataFrame, table: str, checkpoint: str, key: str, time: str) -> None:
    """Add everything that has arrived in the stream ``records`` to ``table``, each ``key`` once."""
    query = (records.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, _: append_unseen(batch, table, key, time))
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def read_once(spark: SparkSession, table: str, schema: T.StructType, with_day: bool = False) -> DataFrame:
    """The rows of the table; ``schema`` is that of the streamed records."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])).parquet(table)
    return rows if with_day else rows.drop(DAY)
