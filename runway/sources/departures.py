"""One lasting table of departures from the feed and from staged CSV lines.

Every flight is kept once: as the feed has it, or else as the first good line has it. The
lines that can't be used are kept beside the table with their file and number. Both are
written by one job into one version folder, so readers see either both new or both old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.sources import staged_csv as csv
from runway.sources.tables import CSV_FLIGHT_FIELDS, FLIGHTS_SCHEMA
from runway.sources.versions import latest_version, write_version

FEED, CSV = "feed", "csv"
DEPARTURES = "departures"
PLACE = ["file_name", "line_no"]


def merge_departures(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of table and quarantine together, told apart by ``kind``.

    All records of a flight are compared by where they come from, and the first one is taken
    whole. That is one aggregate: tasks merge what they have of a flight before the shuffle,
    and no order of rows, lines or files changes the result.
    """
    names = FLIGHTS_SCHEMA.fieldNames()
    parsed = csv.parse_lines(lines, CSV_FLIGHT_FIELDS, required=("flight_id",))
    good = parsed.where(F.col("quality") == csv.GOOD)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA if f.name not in parsed.columns]
    of_lines = good.select(F.lit(CSV).alias("source"), *PLACE, *[F.col(f.name) for f in CSV_FLIGHT_FIELDS], *missing)
    of_feed = feed.select(F.lit(FEED).alias("source"), F.lit(None).cast("string").alias(PLACE[0]), F.lit(None).cast("bigint").alias(PLACE[1]), *names)
    records = of_feed.unionByName(of_lines)
    rank = F.struct((F.col("source") != FEED).alias("later"), *PLACE, "source", *[n for n in names if n != "flight_id"])
    merged = records.groupBy("flight_id").agg(F.min(rank).alias("first")).select("flight_id", "first.*").drop("later", *PLACE)
    unused = parsed.where(F.col("quality") == csv.QUARANTINE).select(F.lit(csv.QUARANTINE).alias("kind"), *PLACE, "line")
    return merged.withColumn("kind", F.lit(DEPARTURES)).unionByName(unused, allowMissingColumns=True)


def publish_departures(feed: DataFrame, lines: DataFrame, table: str) -> None:
    """Build both parts anew and publish them as the next version of ``table``."""
    write_version(merge_departures(feed, lines), table, partition_by=["kind"])


def read_departures(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """The newest departures (one row for each flight) and the lines that could not be used."""
    _, rows = latest_version(spark, table)
    if rows is None:
        raise FileNotFoundError(f"no complete version of the departures table in {table}")
    departures = rows.where(F.col("kind") == DEPARTURES).select(*FLIGHTS_SCHEMA.fieldNames(), "source")
    return departures, rows.where(F.col("kind") == csv.QUARANTINE).select(*PLACE, "line")
