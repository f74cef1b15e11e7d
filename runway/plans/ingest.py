"""Ingest jobs: staging the feed as CSV, inferring and loading staged CSV lines, de-duplicating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.session import scratch_folder
from runway.sources import staged_csv as csv
from runway.sources.departures import publish_departures, read_departures
from runway.sources.tables import CSV_FLIGHT_FIELDS, FLIGHTS_SCHEMA, flights, read_table


def stage_flights_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the feed as CSV files with a header into ``target`` (replacing its contents) and read it back.

    Because the folder's contents are replaced, rerunning the job leaves the
    same rows. Without a target it writes to a new folder below the
    checkpoint root.
    """
    target = target or scratch_folder(spark, "flights_csv")
    csv.stage_csv(flights(spark, data_dir), target)
    return csv.read_staged_csv(spark, target, FLIGHTS_SCHEMA)


def csv_scan_infer(spark: SparkSession, data_dir: str, folder: str | None = None,
                   null_token: str | None = None) -> DataFrame:
    """Read a folder of CSV files with Spark's CSV reader inferring the types.

    Without a folder, the feed is staged as CSV in a new one first. A folder
    that is passed is only read.

    This is the load step of the stage-then-load workflow; inference scans the
    files once more before the query runs, so production reads should pass a
    schema (``staged_csv.read_csv(schema=...)``) or use Parquet.
    """
    if folder is None:
        folder = scratch_folder(spark, "flights_csv_scan")
        csv.stage_csv(flights(spark, data_dir), folder)
        return csv.with_line_breaks(csv.read_csv(spark, folder, null_token=null_token, infer=True))
    return csv.read_csv(spark, folder, null_token=null_token, infer=True)


def infer_csv_schema(spark: SparkSession, data_dir: str, null_token: str | None = None) -> DataFrame:
    """Column types of the staged CSV lines, inferred from their values (missing: empty or ``null_token``)."""
    return csv.infer_field_types(read_table(spark, data_dir, "flights_csv"), null_token)


def load_flights_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type the staged CSV lines into departures with line provenance; bad lines go to a quarantine.

    One pass parses every line and writes both parts, split by quality, into
    ``target`` (a new folder below the checkpoint root by default). Returns the
    good rows read back from it; ``flights_csv_quarantine`` returns the bad lines.
    """
    target = target or scratch_folder(spark, "flights_csv_loaded")
    parsed = csv.parse_lines(read_table(spark, data_dir, "flights_csv"), CSV_FLIGHT_FIELDS)
    csv.write_loaded(parsed, target)
    good, _ = csv.read_loaded(spark, target, CSV_FLIGHT_FIELDS)
    return good


def flights_csv_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """File, number and text of the staged CSV lines that do not parse as departures.

    Reads them from ``target``, the folder of an earlier ``load_flights_csv``, or
    else checks the lines anew.
    """
    if target is not None:
        return csv.read_loaded(spark, target, CSV_FLIGHT_FIELDS)[1]
    parsed = csv.parse_lines(read_table(spark, data_dir, "flights_csv"), CSV_FLIGHT_FIELDS)
    return parsed.where(parsed["quality"] == csv.QUARANTINE).select("file_name", "line_no", "line")


DEDUPE_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights"


def dedupe_flights(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One record per flight_id, written to ``target`` and read back.

    Repeated deliveries are exact copies (equal in every column), so the
    distinct rows are one per flight_id. ``distinct`` runs as a hash aggregate
    keyed on the whole row, whose per-task partial step collapses a record's
    copies before the shuffle, however many there are.
    """
    target = target or scratch_folder(spark, "flights_dedup")
    flights(spark, data_dir).distinct().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def build_departures_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Feed and staged CSV lines in one table that holds every flight once, with its source.

    Writes the next version of the table at ``target`` and, together with it, the lines that
    could not be used; ``read_departures`` gives both. The same input gives the same rows.
    """
    target = target or scratch_folder(spark, "departures")
    publish_departures(flights(spark, data_dir), read_table(spark, data_dir, "flights_csv"), target)
    return read_departures(spark, target)[0]
