"""Arrival-time scoring jobs: clock arithmetic over the feed, batch scoring and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions import clock
from runway.operators import regression
from runway.operators.requests import score_requests
from runway.sources.tables import flights, read_table

# Scoring rule in SQL: minute of day of a valid clock, shifted by the predicted
# delay rounded to whole microseconds (half to even), floored, wrapped into a day.
_SCORE_CTE = """
WITH s AS (
  SELECT *,
         CASE WHEN sched_arr_time BETWEEN 0 AND 2359 AND sched_arr_time % 100 < 60
              THEN CAST((sched_arr_time // 100) * 60 + sched_arr_time % 100 AS BIGINT) END AS m,
         CAST(round_even((CAST(dep_delay AS DOUBLE) * 1.02 - 5.9) * 60000000.0, 0) AS BIGINT) AS us
  FROM flights
), p AS (
  SELECT *, ((((m * 60000000 + us) % 86400000000) + 86400000000) % 86400000000) // 60000000 AS pm FROM s
)
"""

SCORE_ARRIVAL_TIMES_SQL = _SCORE_CTE + """
SELECT flight_id, sched_arr_time, dep_delay, CAST((pm // 60) * 100 + pm % 60 AS INTEGER) AS pred_arr_time FROM p
"""


def score_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departure's predicted arrival clock (HHMM) from the fixed line 1.02 x delay - 5.9.

    One projection of built-in expressions: no Python, no shuffle.
    """
    return flights(spark, data_dir).select(
        "flight_id", "sched_arr_time", "dep_delay",
        clock.predicted_arrival_clock("sched_arr_time", "dep_delay").alias("pred_arr_time"))


SCORE_ARRIVAL_TIMES_ROLL_SQL = SCORE_ARRIVAL_TIMES_SQL.replace(
    "WHEN sched_arr_time BETWEEN 0 AND 2359 AND sched_arr_time % 100 < 60", "WHEN sched_arr_time >= 0")


def score_arrival_times_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``score_arrival_times``, but out-of-range clocks roll over (775 is 08:15, 2400 the next midnight)."""
    return flights(spark, data_dir).select(
        "flight_id", "sched_arr_time", "dep_delay",
        clock.predicted_arrival_clock("sched_arr_time", "dep_delay", on_invalid="roll").alias("pred_arr_time"))


CLOCK_DECODE_SQL = """
SELECT flight_id, sched_arr_time, CAST(sched_arr_time // 100 AS INTEGER) AS hour,
       CAST(sched_arr_time % 100 AS INTEGER) AS minute
FROM flights
"""


def clock_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and minute parts of each scheduled arrival clock (no range check)."""
    t = F.col("sched_arr_time")
    return flights(spark, data_dir).select("flight_id", "sched_arr_time", clock.clock_hour(t).alias("hour"),
                                           clock.clock_minute(t).alias("minute"))


CLOCK_ENCODE_SQL = """
SELECT flight_id, hour, minute,
       CAST(((((60 * hour + minute) % 1440) + 1440) % 1440) // 60 * 100
            + ((((60 * hour + minute) % 1440) + 1440) % 1440) % 60 AS INTEGER) AS hhmm
FROM flights
"""


def clock_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """HHMM clock of each departure's scheduled hour and minute; midnight is 0."""
    return flights(spark, data_dir).select("flight_id", "hour", "minute",
                                           clock.encode_clock("hour", "minute").alias("hhmm"))


CLOCK_ADD_MINUTES_SQL = """
SELECT flight_id, sched_arr_time, arr_delay,
       CAST(CASE WHEN sched_arr_time BETWEEN 0 AND 2359 AND sched_arr_time % 100 < 60
            THEN ((((sched_arr_time // 100) * 60 + sched_arr_time % 100 + arr_delay) % 1440) + 1440) % 1440
       END AS INTEGER) AS arr_minute_of_day
FROM flights
"""


def clock_add_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute of day of the scheduled arrival shifted by the arrival delay, wrapped past midnight."""
    return flights(spark, data_dir).select(
        "flight_id", "sched_arr_time", "arr_delay",
        clock.add_minutes_to_clock("sched_arr_time", "arr_delay").alias("arr_minute_of_day"))


PREDICTED_ARRIVAL_DELAY_SQL = """
SELECT flight_id, dep_delay, CAST(dep_delay AS DOUBLE) * 1.02 - 5.9 AS pred_arr_delay FROM flights
"""


def predicted_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each departure's predicted arrival delay, 1.02 x departure delay - 5.9 minutes."""
    return flights(spark, data_dir).select("flight_id", "dep_delay",
                                           clock.linear_delay("dep_delay").alias("pred_arr_delay"))


SCORING_ACCURACY_ON_FLIGHTS_SQL = _SCORE_CTE + """
, e AS (
  SELECT origin, pm,
         CASE WHEN arr_time = 2400 THEN 0
              WHEN arr_time BETWEEN 0 AND 2359 AND arr_time % 100 < 60 THEN (arr_time // 100) * 60 + arr_time % 100
         END AS am
  FROM p
), d AS (
  SELECT origin, pm, am,
         CASE WHEN pm IS NOT NULL AND am IS NOT NULL
              THEN ((((pm - am + 720) % 1440) + 1440) % 1440) - 720 END AS err
  FROM e
)
SELECT origin, COUNT(*) AS num_rows, COUNT(err) AS num_scored, AVG(ABS(err)) AS mean_abs_error,
       CAST(COUNT(*) FILTER (WHERE ABS(err) <= 15) AS DOUBLE) / NULLIF(COUNT(err), 0) AS within_15_share
FROM d GROUP BY origin
"""


def scoring_accuracy_on_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, how far the fixed model's predicted arrival clock lands from the actual one.

    The error is the signed clock difference folded into -720..719 minutes.
    """
    f = flights(spark, data_dir)
    pm = clock.add_minutes_to_clock("sched_arr_time", clock.linear_delay("dep_delay"))
    arr = F.col("arr_time")
    am = F.when(arr == 2400, F.lit(0)).otherwise(clock.clock_to_minute_of_day(arr))
    err = F.pmod(pm - am + 720, F.lit(1440)) - 720
    scored = f.select("origin", err.alias("err"))
    n_scored = F.count("err")
    return scored.groupBy("origin").agg(
        F.count(F.lit(1)).alias("num_rows"),
        n_scored.alias("num_scored"),
        F.avg(F.abs("err")).alias("mean_abs_error"),
        F.try_divide(F.count_if(F.abs("err") <= 15).cast("double"), n_scored).alias("within_15_share"),
    )


def scoring_with_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit arrival on departure delay over the feed, then score every departure with that line.

    The fit is one aggregate pass; its two coefficients come back to the
    driver and enter the scoring projection as literals (no join).
    """
    f = flights(spark, data_dir)
    intercept, slope = regression.fitted_coefficients(f, "dep_delay", "arr_delay")
    return f.select(
        "flight_id", "sched_arr_time", "dep_delay",
        F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"),
        clock.predicted_arrival_clock("sched_arr_time", "dep_delay", slope, intercept).alias("pred_arr_time"))


def score_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every distinct JSON scoring request; malformed and invalid-clock requests are kept and flagged."""
    return score_requests(read_table(spark, data_dir, "arrival_requests"))
