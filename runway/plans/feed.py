"""Jobs that profile, filter, project, sort and aggregate the departure feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.flight import flight_code, on_time
from runway.operators import delays, profiling
from runway.sources.tables import flights
from runway.sources.views import bind_view

CLOCK_COLUMNS = ["dep_time", "sched_dep_time", "arr_time", "sched_arr_time"]

# ---------------------------------------------------------------- flagship: delay by origin

DELAY_BY_ORIGIN_BOS_SQL = """
SELECT origin, COUNT(*) AS num_departures, AVG(dep_delay) AS avg_dep_delay
FROM flights
WHERE dest = 'BOS'
GROUP BY origin
ORDER BY avg_dep_delay NULLS FIRST, origin
"""


def delay_by_origin_bos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures to Boston and their mean departure delay per origin, lowest delay first."""
    return delays.delay_by_origin(flights(spark, data_dir), "BOS")


def delay_by_origin_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Boston delay-by-origin report, run as SQL against the feed bound under the name ``flights``."""
    bind_view(flights(spark, data_dir), "flights")
    return spark.sql(DELAY_BY_ORIGIN_BOS_SQL)


GROUP_COUNT_MEAN_ORIGIN_SQL = """
SELECT origin, COUNT(*) AS num_departures, AVG(dep_delay) AS avg_dep_delay
FROM flights GROUP BY origin
"""


def group_count_mean_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean departure delay per origin over all destinations."""
    return delays.count_and_mean(flights(spark, data_dir), ["origin"])


DELAY_BY_ORIGIN_ALL_DESTS_SQL = """
SELECT dest, origin, COUNT(*) AS num_departures, AVG(dep_delay) AS avg_dep_delay
FROM flights GROUP BY dest, origin
"""


def delay_by_origin_all_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean departure delay for every (destination, origin) pair."""
    return delays.delay_by_dest_and_origin(flights(spark, data_dir))


ON_TIME_RATE_BY_MONTH_ORIGIN_SQL = """
SELECT month, origin, COUNT(*) AS num_flights,
       COUNT(*) FILTER (WHERE arr_delay <= 0) AS on_time,
       COUNT(*) FILTER (WHERE arr_delay > 0) AS late,
       COUNT(*) FILTER (WHERE arr_delay IS NULL) AS unknown,
       CAST(COUNT(*) FILTER (WHERE arr_delay <= 0) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE arr_delay IS NOT NULL), 0) AS on_time_share
FROM flights GROUP BY month, origin
"""


def on_time_rate_by_month_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time, late and unknown arrival counts and the on-time share per origin."""
    return delays.on_time_rates(flights(spark, data_dir), ["month", "origin"])


DAILY_DEPARTURE_COUNTS_SQL = """
SELECT month, day, COUNT(*) AS num_departures,
       COUNT(*) FILTER (WHERE dep_delay IS NULL) AS missing_dep_delay
FROM flights GROUP BY month, day ORDER BY month, day
"""


def daily_departure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per calendar day and how many lack a departure delay, in date order."""
    return delays.daily_departures(flights(spark, data_dir))


WORST_CARRIERS_TOP_K_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_arr_delay DESC, carrier ASC) AS INTEGER) AS rank,
       carrier, num_flights, avg_arr_delay
FROM (SELECT carrier, COUNT(*) AS num_flights, AVG(arr_delay) AS avg_arr_delay
      FROM flights GROUP BY carrier HAVING COUNT(arr_delay) > 0)
ORDER BY rank LIMIT 5
"""


def worst_carriers_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` carriers (as stored) with the highest mean arrival delay, ranked from 1."""
    return delays.top_k_by_mean(flights(spark, data_dir), "carrier", "arr_delay", k, "num_flights", "avg_arr_delay")


CARRIER_DELAY_DESCRIBE_SQL = """
SELECT carrier, COUNT(arr_delay) AS count, AVG(arr_delay) AS mean, STDDEV_SAMP(arr_delay) AS stddev,
       MIN(arr_delay) AS min, MAX(arr_delay) AS max
FROM flights GROUP BY carrier
"""


def carrier_delay_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max of arrival delay per carrier."""
    return delays.describe_by_group(flights(spark, data_dir), "carrier", "arr_delay")


# ---------------------------------------------------------------- profiling

COUNT_FLIGHTS_SQL = "SELECT COUNT(*) AS num_rows FROM flights"


def count_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the feed, repeated deliveries included, as a one-row table."""
    return profiling.count_rows(flights(spark, data_dir), "num_rows")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the feed with its position, Spark SQL type and measured NULL count."""
    return profiling.schema_profile(flights(spark, data_dir))


DESCRIBE_DELAYS_SQL = """
SELECT 'arr_delay' AS column_name, COUNT(arr_delay) AS count, AVG(arr_delay) AS mean,
       STDDEV_SAMP(arr_delay) AS stddev, CAST(MIN(arr_delay) AS DOUBLE) AS min, CAST(MAX(arr_delay) AS DOUBLE) AS max
FROM flights
UNION ALL
SELECT 'dep_delay', COUNT(dep_delay), AVG(dep_delay), STDDEV_SAMP(dep_delay),
       CAST(MIN(dep_delay) AS DOUBLE), CAST(MAX(dep_delay) AS DOUBLE)
FROM flights
"""


def describe_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary (count, mean, sample stddev, min, max) of arrival and departure delay."""
    return delays.describe_columns(flights(spark, data_dir), ["arr_delay", "dep_delay"])


DISTINCT_CARRIERS_SQL = "SELECT DISTINCT carrier FROM flights"


def distinct_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct carrier codes exactly as stored ('QA', 'qa' and 'QA ' differ)."""
    return flights(spark, data_dir).select("carrier").distinct()


NUM_CARRIERS_SQL = "SELECT COUNT(DISTINCT carrier) AS num_carriers FROM flights"


def num_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL carrier codes as a one-row table."""
    return profiling.count_distinct(flights(spark, data_dir), "carrier", "num_carriers")


TOTAL_DELAY_MINUTES_SQL = """
SELECT CAST(SUM(dep_delay) AS BIGINT) AS total_dep_delay, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay
FROM flights
"""


def total_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total departure and arrival delay minutes over the feed (64-bit sums)."""
    return delays.column_sums(flights(spark, data_dir), ["dep_delay", "arr_delay"], ["total_dep_delay", "total_arr_delay"])


DELAY_CORRELATION_SQL = """
SELECT COUNT(*) AS num_pairs,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(dep_delay) > 0 AND STDDEV_POP(arr_delay) > 0
            THEN CORR(dep_delay, arr_delay) END AS corr
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
"""


def delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of departure and arrival delay over complete pairs."""
    return delays.pair_correlation(flights(spark, data_dir), "dep_delay", "arr_delay")


def approx_distinct_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, an estimate (HyperLogLog++, 1% relative standard deviation) of distinct flight codes."""
    return delays.approx_distinct_codes(flights(spark, data_dir), "origin", rsd=0.01)


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, approximate 50th, 90th and 99th percentiles of departure delay."""
    out = delays.approx_quantiles_by_group(
        flights(spark, data_dir), "origin", "dep_delay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.select("origin", "n", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


DELAY_SCATTER_BINS_SQL = """
SELECT CAST(FLOOR(dep_delay / 10.0) AS BIGINT) AS x_bin, CAST(FLOOR(arr_delay / 10.0) AS BIGINT) AS y_bin,
       COUNT(*) AS num_points
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY 1, 2
"""


def delay_scatter_bins(spark: SparkSession, data_dir: str, width: float = 10.0) -> DataFrame:
    """Point counts of (departure, arrival) delay pairs on a grid of 10-minute cells."""
    return delays.scatter_bins(flights(spark, data_dir), "dep_delay", "arr_delay", width)


INVALID_CLOCK_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS num_rows,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE {c} BETWEEN 0 AND 2359 AND {c} % 100 < 60) AS valid_count,
       COUNT(*) FILTER (WHERE {c} = 2400) AS midnight_2400_count,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 2400
                        AND NOT ({c} BETWEEN 0 AND 2359 AND {c} % 100 < 60)) AS invalid_count
FROM flights"""
    for c in CLOCK_COLUMNS
)


def invalid_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, 2400-midnight, invalid and missing value counts of each HHMM clock column."""
    return profiling.clock_quality(flights(spark, data_dir), CLOCK_COLUMNS)


# ---------------------------------------------------------------- projections, filters, sorts

SELECT_CARRIER_SQL = "SELECT carrier FROM flights"


def select_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier column, one row per departure."""
    return flights(spark, data_dir).select("carrier")


FILTER_DEST_SFO_SQL = "SELECT * FROM flights WHERE dest = 'SFO'"


def filter_dest_sfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures whose destination is exactly 'SFO' (the predicate is pushed into the scan)."""
    return flights(spark, data_dir).where(F.col("dest") == F.lit("SFO"))


ADD_ON_TIME_SQL = "SELECT *, arr_delay <= 0 AS on_time FROM flights"


def add_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departure with an ``on_time`` flag: arrival delay of zero or less; NULL when unknown."""
    return flights(spark, data_dir).withColumn("on_time", on_time("arr_delay"))


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures with no missing value in any column (NaN counts as missing)."""
    return flights(spark, data_dir).dropna(how="any")


RENAME_COLUMNS_SQL = """
SELECT flight_id, year, month, day, dep_time, sched_dep_time, dep_delay AS departure_delay, arr_time,
       sched_arr_time, arr_delay AS arrival_delay, carrier, flight, tailnum, origin, dest, air_time, distance,
       hour, minute, time_hour, reported_at
FROM flights
"""


def rename_columns(spark: SparkSession, data_dir: str,
                   mapping: dict[str, str] | None = None) -> DataFrame:
    """The feed with its delay columns renamed in place; names not in the table are ignored."""
    mapping = mapping or {"dep_delay": "departure_delay", "arr_delay": "arrival_delay"}
    return flights(spark, data_dir).withColumnsRenamed(mapping)


TRANSMUTE_COLUMNS_SQL = """
SELECT flight_id, carrier || CAST(flight AS VARCHAR) AS flight_code, arr_delay <= 0 AS on_time FROM flights
"""


def transmute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only computed columns: flight id, flight code and on-time flag."""
    return flights(spark, data_dir).select(
        "flight_id", flight_code("carrier", "flight").alias("flight_code"), on_time("arr_delay").alias("on_time"))


FLIGHT_CODES_SQL = """
SELECT flight_id, carrier, flight, carrier || CAST(flight AS VARCHAR) AS flight_code FROM flights
"""


def flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each departure's flight code: carrier as stored followed by the flight number."""
    return flights(spark, data_dir).select("flight_id", "carrier", "flight",
                                           flight_code("carrier", "flight").alias("flight_code"))


SORT_BY_DATE_SQL = "SELECT * FROM flights ORDER BY month NULLS FIRST, day NULLS FIRST, flight_id NULLS FIRST"


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departures in ascending (month, day) order (a range-partitioned distributed sort).

    flight_id breaks ties: a date has no natural order of its own, and with
    only 366 dates the range partitioner could not otherwise split a busy
    date across tasks.
    """
    return flights(spark, data_dir).orderBy(F.col("month").asc(), F.col("day").asc(), F.col("flight_id").asc())


SORT_BY_DATE_DESC_SQL = "SELECT * FROM flights ORDER BY month DESC NULLS LAST, day DESC NULLS LAST, flight_id DESC NULLS LAST"


def sort_by_date_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departures in descending (month, day) order, flight_id breaking ties."""
    return flights(spark, data_dir).orderBy(F.col("month").desc(), F.col("day").desc(), F.col("flight_id").desc())


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A preview of ``n`` departures in no particular order (reads only what it needs)."""
    return flights(spark, data_dir).limit(n)


def first_rows_by_date(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` departures in (month, day) order: a top-k, not a full sort."""
    return flights(spark, data_dir).orderBy("month", "day", "flight_id").limit(k)


REGISTER_FLIGHTS_VIEW_SQL = "SELECT * FROM flights"


def register_flights_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the feed under the SQL name ``flights`` (replacing any earlier binding) and read it back."""
    bind_view(flights(spark, data_dir), "flights")
    return spark.sql("SELECT * FROM flights")


# ---------------------------------------------------------------- further feed reports

DELAY_BY_HOUR_OF_DAY_SQL = """
SELECT origin, hour, COUNT(*) AS num_departures, AVG(dep_delay) AS avg_dep_delay, AVG(arr_delay) AS avg_arr_delay
FROM flights GROUP BY origin, hour
"""


def delay_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and scheduled departure hour: departures and mean departure and arrival delay."""
    return flights(spark, data_dir).groupBy("origin", "hour").agg(
        F.count(F.lit(1)).alias("num_departures"), F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"))


LATENESS_BOUNDS = [60, 360, 1440, 10080]
LATENESS_LABELS = ["within_1h", "within_6h", "within_1d", "within_7d", "later"]

FEED_LATENESS_BY_MONTH_SQL = """
WITH l AS (
  SELECT month, floor((epoch_us(reported_at) - epoch_us(time_hour)) / 60000000.0) AS m FROM flights
)
SELECT month, COUNT(*) AS num_records, COUNT(*) FILTER (WHERE m IS NULL) AS unknown,
       COUNT(*) FILTER (WHERE m < 0) AS early,
       COUNT(*) FILTER (WHERE m BETWEEN 0 AND 60) AS within_1h,
       COUNT(*) FILTER (WHERE m BETWEEN 61 AND 360) AS within_6h,
       COUNT(*) FILTER (WHERE m BETWEEN 361 AND 1440) AS within_1d,
       COUNT(*) FILTER (WHERE m BETWEEN 1441 AND 10080) AS within_7d,
       COUNT(*) FILTER (WHERE m >= 10081) AS later
FROM l GROUP BY month
"""


def feed_lateness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of flight: how long records took to reach the feed after their scheduled hour,
    counted in buckets (1 hour, 6 hours, 1 day, 7 days, later)."""
    return profiling.lateness_buckets(flights(spark, data_dir), "time_hour", "reported_at", "month",
                                      LATENESS_BOUNDS, LATENESS_LABELS)


CARRIER_CODE_VARIANTS_SQL = """
WITH v AS (
  SELECT upper(trim(carrier)) AS normalized, carrier AS variant, COUNT(*) AS num_rows
  FROM flights WHERE carrier IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM v WHERE normalized IN (SELECT normalized FROM v GROUP BY normalized HAVING COUNT(*) > 1)
"""


def carrier_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes stored in more than one spelling (case, blanks), with the rows of each spelling."""
    return profiling.case_variants(flights(spark, data_dir), "carrier")


def delay_propagation_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, how far an aircraft's late arrival carries over into the delay of its next departure.

    Flights of an aircraft are ordered within each day, and the last one of a
    day is carried to the aircraft's next day with flights, so no aircraft's
    whole history has to be sorted in one task. Both steps use the same
    partitions by aircraft and day; only one row for each day is shuffled again.
    """
    seconds = F.unix_seconds("time_hour") + F.col("minute") * 60
    rows = flights(spark, data_dir).where("tailnum IS NOT NULL AND dep_delay IS NOT NULL").select(
        "flight_id", "tailnum", "origin", "dep_delay", "arr_delay", seconds.alias("at"), F.floor(seconds / 86400).alias("day")).distinct().repartition("tailnum", "day")
    order = ["at", "flight_id", "origin", "dep_delay", "arr_delay"]  # all columns, so that both steps agree on the order
    in_day, by_day = Window.partitionBy("tailnum", "day").orderBy(order), Window.partitionBy("tailnum").orderBy("day")
    # A flight without a time has no pair. Asking for its day here would filter only one of two equal shuffles, and both would run.
    within = rows.withColumn("before", F.lag("arr_delay").over(in_day)).where("at IS NOT NULL").select("origin", "dep_delay", "before")
    days = rows.groupBy("tailnum", "day").agg(F.min(F.struct(order)).alias("first"), F.max(F.struct(order)).alias("last"))
    across = days.select("day", "first.origin", "first.dep_delay", F.lag("last.arr_delay").over(by_day).alias("before")).where("day IS NOT NULL").drop("day")
    pairs = within.unionByName(across).where("before IS NOT NULL")
    spread = F.stddev_pop("before") * F.stddev_pop("dep_delay")
    return pairs.groupBy("origin").agg(
        F.count(F.lit(1)).alias("num_pairs"), F.count_if(F.col("before") > 0).alias("num_late_arrivals"),
        F.count_if((F.col("before") > 0) & (F.col("dep_delay") > 0)).alias("num_carried"),
        F.try_divide(F.covar_pop("before", "dep_delay"), spread).alias("corr"))


DELAY_PROPAGATION_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE tailnum IS NOT NULL AND dep_delay IS NOT NULL),
p AS (SELECT origin, dep_delay, lag(arr_delay) OVER (PARTITION BY tailnum ORDER BY time_hour + minute * INTERVAL 1 MINUTE, flight_id) AS b FROM f)
SELECT origin, count(*) AS num_pairs, count(*) FILTER (WHERE b > 0) AS num_late_arrivals,
       count(*) FILTER (WHERE b > 0 AND dep_delay > 0) AS num_carried, corr(b, dep_delay) AS corr
FROM p WHERE b IS NOT NULL GROUP BY origin
"""
