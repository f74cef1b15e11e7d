"""Feed reports, profiles and projections against SQL stating their results."""

from __future__ import annotations

import pytest

from runway.plans import feed
from tests.oracle import assert_matches_sql

WITH_SQL = [
    ("delay_by_origin_bos", feed.DELAY_BY_ORIGIN_BOS_SQL, True),
    ("delay_by_origin_sql", feed.DELAY_BY_ORIGIN_BOS_SQL, True),
    ("group_count_mean_origin", feed.GROUP_COUNT_MEAN_ORIGIN_SQL, False),
    ("delay_by_origin_all_dests", feed.DELAY_BY_ORIGIN_ALL_DESTS_SQL, False),
    ("on_time_rate_by_month_origin", feed.ON_TIME_RATE_BY_MONTH_ORIGIN_SQL, False),
    ("daily_departure_counts", feed.DAILY_DEPARTURE_COUNTS_SQL, True),
    ("worst_carriers_top_k", feed.WORST_CARRIERS_TOP_K_SQL, True),
    ("carrier_delay_describe", feed.CARRIER_DELAY_DESCRIBE_SQL, False),
    ("count_flights", feed.COUNT_FLIGHTS_SQL, False),
    ("describe_delays", feed.DESCRIBE_DELAYS_SQL, True),
    ("distinct_carriers", feed.DISTINCT_CARRIERS_SQL, False),
    ("num_carriers", feed.NUM_CARRIERS_SQL, False),
    ("total_delay_minutes", feed.TOTAL_DELAY_MINUTES_SQL, False),
    ("delay_correlation", feed.DELAY_CORRELATION_SQL, False),
    ("delay_scatter_bins", feed.DELAY_SCATTER_BINS_SQL, False),
    ("invalid_clock_report", feed.INVALID_CLOCK_REPORT_SQL, True),
    ("select_carrier", feed.SELECT_CARRIER_SQL, False),
    ("filter_dest_sfo", feed.FILTER_DEST_SFO_SQL, False),
    ("add_on_time", feed.ADD_ON_TIME_SQL, False),
    ("rename_columns", feed.RENAME_COLUMNS_SQL, False),
    ("transmute_columns", feed.TRANSMUTE_COLUMNS_SQL, False),
    ("flight_codes", feed.FLIGHT_CODES_SQL, False),
    ("register_flights_view", feed.REGISTER_FLIGHTS_VIEW_SQL, False),
    ("delay_by_hour_of_day", feed.DELAY_BY_HOUR_OF_DAY_SQL, False),
    ("feed_lateness_by_month", feed.FEED_LATENESS_BY_MONTH_SQL, False),
    ("carrier_code_variants", feed.CARRIER_CODE_VARIANTS_SQL, False),
    ("sort_by_date", feed.SORT_BY_DATE_SQL, True),
    ("sort_by_date_desc", feed.SORT_BY_DATE_DESC_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", WITH_SQL, ids=[w[0] for w in WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, name, sql, ordered, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(feed, name)(spark, data_dir), data_dir, sql, ordered=ordered)


def _is_sorted(keys, descending=False):
    pairs = list(zip(keys, keys[1:]))
    return all((a >= b) if descending else (a <= b) for a, b in pairs)


def test_sorts_order_rows(spark, odd):
    asc = [(r.month, r.day) for r in feed.sort_by_date(spark, odd).select("month", "day").collect()]
    desc = [(r.month, r.day) for r in feed.sort_by_date_desc(spark, odd).select("month", "day").collect()]
    n = spark.read.parquet(f"{odd}/flights.parquet").count()
    assert len(asc) == len(desc) == n
    assert _is_sorted(asc) and _is_sorted(desc, descending=True)


def test_null_and_nan_order_and_dropping(spark):
    # Invented values: NULL sorts first ascending and last descending; NaN sorts above numbers.
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "v double")
    from pyspark.sql import functions as F

    asc = [r.v for r in df.orderBy("v").collect()]
    assert asc[0] is None and asc[1] == 1.0 and asc[2] != asc[2]
    desc = [r.v for r in df.orderBy(F.col("v").desc()).collect()]
    assert desc[-1] is None
    assert [r.v for r in df.dropna().collect()] == [1.0]


def test_first_rows_and_preview(spark, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    first = feed.first_rows_by_date(spark, odd).collect()
    assert len(first) == 20
    keys = [(r.month, r.day) for r in first]
    assert _is_sorted(keys)
    assert flights.where((flights.month * 100 + flights.day) < (keys[-1][0] * 100 + keys[-1][1])).count() <= 20
    preview = feed.preview_rows(spark, odd)
    assert preview.count() == 20 and preview.columns == flights.columns
    assert preview.exceptAll(flights).count() == 0


def test_drop_missing_rows_keeps_only_complete_rows(spark, odd):
    out = feed.drop_missing_rows(spark, odd)
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    cond = None
    for c in flights.columns:
        part = flights[c].isNotNull()
        cond = part if cond is None else cond & part
    assert out.count() == flights.where(cond).count()
    assert out.columns == flights.columns


def test_profile_and_approximations(spark, odd):
    prof = feed.schema_profile(spark, odd).collect()
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    assert [r.column_name for r in prof] == flights.columns
    assert [r.position for r in prof] == list(range(1, len(flights.columns) + 1))
    for r in prof:
        assert r.null_count == flights.where(flights[r.column_name].isNull()).count()
    from pyspark.sql import functions as F

    exact = {r.origin: r.d for r in flights.groupBy("origin").agg(
        F.count_distinct(F.concat("carrier", F.col("flight").cast("string"))).alias("d")).collect()}
    for r in feed.approx_distinct_flight_codes(spark, odd).collect():
        assert abs(r.approx_codes - exact[r.origin]) <= 0.05 * exact[r.origin]
    pdf = flights.select("origin", "dep_delay").toPandas()
    import math

    for r in feed.delay_quantiles_approx(spark, odd).collect():
        vals = sorted(pdf[pdf.origin == r.origin].dep_delay.dropna().astype(int))
        assert r.n == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
