"""Arrival-time scoring: golden cases, invalid-clock policies, SQL oracles and JSON requests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runway.functions import clock
from runway.operators.requests import score_requests
from runway.plans import scoring
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

# (sched_arr_time, dep_delay, expected HHMM with the default policy, expected with "roll")
GOLDEN = [
    (724, 43.0, 801, 801),
    (724, 0.0, 718, 718),
    (724, 45.0, 804, 804),
    (1200, -5.0, 1149, 1149),
    (724, 43.5, 802, 802),
    (2350, 30.0, 14, 14),
    (5, -10.0, 2348, 2348),
    (2359, 7.0, 0, 0),
    (1000, 1500.0, 1124, 1124),
    (2400, 0.0, None, 2354),
    (775, 0.0, None, 809),
    (-5, 1.0, None, None),
    (724, None, None, None),
    (None, 3.0, None, None),
]


def test_golden_cases(spark):
    df = spark.createDataFrame([(t, d) for t, d, _, _ in GOLDEN], "t int, d double")
    got = df.select(
        clock.predicted_arrival_clock("t", "d").alias("p"),
        clock.predicted_arrival_clock("t", "d", on_invalid="roll").alias("r"),
    ).collect()
    assert [(r.p, r.r) for r in got] == [(p, r) for _, _, p, r in GOLDEN]


def test_error_policy_raises_on_invalid_clock(spark):
    df = spark.createDataFrame([(2400, 0.0)], "t int, d double")
    with pytest.raises(Exception, match="invalid HHMM"):
        df.select(clock.predicted_arrival_clock("t", "d", on_invalid="error")).collect()


def test_clock_helpers(spark):
    df = spark.createDataFrame([(0, 14), (24, 0), (7, 75), (-1, 30)], "h int, m int")
    assert [r[0] for r in df.select(clock.encode_clock("h", "m")).collect()] == [14, 0, 815, 2330]
    df2 = spark.createDataFrame([(5, -16.1), (1439, 1.0), (0, -0.0000001)], "m int, s double")
    assert [r[0] for r in df2.select(clock.add_minutes_to_minute_of_day("m", "s")).collect()] == [1428, 0, 1439]


SQL_JOBS = [
    ("score_arrival_times", scoring.SCORE_ARRIVAL_TIMES_SQL),
    ("score_arrival_times_roll", scoring.SCORE_ARRIVAL_TIMES_ROLL_SQL),
    ("clock_decode", scoring.CLOCK_DECODE_SQL),
    ("clock_encode", scoring.CLOCK_ENCODE_SQL),
    ("clock_add_minutes", scoring.CLOCK_ADD_MINUTES_SQL),
    ("predicted_arrival_delay", scoring.PREDICTED_ARRIVAL_DELAY_SQL),
    ("scoring_accuracy_on_flights", scoring.SCORING_ACCURACY_ON_FLIGHTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[s[0] for s in SQL_JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scoring_jobs_match_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(scoring, name)(spark, data_dir), data_dir, sql)


def test_scoring_plan_stays_in_codegen(spark, sf001):
    plan = scoring.score_arrival_times(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_fitted_model_scoring_agrees_with_its_line(spark, sf001):
    out = scoring.scoring_with_fitted_model(spark, sf001)
    row = out.select("slope", "intercept").first()
    check = out.select(
        "pred_arr_time",
        clock.predicted_arrival_clock("sched_arr_time", "dep_delay", row.slope, row.intercept).alias("p"))
    assert check.where(~F.col("pred_arr_time").eqNullSafe(F.col("p"))).count() == 0
    assert abs(row.slope - 1.0) < 0.1


# Request bodies invented for the test, covering each status.
REQUESTS = [
    (1, '{"sched_arr_time": 724, "dep_delay": 43}', "ok", 801),
    (2, '{"dep_delay":43.5,"sched_arr_time":724,"note":"d\\u00e9j\\u00e0 vu"}', "ok", 802),
    (3, '{"sched_arr_time": 2350, "dep_delay": 30, "carrier": "QA"}', "ok", 14),
    (4, '{"sched_arr_time": 5, "dep_delay": -10}', "ok", 2348),
    (5, '{"sched_arr_time": 2400, "dep_delay": 0}', "invalid_clock", None),
    (6, '{"sched_arr_time": 775, "dep_delay": 0}', "invalid_clock", None),
    (7, '{"sched_arr_time": -5, "dep_delay": 1.5}', "invalid_clock", None),
    (8, '{"sched_arr_time": "724", "dep_delay": 43}', "malformed", None),
    (9, '{"sched_arr_time": 724}', "malformed", None),
    (10, '{"sched_arr_time": 724, "dep_delay": null}', "malformed", None),
    (11, "ping", "malformed", None),
    (12, "", "malformed", None),
    (13, "null", "malformed", None),
    (14, "[]", "malformed", None),
    (15, '{"sched_arr_time": 413, "dep_delay"', "malformed", None),
    (16, '{sched_arr_time: 1918}', "malformed", None),
    (17, '{"sched_arr_time": 724, "dep_delay": "43"}', "malformed", None),
    (18, '{"sched_arr_time": 1115, "dep_delay": 2880, "note": "a", "note": "b"}', "ok", 1206),
    (1, '{"sched_arr_time": 724, "dep_delay": 43}', "ok", 801),
]


def test_json_requests(spark):
    df = spark.createDataFrame([(i, b) for i, b, _, _ in REQUESTS], "request_id long, body string")
    got = {r.request_id: r for r in score_requests(df).collect()}
    assert len(got) == 18
    for i, _, status, pred in REQUESTS:
        assert got[i].status == status, (i, got[i])
        assert got[i].pred_arr_time == pred, (i, got[i])
        assert got[i].response == (None if pred is None else '{"pred_arr_time":%d}' % pred)


def test_json_request_job_on_tables(spark, odd):
    out = scoring.score_json_requests(spark, odd)
    n_ids = spark.read.parquet(f"{odd}/arrival_requests.parquet").select("request_id").distinct().count()
    rows = out.collect()
    assert len(rows) == n_ids
    statuses = {r.status for r in rows}
    assert statuses == {"ok", "invalid_clock", "malformed"}
    assert all((r.status == "ok") == (r.response is not None) for r in rows)
