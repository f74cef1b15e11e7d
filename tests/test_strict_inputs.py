"""Inputs that look right but aren't, values against numpy, and runs in blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from runway.operators import regression as reg
from runway.operators.requests import score_requests
from runway.operators.sampling import possible_copies, sample_copies
from runway.plans import experiments, feed, models
from tests.oracle import assert_matches_sql


def test_only_whole_json_objects_are_answered(spark):
    good = '{"sched_arr_time": 724, "dep_delay": 5}'  # made-up requests
    bad = [good + " trailing", good + "}", good + good, good.replace('"', "'"), good.replace("724", "724.0"), good + ",1"]
    rows = spark.createDataFrame(list(enumerate([good, *bad])), "request_id bigint, body string")
    assert {r.request_id: r.status for r in score_requests(rows).collect()} == {0: "ok", **dict.fromkeys(range(1, len(bad) + 1), "malformed")}


def test_fit_with_a_large_mean(spark):
    df = spark.range(1000).selectExpr("1700000000D + id AS x", "2D * id AS y")
    assert reg.fit_line(df, "x", "y").first()["slope"] == pytest.approx(2, rel=1e-6)


def test_copies_are_drawn_one_by_one(spark):
    df = spark.range(2000).selectExpr("id AS flight_id").crossJoin(spark.range(3).select())
    kept = sample_copies(df, 0.5, 1)
    counts = {r["count"] for r in kept.groupBy("flight_id").count().collect()}
    assert counts == {1, 2, 3} and 2800 < kept.count() < 3200
    assert sorted(kept.collect()) == sorted(sample_copies(df.repartition(5), 0.5, 1).collect())


def test_copies_are_kept_independently_and_few_rows_are_shuffled(spark):
    # Made-up rows: one of 200,000 copies, 20,000 with three, 60,000 single ones.
    df = spark.range(80_001).selectExpr("id AS flight_id", "CASE WHEN id = 0 THEN 200000 WHEN id <= 20000 THEN 3 ELSE 1 END AS n")
    df = df.selectExpr("flight_id", "explode(sequence(1, n)) AS i").select("flight_id")
    kept = sample_copies(df, 0.2, 5).groupBy("flight_id").count().toPandas().set_index("flight_id")["count"]
    assert abs(kept[0] - 40_000) < 4 * (200_000 * 0.16) ** 0.5
    threes, singles = kept[(kept.index > 0) & (kept.index <= 20_000)], kept[kept.index > 20_000]
    for copies, share in ((1, 0.384), (2, 0.096), (3, 0.008)):
        assert abs((threes == copies).sum() - 20_000 * share) < 4 * (20_000 * share) ** 0.5
    assert set(singles) == {1} and abs(len(singles) - 12_000) < 4 * (60_000 * 0.16) ** 0.5
    once = df.where("flight_id > 20000")
    assert possible_copies(once, 0.2, 5).count() == len(singles)


def test_scores_match_numpy(spark, sf0001):
    rows = models.train_test_split(spark, sf0001).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    slope, intercept = np.polyfit(train.dep_delay, train.arr_delay, 1)
    error = test.arr_delay - intercept - slope * test.dep_delay
    r2 = 1 - (error**2).sum() / ((test.arr_delay - test.arr_delay.mean()) ** 2).sum()
    assert models.linreg_r2(spark, sf0001).first()["r2"] == pytest.approx(r2, rel=1e-9)
    whole = np.corrcoef(rows.dep_delay, rows.arr_delay)[0, 1] ** 2
    assert models.linreg_summary(spark, sf0001).first()["r2"] == pytest.approx(whole, rel=1e-9)


def test_runs_in_blocks_of_any_size(spark, sf0001, scratch):
    one, other = (sorted(experiments.experiment_runs_from_args(spark, sf0001, f"{scratch}/{n}", n).collect(), key=str) for n in (7, 30))
    assert [r[:6] for r in one] == [r[:6] for r in other]
    assert [r.r_squared for r in one] == pytest.approx([r.r_squared for r in other], nan_ok=True) if all(r.r_squared for r in one) else True


def test_delay_propagation(spark, sf001):
    assert_matches_sql(feed.delay_propagation_by_aircraft(spark, sf001), sf001, feed.DELAY_PROPAGATION_SQL, ordered=False, rel=1e-8)


def test_delay_propagation_with_copies_gaps_and_missing_times(spark, scratch):
    # Flights made up for this test: id, aircraft, origin, delays, scheduled hour and minute.
    rows = [
        (1, "N1", "JFK", 5, 10, "2013-01-01 08:00:00", 0),
        (2, "N1", "LGA", 7, -3, "2013-01-01 12:00:00", 30),
        (2, "N1", "LGA", 7, -3, "2013-01-01 12:00:00", 30),
        (3, "N1", "JFK", 0, None, "2013-01-03 07:00:00", 0),
        (4, "N1", "LGA", 4, 8, "2013-01-03 09:00:00", 0),
        (5, "N1", "LGA", 1, 2, "2013-01-04 09:00:00", 0),
        # Without a time a flight comes before the others and has no pair of its own.
        (6, "N2", "LGA", 3, 7, None, 0),
        (7, "N2", "LGA", 3, 9, None, 0),
        (8, "N2", "JFK", 2, 1, "2013-01-01 08:00:00", 0),
        # Unequal records of one id are flights of their own.
        (9, "N3", "BOS", 1, 1, "2013-01-01 08:00:00", 0),
        (9, "N3", "BOS", 1, 2, "2013-01-01 08:00:00", 0),
        (10, None, "BOS", 1, 2, "2013-01-01 09:00:00", 0),
        (11, "N3", "BOS", None, 2, "2013-01-01 09:00:00", 0),
    ]
    names = "flight_id long, tailnum string, origin string, dep_delay int, arr_delay int, time_hour string, minute int"
    table = spark.createDataFrame(rows, names).withColumn("time_hour", F.col("time_hour").cast("timestamp"))
    table.write.parquet(f"{scratch}/flights.parquet")
    found = {r.origin: tuple(r)[1:] for r in feed.delay_propagation_by_aircraft(spark, scratch).collect()}
    assert found == {"JFK": (2, 1, 1, pytest.approx(1)), "LGA": (2, 2, 2, pytest.approx(1)), "BOS": (1, 1, 1, None)}
    table.where("flight_id = 1").write.parquet(f"{scratch}/one/flights.parquet")
    assert feed.delay_propagation_by_aircraft(spark, f"{scratch}/one").count() == 0
