"""Experiment sweeps, argument parsing and metric tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from runway.operators import experiments as ex
from runway.plans import experiments
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [("parse_run_args", experiments.PARSE_RUN_ARGS_SQL),
                                      ("compare_experiment_runs", experiments.COMPARE_EXPERIMENT_RUNS_SQL),
                                      ("latest_run_metrics", experiments.LATEST_RUN_METRICS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_experiment_tables_match_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(experiments, name)(spark, data_dir), data_dir, sql,
                       ordered=name == "compare_experiment_runs")


def test_parse_arguments(spark):
    # Invented arguments as they might be typed.
    rows = [(1, "intercept", "FALSE"), (2, "intercept", " false"), (3, "intercept", None), (4, "intercept", ""),
            (5, "train_fraction", " 0.6 "), (6, "train_fraction", "0,7"), (7, "train_fraction", None),
            (8, "train_fraction", "NaN"), (9, "train_fraction", "1e-1"), (10, "train_fraction", "1"),
            (11, "train_fraction", ".3"), (12, "train_fraction", "abc"), (13, "train_fraction", "-0.2")]
    df = spark.createDataFrame(rows, "run_id long, experiment string, argument string")
    got = {r.run_id: r for r in ex.parse_run_args(df).collect()}
    assert [got[i].fit_intercept for i in (1, 2, 3, 4)] == [False, True, True, True]
    assert [got[i].train_fraction for i in range(5, 14)] == [0.6, None, 0.7, None, 0.1, 1.0, 0.3, None, -0.2]
    assert [got[i].valid for i in range(5, 14)] == [True, False, True, False, True, False, True, False, False]


def test_sweeps_are_consistent(spark, sf001):
    grid = {(r.train_fraction, r.fit_intercept): r for r in experiments.r2_definitions_grid(spark, sf001).collect()}
    inter = {r.fit_intercept: r for r in experiments.intercept_experiment(spark, sf001).collect()}
    assert inter[True].r_squared == round(grid[(0.7, True)].centered, 4)
    assert inter[False].r_squared == round(grid[(0.7, False)].through_origin, 4)
    assert inter[True].definition == "centered" and inter[False].definition == "through_origin"
    assert inter[False].intercept == 0.0
    fr = {r.train_fraction: r for r in experiments.train_fraction_experiment(spark, sf001).collect()}
    assert set(fr) == {0.5, 0.7, 0.9}
    n = spark.read.parquet(f"{sf001}/flights.parquet").where(
        "dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND distance IS NOT NULL").count()
    for p, r in fr.items():
        assert r.train_rows + r.test_rows == n
        assert abs(r.train_rows - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    for v in grid.values():
        assert max(v.centered, v.through_origin, v.squared_corr) <= 1
    with pytest.raises(ValueError):
        experiments.train_fraction_experiment(spark, sf001, fractions=[0.5, 1.5])


def test_bround_half_even(spark):
    df = spark.createDataFrame([(0.03125,), (0.03135,), (0.98765,)], "v double")
    assert [r[0] for r in df.select(ex.round4(F.col("v"))).collect()] == [0.0312, 0.0314, 0.9876]


def test_repeat_splits(spark, sf001):
    rows = {r.fit_intercept: r for r in experiments.r2_repeat_splits(spark, sf001).collect()}
    for r in rows.values():
        assert r.runs == 10
        assert r.min_r2 <= r.mean_r2 <= r.max_r2 <= 1
        assert r.stddev_r2 > 0


def test_runs_from_arguments(spark, odd, scratch):
    table = os.path.join(scratch, "metrics")
    out = {r.run_id: r for r in experiments.experiment_runs_from_args(spark, odd, table).collect()}
    args = {r.run_id: r for r in experiments.parse_run_args(spark, odd).collect()}
    assert set(out) == set(args)
    for rid, r in out.items():
        assert r.valid == args[rid].valid
        if r.valid:
            assert r.r_squared is not None and r.test_rows > 0
            assert r.definition == ("squared_corr" if r.experiment == "train_fraction"
                                    else ("centered" if r.fit_intercept else "through_origin"))
        else:
            assert r.r_squared is None and r.definition is None
    tracked = spark.read.parquet(table)
    assert tracked.count() == sum(1 for r in out.values() if r.valid)


def test_record_metrics_appends(spark, sf001, scratch):
    table = os.path.join(scratch, "metrics")
    first = experiments.record_experiment_metrics(spark, sf001, table).collect()
    assert len(first) == 5
    assert len({r.run_id for r in first}) == 5
    second = experiments.record_experiment_metrics(spark, sf001, table).collect()
    assert sorted(first) == sorted(second)
    assert spark.read.parquet(table).count() == 10


def test_latest_metrics_merge_is_idempotent(spark, odd, scratch):
    table = os.path.join(scratch, "latest")
    metrics = spark.read.parquet(f"{odd}/run_metrics.parquet")
    early = metrics.where("tracked_at < '2023-07-01'")
    late = metrics.where("tracked_at >= '2023-07-01'")
    ex.upsert_latest(spark, table, late)
    ex.upsert_latest(spark, table, early)
    merged = ex.upsert_latest(spark, table, early)
    direct = ex.latest_per_run(metrics)
    assert sorted(merged.collect()) == sorted(direct.collect())
    assert merged.count() == metrics.select("run_id").distinct().count()


def test_upsert_skips_an_unfinished_version(spark, odd, scratch):
    table = os.path.join(scratch, "latest")
    # An unfinished version folder (no _SUCCESS marker), as a crashed merge would leave it.
    os.makedirs(os.path.join(table, "v=1"))
    with open(os.path.join(table, "v=1", "part-0.parquet"), "w") as f:
        f.write("not parquet")
    metrics = spark.read.parquet(f"{odd}/run_metrics.parquet")
    merged = ex.upsert_latest(spark, table, metrics)
    assert merged.count() == metrics.select("run_id").distinct().count()
    assert os.path.exists(os.path.join(table, "v=2", "_SUCCESS"))
