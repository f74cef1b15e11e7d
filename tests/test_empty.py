"""Jobs on an empty feed: counts are 0, sums and means NULL, fits fail with a clear error."""

from __future__ import annotations

import os

import pytest

from runway.plans import experiments, feed, ingest, models, scoring
from runway.sources.tables import FLIGHTS_SCHEMA


@pytest.fixture(scope="module")
def empty_dir(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], FLIGHTS_SCHEMA).write.parquet(os.path.join(folder, "flights.parquet"))
    for name in ("arrival_requests", "flights_csv", "run_args", "run_metrics"):
        src = spark.read.parquet(f"{odd}/{name}.parquet")
        src.limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_counts_and_sums(spark, empty_dir):
    assert feed.count_flights(spark, empty_dir).first().num_rows == 0
    assert feed.num_carriers(spark, empty_dir).first().num_carriers == 0
    sums = feed.total_delay_minutes(spark, empty_dir).first()
    assert sums.total_dep_delay is None and sums.total_arr_delay is None
    desc = feed.describe_delays(spark, empty_dir).collect()
    assert [(r.column_name, r["count"], r.mean, r.stddev, r.min) for r in desc] == [
        ("arr_delay", 0, None, None, None), ("dep_delay", 0, None, None, None)]
    corr = feed.delay_correlation(spark, empty_dir).first()
    assert corr.num_pairs == 0 and corr.corr is None
    for job in (feed.delay_by_origin_bos, feed.on_time_rate_by_month_origin, feed.worst_carriers_top_k,
                feed.delay_scatter_bins, scoring.score_arrival_times, scoring.score_json_requests):
        assert job(spark, empty_dir).count() == 0
    assert len(feed.schema_profile(spark, empty_dir).collect()) == len(FLIGHTS_SCHEMA.fields)


def test_fits_fail_clearly(spark, empty_dir):
    for job in (models.linreg_fit, models.linreg_fit_no_intercept, models.delay_model_training,
                experiments.intercept_experiment):
        with pytest.raises(Exception, match="zero rows"):
            job(spark, empty_dir).collect()


def test_runs_from_arguments_report_failures_per_run(spark, empty_dir, odd, scratch):
    # Real submitted runs against an empty feed: every valid run fails alone, none stops the others.
    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in ("flights",):
        spark.read.parquet(f"{empty_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{odd}/run_args.parquet").write.parquet(f"{folder}/run_args.parquet")
    out = experiments.experiment_runs_from_args(spark, folder, os.path.join(scratch, "metrics")).collect()
    assert len(out) == 40
    assert all(r.r_squared is None for r in out)
    assert all((r.test_rows == 0) for r in out if r.valid)


def test_empty_csv_lines_and_dedupe(spark, empty_dir, scratch):
    assert ingest.dedupe_flights(spark, empty_dir, os.path.join(scratch, "d")).count() == 0
    with pytest.raises(ValueError, match="header"):
        ingest.infer_csv_schema(spark, empty_dir)
