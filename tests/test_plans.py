"""Physical plans: pushed filters, pruned columns, few exchanges and no Python evaluation."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from runway.plans import experiments, feed, models, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _nodes(text: str, name: str) -> int:
    """How many operators of this name the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {name}", text, flags=re.M))


def test_flagship_pushes_filter_and_prunes_columns(spark, sf001):
    text = _formatted(feed.delay_by_origin_bos(spark, sf001))
    assert "PushedFilters: [IsNotNull(dest), EqualTo(dest,BOS)]" in text
    assert "ReadSchema: struct<dep_delay:int,origin:string,dest:string>" in text
    assert "partial_count" in text and "partial_avg" in text


def test_scoring_is_one_narrow_stage(spark, sf001):
    plan = _plan(scoring.score_arrival_times(spark, sf001))
    assert "Exchange" not in plan


def test_fit_is_one_scan_and_one_tiny_exchange(spark, sf001):
    text = _formatted(models.linreg_fit(spark, sf001))
    assert _nodes(text, "Scan parquet") == 1
    assert _nodes(text, "Exchange") == 1 and "SinglePartition" in text
    assert "ReadSchema: struct<dep_delay:int,arr_delay:int>" in text


def test_sweep_reads_the_feed_once(spark, sf001):
    text = _formatted(experiments.r2_definitions_grid(spark, sf001))
    assert _nodes(text, "Scan parquet") == 1


def test_delay_propagation_reads_the_flights_once(spark, sf001):
    df = feed.delay_propagation_by_aircraft(spark, sf001)
    df.collect()
    ran = _plan(df).split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1 and ran.count("ReusedExchange") == 1


FEED_JOBS = [n for n, f in inspect.getmembers(feed, inspect.isfunction)
             if f.__module__ == feed.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]]
SCORING_JOBS = ["score_arrival_times", "score_arrival_times_roll", "clock_decode", "clock_encode", "clock_add_minutes",
                "predicted_arrival_delay", "scoring_accuracy_on_flights", "score_json_requests"]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_jobs_run_no_python(spark, sf0001, name):
    plan = _plan(getattr(feed, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", SCORING_JOBS)
def test_scoring_jobs_run_no_python(spark, sf0001, name):
    plan = _plan(getattr(scoring, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_many_run_sweep_reads_the_feed_once(spark, sf001):
    text = _formatted(experiments.r2_repeat_splits(spark, sf001))
    assert _nodes(text, "Scan parquet") == 1
    assert "Python" not in text


@pytest.mark.parametrize("name", FEED_JOBS)
def test_grouped_feed_jobs_aggregate_before_shuffling(spark, sf0001, name):
    # A key holding a third of the rows must be merged per task before any hash exchange.
    plan = _plan(getattr(feed, name)(spark, sf0001))
    if "Exchange hashpartitioning" in plan and "HashAggregate" in plan:
        assert "partial_" in plan or "functions=[]" in plan
    # Windows may only run within keys that stay small, or over one row for each carrier.
    keys = {"worst_carriers_top_k": {"carrier", "avg_arr_delay"}, "delay_propagation_by_aircraft": {"tailnum", "day"}}
    for found in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert name == "carrier_code_variants" or set(re.findall(r"(\w+)#", found)) <= keys[name]
