"""Bucketed tables: merges touch only their own buckets and leave the right rows."""

from __future__ import annotations

import os

import pytest

from runway.operators.experiments import merge_latest, upsert_latest
from runway.sources.buckets import merge_into_buckets, read_buckets


def _rows(spark, ids, at):
    # Made-up runs, tracked at second ``at``.
    return spark.createDataFrame([(i, float(at), at) for i in ids], "run_id bigint, value double, tracked_at int")


def _files(table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(table) for f in fs}


def test_small_merge_writes_its_own_buckets_only(spark, scratch):
    table = os.path.join(scratch, "latest")
    upsert_latest(spark, table, _rows(spark, [*range(500), None], 1))
    before = _files(table)
    merged = upsert_latest(spark, table, _rows(spark, [7, 8, 1000, None], 2).unionByName(_rows(spark, [9], 0)))
    after = _files(table)
    assert {f: after[f] for f in before} == before
    assert 1 <= len([f for f in after if f not in before and f.endswith(".parquet") and "/." not in f]) <= 5
    got = {r.run_id: r.tracked_at for r in merged.collect()}
    assert merged.count() == len(got) == 502
    assert {i for i, at in got.items() if at == 2} == {7, 8, 1000, None}
    assert merged.columns == ["run_id", "value", "tracked_at"]


def test_empty_batches_and_number_of_buckets(spark, scratch):
    table = os.path.join(scratch, "latest")
    none = _rows(spark, [1], 1).where("false")
    assert upsert_latest(spark, table, none).count() == 0 and read_buckets(spark, table) is None
    for buckets, at in ((3, 1), (50, 2)):
        merged = merge_into_buckets(_rows(spark, range(40), at), table, "run_id",
                                    lambda current, new: merge_latest(current, new), buckets)
    assert merged.count() == 40 and {r.tracked_at for r in merged.collect()} == {2}
    before = _files(table)
    assert upsert_latest(spark, table, none).count() == 40 and _files(table) == before


def test_rows_outside_of_buckets_are_not_overlooked(spark, scratch):
    table = os.path.join(scratch, "latest")
    _rows(spark, [1], 1).write.parquet(f"{table}/v=1")
    with pytest.raises(ValueError, match="outside of buckets"):
        upsert_latest(spark, table, _rows(spark, [2], 1))
