"""Model comparison from summed products against dense least squares in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from runway.operators.predictors import compare_predictors
from runway.plans import models

CATEGORIES = ["carrier", "origin", "dest", "month", "hour"]


def dense(rows: pd.DataFrame, label: str, predictor: str, numbers: list[str], categories: list[str]) -> dict[str, tuple]:
    y = rows[label].to_numpy(float)
    blocks = {c: rows[[c]].to_numpy(float) - rows[c].mean() for c in [predictor, *numbers]}
    blocks |= {c: pd.get_dummies(rows[c].astype(object).where(rows[c].notna(), "(null)")).to_numpy(float) for c in categories}
    out = {}
    for name in ["none", *numbers, *categories, "all"]:
        extra = [*numbers, *categories] if name == "all" else [] if name == "none" else [name]
        x = np.column_stack([np.ones(len(y)), *[blocks[c] for c in [predictor, *extra]]])
        x = x / np.maximum(np.abs(x).max(axis=0), 1e-300)
        fit, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-11)
        sst = ((y - y.mean()) ** 2).sum()
        r2 = 1 - ((y - x @ fit) ** 2).sum() / sst if sst else None
        out[name] = (len(y), rank, r2, None if r2 is None or rank == len(y) else 1 - (1 - r2) * (len(y) - 1) / (len(y) - rank))
    return out


def assert_same(found, expected):
    assert [r.added for r in found] == list(expected)
    for r in found:
        n, rank, r2, adjusted = expected[r.added]
        assert (r.num_rows, r.num_terms) == (n, rank), r
        assert (r.r2 is None) == (r2 is None) and (r2 is None or abs(r.r2 - r2) < 1e-9)
        assert (r.adjusted_r2 is None) == (adjusted is None) and (adjusted is None or abs(r.adjusted_r2 - adjusted) < 1e-8)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_delay_model_predictors(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/flights.parquet").dropna(subset=["arr_delay", "dep_delay", "distance"]).toPandas()
    found = models.delay_model_predictors(spark, data_dir).collect()
    assert_same(found, dense(rows, "arr_delay", "dep_delay", ["distance"], CATEGORIES))
    assert max(r.r2 for r in found) == found[-1].r2


def test_distance_that_follows_from_the_route_adds_no_term(spark):
    rng = np.random.default_rng(1)
    at, to = rng.integers(0, 3, 400), rng.integers(0, 9, 400)
    x = rng.integers(-20, 200, 400)
    rows = pd.DataFrame({"y": x + rng.integers(-9, 9, 400) + 3 * to, "x": x, "far": 100 * at + 37 * to, "origin": at, "dest": [None if t == 8 else str(t) for t in to]})
    found = compare_predictors(spark.createDataFrame(rows), "y", "x", ["far"], ["origin", "dest"]).collect()
    assert_same(found, dense(rows, "y", "x", ["far"], ["origin", "dest"]))
    assert found[-1].num_terms == 1 + 1 + 2 + 8


def test_large_means_and_small_tables(spark):
    rng = np.random.default_rng(2)
    x = 1_700_000_000 + rng.integers(0, 50, 300)
    rows = pd.DataFrame({"y": 2 * (x - 1_700_000_000) + rng.integers(0, 9, 300), "x": x, "far": rng.integers(0, 5, 300), "c": rng.integers(0, 4, 300)})
    df = spark.createDataFrame(rows)
    assert_same(compare_predictors(df, "y", "x", ["far"], ["c"]).collect(), dense(rows, "y", "x", ["far"], ["c"]))
    assert [(r.num_rows, r.num_terms, r.r2) for r in compare_predictors(df.limit(0), "y", "x", ["far"], ["c"]).collect()] == [(0, 0, None)] * 4
    one = compare_predictors(df.limit(1), "y", "x", [], ["c"]).collect()
    assert [(r.num_rows, r.num_terms, r.r2, r.adjusted_r2) for r in one] == [(1, 1, None, None)] * 3
