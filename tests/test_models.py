"""Delay models against brute-force numpy fits on the same rows and splits."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from runway.operators import regression as reg
from runway.operators.quantiles import exact_quantiles
from runway.plans import models
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


def _pairs(spark, data_dir):
    pdf = models.train_test_split(spark, data_dir).toPandas()
    return pdf


def _ols(x, y, intercept=True):
    if intercept:
        if np.all(x == x[0]):
            return float(np.mean(y)), 0.0
        b, a = np.polyfit(x, y, 1)
        return float(a), float(b)
    sxx = float(np.sum(x * x))
    return 0.0, (float(np.sum(x * y)) / sxx if sxx else 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_is_disjoint_complete_and_sized(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pdf = _pairs(spark, data_dir)
    n = len(pdf)
    cand = spark.read.parquet(f"{data_dir}/flights.parquet").where("dep_delay IS NOT NULL AND arr_delay IS NOT NULL")
    assert n == cand.count()
    n_train = int((pdf.split == "train").sum())
    assert abs(n_train - 0.7 * n) <= 4 * math.sqrt(n * 0.21) + 1
    # copies of a record share a side
    assert pdf.groupby("flight_id").split.nunique().max() == 1


def test_split_ignores_partitioning(spark, sf001):
    from runway.operators.sampling import label_split

    base = spark.read.parquet(f"{sf001}/flights.parquet").select("flight_id")
    a = label_split(base, 0.7, 42).groupBy("split").count().collect()
    b = label_split(base.repartition(13), 0.7, 42).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    ids_a = set(r.flight_id for r in label_split(base, 0.7, 7).where("split = 'train'").collect())
    ids_b = set(r.flight_id for r in label_split(base.repartition(5, "flight_id"), 0.7, 7).where("split = 'train'").collect())
    assert ids_a == ids_b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_scores_match_numpy(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pdf = _pairs(spark, data_dir)
    tr, te = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    x, y = tr.dep_delay.to_numpy(float), tr.arr_delay.to_numpy(float)
    xt, yt = te.dep_delay.to_numpy(float), te.arr_delay.to_numpy(float)
    a, b = _ols(x, y)
    pred = a + b * xt
    sse = float(np.sum((yt - pred) ** 2))
    centered = 1 - sse / float(np.sum((yt - yt.mean()) ** 2))
    row = models.delay_model_training(spark, data_dir).first()
    assert (row.train_rows, row.test_rows) == (len(tr), len(te))
    assert math.isclose(row.intercept, a, rel_tol=1e-9) and math.isclose(row.slope, b, rel_tol=1e-9)
    assert math.isclose(row.r2, centered, rel_tol=1e-9)
    corr2 = float(np.corrcoef(yt, pred)[0, 1] ** 2)
    assert math.isclose(models.linreg_r2_corr(spark, data_dir).first().r_squared, corr2, rel_tol=1e-9)
    predicted = models.linreg_predict(spark, data_dir).toPandas().sort_values("flight_id")
    assert len(predicted) == len(te)
    np.testing.assert_allclose(predicted.prediction.to_numpy(), a + b * predicted.dep_delay.to_numpy(float),
                               rtol=1e-9, atol=1e-9)
    a0, b0 = _ols(x, y, intercept=False)
    sse0 = float(np.sum((yt - b0 * xt) ** 2))
    grid = {(r.train_fraction, r.fit_intercept): r for r in models_grid(spark, data_dir)}
    assert math.isclose(grid[(0.7, False)].through_origin, 1 - sse0 / float(np.sum(yt * yt)), rel_tol=1e-9)
    assert math.isclose(grid[(0.7, True)].centered, centered, rel_tol=1e-9)
    assert grid[(0.7, True)].squared_corr == pytest.approx(grid[(0.7, False)].squared_corr, rel=1e-12)


def models_grid(spark, data_dir):
    from runway.plans import experiments

    return experiments.r2_definitions_grid(spark, data_dir).collect()


@pytest.mark.parametrize("name,sql", [("linreg_fit", models.LINREG_FIT_SQL),
                                      ("linreg_fit_no_intercept", models.LINREG_FIT_NO_INTERCEPT_SQL),
                                      ("linreg_by_origin", models.LINREG_BY_ORIGIN_SQL),
                                      ("route_delay_lines", models.ROUTE_DELAY_LINES_SQL),
                                      ("delay_model_by_month", models.DELAY_MODEL_BY_MONTH_SQL),
                                      ("assemble_features", models.ASSEMBLE_FEATURES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fits_match_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(models, name)(spark, data_dir), data_dir, sql, rel=1e-8)


def test_formula_fits_agree_with_moments(spark, sf001):
    moments = {r.term: r.estimate for r in models.linreg_fit(spark, sf001).collect()}
    formula = {r.term: r.estimate for r in models.linreg_fit_formula(spark, sf001).collect()}
    assert list(formula) == ["intercept", "dep_delay"]
    for t in moments:
        assert formula[t] == pytest.approx(moments[t], rel=1e-9)
    multi = models.linreg_fit_multi(spark, sf001).toPandas()
    assert list(multi.term) == ["intercept", "dep_delay", "distance"]
    pdf = spark.read.parquet(f"{sf001}/flights.parquet").select("dep_delay", "distance", "arr_delay").dropna().toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.dep_delay, pdf.distance]).astype(float)
    beta = np.linalg.lstsq(X, pdf.arr_delay.to_numpy(float), rcond=None)[0]
    np.testing.assert_allclose(multi.estimate.to_numpy(), beta, rtol=1e-7)


def test_summary_matches_numpy(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/flights.parquet").select("dep_delay", "arr_delay").dropna().toPandas()
    x, y = pdf.dep_delay.to_numpy(float), pdf.arr_delay.to_numpy(float)
    a, b = _ols(x, y)
    r = y - (a + b * x)
    n = len(x)
    sxx = float(np.sum((x - x.mean()) ** 2))
    s2 = float(np.sum(r * r)) / (n - 2)
    row = models.linreg_summary(spark, sf001).first()
    assert row.num_rows == n
    assert row.rmse == pytest.approx(math.sqrt(np.sum(r * r) / n), rel=1e-9)
    assert row.slope_std_error == pytest.approx(math.sqrt(s2 / sxx), rel=1e-9)
    assert row.intercept_std_error == pytest.approx(math.sqrt(s2 * (1 / n + x.mean() ** 2 / sxx)), rel=1e-9)
    expected = np.quantile(r, [0, 0.25, 0.5, 0.75, 1.0])
    got = [row.residual_min, row.residual_q1, row.residual_median, row.residual_q3, row.residual_max]
    np.testing.assert_allclose(got, expected, rtol=1e-9, atol=1e-9)
    approx = models.residual_quartiles_approx(spark, sf001).first()
    srt = np.sort(r)
    for q, v in [(0.25, approx.q1), (0.5, approx.median), (0.75, approx.q3)]:
        rank = int(np.searchsorted(srt, v, side="right"))
        assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


def test_exact_quantiles_with_ties_and_odd_rows(spark):
    # Small invented column with ties, a NULL and a single extreme value.
    vals = [5.0, 1.0, 1.0, None, 3.0, 3.0, 3.0, 100.0, -2.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(3)
    out = exact_quantiles(df, "v", [0.0, 0.1, 0.5, 0.9, 1.0], ["a", "b", "c", "d", "e"]).first()
    clean = np.array([v for v in vals if v is not None])
    np.testing.assert_allclose([out.a, out.b, out.c, out.d, out.e], np.quantile(clean, [0, 0.1, 0.5, 0.9, 1.0]))
    assert out.n == 8
    empty = exact_quantiles(df.where("v > 1000"), "v", [0.5], ["m"]).first()
    assert empty.n == 0 and empty.m is None


def test_degenerate_inputs(spark):
    # Constant predictor: slope 0, intercept the mean, correlation undefined.
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "x int, y int")
    fit = reg.fit_line(df, "x", "y").first()
    assert (fit.slope, fit.intercept) == (0.0, 2.0)
    from runway.operators.delays import pair_correlation

    assert pair_correlation(df, "x", "y").first().corr is None
    empty = df.where("x > 5")
    with pytest.raises(Exception, match="zero rows"):
        reg.fit_line(empty, "x", "y").collect()


def test_samples(spark, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    n = flights.count()
    s = models.sample_flights(spark, odd)
    k = s.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
    assert s.columns == flights.columns
    again = models.sample_flights(spark, odd).select("flight_id").collect()
    assert sorted(again) == sorted(s.select("flight_id").collect())
    pairs = models.delay_scatter_sample(spark, odd)
    assert pairs.columns == ["dep_delay", "arr_delay"]
    assert pairs.where(F.col("dep_delay").isNull() | F.col("arr_delay").isNull()).count() == 0
    with pytest.raises(ValueError):
        models.sample_flights(spark, odd, fraction=1.5)


def test_many_splits_in_several_scans_match_numpy(spark, sf001):
    from runway.operators.sampling import is_train, is_train_sql

    data = spark.read.parquet(f"{sf001}/flights.parquet")
    splits = [("distance > 500" if s % 2 else "true", is_train_sql("flight_id", s, 0.3 + 0.01 * s)) for s in range(70)]
    got = {r.split: r for r in reg.split_moments(data, "dep_delay", "arr_delay", splits).collect()}
    assert sorted(got) == list(range(70))
    for s in (0, 17, 33, 69):
        rows = data.where(splits[s][0]).select(
            "dep_delay", "arr_delay", is_train("flight_id", s, 0.3 + 0.01 * s).alias("t")).dropna().toPandas()
        for side, part in ((got[s].train, rows[rows.t]), (got[s].test, rows[~rows.t])):
            x, y = part.dep_delay.to_numpy(float), part.arr_delay.to_numpy(float)
            assert side.n == len(part)
            np.testing.assert_allclose(
                [side.mx, side.my, side.sxx, side.sxy, side.syy],
                [x.mean(), y.mean(), ((x - x.mean()) ** 2).sum(), ((x - x.mean()) * (y - y.mean())).sum(), ((y - y.mean()) ** 2).sum()],
                rtol=1e-10)


def test_predictor_far_from_zero_keeps_its_digits(spark):
    # Made-up pairs: seconds since 1970 as predictor, over two hours, in uneven parts.
    df = spark.range(0, 7200, 1, 7).selectExpr("id AS flight_id", "1700000000D + id AS x", "0.25D * id + pmod(id * 7919, 101) AS y")
    rows = df.toPandas()
    x, y = rows.x.to_numpy() - 1.7e9, rows.y.to_numpy()
    whole = reg.fit_summary(df, "x", "y").first()
    slope, level = np.polyfit(x, y, 1)
    error = y - level - slope * x
    assert whole.slope == pytest.approx(slope, rel=1e-9)
    assert whole.rmse == pytest.approx(math.sqrt((error ** 2).mean()), rel=1e-6)
    assert whole.slope_std_error == pytest.approx(math.sqrt((error ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum()), rel=1e-6)

    from runway.operators.sampling import is_train

    runs = [reg.SplitRun(str(s), s, 0.7) for s in range(20)]
    scores = reg.evaluate_splits(df, "x", "y", "flight_id", runs).collect()
    assert [r.run for r in scores] == [r.run for r in runs]
    for s in (0, 19):
        t = df.select("flight_id", is_train("flight_id", s, 0.7).alias("t")).toPandas().set_index("flight_id").t[rows.flight_id].to_numpy()
        slope, level = np.polyfit(x[t], y[t], 1)
        error = y[~t] - level - slope * x[~t]
        assert scores[s].slope == pytest.approx(slope, rel=1e-9)
        assert scores[s].centered == pytest.approx(1 - (error ** 2).sum() / ((y[~t] - y[~t].mean()) ** 2).sum(), rel=1e-6)


def test_constant_values_are_constant_in_every_split(spark):
    # Made-up pairs whose values have no exact binary form.
    df = spark.range(0, 997, 1, 9).selectExpr("id AS flight_id", "0.1D AS x", "0.3D AS y")
    for r in reg.evaluate_splits(df, "x", "y", "flight_id", [reg.SplitRun(str(s), s, 0.6) for s in range(12)]).collect():
        assert (r.slope, r.intercept, r.centered, r.squared_corr) == (0.0, 0.3, None, None)


def test_integer_threshold_draw_equals_uniform_draw(spark, sf001):
    from runway.functions.keyed import keyed_below, keyed_uniform

    data = spark.read.parquet(f"{sf001}/flights.parquet").select("flight_id")
    for p in (0.05, 0.3, 0.7, 0.9):
        diff = data.where(keyed_below("flight_id", 7, "split", p) != (keyed_uniform("flight_id", 7, "split") < p))
        assert diff.count() == 0


def test_formula_training_matches_numpy_on_its_split(spark, sf001):
    pdf = _pairs(spark, sf001)
    tr, te = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    x, y = tr.dep_delay.to_numpy(float), tr.arr_delay.to_numpy(float)
    a, b = _ols(x, y)
    n = len(x)
    resid = y - (a + b * x)
    s2 = float(np.sum(resid ** 2)) / (n - 2)
    sxx = float(np.sum((x - x.mean()) ** 2))
    row = models.delay_model_training_formula(spark, sf001).first()
    assert (row.train_rows, row.test_rows) == (len(tr), len(te))
    assert row.intercept == pytest.approx(a, rel=1e-9) and row.slope == pytest.approx(b, rel=1e-9)
    assert row.slope_std_error == pytest.approx(math.sqrt(s2 / sxx), rel=1e-6)
    assert row.intercept_std_error == pytest.approx(math.sqrt(s2 * (1 / n + x.mean() ** 2 / sxx)), rel=1e-6)
    xt, yt = te.dep_delay.to_numpy(float), te.arr_delay.to_numpy(float)
    assert row.r_squared == pytest.approx(float(np.corrcoef(yt, xt)[0, 1] ** 2), rel=1e-9)


def test_constant_fractional_predictor_gives_slope_zero(spark):
    # Invented pairs with one fractional x value repeated: the slope must be exactly 0.
    df = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)] * 7, "x double, y double")
    fit = reg.fit_line(df, "x", "y").first()
    assert fit.slope == 0.0 and fit.intercept == pytest.approx(7 / 3)


def test_run_names_with_quotes_survive(spark, sf0001):
    data = spark.read.parquet(f"{sf0001}/flights.parquet")
    runs = [reg.SplitRun("it's a \\ run", 5, 0.6, True), reg.SplitRun('"x"', 6, 0.6, False)]
    out = reg.evaluate_splits(data, "dep_delay", "arr_delay", "flight_id", runs).collect()
    assert [r.run for r in out] == ["it's a \\ run", '"x"']
    assert out[1].intercept == 0.0


def test_grouped_lines_with_a_large_mean(spark):
    # Made up: seconds since 1970 as predictor, one group with a constant predictor and one with a constant value.
    t = 1_700_000_000
    rows = [("a", t + i, 2 * i) for i in range(9)] + [("b", t, 1), ("b", t, 3)] + [("c", t, 5), ("c", t + 1, 5)]
    found = {r.g: r for r in reg.fit_lines_by_group(spark.createDataFrame(rows, "g string, x bigint, y int"), "g", "x", "y").collect()}
    assert found["a"].slope == pytest.approx(2) and found["a"].r2 == pytest.approx(1)
    assert tuple(found["b"])[1:] == (2, 2.0, 0.0, 0.0)
    assert tuple(found["c"])[1:] == (2, 5.0, 0.0, None)
