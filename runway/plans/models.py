"""Delay-model jobs: arrival delay regressed on departure delay.

Candidates are the rows with both delays present; repeated deliveries count
each time. Splits are keyed on ``flight_id`` (see ``runway.functions.keyed``),
so a seed gives the same split under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators import regression as reg
from runway.operators.layout import literal_table
from runway.operators.predictors import compare_predictors
from runway.operators.quantiles import exact_quantiles
from runway.operators.sampling import check_fraction, is_train, label_split, sample_copies
from runway.plans.inputs import KEY, X, Y, delay_pairs
from runway.sources.tables import flights

DEFAULT_SEED = 42
TRAIN_FRACTION = 0.7


# ---------------------------------------------------------------- features and fits

ASSEMBLE_FEATURES_SQL = """
SELECT dep_delay, arr_delay, [CAST(dep_delay AS DOUBLE)] AS features
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with the predictor packed into an MLlib feature vector (returned as an array)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = delay_pairs(spark, data_dir).select(X, Y)
    assembled = VectorAssembler(inputCols=[X], outputCol="features").transform(data)
    return assembled.select(X, Y, vector_to_array("features").alias("features"))


LINREG_FIT_SQL = """
WITH m AS (SELECT regr_slope(arr_delay, dep_delay) AS b, avg(arr_delay) AS my, avg(dep_delay) AS mx
           FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT 'intercept' AS term, my - coalesce(b, 0) * mx AS estimate FROM m
UNION ALL
SELECT 'dep_delay', coalesce(b, 0) FROM m
"""


def linreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of arrival on departure delay with an intercept, as (term, estimate)."""
    return reg.coefficient_table(reg.fit_line(delay_pairs(spark, data_dir), X, Y, True), X, True)


LINREG_FIT_NO_INTERCEPT_SQL = """
SELECT 'dep_delay' AS term,
       coalesce(sum(CAST(dep_delay AS DOUBLE) * arr_delay) / nullif(sum(CAST(dep_delay AS DOUBLE) * dep_delay), 0), 0)
         AS estimate
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
"""


def linreg_fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares through the origin: slope = sum(xy) / sum(x^2)."""
    return reg.coefficient_table(reg.fit_line(delay_pairs(spark, data_dir), X, Y, False), X, False)


def linreg_fit_formula(spark: SparkSession, data_dir: str, formula: str = "arr_delay ~ dep_delay",
                       fit_intercept: bool = True) -> DataFrame:
    """A least-squares fit given as a formula text (RFormula + MLlib), one row per term."""
    return reg.formula_terms(flights(spark, data_dir), formula, fit_intercept)


def linreg_fit_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay on departure delay and distance together (MLlib normal equations)."""
    return reg.formula_terms(flights(spark, data_dir), "arr_delay ~ dep_delay + distance", True)


def linreg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training diagnostics of the fit: n, R-squared, RMSE, standard errors and exact residual quartiles.

    One moment pass gives the fit and its diagnostics; the residual quantiles
    come from a distributed exact rank computation (no single-task percentile).
    """
    data = delay_pairs(spark, data_dir)
    summary = reg.fit_summary(data, X, Y)
    row = summary.first()
    resid = reg.predict_line(data, X, row["intercept"], row["slope"]).select(
        (F.col(Y) - F.col("prediction")).alias("residual"))
    names = ["residual_min", "residual_q1", "residual_median", "residual_q3", "residual_max"]
    quart = exact_quantiles(resid, "residual", [0.0, 0.25, 0.5, 0.75, 1.0], names).first()
    values = [int(row["num_rows"]), row["r2"], row["rmse"], row["slope_std_error"], row["intercept_std_error"],
              *[quart[nm] for nm in names]]
    columns = [("num_rows", "bigint"), ("r2", "double"), ("rmse", "double"), ("slope_std_error", "double"),
               ("intercept_std_error", "double"), *[(nm, "double") for nm in names]]
    return literal_table(spark, columns, [values])


def residual_quartiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate residual quartiles of the fit for very large tables (rank error at most n / accuracy)."""
    data = delay_pairs(spark, data_dir)
    intercept, slope = reg.fitted_coefficients(data, X, Y)
    resid = F.col(Y).cast("double") - (F.lit(intercept) + F.lit(slope) * F.col(X).cast("double"))
    q = F.percentile_approx(resid, [0.25, 0.5, 0.75], accuracy)
    return data.agg(F.count(F.lit(1)).alias("num_rows"), q.alias("_q")).select(
        "num_rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


LINREG_BY_ORIGIN_SQL = """
WITH m AS (
  SELECT origin, count(*) AS n, avg(dep_delay) AS mx, avg(arr_delay) AS my,
         regr_sxx(arr_delay, dep_delay) AS sxx, regr_sxy(arr_delay, dep_delay) AS sxy,
         regr_syy(arr_delay, dep_delay) AS syy
  FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY origin
), c AS (SELECT *, CASE WHEN sxx = 0 THEN 0 ELSE sxy / sxx END AS b FROM m)
SELECT origin, n AS num_rows, my - b * mx AS intercept, b AS slope,
       CASE WHEN syy = 0 THEN NULL ELSE 1 - (syy - 2 * b * sxy + b * b * sxx) / syy END AS r2
FROM c
"""


def linreg_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate arrival-on-departure line per origin airport, with its in-sample R-squared."""
    return reg.fit_lines_by_group(flights(spark, data_dir), "origin", X, Y)


ROUTE_DELAY_LINES_SQL = """
WITH m AS (
  SELECT origin, dest, count(*) AS n, avg(dep_delay) AS mx, avg(arr_delay) AS my,
         regr_sxx(arr_delay, dep_delay) AS sxx, regr_sxy(arr_delay, dep_delay) AS sxy,
         regr_syy(arr_delay, dep_delay) AS syy
  FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY origin, dest
), c AS (SELECT *, CASE WHEN sxx = 0 THEN 0 ELSE sxy / sxx END AS b FROM m)
SELECT origin, dest, n AS num_rows, my - b * mx AS intercept, b AS slope,
       CASE WHEN syy = 0 THEN NULL ELSE 1 - (syy - 2 * b * sxy + b * b * sxx) / syy END AS r2
FROM c
"""


def route_delay_lines(spark: SparkSession, data_dir: str, min_flights: int = 1) -> DataFrame:
    """An arrival-on-departure delay line per (origin, dest) route (with at least ``min_flights``
    complete pairs, if asked for), to see where one line for all routes fits worst."""
    return reg.fit_lines_by_group(flights(spark, data_dir), ["origin", "dest"], X, Y, min_rows=min_flights)


# ---------------------------------------------------------------- samples, splits and held-out scores

def sample_flights(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible ~5% sample of the departure rows, without replacement."""
    return sample_copies(flights(spark, data_dir), fraction, seed, KEY)


def delay_scatter_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """A ~5% sample of complete (departure, arrival) delay pairs, kept distributed as scatter-plot data."""
    return sample_copies(delay_pairs(spark, data_dir), fraction, seed, KEY).select(X, Y)


def train_test_split(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Every candidate row labelled 'train' or 'test' (70/30), identically under any partitioning."""
    return label_split(delay_pairs(spark, data_dir), train_fraction, seed, KEY).select("flight_id", X, Y, "split")


def _one_run(spark, data_dir, train_fraction, seed, fit_intercept=True) -> DataFrame:
    check_fraction(train_fraction, "train fraction")
    run = reg.SplitRun("run", seed, train_fraction, fit_intercept)
    return reg.evaluate_splits(delay_pairs(spark, data_dir), X, Y, KEY, [run])


def delay_model_training(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Split 70/30, fit with intercept on train, report coefficients and held-out centred R-squared (one scan)."""
    return _one_run(spark, data_dir, train_fraction, seed).select(
        "train_rows", "test_rows", "intercept", "slope", F.col(reg.CENTERED).alias("r2"))


def linreg_r2(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out centred R-squared of the fit with intercept on a 70/30 split."""
    return _one_run(spark, data_dir, train_fraction, seed).select(
        "train_rows", "test_rows", F.col(reg.CENTERED).alias("r2"), F.lit(reg.CENTERED).alias("definition"))


def linreg_r2_corr(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out R-squared as the squared correlation of actual and predicted arrival delay."""
    return _one_run(spark, data_dir, train_fraction, seed).select(
        "test_rows", F.col(reg.SQUARED_CORR).alias("r_squared"), F.lit(reg.SQUARED_CORR).alias("definition"))


DELAY_MODEL_BY_MONTH_SQL = """
WITH c AS (SELECT CAST(dep_delay AS DOUBLE) AS x, CAST(arr_delay AS DOUBLE) AS y, month
           FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
tr AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy
       FROM c WHERE month <= 9),
line AS (SELECT n, CASE WHEN sxx = 0 THEN 0 ELSE sxy / sxx END AS b, my, mx FROM tr),
coef AS (SELECT n, my - b * mx AS a, b FROM line),
te AS (SELECT count(*) AS n, sum((y - a - b * x) * (y - a - b * x)) AS sse,
              sum(y * y) - sum(y) * sum(y) / count(*) AS syy, sum(y * y) AS yy,
              regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy2
       FROM c, coef WHERE month > 9)
SELECT coef.n AS train_rows, te.n AS test_rows, coef.a AS intercept, coef.b AS slope,
       1 - te.sse / te.syy AS centered, 1 - te.sse / te.yy AS through_origin,
       CASE WHEN coef.b <> 0 AND te.n >= 2 THEN te.sxy * te.sxy / (te.sxx * te.syy2) END AS squared_corr
FROM coef, te
"""


def delay_model_by_month(spark: SparkSession, data_dir: str, last_train_month: int = 9) -> DataFrame:
    """The delay line trained on months up to ``last_train_month`` and scored on the later months:
    a time-ordered holdout beside the random split, under the three R-squared definitions."""
    month = int(last_train_month)
    return reg.evaluate_holdout(flights(spark, data_dir), X, Y, f"(month <= {month})", f"(month > {month})")


def linreg_predict(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on the training split and add the model's prediction to every held-out test row."""
    check_fraction(train_fraction, "train fraction")
    data = delay_pairs(spark, data_dir)
    train_flag = is_train(KEY, seed, train_fraction)
    intercept, slope = reg.fitted_coefficients(data.where(train_flag), X, Y)
    test = data.where(~train_flag).select("flight_id", X, Y)
    return reg.predict_line(test, X, intercept, slope)


def delay_model_training_formula(spark: SparkSession, data_dir: str, formula: str = "arr_delay ~ dep_delay",
                                 train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """The formula-driven model: RFormula + MLlib fit on the training split, its summary's
    standard errors, predictions for the test rows and their squared correlation with the label."""
    check_fraction(train_fraction, "train fraction")
    data = flights(spark, data_dir)
    flag = is_train(KEY, seed, train_fraction)
    train, test = data.where(flag), data.where(~flag)
    model, names, _, rformula = reg.fit_formula(train, formula, True)
    se = list(model.summary.coefficientStandardErrors)
    n_train = model.summary.numInstances
    scored = model.transform(reg.complete_labels(rformula.transform(test)))
    r = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.try_divide(F.covar_pop("label", "prediction"),
                                F.stddev_pop("label") * F.stddev_pop("prediction")).alias("r")).first()
    r2 = None if r["r"] is None or r["n"] < 2 else float(r["r"]) ** 2
    slope = float(model.coefficients[0])
    rows = [(int(n_train), int(r["n"]), float(model.intercept), slope, float(se[0]), float(se[-1]),
             r2 if slope != 0 else None)]
    columns = [("train_rows", "bigint"), ("test_rows", "bigint"), ("intercept", "double"), ("slope", "double"),
               ("slope_std_error", "double"), ("intercept_std_error", "double"), ("r_squared", "double")]
    return literal_table(spark, columns, rows)


def delay_model_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each fact known at departure adds to a model of arrival delay on departure delay."""
    complete = delay_pairs(spark, data_dir, ("distance",))
    return compare_predictors(complete, Y, X, ["distance"], ["carrier", "origin", "dest", "month", "hour"])
