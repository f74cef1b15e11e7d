"""Least-squares delay models.

One predictor
    A straight line is fitted and scored from the moments of the (x, y) pairs:
    their number, both means, and the sums of squares and products around the
    means. Each task has moments of its own rows, and moments merge, so a fit
    is one scan with no shuffle of rows. Nothing large is subtracted, so values
    far from zero, such as times in seconds, lose no digits. A whole sweep of
    splits takes one scan too (see ``split_moments``).

Several predictors or a formula
    MLlib's ``RFormula`` and ``LinearRegression`` (normal-equation solver, no
    regularisation), which also build X'X in a single distributed aggregate.

Only coefficients and metrics ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.flight import ColumnOrName, as_col

CENTERED = "centered"
THROUGH_ORIGIN = "through_origin"
SQUARED_CORR = "squared_corr"


# --------------------------------------------------------------------------- moments

@dataclass(frozen=True)
class Moments:
    """Moments of one group of (x, y) pairs: number, means, and centred sums of squares and products."""

    n: Column
    mx: Column
    my: Column
    sxx: Column
    sxy: Column
    syy: Column

    def sum_xx(self) -> Column:
        return self.sxx + self.n * self.mx * self.mx

    def sum_xy(self) -> Column:
        return self.sxy + self.n * self.mx * self.my

    def sum_yy(self) -> Column:
        return self.syy + self.n * self.my * self.my


_MOMENTS = ("n", "mx", "my", "sxx", "sxy", "syy")
_NO_ROWS = "named_struct('n', 0L, 'mx', 0D, 'my', 0D, 'sxx', 0D, 'sxy', 0D, 'syy', 0D)"


def moment_aggs(x: ColumnOrName, y: ColumnOrName, prefix: str, where: Column | None = None) -> list[Column]:
    """Aggregates for the moments of the complete (x, y) pairs (optionally filtered).

    A constant column has exactly that value as its mean and exactly 0 as its sum
    of squares, however its rows are spread over tasks.
    """
    xc, yc = as_col(x).cast("double"), as_col(y).cast("double")
    keep = xc.isNotNull() & yc.isNotNull()
    if where is not None:
        keep = keep & where
    xk, yk = F.when(keep, xc), F.when(keep, yc)
    flat_x, flat_y = F.min(xk) == F.max(xk), F.min(yk) == F.max(yk)
    zero = F.lit(0.0)
    return [
        F.count_if(keep).alias(f"{prefix}n"),
        F.coalesce(F.when(flat_x, F.min(xk)).otherwise(F.avg(xk)), zero).alias(f"{prefix}mx"),
        F.coalesce(F.when(flat_y, F.min(yk)).otherwise(F.avg(yk)), zero).alias(f"{prefix}my"),
        F.coalesce(F.when(flat_x, zero).otherwise(F.regr_sxx(yk, xk)), zero).alias(f"{prefix}sxx"),
        F.coalesce(F.when(flat_x | flat_y, zero).otherwise(F.regr_sxy(yk, xk)), zero).alias(f"{prefix}sxy"),
        F.coalesce(F.when(flat_y, zero).otherwise(F.regr_syy(yk, xk)), zero).alias(f"{prefix}syy"),
    ]


def moments(prefix: str) -> Moments:
    return Moments(*[F.col(f"{prefix}{m}") for m in _MOMENTS])


def merged_moments(parts: str) -> Column:
    """The moments of all rows behind an array (SQL text) of moments of disjoint groups."""
    return F.expr(f"""aggregate({parts}, {_NO_ROWS}, (a, b) -> named_struct(
        'n', a.n + b.n,
        'mx', a.mx + (b.mx - a.mx) * (b.n / (a.n + b.n)),
        'my', a.my + (b.my - a.my) * (b.n / (a.n + b.n)),
        'sxx', a.sxx + b.sxx + (b.mx - a.mx) * (b.mx - a.mx) * a.n * (b.n / (a.n + b.n)),
        'sxy', a.sxy + b.sxy + (b.mx - a.mx) * (b.my - a.my) * a.n * (b.n / (a.n + b.n)),
        'syy', a.syy + b.syy + (b.my - a.my) * (b.my - a.my) * a.n * (b.n / (a.n + b.n))))""")


def line_from_moments(m: Moments, fit_intercept: bool | Column = True,
                      fail_on_empty: bool = True) -> tuple[Column, Column]:
    """(intercept, slope) of the least-squares line; ``fit_intercept`` may be a per-row column.

    With no rows the query fails (``fail_on_empty``) or both are NULL. A constant
    predictor gives slope 0 and the mean of y as intercept (as MLlib does);
    through the origin, an all-zero predictor gives slope 0.
    """
    sxx0 = m.sum_xx()
    slope_c = F.when(m.sxx == 0, F.lit(0.0)).otherwise(m.sxy / m.sxx)
    slope_0 = F.when(sxx0 == 0, F.lit(0.0)).otherwise(m.sum_xy() / sxx0)
    if isinstance(fit_intercept, Column):
        slope = F.when(fit_intercept, slope_c).otherwise(slope_0)
        intercept = F.when(fit_intercept, m.my - slope_c * m.mx).otherwise(F.lit(0.0))
    elif fit_intercept:
        slope, intercept = slope_c, m.my - slope_c * m.mx
    else:
        slope, intercept = slope_0, F.lit(0.0)
    if fail_on_empty:
        guard = F.when(m.n == 0, F.raise_error(F.lit("cannot fit a line to zero rows")))
        return F.coalesce(guard, intercept).cast("double"), F.coalesce(guard, slope).cast("double")
    return F.when(m.n > 0, intercept).cast("double"), F.when(m.n > 0, slope).cast("double")


def sse_from_moments(m: Moments, intercept: Column, slope: Column) -> Column:
    """Sum of squared residuals y - (intercept + slope * x) over the rows behind ``m``."""
    mean_residual = m.my - intercept - slope * m.mx
    sse = m.syy - 2 * slope * m.sxy + slope * slope * m.sxx + m.n * mean_residual * mean_residual
    return F.greatest(sse, F.lit(0.0))


def r2_from_moments(m: Moments, intercept: Column, slope: Column) -> dict[str, Column]:
    """The three held-out R-squared definitions on the rows behind ``m``.

    centered = 1 - SSE / sum (y - mean y)^2; through_origin = 1 - SSE / sum y^2;
    squared_corr = corr(y, prediction)^2, NULL when undefined (a constant
    prediction or column, or fewer than two rows).
    """
    sse = sse_from_moments(m, intercept, slope)
    centered = F.lit(1.0) - F.try_divide(sse, m.syy)
    through_origin = F.lit(1.0) - F.try_divide(sse, m.sum_yy())
    corr2 = F.try_divide(m.sxy * m.sxy, m.sxx * m.syy)
    squared_corr = F.when((slope != 0) & (m.n >= 2), corr2)
    return {
        CENTERED: F.when(m.n > 0, centered),
        THROUGH_ORIGIN: F.when(m.n > 0, through_origin),
        SQUARED_CORR: squared_corr,
    }


# --------------------------------------------------------------------------- one fit

def complete_pairs(df: DataFrame, x: str, y: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows with non-NULL x, y (and ``extra``) columns: the candidates of a fit."""
    cond = F.col(x).isNotNull() & F.col(y).isNotNull()
    for c in extra:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_line(df: DataFrame, x: str, y: str, fit_intercept: bool = True) -> DataFrame:
    """One row (n, intercept, slope): least squares of y on x over complete pairs."""
    m = moments("")
    a, b = line_from_moments(m, fit_intercept)
    return df.agg(*moment_aggs(x, y, "")).select(m.n.alias("num_rows"), a.alias("intercept"), b.alias("slope"))


def coefficient_table(fit: DataFrame, predictor: str, fit_intercept: bool = True) -> DataFrame:
    """A fitted line as (term, estimate) rows: 'intercept' (when fitted) then the predictor."""
    terms = []
    if fit_intercept:
        terms.append(F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate")))
    terms.append(F.struct(F.lit(predictor).alias("term"), F.col("slope").alias("estimate")))
    return fit.select(F.inline(F.array(*terms)))


def fitted_coefficients(df: DataFrame, x: str, y: str, fit_intercept: bool = True) -> tuple[float, float]:
    """Run the fit and bring its two coefficients to the driver (to score other rows with them)."""
    row = fit_line(df, x, y, fit_intercept).first()
    return float(row["intercept"]), float(row["slope"])


def predict_line(df: DataFrame, x: str, intercept: float, slope: float, name: str = "prediction") -> DataFrame:
    return df.withColumn(name, F.lit(float(intercept)) + F.lit(float(slope)) * F.col(x).cast("double"))


def fit_summary(df: DataFrame, x: str, y: str) -> DataFrame:
    """Training diagnostics of the line with intercept, from one moment pass.

    n, R-squared, RMSE = sqrt(SSE / n), and the classical standard errors with
    s^2 = SSE / (n - 2): slope sqrt(s^2 / Sxx), intercept
    sqrt(s^2 (1 / n + mean(x)^2 / Sxx)). Also returns intercept and slope.
    """
    m = moments("")
    a, b = line_from_moments(m, True)
    sse = sse_from_moments(m, a, b)
    s2 = F.try_divide(sse, m.n - 2)
    return (
        df.agg(*moment_aggs(x, y, ""))
        .select(
            m.n.alias("num_rows"), a.alias("intercept"), b.alias("slope"),
            (F.lit(1.0) - F.try_divide(sse, m.syy)).alias("r2"),
            F.sqrt(sse / m.n).alias("rmse"),
            F.sqrt(F.try_divide(s2, m.sxx)).alias("slope_std_error"),
            F.sqrt(s2 * (F.lit(1.0) / m.n + F.try_divide(m.mx * m.mx, m.sxx))).alias("intercept_std_error"),
        )
    )


def fit_lines_by_group(df: DataFrame, key: str | Sequence[str], x: str, y: str, min_rows: int = 1) -> DataFrame:
    """A separate line with intercept per group, with its in-sample centred R-squared.

    One grouped aggregate: each group's moments are merged from per-task
    partials, so a group holding a third of all rows is no hotter than any
    other. Groups with fewer than ``min_rows`` complete pairs are left out.
    """
    keys = [key] if isinstance(key, str) else list(key)
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    fits = complete_pairs(df, x, y).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_rows"), F.avg(yd).alias("_mean"), (F.min(xd) == F.max(xd)).alias("_constant_x"),
        (F.min(yd) == F.max(yd)).alias("_constant_y"), F.regr_slope(yd, xd).alias("_slope"),
        F.regr_intercept(yd, xd).alias("_intercept"), F.regr_r2(yd, xd).alias("_r2")).where(F.col("num_rows") >= min_rows)
    constant = F.col("_constant_x")
    return fits.select(
        *keys, "num_rows", F.when(constant, F.col("_mean")).otherwise(F.col("_intercept")).alias("intercept"),
        F.when(constant, 0.0).otherwise(F.col("_slope")).alias("slope"),
        F.when(~F.col("_constant_y"), F.when(constant, 0.0).otherwise(F.col("_r2"))).alias("r2"))


# --------------------------------------------------------------------------- held-out evaluation

@dataclass(frozen=True)
class SplitRun:
    """One evaluation: a split (seed, train share), whether the line has an intercept,
    and extra columns a row must have (non-NULL) to take part."""

    run: str
    seed: int
    train_fraction: float
    fit_intercept: bool = True
    require: tuple[str, ...] = ()


SPLITS_PER_MASK = 8
MASKS_PER_SCAN = 4


def split_moments(df: DataFrame, x: str, y: str, splits: Sequence[tuple[str, str]]) -> DataFrame:
    """Moments of the training and of the test rows of each split, for any number of splits.

    A split is given as SQL text: which rows are candidates, and which of them
    are training rows. Returns (split, train, test) with the split's position in
    ``splits`` and two structs of moments; a split without candidates has no row.

    Up to ``SPLITS_PER_MASK`` splits with the same candidates share a mask: each
    row has one bit for each of them, and rows with equal masks are merged. That
    leaves at most 256 groups for each mask in every task, whatever the number
    of rows, and a side of a split is the groups with its bit set or unset. Up
    to ``MASKS_PER_SCAN`` masks share a scan, which keeps the generated code
    below the limit beyond which Spark interprets it.
    """
    by_candidates: dict[str, list[int]] = {}
    for i, (candidates, _) in enumerate(splits):
        by_candidates.setdefault(candidates, []).append(i)
    masks = [(c, of[i:i + SPLITS_PER_MASK]) for c, of in by_candidates.items() for i in range(0, len(of), SPLITS_PER_MASK)]
    scans = [_scan_masks(df, x, y, splits, masks[i:i + MASKS_PER_SCAN]) for i in range(0, len(masks), MASKS_PER_SCAN)]
    return reduce(DataFrame.unionByName, scans)


def _scan_masks(df: DataFrame, x: str, y: str, splits: Sequence[tuple[str, str]],
                masks: Sequence[tuple[str, list[int]]]) -> DataFrame:
    cells, members = [], []
    for number, (candidates, of) in enumerate(masks):
        bits = " + ".join(f"CAST(coalesce({splits[i][1]}, false) AS INT) * {1 << k}" for k, i in enumerate(of))
        cells.append(f"named_struct('_number', {number}, '_mask', CASE WHEN {candidates} THEN {bits} END)")
        members.append(f"array({', '.join(map(str, of))})")
    groups = (
        complete_pairs(df, x, y)
        .select(F.col(x).alias("_x"), F.col(y).alias("_y"), F.expr(f"inline(array({', '.join(cells)}))"))
        .where(F.col("_mask").isNotNull()).groupBy("_number", "_mask").agg(*moment_aggs("_x", "_y", ""))
    )
    sides = groups.select("_mask", F.struct(*_MOMENTS).alias("_part"),
                          F.expr(f"posexplode(array({', '.join(members)})[_number])").alias("_bit", "split"))
    in_train = "(shiftright(_mask, _bit) & 1) = 1"
    # At most 256 groups for each split; sorted, so that rounding is the same in every run.
    return sides.groupBy("split").agg(
        merged_moments(f"sort_array(collect_list(_part) FILTER (WHERE {in_train}))").alias("train"),
        merged_moments(f"sort_array(collect_list(_part) FILTER (WHERE NOT {in_train}))").alias("test"))


def evaluate_splits(df: DataFrame, x: str, y: str, key: str | Sequence[str], runs: Sequence[SplitRun],
                    fail_on_empty: bool = True) -> DataFrame:
    """Fit on each run's training rows and score on its test rows, all in one scan.

    Runs sharing (seed, train share, required columns) share a split. Returns
    one row per run, in the order given: run, seed, train_fraction,
    fit_intercept, train_rows, test_rows, intercept, slope and the three
    R-squared definitions, unrounded. Without ``fail_on_empty`` a run with no
    training rows gives NULL coefficients and scores instead of failing the
    others.
    """
    from runway.operators.layout import sql_literal
    from runway.operators.sampling import is_train_sql

    if not runs:
        raise ValueError("no runs to evaluate")
    splits: dict[tuple[str, str], int] = {}
    structs = []
    for r in runs:
        candidates = " AND ".join(["true"] + [f"`{c}` IS NOT NULL" for c in r.require])
        split = splits.setdefault((candidates, is_train_sql(key, int(r.seed), float(r.train_fraction))), len(splits))
        structs.append(
            f"named_struct('run', {sql_literal(r.run)}, 'seed', CAST({int(r.seed)} AS BIGINT), "
            f"'train_fraction', {sql_literal(float(r.train_fraction))}, "
            f"'fit_intercept', {sql_literal(bool(r.fit_intercept))}, '_split', {split})")
    # One row for each split is folded into a map, from which every run takes its split.
    found = split_moments(df, x, y, list(splits)).agg(
        F.map_from_entries(F.collect_list(F.struct("split", F.struct("train", "test")))).alias("_found"))
    per_run = found.select("_found", F.expr(f"inline(array({', '.join(structs)}))")).select(
        "run", "seed", "train_fraction", "fit_intercept", F.try_element_at("_found", F.col("_split")).alias("_of"))
    per_run = per_run.select("*", *[F.coalesce(F.col(f"_of.{side}.{m}"), F.lit(0)).alias(f"{prefix}{m}")
                                    for side, prefix in (("train", "tr_"), ("test", "te_")) for m in _MOMENTS])
    a, b = line_from_moments(moments("tr_"), F.col("fit_intercept"), fail_on_empty)
    fitted = per_run.select("*", a.alias("intercept"), b.alias("slope"))
    scores = r2_from_moments(moments("te_"), F.col("intercept"), F.col("slope"))
    return fitted.select(
        "run", "seed", "train_fraction", "fit_intercept",
        F.col("tr_n").alias("train_rows"), F.col("te_n").alias("test_rows"), "intercept", "slope",
        scores[CENTERED].alias(CENTERED), scores[THROUGH_ORIGIN].alias(THROUGH_ORIGIN),
        scores[SQUARED_CORR].alias(SQUARED_CORR),
    )


def evaluate_holdout(df: DataFrame, x: str, y: str, train_sql: str, test_sql: str,
                     fit_intercept: bool = True) -> DataFrame:
    """Fit on the rows meeting ``train_sql`` and score on those meeting ``test_sql`` (one scan).

    For holdouts that are not random, such as earlier months against later
    ones. Returns one row: train_rows, test_rows, intercept, slope and the
    three R-squared definitions on the test rows.
    """
    sums = df.agg(*moment_aggs(x, y, "tr_", F.expr(train_sql)), *moment_aggs(x, y, "te_", F.expr(test_sql)))
    tr, te = moments("tr_"), moments("te_")
    a, b = line_from_moments(tr, fit_intercept)
    fitted = sums.select("*", a.alias("intercept"), b.alias("slope"))
    scores = r2_from_moments(te, F.col("intercept"), F.col("slope"))
    return fitted.select(
        F.col("tr_n").alias("train_rows"), F.col("te_n").alias("test_rows"), "intercept", "slope",
        scores[CENTERED].alias(CENTERED), scores[THROUGH_ORIGIN].alias(THROUGH_ORIGIN),
        scores[SQUARED_CORR].alias(SQUARED_CORR))


# --------------------------------------------------------------------------- MLlib: formulas and several predictors

def complete_labels(prepared: DataFrame) -> DataFrame:
    """Rows of an RFormula output whose label is present."""
    return prepared.where(F.col("label").isNotNull())


def fit_formula(df: DataFrame, formula: str, fit_intercept: bool = True):
    """Fit ``formula`` with RFormula + LinearRegression.

    Returns (model, feature names, training rows, fitted RFormula) - the last
    prepares other rows (test data) with the same feature layout.

    Rows with a NULL in any formula column are left out: RFormula skips rows
    with a missing predictor, and rows with a missing label are filtered. The
    normal-equation solver builds X'X in a single distributed aggregate, so
    the training rows are not cached: one more scan for the summary is cheaper
    than holding a table of that size.
    """
    from pyspark.ml.feature import RFormula
    from pyspark.ml.regression import LinearRegression

    rformula = RFormula(formula=formula, featuresCol="features", labelCol="label", handleInvalid="skip").fit(df)
    prepared = complete_labels(rformula.transform(df))
    attrs = prepared.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = [a["name"] for a in sorted((a for group in attrs.values() for a in group), key=lambda a: a["idx"])]
    train = prepared.select("features", "label")
    lr = LinearRegression(featuresCol="features", labelCol="label", fitIntercept=fit_intercept,
                          regParam=0.0, elasticNetParam=0.0, solver="normal", standardization=False)
    model = lr.fit(train)
    return model, names, train, rformula


def formula_terms(df: DataFrame, formula: str, fit_intercept: bool = True) -> DataFrame:
    """(term, estimate) rows of a formula fit: 'intercept' first, then each predictor."""
    model, names, _, _ = fit_formula(df, formula, fit_intercept)
    from runway.operators.layout import literal_table

    rows = ([("intercept", float(model.intercept))] if fit_intercept else []) + [
        (n, float(v)) for n, v in zip(names, model.coefficients.toArray())
    ]
    return literal_table(df.sparkSession, [("term", "string"), ("estimate", "double")], rows)
