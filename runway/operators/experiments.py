"""Experiment runs: reading raw arguments, running sweeps, tracking and comparing metrics.

Two experiments exist. ``intercept`` takes one argument saying whether the
line has an intercept (``false`` in any case turns it off; anything else,
NULL and empty included, leaves it on). ``train_fraction`` takes the training
share p (NULL means 0.7; valid when 0 < p < 1).

Metric tables are Parquet folders. Appends add files and never touch earlier
rows; a merge into the latest-value table writes the buckets that it touches
into a new version folder, so a failed merge never damages the current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators import regression as reg
from runway.operators.layout import sql_literal
from runway.sources.buckets import merge_into_buckets

INTERCEPT = "intercept"
TRAIN_FRACTION = "train_fraction"
DEFAULT_TRAIN_FRACTION = 0.7
R_SQUARED = "R_squared"

# A decimal number as typed on a command line: digits with an optional point
# and exponent (0.7, .3, 1e-1). Anything else ('0,7', 'abc', 'NaN') is not one.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def intercept_flag(argument: Column) -> Column:
    """False exactly when the argument, lower-cased and untrimmed, is 'false'."""
    return F.coalesce(F.lower(argument) != F.lit("false"), F.lit(True))


def train_fraction_value(argument: Column) -> Column:
    """The training share an argument asks for: 0.7 when NULL, NULL when not a finite number."""
    text = F.trim(argument)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))
    return F.when(argument.isNull(), F.lit(DEFAULT_TRAIN_FRACTION)).when(finite, number)


def parse_run_args(run_args: DataFrame) -> DataFrame:
    """One row per run: run_id, experiment, fit_intercept, train_fraction, valid."""
    arg, exp = F.col("argument"), F.col("experiment")
    tf = train_fraction_value(arg)
    return run_args.select(
        "run_id", "experiment",
        F.when(exp == INTERCEPT, intercept_flag(arg)).cast("boolean").alias("fit_intercept"),
        F.when(exp == TRAIN_FRACTION, tf).cast("double").alias("train_fraction"),
        F.when(exp == INTERCEPT, F.lit(True))
        .when(exp == TRAIN_FRACTION, F.coalesce((tf > 0) & (tf < 1), F.lit(False)))
        .otherwise(F.lit(False)).alias("valid"),
    )


def definition_for(experiment: str, fit_intercept: bool) -> str:
    if experiment == TRAIN_FRACTION:
        return reg.SQUARED_CORR
    return reg.CENTERED if fit_intercept else reg.THROUGH_ORIGIN


def round4(c: Column) -> Column:
    """Four decimals, ties to even (0.03125 gives 0.0312), as the tracked metrics are stored."""
    return F.bround(c, 4)


def run_experiments(data: DataFrame, x: str, y: str, key: str, runs: Sequence[tuple[str, str, int, float, bool]],
                    fail_on_empty: bool = False) -> DataFrame:
    """Run experiment runs in one scan of ``data``.

    ``runs`` holds (run, experiment, seed, train_fraction, fit_intercept).
    ``train_fraction`` runs also require a distance, as the experiment cleans
    rows lacking one. Returns evaluate_splits' columns plus experiment,
    definition and r_squared (the run's own definition, rounded).
    """
    split_runs = [
        reg.SplitRun(run, seed, p, fit, ("distance",) if exp == TRAIN_FRACTION else ())
        for run, exp, seed, p, fit in runs
    ]
    out = reg.evaluate_splits(data, x, y, key, split_runs, fail_on_empty=fail_on_empty)
    entries = ", ".join(
        f"{sql_literal(run)}, named_struct('experiment', {sql_literal(exp)}, "
        f"'definition', {sql_literal(definition_for(exp, fit))})"
        for run, exp, _, _, fit in runs)
    with_meta = out.withColumn("_meta", F.expr(f"map({entries})")[F.col("run")])
    pick = F.when(F.col("_meta.definition") == reg.CENTERED, F.col(reg.CENTERED)) \
        .when(F.col("_meta.definition") == reg.THROUGH_ORIGIN, F.col(reg.THROUGH_ORIGIN)) \
        .otherwise(F.col(reg.SQUARED_CORR))
    return with_meta.select(
        "*", F.col("_meta.experiment").alias("experiment"), F.col("_meta.definition").alias("definition"),
        round4(pick).alias("r_squared")).drop("_meta")


# ---------------------------------------------------------------- metric tables

def latest_per_run(metrics: DataFrame, key: str = "run_id", order: str = "tracked_at") -> DataFrame:
    """One row per run: the row with the latest ``order`` value.

    ``max_by`` over a struct of the row is an algebraic aggregate, merged from
    per-task partials, so a run tracked millions of times never gathers its
    rows in one task (a window over the key would).
    """
    cols = [c for c in metrics.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return metrics.groupBy(key).agg(best.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "run_id",
                 order: str = "tracked_at") -> DataFrame:
    """Upsert ``batch`` into ``current``: a later tracking replaces an earlier one (a NULL value
    too); merging the same rows again changes nothing."""
    both = batch if current is None else current.unionByName(batch)
    return latest_per_run(both, key, order)


def compare_runs(metrics: DataFrame, metric: str = R_SQUARED) -> DataFrame:
    """Per (experiment, argument): runs, failed runs, best and mean of the runs' latest values."""
    latest = latest_per_run(metrics.where(F.col("metric") == metric))
    return (
        latest.groupBy("experiment", "argument")
        .agg(
            F.count(F.lit(1)).alias("num_runs"),
            F.count_if(F.col("value").isNull()).alias("failed_runs"),
            F.max("value").alias("best_value"),
            F.avg("value").alias("mean_value"),
        )
        .orderBy(F.col("experiment").asc(), F.col("best_value").desc_nulls_last(), F.col("argument").asc_nulls_first())
    )


def summarize_repeats(runs: DataFrame, value: str, key: str = "fit_intercept") -> DataFrame:
    """Spread of a metric over repeated runs: count, mean, min, max and sample stddev per key."""
    return runs.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.avg(value).alias("mean_r2"), F.min(value).alias("min_r2"), F.max(value).alias("max_r2"),
        F.stddev_samp(value).alias("stddev_r2"),
    )


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, key: str = "run_id",
                  order: str = "tracked_at") -> DataFrame:
    """Merge ``batch`` into the latest-value table at ``table`` and return the table.

    The table is kept in hash buckets of its key, and only those that the batch
    falls into are written anew, beside their earlier files: readers are never
    disturbed, and what a failed merge leaves behind is skipped, never reused.
    """
    return merge_into_buckets(batch, table, key, lambda current, new: merge_latest(current, new, key, order))


def append_rows(rows: DataFrame, table: str) -> None:
    """Append rows to a Parquet table; earlier files are never rewritten."""
    rows.write.mode("append").parquet(table)
