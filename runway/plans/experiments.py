"""Experiment jobs: sweeps over intercept and training share, tracked and compared.

Every sweep runs as one scan of the feed, however many runs it holds: each
run's split contributes conditional moment aggregates to the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators import experiments as ex
from runway.operators import regression as reg
from runway.operators.sampling import check_fraction
from runway.plans.inputs import KEY, X, Y, delay_pairs
from runway.plans.models import DEFAULT_SEED, TRAIN_FRACTION
from runway.session import checkpoint_root, ensure_checkpoint_dir, scratch_folder
from runway.sources.tables import read_table


PARSE_RUN_ARGS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN argument IS NULL THEN 0.7
                 WHEN regexp_full_match(trim(argument), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(argument) AS DOUBLE) END AS tf
  FROM run_args
)
SELECT run_id, experiment,
       CASE WHEN experiment = 'intercept' THEN coalesce(lower(argument) <> 'false', true) END AS fit_intercept,
       CASE WHEN experiment = 'train_fraction' AND isfinite(tf) THEN tf END AS train_fraction,
       CASE WHEN experiment = 'intercept' THEN true
            WHEN experiment = 'train_fraction' THEN coalesce(isfinite(tf) AND tf > 0 AND tf < 1, false)
            ELSE false END AS valid
FROM t
"""


def parse_run_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted run's raw argument read as the experiment scripts read it."""
    return ex.parse_run_args(read_table(spark, data_dir, "run_args"))


def _intercept_values(arguments: Sequence[str | None]) -> list[bool]:
    flags = []
    for a in arguments:
        flag = a is None or a.lower() != "false"
        if flag not in flags:
            flags.append(flag)
    return flags


def intercept_experiment(spark: SparkSession, data_dir: str, arguments: Sequence[str | None] = ("true", "false"),
                         seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Fit with and without an intercept on one shared 70/30 split; held-out R-squared of each.

    With an intercept the score is centred; without, through the origin.
    """
    check_fraction(train_fraction, "train fraction")
    runs = [(str(f), ex.INTERCEPT, seed, train_fraction, f) for f in _intercept_values(arguments)]
    out = ex.run_experiments(delay_pairs(spark, data_dir), X, Y, KEY, runs, fail_on_empty=True)
    return out.select("fit_intercept", "train_rows", "test_rows", "intercept", "slope", "r_squared", "definition")


def train_fraction_experiment(spark: SparkSession, data_dir: str, fractions: Sequence[float] = (0.5, 0.7, 0.9),
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on training shares 0.5, 0.7 and 0.9; held-out squared correlation (and centred R-squared) of each.

    Rows lacking a distance are left out, as the experiment's cleaning step does.
    """
    fractions = [check_fraction(p, "train fraction") for p in dict.fromkeys(float(p) for p in fractions)]
    runs = [(str(p), ex.TRAIN_FRACTION, seed, p, True) for p in fractions]
    out = ex.run_experiments(delay_pairs(spark, data_dir), X, Y, KEY, runs, fail_on_empty=True)
    return out.select("train_fraction", "train_rows", "test_rows", "r_squared",
                      ex.round4(F.col(reg.CENTERED)).alias("centered_r2"), "definition")


def r2_definitions_grid(spark: SparkSession, data_dir: str, fractions: Sequence[float] = (0.5, 0.7, 0.9),
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out R-squared under all three definitions for each (training share, intercept) pair."""
    runs = [reg.SplitRun(f"{p}:{fit}", seed, check_fraction(p, "train fraction"), fit)
            for p in fractions for fit in (True, False)]
    out = reg.evaluate_splits(delay_pairs(spark, data_dir), X, Y, KEY, runs)
    return out.select("train_fraction", "fit_intercept", "test_rows", reg.CENTERED, reg.THROUGH_ORIGIN,
                      reg.SQUARED_CORR)


def r2_repeat_splits(spark: SparkSession, data_dir: str, seeds: Sequence[int] = tuple(range(1, 11)),
                     train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """How much held-out R-squared moves with the split alone: ten seeds, with and without intercept."""
    check_fraction(train_fraction, "train fraction")
    runs = [reg.SplitRun(f"{s}:{fit}", s, train_fraction, fit) for s in seeds for fit in (True, False)]
    out = reg.evaluate_splits(delay_pairs(spark, data_dir), X, Y, KEY, runs)
    value = F.when(F.col("fit_intercept"), F.col(reg.CENTERED)).otherwise(F.col(reg.THROUGH_ORIGIN))
    return ex.summarize_repeats(out.withColumn("_r2", value), "_r2")


#: Runs evaluated in one scan of the feed.
RUNS_PER_SCAN = 30


def experiment_runs_from_args(spark: SparkSession, data_dir: str, metrics_table: str | None = None,
                              runs_per_scan: int = RUNS_PER_SCAN) -> DataFrame:
    """Run every submitted experiment run from its raw argument, each on its own split (seeded by its id).

    Invalid runs are reported, not executed; one run failing (no training
    rows) gives NULL for that run only. Valid runs are taken in order of
    ``run_id``, ``runs_per_scan`` at a time, until none is left; each block's
    results are written before the next begins. The R-squared of every executed
    run is appended to ``metrics_table`` (by default the shared table of
    submitted runs, see ``metrics_folder``).
    """
    parsed = ex.parse_run_args(read_table(spark, data_dir, "run_args"))
    valid = parsed.where("valid").select("run_id", "experiment", "fit_intercept", "train_fraction")
    folder, last, schema = scratch_folder(spark, "run_results"), None, "run_id bigint, test_rows bigint, r_squared double, definition string"
    while True:
        left = valid if last is None else valid.where(F.col("run_id") > last)
        plan = left.orderBy("run_id").limit(runs_per_scan).collect()
        if not plan:
            break
        runs = [
            (str(r.run_id), r.experiment, int(r.run_id),
             float(r.train_fraction) if r.experiment == ex.TRAIN_FRACTION else TRAIN_FRACTION,
             bool(r.fit_intercept) if r.experiment == ex.INTERCEPT else True)
            for r in plan
        ]
        ex.run_experiments(delay_pairs(spark, data_dir), X, Y, KEY, runs, fail_on_empty=False) \
            .select(F.col("run").cast("bigint").alias("run_id"), "test_rows", "r_squared", "definition") \
            .write.mode("append").parquet(folder)
        last = plan[-1].run_id
    results = spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(folder)
    submitted = read_table(spark, data_dir, "run_args").select("run_id", "experiment", "argument")
    tracked = submitted.join(results, "run_id").select(
        "run_id", "experiment", "argument", F.lit(ex.R_SQUARED).alias("metric"),
        F.col("r_squared").alias("value"), F.current_timestamp().alias("tracked_at"))
    ex.append_rows(tracked, metrics_table or metrics_folder(spark, "submitted_runs"))
    return parsed.join(results, "run_id", "left").select(
        "run_id", "experiment", "fit_intercept", "train_fraction", "valid", "test_rows", "r_squared", "definition")


def metrics_folder(spark: SparkSession, name: str) -> str:
    """The table that jobs append metrics to by default: ``experiment_metrics/<name>`` in the checkpoint folder.

    ``name`` is ``submitted_runs`` or ``standard_runs``. Later calls, also from
    other sessions with the same ``spark.checkpoint.dir``, append to the same table.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/experiment_metrics/{name}"


def _run_id(experiment: str, fit_intercept: bool, train_fraction: float, seed: int) -> str:
    return f"{experiment}/fit_intercept={str(fit_intercept).lower()}/train_fraction={train_fraction}/seed={seed}"


def record_experiment_metrics(spark: SparkSession, data_dir: str, metrics_table: str | None = None,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Append the R-squared of the standard runs to a metrics table and return the appended rows.

    Runs: intercept on and off (share 0.7) and shares 0.5, 0.7, 0.9 (with
    intercept). The run id is derived from the parameters, never the clock.
    """
    specs = [(ex.INTERCEPT, True, 0.7), (ex.INTERCEPT, False, 0.7),
             (ex.TRAIN_FRACTION, True, 0.5), (ex.TRAIN_FRACTION, True, 0.7), (ex.TRAIN_FRACTION, True, 0.9)]
    ensure_checkpoint_dir(spark)
    runs = [(_run_id(e, f, p, seed), e, seed, p, f) for e, f, p in specs]
    out = ex.run_experiments(delay_pairs(spark, data_dir), X, Y, KEY, runs, fail_on_empty=True)
    rows = out.select(
        F.col("run").alias("run_id"), "experiment", "fit_intercept", "train_fraction",
        F.lit(seed).cast("int").alias("seed"), F.lit(ex.R_SQUARED).alias("metric"), "definition",
        F.col("r_squared").alias("value"),
    ).checkpoint(eager=True)
    ex.append_rows(rows, metrics_table or metrics_folder(spark, "standard_runs"))
    return rows


_LATEST_PER_RUN_SQL = """
SELECT run_id, experiment, argument, metric, value, tracked_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tracked_at DESC) AS rn FROM run_metrics)
WHERE rn = 1
"""

COMPARE_EXPERIMENT_RUNS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tracked_at DESC) AS rn
                 FROM run_metrics WHERE metric = 'R_squared') WHERE rn = 1
)
SELECT experiment, argument, count(*) AS num_runs, count(*) FILTER (WHERE value IS NULL) AS failed_runs,
       max(value) AS best_value, avg(value) AS mean_value
FROM latest GROUP BY experiment, argument
ORDER BY experiment, best_value DESC NULLS LAST, argument NULLS FIRST
"""


def compare_experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and argument: runs, failed runs, best and mean of the runs' latest R-squared."""
    return ex.compare_runs(read_table(spark, data_dir, "run_metrics"))


LATEST_RUN_METRICS_SQL = _LATEST_PER_RUN_SQL


def latest_run_metrics(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the tracked metric rows into a latest-value table, one current row per run.

    The batch is merged twice to show that a repeated merge changes nothing.
    """
    table = table or scratch_folder(spark, "latest_run_metrics")
    batch = read_table(spark, data_dir, "run_metrics")
    ex.upsert_latest(spark, table, batch)
    return ex.upsert_latest(spark, table, batch)
