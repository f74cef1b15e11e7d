"""Samples and train/test splits.

Two modes. ``keyed`` (the default) draws each row's number from a hash of its
key (see ``runway.functions.keyed``): the result is the same under any
partitioning, in any engine that computes the same hash, and after task
retries. ``native`` uses Spark's own ``sample`` / ``randomSplit``, which are
reproducible only for the same partitioning of the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.keyed import keyed_below, keyed_below_sql, keyed_uniform

SAMPLE = "sample"
SPLIT = "split"
FIRST_COPY = "first copy"

COPY_BINS = 1 << 16
COPY_BLOCK = 1 << 16


def check_fraction(p: float, what: str = "fraction") -> float:
    p = float(p)
    if not 0.0 < p < 1.0:
        raise ValueError(f"{what} must lie strictly between 0 and 1, got {p}")
    return p


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | Sequence[str] = "flight_id",
                mode: str = "keyed") -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement."""
    fraction = check_fraction(fraction)
    if mode == "native":
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    if mode != "keyed":
        raise ValueError(f"mode must be 'keyed' or 'native', not {mode!r}")
    return df.where(keyed_below(key, seed, SAMPLE, fraction))


def _first_kept(key: str, seed: int, fraction: float) -> Column:
    """Number of the first copy that is kept, if there are that many: 1 with probability ``fraction``, and so on."""
    u = keyed_uniform(key, seed, FIRST_COPY)
    return (F.floor(F.log1p(-u) / math.log1p(-fraction)) + 1).cast("bigint")


def possible_copies(df: DataFrame, fraction: float, seed: int, key: str = "flight_id") -> DataFrame:
    """The rows of which ``sample_copies`` can keep a copy, with the number of the first one as ``_first``.

    Rows are counted by a hash, and each bin of hashes notes its largest count:
    at most ``COPY_BINS`` numbers, which every task gets. A row whose first kept
    copy lies beyond that has no such copy. Where few rows repeat, little more
    than ``fraction`` of the rows stays for each copy of the most repeated ones.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    in_bin = F.pmod(F.col("_row"), F.lit(COPY_BINS)).alias("_bin")
    most = (df.select(row.alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(in_bin).agg(F.max("_copies").alias("_most")))
    drawn = df.withColumns({"_first": _first_kept(key, seed, fraction), "_bin": F.pmod(row, F.lit(COPY_BINS))})
    return drawn.join(F.broadcast(most), "_bin").where(F.col("_first") <= F.col("_most")).drop("_bin", "_most")


def sample_copies(df: DataFrame, fraction: float, seed: int, key: str = "flight_id") -> DataFrame:
    """Keep each row with probability ``fraction``, copies of a row independently of each other.

    Equal rows are counted and numbered, and each number draws for itself, so
    the sample is the same under any partitioning. Which copy is the first to be
    kept follows from the key alone; whole rows are only shuffled where there
    can be such a copy (see ``possible_copies``).
    """
    fraction = check_fraction(fraction)
    counted = (possible_copies(df, fraction, seed, key).groupBy(*df.columns, "_first")
               .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_first") <= F.col("_copies")))
    # Numbers are unfolded in blocks, so a row with very many copies needs no long array.
    block = F.explode(F.sequence("_first", "_copies", F.lit(COPY_BLOCK).cast("bigint")))
    last = F.least(F.col("_block") + (COPY_BLOCK - 1), F.col("_copies"))
    numbered = counted.withColumn("_block", block).withColumn("_copy", F.explode(F.sequence(F.col("_block"), last)))
    kept = (F.col("_copy") == F.col("_first")) | keyed_below([key, "_copy"], seed, SAMPLE, fraction)
    return numbered.where(kept).select(*df.columns)


def split_draw(key: str | Sequence[str], seed: int | Column) -> Column:
    """The per-row number that decides a split: train when it is below the train share."""
    return keyed_uniform(key, seed, SPLIT)


def is_train(key: str | Sequence[str], seed: int | Column, train_fraction: float | Column) -> Column:
    """True for the rows of the training part: the split draw is below the train share."""
    if isinstance(seed, Column) or isinstance(train_fraction, Column):
        tf = train_fraction if isinstance(train_fraction, Column) else F.lit(float(train_fraction))
        return split_draw(key, seed) < tf
    return keyed_below(key, seed, SPLIT, train_fraction)


def is_train_sql(key: str | Sequence[str], seed: int, train_fraction: float) -> str:
    """SQL text of ``is_train`` for key columns given by name."""
    return keyed_below_sql(key, seed, SPLIT, train_fraction)


def label_split(df: DataFrame, train_fraction: float, seed: int, key: str | Sequence[str] = "flight_id",
                column: str = "split") -> DataFrame:
    """Add ``split`` = 'train' or 'test'; the parts are disjoint and cover every row."""
    train_fraction = check_fraction(train_fraction, "train fraction")
    return df.withColumn(column, F.when(is_train(key, seed, train_fraction), "train").otherwise("test"))


def train_test_split(df: DataFrame, train_fraction: float, seed: int, key: str | Sequence[str] = "flight_id",
                     mode: str = "keyed") -> tuple[DataFrame, DataFrame]:
    """The training and test parts as two DataFrames over the same source."""
    train_fraction = check_fraction(train_fraction, "train fraction")
    if mode == "native":
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return train, test
    if mode != "keyed":
        raise ValueError(f"mode must be 'keyed' or 'native', not {mode!r}")
    flag = is_train(key, seed, train_fraction)
    return df.where(flag), df.where(~flag)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL (and no NaN) in ``columns``."""
    return df.dropna(how="any", subset=list(columns))
