"""From raw documents to piece ids: filter, de-duplicate, decontaminate and encode a corpus.

Each stage is a function ``(spark, docs, data_dir)``. Its result is written as Parquet and
read again as the next stage's ``docs``, so a failed run can be taken up at any stage.
All stages but the last return the columns of ``documents``, with ``n_chars`` kept true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.decontamination import benchmark_hits
from runway.llm.jobs import TOXIC, tokenizer_file, toxicity_model
from runway.llm.near_duplicates import near_duplicates
from runway.llm.piece_encoding import encoded
from runway.llm.repeated_passages import without_repeats
from runway.llm.tables import column, corpus_table, fresh_name, written
from runway.llm.toxicity import scored


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the new lengths of its texts."""
    lengths = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return changed.withColumns(lengths).select(*map(column, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Toxic documents go."""
    score = fresh_name(docs, "toxicity")
    return scored(docs, toxicity_model(spark, data_dir), score_col=score).where(F.col(score) < TOXIC).select(*map(column, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays, and of equal rows one.

    Documents without words or without an id stay.
    """
    found = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    digest = fresh_name(docs, "digest")
    kept = docs.join(found.hint("merge"), "doc_id", "left_anti").withColumn(digest, F.xxhash64(*map(column, docs.columns)))
    return kept.dropDuplicates(["doc_id", digest]).select(*map(column, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds too are cut out; every document stays."""
    return _like(docs, without_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that a benchmark item holds too are cut out; every document stays."""
    return _like(docs, benchmark_hits(docs, corpus_table(spark, data_dir, "benchmark"), cut=True).select("row.*", "text"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the piece ids of each text and the text decoded from them."""
    return encoded(docs, tokenizer_file("piece_bpe_32k.model"), decoded_col="decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
