"""Corpus jobs over whole tables, each a function ``(spark, data_dir)``."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.decontamination import benchmark_hits
from runway.llm.licences import known_licences, licence_matches
from runway.llm.near_duplicates import near_duplicates
from runway.llm.ngram_join import similar_documents
from runway.llm.piece_encoding import encoded
from runway.llm.repeated_passages import without_repeats
from runway.llm.sharding import interleaved_shards
from runway.llm.tables import corpus_table
from runway.llm.token_files import read_documents, write_token_files
from runway.llm.toxicity import Classifier, fit, scored
from runway.llm.words import NOT_SPACE
from runway.session import scratch_folder

#: Score from which a text counts as toxic.
TOXIC = 0.7
SHARDS = 8
#: Signs that the word tokenizer takes apart from a word before them.
MARKS = ".,;:!?)'\"-"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> F.Column:
    """A third of all ids, chosen by a checksum, whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> Classifier:
    """The classifier learnt from the labelled documents that aren't held out."""
    return fit(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels").where(~_held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document, and tells which labels were held out from learning."""
    docs, held_out = corpus_table(spark, data_dir, "documents").select("doc_id", "text"), _held_out()
    model = toxicity_model(spark, data_dir)
    score = F.col("toxicity")
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in the documents."""
    return licence_matches(corpus_table(spark, data_dir, "documents"), known_licences(spark))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded(docs, tokenizer_file("piece_bpe_32k.model"), decoded_col="decoded").drop("text")


def match_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of ten words that a benchmark item holds too."""
    hits = benchmark_hits(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), corpus_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return hits.select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as Arrow sequence files and describes each document as read back."""
    docs, folder = corpus_table(spark, data_dir, "documents"), scratch_folder(spark, "token-files")
    manifest = write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2, marks=MARKS)
    read = read_documents(manifest, folder, docs.schema["doc_id"].dataType.simpleString())
    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(_checksums, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    for batch in batches:
        lists = batch.column("ids")
        bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("start"), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents into eight shards with the same mixture of sources and equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = interleaved_shards(docs, SHARDS, "source", ["doc_id", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their word pairs, directly or through others."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"), width=2, word_bytes=NOT_SPACE)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds too, and where these were."""
    return without_repeats(corpus_table(spark, data_dir, "documents")).select("doc_id", "text", "removed")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their runs of five words, directly or through others."""
    return similar_documents(corpus_table(spark, data_dir, "documents")).drop("node")
