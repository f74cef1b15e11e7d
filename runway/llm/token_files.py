"""Token ids in Arrow files of equal-length sequences.

Each shard is one Arrow IPC file. Its record batches hold two fixed-size-list columns:
``ids``, sequences of equal length, and ``mask``, false for the padding behind the last
id. The values of a column lie in one buffer without compression, so a memory-mapped
file gives any sequence, or any run of ids, without copying. Documents follow each other
without gaps and may go on in the next sequence; a second file beside each shard lists
where they begin. Documents are in ascending order of id, over all shards.

Writers give their files names of their own and report them; the manifest lists the
files of the tasks that counted, so a task that ran twice does no harm.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.llm.id_cache import WordIds
from runway.llm.tables import written
from runway.llm.words import byte_pairs, byte_set, hash_words, slices

SEQUENCE = 2048
#: Sequences in each full record batch.
BATCH = 256
#: White space that tokenizers drop, so that what lies between is encoded independently.
SPACES = b" \t\n\r"


def _fixed(values: np.ndarray, kind: pa.DataType, size: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values, kind), size)


class SequenceWriter:
    """Appends ids to a shard file."""

    def __init__(self, sink, length: int, kind: pa.DataType):
        self.length, self.kind, self.held, self.n_held = length, kind, [], 0
        self.schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        self.writer = pa.ipc.new_file(sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        full = self.length * BATCH
        if self.n_held >= full:
            ids = np.concatenate(self.held)
            for at in range(0, len(ids) - full + 1, full):
                self._write(ids[at : at + full], full)
            self.held = [ids[len(ids) - len(ids) % full :]]
            self.n_held = len(self.held[0])

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.kind.to_pandas_dtype())
        padded[: len(ids)] = ids
        columns = [_fixed(padded, self.kind, self.length), _fixed(np.arange(size) < len(ids), pa.bool_(), self.length)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            self._write(np.concatenate(self.held), -(-self.n_held // self.length) * self.length)
        self.writer.close()


class SequenceFile:
    """Random access to the ids of a shard file."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.at, self.values = -1, np.zeros(0)

    def _batch(self, i: int) -> np.ndarray:
        if i != self.at:
            self.at, self.values = i, self.file.get_batch(i).column("ids").flatten().to_numpy()
        return self.values

    def ids(self, start: int, n: int) -> np.ndarray:
        full = BATCH * self.file.schema.field("ids").type.list_size
        parts = [self._batch(i)[max(0, start - i * full) : start + n - i * full] for i in range(start // full, -(-(start + n) // full))]
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.int64)])


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if re.match(r"\w+:/", uri) else os.path.abspath(uri))


_loaded: dict[int, tuple] = {}


def _worker_tokenizer(text: str) -> tuple:
    """The tokenizer, the signs in its special tokens, whether none of these reaches over white space, and its cache, made once per worker process."""
    if hash(text) not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(text)
        added = list(model.get_added_tokens_decoder().values())
        within = not any(token.lstrip or token.rstrip or re.search(r"\s", token.content) for token in added)
        _loaded.clear()
        _loaded[hash(text)] = model, {sign for token in added for sign in token.content}, within, WordIds(lambda new: [e.ids for e in model.encode_batch_fast(new, add_special_tokens=False)])
    return _loaded[hash(text)]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE,
    spaces: bytes = SPACES,
    marks: str = "",
) -> DataFrame:
    """Encodes all texts and writes them to ``folder``, which driver and executors share; returns the manifest.

    ``end_id`` follows each document. ``tokenizer_file`` is a file of the tokenizers
    library, read by the driver. ``spaces`` are the ASCII characters at which a text may be
    cut into words that are encoded once each: the tokenizer drops them and joins nothing
    over them. With none, and for tokenizers with special tokens that reach over white
    space, texts are encoded whole. ``marks`` are ASCII signs that the tokenizer never joins
    with a letter from A to Z before them, so that words are cut there too. Null and empty texts consist of the end id alone. Rows
    with one id are ordered by text, null ids come first. An empty table gives one shard
    without documents, or none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    tokenizer = docs.sparkSession.sparkContext.broadcast(text)
    filesystem, path = _folder(folder)
    filesystem.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, special, within, cache = _worker_tokenizer(tokenizer.value)
        small = max(model.get_vocab_size(), end_id + 1) <= 1 << 16
        word_bytes = byte_set(lambda b: not within or b not in spaces)
        cuts = byte_pairs(lambda a, b: within and a < 128 and chr(a).isalpha() and chr(b) in marks and chr(b) not in special)
        shard = TaskContext.get().partitionId()
        filesystem, path = _folder(folder)
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        n_ids = n_docs = 0
        with filesystem.open_output_stream(f"{path}/{name}.ids.arrow") as sink, filesystem.open_output_stream(f"{path}/{name}.docs.arrow") as docs_sink:
            writer, index = SequenceWriter(sink, length, pa.uint16() if small else pa.uint32()), None
            for whole in batches:
                for batch in slices(whole, "text"):
                    ids, bounds = cache.ids_of(hash_words(batch.column("text"), word_bytes, fold_case=False, cuts=cuts))
                    writer.append(np.insert(ids, bounds[1:], end_id))
                    sizes = np.diff(bounds) + 1
                    starts = n_ids + np.cumsum(sizes) - sizes
                    listed = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(starts), pa.array(sizes)], ["id", "start", "n_ids"])
                    index = index or pa.ipc.new_file(docs_sink, listed.schema)
                    index.write_batch(listed)
                    n_ids, n_docs = n_ids + int(sizes.sum()), n_docs + len(batch)
            writer.close()
            if index:
                index.close()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "n_ids": n_ids, "n_docs": n_docs}])

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(F.col("id")).sortWithinPartitions("id", "text")
    return written(ordered.mapInArrow(write, "shard bigint, name string, n_ids bigint, n_docs bigint"), "manifest")


def read_documents(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """``id, start, ids`` of every document in the files; ``start`` counts the ids of all documents before."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            where = f"{path}/{row['name']}"
            local = isinstance(filesystem, fs.LocalFileSystem)
            opened = pa.memory_map if local else filesystem.open_input_file
            with opened(f"{where}.ids.arrow") as source, opened(f"{where}.docs.arrow") as listing:
                ids, docs = SequenceFile(source), pa.ipc.open_file(listing)
                for i in range(docs.num_record_batches):
                    batch = docs.get_batch(i)
                    starts, sizes = batch.column("start").to_numpy(), batch.column("n_ids").to_numpy()
                    bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                    lists = pa.ListArray.from_arrays(bounds, pa.array(ids.ids(int(starts[0]), int(sizes.sum())), pa.int32()))
                    yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(starts + row["before"]), lists], ["id", "start", "ids"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    shards = manifest.where("n_docs > 0").select("name", "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    # With a number of partitions given, Spark doesn't merge them, small as the manifest's rows are.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "name").mapInArrow(read, f"id {id_type}, start bigint, ids array<int>")
