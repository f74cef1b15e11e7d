"""A prefix trie of conversations that begin like others.

Edited and continued conversations repeat the turns of others. Here each one is described
by a recipe: the first turns of some conversation, then its own turns from there on. The
trie of all rebuilt conversations tells what they share, and no rebuilt text is ever made.

A sequence of turns has a fingerprint from a monoid: the fingerprints of two sequences
combine to that of both in a row. Sums over the stored turns give the fingerprints of all
beginnings. Those of rebuilt conversations follow from a beginning of one and the rest of
another by arithmetic alone.

Equal beginnings are one node. Equal fingerprints suggest that, and the turns they refer to
prove it: all members of a node must have the same last turn, by its SHA-256. The rest of
their fingerprints is then equal as well and is proved one node further up. Should the proof
ever fail, the fingerprints are made anew with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from runway.llm.ordering import numbered, running_sums
from runway.llm.tables import written

#: Fingerprints are numbers modulo this prime.
PRIME = (1 << 89) - 1
VALUE = DecimalType(27, 0)
NODE = ["depth", "value"]
#: Ids whose upper bits agree are put together before they are digested.
ID_BITS = 12


@F.pandas_udf(VALUE)
def _at_place(digest: pd.Series, place: pd.Series, base: pd.Series) -> pd.Series:
    """What a turn contributes to the fingerprint of a sequence in which it has this place."""
    return pd.Series([Decimal(int(d[:24], 16) * pow(int(b), k, PRIME) % PRIME) for d, k, b in zip(digest, place, base)], dtype=object)


@F.pandas_udf(VALUE)
def _combined(head: pd.Series, whole: pd.Series, cut: pd.Series, shift: pd.Series, base: pd.Series) -> pd.Series:
    """The fingerprint of ``head`` and, moved by ``shift`` places, of what ``whole`` has beyond ``cut``."""
    return pd.Series(
        [Decimal((int(h) + (int(w) - int(c)) * pow(int(b), int(s), PRIME)) % PRIME) for h, w, c, s, b in zip(head, whole, cut, shift, base)], dtype=object
    )


def _members(turns: DataFrame, recipes: DataFrame, base: int) -> DataFrame:
    """``conv, depth, value, digest, size, turn_of, turn_place`` for every beginning of every rebuilt conversation."""
    factor = F.lit(str(base))
    sums = running_sums(turns.withColumn("_term", _at_place("digest", "place", factor)), "conv", "place", {"_term": "sum"})
    sums = written(sums.select("conv", "place", "total", "digest", "size", F.pmod("sum", F.lit(Decimal(PRIME))).cast(VALUE).alias("value")), "trie-turns")

    stored = sums.withColumnRenamed("conv", "base")
    heads = stored.join(recipes, "base").where("place < head")
    ends = heads.where("place = least(head, total) - 1").select("conv", (F.col("place") + 1).alias("before"), F.col("value").alias("begun"))
    cuts = sums.join(recipes, "conv").where("place = head - 1").select("conv", F.col("value").alias("cut"))
    nothing = F.lit(0).cast(VALUE)
    places = recipes.join(ends, "conv", "left").join(cuts, "conv", "left").select(
        "conv", "head", F.coalesce("before", F.lit(0)).alias("before"), F.coalesce("begun", nothing).alias("begun"), F.coalesce("cut", nothing).alias("cut")
    )
    tails = sums.join(places, "conv").where("place >= head")
    shift = F.col("before") - F.col("head")
    heads = heads.select("conv", (F.col("place") + 1).alias("depth"), "value", "digest", "size", F.col("base").alias("turn_of"), F.col("place").alias("turn_place"))
    tails = tails.select(
        "conv", (F.col("place") + 1 + shift).alias("depth"), _combined("begun", "value", "cut", shift, factor).alias("value"), "digest", "size",
        F.col("conv").alias("turn_of"), F.col("place").alias("turn_place"),
    )
    none = F.lit(None).cast("bigint")
    roots = recipes.select("conv", F.lit(0).cast("bigint").alias("depth"), nothing.alias("value"), F.lit("").alias("digest"), F.lit(0).cast("bigint").alias("size"), none.alias("turn_of"), none.alias("turn_place"))
    return written(heads.unionByName(tails).unionByName(roots), "trie-members")


def _id_digests(members: DataFrame) -> DataFrame:
    """``depth, value, ends_sha256``: for each node the digest of the conversations that end there.

    A digest must be taken in order. Ids are put together in parallel before that, so the
    task that digests a large node reads one row for up to 4,096 ids.
    """
    ends = members.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")
    lists = ends.groupBy(*NODE, F.shiftright("conv", ID_BITS).alias("part")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))
    schema = pa.schema({"depth": pa.int64(), "value": pa.decimal128(27, 0), "ends_sha256": pa.string()})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for depth, value, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (depth, value) != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (depth, value), hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, running.hexdigest())))], schema)

    ordered = lists.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(digest, f"depth bigint, value {VALUE.simpleString()}, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, recipes: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", base: int = 0x9E3779B97F4A7C15F39CC
) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations, the empty one included.

    ``recipes`` (``conv, base, head``; one row for each conversation) says that ``conv`` begins
    with the first ``head`` turns of the conversation ``base``, or all if there are fewer, and
    goes on with its own turns after its first ``head``. A base that doesn't exist has no
    turns. Without recipes, conversations are taken as they are.

    Ids are whole numbers. Turns are ordered by number, null first; turns with one number by
    their digests. Null roles and texts count as empty. Rows without an id are left out.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_bytes`` of the
    node and all below it, the latter being text that need not be stored or read again;
    ``ends_sha256``, a digest of the conversations that end here; ``turn_of`` and
    ``turn_place``, where the last turn is stored.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    own = turns.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("bigint").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")
    )
    own = numbered(written(own, "trie-rows"), "conv", ["turn", "digest"], "trie-order").drop("turn")
    if recipes is None:
        recipes = own.select("conv").distinct().select("conv", F.lit(None).cast("bigint").alias("base"), F.lit(0).alias("head"))
    recipes = written(recipes.select(F.col("conv").cast("bigint"), F.col("base").cast("bigint"), F.col("head").cast("bigint")), "trie-recipes")

    members = _members(own, recipes, base)
    nodes = written(members.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.max("size").alias("size"), F.min("digest").alias("digest"), F.max("digest").alias("other"),
        F.min(F.struct("turn_of", "turn_place")).alias("turn"),
    ), "trie-nodes")
    if nodes.where("digest <> other").limit(1).count():
        return prefix_trie(turns, recipes, id_col, turn_col, role_col, text_col, (base * base + 0x9E3779B97F4A7C15) % PRIME)

    # A node's parent lies one turn further up in the conversation that names the node.
    up = members.select(F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.struct(F.col("depth"), F.col("value")).alias("parent"))
    named = written(nodes.join(up, ["conv_id", "depth"], "left"), "trie-parents")
    children = named.where("parent is not null").groupBy("parent.depth", "parent.value").agg(F.count("*").alias("n_children"))
    above = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = named.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    named = written(named.join(above, "parent", "left").drop("parent"), "trie-named")

    # Every node counts once, in the conversation that names it, towards all nodes above it there.
    counted = named.select(F.col("conv_id").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("_saved"), (F.col("n_children") == 0).cast("bigint").alias("_leaf"))
    path = members.select("conv", *NODE).join(counted, ["conv", "depth"], "left").fillna(0, ["_saved", "_leaf"]).withColumn("up", -F.col("depth"))
    below = running_sums(path, "conv", "up", {"_saved": "saved", "_leaf": "leaves"}).groupBy(*NODE).agg(F.sum("saved").alias("saved_bytes"), F.sum("leaves").alias("n_leaves"))
    found = named.join(below, NODE).join(_id_digests(members), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "turn.turn_of", "turn.turn_place",
    )
