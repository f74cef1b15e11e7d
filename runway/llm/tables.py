"""Reading the corpus tables, and writing intermediate tables where every executor can see them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runway.llm.words import slices
from runway.session import scratch_folder


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """The column with exactly this name, whatever signs it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def packed(df: DataFrame, names: list[str]) -> Column:
    """The columns ``names`` as one struct ``row``, in which they are numbered, so that their names don't matter."""
    return F.struct(F.lit(True).alias("row"), *[column(c).alias(str(i)) for i, c in enumerate(names)]).alias("row")


def unpacked(names: list[str]) -> list[Column]:
    return [F.col(f"row.`{i}`").alias(c) for i, c in enumerate(names)]


def with_text_columns(df: DataFrame, text_col: str, added: StructType, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``added``, which ``compute`` makes from an array of texts.

    Texts come in slices of bounded size, and rows stay in their order. Added columns replace those with the same names.
    """
    rest = [c for c in df.columns if c != text_col and c not in added.names]
    rows = df.select(packed(df, rest), column(text_col).alias("text"))
    names = [f"added_{i}" for i in range(len(added))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *compute(batch.column("text"))], ["row", "text", *names])

    schema = StructType(list(rows.schema.fields))
    for name, field in zip(names, added):
        schema.add(name, field.dataType)
    found = dict(zip([*rest, text_col], [*unpacked(rest), F.col("text").alias(text_col)]))
    return rows.mapInArrow(run, schema).select(*[found[c] for c in df.columns if c in found], *[F.col(n).alias(f.name) for n, f in zip(names, added)])
