"""Licence texts and notices found by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, copyright lines and a few
spellings. All of these are normalised away, and the MD5 digest of what is left is looked
up among the digests of known texts. Whole texts are looked up, and each of their lines,
since a notice often stands on a line of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.licence_texts import LICENCES

#: Equivalent words, each written as the second one after normalisation.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "authorised": "authorized",
    "modelled": "modeled",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "per cent": "percent",
    "copyright holder": "copyright owner",
    "merchantibility": "merchantability",
    "http ": "https ",
}
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b|\(c\)|©)[^\n]*[\d©][^\n]*$|^[^\p{L}\p{N}\n]*all rights reserved\W*$"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces between them, without copyright lines."""
    low = F.lower(text)
    marked = low.contains("copyright") | low.contains("(c)") | low.contains("©") | low.contains("all rights reserved")
    low = F.when(marked, F.regexp_replace(low, _COPYRIGHT_LINE, "")).otherwise(low)  # the pattern is slow
    words = F.regexp_replace(low, r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.trim(words)


def known_licences(spark: SparkSession, texts: dict[str, list[str]] = LICENCES) -> DataFrame:
    """``licence_id, digest`` of the given texts (a name may have several).

    The digests are worked out at once, so that later plans don't carry the long texts.
    """
    rows = [F.struct(F.lit(name).alias("licence_id"), F.lit(text).alias("text")) for name, versions in texts.items() for text in versions]
    found = spark.range(1).select(F.inline(F.array(*rows))).select("licence_id", F.md5(canonical(F.col("text"))).alias("digest")).distinct().collect()
    digests = [F.struct(F.lit(r.licence_id).alias("licence_id"), F.lit(r.digest).alias("digest")) for r in found]
    return spark.range(1).select(F.inline(F.array(*digests)))


def licence_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, licence_id, line`` for every licence or notice in ``docs``.

    ``line`` counts from 1; it is 0 where the whole text is the licence. Texts of one line
    are matched as whole texts only. Null, empty and wordless texts match nothing;
    repeated rows match once each. ``known`` may be of any size: Spark broadcasts it only
    if it is small.
    """
    text = F.col(text_col)
    lines = F.when(F.instr(text, "\n") > 0, F.split(text, "\n")).otherwise(F.array().cast("array<string>"))
    units = docs.where(text.isNotNull()).select(F.col(id_col), F.posexplode(F.concat(F.array(text), lines)).alias("line", "unit"))
    digests = units.select(id_col, "line", canonical(F.col("unit")).alias("unit")).where("unit <> ''").select(id_col, "line", F.md5("unit").alias("digest"))
    return digests.join(known, "digest").select(id_col, "licence_id", "line")
