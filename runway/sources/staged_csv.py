"""CSV staging, reading and line-level loading.

Staging writes a table as a folder of CSV files with a header line, replacing
the folder's contents so that a rerun never doubles the rows. Reading uses
Spark's CSV source (with or without type inference). Loading from a table of
raw lines (file name, line number, text) parses each line with column
expressions only, types every field, and routes lines that do not parse to a
quarantine with their file, line number and text, in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.operators.layout import literal_table

# Timestamps are written with microseconds and an explicit offset, so a round
# trip neither loses precision nor depends on the session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Value patterns of the CSV field types (blanks around numbers are allowed).
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

INFER_ORDER = ["int", "bigint", "double", "timestamp", "string"]

GOOD = "good"
QUARANTINE = "quarantine"

# Files with an unusual header that are looked up by broadcast; more of them are joined by shuffle.
MOST_BROADCAST_FILES = 10_000

# Codes of line breaks inside text, and of the sign that begins a code. They keep
# every record on one line, so that large files can be read in parallel parts.
BREAK_CODES = {"\u241b": "\u241be", "\n": "\u241bn", "\r": "\u241br"}


# ---------------------------------------------------------------- files

def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: change(F.col(f"`{n}`")) for n in names}) if names else df


def with_coded_breaks(df: DataFrame) -> DataFrame:
    """``df`` with the line breaks in its text columns written as codes."""
    return _texts(df, lambda text: reduce(lambda t, code: F.replace(t, *map(F.lit, code)), BREAK_CODES.items(), text))


def with_line_breaks(df: DataFrame) -> DataFrame:
    """``df`` with the codes in its text columns turned back into line breaks."""
    return _texts(df, lambda text: reduce(lambda t, code: F.replace(t, *map(F.lit, reversed(code))), reversed(BREAK_CODES.items()), text))


def stage_csv(df: DataFrame, target: str, num_files: int | None = None) -> None:
    """Write ``df`` as CSV files with a header line into ``target``, replacing what it held.

    NULL is an empty field, an empty string is written as ``""`` and stays
    distinguishable, blanks inside text are kept, timestamps keep microseconds,
    and line breaks inside text are coded (see ``BREAK_CODES``).
    ``num_files`` optionally coalesces the output (no shuffle).
    """
    out = with_coded_breaks(df.coalesce(num_files) if num_files else df)
    (out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(target))


# The CSV parser reports an unquoted empty field as the reader's null token
# and a quoted one ("") as its empty value; a token that never occurs in text
# keeps the two apart, so NULL and the empty string both survive a round trip.
_READ_NULL_TOKEN = "\u0000"


def read_staged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``stage_csv`` back with a known schema."""
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", _READ_NULL_TOKEN)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .csv(path))
    return with_line_breaks(rows)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_token: str | None = None, infer: bool = True) -> DataFrame:
    """Read a CSV folder with a header: with an explicit schema, or inferring types.

    Inference reads the files once more before the query runs; pass a schema
    for large or repeated reads. ``null_token`` (for example ``NA``) also reads
    as NULL; by default only empty fields do, since ``NA`` can be real text.
    """
    reader = spark.read.option("header", True)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


# ---------------------------------------------------------------- lines

def line_text(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, "\r$", "")


def unquote(v: Column) -> Column:
    """A field without its enclosing double quotes (if it has both)."""
    quoted = (F.length(v) >= 2) & v.startswith('"') & v.endswith('"')
    return F.when(quoted, F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v)


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a line (after removing the final carriage return), unquoted."""
    return F.transform(F.split(line_text(line), ",", -1), unquote)


def is_missing(v: Column, null_tokens: Sequence[str]) -> Column:
    return v.isNull() | v.isin(list(null_tokens))


def parse_value(v: Column, data_type: str) -> Column:
    """A field's value as ``data_type``; NULL when it does not parse."""
    if data_type in ("int", "bigint"):
        return F.when(v.rlike(INT_PATTERN), F.trim(v).try_cast(data_type))
    if data_type == "double":
        d = F.when(v.rlike(DECIMAL_PATTERN), F.trim(v).try_cast("double"))
        return F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d)
    if data_type == "timestamp":
        return F.when(v.rlike(TIMESTAMP_PATTERN),
                      F.try_to_timestamp(F.concat(v, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))
    if data_type == "string":
        return v
    raise ValueError(f"unsupported CSV field type {data_type!r}")


def first_header(lines: DataFrame) -> tuple[str, list[str]] | None:
    """Text and field names of the header of the first file (one line reaches the driver); None without any."""
    text = line_text(F.col("line"))
    row = lines.where((F.col("line_no") == 1) & text.isNotNull()).orderBy("file_name", "line").select(text, split_fields(text)).first()
    return row and (row[0], list(row[1]))


def data_lines(lines: DataFrame, header: str, names: Sequence[str]) -> DataFrame:
    """Lines other than each file's first, empty lines and copies of the header, split into ``_fields``.

    ``header`` is the usual header text and ``names`` its fields. Only files that begin
    with another text are looked up, and their fields are put in the order of ``names``;
    a file without a first line has the usual header. ``_whole`` tells whether a line has
    as many fields as its header and ``names``.
    """
    text = line_text(F.col("line"))
    first = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min(text).alias("_own"))
    unusual = first.where(F.col("_own") != header)
    found = unusual.limit(MOST_BROADCAST_FILES + 1).count()
    own = F.lit(header)
    if found:
        lines = lines.join(F.broadcast(unusual) if found <= MOST_BROADCAST_FILES else unusual, "file_name", "left")
        own = F.coalesce("_own", own)
    kept = lines.where((F.col("line_no") != 1) & (text != "") & (text != own))
    fields, whole = F.col("_fields"), F.size("_fields") == len(names)
    if not found:
        return kept.select("file_name", "line_no", "line", split_fields(F.col("line")).alias("_fields")).withColumn("_whole", whole)
    split = kept.select("file_name", "line_no", "line", split_fields(F.col("line")).alias("_fields"), split_fields(F.col("_own")).alias("_order"))
    order = F.col("_order")
    by_name = F.array(*[F.try_element_at(fields, F.nullif(F.array_position(order, F.lit(n)), F.lit(0)).cast("int")) for n in names])
    return split.select("file_name", "line_no", "line", F.when(order.isNull(), fields).otherwise(by_name).alias("_fields"),
                        (whole & (order.isNull() | (F.size(order) == len(names)))).alias("_whole"))


def infer_field_types(lines: DataFrame, null_token: str | None = None) -> DataFrame:
    """Per header field: the first of int, bigint, double, timestamp, string that every
    non-missing value of that column parses as (string when the column has no value).

    Only data lines with exactly as many fields as the header take part. The
    fields are unpivoted into (position, value) cells and each value gets the
    rank of the first type it parses as (int 0, bigint 1, double 2, timestamp
    3, string 4); as int < bigint < double nest and timestamps parse as no
    number, a column's type is its highest rank, unless timestamps and numbers
    mix (then string). The grouped result has one row per position. Files that
    list the columns in another order are read by name.
    """
    found = first_header(lines)
    if found is None:
        raise ValueError("no header line (line 1) found")
    header, names = found
    tokens = [""] + ([null_token] if null_token is not None else [])
    data = data_lines(lines, header, names)
    # A filter on _whole would be pushed below the split and split each line twice.
    cells = data.select(F.posexplode(F.when(F.col("_whole"), F.col("_fields"))).alias("_pos", "_v"))
    v = F.col("_v")
    rank = F.when(is_missing(v, tokens), F.lit(None))
    for r, t in enumerate(INFER_ORDER[:-1]):
        rank = rank.when(parse_value(v, t).isNotNull(), F.lit(r))
    rank = rank.otherwise(F.lit(len(INFER_ORDER) - 1))
    ranks = cells.groupBy("_pos").agg(F.max(rank).alias("hi"), F.min(rank).alias("lo"))
    timestamp_rank = INFER_ORDER.index("timestamp")
    type_names = F.array(*[F.lit(t) for t in INFER_ORDER])
    hi, lo = F.col("hi"), F.col("lo")
    chosen = (F.when(hi.isNull(), F.lit("string"))
              .when((hi == timestamp_rank) & (lo < timestamp_rank), F.lit("string"))
              .otherwise(F.element_at(type_names, (hi + 1).cast("int"))))
    header = literal_table(data.sparkSession, [("_pos", "int"), ("column_name", "string")], list(enumerate(names)))
    # One row per header field on each side.
    return (header.join(F.broadcast(ranks), "_pos", "left")
            .select((F.col("_pos") + 1).alias("position"), "column_name", F.coalesce(chosen, F.lit("string"))
                    .alias("data_type"))
            .orderBy("position"))


def parse_lines(lines: DataFrame, fields: Sequence[T.StructField], null_tokens: Sequence[str] = ("", "NA"),
                required: Sequence[str] = ()) -> DataFrame:
    """Type every data line against ``fields``; each line is marked good or quarantined.

    Returns file_name, line_no, quality, line (kept for quarantined lines only)
    and the typed fields (NULL on quarantined lines). Every file's header must
    name ``fields``, in any order. A line without a value in one of the ``required``
    fields is quarantined too.
    """
    wanted = [f.name for f in fields]
    header, names = first_header(lines) or (",".join(wanted), wanted)
    body = data_lines(lines, header, names)
    ok = F.col("_whole") & F.lit(len(names) == len(wanted))
    typed = []
    for f in fields:
        raw = F.try_element_at(F.col("_fields"), F.lit(names.index(f.name) + 1)) if f.name in names else F.lit(None).cast("string")
        value = parse_value(raw, f.dataType.simpleString())
        missing = is_missing(raw, null_tokens)
        typed.append(F.when(missing, F.lit(None)).otherwise(value).cast(f.dataType).alias(f.name))
        ok = ok & (value.isNotNull() & ~missing if f.name in required else missing | value.isNotNull())
    good = F.coalesce(ok, F.lit(False))
    staged = body.select("file_name", "line_no", "line", good.alias("_good"), *typed)
    return staged.select(
        "file_name", "line_no",
        F.when(F.col("_good"), F.lit(GOOD)).otherwise(F.lit(QUARANTINE)).alias("quality"),
        F.when(~F.col("_good"), F.col("line")).alias("line"),
        *[F.when(F.col("_good"), F.col(f.name)).alias(f.name) for f in fields],
    )


def write_loaded(parsed: DataFrame, target: str) -> None:
    """Write parsed lines once into a new folder, split by quality into ``quality=good`` and
    ``quality=quarantine``."""
    parsed.write.mode("errorifexists").partitionBy("quality").parquet(target)


def read_loaded(spark: SparkSession, target: str, fields: Sequence[T.StructField]) -> tuple[DataFrame, DataFrame]:
    """The good typed rows and the quarantined lines of a loaded folder (partition-pruned reads)."""
    table = spark.read.parquet(target)
    good = table.where(F.col("quality") == GOOD).select("file_name", "line_no", *[f.name for f in fields])
    bad = table.where(F.col("quality") == QUARANTINE).select("file_name", "line_no", "line")
    return good, bad
