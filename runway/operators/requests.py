"""Scoring JSON requests to the arrival-time model.

A request body is a JSON object with ``sched_arr_time`` (an HHMM integer) and
``dep_delay`` (minutes, integer or decimal); other fields are ignored. Each
body is parsed once with ``from_json`` into VARIANT fields, which keep the JSON
type of each value, so a quoted number is told apart from a number without any
Python code. Bad requests are kept and flagged, never dropped:

``ok``             well-typed with a valid clock; answered with ``{"pred_arr_time":N}``
``invalid_clock``  well-typed, but the clock is out of range (2400, 775, negative)
``malformed``      not JSON, not an object, a field missing, NULL or of the wrong type
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.clock import FIXED_INTERCEPT, FIXED_SLOPE, is_valid_clock, predicted_arrival_clock

OK = "ok"
INVALID_CLOCK = "invalid_clock"
MALFORMED = "malformed"

REQUEST_FIELDS = "sched_arr_time VARIANT, dep_delay VARIANT"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]
_STRICT = {"allowSingleQuotes": "false"}


def _is_json_integer(type_name: Column) -> Column:
    """Integers too long for BIGINT appear as wide decimals; ``724.0`` is a narrow one and no integer."""
    return type_name.isin(_INTEGER_TYPES) | type_name.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def _is_whole_json(body: Column) -> Column:
    """Whether the body is one JSON value and nothing else.

    The parsers stop after the first value. Put into an array before its own
    hash, a body with anything behind that value doesn't leave the hash in
    second place.
    """
    mark = F.xxhash64(body).cast("string")
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "array<string>", _STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def _is_json_number(type_name: Column) -> Column:
    return type_name.isin(_INTEGER_TYPES + _FLOAT_TYPES) | type_name.startswith("DECIMAL")


def parse_request(body: Column) -> Column:
    """Struct of (sched_arr_time, dep_delay, status) for a JSON request body.

    Each body is parsed once into a VARIANT (``try_parse_json``) and both
    fields are read from it. A body that repeats a key is not valid for the
    variant parser; for those rows alone ``from_json`` reads the fields, the
    last value of a repeated key winning, as common JSON readers do.
    """
    v = F.try_parse_json(body)
    fallback = F.from_json(body, REQUEST_FIELDS, _STRICT)
    clock_v = F.when(v.isNotNull(), F.try_variant_get(v, "$.sched_arr_time", "variant")) \
        .otherwise(fallback["sched_arr_time"])
    delay_v = F.when(v.isNotNull(), F.try_variant_get(v, "$.dep_delay", "variant")) \
        .otherwise(fallback["dep_delay"])
    clock_type, delay_type = F.schema_of_variant(clock_v), F.schema_of_variant(delay_v)
    clock = F.try_variant_get(clock_v, "$", "bigint")
    delay = F.try_variant_get(delay_v, "$", "double")
    finite = delay.isNotNull() & ~F.isnan(delay) & (F.abs(delay) != float("inf"))
    well_typed = F.coalesce(_is_whole_json(body) & _is_json_integer(clock_type) & _is_json_number(delay_type) & finite, F.lit(False))
    valid = F.coalesce(clock.isNotNull() & is_valid_clock(clock), F.lit(False))
    status = F.when(well_typed & valid, OK).when(well_typed, INVALID_CLOCK).otherwise(MALFORMED)
    return F.struct(clock.alias("sched_arr_time"), delay.alias("dep_delay"), status.alias("status"))


def score_requests(requests: DataFrame, id_col: str = "request_id", body_col: str = "body",
                   slope: float = FIXED_SLOPE, intercept: float = FIXED_INTERCEPT,
                   dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One answer per request: request id, status, predicted clock and JSON response.

    The columns ``keep`` of the requests follow.

    Bodies are parsed where they are read, and repeated deliveries (same id,
    same body, hence the same answer) are then answered once. In a batch the
    answers are made distinct (a hash aggregate on the short answer rows,
    partially applied per task, whose shuffle carries answers rather than raw
    bodies); in a stream, duplicates are dropped by request id, which keeps
    one state entry per id.
    """
    src = requests.select(id_col, body_col, *keep)
    parsed = src.select(id_col, *keep, parse_request(F.col(body_col)).alias("_r"))
    ok = F.col("_r.status") == OK
    pred = F.when(ok, predicted_arrival_clock(F.col("_r.sched_arr_time"), F.col("_r.dep_delay"), slope, intercept))
    answers = parsed.select(
        F.col(id_col),
        F.col("_r.status").alias("status"),
        pred.alias("pred_arr_time"),
        *keep,
    ).withColumn("response", F.when(F.col("pred_arr_time").isNotNull(),
                                    F.to_json(F.struct(F.col("pred_arr_time"))))).select(
        id_col, "status", "pred_arr_time", "response", *keep)
    if not dedupe:
        return answers
    return answers.dropDuplicates([id_col]) if answers.isStreaming else answers.distinct()
