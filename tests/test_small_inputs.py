"""Small invented inputs for the column functions, CSV reading and layout helpers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from runway.functions.flight import flight_code, on_time
from runway.operators.layout import literal_table
from runway.sources.staged_csv import read_csv


def _write(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(text)
    return path


def test_csv_missing_values_and_token(spark, scratch):
    # Invented CSV files: one with an empty field, one with NA for the missing value.
    empty = _write(os.path.join(scratch, "empty"), "k,v\na,1\nb,\nc,-3\nd,10\n")
    na = _write(os.path.join(scratch, "na"), "k,v\na,1\nb,NA\nc,-3\nd,10\n")
    df = read_csv(spark, empty)
    assert dict(df.dtypes)["v"] == "int"
    assert df.dropna().count() == 3
    assert round(df.agg(F.avg("v")).first()[0], 6) == 2.666667
    assert dict(read_csv(spark, na).dtypes)["v"] == "string"
    with_token = read_csv(spark, na, null_token="NA")
    assert dict(with_token.dtypes)["v"] == "int" and with_token.dropna().count() == 3


def test_flight_code_and_on_time(spark):
    df = spark.createDataFrame([("UA", 15), ("UA", None), ("QA ", 7)], "carrier string, flight int")
    assert [r[0] for r in df.select(flight_code()).collect()] == ["UA15", None, "QA 7"]
    delays = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "arr_delay int")
    assert [r[0] for r in delays.select(on_time()).collect()] == [True, True, False, None]


def test_literal_table_stays_in_the_jvm(spark):
    t = literal_table(spark, [("a", "int"), ("b", "string")], [(1, "x"), (2, None)])
    assert [tuple(r) for r in t.collect()] == [(1, "x"), (2, None)]
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "Python" not in plan
    empty = literal_table(spark, [("a", "int")], [])
    assert empty.count() == 0 and empty.dtypes == [("a", "int")]
