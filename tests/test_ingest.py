"""CSV staging round trips, type inference and line loading with quarantine."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from runway.plans import ingest
from runway.sources import staged_csv as csv
from runway.sources.tables import CSV_FLIGHT_FIELDS, FLIGHTS_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_round_trip_is_exact_and_repeatable(spark, folder, scratch):
    data_dir = os.path.join(data_root(), folder)
    target = os.path.join(scratch, "staged")
    back = ingest.stage_flights_csv(spark, data_dir, target)
    original = spark.read.parquet(f"{data_dir}/flights.parquet")
    assert back.schema == FLIGHTS_SCHEMA
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    again = ingest.stage_flights_csv(spark, data_dir, target)
    assert again.count() == original.count()


def test_stage_keeps_empty_strings_blanks_and_micros(spark, scratch):
    # Invented rows: empty text, NULL text, blanks, and a timestamp with microseconds.
    ts = dt.datetime(2023, 5, 1, 12, 30, 15, 123456)
    df = spark.createDataFrame([(1, "", ts), (2, None, None), (3, " QA ", ts)], "k int, s string, t timestamp")
    target = os.path.join(scratch, "t")
    csv.stage_csv(df, target)
    back = sorted(csv.read_staged_csv(spark, target, df.schema).collect())
    assert [tuple(r) for r in back] == [(1, "", ts), (2, None, None), (3, " QA ", ts)]


def test_stage_keeps_line_breaks(spark, scratch):
    # Made up: text with line breaks, quotes, backslashes and the sign that begins a code.
    texts = ["a\nb", "a\r\nb\n", "\n", "\u241bn", "\u241b\n", 'say "x"\n,', "back\\n", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, s string")
    target = os.path.join(scratch, "t")
    csv.stage_csv(df, target)
    assert [r.s for r in csv.read_staged_csv(spark, target, df.schema).orderBy("k").collect()] == texts


HEADER = ",".join(f.name for f in CSV_FLIGHT_FIELDS)
GOOD_LINE = "6900000000000001,2023,7,10,1303,1315,-12,1627,1654,-27,QA,4405,N3141BX,LGA,BOS,206,1374,13,15,2023-07-10 13:00:00"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_infer_with_and_without_token(spark):
    # Invented staged lines: a header, an NA, a decimal, a big id and a header copy.
    rows = [("a.csv", 1, "k,v,w,t,s"),
            ("a.csv", 2, "1,NA,1.5,2023-01-01 00:00:00,x"),
            ("a.csv", 3, "3000000000,2,2,2023-01-02 10:00:00,"),
            ("a.csv", 4, "k,v,w,t,s"),
            ("a.csv", 5, "7,8"),
            ("a.csv", 6, "")]
    lines = _lines(spark, rows)
    got = [(r.position, r.column_name, r.data_type) for r in csv.infer_field_types(lines).collect()]
    assert got == [(1, "k", "bigint"), (2, "v", "string"), (3, "w", "double"), (4, "t", "timestamp"),
                   (5, "s", "string")]
    got_na = [r.data_type for r in csv.infer_field_types(lines, "NA").collect()]
    assert got_na == ["bigint", "int", "double", "timestamp", "string"]


def test_each_file_is_read_by_its_own_header(spark, monkeypatch):
    # Made up: a second file with its columns in another order, and one whose first line is lost.
    values = dict(zip(HEADER.split(","), GOOD_LINE.split(",")))
    turned = list(reversed(values))
    rows = [("a.csv", 1, HEADER), ("a.csv", 2, GOOD_LINE), ("b.csv", 1, ",".join(turned)), ("b.csv", 1, ",".join(turned)),
            ("b.csv", 2, ",".join(values[n] for n in turned)), ("b.csv", 3, ",".join(turned)), ("b.csv", 4, "7,8"), ("c.csv", 2, GOOD_LINE)]
    lines = _lines(spark, rows)
    types = {r.column_name: r.data_type for r in csv.infer_field_types(lines).collect()}
    assert types == {f.name: f.dataType.simpleString() for f in CSV_FLIGHT_FIELDS}
    for most in (csv.MOST_BROADCAST_FILES, 0):
        monkeypatch.setattr(csv, "MOST_BROADCAST_FILES", most)
        found = csv.parse_lines(lines, CSV_FLIGHT_FIELDS).collect()
        good = [r for r in found if r.quality == csv.GOOD]
        assert sorted(r.file_name for r in good) == ["a.csv", "b.csv", "c.csv"]
        assert len({r[4:] for r in good}) == 1
        assert [(r.file_name, r.line_no, r.line) for r in found if r.quality == csv.QUARANTINE] == [("b.csv", 4, "7,8")]


def test_quarantine_of_a_load(spark, sf0001, scratch):
    target = os.path.join(scratch, "loaded")
    ingest.load_flights_csv(spark, sf0001, target)
    kept, anew = (sorted(ingest.flights_csv_quarantine(spark, sf0001, t).collect()) for t in (target, None))
    assert kept == anew and kept


def test_load_quarantines_bad_lines(spark, scratch):
    # Invented staged lines covering each kind of dirt.
    quoted = GOOD_LINE.replace(",QA,", ',"QA",').replace(",N3141BX,", ',"N3141BX",') + "\r"
    rows = [("f.csv", 1, HEADER),
            ("f.csv", 2, GOOD_LINE),
            ("f.csv", 3, quoted),
            ("f.csv", 4, GOOD_LINE.replace(",-12,", ",NA,").replace(",N3141BX,", ",,")),
            ("f.csv", 5, GOOD_LINE.replace(",-12,", ",-12m,")),
            ("f.csv", 6, GOOD_LINE[:40]),
            ("f.csv", 7, GOOD_LINE + "," + "x" * 3000),
            ("f.csv", 8, HEADER),
            ("f.csv", 9, GOOD_LINE.replace(",QA,", ",QA ,")),
            ("f.csv", 10, "")]
    parsed = csv.parse_lines(_lines(spark, rows), CSV_FLIGHT_FIELDS)
    target = os.path.join(scratch, "loaded")
    csv.write_loaded(parsed, target)
    good, bad = csv.read_loaded(spark, target, CSV_FLIGHT_FIELDS)
    g = {r.line_no: r for r in good.collect()}
    b = {r.line_no: r for r in bad.collect()}
    assert sorted(g) == [2, 3, 4, 9] and sorted(b) == [5, 6, 7]
    assert g[3].carrier == "QA" and g[3].tailnum == "N3141BX" and g[3].time_hour == dt.datetime(2023, 7, 10, 13)
    assert g[4].dep_delay is None and g[4].tailnum is None
    assert g[9].carrier == "QA "
    assert b[7].line.startswith(GOOD_LINE)


def _python_load(rows):
    """A plain-Python reading of the staged lines, the same rules as the loader."""
    header = {}
    for f, n, line in rows:
        if n == 1:
            header[f] = [v[1:-1] if len(v) >= 2 and v[0] == v[-1] == '"' else v
                         for v in re.sub("\r$", "", line).split(",")]
    good, bad = {}, set()
    kinds = {f.name: f.dataType.simpleString() for f in CSV_FLIGHT_FIELDS}
    for f, n, line in rows:
        text = re.sub("\r$", "", line)
        fields = [v[1:-1] if len(v) >= 2 and v[0] == v[-1] == '"' else v for v in text.split(",")]
        if n == 1 or text == "" or fields == header[f]:
            continue
        if len(fields) != 20:
            bad.add((f, n))
            continue
        rec, ok = {}, True
        for name, v in zip(header[f], fields):
            if v in ("", "NA"):
                rec[name] = None
            elif kinds[name] in ("int", "bigint"):
                ok &= re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) is not None
                rec[name] = int(v) if ok else None
            elif kinds[name] == "timestamp":
                ok &= re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v) is not None
                rec[name] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if ok else None
            else:
                rec[name] = v
        if ok:
            good[(f, n)] = rec
        else:
            bad.add((f, n))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_plain_python(spark, folder, scratch):
    data_dir = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/flights_csv.parquet").collect()]
    exp_good, exp_bad = _python_load(rows)
    good = ingest.load_flights_csv(spark, data_dir, os.path.join(scratch, "t"))
    got = {(r.file_name, r.line_no): r.asDict() for r in good.collect()}
    assert set(got) == set(exp_good)
    for k, rec in exp_good.items():
        for name, v in rec.items():
            assert got[k][name] == v, (k, name)
    _, bad = csv.read_loaded(spark, os.path.join(scratch, "t"), CSV_FLIGHT_FIELDS)
    assert {(r.file_name, r.line_no) for r in bad.collect()} == exp_bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_matches_sql(spark, folder, scratch):
    data_dir = os.path.join(data_root(), folder)
    out = ingest.dedupe_flights(spark, data_dir, os.path.join(scratch, "d"))
    assert_matches_sql(out, data_dir, ingest.DEDUPE_FLIGHTS_SQL)


def _python_infer(rows, null_token=None):
    """A plain-Python reading of the inference rule over the staged lines."""
    def unq(v):
        return v[1:-1] if len(v) >= 2 and v[0] == v[-1] == '"' else v

    rows = sorted(rows)
    first_file = rows[0][0]
    header = [unq(v) for v in re.sub("\r$", "", [r for r in rows if r[0] == first_file and r[1] == 1][0][2]).split(",")]
    columns = [[] for _ in header]
    for _, n, line in rows:
        text = re.sub("\r$", "", line)
        fields = [unq(v) for v in text.split(",")]
        if n == 1 or text == "" or fields == header or len(fields) != len(header):
            continue
        for i, v in enumerate(fields):
            if v != "" and v != null_token:
                columns[i].append(v)

    def parses(v, t):
        if t in ("int", "bigint"):
            if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
                return False
            return abs(int(v)) < (2 ** 31 if t == "int" else 2 ** 63) or int(v) == -(2 ** 31 if t == "int" else 2 ** 63)
        if t == "double":
            return re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v) is not None
        return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v) is not None

    out = []
    for name, values in zip(header, columns):
        kind = "string"
        if values:
            for t in ("int", "bigint", "double", "timestamp"):
                if all(parses(v, t) for v in values):
                    kind = t
                    break
        out.append((name, kind))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("token", [None, "NA"])
def test_infer_matches_plain_python(spark, folder, token):
    data_dir = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/flights_csv.parquet").collect()]
    got = [(r.column_name, r.data_type) for r in ingest.infer_csv_schema(spark, data_dir, token).collect()]
    assert got == _python_infer(rows, token)


def test_scan_with_inference_reads_every_row(spark, sf001, scratch):
    folder = os.path.join(scratch, "scan")
    ingest.stage_flights_csv(spark, sf001, folder)  # a folder that is passed is only read
    files = sorted(os.listdir(folder))
    out = ingest.csv_scan_infer(spark, sf001, folder)
    assert sorted(os.listdir(folder)) == files
    original = spark.read.parquet(f"{sf001}/flights.parquet")
    assert out.count() == original.count()
    assert out.columns == original.columns
    types = dict(out.dtypes)
    assert types["flight_id"] == "bigint" and types["dep_delay"] == "int" and types["carrier"] == "string"
