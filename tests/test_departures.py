"""The lasting departures table: every flight once, the same rows again, whatever order the input has."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runway.plans import ingest
from runway.sources.departures import merge_departures, publish_departures, read_departures
from runway.sources.tables import CSV_FLIGHT_FIELDS, flights

HEADER = ",".join(f.name for f in CSV_FLIGHT_FIELDS)


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_table_holds_feed_and_good_lines(spark, folder, request, scratch):
    data_dir = request.getfixturevalue(folder)
    found = ingest.build_departures_table(spark, data_dir, scratch)
    feed = flights(spark, data_dir).distinct()
    assert rows_of(found.where("source = 'feed'").drop("source")) == rows_of(feed)
    good = ingest.load_flights_csv(spark, data_dir).where("flight_id is not null").join(feed, "flight_id", "left_anti")
    names = [f.name for f in CSV_FLIGHT_FIELDS]
    assert rows_of(found.where("source = 'csv'").select(*names)) == rows_of(good.select(*names).dropDuplicates(["flight_id"]))
    assert found.where("source = 'csv' and reported_at is not null").count() == 0
    assert found.count() == found.select("flight_id").distinct().count()
    assert read_departures(spark, scratch)[1].count() >= ingest.flights_csv_quarantine(spark, data_dir).count()


def test_rerun_and_other_order_change_nothing(spark, sf0001, scratch):
    feed, lines = flights(spark, sf0001), spark.read.parquet(f"{sf0001}/flights_csv.parquet")
    publish_departures(feed, lines, scratch)
    first = list(map(rows_of, read_departures(spark, scratch)))
    publish_departures(feed.orderBy(F.rand(1)), lines.repartition(7, F.rand(2)), scratch)
    assert list(map(rows_of, read_departures(spark, scratch))) == first
    os.makedirs(f"{scratch}/v=3/kind=departures")  # what a job leaves that dies half-way
    assert list(map(rows_of, read_departures(spark, scratch))) == first


def test_first_line_is_taken_whole_and_lines_without_id_are_kept_apart(spark, sf0001):
    # Made-up lines: one flight in two files, one without an id, one that the feed has too.
    known = flights(spark, sf0001).first().flight_id
    line = lambda i, carrier, tail: f"{i},2023,1,2,,900,,,1100,,{carrier},5,{tail},JFK,BOS,,,9,0,2023-01-02 09:00:00"
    texts = {"b.csv": [HEADER, line(-7, "QA", "N1")], "a.csv": [HEADER, line("", "QB", "N2"), line(-7, "QB", ""), line(known, "ZZ", "N3"), line(-7, "QC", "N4"), "cut off"]}
    lines = spark.createDataFrame([(f, i + 1, t) for f, ts in texts.items() for i, t in enumerate(ts)], "file_name string, line_no int, line string")
    both = merge_departures(flights(spark, sf0001), lines)
    own = both.where("flight_id = -7").collect()
    assert [(r.carrier, r.tailnum, r.source) for r in own] == [("QB", None, "csv")]
    assert [r.source for r in both.where(F.col("flight_id") == known).collect()] == ["feed"]
    unused = both.where("kind = 'quarantine'").select("file_name", "line_no", "line").collect()
    assert sorted(map(tuple, unused)) == [("a.csv", 2, texts["a.csv"][1]), ("a.csv", 6, "cut off")]
