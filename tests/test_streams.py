"""Streams over a feed that arrives in several files, with a stop and restart in between."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from runway.plans import feed, ingest, scoring, streams
from runway.streaming import feed as feed_streams
from runway.streaming.once import append_unseen, read_once, stream_once
from runway.streaming.requests import read_answers, stream_request_answers
from runway.streaming.sources import parquet_stream


def _chunk_files(table_path: str, folder: str, parts: int) -> list[str]:
    """Cut a table, in row order, into ``parts`` Parquet files written to a staging folder."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(staged: list[str], inbox: str) -> None:
    for p in staged:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_delay_report_survives_restart(spark, odd, scratch):
    staged = _chunk_files(f"{odd}/flights.parquet", os.path.join(scratch, "staged"), 5)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{odd}/flights.parquet").schema
    sink, ck = os.path.join(scratch, "report"), os.path.join(scratch, "ck")
    _arrive(staged[:2], inbox)
    feed_streams.stream_delay_report(parquet_stream(spark, inbox, schema, 1), "BOS", sink, ck)
    partial = feed_streams.read_delay_report(spark, sink).collect()
    assert sum(r.num_departures for r in partial) > 0
    _arrive(staged[2:], inbox)
    feed_streams.stream_delay_report(parquet_stream(spark, inbox, schema, 1), "BOS", sink, ck)
    feed_streams.stream_delay_report(parquet_stream(spark, inbox, schema, 1), "BOS", sink, ck)
    final = feed_streams.read_delay_report(spark, sink).collect()
    expected = feed.delay_by_origin_bos(spark, odd).collect()
    assert [r.origin for r in final] == [r.origin for r in expected]
    assert _sorted(final) == _sorted(expected)


def test_dedup_stream_survives_restart(spark, odd, scratch):
    staged = _chunk_files(f"{odd}/flights.parquet", os.path.join(scratch, "staged"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{odd}/flights.parquet").schema
    sink, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    _arrive(staged[:3], inbox)
    feed_streams.stream_deduplicated(parquet_stream(spark, inbox, schema, 1), sink, ck)
    _arrive(staged[3:], inbox)
    feed_streams.stream_deduplicated(parquet_stream(spark, inbox, schema, 1), sink, ck)
    out = spark.read.parquet(sink)
    expected = ingest.dedupe_flights(spark, odd, os.path.join(scratch, "batch"))
    assert out.count() == expected.count() == out.select("flight_id").distinct().count()
    assert out.exceptAll(expected).count() == 0


def test_request_stream_matches_batch(spark, odd, scratch):
    staged = _chunk_files(f"{odd}/arrival_requests.parquet", os.path.join(scratch, "staged"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(f"{odd}/arrival_requests.parquet").schema
    sink, ck = os.path.join(scratch, "answers"), os.path.join(scratch, "ck")
    _arrive(staged[:1], inbox)
    stream_request_answers(parquet_stream(spark, inbox, schema, 1), sink, ck)
    _arrive(staged[1:], inbox)
    stream_request_answers(parquet_stream(spark, inbox, schema, 1), sink, ck)
    got = read_answers(spark, sink).collect()
    expected = scoring.score_json_requests(spark, odd).collect()
    assert len({r.request_id for r in got}) == len(got)
    assert _sorted(got) == _sorted(expected)


def test_stream_jobs_over_tables(spark, sf001):
    assert _sorted(streams.stream_delay_by_origin(spark, sf001).collect()) == \
        _sorted(feed.delay_by_origin_bos(spark, sf001).collect())
    assert streams.stream_flights_dedup(spark, sf001).count() == \
        spark.read.parquet(f"{sf001}/flights.parquet").select("flight_id").distinct().count()
    assert _sorted(streams.score_request_stream(spark, sf001).collect()) == \
        _sorted(scoring.score_json_requests(spark, sf001).collect())


def test_bounded_state_dedup_with_a_long_horizon_is_exact(spark, odd, scratch):
    staged = _chunk_files(f"{odd}/flights.parquet", os.path.join(scratch, "staged"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _arrive(staged, inbox)
    schema = spark.read.parquet(f"{odd}/flights.parquet").schema
    sink, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    feed_streams.stream_deduplicated(parquet_stream(spark, inbox, schema, 1), sink, ck, horizon="800 days")
    out = spark.read.parquet(sink)
    expected = spark.read.parquet(f"{odd}/flights.parquet").distinct()
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_request_health_equals_a_batch_report(spark, odd, scratch):
    """Files arrive in two lots with a restart between them; repeated deliveries lie in different ones."""
    from pyspark.sql import functions as F

    from runway.streaming.health import health_report, read_health, request_health, stream_health

    staged = _chunk_files(f"{odd}/arrival_requests.parquet", os.path.join(scratch, "staged"), 6)
    inbox, sink, ck = (os.path.join(scratch, name) for name in ("inbox", "hours", "ck"))
    os.makedirs(inbox)
    table = spark.read.parquet(f"{odd}/arrival_requests.parquet")
    for lot in (staged[:3], staged[3:], []):
        _arrive(lot, inbox)
        stream_health(parquet_stream(spark, inbox, table.schema, 1), sink, ck, partitions=3)
    found = _sorted(read_health(spark, sink).collect())
    assert found == _sorted(health_report(request_health(table)).collect())
    answers = table.dropDuplicates(["request_id"])
    assert sum(r[1] for r in found) == answers.count() == sum(r[2] + r[3] + r[4] for r in found)
    waits = answers.groupBy(F.date_trunc("hour", "sent_at")).agg(F.avg((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6))
    expected = {r[0]: r[1] for r in waits.collect()}
    assert {r[0] for r in found} == set(expected) and all(abs(r[5] - expected[r[0]]) < 1e-6 for r in found)


def _records(spark, rows):
    # Made-up records: id, hours since a day's beginning, and a note.
    table = spark.createDataFrame(rows, "id bigint, hour int, note string")
    return table.selectExpr("id", "timestamp_seconds(1700006400 + hour * 3600) at", "note")


def test_each_record_is_kept_once_however_late_its_copies_come(spark, odd, scratch):
    staged = _chunk_files(f"{odd}/flights.parquet", os.path.join(scratch, "staged"), 6)
    inbox, table, ck = (os.path.join(scratch, name) for name in ("inbox", "table", "ck"))
    os.makedirs(inbox)
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    for lot in (staged[:4], staged[4:], []):
        _arrive(lot, inbox)
        stream_once(parquet_stream(spark, inbox, flights.schema, 2), table, ck, "flight_id", "time_hour")
    # The first file is delivered again after all others.
    os.link(os.path.join(inbox, "part-000.parquet"), os.path.join(inbox, "part-999.parquet"))
    stream_once(parquet_stream(spark, inbox, flights.schema, 2), table, ck, "flight_id", "time_hour")
    assert _state_files(ck) == []
    found, expected = read_once(spark, table, flights.schema), flights.distinct()
    assert found.count() == expected.count() == found.select("flight_id").distinct().count()
    assert found.exceptAll(expected).count() == 0


def _state_files(checkpoint):
    return [f for folder, _, files in os.walk(os.path.join(checkpoint, "state")) for f in files]


def test_a_half_published_batch_is_completed(spark, scratch):
    """Of a batch that died while it was published, some files are there and others are not."""
    table = os.path.join(scratch, "table")
    batch = _records(spark, [(i, 5 * i, "a") for i in range(40)] * 2)
    append_unseen(batch.where("id % 3 = 0"), table, "id", "at")
    for _ in range(2):
        append_unseen(batch, table, "id", "at")
    assert sorted(r.id for r in read_once(spark, table, batch.schema).collect()) == list(range(40))


def test_missing_keys_and_times_and_empty_batches(spark, scratch):
    table = os.path.join(scratch, "table")
    batch = _records(spark, [(None, 1, "x"), (None, 2, "x"), (None, 30, "y"), (7, None, None), (7, None, None), (7, 1, "z"), (-1, -1, "w")])
    append_unseen(batch.where("false"), table, "id", "at")
    assert read_once(spark, table, batch.schema).count() == 0
    for _ in range(2):
        append_unseen(batch, table, "id", "at")
        append_unseen(batch.where("false"), table, "id", "at")
    found = read_once(spark, table, batch.schema)
    assert sorted((str(r.id), str(r.note)) for r in found.collect()) == [("-1", "w"), ("7", "None"), ("7", "z"), ("None", "x"), ("None", "y")]


def test_only_the_days_of_a_batch_are_read(spark, scratch):
    """Damaged files of other days don't disturb a batch, since it never opens them."""
    table = os.path.join(scratch, "table")
    append_unseen(_records(spark, [(i, 24 * i, "a") for i in range(5)]), table, "id", "at")
    days = sorted(name for name in os.listdir(table) if "=" in name)
    assert len(days) == 5
    for name in os.listdir(os.path.join(table, days[0])):
        if name.endswith(".parquet"):
            with open(os.path.join(table, days[0], name), "wb") as f:
                f.write(b"damaged on purpose, for this test")
    append_unseen(_records(spark, [(3, 72, "a"), (9, 73, "b")]), table, "id", "at")
    rows = spark.read.parquet(*[os.path.join(table, day) for day in days[1:]])
    assert sorted(r.id for r in rows.collect()) == [1, 2, 3, 4, 9]
