"""The validator as a stream: equal to the batch job, and exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from turnstile.operators import visits as ops
from turnstile.functions.messages import encode_visit
from turnstile.plans.streams import run_visit_status_stream, start_on_live_topics
from turnstile.sources.outputs import read_routed, write_routed
from turnstile.sources.topics import RECORD_SCHEMA, read_topic, read_topic_stream
from turnstile.streaming.changing_hours import publish_hours, read_verdicts, start_changing_hours_stream
from turnstile.streaming.visit_stream import read_offset_ranges, start_dead_letter_decoder, start_lenient_stream
from visit_fixtures import SAMPLE_EVENTS, sample_index


def records(spark, lines, first_offset=0, topic="visit-events"):
    """Broker records made up for the tests around the given lines."""
    rows = [
        (f"k{n % 2}" if n % 3 else None, line, topic, n % 2, n, None, 0)
        for n, line in enumerate(lines, start=first_offset)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda row: tuple(str(v) for v in row))


def expected_messages(spark, index, lines):
    batch = ops.encode_visits(ops.strict_visits(records(spark, lines), index))
    return _sorted(batch.select("topic", "key", "value").collect())


def rows_of(df):
    return _sorted(df.select("topic", "key", "value").collect())


@pytest.fixture(scope="module")
def index(spark):
    return sample_index(spark)


LINES = [line for line, _ in SAMPLE_EVENTS]


def test_stream_equals_batch_over_several_micro_batches(spark, index, tmp_path):
    source = str(tmp_path / "topic")
    for start in range(0, len(LINES), 5):
        records(spark, LINES[start:start + 5], start).coalesce(1).write.mode("append").parquet(source)
    out = run_visit_status_stream(spark, source, index, str(tmp_path / "job"), max_files_per_trigger=2)
    assert rows_of(out) == expected_messages(spark, index, LINES)
    audit = spark.read.parquet(str(tmp_path / "job" / "audit"))
    assert audit.count() == len(LINES)
    assert all(r["line"].startswith(("OK >> ", "NOK >> ")) for r in audit.collect())
    for topic in ("trip-steps", "trip-dlq"):
        files = os.listdir(tmp_path / "job" / "outputs" / "batch=0" / f"topic={topic}")
        assert any(f.endswith(".gz.parquet") for f in files)


def test_restart_processes_only_new_records(spark, index, tmp_path):
    source, work = str(tmp_path / "topic"), str(tmp_path / "job")
    half = len(LINES) // 2
    records(spark, LINES[:half]).write.parquet(source)
    first = run_visit_status_stream(spark, source, index, work)
    assert first.count() == half
    records(spark, LINES[half:], half).write.mode("append").parquet(source)
    second = run_visit_status_stream(spark, source, index, work)
    assert rows_of(second) == expected_messages(spark, index, LINES)


def test_replayed_batch_is_not_written_twice(spark, index, tmp_path):
    """A crash after the outputs were written but before the commit replays the batch."""
    source, work = str(tmp_path / "topic"), str(tmp_path / "job")
    records(spark, LINES).write.parquet(source)
    run_visit_status_stream(spark, source, index, work)
    commits = tmp_path / "job" / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    checksum = commits / f".{last.name}.crc"
    if checksum.exists():
        checksum.unlink()
    replayed = run_visit_status_stream(spark, source, index, work)
    assert rows_of(replayed) == expected_messages(spark, index, LINES)


def test_malformed_record_stops_the_stream(spark, index, tmp_path):
    source = str(tmp_path / "topic")
    records(spark, ["Opera,12:00,OK", "Opera,12:00"]).write.parquet(source)
    with pytest.raises(Exception):
        run_visit_status_stream(spark, source, index, str(tmp_path / "job"))


def test_lenient_stream_never_fails(spark, index, tmp_path):
    source = str(tmp_path / "topic")
    lines = ["Opera,12:00", None, "", "Opera,25:00,x", " Beffroi , 12:00 ,x", "Beffroi,13:30"]
    records(spark, lines, topic="visit-imports").write.parquet(source)
    stream = read_topic_stream(spark, source, "visit-imports")
    start_lenient_stream(stream, index, str(tmp_path / "table"), str(tmp_path / "ck"), query_name=None).awaitTermination()
    got = sorted(
        (r["offset"], r["location"], r["time"], r["status"], r["topic"])
        for r in spark.read.parquet(str(tmp_path / "table")).collect()
    )
    assert got == [
        (0, "Opera", "12:00", "OK", "trip-steps"),
        (1, "Invalid", "Invalid", "KO", "trip-dlq"),
        (2, "Invalid", "Invalid", "KO", "trip-dlq"),
        (3, "Invalid", "Invalid", "KO", "trip-dlq"),
        (4, "Beffroi", "12:00", "OK", "trip-steps"),
        (5, "Beffroi", "13:30", "KO", "trip-dlq"),
    ]


def test_dead_letter_decoder(spark, tmp_path):
    source = str(tmp_path / "topic")
    visits = spark.createDataFrame(
        [("Beffroi", "13:30", "NOK"), ("\tPool", "01:00", None)], "location string, time string, status string"
    )
    values = [r[0] for r in visits.select(encode_visit()).collect()] + [None, ""]
    records(spark, values, topic="trip-dlq").write.parquet(source)
    stream = read_topic_stream(spark, source, "trip-dlq")
    start_dead_letter_decoder(stream, str(tmp_path / "table"), str(tmp_path / "ck"), query_name=None).awaitTermination()
    got = _sorted(
        (r["offset"], r["location"], r["time"], r["status"])
        for r in spark.read.parquet(str(tmp_path / "table")).collect()
    )
    assert got == [(0, "Beffroi", "13:30", "NOK"), (1, "\tPool", "01:00", None), (2, None, None, None), (3, None, None, None)]


def test_outputs_hold_one_folder_per_topic(spark, index, tmp_path):
    source = str(tmp_path / "topic")
    records(spark, LINES).write.parquet(source)
    run_visit_status_stream(spark, source, index, str(tmp_path / "job"))
    outputs = read_routed(spark, str(tmp_path / "job" / "outputs"))
    per_topic = {r["topic"]: r["count"] for r in outputs.groupBy("topic").count().collect()}
    assert per_topic == {"trip-steps": 13, "trip-dlq": 12}
    steps = spark.read.parquet(str(tmp_path / "job" / "outputs" / "batch=*" / "topic=trip-steps"))
    assert steps.where(F.col("value").contains('"status":"NOK"')).count() == 0


def test_event_stream_reads_only_the_input_topic(spark, tmp_path):
    from turnstile.sources.topics import read_event_stream
    from turnstile.streaming.visit_stream import start_table_stream

    source = str(tmp_path / "topic")
    records(spark, ["Opera,12:00,OK", None]).union(records(spark, ["x"], 5, topic="visit-imports")).write.parquet(source)
    stream = read_event_stream(spark, source).select("key", "value", "offset")
    start_table_stream(stream, str(tmp_path / "table"), str(tmp_path / "ck")).awaitTermination()
    got = sorted((r["offset"], r["value"]) for r in spark.read.parquet(str(tmp_path / "table")).collect())
    assert got == [(0, "Opera,12:00,OK"), (1, None)]


def test_stream_jobs_on_empty_topics(spark, tmp_path):
    from turnstile.plans import streams

    folder = tmp_path / "tables"
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(str(folder / "visit_records.parquet"))
    spark.createDataFrame([], RECORD_SCHEMA).drop("timestamp_type").write.parquet(str(folder / "routed_messages.parquet"))
    spark.createDataFrame([("Opera", "01:30", "18:00")], "location string, opens string, closes string").write.parquet(
        str(folder / "opening_hours.parquet")
    )
    for job in (streams.visit_status_stream, streams.read_visit_stream, streams.decode_dead_letter_stream,
                streams.lenient_import_stream):
        assert job(spark, str(folder)).count() == 0


def test_broker_records_map_to_the_record_schema(spark):
    import datetime as dt

    from turnstile.sources.topics import RECORD_COLUMNS, _from_kafka

    # Rows shaped like the broker connector's output, made up for the test.
    broker = spark.createDataFrame(
        [(b"dev-1", "Opera,12:00,OK".encode(), "visit-events", 3, 42, dt.datetime(2026, 6, 1, 12), 0),
         (None, None, "visit-events", 3, 43, dt.datetime(2026, 6, 1, 12), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records = _from_kafka(broker)
    assert records.columns == RECORD_COLUMNS
    assert [f.dataType.simpleString() for f in records.schema.fields] == [
        "string", "string", "string", "int", "bigint", "timestamp_ntz", "int"
    ]
    rows = records.orderBy("offset").collect()
    assert (rows[0]["key"], rows[0]["value"]) == ("dev-1", "Opera,12:00,OK")
    assert (rows[1]["key"], rows[1]["value"]) == (None, None)


def test_start_on_topics_in_use_keeps_what_they_hold(spark, index, tmp_path):
    topic, outputs, work = (str(tmp_path / name) for name in ("topic", "outputs", "first-start"))
    old, new = LINES[:6], LINES[6:11]
    records(spark, old).coalesce(1).write.parquet(topic)
    earlier = spark.createDataFrame([("trip-steps", "k", "kept as it is"), ("trip-dlq", None, None)], "topic string, key string, value string")
    write_routed(earlier, f"{outputs}/batch=0")
    lines = spark.createDataFrame([(line,) for line in new], "value string")
    # The second call is a restart: it appends and emits nothing again.
    for _ in range(2):
        found = start_on_live_topics(spark, lines, topic, outputs, index, work)
        messages = expected_messages(spark, index, old) + [
            (t, None, v) for t, _, v in expected_messages(spark, index, new)
        ]
        assert rows_of(found) == _sorted(messages + [tuple(row) for row in earlier.collect()])
    held = read_topic(spark, topic).collect()
    assert len({(row["partition"], row["offset"]) for row in held}) == len(held) == 11
    assert {row["partition"] for row in held if row["offset"] > 5} == {0, 1}


def test_each_micro_batch_logs_its_offsets(spark, index, tmp_path):
    source, work = str(tmp_path / "topic"), str(tmp_path / "job")
    for start in (0, 10):
        records(spark, LINES[start:start + 10], start).coalesce(1).write.mode("append").parquet(source)
        run_visit_status_stream(spark, source, index, work)
    found = read_offset_ranges(spark, f"{work}/ranges")
    assert _sorted(found.collect()) == [(0, 0, 0, 8, 5), (0, 1, 1, 9, 5), (1, 0, 10, 18, 5), (1, 1, 11, 19, 5)]


def test_new_hours_reach_a_running_stream(spark, tmp_path):
    topic, hours, outputs = (str(tmp_path / name) for name in ("topic", "hours", "outputs"))
    change = dt.datetime(2026, 6, 2)
    times = lambda opens, closes: spark.createDataFrame([("Zoo", opens, closes)], "location string, opens string, closes string")

    def arrive(*sent):
        rows = [(None, "Zoo,10:00,x", "visit-events", 0, offset, at, 0) for offset, at in sent]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(topic)

    arrive((0, change - dt.timedelta(microseconds=1)))
    publish_hours(times("09:00", "11:00"), hours)
    records_of_topic = read_topic_stream(spark, topic)
    query = start_changing_hours_stream(
        records_of_topic, hours, outputs, str(tmp_path / "checkpoint"), trigger={"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        publish_hours(times("12:00", "14:00"), hours, change)
        # One record is late: it was sent before the hours changed.
        arrive((1, change), (2, change - dt.timedelta(days=1)))
        query.processAllAvailable()
    finally:
        query.stop()
    found = {row["offset"]: (row["status"], row["topic"]) for row in read_verdicts(spark, outputs).collect()}
    assert found == {0: ("OK", "trip-steps"), 1: ("NOK", "trip-dlq"), 2: ("OK", "trip-steps")}
