"""Jobs read whole tables as they are now, however they are stored.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from turnstile.operators.messages import decode_visits
from turnstile.operators.reports import reject_counts_by_device
from turnstile.operators.visits import strict_visits
from turnstile.plans import streams, visits
from turnstile.sources.topics import RECORD_SCHEMA, publish_events, read_topic
from visit_fixtures import sample_index

HOURS = "location string, opens string, closes string"
MESSAGES = RECORD_SCHEMA.fieldNames()[:-1]


def record(value, offset, topic="visit-events", key=None, day=1):
    return (key, value, topic, 0, offset, datetime(2026, 6, day), 0)


RECORDS = [
    record("Opera,12:00,OK", 0, key="a"),
    record("Opera,20:00,OK", 1, key="a", day=2),
    record("Nowhere,12:00,OK", 2, day=3),
    record(" Opera ,12:00,x", 3, topic="visit-imports"),
]


def write_tables(spark, folder, hours=(("Opera", "09:00", "18:00"),), records=RECORDS, parts=3):
    spark.createDataFrame(records, RECORD_SCHEMA).repartition(parts).write.mode("overwrite").parquet(f"{folder}/visit_records.parquet")
    dead = [record('{"location":"Opera","time":"20:00","status":"NOK"}', 0, topic="trip-dlq", key="a")]
    spark.createDataFrame(dead, RECORD_SCHEMA).select(*MESSAGES).write.mode("overwrite").parquet(f"{folder}/routed_messages.parquet")
    write_hours(spark, folder, hours)
    return str(folder)


def write_hours(spark, folder, hours):
    spark.createDataFrame(hours, HOURS).write.mode("overwrite").parquet(f"{folder}/opening_hours.parquet")


def test_streams_read_tables_stored_as_folders_of_parts(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    routed = {(r.topic, r.key, r.value) for r in streams.visit_status_stream(spark, folder).collect()}
    assert routed == {
        ("trip-steps", "a", '{"location":"Opera","time":"12:00","status":"OK"}'),
        ("trip-dlq", "a", '{"location":"Opera","time":"20:00","status":"NOK"}'),
        ("trip-dlq", None, '{"location":"Nowhere","time":"12:00","status":"NOK"}'),
    }
    assert sorted(r.offset for r in streams.read_visit_stream(spark, folder).collect()) == [0, 1, 2]
    assert [(r.location, r.status) for r in streams.lenient_import_stream(spark, folder).collect()] == [("Opera", "OK")]
    assert [(r.location, r.time) for r in streams.decode_dead_letter_stream(spark, folder).collect()] == [("Opera", "20:00")]


def test_a_stream_over_a_missing_table_is_an_error(spark, tmp_path):
    write_hours(spark, tmp_path, [("Opera", "09:00", "18:00")])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.visit_status_stream(spark, str(tmp_path))


def test_replaced_opening_hours_count_in_the_same_session(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    outside = lambda: sorted(r.offset for r in visits.visits_outside_hours(spark, folder).collect())
    assert outside() == [1, 2]
    write_hours(spark, tmp_path, [("Opera", "19:00", "21:00"), ("Nowhere", "09:00", "18:00")])
    assert outside() == [0]


def test_late_records_of_a_new_file_are_found(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    assert visits.late_visit_records(spark, folder).count() == 0
    late = spark.createDataFrame([record("Opera,12:00,OK", 4, day=2)], RECORD_SCHEMA)
    late.write.mode("append").parquet(f"{folder}/visit_records.parquet")
    assert [r.offset for r in visits.late_visit_records(spark, folder).collect()] == [4]


def test_a_replay_after_changed_hours_leaves_one_message_for_each_record(spark, tmp_path):
    folder, work = write_tables(spark, tmp_path / "tables", parts=1), tmp_path / "job"
    source = f"{folder}/visit_records.parquet"
    streams.run_visit_status_stream(spark, source, sample_index(spark, [("Opera", "09:00", "18:00")]), str(work))
    for name in ("0", ".0.crc"):
        # As after a crash between writing the outputs and committing the batch.
        (work / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    routed = streams.run_visit_status_stream(spark, source, sample_index(spark, [("Opera", "19:00", "21:00")]), str(work))
    assert sorted((r.topic, r.value[13:30]) for r in routed.collect()) == [
        ("trip-dlq", 'Nowhere","time":"'),
        ("trip-dlq", 'Opera","time":"12'),
        ("trip-steps", 'Opera","time":"20'),
    ]
    assert spark.read.parquet(str(work / "audit")).count() == 3


def test_backfill_bounds_are_optional(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    count = lambda *window: visits.backfill_visit_window(spark, folder, *window).count()
    assert count() == 3
    assert count("2026-06-02 00:00:00") == 2
    assert count(None, "2026-06-02 00:00:00") == 1
    assert count("2026-06-02 00:00:00", "2026-06-03 00:00:00") == 1


def test_published_records_keep_unique_offsets_over_appends(spark, tmp_path):
    for lines in (["Opera,12:00,OK", "Opera,13:00,OK"], ["Opera,14:00,OK"]):
        publish_events(spark.createDataFrame([(line,) for line in lines], "value string"), str(tmp_path / "topic"))
    rows = read_topic(spark, str(tmp_path / "topic")).orderBy("offset").collect()
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == 3
    assert rows[-1].value == "Opera,14:00,OK"


def test_a_malformed_record_without_a_key_stops_the_device_report(spark, tmp_path):
    spark.createDataFrame([(None, "Opera,12:00")], "key string, value string").write.parquet(str(tmp_path / "keyless"))
    judged = strict_visits(spark.read.parquet(str(tmp_path / "keyless")), sample_index(spark))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        reject_counts_by_device(judged).collect()


@pytest.mark.parametrize("rest", [" junk", '{"location":"Opera"}', ',{"location":"Opera"}'])
def test_text_after_a_message_stops_decoding(spark, rest):
    value = '{"location":"Opera","time":"12:00","status":"OK"}'
    assert decode_visits(spark.createDataFrame([(value,)], "value string")).first()["location"] == "Opera"
    with pytest.raises(Exception, match="not a JSON object"):
        decode_visits(spark.createDataFrame([(value + rest,)], "value string")).collect()
