"""Visits without an answer in time, whatever the order and the batches in which topics arrive."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from turnstile.sources.topics import RECORD_SCHEMA, read_topic_stream
from turnstile.streaming.unanswered import read_unanswered, start_answers_stream

START = dt.datetime(2026, 6, 1, 23, 30)
DELAY = dt.timedelta(minutes=10)


def traffic(seed: int) -> list[tuple]:
    """Records and messages made up for the test: some lost, some late, many equal."""
    draw, rows = random.Random(seed), []
    for offset in range(400):
        key, place = draw.choice([None, "k", "l"]), draw.choice("Äbc")
        at = START + dt.timedelta(seconds=draw.randrange(7200))
        rows.append((key, f"{place},09:00,OK", "visit-events", 0, offset, at, 0))
        if draw.random() < 0.25:
            value = json.dumps({"location": place, "time": "09:00", "status": "OK"})
            wait = draw.choice([dt.timedelta(0), dt.timedelta(seconds=30), DELAY, DELAY + dt.timedelta(microseconds=1)])
            rows.append((key, value, draw.choice(["trip-steps", "trip-dlq"]), 0, offset, at + wait, 0))
    return rows


def unanswered(rows: list[tuple]) -> set[tuple]:
    """A plain reading of what is not answered in time."""
    sent, answers = {}, []
    for key, value, topic, _, _, at, _ in rows:
        if topic == "visit-events":
            visit = (key, *value.split(",")[:2], at.replace(second=0, microsecond=0))
            last, number = sent.get(visit, (at, 0))
            sent[visit] = max(last, at), number + 1
        else:
            message = json.loads(value)
            answers.append((key, message["location"], message["time"], at))
    newest = max(row[5] for row in rows)
    return {
        (*visit[:3], at, number)
        for visit, (at, number) in sent.items()
        if at + DELAY < newest and not any(a[:3] == visit[:3] and at <= a[3] <= at + DELAY for a in answers)
    }


def test_equal_to_a_plain_reading_after_every_restart(spark, tmp_path):
    topics, table, checkpoint = (str(tmp_path / name) for name in ("topics", "table", "checkpoint"))
    rows = traffic(3)
    random.Random(4).shuffle(rows)
    odd = [("k", None, "visit-events"), ("k", "b", "visit-events"), ("k", None, "trip-steps"), ("k", "", "trip-dlq")]
    arrived = []
    for part in (rows[:300], rows[300:310], rows[310:]):
        extra = [(*record, 0, 1000, START, 0) for record in odd]
        spark.createDataFrame(part + extra, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topics)
        records = read_topic_stream(spark, topics, "visit-events")
        messages = read_topic_stream(spark, topics, ["trip-steps", "trip-dlq"])
        start_answers_stream(records, messages, table, checkpoint).awaitTermination()
        arrived += part
        found = read_unanswered(spark, table, DELAY).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == unanswered(arrived)
    assert found


def test_nothing_is_unanswered_before_anything_arrives(spark, tmp_path):
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{tmp_path}/topics")
    topic = read_topic_stream(spark, f"{tmp_path}/topics")
    start_answers_stream(topic, topic, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert read_unanswered(spark, f"{tmp_path}/table").count() == 0
    with pytest.raises(ValueError):
        read_unanswered(spark, f"{tmp_path}/table", dt.timedelta(seconds=5))
