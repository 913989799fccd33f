"""The command-line runner."""

from __future__ import annotations

from duckdb_check import data_folder
from turnstile.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "visits_outside_hours" in listed


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "hours")
    assert main(["routing_counts_by_hour", data_folder("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r["hour"] for r in rows} <= set(range(24))


def test_serve_once_routes_a_topic_folder(spark, tmp_path):
    from turnstile.sources.outputs import read_routed
    from turnstile.sources.topics import RECORD_SCHEMA

    topic, hours = str(tmp_path / "topic"), str(tmp_path / "hours")
    # Records and opening hours made up for the test.
    spark.createDataFrame(
        [(None, "Opera,12:00,NOK", "visit-events", 0, 0, None, 0), ("k", "Opera,19:00,OK", "visit-events", 0, 1, None, 0)],
        RECORD_SCHEMA,
    ).write.parquet(topic)
    spark.createDataFrame([("Opera", "01:30", "18:00")], "location string, opens string, closes string").write.parquet(hours)
    target, audit = str(tmp_path / "outputs"), str(tmp_path / "audit")
    args = ["serve", "--source", topic, "--hours", hours, "--target", target,
            "--checkpoint", str(tmp_path / "ck"), "--audit", audit, "--once"]
    assert main(args) == 0
    got = sorted((r["topic"], r["key"], r["value"]) for r in read_routed(spark, target).collect())
    assert got == [
        ("trip-dlq", "k", '{"location":"Opera","time":"19:00","status":"NOK"}'),
        ("trip-steps", None, '{"location":"Opera","time":"12:00","status":"OK"}'),
    ]
    assert spark.read.parquet(audit).count() == 2


def test_publish_then_serve(spark, tmp_path):
    from turnstile.sources.outputs import read_routed

    files = tmp_path / "landing" / "kiosk"
    files.mkdir(parents=True)
    # A landing file made up for the test, with a blank line and padding.
    (files / "a.csv").write_bytes(b"Opera,12:00,NOK\r\n\r\n\tOpera,19:00,OK \r\n")
    hours, topic = str(tmp_path / "hours"), str(tmp_path / "topic")
    spark.createDataFrame([("Opera", "01:30", "18:00")], "location string, opens string, closes string").write.parquet(hours)
    assert main(["publish", "--files", str(tmp_path / "landing"), "--topic", topic]) == 0
    target = str(tmp_path / "outputs")
    assert main(["serve", "--source", topic, "--hours", hours, "--target", target,
                 "--checkpoint", str(tmp_path / "ck"), "--once"]) == 0
    got = sorted((r["topic"], r["key"], r["value"]) for r in read_routed(spark, target).collect())
    assert got == [
        ("trip-dlq", None, '{"location":"Opera","time":"19:00","status":"NOK"}'),
        ("trip-steps", None, '{"location":"Opera","time":"12:00","status":"OK"}'),
    ]


def test_serve_stops_on_a_malformed_record(spark, tmp_path):
    import pytest

    from turnstile.sources.topics import RECORD_SCHEMA

    topic, hours = str(tmp_path / "topic"), str(tmp_path / "hours")
    # A record with too few fields, made up for the test.
    spark.createDataFrame([(None, "Opera,12:00", "visit-events", 0, 0, None, 0)], RECORD_SCHEMA).write.parquet(topic)
    spark.createDataFrame([("Opera", "01:30", "18:00")], "location string, opens string, closes string").write.parquet(hours)
    with pytest.raises(Exception):
        main(["serve", "--source", topic, "--hours", hours, "--target", str(tmp_path / "out"),
              "--checkpoint", str(tmp_path / "ck"), "--once"])
