"""The strict and lenient validators on small inputs built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnstile.operators import diagnostics, reports
from turnstile.operators import visits as ops
from turnstile.operators.timetable import build_timetable, index_timetable, timetable_anomalies
from visit_fixtures import EDGE_CASES, SAMPLE_EVENTS, raw, sample_index

WELL_FORMED = [c for c in EDGE_CASES if c[1] != "fails"]
STRICT_FAILURES = [c for c in EDGE_CASES if c[1] == "fails"]


@pytest.fixture(scope="module")
def index(spark):
    return sample_index(spark)


def verdicts(df):
    return [r["status"] for r in df.orderBy("_n").collect()]


def numbered(spark, values, keys=None):
    df = raw(spark, values, keys)
    return df.withColumn("_n", F.monotonically_increasing_id())


def test_sample_events(spark, index):
    lines = [line for line, _ in SAMPLE_EVENTS]
    routed = ops.strict_visits(numbered(spark, lines), index)
    assert verdicts(routed) == [v for _, v in SAMPLE_EVENTS]
    counts = {r["topic"]: r["count"] for r in routed.groupBy("topic").count().collect()}
    assert counts == {"trip-steps": 13, "trip-dlq": 12}


@pytest.mark.parametrize(
    "line, visit, topic",
    [
        ("Place Louise de Bettignies,12:00,OK", ("Place Louise de Bettignies", "12:00", "OK"), "trip-steps"),
        ("Beffroi,13:30,NOK", ("Beffroi", "13:30", "NOK"), "trip-dlq"),
        ("Beffroi,12:00,NOK", ("Beffroi", "12:00", "OK"), "trip-steps"),
    ],
)
def test_stream_cases(spark, index, line, visit, topic):
    row = ops.strict_visits(raw(spark, [line]), index).first()
    assert (row["location"], row["time"], row["status"]) == visit
    assert row["topic"] == topic


@pytest.mark.parametrize(
    "line, visit",
    [
        ("Place Louise de Bettignies,22:07", ("Place Louise de Bettignies", "22:07", "OK")),
        ("Beffroi,13:30", ("Beffroi", "13:30", "KO")),
        ("Unknown Place,12:00", ("Unknown Place", "12:00", "KO")),
        ("InvalidInputWithoutComma", ("Invalid", "Invalid", "KO")),
        ("Opera,25:00", ("Invalid", "Invalid", "KO")),
    ],
)
def test_lenient_cases(spark, index, line, visit):
    row = ops.validate_lines_lenient(raw(spark, [line]), index).first()
    assert (row["location"], row["time"], row["status"]) == visit


@pytest.mark.parametrize("line, strict, lenient", WELL_FORMED)
def test_edge_cases_strict(spark, index, line, strict, lenient):
    assert ops.strict_visits(raw(spark, [line]), index).first()["status"] == strict


@pytest.mark.parametrize("line, strict, lenient", EDGE_CASES)
def test_edge_cases_lenient(spark, index, line, strict, lenient):
    row = ops.validate_lines_lenient(raw(spark, [line]), index).first()
    if lenient == "sentinel":
        assert (row["location"], row["time"], row["status"]) == ("Invalid", "Invalid", "KO")
    else:
        assert row["status"] == lenient


@pytest.mark.parametrize("line", [c[0] for c in STRICT_FAILURES])
def test_strict_stops_on_malformed_lines(spark, index, line):
    df = ops.strict_visits(raw(spark, ["Opera,12:00,OK", line]), index)
    with pytest.raises(Exception):
        df.collect()


@pytest.mark.parametrize("line", ["Opera,12:00", None, "Nowhere,25:00,x", "Opera, 12:00,x"])
def test_guards_survive_column_pruning(spark, index, line):
    records = raw(spark, ["Opera,12:00,OK", line], ["k", "k"])
    validated = ops.validate_visits(ops.parse_visits(records), index)
    checks = [
        validated.select("key"),
        validated.select("status"),
        reports.reject_counts_by_device(validated),
        reports.routing_counts_by_hour(validated),
    ]
    for df in checks:
        with pytest.raises(Exception):
            df.collect()
        with pytest.raises(Exception):
            df.count()
    parsed = ops.require_valid_time(ops.parse_visits(records))
    hours = spark.createDataFrame([("Opera", "01:30", "18:00")], "location string, opens string, closes string")
    with pytest.raises(Exception):
        diagnostics.unknown_locations(parsed, hours).collect()


def test_guards_run_only_on_scoped_rows(spark, index):
    records = spark.createDataFrame(
        [("in", "Opera,12:00,OK"), ("out", None), ("out", "Opera,9:00"), ("in", "Nowhere,12:00,x")],
        "scope string, value string",
    )
    scoped = records.where(F.col("scope") == "in")
    validated = ops.validate_visits(ops.parse_visits(scoped), index)
    assert validated.where(F.col("status") == "OK").count() == 1
    assert ops.route_visits(validated).where(F.col("topic") == "trip-dlq").count() == 1
    assert diagnostics.unknown_locations(ops.require_valid_time(ops.parse_visits(scoped)), index).count() == 1


def test_parse_keeps_fields_untouched(spark):
    row = ops.parse_visits(raw(spark, ['\t"Opera" ,12:00:00, ok ,extra'])).first()
    assert (row["location"], row["time"], row["status"]) == ('\t"Opera" ', "12:00:00", " ok ")


def test_parse_does_not_check_time(spark):
    assert ops.parse_visits(raw(spark, ["Opera,9:00,OK"])).first()["time"] == "9:00"


def test_claimed_status_has_no_effect(spark, index):
    base = ["Opera,12:00,{}", "Beffroi,13:30,{}", "Nowhere,12:00,{}"]
    results = []
    for claimed in ["OK", "NOK", "KO", " ", "whatever"]:
        lines = [b.format(claimed) for b in base]
        results.append(verdicts(ops.validate_visits(ops.parse_visits(numbered(spark, lines)), index)))
    assert all(r == results[0] for r in results)


def test_every_row_lands_in_exactly_one_topic(spark):
    statuses = ["OK", "NOK", "KO", "ok", None, "OK "]
    df = spark.createDataFrame([(s,) for s in statuses], "status string")
    topics = [r["topic"] for r in ops.route_visits(df).collect()]
    assert topics == ["trip-steps"] + ["trip-dlq"] * 5


def test_keys_and_repeats_pass_through(spark, index):
    records = raw(spark, ["Opera,12:00,OK", "Opera,12:00,OK", "Opera,12:00,OK"], ["a", None, "a"])
    rows = ops.strict_visits(records, index).collect()
    assert sorted(str(r["key"]) for r in rows) == ["None", "a", "a"]


def test_overlapping_and_repeated_ranges_add_no_rows(spark):
    hours = [("P", "10:00", "13:00"), ("P", "12:00", "15:00"), ("P", "12:00", "15:00")]
    index = sample_index(spark, hours)
    rows = ops.strict_visits(raw(spark, ["P,12:30,x", "P,15:30,x"]), index).collect()
    assert sorted(r["status"] for r in rows) == ["NOK", "OK"]


@pytest.mark.parametrize(
    "hours, time, status",
    [
        (("N", "22:00", "02:00"), "23:00", "NOK"),
        (("N", "22:00", "02:00"), "01:00", "NOK"),
        (("N", "00:00", "00:15"), "12:00", "OK"),
        (("N", "00:00", "00:15:00"), "12:00", "NOK"),
        (("N", "04:35", "00:15"), "23:59:00", "OK"),
        (("N", "04:35", "00:15"), "23:59:00.000000001", "NOK"),
    ],
)
def test_midnight_rule(spark, hours, time, status):
    index = sample_index(spark, [hours])
    assert ops.strict_visits(raw(spark, [f"N,{time},x"]), index).first()["status"] == status


@pytest.fixture
def no_auto_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_salted_shuffle_join_equals_broadcast_join(spark, index, no_auto_broadcast):
    lines = [line for line, _ in SAMPLE_EVENTS] + [c[0] for c in WELL_FORMED]
    records = numbered(spark, lines, [f"k{i % 3}" for i in range(len(lines))])
    broadcast = ops.strict_visits(records, index)
    salted = ops.strict_visits(records, index, broadcast_limit_bytes=0, salt_buckets=4)
    expected = verdicts(broadcast)
    assert verdicts(salted) == expected
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "_salt" in plan
    lenient_b = ops.validate_lines_lenient(records, index)
    lenient_s = ops.validate_lines_lenient(records, index, broadcast_limit_bytes=0, salt_buckets=3)
    assert verdicts(lenient_b) == verdicts(lenient_s)


def test_bad_opening_hours_bound_stops_the_build(spark):
    hours = spark.createDataFrame([("P", "9:00", "18:00")], "location string, opens string, closes string")
    with pytest.raises(Exception):
        build_timetable(hours).collect()


def test_timetable_collapses_repeats_and_keeps_never_matching_ranges(spark):
    hours = spark.createDataFrame(
        [("P", "10:00", "12:00"), ("P", "10:00", "12:00"), ("P", "21:00", "02:00"), ("Q", "00:00", "00:15")],
        "location string, opens string, closes string",
    )
    rows = sorted(tuple(r) for r in build_timetable(hours).collect())
    h = 3_600_000_000_000
    assert rows == [("P", 10 * h, 12 * h), ("P", 21 * h, 2 * h), ("Q", 0, 86_340_000_000_000)]
    index = sorted(tuple(r) for r in index_timetable(build_timetable(hours)).collect())
    assert index == [("P", 10 * h, 12 * h), ("Q", 0, 86_340_000_000_000)]


def test_index_merges_ranges_that_share_an_instant(spark):
    hours = spark.createDataFrame(
        [("P", "10:00", "13:00"), ("P", "12:00", "15:00"), ("P", "16:00", "17:00"), ("P", "11:00", "11:30"),
         ("Q", "10:00", "12:00"), ("Q", "12:00", "14:00"), ("R", "10:00", "12:00"), ("R", "12:00:00.000000001", "14:00")],
        "location string, opens string, closes string",
    )
    h = 3_600_000_000_000
    index = sorted(tuple(r) for r in index_timetable(build_timetable(hours)).collect())
    assert index == [
        ("P", 10 * h, 15 * h), ("P", 16 * h, 17 * h), ("Q", 10 * h, 14 * h),
        ("R", 10 * h, 12 * h), ("R", 12 * h + 1, 14 * h),
    ]


def test_timetable_anomalies(spark):
    hours = spark.createDataFrame(
        [
            ("A", "10:00", "12:00"), ("A", "10:00", "12:00"),
            ("B", "10:00", "12:00"), ("B", "12:00", "14:00"), ("B", "15:00", "16:00"),
            ("C", "21:00", "02:00"), ("C", "01:00", "03:00"),
            ("D", "05:00", "00:15"), ("D", "05:00:00", "06:00"),
            ("E", "08:00", "20:00"), ("E", "09:00", "10:00"), ("E", "11:00", "12:00"),
        ],
        "location string, opens string, closes string",
    )
    got = {
        (r["location"], r["opens"], r["closes"]): (r["copies"], r["midnight_rewrite"], r["never_matches"], r["overlaps"])
        for r in timetable_anomalies(hours).collect()
    }
    assert got == {
        ("A", "10:00", "12:00"): (2, False, False, False),
        ("B", "10:00", "12:00"): (1, False, False, True),
        ("B", "12:00", "14:00"): (1, False, False, True),
        ("C", "21:00", "02:00"): (1, False, True, False),
        ("D", "05:00", "00:15"): (1, True, False, True),
        ("D", "05:00:00", "06:00"): (1, False, False, True),
        ("E", "08:00", "20:00"): (1, False, False, True),
        ("E", "09:00", "10:00"): (1, False, False, True),
        ("E", "11:00", "12:00"): (1, False, False, True),
    }


def test_audit_and_encode(spark, index):
    routed = ops.strict_visits(raw(spark, ["Beffroi,12:00,NOK", "Beffroi,13:30,OK"], ["k1", None]), index)
    rows = sorted(ops.encode_visits(ops.audit_visits(routed)).select("key", "topic", "line", "value").collect(), key=lambda r: r["line"])
    assert [tuple(r) for r in rows] == [
        (None, "trip-dlq", "NOK >> Beffroi,13:30,NOK", '{"location":"Beffroi","time":"13:30","status":"NOK"}'),
        ("k1", "trip-steps", "OK >> Beffroi,12:00,OK", '{"location":"Beffroi","time":"12:00","status":"OK"}'),
    ]


def test_audit_prints_null_fields(spark):
    df = spark.createDataFrame([("trip-dlq", None, "12:00", None)], "topic string, location string, time string, status string")
    assert ops.audit_visits(df).first()["line"] == "NOK >> null,12:00,null"


def test_backfill_window_on_an_empty_topic(spark, tmp_path):
    from turnstile.plans.visits import backfill_visit_window
    from turnstile.sources.topics import RECORD_SCHEMA

    folder = tmp_path / "tables"
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(str(folder / "visit_records.parquet"))
    spark.createDataFrame([("Opera", "01:30", "18:00")], "location string, opens string, closes string").write.parquet(
        str(folder / "opening_hours.parquet")
    )
    assert backfill_visit_window(spark, str(folder)).count() == 0
    assert backfill_visit_window(spark, str(folder), "2026-06-01 00:00:00", "2026-06-02 00:00:00").count() == 0


def test_salting_spreads_a_hot_location(spark, index, no_auto_broadcast):
    from turnstile.operators.timetable import mark_open

    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # One place holds three quarters of the visits, made up for the test.
        lines = [f"Opera,{h:02d}:{m:02d},x" for h in range(24) for m in range(0, 60, 4)]
        lines += [f"Beffroi,{h:02d}:00,x" for h in range(24)] * 5
        visits = ops.parse_visits(raw(spark, lines)).withColumn("_ns", F.lit(0).cast("bigint"))
        joined = mark_open(visits, index, "location", "_ns", broadcast_limit_bytes=0, salt_buckets=8)
        spread_over = (
            joined.withColumn("task", F.spark_partition_id())
            .where(F.col("location") == "Opera")
            .select("task").distinct().count()
        )
        assert joined.count() == len(lines)
        assert spread_over >= 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)
