"""Physical plans: the shapes that keep the jobs fast at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnstile.operators import presence, reports
from turnstile.operators import visits as ops
from turnstile.sources.topics import RECORD_SCHEMA
from visit_fixtures import SAMPLE_EVENTS, sample_index


def physical(df) -> str:
    spark = df.sparkSession
    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic") / "records")
    rows = [(None, line, "visit-events", 0, n, None, 0) for n, (line, _) in enumerate(SAMPLE_EVENTS)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(folder)
    return spark.read.schema(RECORD_SCHEMA).parquet(folder).where(F.col("topic") == "visit-events")


def test_validation_is_one_stage_with_a_broadcast_lookup(spark, topic):
    plan = physical(ops.strict_visits(topic, sample_index(spark)))
    assert "BroadcastHashJoin" in plan
    assert "LeftOuter" in plan
    events_side = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in events_side
    assert "*(" in events_side.split("BroadcastHashJoin")[1]


def test_no_python_in_the_validators(spark, topic):
    index = sample_index(spark)
    for df in (ops.strict_visits(topic, index), ops.validate_lines_lenient(topic, index)):
        plan = physical(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, topic):
    validated = ops.validate_visits(ops.parse_visits(topic), sample_index(spark))
    plan = physical(reports.routing_counts_by_hour(validated))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,visit-events)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "value" in read_schema and "offset" not in read_schema and "timestamp" not in read_schema


def test_reports_aggregate_before_the_shuffle(spark, topic):
    validated = ops.validate_visits(ops.parse_visits(topic), sample_index(spark))
    plan = physical(reports.reject_rate_by_location(validated))
    assert plan.count("HashAggregate") >= 2
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_suggested_hours_read_the_records_once(spark, topic):
    plan = physical(presence.suggest_opening_hours(topic))
    assert plan.count("FileScan parquet") == 1
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    # Times, then their blocks; for each running value the blocks by place and back; the results by place.
    assert len(shuffles) == 8


def test_spread_grows_few_split_inputs_within_a_bound(spark):
    from turnstile.sources.topics import MAX_SPREAD_FACTOR, spread

    one = spark.range(100).repartition(1)
    assert spread(one, 1000).rdd.getNumPartitions() == MAX_SPREAD_FACTOR
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(50)
    assert spread(many, 8) is many
