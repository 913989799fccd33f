"""Jobs over the opening hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import timetable as ops
from turnstile.plans.inputs import HOURS_RANGES_SQL, is_valid_time_sql, opening_hours, time_ns_sql
from turnstile.session import new_work_folder


def save_timetable(timetable: DataFrame, target: str) -> None:
    """Keep the range table as Parquet for later batch and stream jobs."""
    timetable.write.parquet(target)


def load_timetable(spark: SparkSession, target: str) -> DataFrame:
    """Read a range table saved by ``save_timetable``."""
    return spark.read.parquet(target)


def build_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """The range table built from the opening hours, saved as a reusable table."""
    target = new_work_folder(spark, "timetable")
    save_timetable(ops.build_timetable(opening_hours(spark, folder)), target)
    return load_timetable(spark, target).select("location", "start_ns", "end_ns")


def timetable_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Opening-hours rows that repeat, are rewritten, never match or overlap."""
    return ops.timetable_anomalies(opening_hours(spark, folder))


# DuckDB SQL stating what each job above returns.

TIMETABLE_RANGES_SQL = f"""WITH {HOURS_RANGES_SQL}
SELECT location, start_ns, end_ns FROM hours_ranges"""

TIMETABLE_ANOMALIES_SQL = f"""WITH rows AS (
  SELECT location, opens, closes, count(*) AS copies FROM opening_hours
  WHERE CASE WHEN {is_valid_time_sql('opens')} AND {is_valid_time_sql('closes')} THEN true
             ELSE error('invalid opening-hours bound') END
  GROUP BY ALL
),
ranged AS (
  SELECT *, {time_ns_sql('opens')} AS s,
         CASE WHEN closes = '00:15' THEN 86340000000000 ELSE {time_ns_sql('closes')} END AS e
  FROM rows
),
flagged AS (
  SELECT a.location, a.opens, a.closes, a.copies,
         a.closes = '00:15' AS midnight_rewrite,
         a.e < a.s AS never_matches,
         a.s <= a.e AND EXISTS (
           SELECT 1 FROM ranged b
           WHERE b.location = a.location AND (b.opens <> a.opens OR b.closes <> a.closes)
             AND b.s <= b.e AND b.s <= a.e AND a.s <= b.e) AS "overlaps"
  FROM ranged a
)
SELECT * FROM flagged WHERE copies > 1 OR midnight_rewrite OR never_matches OR "overlaps"
"""
