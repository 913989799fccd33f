"""Running aggregates against a plain reading, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.operators import presence
from turnstile.operators.running import BLOCK_NS, add_running, add_running_sum, in_blocks


def test_running_values_cross_blocks_and_leave_out_rows_without_key_or_time(spark):
    half = BLOCK_NS // 2
    rows = [("a", 0, 5), ("a", half, -2), ("a", half, 1), ("a", 3 * half, 4), ("a", 90 * half, -9), ("b", 90 * half, 7)]
    odd = [("a", None, 100), (None, 0, 100), ("b", 91 * half, None)]
    table = spark.createDataFrame(rows + odd, "place string, at long, value long")
    summed = add_running_sum(in_blocks(table, "at"), ["place"], "at", "value", "sum")
    both = add_running(summed, ["place"], "at", "sum", "lowest", F.min, F.least)

    def total(place, at):
        return sum(v for p, t, v in rows if p == place and t <= at)

    kept = [*rows, odd[-1]]
    lowest = {(p, t): min(total(p, u) for q, u, _ in kept if q == p and u <= t) for p, t, _ in kept}
    found = both.where("value is not null").select("place", "at", "value", "sum", "lowest").collect()
    assert sorted(map(tuple, found)) == sorted((p, t, v, total(p, t), lowest[p, t]) for p, t, v in rows)


def test_suggested_hours_count_repeats_and_skip_places_without_an_open_claim(spark):
    lines = [
        "Zoo,09:00,OK", "Zoo,09:00,OK", "Zoo,09:00,NOK", "Zoo,12:00,NOK", "Zoo,12:00:30.5,OK", "Zoo,18:00,NOK",
        "Zoo,10:00,maybe", "Pool,10:00,NOK", ",08:00,OK",
    ]
    found = presence.suggest_opening_hours(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    nine, eight = 9 * 3600 * 10**9, 8 * 3600 * 10**9
    assert sorted(map(tuple, found)) == [("", eight, eight, 1, 1), ("Zoo", nine, nine, 4, 6)]
