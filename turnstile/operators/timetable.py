"""Opening hours as a range table, and the lookup the validators join to.

``build_timetable`` turns ``location, opens, closes`` rows into closed ranges
of nanoseconds since midnight, one row per distinct range. ``index_timetable``
merges each location's ranges into disjoint ones, so a time falls in at most
one of them. ``mark_open`` joins visits to that index on location with the
time range as join condition: by broadcast when the index is proven small,
otherwise by a shuffle join salted so that a busy location is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.times import (
    MIDNIGHT_CLOSE_TEXT,
    closing_time_ns,
    is_valid_time,
    time_of_day_ns,
)
from turnstile.operators.sizing import estimated_bytes

# Largest lookup index, in estimated bytes, that is broadcast to every task.
DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# Number of pieces a location's visits are spread over when the index is too
# large to broadcast and both sides are shuffled instead.
DEFAULT_SALT_BUCKETS = 64

# The last nanosecond of a day.
LAST_NS = 24 * 3600 * 10**9 - 1


def bounds_check() -> Column:
    """A filter condition that is true when both bounds are valid times.

    An opening-hours row with any other bound stops the job.
    """
    check = F.lit(True)
    for name in ("closes", "opens"):
        bound = F.col(name)
        check = F.when(
            ~is_valid_time(bound),
            F.raise_error(
                F.concat(F.lit(f"invalid {name} time in opening hours: "), F.coalesce(bound, F.lit("null")))
            ),
        ).otherwise(check)
    return check


def build_timetable(hours: DataFrame) -> DataFrame:
    """Opening-hours rows as ``location, start_ns, end_ns``, one row per range.

    Repeated rows collapse; overlapping ranges stay separate. A closing text of
    exactly 00:15 becomes 23:59. A range that closes before it opens is kept
    and matches nothing. A bound that is not a valid time stops the job.
    """
    return hours.where(bounds_check()).select(
        "location",
        time_of_day_ns("opens", validated=True).alias("start_ns"),
        closing_time_ns("closes").alias("end_ns"),
    ).distinct()


def written_timetable(hours: DataFrame) -> DataFrame:
    """Like ``build_timetable``, but closing times hold as written.

    A row that closes before it opens runs past midnight and gives two ranges:
    from its opening to the end of the day, and from midnight to its closing.
    """
    opens, closes = (time_of_day_ns(bound, validated=True) for bound in ("opens", "closes"))
    piece = lambda start, end: F.struct(start.alias("start_ns"), end.alias("end_ns"))
    overnight = F.array(piece(opens, F.lit(LAST_NS)), piece(F.lit(0).cast("long"), closes))
    pieces = F.when(closes < opens, overnight).otherwise(F.array(piece(opens, closes)))
    return hours.where(bounds_check()).select("location", F.inline(pieces)).distinct()


def index_timetable(timetable: DataFrame) -> DataFrame:
    """Each location's opening time as disjoint ranges: ``location, start_ns, end_ns``.

    Ranges that close before they open match nothing and are left out; the
    others are merged where they share an instant. A time therefore falls in
    at most one range of its location, so a lookup adds exactly one row per
    visit however the opening hours overlap or repeat. Merging sorts each
    location's few ranges: a range starts a new merged range when it opens
    after every earlier range has closed.

    The result is small, a few rows per place.
    """
    usable = timetable.where(F.col("start_ns") <= F.col("end_ns"))
    order = Window.partitionBy("location").orderBy("start_ns", "end_ns")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    opens_new = F.coalesce(F.col("start_ns") > F.max("end_ns").over(earlier), F.lit(True))
    grouped = usable.withColumn("_piece", F.sum(opens_new.cast("int")).over(order))
    return (
        grouped.groupBy("location", "_piece")
        .agg(F.min("start_ns").alias("start_ns"), F.max("end_ns").alias("end_ns"))
        .drop("_piece")
    )


def estimated_index_bytes(index: DataFrame) -> int:
    """An upper estimate of the index size once broadcast."""
    return estimated_bytes(index, "location")


def mark_open(
    visits: DataFrame,
    index: DataFrame,
    location: Column | str,
    time_ns: Column | str,
    open_column: str = "_open",
    *,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    index_bytes: int | None = None,
) -> DataFrame:
    """Add a boolean column: is the location open at the time?

    Open means some range of exactly this location (case, blanks and Unicode
    form count) contains the time, bounds included. Unknown locations and
    null times are not open. Every visit keeps exactly one row.

    The index is broadcast when its size is within the limit. The size is
    estimated here unless ``index_bytes`` gives it, as a stream does that looks
    up every micro-batch in one index. The
    lookup is then a hash join with a range condition, inside whole-stage
    codegen. A larger index is joined by shuffling both sides, with each
    visit given one of ``salt_buckets`` salts and the index copied once per
    salt, so that a busy location is spread over many tasks.
    """
    key = F.col(location) if isinstance(location, str) else location
    at = F.col(time_ns) if isinstance(time_ns, str) else time_ns
    probe = visits.withColumn("_lookup", key).withColumn("_at", at)
    lookup = index.select(
        F.col("location").alias("_known"), F.col("start_ns").alias("_from"), F.col("end_ns").alias("_to")
    )
    condition = (
        (F.col("_lookup") == F.col("_known"))
        & (F.col("_at") >= F.col("_from"))
        & (F.col("_at") <= F.col("_to"))
    )
    size = estimated_index_bytes(index) if index_bytes is None else index_bytes
    if size <= broadcast_limit_bytes:
        joined = probe.join(F.broadcast(lookup), condition, "left")
    else:
        salted_probe = probe.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in visits.columns]), F.lit(salt_buckets))
        )
        salted_lookup = lookup.withColumn(
            "_lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>"))
        )
        joined = salted_probe.join(
            salted_lookup, condition & (F.col("_salt") == F.col("_lookup_salt")), "left"
        ).drop("_salt", "_lookup_salt")
    return joined.withColumn(open_column, F.col("_known").isNotNull()).drop(
        "_lookup", "_at", "_known", "_from", "_to"
    )


def timetable_anomalies(hours: DataFrame) -> DataFrame:
    """Opening-hours rows worth a second look, one row per distinct text row.

    Columns: ``location, opens, closes, copies, midnight_rewrite,
    never_matches, overlaps``. A row is listed when it repeats, is rewritten
    by the midnight rule, can never match, or shares an instant with another
    distinct row of the same location. Overlaps are found by sorting each
    location's ranges by start: a range overlaps an earlier one when the
    latest end before it reaches its start, and a later one when the next
    start falls within it. Both are running aggregates over a sorted
    location, so the work is linear in its ranges, with no pairing.
    """
    rows = hours.where(bounds_check()).groupBy("location", "opens", "closes").agg(
        F.count(F.lit(1)).alias("copies")
    )
    ranged = rows.select(
        "*",
        time_of_day_ns("opens", validated=True).alias("_start"),
        closing_time_ns("closes").alias("_end"),
    ).withColumn("_usable", F.col("_start") <= F.col("_end"))
    sort_keys = ["_start", "_end", "opens", "closes"]
    before = Window.partitionBy("location").orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = Window.partitionBy("location").orderBy(
        *[F.col(k).desc() for k in sort_keys]
    ).rowsBetween(Window.unboundedPreceding, -1)
    usable_end = F.when(F.col("_usable"), F.col("_end"))
    usable_start = F.when(F.col("_usable"), F.col("_start"))
    flagged = ranged.select(
        "location",
        "opens",
        "closes",
        "copies",
        (F.col("closes") == MIDNIGHT_CLOSE_TEXT).alias("midnight_rewrite"),
        (~F.col("_usable")).alias("never_matches"),
        (
            F.col("_usable")
            & (
                F.coalesce(F.max(usable_end).over(before) >= F.col("_start"), F.lit(False))
                | F.coalesce(
                    F.min(usable_start).over(after) <= F.col("_end"),
                    F.lit(False),
                )
            )
        ).alias("overlaps"),
    )
    return flagged.where(
        (F.col("copies") > 1)
        | F.col("midnight_rewrite")
        | F.col("never_matches")
        | F.col("overlaps")
    )
