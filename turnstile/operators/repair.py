"""Correct misspelt place names by edit distance.

Two texts are close when few single characters must be inserted, deleted or
replaced to turn one into the other. Within two such edits, one of three pieces of
a name always survives whole, at most two characters from its place. Names are
therefore indexed by their pieces, and a text only meets names that share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.sizing import estimated_bytes
from turnstile.operators.timetable import DEFAULT_BROADCAST_LIMIT_BYTES
from turnstile.operators.visits import validate_visits

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


def _piece(text: str, length: str, piece: str, shift: str) -> str:
    """SQL for the key of a piece: the name's length, the piece's number and its characters."""
    start, end = f"({length}) * {piece} div {PIECES}", f"({length}) * ({piece} + 1) div {PIECES}"
    return (
        f"struct(cast({length} as int) as length, cast({piece} as int) as piece,"
        f" substring({text}, cast({start} + {shift} + 1 as int), cast({end} - {start} as int)) as characters)"
    )


def closest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``text`` the one closest ``name`` as ``corrected``, one or two edits away.

    ``texts`` has the column ``text`` and ``names`` the column ``name``. A text
    that is a name itself, that several names are equally close to, or that no
    name is close to gives no row. Case, blanks and quotes count.
    """
    known = names.select("name").distinct()
    indexed = known.select("name", F.explode(F.expr(f"transform(sequence(0, {MAX_EDITS}), i -> {_piece('name', 'length(name)', 'i', '0')})")).alias("key"))
    # A piece may have moved, and the name may be longer or shorter than the text.
    pieces = (
        f"array_distinct(flatten(transform(sequence(greatest(length(text) - {MAX_EDITS}, 0), length(text) + {MAX_EDITS}), n ->"
        f" flatten(transform(sequence(0, {MAX_EDITS}), i -> transform("
        f"filter(sequence(-{MAX_EDITS}, {MAX_EDITS}), d -> n * i div {PIECES} + d >= 0), d -> {_piece('text', 'n', 'i', 'd')}))))))"
    )
    unknown = texts.select("text").distinct().join(known, F.col("text") == F.col("name"), "left_anti")
    met = unknown.select("text", F.explode(F.expr(pieces)).alias("key")).join(indexed, "key").select("text", "name").distinct()
    near = met.withColumn("edits", F.levenshtein("text", "name", MAX_EDITS)).where("edits > 0")
    best = near.groupBy("text", "edits").agg(F.count("*").alias("names"), F.min("name").alias("name"))
    closest = best.groupBy("text").agg(F.min(F.struct("edits", "names", "name")).alias("closest"))
    return closest.where("closest.names = 1").select("text", F.col("closest.name").alias("corrected"))


def repair_visits(
    visits: DataFrame, corrections: DataFrame, index: DataFrame, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Visits whose location has a correction, judged again at the ``corrected`` place.

    ``corrections`` comes from ``closest_names``, best written out before, since
    its size decides whether it is broadcast.
    """
    if estimated_bytes(corrections, "text") <= broadcast_limit_bytes:
        corrections = F.broadcast(corrections)
    found = visits.join(corrections, F.col("location") == F.col("text")).drop("text")
    moved = found.withColumnRenamed("location", "written").withColumnRenamed("corrected", "location")
    judged = validate_visits(moved, index)
    return judged.withColumnRenamed("location", "corrected").withColumnRenamed("written", "location")
