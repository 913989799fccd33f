"""Running aggregates over a day that no busy place can crowd into one task.

Times of day are cut into blocks. Each block is folded on its own, then the few
blocks of a place in order, so only one block of one place meets in a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_NS = 60 * 10**9


def in_blocks(rows: DataFrame, at: str) -> DataFrame:
    """Add the ``block`` of the day that the time ``at`` lies in; rows without a time are left out."""
    return rows.withColumn("block", F.floor(F.col(at) / BLOCK_NS)).where("block is not null")


def add_running(
    rows: DataFrame, keys: list[str], at: str, value: str, into: str, fold: Callable, join: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add ``fold`` of ``value`` over all rows of the same ``keys`` up to the time ``at``.

    ``rows`` come from ``in_blocks``. The result stays dealt by block, so a further
    running aggregate over it shuffles one row per block, not all rows again.
    ``join`` combines the result of earlier blocks, null for the first, with that
    of a row's own block. Rows with a null key are left out.
    """
    blocks = [*keys, "block"]
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*blocks).agg(fold(value).alias("_own")).select(*blocks, fold("_own").over(earlier).alias("_before"))
    within = fold(value).over(Window.partitionBy(*blocks).orderBy(at))
    # One row per block, evenly dealt: hashing it keeps the order of the many rows, which a merge join would sort again.
    return rows.withColumn("_within", within).join(before.hint("shuffle_hash"), blocks).select(
        *rows.columns, join(F.col("_before"), F.col("_within")).alias(into)
    )


def add_running_sum(rows: DataFrame, keys: list[str], at: str, value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` up to and including the time ``at``."""
    return add_running(rows, keys, at, value, into, F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own)
