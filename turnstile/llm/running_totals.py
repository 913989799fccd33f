"""Running totals over a whole table, in an order that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.storage import materialize


def add_running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add for each of ``totals`` its sum over all rows up to and including this one.

    The rows are dealt into ranges of ``order`` and written out. Only the sums of
    whole ranges, one row each, are added up in one place; within a range Spark
    sorts and adds up its own rows. Rows equal in ``order`` come in any order.
    """
    ranges = materialize(
        rows.select("*", *[value.alias(f"own_{name}") for name, value in totals.items()])
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(*[F.sum(f"own_{name}").alias(name) for name in totals])
    starts = starts.select("range", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"start_{name}") for name in totals])
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # As many rows as the session has shuffle partitions, so small enough to broadcast.
    return ranges.join(F.broadcast(starts), "range").select(
        *rows.columns, *[(F.col(f"start_{name}") + F.sum(f"own_{name}").over(within)).alias(name) for name in totals]
    )
