"""Connected components of a link table, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it is connected with.

    ``links`` has the columns ``a`` and ``b``, in any direction and with
    repeats; the result has ``node`` and ``root``. Large-star and small-star
    steps alternate until every node points straight at its root, so long chains
    shrink exponentially and no neighbour list is ever gathered.
    """
    pairs = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    state = _fingerprint(pairs)
    while state[0]:
        both = pairs.union(pairs.select("root", "node"))
        # Large star: the larger neighbours of a node move to its smallest neighbour.
        pairs = _star(both).where("other > node").select(F.col("other").alias("node"), "least")
        pairs = pairs.toDF("node", "root").distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        small = _star(pairs.toDF("node", "root"))
        pairs = small.select("other", "least").union(small.select("node", "least")).toDF("node", "root")
        pairs = materialize(pairs.where("node <> root").distinct(), "components")
        before, state = state, _fingerprint(pairs)
        if state == before:
            break
    roots = pairs.select("root").distinct()
    return pairs.union(roots.select(F.col("root").alias("node"), "root"))


def _star(pairs: DataFrame) -> DataFrame:
    """Each pair with the smallest node among ``node`` and all its partners."""
    least = pairs.groupBy("node").agg(F.min("root").alias("partner"))
    least = least.select("node", F.least("node", "partner").alias("least"))
    return pairs.withColumnRenamed("root", "other").join(least, "node")


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and an order-free hash sum, equal for equal pair sets."""
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)
