"""Mix sources to target weights by repeating or leaving out whole documents.

Every source gets a target number of words: its share, by weight, of a total. No
source may exceed a multiple of its own size; what it can't take is shared among the
others, again by weight. The target over the size is the source's repetition rate. A
document is emitted ``floor(rate)`` times, and once more with a probability equal to
the fraction that is left.

The draw for that last copy comes from a hash of the document, so reruns agree. The
words of a source are laid out in the order of these hashes, and a document's draw is
its place on that line, from 0 to 1. Each draw is thus as likely as any other, and
together they meet the target to within one document, also where a few long documents
hold most of a source.

Defined results for odd input: a null or blank text has size 0; a null source is a
source of its own, the last one; a source without words has target 0; equal rows
get equal numbers of copies; an empty table stays empty; texts of any length are
counted whole; other columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.expressions import let
from turnstile.llm.running_totals import add_running_totals
from turnstile.llm.storage import materialize
from turnstile.operators.sizing import estimated_bytes
from turnstile.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
# Words of the whole mix, and at most of one source, as multiples of the words there are.
MIX_SIZE = 1.5
MAX_REPEATS = 2.0
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measure(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add the ``size`` of each text in words, and its ``draw``, a hash."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.withColumns({"size": size, "draw": F.xxhash64(F.lit(seed), "doc_id", "text")})


def source_targets(
    measured: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    mix_size: float = MIX_SIZE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Per ``source`` its ``source_size``, ``target`` and the words ``before`` it in order of names."""
    if mix_size > max_repeats:
        raise ValueError("the mix can't be larger than all sources at their limit")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = [F.isnull("source"), F.col("source")]
    named = add_running_totals(sizes, by_name, {"number": F.lit(1), "reach": F.col("source_size")})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = named.withColumn("weight", weight.cast("double"))
    # Sources reach their limit in the order of size by weight. The level is the words per
    # weight that the others get: the most that any first part of this order leaves for the rest.
    levelled = materialize(
        add_running_totals(
            weighed,
            [F.col("source_size") / F.col("weight"), *by_name],
            {"sizes": F.col("source_size"), "weights": F.col("weight")},
        ),
        "source-levels",
    )
    total = levelled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    left = F.lit(mix_size * (total["size"] or 0)) - max_repeats * (F.col("sizes") - F.col("source_size"))
    rest = F.lit(total["weight"]) - F.col("weights") + F.col("weight")
    level = levelled.agg(F.max(left / rest)).first()[0]
    target = F.least(max_repeats * F.col("source_size"), F.lit(level) * F.col("weight"))
    return levelled.select(
        "source", "source_size", target.alias("target"), (F.col("reach") - F.col("source_size")).alias("before")
    )


def plan_mix(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per ``source``, beside its target, the ``repeats`` of all documents and the ``last_draw`` that gets one more."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = targets.select("*", F.floor(rate).alias("repeats"), (rate - F.floor(rate)).alias("fraction"))
    order = [F.isnull("source"), F.col("source"), F.col("draw")]
    line = add_running_totals(measured.select("source", "draw", "size"), order, {"reach": F.col("size")})
    drawn = _with_source(line, planned).where(
        F.col("reach") - F.col("before") - F.col("size") / 2 < F.col("fraction") * F.col("source_size")
    )
    last = drawn.groupBy("source").agg(F.max("draw").alias("last_draw")).withColumnRenamed("source", "drawn_source")
    return materialize(
        planned.join(last, F.col("source").eqNullSafe(F.col("drawn_source")), "left").drop("drawn_source", "before", "fraction"),
        "mix-plan",
    )


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the plan of their source, which is broadcast only if it is small."""
    plan = plan.withColumnRenamed("source", "planned_source")
    if estimated_bytes(plan, "planned_source") <= BROADCAST_LIMIT_BYTES:
        plan = F.broadcast(plan)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned_source"))).drop("planned_source")


def count_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """The measured documents with ``source_size``, ``target`` and the number of ``copies`` the mix takes."""
    extra = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    return _with_source(measured, plan).withColumn("copies", F.col("repeats") + extra).drop("repeats", "last_draw", "draw")


def mix_sources(documents: DataFrame, **shares) -> DataFrame:
    """The mix itself: every document as often as its source's target asks for."""
    packed = documents.select("doc_id", "text", "source", F.struct(*documents.columns).alias("document"))
    measured = measure(packed)
    slim = materialize(measured.select("source", "draw", "size"), "document-sizes")
    counted = count_copies(measured, plan_mix(slim, source_targets(slim, **shares)))
    times = let(F.col("copies").cast("int"), lambda n: F.array_repeat(F.lit(0), n))
    return counted.select("document", F.explode(times)).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and the words the mix takes from it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = materialize(measure(documents).drop("text"), "document-sizes")
    counted = count_copies(measured, plan_mix(measured, source_targets(measured)))
    return counted.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
