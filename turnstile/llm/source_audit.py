"""How far the sources of each language differ in the terms they use.

Every term of a language gets a smoothed probability in each of its sources, in whole
billionths. Two sources differ by the sum of their differences over all kept terms;
a source stands out by the terms that it uses more than its language does.

The counts form a matrix of sources by terms that is mostly zero. It is cut into tiles,
one Spark group each, and every tile is a quadtree: a square without any count is not
divided further. Two sources without a term differ there by a constant, so all such
squares together cost one multiplication. Only squares that one of two sources has
counts in are visited, jointly for all pairs of their rows, and correct that price.

Defined results for odd input: null columns count as empty strings; a source without
kept terms takes part with zero counts; where a language keeps no term, all its
differences are 0; repeated rows count as often as they occur; equal values rank by
the UTF-8 order of the item; texts of any length are counted whole; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.byte_words import LETTERS, split_bytes
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

SCALE = 1_000_000_000
SMOOTHING = 5
MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Rows and columns of a tile, and of the smallest squares of its quadtree.
BAND, TILE = 256, 4096
LEAF_ROWS, LEAF_TERMS = 16, 64
# A task hands its counts on when it holds this many.
MAX_HELD_COUNTS = 400_000


def count_terms(documents: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``, its ``count`` and the number of ``docs`` that hold it.

    Tasks add up what they read before anything is shuffled, so a very common term or a
    source with a third of all documents costs a few rows for each task.
    """
    names = ["lang", "source", "term", "count", "docs"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), (all_, docs) in counts.items():
                terms = pa.array(list(all_), pa.binary()).cast(pa.string())
                size = len(all_)
                columns = [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), terms]
                columns += [pa.array(all_.values(), pa.int64()), pa.array([docs[term] for term in all_], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            counts.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                all_, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                words = split_bytes(text.as_py(), LETTERS)
                all_.update(words)
                docs.update(set(words))
            if sum(len(all_) for all_, _ in counts.values()) > MAX_HELD_COUNTS:
                yield from held()
        yield from held()

    found = documents.select("lang", "source", "text").mapInArrow(
        counted, "lang string, source string, term string, count long, docs long"
    )
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _billionths(count: str, total: str, terms: str) -> F.Column:
    """The smoothed probability of a count among ``total``, exact for counts of any size."""
    return F.expr(
        f"1 + cast({count} + {SMOOTHING} as decimal(20, 0)) * cast({SCALE} as decimal(10, 0))"
        f" div cast(greatest({total} + {SMOOTHING} * {terms}, 1) as decimal(20, 0))"
    )


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """All pairs of sources by difference, and each source's outstanding terms.

    Rows are ``lang, source, part, item, value, rank``: for part ``pair`` the item is
    another source of the language, for part ``term`` a term.
    """
    named = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = materialize(count_terms(named), "term-counts")
    totals = counts.groupBy("lang", "term").agg(F.sum("count").alias("everywhere"), F.sum("docs").alias("docs"))
    kept = totals.where(F.col("docs") >= min_documents)
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    # Terms are numbered by frequency inside a tile, which gathers the counts in few squares.
    tiles = F.ceil(F.col("terms") / (TILE // 2))
    placed = kept.join(sizes, "lang").withColumn("tile", F.pmod(F.xxhash64("term"), tiles))
    within = Window.partitionBy("lang", "tile").orderBy(F.desc("everywhere"), "term")
    placed = materialize(placed.withColumn("place", F.row_number().over(within) - 1), "kept-terms")
    cells = materialize(counts.drop("docs").join(placed.drop("docs"), ["lang", "term"]), "term-cells")

    groups = named.groupBy("lang", "source").agg(F.count("*").alias("documents"))
    groups = groups.join(cells.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = groups.join(placed.groupBy("lang").agg(F.max("terms").alias("terms")), "lang", "left")
    groups = groups.select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms")])
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "source")) - 1
    groups = groups.select("*", number.alias("row"), _billionths("0", "total", "terms").alias("absent"))
    groups = materialize(groups, "term-groups")

    priced = cells.join(groups.drop("terms"), ["lang", "source"]).withColumn("p", _billionths("count", "total", "terms"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    # Ranked apart from the pairs, so that each task drops the lower terms before they are shuffled.
    terms = _terms(priced).withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return _pairs(priced, groups).withColumn("rank", rank).union(terms)


def _terms(priced: DataFrame) -> DataFrame:
    """The terms that a source uses more than its whole language."""
    value = F.col("p") - _billionths("everywhere", "lang_total", "terms")
    return priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")).where(
        "value > 0"
    )


def _pairs(priced: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source with every other one of its language."""
    bands = groups.groupBy("lang").agg(F.floor(F.max("row") / BAND).alias("last_band"))
    band = F.floor(F.col("row") / BAND)
    # Every tile also gets all rows of the language, as one without counts there has its price too.
    edges = groups.join(priced.select("lang", "tile").distinct(), "lang")
    edges = edges.select("lang", "tile", F.lit(-1).alias("place"), "row", F.col("absent").alias("p"), "absent")
    # Rows of one band meet those of every band, so a tile is copied once for each.
    met = (
        priced.select(edges.columns)
        .union(edges)
        .join(bands, "lang")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last_band")))
        .select("*", F.least(band, "other").alias("first"), F.greatest(band, "other").alias("second"))
    )
    corrections = (
        met.groupBy("lang", "tile", "first", "second")
        .applyInPandas(_tile_corrections, "lang string, a int, b int, correction long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("correction").alias("correction"))
    )
    one, two = (
        groups.select("lang", F.col("source").alias(name), F.col("row").alias(f"{name}_row"), F.col("absent").alias(f"{name}_absent"), "terms")
        for name in ("source", "item")
    )
    pairs = one.join(two.drop("terms"), "lang").where("source_row <> item_row")
    pairs = pairs.withColumns({"a": F.least("source_row", "item_row"), "b": F.greatest("source_row", "item_row")})
    price = F.col("terms") * F.abs(F.col("source_absent") - F.col("item_absent"))
    value = price + F.coalesce("correction", F.lit(0))
    return pairs.join(corrections, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")
    )


def _tile_corrections(cells: pd.DataFrame) -> pd.DataFrame:
    """What the counts of a tile add to the price of all-zero rows, for each pair of its rows."""
    first, second = int(cells["first"].iloc[0]), int(cells["second"].iloc[0])
    width = int(cells["place"].max()) + 1
    trees = {band: Quadtree(cells[cells["row"] // BAND == band], band * BAND, width) for band in {first, second}}
    sums = pair_corrections(trees[first], trees[second])
    a, b = np.nonzero(sums)
    sums, a, b = sums[a, b], a + first * BAND, b + second * BAND
    once = a < b
    return pd.DataFrame({"lang": cells["lang"].iloc[0], "a": a[once], "b": b[once], "correction": sums[once]})


class Quadtree:
    """A band of rows of one tile, with marks for the squares that hold counts.

    ``marks[0]`` are the smallest squares; each level above joins two by two. A cell
    without a count has its row's ``absent`` value.
    """

    def __init__(self, cells: pd.DataFrame, first_row: int, width: int):
        """``cells`` hold every row once with place -1, and its counts."""
        rows, places = cells["row"].to_numpy() - first_row, cells["place"].to_numpy()
        self.rows, self.levels = int(rows.max()) + 1, 0
        while LEAF_ROWS << self.levels < BAND or LEAF_TERMS << self.levels < width:
            self.levels += 1
        self.absent = np.zeros(BAND, np.int64)
        self.absent[rows] = cells["absent"].to_numpy()
        self.values = np.repeat(self.absent[:, None], LEAF_TERMS << self.levels, axis=1)
        counted = places >= 0
        rows, places = rows[counted], places[counted]
        self.values[rows, places] = cells["p"].to_numpy()[counted]
        self.marks = [set(zip((rows // LEAF_ROWS).tolist(), (places // LEAF_TERMS).tolist()))]
        for _ in range(self.levels):
            self.marks.append({(row // 2, place // 2) for row, place in self.marks[-1]})


def pair_corrections(one: Quadtree, two: Quadtree) -> np.ndarray:
    """For each row of ``one`` and of ``two``, their difference in this tile beyond that of two rows without counts."""
    sums = np.zeros((BAND, BAND), np.int64)
    squares = [(one.levels, 0, 0, 0)]
    while squares:
        level, a, b, place = squares.pop()
        inside = a * LEAF_ROWS << level < one.rows and b * LEAF_ROWS << level < two.rows
        empty = (a, place) not in one.marks[level] and (b, place) not in two.marks[level]
        if empty or not inside or (one is two and b < a):
            continue
        if level:
            halves = (0, 1)
            squares += [(level - 1, 2 * a + i, 2 * b + j, 2 * place + k) for i in halves for j in halves for k in halves]
            continue
        rows, others = slice(a * LEAF_ROWS, (a + 1) * LEAF_ROWS), slice(b * LEAF_ROWS, (b + 1) * LEAF_ROWS)
        terms = slice(place * LEAF_TERMS, (place + 1) * LEAF_TERMS)
        found = np.abs(one.values[rows, None, terms] - two.values[None, others, terms]).sum(axis=2)
        sums[rows, others] += found - LEAF_TERMS * np.abs(one.absent[rows, None] - two.absent[None, others])
    sums[one.rows :], sums[:, two.rows :] = 0, 0
    return sums


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ, in pairs and by terms."""
    return audit_sources(read_table(spark, folder, "documents"))
