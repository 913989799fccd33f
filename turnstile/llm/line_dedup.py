"""Line dedup: keep the first of all equal lines and sentences and remove the rest.

Lines, and the sentences inside them, are compared in lower case with runs of
blanks as one, by 128-bit digests that Spark groups over all documents. The first
occurrence is the one in the document with the smallest id, and there the first
unit. Later ones are removed where they stand together: a run of neighbouring
repeated units goes if it has more than ``min_run`` words. Short phrases that many
texts share thus stay, while a copied passage goes with its short lines. With
``min_run`` 0 every repeat is removed, whatever its length.

Defined results for odd input: a null text stays null; an empty or blank text has
no units; texts of any length are compared whole; rows equal in id and text count
as one document; documents with a null id come first; of equal units in documents
with equal ids, the one with the smaller hash of its text comes first; an empty
table stays empty; an output column name that the documents already have is
replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table

SPANS = "array<struct<start:int,end:int>>"
# A repeated passage counts from this many words on; shorter ones are common phrases.
MIN_RUN_WORDS = 20
# A line feed, or the blanks behind the mark that ends a sentence.
UNIT_END = re.compile(r"\n|(?<=[.!?。！？])[^\S\n]+\n?")


def text_units(text: str) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Number, start, end, words and digest of every unit that is not blank.

    A unit reaches up to the next one, so the blanks and the line feed behind it are its own.
    """
    start, number = 0, 0
    ends = [match.end() for match in UNIT_END.finditer(text)]
    for end in [*ends, len(text)]:
        words = text[start:end].lower().split()
        if words:
            digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
            yield number, start, end, len(words), digest
            number += 1
        start = end


def repeated_units(documents: DataFrame) -> DataFrame:
    """Per ``row`` key, all ``units`` that occur earlier, in ascending order."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch[begin : begin + 1000]
                rows = [(i, r, *unit) for i, r, t in part.itertuples(index=False) for unit in text_units(t)]
                frame = pd.DataFrame(rows, columns=["doc_id", "row", "number", "start", "end", "words", "digest"])
                yield frame.astype({"doc_id": batch["doc_id"].dtype})

    kind = documents.schema["doc_id"].dataType.simpleString()
    units = materialize(
        documents.where("text is not null")
        .select("doc_id", "row", "text")
        .mapInPandas(digests, f"doc_id {kind}, row long, number int, start int, end int, words int, digest binary"),
        "unit-digests",
    )
    place = F.struct("doc_id", "row", "number")
    # Written out, so that Spark knows the sizes of both join sides and can split a very common unit.
    first = materialize(
        units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last"),
        "repeated-units",
    )
    again = units.join(first.select("digest", "first"), "digest").where(F.col("first") != place)
    return again.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("number", "start", "end", "words"))).alias("units"))


def long_runs(units: list, min_run: int) -> list[tuple[int, int]]:
    """The spans of repeated units, without runs of neighbours of at most ``min_run`` words.

    Blank lines between the units of a run stay.
    """
    spans: list[tuple[int, int]] = []
    run: list[tuple[int, int]] = []
    words, last = 0, None
    for unit in [*units, None]:
        if unit is None or unit["number"] - 1 != last:
            spans += run if words > min_run else []
            run, words = [], 0
        if unit is not None:
            start = run.pop()[0] if run and run[-1][1] == unit["start"] else unit["start"]
            run.append((start, unit["end"]))
            words, last = words + unit["words"], unit["number"]
    return spans


def remove_repeated_lines(documents: DataFrame, into: str = "removed", min_run: int = MIN_RUN_WORDS) -> DataFrame:
    """The documents without repeated passages, and a column with the spans removed from each."""

    @F.pandas_udf(f"text string, removed {SPANS}")
    def cut(texts: pd.Series, units: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, own in zip(texts, units):
            spans = [] if text is None or own is None else long_runs(own, min_run)
            if spans:
                starts = [0, *(end for _, end in spans)]
                ends = [*(start for start, _ in spans), len(text)]
                text = "".join(text[start:end] for start, end in zip(starts, ends))
            kept.append(text)
            removed.append([{"start": start, "end": end} for start, end in spans])
        return pd.DataFrame({"text": pd.Series(kept, dtype=object), "removed": pd.Series(removed, dtype=object)})

    row = F.xxhash64("doc_id", "text").alias("row")
    repeated = repeated_units(documents.select("doc_id", "text", row))
    # Packed, the documents' own columns can't clash with those of the join.
    packed = documents.select(F.struct(*documents.columns).alias("document"), row)
    parted = packed.join(repeated, "row", "left").select("document", cut("document.text", "units").alias("cut"))
    columns = [
        F.col("cut.text") if name == "text" else F.col("document")[name].alias(name)
        for name in documents.columns
        if name != into
    ]
    return parted.select(*columns, F.col("cut.removed").alias(into))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that earlier documents or lines have."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
