"""Turn raw documents into training data: filter, deduplicate, clean and encode.

Each stage takes the session, the documents kept so far and the folder of
tables. Its result is written as Parquet before the next stage reads it, so a
failed stage starts again from its own input.

Defined results for odd input, at every stage: columns beside ``doc_id`` and
``text`` stay as they are, whatever their names; documents with a null or empty
text fail the quality rules; of equal rows one stays; an empty table stays empty;
texts of any length are treated whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import decontamination, pieces, quality_rules, secrets, simhash
from turnstile.llm.storage import materialize
from turnstile.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from ``labels``."""
    rules = quality_rules.learn_rules(docs, read_table(spark, folder, "labels"))
    judged = quality_rules.judge_quality(_packed(docs), rules, into="verdict")
    return judged.where("verdict.kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    One without an id stays only if no other of its group has one. Different
    texts may share an id, so documents are told apart by two hashes of id and text.
    """
    row = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b"))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row.alias("row"))
    groups = simhash.near_duplicate_groups(docs.select(place.alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    first = groups.where("doc_id <=> component_id").select("doc_id.row").distinct()
    packed = docs.select(F.struct(*docs.columns).alias("document"), row.alias("row"))
    return packed.join(first, "row").dropDuplicates(["row"]).select("document.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten-word passages of ``benchmark``."""
    found = decontamination.find_benchmark(_packed(docs), read_table(spark, folder, "benchmark"), into="found")
    return found.where("found.n_hit = 0").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    redacted = secrets.redact_secrets(docs, secrets.train_tagger(docs))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the texts by the ids of their SentencePiece pieces, in the column ``ids``.

    The ids are decoded again; ``restored`` tells whether they give back the exact text.
    """
    others = [name for name in docs.columns if name not in ("text", "ids", "restored")]
    packed = docs.select("text", F.struct(*others).alias("document"))
    encoded = pieces.encode_texts(packed, pieces.load_pieces(), decoded="decoded")
    return encoded.select("document.*", "ids", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole document, whose other columns then can't clash with new ones."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
