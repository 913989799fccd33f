"""The stages of the corpus pipeline on small documents with odd ids. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COPIED = "the quick brown fox jumps over the lazy dog while the band plays on"
OTHER = "rain fell on the harbour all night and no boat left before the morning"
THIRD = "seven bakers in this town sell bread with caraway, salt and black pepper"


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, COPIED), (None, COPIED), (5, OTHER), (5, THIRD), (7, THIRD), (None, OTHER), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, COPIED), (5, OTHER), (5, THIRD), (8, None)], key=str)


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 9))) for _ in range(words))


PASSAGE = prose(12, 99)
CLEAN = [(i, prose(90, i), "as it was", i) for i in range(6)]
ODD = [
    (10, None, None, None),
    (11, "", None, None),
    (12, CLEAN[0][1], "copy", 0),
    (13, prose(60, 13) + " " + PASSAGE + " " + prose(60, 14), "contaminated", 0),
    (14, prose(60, 15) + ' password = "hunter2secret" ' + prose(20, 16), "invented secret", 7),
    (15, "short", "poor", 0),
    (16, prose(4000, 17), "long", 0),
    CLEAN[1],
]


@pytest.fixture
def folder(spark, tmp_path):
    """Tables whose other columns have names that stages use themselves."""
    spark.createDataFrame([(0, 1), (None, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("p", PASSAGE), (None, None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_all_stages_on_odd_documents(spark, folder):
    columns = "doc_id long, text string, quality string, contamination long"
    spark.createDataFrame(CLEAN + ODD, columns).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "quality", "contamination", "ids", "restored"]
    rows = result.collect()
    assert sorted(row["doc_id"] for row in rows) == [0, 1, 2, 3, 4, 5, 14, 16]
    assert all(row["restored"] for row in rows)
    assert {row["quality"] for row in rows} == {"as it was", "invented secret", "long"}
    model = corpus_pipeline.pieces.load_pieces()
    texts = {row["doc_id"]: model.decode(corpus_pipeline.pieces.np.array(row["ids"], "int32")) for row in rows}
    assert texts[0] == CLEAN[0][1] and "hunter2secret" not in texts[14]


def test_all_stages_on_an_empty_table(spark, folder):
    spark.createDataFrame([], "doc_id long, text string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
