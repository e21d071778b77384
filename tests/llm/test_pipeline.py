"""The whole corpus pipeline on a few documents made up for this test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, _id int"


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def made():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    good = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    bad = [" | ".join(rng.choices(words, k=120)) for _ in range(30)]
    near = good[0].split()
    near[60] = "other"
    texts = good + bad + [good[0] + "  ", " ".join(near), good[1], None]
    return [(i, t, "en", "ab"[i % 2], 1, "x", 1) for i, t in enumerate(texts)]


def test_every_stage_takes_effect(spark, tmp_path, made):
    write_tables(spark, tmp_path, made, [(i, int(i < 60)) for i in range(90)])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in packed}
    assert not kept & set(range(60, 90))  # rejected for their quality
    assert len(kept & {0, 90, 91}) == 1 and len(kept & {1, 92}) == 1  # one of equal and near-equal texts
    assert kept >= set(range(2, 60))  # one and a half times all words are wanted, so every text is read
    assert sum(r["length"] for r in packed) == sum(len(r["ids"]) // 4 for r in packed)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
