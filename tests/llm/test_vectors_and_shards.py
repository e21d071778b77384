"""Vector search against a full scan, and the lookup table's balance and stability."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tierlens.llm.jobs import shard_documents
from tierlens.llm.sharding import fill_table, place_rows
from tierlens.llm.vector_search import NONE, KdTree, NearestSoFar, nearest_vectors, search_tree


def test_search_equals_a_full_scan(spark):
    rng = random.Random(5)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)] for i in range(700)}
    vectors |= {700 + i: vectors[0] for i in range(30)}  # copies, so many scores tie
    odd = [(None, [1.0] * 6), (1000, None), (1001, []), (1002, [1.0, None]), (1003, [math.nan] * 6), (1004, [math.inf] * 6), (1005, [1.0, 2.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("size", F.lit("x"))
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 5 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    for q in (i for i in vectors if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:7]]
    assert not got
    assert nearest_vectors(df.where("vec_id < 0"), F.lit(True)).count() == 0
    assert nearest_vectors(df.where("vec_id < 3"), F.lit(True)).count() == 6


def test_search_over_many_runs_equals_a_full_scan(spark, monkeypatch):
    from tierlens.llm import vector_search as vs

    monkeypatch.setattr(vs, "SHARD_VECTORS", 60)
    monkeypatch.setattr(vs, "QUERIES_PER_BLOCK", 40)
    rng = random.Random(7)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(900)}
    vectors |= {900 + i: vectors[3] for i in range(40)}
    df = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    df = df.union(df)  # repeated rows count once
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 6 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got == {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5] for q in whole if q % 6 == 0}


def test_a_known_floor_saves_leaves():
    rng = np.random.default_rng(1)
    points = np.rint(64 * np.concatenate([rng.normal(c, 0.1, (600, 4)) for c in (-3, -1, 1, 3)]))
    ids, queries, tree = np.arange(len(points)), points[::50], KdTree(points)
    assert len(tree.child) > 8 and (tree.low[0] == points.min(axis=0)).all()
    free = NearestSoFar(queries, np.full(len(queries), NONE), ids, 3)
    read = search_tree(free, tree, points, ids)
    assert len(queries) <= read < len(queries) * tree.child.count(0) / 2
    told = NearestSoFar(queries, free.floor, ids, 3)
    assert search_tree(told, tree, points, ids) <= read and (np.sort(told.keys) == np.sort(free.keys)).all()
    better = NearestSoFar(queries, free.bounds(np.arange(len(queries)), tree.low[0], tree.high[0]) + 1, ids, 3)
    assert search_tree(better, tree, points, ids) == 0


def test_table_is_even_and_changes_little():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 5003), fill_table(names[:-1], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 5003


def test_rows_keep_their_columns_and_equal_keys_meet(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", None), (3, None, "y"), (3, None, "y")], "id long, key string, shard string")
    placed = place_rows(rows, F.col("key"), ["one", "two", "three"], 31)
    got = sorted(tuple(r) for r in placed.collect())
    assert placed.columns == ["id", "key", "slot", "shard"] and [r[0] for r in got] == [1, 2, 3, 3]
    assert got[0][2:] == got[1][2:] and got[2] == got[3]
    assert place_rows(rows.limit(0), F.col("key"), ["one"], 31).count() == 0


def test_sharded_documents_keep_all_columns(spark, tmp_path):
    docs = [(1, "some text", "en", "a", 9), (2, None, None, "b", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    placed = shard_documents(spark, str(tmp_path))
    assert placed.columns == ["doc_id", "text", "lang", "source", "n_chars", "slot", "shard"]
    assert sorted(tuple(r)[:5] for r in placed.collect()) == docs
