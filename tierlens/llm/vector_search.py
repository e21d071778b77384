"""Exact nearest vectors by inner product, with a KD-tree per shard.

Vectors are dealt into shards by hash, and each shard becomes a KD-tree: median
splits along the widest dimension, and a tight bounding box at every node. The
greatest inner product that a query can have inside a box bounds all vectors
below it. A query goes down a tree only where the bound reaches its k-th best
score so far, and takes the leaves it is left with in its own order, best first.

Two passes share the k-th score. In the first, every query searches one run of
trees. Its k-th best score there is a floor for the whole table: in the second
pass, where blocks of queries meet all other runs, each tree starts from it, and
no score below it is sent on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.llm.asks import pack, unpack
from tierlens.llm.tables import written

SHARD_VECTORS = 4096
SHARDS_PER_RUN = 4
LEAF_VECTORS = 256
QUERIES_PER_BLOCK = 4096
SCALE = 64
NONE = -(1 << 62)  # below every real key

PACKED = "size int, run long, block long, parts array<binary>"
FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column) -> Column:
    """Components x as floor(64 * x), or null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


class KdTree:
    """Nodes in the order they are reached from the root, each with its box and its vectors' places.

    ``child`` is the first of a node's two children, which follow each other, or
    0 for a leaf.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.start, self.end, self.child = [0], [len(points)], []
        for node, _ in enumerate(self.start):  # grows while it is read
            a, b = self.start[node], self.end[node]
            if b - a <= LEAF_VECTORS:
                self.child.append(0)
                continue
            rows, middle = self.order[a:b], (b - a) // 2
            widest = int(np.ptp(points[rows], axis=0).argmax())
            self.order[a:b] = rows[np.argpartition(points[rows, widest], middle)]
            self.child.append(len(self.start))
            self.start += [a, a + middle]
            self.end += [a + middle, b]
        spans = [points[self.order[a:b]] for a, b in zip(self.start, self.end)]
        self.low, self.high = np.array([s.min(axis=0) for s in spans]), np.array([s.max(axis=0) for s in spans])


class NearestSoFar:
    """The ``k`` best (score, id) pairs of each query; ties go to smaller ids.

    ``floor`` holds scores that ``k`` vectors are known to reach already.
    """

    def __init__(self, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.k, self.floor = queries, k, floor.copy()
        self.above, self.below = np.maximum(queries, 0), np.minimum(queries, 0)
        self.ids = np.sort(ids)
        self.width = max(1, int(len(ids) - 1).bit_length())
        # one integer per pair: the score, then the id's place from the end
        self.keys = np.full((len(queries), k), NONE)

    def bounds(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The best score that each query could find inside a box."""
        return self.above[rows] @ high + self.below[rows] @ low

    def visit(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        place = (1 << self.width) - 1 - np.searchsorted(self.ids, ids)
        keys = ((self.queries[rows] @ points.T).astype(np.int64) << self.width) + place
        self.keys[rows] = -np.partition(-np.concatenate((self.keys[rows], keys), axis=1), self.k - 1, axis=1)[:, : self.k]
        self.floor[rows] = np.maximum(self.floor[rows], self.keys[rows].min(axis=1) >> self.width)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self.keys >> self.width
        row, at = np.nonzero((self.keys > NONE) & (scores >= self.floor[:, None]))
        keys = self.keys[row, at]
        return row, self.ids[(1 << self.width) - 1 - (keys & ((1 << self.width) - 1))], keys >> self.width


def search_tree(best: NearestSoFar, tree: KdTree, points: np.ndarray, ids: np.ndarray) -> int:
    """Take every query of ``best`` through one tree; returns how many leaves they read in all."""
    alive = {0: np.arange(len(best.queries))}
    reached = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
    for node, child in enumerate(tree.child):
        rows = alive.pop(node)
        bounds = best.bounds(rows, tree.low[node], tree.high[node])
        near = bounds >= best.floor[rows]
        if child:
            alive[child] = alive[child + 1] = rows[near]
        else:
            reached.append((rows[near], np.full(np.count_nonzero(near), node), bounds[near]))
    row, leaf, bound = map(np.concatenate, zip(*reached))
    order = np.lexsort((-bound, row))
    row, leaf, bound = row[order], leaf[order], bound[order]
    turn = np.arange(len(row)) - np.searchsorted(row, row)
    read = 0
    for now in range(turn.max(initial=-1) + 1):
        due = np.flatnonzero((turn == now) & (bound >= best.floor[row]))
        read += len(due)
        for node in np.unique(leaf[due]):
            own = tree.order[tree.start[node] : tree.end[node]]
            best.visit(row[due[leaf[due] == node]], points[own], ids[own])
    return read


def _vectors(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray, pa.Table]:
    """Length, ids and whole components of a group's vectors; of rows with one id only the first."""
    table = table.sort_by([("vec_id", "ascending"), ("mark", "ascending")])
    size, (ids, first) = table.column("size")[0].as_py(), np.unique(table.column("vec_id").to_numpy(), return_index=True)
    points = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)[first]
    return size, ids.astype(np.int64), points.astype(np.int32 if np.abs(points).max() < 1 << 31 else np.int64), table.take(first)


def _packed(size: int, run: int | None, block: int | None, parts: list[np.ndarray]) -> pa.Table:
    """One row with arrays as compressed bytes, the last one's kind in front."""
    kind = np.array([parts[-1].itemsize])
    return pa.table({"size": pa.array([size], pa.int32()), "run": pa.array([run], pa.int64()), "block": pa.array([block], pa.int64()), "parts": pa.array([[pack(p) for p in (kind, *parts)]], pa.list_(pa.binary()))})


def _unpacked(parts: list[bytes], size: int) -> list[np.ndarray]:
    kind = f"i{unpack(parts[0])[0]}"
    return [*map(unpack, parts[1:-1]), unpack(parts[-1], kind).reshape(-1, size).astype(np.float64)]


def _gather_shard(table: pa.Table) -> pa.Table:
    size, ids, points, _ = _vectors(table)
    return _packed(size, table.column("shard")[0].as_py() // SHARDS_PER_RUN, None, [ids, points])


def _gather_queries(table: pa.Table) -> pa.Table:
    size, ids, points, table = _vectors(table)
    floor = table.column("floor").fill_null(NONE).to_numpy().astype(np.int64)
    return _packed(size, None, table.column("block")[0].as_py(), [ids, floor, points])


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        rows = [_unpacked(p, size) for p in table.column("parts").to_pylist()]
        shards, queries = [p for p in rows if len(p) == 2], [p for p in rows if len(p) == 3]
        if not shards or not queries:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        query_ids, floor, vectors = queries[0]
        best = NearestSoFar(vectors, floor, np.concatenate([ids for ids, _ in shards]), k + 1)  # a query may find itself
        for ids, points in shards:
            search_tree(best, KdTree(points), points, ids)
        row, ids, scores = best.pairs()
        other = query_ids[row] != ids
        return pa.table({"query_id": query_ids[row][other], "vec_id": ids[other], "score": scores[other]})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best scores of every query among all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Scores are inner products of components floor(64 * x), exact while they stay
    below 2^47. Null and empty vectors, those with null or non-finite components
    and rows without an id take no part; vectors are compared only with those of
    equal length. Of rows that share an id and a length, one takes part. Ties go
    to smaller ids; a query with fewer than ``k`` others gets them all. An empty
    table gives an empty result.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("vector"), is_query.alias("asks"))
    usable = usable.where("vec_id is not null and size(vector) > 0").withColumn("size", F.size("vector")).withColumn("mark", F.xxhash64("vector"))
    usable = written(usable, "quantised-vectors")
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // SHARD_VECTORS) or 1, -(-asking // QUERIES_PER_BLOCK) or 1
    runs = -(-shards // SHARDS_PER_RUN)

    of_shards = usable.drop("asks").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("size", "shard").applyInArrow(_gather_shard, PACKED)
    of_shards = written(of_shards, "vector-shards")
    queries = usable.where("asks").drop("asks")
    dealt = lambda rows, into: rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(into))).groupBy("size", "block").applyInArrow(_gather_queries, PACKED)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def found(shards: DataFrame, blocks: DataFrame) -> DataFrame:
        return shards.unionByName(blocks).groupBy("size", "run", "block").applyInArrow(_search(k), FOUND)

    # first pass: a block of queries for each run
    near = found(of_shards.withColumn("block", F.col("run")), dealt(queries.withColumn("floor", F.lit(None).cast("long")), runs).withColumn("run", F.col("block")))
    if runs > 1:
        near = written(near, "nearest-in-one-run")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        floor = near.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
        # second pass: every block of the stated queries meets every run, as one packed row each
        asked = dealt(queries.join(floor, "vec_id", "left"), blocks)
        near = found(of_shards.withColumn("block", every(blocks)), asked.withColumn("run", every(runs)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
