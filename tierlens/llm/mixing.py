"""Mix overlapping sources to target word counts with a minimum-cost flow.

Documents are summed by membership pattern, the set of sources they belong to.
A flow network then sends words from patterns to source quotas. Repeating words
costs more with every repetition, so nothing is read twice while fresh words
would do. Last, a seeded choice of whole documents gives every pattern its
share. Only pattern totals reach Spark's driver: their number depends on how
many sources there are, not on how many documents.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Share ``total`` by weight, no source above ``most`` times its size.

    What a capped source can't take is shared again, by weight, among the
    others, until no source is above its cap.
    """
    capped: dict = {}
    while True:
        free = [s for s in sizes if s not in capped]
        rest, weight = total - sum(capped.values()), sum(weights[s] for s in free)
        targets = {s: rest * weights[s] / weight for s in free} if weight else {}
        above = [s for s in free if targets.get(s, 0) > most * sizes[s]]
        if not above:
            return {s: float(capped.get(s, targets.get(s, 0.0))) for s in sizes}
        capped.update((s, most * sizes[s]) for s in above)


class FlowNetwork:
    """Arcs with room left; arc ``i ^ 1`` runs back along arc ``i``."""

    def __init__(self, nodes: int):
        self.leaving: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []

    def arc(self, a: int, b: int, room: int) -> int:
        self.leaving[a].append(len(self.to))
        self.leaving[b].append(len(self.to) + 1)
        self.to += [b, a]
        self.room += [room, 0]
        return len(self.to) - 2

    def _distances(self, start: int, end: int) -> list[int] | None:
        """Steps from ``start`` to each node over arcs with room, or None if they don't reach ``end``."""
        away, todo = [-1] * len(self.leaving), deque([start])
        away[start] = 0
        while todo:
            a = todo.popleft()
            for i in self.leaving[a]:
                if self.room[i] and away[self.to[i]] < 0:
                    away[self.to[i]] = away[a] + 1
                    todo.append(self.to[i])
        return away if away[end] >= 0 else None

    def fill(self, start: int, end: int) -> None:
        """Send as much as fits from ``start`` to ``end``, along shortest paths of one length after another."""
        while away := self._distances(start, end):
            next_arc, path, at = [0] * len(away), [], start
            while True:
                if at == end:
                    sent = min(self.room[i] for i in path)
                    for i in path:
                        self.room[i] -= sent
                        self.room[i ^ 1] += sent
                    full = next(k for k, i in enumerate(path) if not self.room[i])
                    at = self.to[path[full] ^ 1]
                    del path[full:]
                elif next_arc[at] < len(self.leaving[at]):
                    i = self.leaving[at][next_arc[at]]
                    if self.room[i] and away[self.to[i]] == away[at] + 1:
                        path.append(i)
                        at = self.to[i]
                    else:
                        next_arc[at] += 1
                elif path:
                    at = self.to[path.pop() ^ 1]
                    next_arc[at] += 1
                else:
                    break


def cheapest_flow(patterns: Sequence[tuple[tuple, int]], quotas: Mapping, most: int) -> list[int]:
    """Words to take from each pattern so that quotas fill at the least repetition cost.

    ``patterns`` are (sources, words) pairs. The k-th repetition of a word costs
    k * k. Only arcs into patterns cost anything, so a cheapest path is one whose
    first arc is cheapest, and such paths stay the cheapest until none is left:
    filling the network with fresh words first, then with each repetition in
    turn, gives the largest flow of the least cost.
    """
    place = {s: len(patterns) + 1 + i for i, s in enumerate(quotas)}
    end = len(patterns) + len(place) + 1
    network = FlowNetwork(end + 1)
    taken = [network.arc(0, i, 0) for i in range(1, len(patterns) + 1)]
    for i, (members, words) in enumerate(patterns, 1):
        for s in members:
            if s in place:
                network.arc(i, place[s], most * words)
    for s, at in place.items():
        network.arc(at, end, quotas[s])
    for _ in range(most):
        for i, (_, words) in zip(taken, patterns):
            network.room[i] += words
        network.fill(0, end)
    return [network.room[i ^ 1] for i in taken]


def mix_sources(docs: DataFrame, members: Column, weights, total_share: float = 1.5, most: int = 2, seed: int = SEED) -> DataFrame:
    """How many words the mix takes from every document.

    ``docs`` needs ``doc_id`` and ``text``; rows without an id are left out, and an
    empty table gives an empty result. ``members`` is
    the array of the sources a document belongs to; null is a source like any
    other. ``weights`` maps the list of all sources to a dict of their weights.
    The mix holds ``total_share`` times all words, and nothing more than
    ``most`` times. Texts without words are never taken.

    Returns ``doc_id``, ``members``, ``size``, ``copies`` and ``taken`` (words,
    repeats counted), and, in the order of ``members``, ``source_sizes`` and
    ``targets`` of those sources. Runs with the same seed agree.
    """
    spark = docs.sparkSession
    sized = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.array_sort(F.array_distinct(members)).alias("members"), word_count(F.col("text")).alias("size"))
    sized = written(sized.withColumn("pattern", F.to_json("members")).withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))), "sized-documents")

    totals = [(tuple(json.loads(r["pattern"])), r["n"], r["pattern"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("n")).orderBy("pattern").collect()]
    sizes: dict = {}
    for sources, n, _ in totals:
        for s in sources:
            sizes[s] = sizes.get(s, 0) + n
    words = sum(n for _, n, _ in totals)
    targets = capped_targets(sizes, weights(list(sizes)), total_share * words, most) if sizes else {}
    flows = cheapest_flow([(sources, n) for sources, n, _ in totals], {s: round(t) for s, t in targets.items()}, most)

    plan = [
        (p, f // n if n else 0, f % n if n else 0, [sizes[s] for s in sources], [targets[s] for s in sources])
        for (sources, n, p), f in zip(totals, flows)
    ]
    plan = F.broadcast(spark.createDataFrame(plan, "pattern string, whole long, rest long, source_sizes array<long>, targets array<double>"))
    per_bucket = sized.groupBy("pattern", "bucket").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("pattern").orderBy("bucket")) - F.col("n")
    cut = (
        per_bucket.withColumn("before", before).join(plan, "pattern").where("before <= rest")
        .groupBy("pattern").agg(F.max(F.struct("bucket", "before")).alias("last"))
        .select("pattern", F.col("last.bucket").alias("cut"), F.col("last.before").alias("before"))
    )
    # plan and cut have one row per pattern
    drawn = sized.join(plan, "pattern").join(F.broadcast(cut), "pattern").withColumn("left", F.col("rest") - F.col("before"))
    # only one bucket in 4096 of a pattern needs its documents in order
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("draw", "doc_id"))
    edge = drawn.where("bucket = cut").withColumn("extra", (running - F.col("size") / 2 <= F.col("left")).cast("long"))
    rest = drawn.where("bucket != cut").withColumn("extra", (F.col("bucket") < F.col("cut")).cast("long"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0)
    return rest.unionByName(edge).select("doc_id", "members", "size", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "source_sizes", "targets")


def cycling_weights(cycle: Sequence[float] = (3, 1, 2)):
    """Weights that repeat ``cycle`` over the sources in code point order, null last."""

    def weights(sources: list) -> dict:
        ordered = sorted(sources, key=lambda s: (s is None, s or ""))
        return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}

    return weights


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Mix documents by their one ``source``: one row per document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.
    """
    mixed = mix_sources(docs, F.array(F.col("source").cast("string")), cycling_weights())
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every taken document's row, once for each time it is read. Repeated rows are read alike."""
    taken = mix_by_source(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max("copies").alias("copies"))
    own = [F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(taken.alias("t"), F.col("d.doc_id") == F.col("t._taken_id")).select(*own, F.explode(F.sequence(F.lit(1).cast("long"), F.col("t.copies"))).alias("_read")).drop("_read")
