"""Log probability of whole texts under a context-tree weighting model of their bytes.

Every byte is eight binary decisions. A decision is predicted from the bits of
its byte that are known already and from the bytes before it: a node of the tree
stands for those bits after the last d bytes, for each d from 0 to a greatest
depth, and holds how often a 0 or a 1 followed there. Each node estimates the
next bit by Krichevsky-Trofimov, and context-tree weighting mixes the estimates
of all depths by how well they have foretold the training texts.

Texts are cut into slices of bounded size. A slice asks once for each distinct
run of depth + 1 bytes in it; those asks, not the texts, are summed to counts
and are answered with log probabilities. The tree is a table with a row per
node, built upwards and read downwards by one aggregate or join per depth, so it
grows with the corpus and never has to fit into one task.

A plain word model with add-one smoothing, whose counts take the same way, comes
beside the score for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.asks import KEYS_PER_RANGE, answered, distinct, in_ranges, looked_up, pack, pack_keys, ranges_for, summed, totals, unpack
from tierlens.llm.tables import text_slices, written
from tierlens.llm.wordhash import utf8_buffer, word_hashes

DEPTH = 5  # a run of depth + 1 bytes must fit a signed 64-bit integer twice
SLICE_BYTES = 32 << 20
BLOCK_BYTES = 2 << 20
EDGE = 0xFF  # stands before and after a text; UTF-8 never uses this byte
END_WORD = (1 << 62) - 1
KINDS = ("bytes", "words")

SLICES = "slice long, kind string, n_keys long, keys binary, counts binary, doc_ids binary, sizes binary, text binary"
ANSWERS = "slice long, keys binary, answers binary"
SCORES = "doc_id long, n_bytes long, n_tokens long, n_known long, known_log10 double, score double"


def _rows(schema: str, columns: dict) -> pa.RecordBatch:
    """A batch with the columns of ``schema``; those not given are null."""
    types = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}
    n = len(next(iter(columns.values())))
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns.get(name, [None] * n), types[kind]) for name, kind in fields], names=[name for name, _ in fields])


def byte_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``depth`` bytes before it as one integer, and the texts' offsets in them.

    A text of n bytes has n + 1 integers; the last one is its end.
    """
    size = np.diff(offsets)
    text_of = np.repeat(np.arange(len(size)), size)
    padded = np.full(len(data) + (len(size) + 1) * depth, EDGE, dtype=np.uint8)
    padded[np.arange(len(data)) + (text_of + 1) * depth] = data
    runs = np.zeros(len(padded) - depth, dtype=np.int64)
    for k in range(depth + 1):
        runs <<= 8
        runs |= padded[k : k + len(runs)]
    at = np.concatenate(([0], np.cumsum(size + 1)))
    return runs[np.arange(at[-1]) + np.repeat(np.arange(len(size)) * (depth - 1), size + 1)], at


def words_and_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """62-bit hashes of the words of every text and its end, A-Z read as a-z, and the texts' offsets in them."""
    words, _, _, at = word_hashes(data, offsets, lower=True)
    return np.insert((words >> np.uint64(2)).view(np.int64), at[1:], END_WORD), at + np.arange(len(at))


def _slices(depth: int):
    """Texts in compressed blocks, then the distinct keys of each slice of blocks."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        found: dict[str, list] = {kind: [] for kind in KINDS}

        def asks() -> pa.RecordBatch:
            keys, counts = zip(*(summed(*map(np.concatenate, zip(*found[kind]))) for kind in KINDS))
            return _rows(SLICES, {"slice": [number] * 2, "kind": KINDS, "n_keys": list(map(len, keys)), "keys": list(map(pack_keys, keys)), "counts": list(map(pack, counts))})

        for part in text_slices(batches, limit=BLOCK_BYTES):
            data, offsets = utf8_buffer(part.column("text"))
            if size and size + len(data) > SLICE_BYTES:
                yield asks()
                number, size, found = number + 1, 0, {kind: [] for kind in KINDS}
            learns = part.column("learns").fill_null(False).to_numpy(zero_copy_only=False).astype(np.int64)
            for kind, (keys, at) in zip(KINDS, (byte_runs(data, offsets, depth), words_and_ends(data, offsets))):
                found[kind].append(distinct(keys, np.repeat(learns, np.diff(at))))
            size += len(data) + 1
            yield _rows(SLICES, {"slice": [number], "doc_ids": [pack(part.column("doc_id").to_numpy())], "sizes": [pack(np.diff(offsets))], "text": [pack(data, 3)]})
        if size:
            yield asks()

    return cut


def _bits(runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the last bytes: the nodes at the greatest depth, and the bits that follow there."""
    for step in range(8):
        yield (runs & ~255) | (1 << step) | ((runs & 255) >> (8 - step)), (runs >> (7 - step)) & 1


def _grow_leaves(table: pa.Table) -> pa.Table:
    """Nodes at the greatest depth with the number of zeros and ones that follow them."""
    _, runs, counts = totals(table)
    nodes, bits = map(np.concatenate, zip(*_bits(runs)))
    counts = np.tile(counts, 8)
    nodes, both = summed(nodes, counts + 1j * bits * counts)  # all and ones in one go, exact below 2^53
    ones = both.imag.astype(np.int64)
    return pa.table({"node": nodes, "zeros": both.real.astype(np.int64) - ones, "ones": ones})


def _answer_runs(asks: pa.Table, leaves: pa.Table) -> pa.Table:
    """Log probability of the last byte of every run that a slice asks for."""
    asked, runs, _ = totals(asks)
    order = np.argsort(leaves.column("node").to_numpy())
    nodes, one = leaves.column("node").to_numpy()[order], leaves.column("one").to_numpy()[order]
    log10 = np.zeros(len(runs))
    for node, bit in _bits(runs):
        p = one[np.searchsorted(nodes, node)]
        log10 += np.log10(np.where(bit, p, 1 - p))
    answers = [pack(log10[np.searchsorted(runs, own)]) for own in asked]
    return pa.table({"slice": asks.column("slice"), "keys": asks.column("keys"), "answers": pa.array(answers, pa.binary())})


def _score(depth: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, runs = (answers.filter(pc.equal(answers["kind"], kind)) for kind in ("words", "bytes"))
        count_of, log10_of = looked_up(words), looked_up(runs, np.float64)
        out = []
        for block in texts.to_pylist():
            sizes = unpack(block["sizes"])
            data, offsets = unpack(block["text"], np.uint8), np.concatenate(([0], np.cumsum(sizes)))
            runs, at = byte_runs(data, offsets, depth)
            log10 = np.add.reduceat(log10_of[runs], at[:-1])
            words, at = words_and_ends(data, offsets)
            count = count_of[words]
            out.append(_rows(SCORES, {"doc_id": unpack(block["doc_ids"]), "n_bytes": sizes, "n_tokens": np.diff(at), "n_known": np.add.reduceat((count > 0).astype(np.int64), at[:-1]), "known_log10": np.add.reduceat(np.log10(count + 1), at[:-1]), "score": log10}))
        return pa.Table.from_batches(out)

    return score


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 0.5, by Stirling's series at x + 7."""
    y = x + 7
    below = x
    for k in range(1, 7):
        below = below * (x + k)
    return (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - F.ln(below)


def _weighted(nodes: DataFrame) -> DataFrame:
    """Adds the log probability of a node's training bits, its estimate of a 1 and the weight of that.

    A node without training bits has no estimate.
    ``below`` is the log probability that the next deeper nodes give to the same
    bits; it is null at the greatest depth.
    """
    a, b = F.col("zeros").cast("double"), F.col("ones").cast("double")
    nodes = nodes.withColumn("own", _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - math.log(math.pi))
    mixed = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - math.log(2)
    nodes = nodes.withColumn("total", F.coalesce(mixed, "own"))
    share = F.when(F.col("below").isNull(), 1.0).otherwise(F.exp(F.col("own") - F.col("total") - math.log(2)))
    estimate = F.when(a + b > 0, (b + 0.5) / (a + b + 1))
    return nodes.select("node", "zeros", "ones", "total", share.alias("share"), estimate.alias("estimate"))


def weigh_tree(leaves: DataFrame, depth: int) -> DataFrame:
    """``node`` and ``one``, the probability that a 1 follows each node at the greatest depth.

    ``leaves`` has ``node``, ``zeros`` and ``ones``; counts of 0 only ask. Where
    the training texts never went deeper, the deepest estimate they support takes
    the rest of the weight.
    """
    at_depth = lambda d: F.col("node").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1))
    levels = [written(_weighted(leaves.withColumn("below", F.lit(None).cast("double"))), "context-tree")]
    for d in reversed(range(depth)):
        nodes = levels[0].groupBy(at_depth(d).alias("node")).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("below"))
        levels.insert(0, written(_weighted(nodes), "context-tree"))

    seen = F.col("estimate").isNotNull()
    root = F.coalesce("estimate", F.lit(0.5))
    mix = levels[0].select("node", (F.col("share") * root).alias("mixed"), (1 - F.col("share")).alias("rest"), root.alias("last"))
    for d in range(1, depth + 1):
        above = mix.withColumnRenamed("node", "parent")
        if d <= 2:
            above = F.broadcast(above)  # at most 255 nodes, then 255 after each of 256 bytes
        mix = levels[d].join(above, at_depth(d - 1) == F.col("parent")).select(
            "node",
            F.when(seen, F.expr("mixed + rest * share * estimate")).otherwise(F.col("mixed")).alias("mixed"),
            F.when(seen, F.expr("rest * (1 - share)")).otherwise(F.col("rest")).alias("rest"),
            F.when(seen, F.col("estimate")).otherwise(F.col("last")).alias("last"),
        )
    return mix.select("node", F.expr("mixed + rest * last").alias("one"))


def score_texts(docs: DataFrame, learns: Column, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every whole text, end included, learnt from the rows where ``learns`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows
    without an id are left out. Null counts as empty; an empty text is its end
    alone. Repeated rows are learnt and returned as often as they come. Long
    texts are read whole. If nothing is learnt, every bit has probability 1/2. An
    empty table gives an empty result.

    Returns ``doc_id``, ``n_bytes``, ``score`` and ``bits_per_byte`` (the end
    counts as a byte), and for the word model ``n_tokens`` (words and the end),
    ``n_known`` (tokens that were learnt), ``train_tokens`` and ``base_score``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), learns.alias("learns")).where("doc_id is not null")
    slices = written(texts.mapInArrow(_slices(depth), SLICES), "text-slices")
    asked = {r["kind"]: r for r in slices.where("kind is not null").groupBy("kind").agg(F.sum("n_keys").alias("n_keys"), F.count("*").alias("slices")).collect()}
    n_keys = lambda kind: asked[kind]["n_keys"] if asked else 0

    words = written(answered(slices.where("kind = 'words'"), n_keys("words")), "word-counts")
    tokens, kinds = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    ranges = ranges_for(n_keys("bytes"), KEYS_PER_RANGE)
    asks = in_ranges(slices.where("kind = 'bytes'"), ranges, shift=8)  # the bytes that follow one context stay together
    leaves = weigh_tree(asks.groupBy("range").applyInArrow(_grow_leaves, "node long, zeros long, ones long"), depth)
    leaves = leaves.withColumn("range", F.pmod(F.shiftright("node", 8), F.lit(ranges))).repartition(ranges, "range")
    runs = asks.groupBy("range").cogroup(leaves.groupBy("range")).applyInArrow(_answer_runs, ANSWERS)
    answers = words.select("slice", F.lit("words").alias("kind"), "keys", "answers").union(runs.select("slice", F.lit("bytes"), "keys", "answers"))

    # a task for each slice or two, however the session sets its shuffles
    tasks = 2 * asked["bytes"]["slices"] if asked else 1
    by_slice = lambda rows: rows.repartition(tasks, "slice").groupBy("slice")
    scored = by_slice(slices.where("text is not null")).cogroup(by_slice(answers)).applyInArrow(_score(depth), SCORES)
    return scored.select(
        "doc_id", "n_bytes", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known_log10") - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
