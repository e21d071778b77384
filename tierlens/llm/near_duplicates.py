"""Near duplicates by exact Jaccard similarity of word shingles, without all-pairs work.

Texts are lower-cased (A-Z) and cut into words at white space; a document's set
holds its distinct 5-word shingles. Two documents link when their sets' Jaccard
similarity is at least 0.75. No linked pair is lost:

1. *Few shared shingles rule a document out.* Take the half of each set with the
   smallest hashes. If x links with anything but its exact copies, at least a
   quarter of |x| lies in that half and in another document's half. Counting
   shingles by hash range finds the documents for which this holds; usually most
   of the corpus leaves here, having sent only half its shingles as 4-byte values.
   Shingles that several documents of one batch share are counted there and sent
   once, so a very common shingle doesn't fill the task of its range.
2. *Rare shingles place the rest.* Of two linked sets of sizes m <= n, the larger
   holds their first common shingle among its n - ceil(0.75 n) + 1 rarest, and the
   smaller even among its m - ceil(6 m / 7) + 1 rarest. What follows that shingle in
   a set also bounds how large its partners can be. Documents that share a rare
   shingle and fit into each other's bounds form neighbourhoods, kept as stars;
   texts made from one template, but not near duplicates, don't meet at all. How
   rare a shingle is comes from counts that slices of documents ask for (``asks``),
   so a very common one is a number per slice, not an entry per document.
3. *Signature trees join each block of neighbourhoods* (``signature_tree``).
   Neighbourhoods too large for one task are cut into chunks that share a few
   pivots, which ties near copies together over all chunks. Only documents
   outside the largest component found this way are then taken to the other
   chunks, so a very large family costs no work on pairs within it.
4. Components of the links that are left, joined back to all documents. Exact
   copies of a set are represented by their smallest id throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.asks import answered, distinct, looked_up, pack, pack_keys, ranges_for, summed
from tierlens.llm.components import connected_components
from tierlens.llm.signature_tree import spanning_links
from tierlens.llm.tables import ids_and_texts, rows_with_ids, text_slices, written
from tierlens.llm.wordhash import mix, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 75
BLOCK_DOCUMENTS = 1024
PIVOTS = 16
SHINGLES_PER_RANGE = 1 << 21
SLICE_SHINGLES = 1 << 22
SIZE_STEP = 1.34

_LOW = np.uint64(0xFFFFFFFF)


def _slices_with_sets(batches: Iterable[pa.RecordBatch]):
    for part in text_slices(batches):
        yield part.column("doc_id").to_numpy(zero_copy_only=False), list(shingle_sets(part.column("text"), SHINGLE_WORDS))


def _set_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _slices_with_sets(batches):
        keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "n_shingles", "set_key"])


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of many sets, and the number of the set that each belongs to."""
    values = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
    return values, np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])


def _by_range(docs: np.ndarray, values: np.ndarray, owner: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Shingles of many sets, one row per hash range: low halves of the values, set numbers and ids as bytes."""
    if not len(values):
        return
    part = ((values >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    at = np.searchsorted(part[order], np.arange(ranges + 1, dtype=np.uint64))
    rows = []
    for r in np.flatnonzero(np.diff(at)):
        own = order[at[r] : at[r + 1]]
        used, local = np.unique(owner[own], return_inverse=True)
        rows.append((int(r), (values[own] & _LOW).astype(np.uint32).tobytes(), local.astype(np.uint16).tobytes(), docs[used].astype(np.int64).tobytes()))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PACKED_TYPES)], names=["range", "shingles", "owners", "docs"])


PACKED = "range int, shingles binary, owners binary, docs binary"
PACKED_TYPES = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
COUNT = np.dtype([("doc_id", "i8"), ("shared", "i4")])
SLICES = "slice long, doc_id long, shingles binary, n_keys long, keys binary, counts binary"
SLICE_NAMES = [f.split()[0] for f in SLICES.split(", ")]
SLICE_TYPES = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary())
NOBODY = np.iinfo(np.int64).min  # stands for documents whose shared shingles are counted already


def _pack_halves(ranges: int):
    """Halves of the sets by range. Rows without ``shingles`` hold counts from within a batch, as :data:`COUNT` records in ``docs``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _slices_with_sets(batches):
            once = {s.tobytes(): i for i, s in reversed(list(enumerate(sets)))}
            keep = sorted(once.values())
            values, owner = _flat([sets[i][: (len(sets[i]) + 1) // 2] for i in keep])
            distinct, which, held = np.unique(values, return_inverse=True, return_counts=True)
            common, several = held[which] > 1, distinct[held > 1]
            owners = np.concatenate((owner[~common], np.full(len(several), len(keep), dtype=np.uint16)))
            yield from _by_range(np.append(ids[keep], NOBODY), np.concatenate((values[~common], several)), owners, ranges)

            shared = np.bincount(owner[common], minlength=len(keep))
            counts = np.empty(np.count_nonzero(shared), dtype=COUNT)
            counts["doc_id"], counts["shared"] = ids[keep][shared > 0], shared[shared > 0]
            counts = _by_bucket(counts, ranges)
            none = pa.nulls(counts.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([counts["bucket"].combine_chunks(), none, none, counts["entries"].combine_chunks()], names=["range", "shingles", "owners", "docs"])

    return pack


def _shared(table: pa.Table) -> np.ndarray:
    """Documents of the shingles that several rows of a range hold, one entry per shingle."""
    values, docs = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
    for s, o, i in zip(*(table.column(c).to_pylist() for c in ("shingles", "owners", "docs"))):
        values.append(np.frombuffer(s, dtype=np.uint32))
        docs.append(np.frombuffer(i, dtype=np.int64)[np.frombuffer(o, dtype=np.uint16)])
    values, docs = np.concatenate(values), np.concatenate(docs)
    if not len(values):
        return docs
    order = np.argsort(values)
    values, docs = values[order], docs[order]
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    count = np.diff(np.concatenate((start, [len(values)])))
    return docs[np.repeat(count, count) > 1]


def _by_bucket(entries: np.ndarray, buckets: int) -> pa.Table:
    """Records with a ``doc_id``, one row per bucket of documents."""
    bucket = (mix(entries["doc_id"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((entries["doc_id"], bucket))
    own, at = np.unique(bucket[order], return_index=True)
    found = [e.tobytes() for e in np.split(entries[order], at[1:])] if len(own) else []
    return pa.table({"bucket": pa.array(own, pa.int32()), "entries": pa.array(found, pa.binary())})


def _count_shared(buckets: int):
    """How many shingles of a range each document shares, as :data:`COUNT` records."""

    def counted(table: pa.Table) -> pa.Table:
        packed = pc.is_valid(table["shingles"])
        known = np.frombuffer(b"".join(table.filter(pc.invert(packed))["docs"].to_pylist()), dtype=COUNT)
        ids, n = np.unique(_shared(table.filter(packed)), return_counts=True)
        entries = np.empty(len(ids), dtype=COUNT)
        entries["doc_id"], entries["shared"] = ids, n
        return _by_bucket(np.concatenate((entries[ids != NOBODY], known)), buckets)

    return counted


def _total_shared(table: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), dtype=COUNT)
    ids, which = np.unique(entries["doc_id"], return_inverse=True)
    total = np.bincount(which, weights=entries["shared"], minlength=len(ids)).astype(np.int64)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "shared": pa.array(total, pa.int64())})


def _keys(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(2)).view(np.int64)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each document, then the distinct shingles of each slice of documents."""
    number, found, size = TaskContext.get().partitionId() << 32, [], 0

    def asks() -> pa.RecordBatch:
        keys, counts = summed(*map(np.concatenate, zip(*found)))
        columns = ([number], [None], [None], [len(keys)], [pack_keys(keys)], [pack(counts)])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SLICE_TYPES)], names=SLICE_NAMES)

    for ids, sets in _slices_with_sets(batches):
        found.append(distinct(_keys(np.concatenate(sets))))
        size += sum(map(len, sets))
        n = len(ids)
        columns = ([number] * n, ids, [s.tobytes() for s in sets], [None] * n, [None] * n, [None] * n)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SLICE_TYPES)], names=SLICE_NAMES)
        if size > SLICE_SHINGLES:
            yield asks()
            number, found, size = number + 1, [], 0
    if found:
        yield asks()


def _rarest(sets: pa.Table, answers: pa.Table) -> pa.Table:
    """The shingles by which a set must meet every set it links with, if others hold them.

    ``largest`` is the size of the largest set it can link with if the shingle is
    the first one they share.
    """
    held = looked_up(answers)
    out = []
    for doc_id, own in zip(sets.column("doc_id").to_pylist(), sets.column("shingles").to_pylist()):
        keys = _keys(np.frombuffer(own, dtype=np.uint64))
        counts, size = held[keys], len(keys)
        # shingles that no other set holds are the rarest
        place = np.arange(np.count_nonzero(counts == 1), size - -(-size * PERCENT // 100) + 1)
        chosen = np.lexsort((keys, counts))[place]
        out.append((np.full(len(place), doc_id), keys[chosen], np.full(len(place), size), (size - place) * (100 + PERCENT) // PERCENT - size))
    return pa.table(dict(zip(("doc_id", "shingle", "size", "largest"), map(np.concatenate, zip(*out)))))


def _link_block(table: pa.Table) -> pa.Table:
    table = table.sort_by([("family", "ascending"), ("doc_id", "ascending")])
    ids = table.column("doc_id").to_pylist()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
    links = [(ids[i], ids[j]) for i, j in spanning_links(sets, PERCENT, table.column("component").to_pylist())]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _families(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of the sets that may link with another."""
    asks = sets.where("doc_id is null")
    by_slice = lambda rows: rows.groupBy("slice")
    answers = answered(asks, asks.agg(F.sum("n_keys")).first()[0])
    rare = by_slice(sets.where("doc_id is not null").select("slice", "doc_id", "shingles")).cogroup(by_slice(answers)).applyInArrow(_rarest, "doc_id long, shingle long, size long, largest long")
    rare = written(rare, "rare-shingles")
    # linked sizes differ by a third at most, so two such sets share a window of two steps
    step = F.floor(F.ln("size") / math.log(SIZE_STEP))
    placed = rare.select("doc_id", "shingle", "size", "largest", F.explode(F.array(step, step + 1)).alias("window"))
    # a smaller partner allows sets of at least its own size
    hubs = placed.where("largest >= size").groupBy("shingle", "window").agg(F.min(F.struct("size", "doc_id")).alias("hub"), F.max("largest").alias("reach"))
    stars = placed.join(hubs, ["shingle", "window"]).where("largest >= hub.size and size <= reach").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
    return connected_components(stars).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def _first_blocks(families: DataFrame) -> DataFrame:
    """``doc_id``, ``family``, ``component`` and ``block``: small families whole, large ones in chunks.

    About :data:`PIVOTS` documents of a large family are in all of its chunks.
    """
    sized = families.groupBy("family").agg(F.count("*").alias("n"))
    small_blocks = F.lit(max(1, families.count() // BLOCK_DOCUMENTS))
    chunks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < PIVOTS
    chunk = F.when(pivot, F.sequence(F.lit(0).cast("long"), chunks - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), chunks)))
    large = chunks > 1
    return (
        families.join(sized, "family")
        .select("doc_id", "family", large.alias("large"), F.explode(F.when(large, chunk).otherwise(F.array(F.lit(-1).cast("long")))).alias("i"))
        .select(
            "doc_id",
            "family",
            F.col("doc_id").alias("component"),
            F.struct(F.when(F.col("large"), F.col("family")).otherwise(F.pmod(F.xxhash64("family"), small_blocks)).alias("at"), "i", F.lit(-1).cast("long").alias("j")).alias("block"),
        )
    )


def _blocks_between(families: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks for large families that the first ones left in several components.

    Documents outside a family's largest component meet all of the family; those
    inside it don't meet each other again.
    """
    placed = families.join(components, F.col("doc_id") == F.col("id"), "left").select("doc_id", "family", F.coalesce("component", "doc_id").alias("component"))
    parts = placed.groupBy("family", "component").agg(F.count("*").alias("n"))
    split = (
        parts.groupBy("family").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
        .where((F.col("n") > BLOCK_DOCUMENTS) & (F.col("n") > F.col("main.n")))
        .select("family", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK_DOCUMENTS).alias("rest_chunks"), F.ceil(F.col("main.n") / BLOCK_DOCUMENTS).alias("main_chunks"))
    )
    inside, rest, main = F.col("component") == F.col("main"), F.col("rest_chunks"), F.col("main_chunks")
    own = F.when(inside, rest + F.pmod(F.xxhash64("doc_id"), main)).otherwise(F.pmod(F.xxhash64("doc_id"), rest))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, rest).otherwise(rest + main) - 1)
    return (
        placed.join(split, "family")
        .select("doc_id", "family", "component", own.alias("own"), F.explode(others).alias("other"))
        .select("doc_id", "family", "component", F.struct(F.col("family").alias("at"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("block"))
    )


def _links(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    return blocks.join(sets.select("doc_id", "shingles"), "doc_id").groupBy("block").applyInArrow(_link_block, "a long, b long")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows
    without an id are left out, repeated rows are returned as often as they
    come. ``component_id`` is the smallest id reachable over links. A text of
    fewer than five words has its whole word sequence as its only shingle; null
    texts and texts without words have none and link with nothing. An empty
    table gives an empty result.
    """
    texts = ids_and_texts(docs)
    members = written(texts.mapInArrow(_set_keys, "doc_id long, n_shingles long, set_key binary"), "shingle-set-keys")
    ranges = ranges_for(members.agg(F.sum("n_shingles")).first()[0], SHINGLES_PER_RANGE)
    sets_of = members.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    shared = texts.mapInArrow(_pack_halves(ranges), PACKED).repartition(ranges, "range").groupBy("range").applyInArrow(_count_shared(ranges), "bucket int, entries binary")
    alive = shared.groupBy("bucket").applyInArrow(_total_shared, "doc_id long, shared long")
    # a copy inside one batch was sent once, under any of the copies' ids
    alive = alive.join(members, "doc_id").where("4 * shared >= n_shingles").select("set_key").distinct()
    alive = alive.join(sets_of, "set_key").select("doc_id")
    sets = written(texts.join(alive, "doc_id").select("doc_id", "text").mapInArrow(_slices, SLICES), "shingle-sets")

    families = _families(sets)
    components = connected_components(_links(_first_blocks(families), sets))
    if not families.groupBy("family").count().where(F.col("count") > BLOCK_DOCUMENTS).isEmpty():
        between = _links(_blocks_between(families, components), sets)
        components = connected_components(between.union(components.select("id", "component")))
    by_set = sets_of.join(components, sets_of["doc_id"] == components["id"], "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return members.join(by_set, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, all columns; of repeated rows one."""
    return rows_with_ids(docs, near_duplicate_components(docs).where("doc_id = component_id").select("doc_id"))
