"""Exact deduplication of texts with an extendible-hash index on shared files.

Two texts are equal when they are identical after every space, tab, line feed,
vertical tab, form feed and carriage return is deleted. Steps:

1. One light row per document (id, 64-bit key, SHA-256, length) is written to
   the shared folder, and its text bytes are summed by key prefix.
2. A directory over key prefixes is doubled until no bucket holds more than 64 MiB
   of text; only overfull buckets are split. Its greatest depth follows the data.
3. Texts go to the task that owns their bucket, sorted by key. It compares the
   bytes of texts with equal keys and chains those that differ. Equal texts of
   one batch travel as one row, so a text with very many copies stays small.
4. The index (one row per distinct text) is written to the shared folder and
   joined with the light rows. Spark splits the join's largest keys.

A text cannot be split over buckets, so a bucket at the deepest directory level
may stay overfull; it is then read as a stream, and only one chain is in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.asks import ranges_for
from tierlens.llm.tables import ids_and_texts, rows_with_ids, text_slices, written

WHITE_SPACE = b" \t\n\v\f\r"
BUCKET_BYTES = 64 << 20
SLOTS_PER_BUCKET = 2

MEMBERS = "doc_id long, key long, text_sha256 string, n_points long, n_bytes long"
FRAGMENTS = "key long, text_sha256 string, bucket int, norm binary, best_points long, best_id long, copies long"
INDEX = "bucket int, key long, chain int, text_sha256 string, keep_id long, group_size long"


def digest(norm: bytes) -> tuple[int, str]:
    """Signed 64-bit index key and full SHA-256 of a normalised text."""
    sha = hashlib.sha256(norm)
    return int.from_bytes(sha.digest()[:8], "big", signed=True), sha.hexdigest()


def prefix_of(keys, depth: int):
    """The top ``depth`` bits of keys, as slots of a directory of that depth."""
    keys = np.asarray(keys, dtype=np.int64).view(np.uint64)
    return (keys >> np.uint64(64 - depth)).astype(np.int64)


def _normalised(batches: Iterable[pa.RecordBatch]):
    for part in text_slices(batches):
        texts = part.column("text")
        points = pc.utf8_length(texts).to_pylist()
        norms = [t.translate(None, WHITE_SPACE) for t in texts.cast(pa.binary()).to_pylist()]
        yield part.column("doc_id").to_pylist(), points, norms


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, points, norms in _normalised(batches):
        keys, shas = zip(*map(digest, norms))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(shas, pa.string()), pa.array(points, pa.int64()), pa.array(map(len, norms), pa.int64())],
            names=["doc_id", "key", "text_sha256", "n_points", "n_bytes"],
        )


def deepest_level(buckets: int) -> int:
    """Depth at which a directory has :data:`SLOTS_PER_BUCKET` slots or more for each bucket."""
    return (buckets * SLOTS_PER_BUCKET - 1).bit_length()


def build_directory(loads: np.ndarray, capacity: float) -> np.ndarray:
    """Bucket of every deepest-level slot, by repeated directory doubling.

    ``loads`` holds the bytes under each slot of the deepest level (a power of
    two of them). Each doubling lets two slots share every bucket, then gives
    overfull buckets a second one for their odd slot.
    """
    bucket_of, deepest = np.zeros(1, dtype=np.int64), len(loads)
    while len(bucket_of) < deepest:
        per_slot = loads.reshape(len(bucket_of), -1).sum(axis=1)
        overfull = np.bincount(bucket_of, weights=per_slot) > capacity
        if not overfull.any():
            break
        bucket_of = np.repeat(bucket_of, 2)
        split = overfull[bucket_of] & (np.arange(len(bucket_of)) % 2 == 1)
        bucket_of[split] = len(overfull) + np.arange(split.sum())
    return np.repeat(bucket_of, deepest // len(bucket_of))


def _fragments(directory: np.ndarray):
    depth = len(directory).bit_length() - 1

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points, norms in _normalised(batches):
            best: dict[bytes, list] = {}
            for doc_id, n, norm in zip(ids, points, norms):
                seen = best.get(norm)
                if seen is None:
                    best[norm] = [n, doc_id, 1]
                else:
                    seen[2] += 1
                    if (-n, doc_id) < (-seen[0], seen[1]):
                        seen[0], seen[1] = n, doc_id
            keys, shas = zip(*map(digest, best))
            buckets = directory[prefix_of(keys, depth)]
            n, doc, copies = zip(*best.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(shas, pa.string()), pa.array(buckets, pa.int32()), pa.array(list(best), pa.binary()), pa.array(n, pa.int64()), pa.array(doc, pa.int64()), pa.array(copies, pa.int64())],
                names=["key", "text_sha256", "bucket", "norm", "best_points", "best_id", "copies"],
            )

    return fold


def _own_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold rows sorted by key into one index row per distinct text."""
    names = [c.split()[0] for c in INDEX.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    at, chain, done = None, [], []

    def close() -> None:
        done.extend((*at, i, sha, doc, size) for i, (_, sha, _, doc, size) in enumerate(chain))

    def flush() -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in names]
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        done.clear()
        return out

    for batch in batches:
        for row in batch.to_pylist():
            if (row["bucket"], row["key"]) != at:
                if at is not None:
                    close()
                at, chain = (row["bucket"], row["key"]), []
            entry = next((e for e in chain if e[0] == row["norm"]), None)
            if entry is None:
                chain.append([row["norm"], row["text_sha256"], row["best_points"], row["best_id"], row["copies"]])
            else:
                entry[4] += row["copies"]
                if (-row["best_points"], row["best_id"]) < (-entry[2], entry[3]):
                    entry[2:4] = row["best_points"], row["best_id"]
        yield flush()
    if at is not None:
        close()
    yield flush()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stands for its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows
    without an id are left out; repeated rows are documents of equal text. Of
    equal texts the one with the most code points before normalising stays, then
    the smallest id. Null texts count as empty, and all empty texts are equal. An
    empty table gives an empty result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    texts = ids_and_texts(docs)
    members = written(texts.mapInArrow(_members, MEMBERS), "text-digests")

    depth = deepest_level(ranges_for(members.agg(F.sum("n_bytes")).first()[0], BUCKET_BYTES))
    loads = np.zeros(1 << depth)
    # one number per slot: four million for a hundred terabytes of text
    for row in members.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.sum("n_bytes").alias("n")).toLocalIterator():
        loads[row["slot"]] = row["n"]
    directory = build_directory(loads, BUCKET_BYTES).astype(np.int32)

    index = written(
        texts.mapInArrow(_fragments(directory), FRAGMENTS)
        .repartitionById(int(directory.max()) + 1, "bucket")  # hashed, several buckets could meet in one task
        .sortWithinPartitions("bucket", "key")
        .mapInArrow(_own_bucket, INDEX),
        "text-index",
    )
    return members.join(index.select("text_sha256", "keep_id", "group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no other document stands for, all columns; of repeated rows one."""
    return rows_with_ids(docs, exact_duplicates(docs).where("kept").select("doc_id"))
