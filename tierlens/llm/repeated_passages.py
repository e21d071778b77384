"""Remove passages of 50 words or more that an earlier document already holds.

A word goes if a window of 50 consecutive words covers it and the same window
also starts in a document with a smaller id. Two steps find these windows:

1. *Anchors.* Windows of 20 words are hashed only where the word position,
   modulo 31, lies in a difference cover. For any two positions some shift below
   31 puts both on the cover, and 31 + 20 - 1 = 50, so every repeated 50-word
   window holds an anchor that both documents hashed. Six anchors in 31 words
   are sent instead of one per word.
2. *Extension.* Around anchors that several documents share, all 50-word windows
   are hashed in full, to 128 bits, and the smallest document of each is found.

Hashes travel in ranges, one packed row per batch and range. Of documents in one
batch that share a hash, only the smallest sends it; the others' matches are
certain already and travel by document. So a passage that very many documents
share reaches the task of its hash once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.asks import ranges_for
from tierlens.llm.tables import ids_and_texts, text_slices
from tierlens.llm.wordhash import mix, utf8_buffer, windows, word_hashes

WINDOW_WORDS = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of these
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
RANGE_BYTES = 16 << 20  # of text for each range of hashes

PACKED = "range int, hashes binary, owners binary, places binary, ids binary, matched binary"
ENTRY = np.dtype([("doc_id", "i8"), ("place", "u4")])
SECOND_HASH = np.uint64(0x5851F42D4C957F2D)  # turns words into other words, for a second hash of a window
_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def cover_positions(n: int) -> np.ndarray:
    """Positions below ``n`` that lie on the difference cover."""
    return np.flatnonzero(np.resize(_ON_COVER, n)) if n > 0 else np.zeros(0, dtype=np.int64)


def _by_bucket(entries: np.ndarray, buckets: int) -> dict[int, bytes]:
    """:data:`ENTRY` records of each bucket of documents."""
    bucket = (mix(entries["doc_id"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    own, at = np.unique(bucket[order], return_index=True)
    return {int(i): e.tobytes() for i, e in zip(own, np.split(entries[order], at[1:]))} if len(own) else {}


def _entries(docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.empty(len(docs), dtype=ENTRY)
    out["doc_id"], out["place"] = docs, places
    return out


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal columns start."""
    return np.flatnonzero(np.concatenate(([True], (values[:, 1:] != values[:, :-1]).any(axis=0))))


def _pack(ids: np.ndarray, found: list[tuple[int, np.ndarray, np.ndarray]], ranges: int, dtype, later_only: bool) -> Iterator[pa.RecordBatch]:
    """One row per hash range of (document number, places, hashes) triples.

    Hashes come as columns of one or more numbers, of which the first gives the range.
    ``matched`` holds the matches within the batch, by bucket of documents.
    """
    found = [x for x in found if len(x[1])]
    if not found:
        return
    owner = np.repeat(np.array([i for i, _, _ in found], dtype=np.uint16), [len(p) for _, p, _ in found])
    place = np.concatenate([p for _, p, _ in found]).astype(np.uint32)
    values = np.concatenate([h for _, _, h in found], axis=1)

    order = np.lexsort((ids[owner], *values[::-1]))
    owner, place, values = owner[order], place[order], values[:, order]
    docs = ids[owner].astype(np.int64)
    start = _run_starts(values)
    size = np.diff(np.concatenate((start, [len(docs)])))
    later = docs > np.repeat(docs[start], size)
    sure = later if later_only else np.repeat(later[start + size - 1], size)
    matched = _by_bucket(_entries(docs[sure], place[sure]), ranges)
    owner, place, values = owner[~later], place[~later], values[:, ~later]

    # sorted by value, and so by range
    part = ((values[0] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    at = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
    rows = []
    for r in sorted({*np.flatnonzero(np.diff(at)).tolist(), *matched}):
        own = slice(at[r], at[r + 1])
        used, local = np.unique(owner[own], return_inverse=True)
        rows.append((r, values[:, own].astype(dtype).tobytes(), local.astype(np.uint16).tobytes(), place[own].tobytes(), ids[used].astype(np.int64).tobytes(), matched.get(r, b"")))
    types = (pa.int32(), *[pa.binary()] * 5)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["range", "hashes", "owners", "places", "ids", "matched"])


def _anchors(ranges: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, _, _, at = word_hashes(*utf8_buffer(part.column("text")))
            found = []
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                if b - a >= WINDOW_WORDS:
                    places = cover_positions(b - a - ANCHOR_WORDS + 1)
                    found.append((i, places, windows(words[a:b], ANCHOR_WORDS)[None, places]))
            # the low half tells anchors of one range apart well enough: step 2 is exact
            yield from _pack(part.column("doc_id").to_numpy(), found, ranges, np.uint32, later_only=False)

    return pack


def _places_of(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, dtype=np.uint32).astype(np.int64)


def _near_anchors(ranges: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, _, _, at = word_hashes(*utf8_buffer(part.column("text")))
            found = []
            for i, (a, b, anchors) in enumerate(zip(at[:-1], at[1:], part.column("places").to_pylist())):
                # window p holds the anchors that start at p to p + 30
                held = np.zeros(b - a + 1, dtype=np.int64)
                anchors = _places_of(anchors)
                np.add.at(held, np.maximum(anchors - PERIOD + 1, 0), 1)
                np.add.at(held, anchors + 1, -1)
                places = np.flatnonzero(np.cumsum(held)[: b - a - WINDOW_WORDS + 1])
                both = [windows(w, WINDOW_WORDS)[places] for w in (words[a:b], mix(words[a:b] ^ SECOND_HASH))]
                found.append((i, places, np.stack(both)))
            yield from _pack(part.column("doc_id").to_numpy(), found, ranges, np.uint64, later_only=True)

    return pack


def _matches(dtype, numbers: int, later_only: bool, buckets: int):
    """Places whose hash several documents hold; with ``later_only``, not in the smallest of them.

    A hash is that many ``numbers``. Places come as :data:`ENTRY` records, one row per bucket of documents.
    """

    def match(table: pa.Table) -> pa.Table:
        hashes, docs = [], []
        for h, o, i in zip(*(table.column(c).to_pylist() for c in ("hashes", "owners", "ids"))):
            hashes.append(np.frombuffer(h, dtype=dtype).reshape(numbers, -1))
            docs.append(np.frombuffer(i, dtype=np.int64)[np.frombuffer(o, dtype=np.uint16)])
        hashes, docs = np.concatenate(hashes, axis=1), np.concatenate(docs)
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), dtype=np.uint32)
        order = np.lexsort(hashes[::-1])
        hashes, docs, places = hashes[:, order], docs[order], places[order]
        if len(docs):
            start = _run_starts(hashes)
            size = np.diff(np.concatenate((start, [len(docs)])))
            least = np.repeat(np.minimum.reduceat(docs, start), size)
            hit = docs > least if later_only else least < np.repeat(np.maximum.reduceat(docs, start), size)
            docs, places = docs[hit], places[hit]
        matched = np.frombuffer(b"".join(table.column("matched").to_pylist()), dtype=ENTRY)
        found = _by_bucket(np.concatenate((_entries(docs, places), matched)), buckets)
        return pa.table({"bucket": pa.array(list(found), pa.int32()), "entries": pa.array(list(found.values()), pa.binary())})

    return match


def _by_document(table: pa.Table) -> pa.Table:
    """One row per document of a bucket, with its places in order."""
    entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), dtype=ENTRY)
    entries = entries[np.lexsort((entries["place"], entries["doc_id"]))]
    ids, at = np.unique(entries["doc_id"], return_index=True)
    places = [p.tobytes() for p in np.split(np.ascontiguousarray(entries["place"]), at[1:])] if len(ids) else []
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "places": pa.array(places, pa.binary())})


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows = []
        for doc_id, text, places in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), part.column("places").to_pylist()):
            words = text.split()  # splits bytes at exactly the six white space characters
            n = len(words)
            if places:
                covered = np.zeros(n + 1, dtype=np.int64)
                starts = _places_of(places)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + WINDOW_WORDS, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:n] == 0)]
            rows.append((doc_id, n, n - len(words), b" ".join(words)))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns[:3], types)), pa.array(columns[3], pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document's words without passages that a smaller id already holds.

    ``docs`` needs ``doc_id`` and ``text``; rows without an id are left out,
    repeated rows are returned as often as they come, and null counts as
    empty. Windows are judged on the input, not on what is left of it. Repeats
    inside one document stay.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space.
    """
    texts = ids_and_texts(docs)
    ranges = ranges_for(texts.agg(F.sum(F.octet_length("text"))).first()[0], RANGE_BYTES)

    def places(packed: DataFrame, dtype, numbers: int, later_only: bool) -> DataFrame:
        found = packed.repartition(ranges, "range").groupBy("range").applyInArrow(_matches(dtype, numbers, later_only, ranges), "bucket int, entries binary")
        return found.repartition(ranges, "bucket").groupBy("bucket").applyInArrow(_by_document, "doc_id long, places binary")

    anchors = places(texts.mapInArrow(_anchors(ranges), PACKED), np.uint32, 1, later_only=False)
    repeats = places(texts.join(anchors, "doc_id").mapInArrow(_near_anchors(ranges), PACKED), np.uint64, 2, later_only=True)
    return texts.join(repeats, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def passage_digest(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeated_passages` with the kept text as its SHA-256 in hexadecimal."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
