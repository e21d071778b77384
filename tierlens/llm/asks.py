"""Counts of very many keys, asked and answered by slices of a table.

A slice of rows asks once for each distinct key it holds, with the times it holds
it. Asks travel in ranges of keys, one packed row per slice and range. The task
of a range adds up the counts and answers every slice with the totals of its own
keys. A key that nearly every row holds is one number per slice there, not one
per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

KEYS_PER_RANGE = 1 << 18
ASKS = "range long, slice long, keys binary, counts binary"
ANSWERS = "slice long, keys binary, answers binary, total long, distinct long"


def pack(numbers: np.ndarray, level: int = 1) -> bytes:
    return zstandard.compress(numbers.tobytes(), level)


def unpack(raw: bytes, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), dtype=dtype)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as compressed differences."""
    return pack(np.diff(keys, prepend=0))


def unpack_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(unpack(raw))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct keys with their total counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def distinct(keys: np.ndarray, weights: np.ndarray | int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct keys below 2^62, and how often each comes with a weight of 1 instead of 0."""
    if not len(keys):
        return keys, keys
    both = np.sort((keys << 1) | weights)
    keys = both >> 1
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(both & 1, first)


class Lookup:
    """Values of known keys, by a table over the top bits of their products with a large odd number."""

    FACTOR = np.int64(-7046029254386353131)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(1, 2 * len(keys)).bit_length())
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        self.keys, self.values = keys[order], values[order]
        self.start = np.searchsorted(slot[order], np.arange(1 << (64 - int(self.shift))))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self.FACTOR).view(np.uint64) >> self.shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.start[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        while len(other):
            at[other] += 1
            other = other[self.keys[at[other]] != keys[other]]
        return self.values[at]


def ranges_for(amount: int | None, per_range: int) -> int:
    """How many ranges hold about ``per_range`` each; odd, so that every bit of a key has a say."""
    return (amount or 0) // per_range // 2 * 2 + 1


def _deal(ranges: int, shift: int):
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("slice", "keys", "counts"))):
                keys, counts = unpack_keys(keys), unpack(counts)
                part = (keys >> shift) % ranges
                order = np.argsort(part, kind="stable")
                used, at = np.unique(part[order], return_index=True)
                pieces = np.split(order, at[1:]) if len(used) else []
                columns = (used, [number] * len(used), [pack_keys(keys[p]) for p in pieces], [pack(counts[p]) for p in pieces])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["range", "slice", "keys", "counts"])

    return deal


def in_ranges(asks: DataFrame, ranges: int, shift: int = 0) -> DataFrame:
    """The ``keys`` and ``counts`` of each ``slice``, one row per range.

    Keys that differ only in their last ``shift`` bits stay in one range.
    """
    return asks.select("slice", "keys", "counts").mapInArrow(_deal(ranges, shift), ASKS).repartition(ranges, "range")


def totals(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys that each row of a range asks for, and all distinct keys with their total counts."""
    asked = [unpack_keys(k) for k in table.column("keys").to_pylist()]
    return asked, *summed(np.concatenate(asked), np.concatenate([unpack(c) for c in table.column("counts").to_pylist()]))


def _answer(table: pa.Table) -> pa.Table:
    asked, keys, counts = totals(table)
    once = lambda value: pa.array([int(value)] + [0] * (len(asked) - 1), pa.int64())
    answers = [pack(counts[np.searchsorted(keys, own)]) for own in asked]
    return pa.table({"slice": table.column("slice"), "keys": table.column("keys"), "answers": pa.array(answers, pa.binary()), "total": once(counts.sum()), "distinct": once((counts > 0).sum())})


def answered(asks: DataFrame, n_keys: int | None) -> DataFrame:
    """Total counts of the keys of every slice, in a few rows per slice.

    ``n_keys`` is the number of keys in all ``asks``. ``total`` and ``distinct``
    add up to the sum of all counts and to the number of keys with any.
    """
    return in_ranges(asks, ranges_for(n_keys, KEYS_PER_RANGE)).groupBy("range").applyInArrow(_answer, ANSWERS)


def looked_up(answers: pa.Table, dtype=np.int64) -> Lookup:
    """All answers that one slice got."""
    none = np.zeros(0, dtype=np.int64)
    keys = [none, *map(unpack_keys, answers.column("keys").to_pylist())]
    return Lookup(np.concatenate(keys), np.concatenate([none.astype(dtype), *(unpack(a, dtype) for a in answers.column("answers").to_pylist())]))
