"""Turn documents into fill-in-the-middle examples.

A text is cut twice, at code points drawn from a hash of its id, and written as
prefix, suffix and middle (or suffix first) between markers, so that a model
learns to fill in what stands between two given parts.

Cuts are counted in code points but made in bytes. The byte where code point k
starts comes from a learned rank index: straight segments are fitted to all
boundaries of a batch of texts, with a bounded error, and what each segment
misses is stored in one byte per boundary. A cut is then one multiplication and
one correction, and no text is decoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.tables import text_slices
from tierlens.llm.wordhash import utf8_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
MOST_ERROR = 127
LONGEST_SEGMENT = 1 << 16
CUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex:
    """Byte offsets of all code points of a UTF-8 buffer, as straight segments and small residuals.

    Segments start as equal runs of code points and are halved until none
    misses a boundary by more than ``MOST_ERROR`` bytes.
    """

    def __init__(self, data: np.ndarray):
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # 10xxxxxx bytes go on with a code point
        self.count = len(starts) - 1
        self.residuals = np.empty(len(starts), dtype=np.int8)
        first = np.arange(0, len(starts), LONGEST_SEGMENT)
        last = np.minimum(first + LONGEST_SEGMENT, len(starts)) - 1
        fitted = []
        while len(first):
            size = last - first + 1
            slope = (starts[last] - starts[first]) / np.maximum(size - 1, 1)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            rank = np.repeat(first, size) + step
            missed = starts[rank] - np.repeat(starts[first], size) - self._rise(np.repeat(slope, size), step)
            fits = np.maximum.reduceat(np.abs(missed), np.cumsum(size) - size) <= MOST_ERROR
            kept = np.repeat(fits, size)
            self.residuals[rank[kept]] = missed[kept]
            fitted.append((first[fits], starts[first[fits]], slope[fits]))
            first, last = first[~fits], last[~fits]
            middle = (first + last) // 2
            first, last = np.concatenate((first, middle + 1)), np.concatenate((middle, last))
        order = np.argsort(np.concatenate([f for f, _, _ in fitted]))
        self.first, self.base, self.slope = (np.concatenate(c)[order] for c in zip(*fitted))

    @staticmethod
    def _rise(slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return np.rint(slope * step).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The bytes where the code points of ``ranks`` start; the rank after the last one gives the end."""
        at = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[at] + self._rise(self.slope[at], ranks - self.first[at]) + self.residuals[ranks]

    def ranks(self, offsets: np.ndarray) -> np.ndarray:
        """The code points that start at the bytes ``offsets``, by halving the range of ranks."""
        low, high = np.zeros_like(offsets), np.full_like(offsets, self.count)
        while (low < high).any():
            middle = (low + high) // 2
            below = self.offsets(middle) < offsets
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        return low


def draws(doc_id: int) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend on the id alone."""
    digest = hashlib.sha256(b"1:%d" % doc_id).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def _transform(plain_percent: int, suffix_first_percent: int):
    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
        for part in text_slices(batches):
            data, at = utf8_buffer(part.column("text"))
            index, raw, ids = RankIndex(data), memoryview(data.tobytes()), part.column("doc_id").to_pylist()
            start = index.ranks(at)
            n = np.diff(start)
            drawn = np.array([draws(i) for i in ids], dtype=np.int64).reshape(-1, 4)
            cuts = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1)
            first, second = index.offsets(start[:-1] + cuts[:, 0]), index.offsets(start[:-1] + cuts[:, 1])
            rows = []
            for i, doc_id in enumerate(ids):
                text = bytes(raw[at[i] : at[i + 1]])
                if not text or drawn[i, 2] % 100 >= 100 - plain_percent or p in text or s in text or m in text:
                    rows.append((doc_id, n[i], "plain", None, None, text))
                    continue
                a, b = first[i] - at[i], second[i] - at[i]
                before, middle, after = text[:a], text[a:b], text[b:]
                suffix_first = drawn[i, 3] % 100 < suffix_first_percent
                output = (s, after, p, before, m, middle) if suffix_first else (p, before, s, after, m, middle)
                rows.append((doc_id, n[i], "spm" if suffix_first else "psm", cuts[i, 0], cuts[i, 1] - cuts[i, 0], b"".join(output)))
            *columns, output = zip(*rows)
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), pa.array(output, pa.binary()).cast(pa.string())], names=[c.split()[0] for c in CUT.split(", ")])

    return transform


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows
    without an id are left out. Null counts as empty. Empty texts, texts that
    hold a marker and ``plain_percent`` of the others stay as they are
    (``form`` ``plain``); of the rest, ``suffix_first_percent`` put the suffix
    first (``spm``), the others the prefix (``psm``). Equal ids and texts give
    equal rows, as often as they come. Texts of any length are cut in the same
    way. An empty table gives an empty result.

    Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_transform(plain_percent, suffix_first_percent), CUT)


def restored_text(form: Column, output: Column) -> Column:
    """The original text of an example."""
    part = F.split(output, MARKER, -1)  # before the first marker stands nothing
    prefix, suffix = F.when(form == "psm", part[1]).otherwise(part[2]), F.when(form == "psm", part[2]).otherwise(part[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))


def example_digest(examples: DataFrame) -> DataFrame:
    """:func:`fill_in_middle` with checksums of the output and of the text restored from it."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        sha(F.col("output")).alias("output_sha256"), sha(restored_text(F.col("form"), F.col("output"))).alias("restored_sha256"),
    )
