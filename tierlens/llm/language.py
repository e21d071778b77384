"""Language of a text from rank-order profiles of its most frequent letter n-grams.

A language's profile lists its most frequent 1- to 3-grams by rank, counted over
all texts known to be in it. A text is compared with every profile: each of its
own n-grams adds the distance between its two ranks, or the greatest distance if
the profile lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.llm.tables import text_slices

PROFILE_GRAMS = 400
UNKNOWN = "und"
_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters, worked out once per process."""
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def letter_grams(text: str) -> np.ndarray:
    """All 1- to 3-grams of a lower-cased text as integers; gaps between words count as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    codes = np.where(letter, codes, 0).astype(np.int64)
    codes = codes[letter | np.concatenate(([False], letter[:-1]))]
    codes = np.pad(codes, (int(codes[0] != 0), int(codes[-1] != 0)))
    two = (codes[:-1] << 21) | codes[1:]
    three = (two[:-1] << 21) | codes[2:]
    return np.concatenate((codes[codes > 0], two, three))


def ranked(grams: np.ndarray, most: int = PROFILE_GRAMS) -> np.ndarray:
    """The ``most`` most frequent n-grams, most frequent first, ties by value."""
    values, count = np.unique(grams, return_counts=True)
    return values[np.argsort(-count, kind="stable")[:most]]


def _merge(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, which = np.unique(np.concatenate((a[0], b[0])), return_inverse=True)
    return values, np.bincount(which, weights=np.concatenate((a[1], b[1])), minlength=len(values)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, summed over the whole task."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for part in text_slices(batches):
        own: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
            own.setdefault(lang, []).append(letter_grams(text))
        for lang, grams in own.items():
            counted = np.unique(np.concatenate(grams), return_counts=True)
            total[lang] = _merge(total[lang], counted) if lang in total else counted
    for lang, (values, count) in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(count)], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Ranked n-grams of each language in ``docs`` (``text``, ``lang``); null languages are left out.

    Counts cover all texts. A profile holds at most ``PROFILE_GRAMS`` n-grams.
    """
    counts = docs.where("lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).mapInArrow(_count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= PROFILE_GRAMS).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class ProfileIndex:
    """Ranks of every profile n-gram in every language, for one lookup per text."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.asarray(p, dtype=np.int64) for p in profiles.values()])) if profiles else np.zeros(0, dtype=np.int64)
        self.rank = np.full((len(profiles), len(self.grams) + 1), -1, dtype=np.int64)
        for row, lang in zip(self.rank, self.languages):
            row[np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def best(self, text: str | None) -> tuple[str, float]:
        """The closest language and 1 minus its distance as a share of the greatest one."""
        own = ranked(letter_grams(text or ""))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        rank = self.rank[:, np.where(self.grams[at] == own, at, len(self.grams))]
        distance = np.where(rank < 0, PROFILE_GRAMS, np.abs(rank - np.arange(len(own)))).sum(axis=1)
        i = int(distance.argmin())
        return self.languages[i], 1 - float(distance[i]) / (PROFILE_GRAMS * len(own))


def _predict(profiles: dict[str, list[int]]):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ProfileIndex(profiles)
        for part in text_slices(batches):
            lang, score = zip(*map(index.best, part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return predict


def identify_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row's whole text.

    Texts that are null or have no letter get ``und`` and 0; so does every text
    if there is no profile. Ties go to the language first in code point order.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predict(profiles), "doc_id long, lang_pred string, score double")
