"""Group spelling variants of words by exact search for words one edit apart.

Two words one letter apart (inserted, deleted or replaced) have nearly the same
letters: seen as binary vectors, with one place for each letter and occurrence
(the first e, the second e, ...), they differ in two places at most. PartEnum
signatures find all such pairs by equality. The places are dealt into parts; a
signature leaves out one choice of two parts and hashes the rest. Whichever two
places differ, some signature leaves out both, so near words always share one.

One edit also leaves one half of the shorter word as it was. Signatures therefore
come with the length and each half in turn, which keeps mere anagrams apart. An
equi-join on them yields the candidates, and the edit distance settles them.

Texts are counted first, so however often a word comes, it is joined once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.tables import text_slices, written

SHORTEST = 6
FEWEST = 5
TIMES_MORE = 5
PARTS = 4
SLIP_EVERY = 199
RUN = re.compile(r"[a-zA-ZÀ-ÿ]{%d,}" % SHORTEST)


def slipped(doc_id: int, run: str) -> str:
    """The run with one letter left out in one of 199 cases, drawn from the id and the run."""
    h = zlib.crc32(f"{doc_id}:{run}".encode())
    if h % SLIP_EVERY:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1 :]


def _count(slips: bool):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            total: Counter = Counter()
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                # bytes.lower leaves letters beyond ASCII alone
                own = Counter(RUN.findall(text.lower().decode()))
                for run, n in own.items():
                    total[slipped(doc_id, run) if slips else run] += n
            words = [(w, n) for w, n in total.items() if len(w) >= SHORTEST]
            if words:
                word, n = zip(*words)
                yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    return count


def count_words(docs: DataFrame, slips: bool = True) -> DataFrame:
    """``word`` and ``n`` of all words of six letters or more that come five times or more.

    Words are maximal runs of Latin letters up to U+00FF; only A-Z is
    lower-cased. With ``slips``, a fixed draw drops a letter from one in 199
    pairs of document and word, which gives every common word known misspellings.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count(slips), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


@lru_cache(maxsize=1 << 12)
def _place(letter: str, occurrence: int) -> int:
    return xxhash.xxh3_64_intdigest(f"{letter}{occurrence}")


def signatures(word: str, length: int, parts: int = PARTS) -> list[int]:
    """Hashes that ``word`` shares with every near word if the shorter of both has ``length`` letters."""
    sums, seen = [0] * parts, Counter()
    for letter in word:
        seen[letter] += 1
        place = _place(letter, seen[letter])
        sums[place % parts] += place
    total, half = sum(sums), length // 2
    sides = [xxhash.xxh3_64_intdigest(f"{length}<{word[:half]}"), xxhash.xxh3_64_intdigest(f"{length}>{word[half - length :]}")]
    rest = [(total - sums[i] - sums[j]) * 3 + i * parts + j for i, j in combinations(range(parts), 2)]
    return [(r * 0x9E3779B97F4A7C15 + side) % 2**64 - 2**63 for r in rest for side in sides]


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        for name, less in (("equal", 0), ("longer", 1)):
            signed = pa.array([signatures(w, len(w) - less) for w in words], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([less == 1] * len(words)), signed], names=["word", "n", "longer", "signatures"])


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words exactly one edit apart: ``word``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` and their count ``n``.
    """
    signed = words.select("word", "n").mapInArrow(_sign, "word string, n long, longer boolean, signatures array<long>")
    signed = signed.select("word", "n", "longer", F.explode("signatures").alias("signature"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("longer").alias("near_longer"), "signature")
    pairs = signed.where("not longer").join(other, "signature").where(F.col("near_longer") | (F.col("word") < F.col("near")))
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached from ``word`` over the links ``word`` to ``form``.

    Each round doubles the steps taken. Counts grow with every link, so there are no circles.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with the more common word it is a variant of, if any.

    ``words`` has distinct ``word`` and their count ``n``. Two words are near if
    they are one edit apart. A word's ``form`` is its most common near word
    (ties: the first by code point) if that is at least five times as common.
    ``root`` is the end of the chain of forms, or the word itself. An empty
    table gives an empty result.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.
    """
    words = written(words.select("word", "n"), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.when(F.col("best.near_n") >= TIMES_MORE * F.col("n"), F.col("best"))
    formed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), chosen.alias("best"))
    formed = written(formed.select("word", "n", "n_near", F.col("best.near").alias("form"), F.col("best.near_n").alias("form_n")), "word-forms")
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
