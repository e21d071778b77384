"""Pack tokenised documents into fixed-length training sequences by best fit.

Tokenising needs each text once; packing sees only piece lengths. Pieces are
dealt to tasks by hash and sorted by falling length. Each task packs online with
a fixed number of open sequences, held in a bitset keyed by free space: the
lowest set bit at or above a piece's length is the best fit, and when too many
are open, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.tables import text_slices, written
from tierlens.llm.wordhash import mix, utf8_buffer, word_hashes

SEQUENCE_TOKENS = 2048
END_ID = 0
OPEN_SEQUENCES = 8192
PIECES_PER_TASK = 16384
CACHED_WORDS = 2_000_000
WORDS_AT_ONCE = 1000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class WordTokenizer:
    """Token ids of whole texts, encoding every distinct word once.

    For tokenizers that ignore case and never merge across white space or
    between an ASCII letter and an ASCII mark, so that a text's ids are its
    words' ids in order. The known words are kept as sorted arrays, about 40
    bytes each, and start anew once there are ``CACHED_WORDS``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self._clear()

    def _clear(self) -> None:
        self.words, self.slots = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.ids, self.at = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Words are joined by a special token, since one long text encodes fastest."""
        if self.special:
            between = self.tokenizer.token_to_id(self.special[0])
            joined = self.tokenizer.encode_batch_fast([self.special[0].join(words)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, dtype=np.uint32)
            cuts = np.flatnonzero(ids == between)
            if len(cuts) == len(words) - 1:
                return np.split(ids, cuts)[:1] + [part[1:] for part in np.split(ids, cuts)[1:]]
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [ids for i in range(0, len(words), WORDS_AT_ONCE) for ids in self._encode_words(words[i : i + WORDS_AT_ONCE])]
        into = np.searchsorted(self.words, hashes)
        self.slots = np.insert(self.slots, into, np.arange(len(self.slots), len(self.slots) + len(hashes)))
        self.words = np.insert(self.words, into, hashes)
        self.ids = np.concatenate((self.ids, *found))
        self.at = np.concatenate((self.at, self.at[-1] + np.cumsum([len(f) for f in found])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the ``len(texts) + 1`` offsets of the texts in them."""
        data, offsets = utf8_buffer(texts)
        raw = data.tobytes()
        # special tokens hold marks, so texts that spell one out are cut at white space only
        plain = not any(s.encode() in raw for s in self.special)
        words, start, end, at = word_hashes(data, offsets, lower=plain, split_marks=plain)
        if not plain:
            words = mix(words + np.uint64(1))  # such words are kept apart from the cut ones
        distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
        if len(self.words) > CACHED_WORDS:
            self._clear()
        place = np.minimum(np.searchsorted(self.words, distinct), max(len(self.words) - 1, 0))
        new = np.flatnonzero(self.words[place] != distinct) if len(self.words) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [raw[start[i] : end[i]].decode() for i in first[new]])
        slot = self.slots[np.searchsorted(self.words, distinct)][which]
        size = self.at[slot + 1] - self.at[slot]
        total = np.concatenate(([0], np.cumsum(size)))
        gather = np.repeat(self.at[slot] - total[:-1], size) + np.arange(total[-1])
        return self.ids[gather], total[at]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so later tasks start with the words of earlier ones."""
    return WordTokenizer(path)


def _pieces(path: str, tokens: int, end_id: int, with_ids: bool):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for part in text_slices(batches):
            ids, at = tokenizer.encode(part.column("text"))
            rows = []
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for k, s in enumerate(range(0, len(own), tokens)):
                    raw = own[s : s + tokens].tobytes()
                    rows.append((doc_id, k, s, len(raw) // 4, zlib.crc32(raw), raw if with_ids else None))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return cut


class BestFit:
    """Open sequences by free space; ``place`` gives a piece its sequence and offset."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free, self.stacks, self.open, self.begun = 0, [[] for _ in range(capacity + 1)], 0, 0

    def _take(self, room: int) -> int:
        number = self.stacks[room].pop()
        if not self.stacks[room]:
            self.free &= ~(1 << room)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.capacity, self.begun
            self.begun += 1
            if self.open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        left = room - length
        if left:
            self.stacks[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - room


def _pack(tokens: int, most_open: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = BestFit(tokens, most_open), TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                number, offset = zip(*map(bins.place, batch.column("length").to_pylist()))
                yield batch.append_column("sequence_id", pa.array(np.array(number, dtype=np.int64) + first)).append_column("offset", pa.array(offset, pa.int64()))

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty. A document's
    ids end in ``end_id``. Only documents longer than ``tokens`` are cut, into
    full pieces and a rest. ``tokenizer_path`` must be readable by executors.
    ``with_ids`` adds the piece's ids as little-endian 32-bit integers.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. Repeated rows are packed as often as they come.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(_pieces(tokenizer_path, tokens, end_id, with_ids), PIECES)
    pieces = written(pieces if with_ids else pieces.drop("ids"), "token-pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    dealt = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return dealt.mapInArrow(_pack(tokens, OPEN_SEQUENCES), schema)
