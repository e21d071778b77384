"""Secrets in texts: known credential shapes, and strings no dictionary explains.

Fixed patterns find assignments to secret-like names, access keys and long
hexadecimal strings. They miss secrets of other shapes, so every string of eight
characters or more near a sensitive word is also measured: a compressor that
knows common code identifiers and the most frequent words of the corpus itself
compresses the surrounding text with and without the string. Ordinary words and
names cost a few bytes more; random keys cost nearly their own length, and are
reported. Strings without a letter are numbers of some kind and are not measured.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.tables import text_slices

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

SENSITIVE = re.compile(r"(?ai:password|passwd|secret|token|api_?key|credential|private|bearer|authorization|session|signature|certificate|encryption|key|salt)")
CANDIDATE = re.compile(r"(?:[A-Za-z0-9+/_]|-(?!-)){8,}={0,2}")  # two hyphens are a border line
LETTER = re.compile("[A-Za-z]")
NEAR = 100  # characters between a sensitive word and a string, on either side
SURROUNDING = 200
NOVEL_SHARE = 0.7
WORD_SHARE = 0.95  # of strings written like a word: random ones of small letters alone look no different
WORD_SHAPE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FREQUENT = re.compile(r"[a-zà-ÿ_]{4,40}")  # the pieces of a key that many copies hold are too short
FEWEST = 10
DICTIONARY_WORDS = 8192

# Identifiers and words common in source code and configuration files.
IDENTIFIERS = """
authentication authorization authenticate authorize credentials certificate configuration connection
application administrator environment repository deployment development production description
identifier implementation initialize interface management organization parameter permission
registration response request resource security server service session signature subscription
transaction validation version username password private public protected static return import
function default string integer boolean number object array value index length encoding decoding
get_user_by_id set_session_token create_connection_pool load_configuration_file parse_request_headers
getUserAuthenticationProvider setConnectionTimeoutMilliseconds createDefaultConfigurationManager
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 ------------------------ ================
-----BEGIN RSA PRIVATE KEY----- -----END RSA PRIVATE KEY----- -----BEGIN CERTIFICATE----- -----END CERTIFICATE-----
________________________ https://www.example.com/documentation/index.html /usr/local/share/application
"""

# Ordinary text put before short surroundings, so that the compressor knows how common each letter is.
ORDINARY = """
The quick answer is that most people walk home before dark, although some of them would rather wait
for a bus. Every morning Julia buys fresh bread, six eggs and a jar of honey at the market; on Fridays
she also looks for fish. Nobody knew exactly why the old bridge had been closed, but heavy rain and
frozen ground must have damaged its pillars. "Give me just five more minutes," he said, laughing.
"""


class NoveltyMeter:
    """Marginal compressed bytes of a string after its surroundings and the identifiers."""

    def __init__(self, words: str = ""):
        dictionary = zstandard.ZstdCompressionDict((IDENTIFIERS + words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=9)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False)

    def share(self, before: str, candidate: str, after: str) -> float:
        """Bytes that ``candidate`` adds, as a share of its own length; one byte is free, as sizes are whole bytes."""
        around = (ORDINARY + before + "\n" + after + "\n").encode()
        own = candidate.encode()
        return (len(self.compressor.compress(around + own)) - len(self.compressor.compress(around)) - 1) / len(own)

    def is_novel(self, before: str, candidate: str, after: str) -> bool:
        """Whether neither the surroundings nor the dictionary explain ``candidate``. Words in capitals count as small ones."""
        if WORD_SHAPE.fullmatch(candidate):
            return self.share(before.lower(), candidate.lower(), after.lower()) >= WORD_SHARE
        return self.share(before, candidate, after) >= NOVEL_SHARE


def _novel(text: str, known: list[tuple[int, int, str]], meter: NoveltyMeter) -> list[tuple[int, int, str]]:
    """Novel strings near a sensitive word or near the last such string, outside the ``known`` finds."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    found, word, find, reach, covered = [], 0, 0, -1, 0
    for m in CANDIDATE.finditer(text) if words else ():
        if not LETTER.search(m[0]):
            continue
        a, b = m.span()
        while word < len(words) and words[word][0] <= b + NEAR:
            reach = max(reach, words[word][1] + NEAR)
            word += 1
        while find < len(known) and known[find][0] < b:
            covered = max(covered, known[find][1])
            find += 1
        if a <= reach and covered <= a and meter.is_novel(text[max(0, a - SURROUNDING) : a], m[0], text[b : b + SURROUNDING]):
            found.append((a, b, "novel"))
            reach = max(reach, b + NEAR)  # the next line of a key block
    return found


def find_secrets(text: str, meter: NoveltyMeter) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every find in code points, by start, then kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans + _novel(text, sorted(spans), meter), key=lambda s: (s[0], KINDS.index(s[2])))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        counts = Counter(word for text in part.column("text").to_pylist() for word in FREQUENT.findall(text))
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def frequent_words(texts: DataFrame, most: int = DICTIONARY_WORDS) -> str:
    """The ``most`` frequent words of all texts, the most frequent last, where the compressor finds them cheapest."""
    words = texts.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)
    return " ".join(r["word"] for r in reversed(words.orderBy(F.desc("n"), "word").limit(most).collect()))


def _scan(words: str):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(words)
        line = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        for part in text_slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                spans = find_secrets(text, meter)
                kinds = [kind for _, _, kind in spans]
                base = line(s for s in spans if s[2] != "novel")
                rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), line(spans)))
            types = (*[pa.int64()] * 5, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])

    return scan


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row's whole text; a null text counts as empty.

    ``spans`` lists all finds as ``kind:start:end`` in code points, end
    exclusive. ``base_sha256`` is the checksum of the same list without the
    ``novel`` finds. Texts without finds have 0 counts and an empty list.
    Repeated rows are scanned as often as they come, texts of any length as a
    whole; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan(frequent_words(texts)), "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")
