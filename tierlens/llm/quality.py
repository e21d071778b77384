"""Document quality by attention over passages (multiple-instance learning).

Labels belong to documents, but what makes a document bad often sits in a few
passages. Every passage of 64 words is encoded as a vector; a gated attention
layer learns from document labels alone how much each passage counts, and the
weighted mean of the passages is scored. Training uses a bounded sample of the
labelled documents, in one task; scoring runs over every passage of every text.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.tables import ids_and_texts, text_slices
from tierlens.llm.wordhash import utf8_buffer, word_hashes

PASSAGE_WORDS = 64
WORD_BUCKETS = 32
HIDDEN = 24
TRAINING_DOCUMENTS = 4096
THRESHOLD = 0.3
UNLEARNT = 0.5
SEED = 5

# Byte classes: lower case, upper case, digits, blanks, line ends, bytes beyond
# ASCII, other control bytes, and every ASCII punctuation mark by itself.
_CLASS = np.full(256, 6, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[32, 9]], _CLASS[[10, 13]], _CLASS[128:] = 0, 1, 2, 3, 4, 5
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_MARKS] = 7 + np.arange(len(_MARKS))
CLASSES = 7 + len(_MARKS)
FEATURES = CLASSES + 4 + WORD_BUCKETS


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature vector per passage and the passage offsets of the texts.

    Features are shares of byte classes, word length, repeated words, words
    equal to their neighbour, passage length and shares of hashed words. A text
    without words has one passage of zeros.
    """
    data, offsets = utf8_buffer(texts)
    words, start, end, at = word_hashes(data, offsets, lower=True)
    n_words = np.diff(at)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(n_passages)))
    out = np.zeros((first[-1], FEATURES), dtype=np.float32)
    if not len(words):
        return out, first
    text_of = np.repeat(np.arange(len(texts)), n_words)
    passage = first[text_of] + (np.arange(len(words)) - at[text_of]) // PASSAGE_WORDS
    size = np.bincount(passage, minlength=len(out)).astype(np.float64)
    full = np.maximum(size, 1)

    begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
    from_byte = start[begins]
    to_byte = end[np.concatenate((begins[1:], [len(words)])) - 1]
    span = to_byte - from_byte
    cell = np.repeat(passage[begins] * CLASSES, span)
    place = np.arange(span.sum()) + np.repeat(from_byte - np.concatenate(([0], np.cumsum(span)[:-1])), span)
    shares = np.bincount(cell + _CLASS[data[place]], minlength=len(out) * CLASSES).reshape(-1, CLASSES)
    out[:, :CLASSES] = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)

    order = np.lexsort((words, passage))
    again = (words[order][1:] == words[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    beside = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    out[:, CLASSES] = np.bincount(passage, weights=end - start, minlength=len(out)) / full / 16
    out[:, CLASSES + 1] = np.bincount(passage[order][1:], weights=again, minlength=len(out)) / full
    out[:, CLASSES + 2] = np.bincount(passage[1:], weights=beside, minlength=len(out)) / full
    out[:, CLASSES + 3] = size / PASSAGE_WORDS
    bucket = (words >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    out[:, CLASSES + 4 :] = np.bincount(passage * WORD_BUCKETS + bucket, minlength=len(out) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS) / full[:, None]
    return out, first


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """score = sigmoid(c . sum_p a_p h_p + b) with h = tanh(W x + e) and
    a = softmax over a document's passages of w . (tanh(V h) * sigmoid(U h))."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {"W": draw(len(mean), HIDDEN), "e": np.zeros(HIDDEN), "V": draw(HIDDEN, HIDDEN), "U": draw(HIDDEN, HIDDEN), "w": draw(HIDDEN), "c": draw(HIDDEN), "b": np.zeros(1)}

    def _forward(self, x: np.ndarray, at: np.ndarray) -> dict:
        p = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["W"] + p["e"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        logit = (t * g) @ p["w"]
        sizes = np.diff(at)
        a = np.exp(logit - np.repeat(np.maximum.reduceat(logit, at[:-1]), sizes))
        a /= np.repeat(np.add.reduceat(a, at[:-1]), sizes)
        z = np.add.reduceat(a[:, None] * h, at[:-1], axis=0)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ p["c"] + p["b"]), "sizes": sizes}

    def score(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._forward(x, at)["score"]

    def gradients(self, x: np.ndarray, at: np.ndarray, labels: np.ndarray, decay: float = 1e-3) -> dict:
        """Gradients of the mean log loss plus half ``decay`` times the squared weights."""
        p, f = self.weights, self._forward(x, at)
        error = (f["score"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * p["c"], f["sizes"], axis=0)
        da = (dz * f["h"]).sum(axis=1)
        dlogit = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, at[:-1]), f["sizes"]))
        dtg = dlogit[:, None] * p["w"]
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        out = {"W": f["x"].T @ dh, "e": dh.sum(axis=0), "V": f["h"].T @ dt, "U": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ dlogit, "c": f["z"].T @ error, "b": error.sum(keepdims=True)}
        return {k: v + decay * p[k] for k, v in out.items()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches of documents; the same input gives the same model."""
        rng = np.random.default_rng(SEED)
        mean, square, step = {k: 0.0 for k in self.weights}, {k: 0.0 for k in self.weights}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                own = order[i : i + batch]
                at = np.concatenate(([0], np.cumsum([len(bags[j]) for j in own])))
                step += 1
                for k, d in self.gradients(np.concatenate([bags[j] for j in own]), at, labels[own]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * d
                    square[k] = 0.999 * square[k] + 0.001 * d * d
                    self.weights[k] -= rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, mean=self.mean, scale=self.scale, **self.weights)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, raw: bytes) -> "AttentionModel":
        stored = np.load(io.BytesIO(raw))
        model = cls(stored["mean"], stored["scale"])
        model.weights = {k: stored[k] for k in model.weights}
        return model


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        x, at = encode_passages(part.column("text"))
        bags = [x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(bags, pa.binary())], names=["doc_id", "label", "bag"])


def _train(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    bags = [np.frombuffer(b, dtype=np.float32).reshape(-1, FEATURES).astype(np.float64) for b in table.column("bag").to_pylist()]
    everything = np.concatenate(bags)
    model = AttentionModel(everything.mean(axis=0), everything.std(axis=0) + 1e-3)
    model.fit(bags, table.column("label").to_numpy().astype(np.float64))
    return pa.table({"model": pa.array([model.to_bytes()], pa.binary())})


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> bytes:
    """Fit the model on at most ``most`` labelled documents, drawn by a hash of their id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad; null is left out); other columns are ignored.
    Without any labelled document the model is empty and scores every text
    :data:`UNLEARNT`.
    """
    drawn = (
        labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    sample = ids_and_texts(docs).join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
    model = sample.mapInArrow(_bags, "doc_id long, label int, bag binary").groupBy().applyInArrow(_train, "model binary").first()
    return bytes(model["model"]) if model else b""


def _scorer(raw: bytes):
    """A function from texts to their scores."""
    if not raw:
        return lambda texts: np.full(len(texts), UNLEARNT)
    model = AttentionModel.from_bytes(raw)
    return lambda texts: model.score(*encode_passages(texts))


def _score(raw: bytes):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(raw)
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores(part.column("text")), pa.float64())], names=["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, model: bytes, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1) of every row.

    Only ``text`` enters the score; null counts as empty, and empty texts are
    scored like a passage without content. Texts of any length are read whole.
    Repeated rows are returned as often as they come; an empty table gives an
    empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_score(model), "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _pass(raw: bytes, threshold: float):
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(raw)
        for batch in batches:
            found = [scores(part.column("text")) for part in text_slices([batch])]
            if found:
                yield batch.filter(pa.array(np.concatenate(found) >= threshold))

    return keep


def drop_low_quality(docs: DataFrame, model: bytes, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns as they were."""
    return docs.mapInArrow(_pass(model, threshold), docs.schema)
