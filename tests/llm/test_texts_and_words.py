"""Text scores, fill-in-the-middle examples and spelling variants against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlens.llm.context_tree import score_texts
from tierlens.llm.fill_middle import RankIndex, draws, example_digest, fill_in_middle, restored_text
from tierlens.llm.spelling import count_words, slipped, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# the second column name is also used inside the operators
SCHEMA = "doc_id long, text string, n long, output string"


def texts():
    rng = random.Random(4)
    words = ["Tree", "tree", "weights", "weight", "é", "日本", "🙂", "of", "bytes", "\t"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    return [None, "", " \n", "a", "é", "<P>", "x <M> y", "<S", "P><", "<" * 9, "日" * 3000 + "b" * 3000, *made, made[0]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts(), 5)) + [(5, None), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 3, "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def weighted_tree(train, depth):
    """Context-tree weighting by its definition: counts of zeros and ones after each context and known bits."""
    counts = Counter()
    steps = lambda text: [(b"\xff" * depth + text + b"\xff")[i : i + depth + 1] for i in range(len(text) + 1)]
    bits = lambda run: [(f"{run[-1]:08b}"[:k], int(f"{run[-1]:08b}"[k])) for k in range(8)]
    for run in (r for t in train for r in steps(t)):
        for (known, bit), d in product(bits(run), range(depth + 1)):
            counts[run[depth - d : depth], known, bit] += 1
    below = {}
    for context, known, _ in counts:
        below.setdefault((context[1:], known), set()).add(context) if context else None
    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    own = lambda context, known: estimate(counts[context, known, 0], counts[context, known, 1])

    def total(context, known):
        if len(context) == depth:
            return own(context, known)
        return np.logaddexp(own(context, known), sum(total(c, known) for c in sorted(below.get((context, known), ())))) - math.log(2)

    def one(run, known):
        mixed, rest, last = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            context = run[depth - d : depth]
            a, b = counts[context, known, 0], counts[context, known, 1]
            if a + b == 0:
                break
            share = 1.0 if d == depth else math.exp(own(context, known) - total(context, known)) / 2
            last = (b + 0.5) / (a + b + 1)
            mixed, rest = mixed + rest * share * last, rest * (1 - share)
        return mixed + rest * last

    return lambda text: sum(math.log10(one(run, known) if bit else 1 - one(run, known)) for run in steps(text) for known, bit in bits(run))


def test_scores_equal_the_definition(spark, docs, no_docs):
    some = docs.where("doc_id < 15 or doc_id > 40 or doc_id is null")
    got = score_texts(some, F.col("doc_id") % 3 != 0, depth=2).collect()
    kept = [(r["doc_id"], r["text"] or "") for r in some.where("doc_id is not null").collect()]
    train = [t for i, t in kept if i % 3]
    score = weighted_tree([t.encode() for t in train], 2)
    tokens = lambda t: [w.encode().lower() for w in WORD.findall(t)] + [None]
    known = Counter(w for t in train for w in tokens(t))
    size = sum(known.values())
    text = dict(kept)
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in kept)
    for r in got:
        own = text[r["doc_id"]]
        assert r["score"] == pytest.approx(score(own.encode()), rel=1e-9)
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w] + 1) / (size + len(known) + 1)) for w in tokens(own)), rel=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens(own)), sum(known[w] > 0 for w in tokens(own)), size)
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_nothing_learnt_means_even_odds(docs):
    got = score_texts(docs.where("doc_id < 10"), F.lit(None).cast("boolean")).collect()
    assert all(r["bits_per_byte"] == pytest.approx(8) and r["base_score"] == 0 for r in got)


def test_rank_index_finds_every_code_point():
    rng = random.Random(2)
    text = "".join(rng.choice("aé日🙂") * rng.randint(1, 900) for _ in range(300))
    starts = np.cumsum([0] + [len(c.encode()) for c in text])
    index = RankIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    assert index.count == len(text) and 1 < len(index.first) < len(text) / 20
    assert (index.offsets(np.arange(len(text) + 1)) == starts).all()
    assert (index.ranks(starts) == np.arange(len(text) + 1)).all()
    assert RankIndex(np.zeros(0, dtype=np.uint8)).offsets(np.array([0])).tolist() == [0]


def test_fill_in_middle(docs, rows, no_docs):
    examples = fill_in_middle(docs, plain_percent=10)
    got = {r["doc_id"]: r for r in examples.collect()}
    assert examples.count() == len(rows) - 1
    for i, text in rows[:-1]:
        text, r = text or "", got[i]
        a, b = sorted(h % (len(text) + 1) for h in draws(i)[:2])
        plain = text == "" or any(m in text for m in ("<P>", "<S>", "<M>")) or draws(i)[2] % 100 >= 90
        before, middle, after = text[:a], text[a:b], text[b:]
        form = "plain" if plain else "spm" if draws(i)[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{before}<S>{after}<M>{middle}", "spm": f"<S>{after}<P>{before}<M>{middle}"}[form]
        assert (r["n"], r["form"], r["output"]) == (len(text), form, want)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if plain else (a, b - a))
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    restored = {r["doc_id"]: r["text"] for r in examples.select("doc_id", restored_text(F.col("form"), F.col("output")).alias("text")).collect()}
    assert restored == {i: t or "" for i, t in rows[:-1]}
    checks = {r["doc_id"]: r["restored_sha256"] for r in example_digest(examples).collect()}
    assert checks == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in restored.items()}
    assert fill_in_middle(no_docs).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark, no_docs):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice([5, 6, 30, 160, 900]) for _ in range(300)}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    form = {}
    for w, n in words.items():
        others = sorted((-m, o) for o, m in words.items() if near(w, o))
        form[w] = (others[0][1] if others and -others[0][0] >= 5 * n else None, len(others))
    assert len(got) == len(words) and sum(f is not None for f, _ in form.values()) > 50
    for r in got:
        root = r["word"]
        while form[root][0]:
            root = form[root][0]
        assert tuple(r) == (r["word"], form[r["word"]][0], root, words[r["word"]], form[r["word"]][1], words.get(form[r["word"]][0]))
    assert spelling_variants(count_words(no_docs)).count() == 0


def test_words_are_counted_with_their_slips(spark, docs):
    made = [(i, "Letters, LETTERS ÉTUDES-études two short" + " unusually" * (i == 3) + " longwords" * 6) for i in range(400)] + [(900, None), (901, "")]
    want = Counter()
    for i, text in made:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()):
            want[slipped(i, run)] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert {r["word"]: r["n"] for r in count_words(spark.createDataFrame(made, "doc_id long, text string")).collect()} == want
    assert len(want) > 4 and {"études", "Études"} <= set(want)  # the É of a word in capitals stays
