"""Ready-to-run corpus jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder that holds the tables ``documents``, ``labels`` and
``embeddings`` as Parquet. Every job runs over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm import context_tree, exact_dedup, fill_middle, language, mixing, near_duplicates, packing, quality, repeated_passages, secrets, sharding, spelling, vector_search
from tierlens.llm.tables import read_corpus_table

TOKENIZER_FILE = "word_bpe_49k.json"


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, from a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def mark_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays for its text and its number of copies."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of shingles and its group of near duplicates."""
    return near_duplicates.near_duplicate_components(read_corpus_table(spark, root, "documents"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from every document, next to its source's target."""
    return mixing.mix_by_source(read_corpus_table(spark, root, "documents")).drop("copies")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read_corpus_table(spark, root, "documents"), tokenizer_path())


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> bytes:
    """The quality model, learnt from four of five folds of the labelled ``docs``."""
    labels = read_corpus_table(spark, root, "labels").where(fold_of(F.col("doc_id"), 5) != 0)
    return quality.train_quality_model(docs, labels)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out from learning."""
    docs = read_corpus_table(spark, root, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, root))
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold in four is held out from learning."""
    docs = read_corpus_table(spark, root, "documents")
    profiles = language.learn_profiles(docs.where(fold_of(F.col("doc_id"), 4) != 2))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, and how many an earlier document already holds."""
    return repeated_passages.passage_digest(read_corpus_table(spark, root, "documents"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(read_corpus_table(spark, root, "documents"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all other vectors."""
    return vector_search.nearest_vectors(read_corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, all columns, with its slot and its shard, of 64."""
    return sharding.place_rows(read_corpus_table(spark, root, "documents"), F.col("doc_id"), [f"shard-{i:02d}" for i in range(64)])


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document's text; one fold in seven is held out from learning."""
    docs = read_corpus_table(spark, root, "documents")
    scored = context_tree.score_texts(docs, fold_of(F.col("doc_id"), 7) != 2)
    return scored.withColumn("held_out", fold_of(F.col("doc_id"), 7) == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents, each with the common word it is a variant of."""
    return spelling.spelling_variants(spelling.count_words(read_corpus_table(spark, root, "documents")))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by checksums."""
    return fill_middle.example_digest(fill_middle.fill_in_middle(read_corpus_table(spark, root, "documents")))
