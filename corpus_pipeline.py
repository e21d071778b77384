"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlens.llm import jobs
from tierlens.llm.exact_dedup import drop_exact_duplicates
from tierlens.llm.mixing import mixed_documents
from tierlens.llm.near_duplicates import drop_near_duplicates
from tierlens.llm.packing import pack_documents
from tierlens.llm.quality import drop_low_quality
from tierlens.llm.tables import read_corpus_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, jobs.quality_model(spark, docs, root))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take and repeat documents so that every source meets its target."""
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the mix into training sequences, token ids included."""
    return pack_documents(docs, jobs.tokenizer_path(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("source mix", mix_to_targets),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
