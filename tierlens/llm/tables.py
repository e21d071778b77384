"""Shared pieces of the corpus operators: bounded text batches, written tables, ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.session import fresh_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 14


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``, a path any Spark file system may serve."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id."""
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each id in the only column of ``ids``, all columns."""
    ids = ids.toDF("_wanted_id")
    return docs.join(ids, docs["doc_id"] == ids["_wanted_id"], "left_semi").dropDuplicates(["doc_id"])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row.

    Nulls in ``column`` become empty texts.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        if batch.column(at).null_count:
            batch = batch.set_column(at, column, batch.column(at).fill_null(""))
        size = pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False)
        total = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        i = 0
        while i < len(size):
            j = int(np.searchsorted(total, total[i] + limit, side="right")) - 1
            j = min(max(j, i + 1), i + SLICE_ROWS, len(size))
            yield batch.slice(i, j - i)
            i = j
