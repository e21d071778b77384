"""Writing results: ordered CSV reports and Parquet tables.

Reports are small (one row per label, or per month and label), so a CSV is
sorted and written by a single task as one file with
one header line. Large results go to Parquet with one task per partition.

``mode`` is Spark's save mode; the default never touches existing output.
Pass ``"overwrite"`` to replace output at a path you own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, order: Sequence[Column | str] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` as one CSV file under folder ``path``: header, no index, null as empty."""
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` with the given types."""
    return (
        spark.read.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .schema(schema)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
