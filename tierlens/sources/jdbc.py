"""Reading from the operational database over JDBC.

The caller supplies the URL, login and driver class; nothing is built in. A
query runs on the database and arrives with the result's column names. Whole
tables can be read in parallel slices of a numeric column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierlens.sources.tables import conform


def jdbc_reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def jdbc_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` on the database; one partition, columns named as in the result."""
    return jdbc_reader(spark, url, properties).option("query", query).load()


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Read a whole table, optionally in ``partitions`` slices of ``partition_column``.

    ``declared`` names one of the four source tables to check and select its
    declared columns.
    """
    reader = jdbc_reader(spark, url, properties).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    return conform(df, declared) if declared else df
