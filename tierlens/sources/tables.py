"""The four operational tables, read with declared schemas.

Required columns are checked against the stored schema before any data is
read: a missing column, or one stored with another type, fails with a message
naming table and column. Extra stored columns are ignored, and values are
never altered, so nulls, repeated rows and dangling keys reach the operators
as they are. Only the columns a plan uses are read, because Catalyst prunes
the projection down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
TEXT = T.StringType()

# table -> (required columns, optional columns), each as (name, type)
TABLE_COLUMNS: dict[str, tuple[tuple[tuple[str, T.DataType], ...], tuple[tuple[str, T.DataType], ...]]] = {
    "accounts": ((("id", ID), ("created_at", TS), ("deleted_at", TS)), ()),
    "contracts": ((("account_id", ID), ("tier", TEXT)), ()),
    "publication_groups": ((("id", ID), ("account_id", ID)), ()),
    "publications": (
        (("group_id", ID), ("first_online_at", TS)),
        (("id", ID), ("name", TEXT), ("created_at", TS), ("updated_at", TS)),
    ),
}

TABLE_NAMES = tuple(TABLE_COLUMNS)


class SchemaError(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def declared_schema(table: str) -> T.StructType:
    required, optional = TABLE_COLUMNS[table]
    return T.StructType([T.StructField(n, t, True) for n, t in required + optional])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and select its columns."""
    required, optional = TABLE_COLUMNS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in required:
        if name not in stored:
            raise SchemaError(f"table {table}: required column {name} is missing")
        if stored[name] != dtype:
            raise SchemaError(
                f"table {table}: column {name} is {stored[name].simpleString()}, "
                f"expected {dtype.simpleString()}"
            )
    cols = [F.col(n) for n, _ in required]
    for name, dtype in optional:
        if name in stored:
            if stored[name] != dtype:
                raise SchemaError(
                    f"table {table}: column {name} is {stored[name].simpleString()}, "
                    f"expected {dtype.simpleString()}"
                )
            cols.append(F.col(name))
    return df.select(*cols)


@dataclass(frozen=True)
class Tables:
    """The four source tables as lazy DataFrames."""

    accounts: DataFrame
    contracts: DataFrame
    groups: DataFrame
    publications: DataFrame

    @classmethod
    def of(cls, accounts: DataFrame, contracts: DataFrame, groups: DataFrame, publications: DataFrame) -> "Tables":
        return cls(
            conform(accounts, "accounts"),
            conform(contracts, "contracts"),
            conform(groups, "publication_groups"),
            conform(publications, "publications"),
        )

    def items(self):
        return (
            ("accounts", self.accounts),
            ("contracts", self.contracts),
            ("publication_groups", self.groups),
            ("publications", self.publications),
        )


def table_path(spark: SparkSession, root: str, table: str) -> str:
    """Location of ``table`` under ``root``: ``<root>/<table>.parquet`` or ``<root>/<table>``.

    Asks the file system that Spark reads ``root`` with.
    """
    candidate = f"{root.rstrip('/')}/{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(candidate)
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return candidate if there else f"{root.rstrip('/')}/{table}"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(spark, root, table)), table)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Read the four tables stored as Parquet under ``root``."""
    return Tables(*(read_table(spark, root, t) for t in TABLE_NAMES))


def table_scan(tables: Tables) -> DataFrame:
    """One row per table: ``table_name`` and its number of rows, copies included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
