"""A small hand-made set of the four tables with the rows that make reports tricky.

Account 4 signs up and publishes exactly at the closing midnight, account 5 a
second later; account 2 has a repeated contract row; accounts 3 and 8 and the
literal and null 'Unknown' tiers, the hidden 'legacy' tier, a contract of a
missing account (99) and an account without contract (7) are all present.
"""

import datetime as dt

from pyspark.sql import types as T

from tierlens.sources.tables import Tables


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


ACCOUNTS = [
    (1, "2021-03-01 09:00:00", None),
    (2, "2022-11-05 10:00:00", None),
    (3, "2022-11-20 08:00:00", "2022-12-15 12:00:00"),
    (4, "2023-01-31 00:00:00", None),
    (5, "2023-01-31 00:00:01", None),
    (6, "2020-01-01 00:00:00", None),
    (7, "2022-12-01 00:00:00", None),
    (8, "2020-06-01 00:00:00", None),
]

CONTRACTS = [
    (1, "basic"),
    (2, "basic"),
    (2, "basic"),
    (3, "basic"),
    (3, "gold"),
    (4, None),
    (4, "Unknown"),
    (5, "free"),
    (6, "legacy"),
    (8, "silver"),
    (99, "bronze"),
]

GROUPS = [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 6), (70, 7), (80, 8), (90, 99)]

# (group_id, first_online_at, copies)
PUBLICATIONS = [
    (10, "2021-06-10 12:00:00", 1),
    (10, "2022-11-01 00:00:00", 1),
    (10, None, 1),
    (20, "2022-11-10 12:00:00", 1),
    (11, "2022-12-02 12:00:00", 9),
    (30, "2022-12-05 12:00:00", 1),
    (60, "2022-12-05 12:00:00", 2),
    (70, "2022-12-06 12:00:00", 1),
    (90, "2022-12-07 12:00:00", 1),
    (80, "2023-01-10 12:00:00", 1),
    (40, "2023-01-31 00:00:00", 1),
    (50, "2023-01-31 00:00:01", 1),
]


def fixture_tables(spark) -> Tables:
    acc = spark.createDataFrame(
        [(i, ts(c), ts(d)) for i, c, d in ACCOUNTS],
        T.StructType(
            [
                T.StructField("id", T.LongType(), False),
                T.StructField("created_at", T.TimestampNTZType()),
                T.StructField("deleted_at", T.TimestampNTZType()),
            ]
        ),
    )
    con = spark.createDataFrame(CONTRACTS, "account_id bigint, tier string")
    grp = spark.createDataFrame(GROUPS, "id bigint, account_id bigint")
    rows = []
    next_id = 1
    for g, t, copies in PUBLICATIONS:
        for _ in range(copies):
            rows.append((next_id, g, f"title {next_id}", ts("2019-01-01 00:00:00"), ts(t), ts("2023-02-01 00:00:00")))
            next_id += 1
    pub = spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("id", T.LongType(), False),
                T.StructField("group_id", T.LongType()),
                T.StructField("name", T.StringType()),
                T.StructField("created_at", T.TimestampNTZType()),
                T.StructField("first_online_at", T.TimestampNTZType()),
                T.StructField("updated_at", T.TimestampNTZType()),
            ]
        ),
    )
    return Tables.of(acc, con, grp, pub)
