"""Current versions of repeated publication rows.

A publication id can be stored several times: exact copies, and later
versions with a greater ``updated_at``. Rows equal in ``id`` and
``updated_at`` are identical, so the row with the greatest ``updated_at`` is
the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUBLICATION_COLUMNS = ("id", "group_id", "name", "created_at", "first_online_at", "updated_at")


def latest_versions(publications: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the stored row with the greatest ``version``, unchanged.

    Uses ``max`` over a struct led by the version column instead of a window.
    Few keys repeat, so nothing is combined before the shuffle.
    Applying it to its own output changes nothing.
    """
    cols = [c for c in publications.columns if c != key]
    ordered = [version] + [c for c in cols if c != version]
    # dealt out by key first, so the rows are sorted once, not before and after the shuffle
    latest = publications.repartition(key).groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*publications.columns)
