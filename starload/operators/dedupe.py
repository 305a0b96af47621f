"""Latest-version and exact-copy reduction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str = "updated_at"
                   ) -> DataFrame:
    """One row per non-null key: the row with the greatest ``version``.

    Rows equal in key and version are copies, so which one wins does not
    matter. The ``row_number() = 1`` filter lets Spark keep only each key's
    best row per partition before the shuffle, so a key with many versions
    costs no more than one row on the wire.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return (kept.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))
