"""Changes between two full extracts of a table that records none itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.fingerprints import compare_groups


def extract_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two extracts, in any value or in how often they occur.

    Returns the key, ``change`` (inserted, deleted or changed), ``rows_before``,
    ``rows_after`` and the other columns, from the later extract if it has the key. The
    extracts have the same columns. Nulls equal each other; case and spaces count. Both
    extracts go through one aggregation by key, reduced before its shuffle.
    """
    found = compare_groups(before, after, key, before.columns, example="row").where("status <> 'unchanged'")
    change = F.when(F.col("status") == "added", "inserted").when(F.col("status") == "removed", "deleted") \
        .otherwise("changed")
    return found.select(key, change.alias("change"), "rows_before", "rows_after", "row.*")
