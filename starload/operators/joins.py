"""Equi-joins and dimension lookups.

Large-to-large joins are left to Catalyst, which plans a sort-merge join on
the key; adaptive execution splits skewed key partitions at run time. A side
is broadcast only when its size is bounded: either by the data model (a fixed
list such as the 60 product categories, or one row per calendar day), or by an
explicit row count checked just before the join (``sized_broadcast``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that is copied to every executor. Beyond
# it the join shuffles both sides on the key.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Estimated in-memory bytes per value, by type; text assumes short values.
_TYPE_BYTES = {"string": 48, "decimal": 16, "timestamp": 8, "timestamp_ntz": 8, "date": 4,
               "bigint": 8, "double": 8, "int": 4, "boolean": 1}


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough per-row size from the schema (plus a fixed row overhead)."""
    total = 16
    for f in df.schema.fields:
        name = f.dataType.simpleString().split("(")[0]
        total += _TYPE_BYTES.get(name, 64)
    return total


def sized_broadcast(df: DataFrame, max_rows: int | None = None,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it is provably small.

    The bound is ``max_rows`` if given, else ``max_bytes`` divided by the
    estimated row size. One small job counts at most bound + 1 rows of the
    (already projected) side; when the side is larger, the plain DataFrame
    is returned and the join shuffles.
    """
    bound = max_rows if max_rows is not None else max_bytes // estimated_row_bytes(df)
    if bound <= 0:
        return df
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def join_inner_keys(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                    right_keys: Sequence[str], clash_prefix: str = "right_") -> DataFrame:
    """Inner equi-join on two key lists, keeping both keys.

    Output columns: every left column, then every right column; a right
    column whose name clashes with a left one is prefixed ``right_``. Null
    keys never match; repeated keys on either side multiply.
    """
    if len(left_keys) != len(right_keys) or not left_keys:
        raise ValueError("key lists must be non-empty and of equal length")
    left_names = {c.lower() for c in left.columns}
    renamed = right.select(*[
        F.col(f"`{c}`").alias(clash_prefix + c if c.lower() in left_names else c)
        for c in right.columns])
    rename = {c: (clash_prefix + c if c.lower() in left_names else c) for c in right.columns}
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[f"`{lk}`"] == renamed[f"`{rename[rk]}`"]
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner")


def join_using(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
               how: str = "inner") -> DataFrame:
    """Equi-join keeping one copy of each key column (keys first)."""
    return left.join(right, [keys] if isinstance(keys, str) else list(keys), how)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_broadcast_rows: int | None = None,
                   dim_key: str | None = None) -> DataFrame:
    """Look up a dimension by key for every fact row.

    ``how='left'`` keeps fact rows without a match (dimension columns null);
    repeated dimension rows multiply. The dimension is broadcast when its
    checked row count allows, so the fact is never shuffled for it; otherwise
    both sides shuffle on the key and skewed keys are split adaptively.
    """
    dim_key = dim_key or key
    d = sized_broadcast(dim, max_broadcast_rows)
    if dim_key == key:
        return fact.join(d, key, how)
    return fact.join(d, fact[key] == d[dim_key], how).drop(d[dim_key])
