"""Renaming, casting and column selection.

``apply_mapping`` is the one place where a source column becomes a target
column: rename plus cast in a single ``select``, in mapping order, dropping
everything unmapped. Catalyst folds it into the scan projection, so only
mapped columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Mapping4 = tuple[str, str, str, str]   # (source, source type, target, target type)
Mapping3 = tuple[str, str, str]        # (source, target, target type)


def _normalise(mappings: Iterable[Sequence[str]]) -> list[Mapping3]:
    out = []
    for m in mappings:
        if len(m) == 4:
            src, _src_type, dst, dst_type = m   # the real source type is used
        elif len(m) == 3:
            src, dst, dst_type = m
        else:
            raise ValueError(f"mapping needs 3 or 4 fields: {m!r}")
        out.append((src, dst, dst_type))
    return out


def apply_mapping(df: DataFrame, mappings: Iterable[Sequence[str]],
                  lenient: bool = False) -> DataFrame:
    """Rename and cast: output columns follow mapping order; unmapped columns
    are dropped. Source names resolve case-insensitively; an absent source is
    an error. A value that cannot be cast raises, or becomes null when
    ``lenient`` is set."""
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for src, dst, dst_type in _normalise(mappings):
        if src.lower() not in present:
            raise ValueError(f"mapping source column {src!r} is not in {df.columns}")
        c = F.col(f"`{present[src.lower()]}`")
        c = c.try_cast(dst_type) if lenient else c.cast(dst_type)
        cols.append(c.alias(dst))
    return df.select(*cols)


def select_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns in list order, silently skipping absent names."""
    present = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{present[n.lower()]}`") for n in names if n.lower() in present])


def add_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append derived columns, keeping every existing one."""
    return df.withColumns(dict(columns))


def align_to(df: DataFrame, names: Sequence[str], types: Mapping[str, str] | None = None
             ) -> DataFrame:
    """Reorder to ``names``; names absent from ``df`` become typed NULLs.

    Used before a positional insert, so every target column is filled by name.
    """
    present = {c.lower(): c for c in df.columns}
    types = types or {}
    cols = []
    for n in names:
        if n.lower() in present:
            c = F.col(f"`{present[n.lower()]}`")
            cols.append((c.cast(types[n]) if n in types else c).alias(n))
        else:
            cols.append(F.lit(None).cast(types.get(n, "string")).alias(n))
    return df.select(*cols)
