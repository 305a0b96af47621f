"""User functions as computed columns.

A caller's Python function of one to three columns becomes a column with a
declared return type. Vectorised (pandas) functions are preferred: they
receive Arrow batches instead of one row at a time. Built-in expressions
remain the fast path; the jobs in this package use them wherever possible.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def computed_column(fn: Callable, return_type: DataType | str, *columns: str | Column,
                    vectorized: bool = True) -> Column:
    """A column computed by ``fn`` over one to three input columns.

    With ``vectorized`` (the default) ``fn`` takes and returns pandas Series;
    otherwise it takes and returns plain values, one row at a time. ``fn`` is
    shipped to the Python workers; a function defined inside another
    function travels by value, one defined at module level needs its module
    importable on the executors.
    """
    if not 1 <= len(columns) <= 3:
        raise ValueError("a computed column takes one to three input columns")
    wrapped = F.pandas_udf(fn, return_type) if vectorized else F.udf(fn, return_type)
    return wrapped(*columns)


def add_udf_columns(df: DataFrame, specs: Sequence[tuple[str, Callable, DataType | str,
                                                         Sequence[str], bool]]) -> DataFrame:
    """Append one column per (name, fn, return type, input columns, vectorized)."""
    return df.withColumns({name: computed_column(fn, rtype, *cols, vectorized=vec)
                           for name, fn, rtype, cols, vec in specs})
