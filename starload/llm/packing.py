"""Packed rows: many small records of a batch of documents as one binary value.

Operators that send several numbers per word or anchor pack them with NumPy, so
a shuffle moves a few bytes per record and no rows of objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, functions as F

#: Stands for a null document id, which comes after all others.
NO_ID = np.iinfo(np.int64).max
#: A document is named by its id and a hash of its text, so rows may repeat an id.
NAME = [("doc_id", "<i8"), ("text_key", "<u8")]


def pack_rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of one int column and any number of binary columns."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(columns[0]), pa.int32()),
         *[pa.array(list(c), pa.binary()) for c in columns[1:]]], names=names)


def pack_table(schema: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_batches([pack_rows(schema, rows)])


def unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    """All records of a binary column, nulls left out."""
    return np.frombuffer(b"".join(x for x in table.column(column).to_pylist() if x), kind)


def by_part(parts: int, *arrays: np.ndarray) -> Iterator[tuple]:
    """One row per group of documents with its share of each array."""
    places = [a["doc_id"] % parts for a in arrays]
    for part in np.unique(np.concatenate(places)).tolist():
        yield (part, *[a[place == part].tobytes() for a, place in zip(arrays, places)])


def by_range(place: np.ndarray, names: np.ndarray, owner: np.ndarray
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(range, which records, names used there, each record's place in them).

    Only names that a range uses go there, so what a batch sends grows with its
    records and not with the number of ranges. ``owner`` says whose each record is.
    """
    order = np.argsort(place, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(place[order]) != 0, True]) if len(place) else []
    for low, high in zip(edges, edges[1:]):
        mine = order[low:high]
        used, here = np.unique(owner[mine], return_inverse=True)
        yield int(place[mine[0]]), mine, names[used], here.astype("<i4")


def part_of(doc_id: str, parts: int) -> Column:
    """The group of documents that ``by_part`` sends an id to."""
    return F.pmod(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))),
                  F.lit(parts)).cast("int")


def named_texts(doc_ids, texts) -> list[tuple[int, int, bytes]]:
    """(id, hash, UTF-8 bytes) of each text."""
    raw = [(t.as_py() or "").encode() for t in texts]
    ids = [NO_ID if i is None else i for i in doc_ids.to_pylist()]
    return [(i, xxhash.xxh3_64_intdigest(b), b) for i, b in zip(ids, raw)]
