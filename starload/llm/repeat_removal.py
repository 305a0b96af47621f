"""Remove the bytes of every passage that already stands earlier in the corpus.

A passage is any string of 100 bytes. Anchors (see ``anchors``) bring its copies
together without comparing all texts. Where the surroundings of an anchor are
equal too, every copy but the first is settled at once; that holds for the inside
of copied text. Only the edges, where copies begin to differ, need a closer look:
the surroundings of such anchors are joined into small texts, and a suffix array
of each finds the strings that occur more than once.

Documents are ordered by id. What one batch of documents repeats is settled within
the batch, so a passage that a third of all documents share sends one entry per
batch. Spans to remove travel by document, never as pairs of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starload.llm import anchors
from starload.llm.anchors import MATCH
from starload.llm.common import WorkTables, fresh, read_table, ship_package, text_chunks
from starload.llm.packing import (NAME, by_part, by_range, named_texts, pack_rows, pack_table,
                                  part_of, unpack)
from starload.llm.suffix_array import suffix_array

#: Bytes of text per group of documents, per range of anchors, and per suffix array.
PART_BYTES = 16_000_000
RANGE_BYTES = 32_000_000
ARRAY_BYTES = 400_000

SPAN = np.dtype([*NAME, ("start", "<i4"), ("end", "<i4")])
ENTRY = np.dtype([("owner", "<i4"), ("start", "<i4"), ("length", "u1"), ("gram", "<u4"),
                  ("around", "<u8"), ("before", "<u2"), ("after", "<u2")])
EDGE = np.dtype([*NAME, ("start", "<i4"), ("length", "u1"), ("gram", "<u4")])

ENTRY_SCHEMA = "range int, names binary, entries binary, spans binary"
LOCATED_SCHEMA = "part int, spans binary, edges binary"
CONTEXT_SCHEMA = "array int, edges binary, bytes binary"
SPAN_SCHEMA = "part int, spans binary"


def _merged(spans: np.ndarray) -> np.ndarray:
    """Spans of each document without overlaps, in order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["text_key"], spans["doc_id"]))]
    new = np.r_[True, (spans["doc_id"][1:] != spans["doc_id"][:-1])
                | (spans["text_key"][1:] != spans["text_key"][:-1])]
    # Each document on its own stretch of one long line, so that ends never cross over.
    line = (np.cumsum(new) - 1) * (int(spans["end"].max()) + 1)
    reach = np.maximum.accumulate(spans["end"] + line)
    begin = np.flatnonzero(np.r_[True, (spans["start"] + line)[1:] > reach[:-1]])
    out = spans[begin].copy()
    out["end"] = reach[np.r_[begin[1:], len(spans)] - 1] - line[begin]
    return out


def _spans(doc_id, text_key, start, end) -> np.ndarray:
    out = np.empty(len(doc_id), SPAN)
    out["doc_id"], out["text_key"], out["start"], out["end"] = doc_id, text_key, start, end
    return _merged(out)


def _find_entries(ranges: int):
    """The anchors of each batch of documents, each surroundings once."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            docs = sorted({d[:2]: d for d in named_texts(batch.column("doc_id"), batch.column("text"))
                           if len(d[2]) >= MATCH}.values())
            if not docs:
                continue
            names = np.array([d[:2] for d in docs], NAME)
            found = [anchors.find(d[2]) for d in docs]
            column = lambda name: np.concatenate([getattr(a, name) for a in found])
            entries = np.empty(sum(len(a.start) for a in found), ENTRY)
            entries["owner"] = np.repeat(np.arange(len(docs)), [len(a.start) for a in found])
            gram = column("gram")
            for name in ("start", "length", "around"):
                entries[name] = column(name)
            entries["gram"] = gram & np.uint64(0xFFFFFFFF)
            for name in ("before", "after"):
                side = column(name)
                entries[name] = np.where(side == 0, 0, side % np.uint64(65535) + np.uint64(1))
            _, first = np.unique(entries["around"], return_index=True)
            again = np.ones(len(entries), bool)
            again[first] = False
            owner = names[entries["owner"][again]]
            start = entries["start"][again]
            spans = _spans(owner["doc_id"], owner["text_key"], start,
                           start + entries["length"][again].astype(np.int32))
            entries, place = entries[first], ((gram[first] >> np.uint64(32)) % np.uint64(ranges))
            rows = []
            for r, mine, used, here in by_range(place, names, entries["owner"]):
                sent = entries[mine]
                sent["owner"] = here
                rows.append((r, used.tobytes(), sent.tobytes(), b""))
            rows[0] = (*rows[0][:3], spans.tobytes())
            yield pack_rows(ENTRY_SCHEMA, rows)

    return find


def _locate(parts: int):
    """Of equal surroundings the first stays; anchors with several kinds are edges."""
    def locate(group: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x, ENTRY) for x in group.column("entries").to_pylist()]
        entries = np.concatenate(packed)
        names = np.concatenate([np.frombuffer(x, NAME)[e["owner"]]
                                for x, e in zip(group.column("names").to_pylist(), packed)])
        order = np.lexsort((entries["start"], names["doc_id"], entries["around"]))
        entries, names = entries[order], names[order]
        new = np.r_[True, entries["around"][1:] != entries["around"][:-1]]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (names["doc_id"] != names["doc_id"][first]) | (entries["start"] != entries["start"][first])
        start = entries["start"][later]
        spans = np.concatenate([unpack(group, "spans", SPAN), _spans(
            names["doc_id"][later], names["text_key"][later], start,
            start + entries["length"][later].astype(np.int32))])
        entries, names = entries[new], names[new]
        shared = np.zeros(len(entries), bool)
        for side in ("before", "after"):
            key = entries["gram"].astype(np.int64) << 16 | entries[side]
            _, at, count = np.unique(key, return_inverse=True, return_counts=True)
            shared |= (count[at] > 1) & (entries[side] > 0)
        edges = np.empty(int(shared.sum()), EDGE)
        edges["doc_id"], edges["text_key"] = names["doc_id"][shared], names["text_key"][shared]
        for name in ("start", "length", "gram"):
            edges[name] = entries[name][shared]
        return pack_table(LOCATED_SCHEMA, list(by_part(parts, spans, edges)))

    return locate


def _cut_contexts(arrays: int):
    """The bytes around each edge, dealt to suffix arrays by anchor."""
    def cut(docs: pa.Table, located: pa.Table) -> pa.Table:
        edges = unpack(located, "edges", EDGE)
        edges = edges[np.argsort(edges["gram"] % arrays, kind="stable")]
        texts = {d[:2]: d[2] for d in named_texts(docs.column("doc_id"), docs.column("text"))}
        place = edges["gram"] % arrays
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(edges) else []
        rows = []
        for a, b in zip(starts, [*starts[1:], len(edges)]):
            mine = edges[a:b]
            rows.append((int(place[a]), mine.tobytes(), b"".join(
                texts[i, key][start:start + length]
                for i, key, start, length, _ in mine.tolist())))
        return pack_table(CONTEXT_SCHEMA, rows)

    return cut


def repeated_strings(contexts: list[bytes], position: np.ndarray) -> np.ndarray:
    """Where in the joined contexts a string of MATCH bytes starts that has an
    equal at a smaller position.

    ``position`` gives every byte of the joined contexts its place in the corpus
    order; two contexts may show the same place.
    """
    text = b"".join(contexts)
    lengths = np.array([len(c) for c in contexts])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    order = suffix_array(text)
    order = order[left[order] >= MATCH]
    if len(order) < 2:
        return order[:0]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), MATCH)
    same = np.concatenate([(windows[order[i:i + 20_000]][:len(order) - 1 - i]
                            == windows[order[i + 1:i + 20_001]]).all(1)
                           for i in range(0, len(order) - 1, 20_000)])
    starts = np.flatnonzero(np.r_[True, ~same])
    first = np.minimum.reduceat(position[order], starts)
    runs = np.diff(np.r_[starts, len(order)])
    return order[position[order] > np.repeat(first, runs)]


def _search(parts: int):
    """The spans that one suffix array finds."""
    def search(group: pa.Table) -> pa.Table:
        edges, text = unpack(group, "edges", EDGE), b"".join(group.column("bytes").to_pylist())
        lengths = edges["length"].astype(np.int64)
        ends = np.cumsum(lengths)
        contexts = [text[e - n:e] for n, e in zip(lengths.tolist(), ends.tolist())]
        _, rank = np.unique(edges["doc_id"], return_inverse=True)
        owner = np.repeat(np.arange(len(edges)), lengths)
        start = edges["start"][owner] + np.arange(len(text)) - (ends - lengths)[owner]
        found = repeated_strings(contexts, (rank[owner].astype(np.int64) << 32) + start)
        mine, begin = edges[owner[found]], start[found]
        spans = _spans(mine["doc_id"], mine["text_key"], begin, begin + MATCH)
        return pack_table(SPAN_SCHEMA, list(by_part(parts, spans)))

    return search


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that no earlier text holds.

    Each byte goes that is covered by a string of 100 bytes which also starts
    earlier: in a document with a smaller id, or further ahead in the same one.
    Strings are judged on the input, not on what is left, and never run from one
    document into another. ``n_removed`` and ``n_spans`` count the bytes and the
    unbroken runs of them. A null text is empty. Null ids come last; rows that
    repeat an id start at the same places, so none is earlier there.
    """
    ship_package(docs.sparkSession)
    work = WorkTables(docs.sparkSession, "repeats")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts, ranges = (max(1, math.ceil(size / b)) for b in (PART_BYTES, RANGE_BYTES))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    located = work.keep(rows.mapInArrow(_find_entries(ranges), ENTRY_SCHEMA).groupBy("range")
                        .applyInArrow(_locate(parts), LOCATED_SCHEMA), "located")
    edge_bytes = (located.agg(F.sum(F.octet_length("edges"))).first()[0] or 0) \
        // EDGE.itemsize * MATCH
    arrays = max(1, math.ceil(edge_bytes / ARRAY_BYTES))
    contexts = rows.withColumn("part", part_of("doc_id", parts)).groupBy("part") \
        .cogroup(located.select("part", "edges").groupBy("part")) \
        .applyInArrow(_cut_contexts(arrays), CONTEXT_SCHEMA)
    searched = work.keep(contexts.groupBy("array").applyInArrow(_search(parts), SPAN_SCHEMA),
                         "searched")

    part, kept, removed, runs = fresh(docs, "part", "kept", "n_removed", "n_spans")
    schema = T.StructType([*docs.schema, T.StructField(kept, T.BinaryType()),
                           T.StructField(removed, T.LongType()), T.StructField(runs, T.LongType())])

    def remove(documents: pa.Table, found: pa.Table) -> pa.Table:
        spans, of = _merged(unpack(found, "spans", SPAN)), {}
        for i, key, start, end in spans.tolist():
            of.setdefault((i, key), []).append((start, end))
        out = []
        for i, key, raw in named_texts(documents.column(doc_id), documents.column(text)):
            gone, at, pieces = of.get((i, key), ()), 0, []
            for start, end in gone:
                pieces.append(raw[at:start])
                at = end
            out.append((b"".join([*pieces, raw[at:]]), len(gone)))
            out[-1] += (len(raw) - len(out[-1][0]),)
        return documents.drop_columns([part]) \
            .append_column(kept, pa.array([o[0] for o in out], pa.binary())) \
            .append_column(removed, pa.array([o[2] for o in out], pa.int64())) \
            .append_column(runs, pa.array([o[1] for o in out], pa.int64()))

    spans = located.select("part", "spans").union(searched)
    return docs.withColumn(part, part_of(doc_id, parts)).groupBy(part).cogroup(spans.groupBy("part")) \
        .applyInArrow(remove, schema)


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without the passages that came before."""
    left = remove_repeats(read_table(spark, source, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256")).fillna(0, ["n_bytes"])
