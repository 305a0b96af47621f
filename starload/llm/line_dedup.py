"""Drop lines that several documents share, by probing sharded line arrays.

Documents are dealt into chunks. Each chunk sends its distinct line hashes to
shards, once per line however often the chunk repeats it, so a line that a
third of all documents hold costs one entry per chunk. A shard numbers its
distinct hashes with a minimal perfect hash that indexes three plain arrays:
fingerprint, number of documents, and smallest document. The chunks' lines are
looked up there, and what they learn goes back to the chunk's documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starload.llm import perfect_hash
from starload.llm.common import WorkTables, fresh, read_table, ship_package

MIN_CODE_POINTS = 10
#: Bytes of text per chunk and per shard on average.
CHUNK_BYTES = 16_000_000
SHARD_BYTES = 64_000_000
#: Stands for a null document id, which counts as one document after all others.
NO_ID = np.iinfo(np.int64).max

REQUEST_SCHEMA = "chunk int, shard int, hashes binary, owners binary, documents binary"
INDEX_SCHEMA = ("shard int, levels array<binary>, fingerprints binary, documents binary, "
                "owners binary")
ANSWER_SCHEMA = "chunk int, hashes binary, owners binary"


def line_hashes(text: str | None, min_code_points: int = MIN_CODE_POINTS
                ) -> tuple[list[bytes], list[int]]:
    """The lines of a text and the hash of each one's key, 0 for short keys.

    A key is the line without ASCII white space at its ends, A-Z in lower case.
    """
    lines = (text or "").encode().split(b"\n")
    digest, out = xxhash.xxh3_64_intdigest, []
    for line in lines:
        key = line.strip().lower()
        size = len(key)
        if size < min_code_points or (size < 4 * min_code_points
                                      and len(key.decode()) < min_code_points):
            out.append(0)
        else:
            out.append(digest(key) or 1)
    return lines, out


def _first_and_count(hashes: np.ndarray, owners: np.ndarray, documents: np.ndarray):
    """Each distinct hash with its smallest owner and its number of documents."""
    order = np.argsort(hashes, kind="stable")
    hashes, owners, documents = hashes[order], owners[order], documents[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else \
        np.zeros(0, np.int64)
    if not len(starts):
        return hashes, owners, documents
    return (hashes[starts], np.minimum.reduceat(owners, starts),
            np.add.reduceat(documents, starts))


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([NO_ID if i is None else i for i in column.to_pylist()], np.int64)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_code_points: int = MIN_CODE_POINTS) -> DataFrame:
    """``docs`` without lines that a document with a smaller id also holds.

    Adds ``n_lines`` (before dropping) and ``n_dropped``. A null or empty text
    is one empty line and comes back empty. Lines whose key has fewer than
    ``min_code_points`` always stay. Rows that repeat an id are one document:
    what only they share stays. ``doc_id`` holds whole numbers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "line-dedup")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, shards = (max(1, math.ceil(size / b)) for b in (CHUNK_BYTES, SHARD_BYTES))
    chunk, lines_name, dropped_name = fresh(docs, "chunk", "n_lines", "n_dropped")
    chunk_of = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(chunks)).cast("int")

    def distinct_lines(group: pa.Table) -> pa.Table:
        owners = _ids(group.column("doc_id"))
        hashes, holders = [], []
        for owner, text_ in zip(owners.tolist(), group.column("text")):
            found = set(line_hashes(text_.as_py(), min_code_points)[1]) - {0}
            hashes.extend(found)
            holders.extend([owner] * len(found))
        hashes, holders = np.array(hashes, np.uint64), np.array(holders, np.int64)
        if len(np.unique(owners)) < len(owners):
            pairs = np.unique(np.rec.fromarrays([hashes, holders]))
            hashes, holders = pairs["f0"].copy(), pairs["f1"].copy()
        hashes, holders, documents = _first_and_count(hashes, holders,
                                                      np.ones(len(hashes), np.int64))
        shard = (hashes % np.uint64(shards)).astype(np.int64)
        rows = [(int(group.column("chunk")[0].as_py()), s, hashes[shard == s].tobytes(),
                 holders[shard == s].tobytes(), documents[shard == s].astype(np.int32).tobytes())
                for s in np.unique(shard).tolist()]
        return _table(rows, REQUEST_SCHEMA)

    requests = work.keep(
        docs.select(chunk_of.alias("chunk"), F.col(doc_id).cast("long").alias("doc_id"),
                    F.col(text).alias("text"))
        .groupBy("chunk").applyInArrow(distinct_lines, REQUEST_SCHEMA), "requests")
    index = work.keep(requests.groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA), "index")
    answers = work.keep(requests.groupBy("shard").cogroup(index.groupBy("shard"))
                        .applyInArrow(_probe_shard, ANSWER_SCHEMA), "answers")
    work.drop("requests", "index")

    schema = T.StructType([*docs.schema, T.StructField(lines_name, T.IntegerType()),
                           T.StructField(dropped_name, T.IntegerType())])
    text_at = docs.columns.index(text)

    def keep_first(documents: pa.Table, learned: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(learned.column("hashes").to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(learned.column("owners").to_pylist()), np.int64)
        owner_of = dict(zip(hashes.tolist(), owners.tolist()))
        texts, totals, dropped = [], [], []
        for owner, text_ in zip(_ids(documents.column(doc_id)).tolist(), documents.column(text)):
            lines, found = line_hashes(text_.as_py(), min_code_points)
            kept = [line for line, h in zip(lines, found) if owner_of.get(h, owner) == owner]
            texts.append(b"\n".join(kept).decode())
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        out = documents.drop_columns([chunk])
        out = out.set_column(text_at, text, pa.array(texts, pa.string()))
        return out.append_column(lines_name, pa.array(totals, pa.int32())) \
            .append_column(dropped_name, pa.array(dropped, pa.int32()))

    return docs.withColumn(chunk, chunk_of).groupBy(chunk) \
        .cogroup(answers.groupBy("chunk")).applyInArrow(keep_first, schema)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table with the types of a Spark schema text."""
    kinds = {"int": pa.int32(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    fields = [field.split(" ", 1) for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.table({name: pa.array(list(values), kinds[kind])
                     for (name, kind), values in zip(fields, columns)})


def _build_shard(group: pa.Table) -> pa.Table:
    """One shard's perfect hash and the arrays it indexes."""
    joined = {c: b"".join(group.column(c).to_pylist()) for c in ("hashes", "owners", "documents")}
    hashes, owners, documents = _first_and_count(
        np.frombuffer(joined["hashes"], np.uint64), np.frombuffer(joined["owners"], np.int64),
        np.frombuffer(joined["documents"], np.int32).astype(np.int64))
    levels = perfect_hash.build(hashes)
    place = np.argsort(perfect_hash.number(levels, hashes))
    prints = perfect_hash.mix(hashes, -1)[place].astype(np.uint32)
    counts = np.minimum(documents[place], 255).astype(np.uint8)
    return _table([(group.column("shard")[0].as_py(), levels, prints.tobytes(),
                    counts.tobytes(), owners[place].tobytes())], INDEX_SCHEMA)


def _probe_shard(requests: pa.Table, index: pa.Table) -> pa.Table:
    """For each chunk its lines that several documents hold, and their owners."""
    if not index.num_rows:
        return _table([], ANSWER_SCHEMA)
    shard = index.to_pylist()[0]
    prints = np.frombuffer(shard["fingerprints"], np.uint32)
    counts = np.frombuffer(shard["documents"], np.uint8)
    owners = np.frombuffer(shard["owners"], np.int64)
    rows = []
    for chunk, packed in zip(requests.column("chunk").to_pylist(),
                             requests.column("hashes").to_pylist()):
        hashes = np.frombuffer(packed, np.uint64)
        at = perfect_hash.number(shard["levels"], hashes)
        shared = (at >= 0) & (prints[at] == perfect_hash.mix(hashes, -1).astype(np.uint32)) \
            & (counts[at] > 1)
        if shared.any():
            rows.append((chunk, hashes[shared].tobytes(), owners[at[shared]].tobytes()))
    return _table(rows, ANSWER_SCHEMA)


def dedup_lines(spark: SparkSession, source: str) -> DataFrame:
    """Line counts of every document and a digest of what stays of its text."""
    kept = drop_shared_lines(read_table(spark, source, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"),
                       F.col("n_dropped").cast("long").alias("n_dropped"),
                       F.sha2("text", 256).alias("kept_sha256"))
