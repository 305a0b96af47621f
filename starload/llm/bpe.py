"""Byte-level BPE encoding and decoding, as DuckDB queries inside Spark's tasks.

Each task cuts its texts into words with the vocabulary's split pattern. Words
it hasn't met yet go to a recursive DuckDB query: one row per token position,
joined to the merge table, contracts every word's leftmost pair of minimum rank
until no pair merges. Decoding is an ordered aggregation over (text, position)
rows joined to the vocabulary. Only the vocabulary is broadcast; its size does
not depend on the data.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starload.llm.common import fresh, read_table, release_memory, ship_package, text_chunks

#: How a text is split into words before merging (the usual pattern of byte-level vocabularies).
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Merge steps per query; words that need more go on in the next one, so that the
#: steps of a very long word never pile up in memory.
STEPS = 64
#: Bytes of new words per query.
QUERY_BYTES = 1_000_000
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

MERGE_WORDS_SQL = f"""
WITH RECURSIVE state(step, word, pos, token) AS (
    SELECT 0, word, pos, token FROM start
    UNION ALL
    SELECT * FROM (
        WITH pairs AS (
            SELECT word, pos, token, row_number() OVER o AS n, lead(token) OVER o AS next_token,
                   lead(word) OVER o AS next_word, lead(pos) OVER o AS next_pos
            FROM state WINDOW o AS (ORDER BY pos)),
        hits AS (
            SELECT word, pos, next_pos, n, merged
            FROM pairs JOIN merges ON token = first AND next_token = second
            WHERE word = next_word),
        best AS (SELECT word, min(merged) AS merged FROM hits GROUP BY word),
        chosen AS (
            SELECT hits.*, n - row_number() OVER (ORDER BY n) AS run
            FROM hits JOIN best USING (word, merged)),
        contracted AS (
            SELECT pos, next_pos, merged FROM chosen
            QUALIFY row_number() OVER (PARTITION BY run ORDER BY n) % 2 = 1)
        SELECT s.step + 1, s.word, s.pos, coalesce(c.merged, s.token)
        FROM state s JOIN best b ON s.word = b.word LEFT JOIN contracted c ON s.pos = c.pos
        WHERE s.step < {STEPS} AND s.pos NOT IN (SELECT next_pos FROM contracted)))
SELECT step, word, pos, token
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY pos
"""

DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS decoded
FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a vocabulary file: base64 bytes and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """A worker's DuckDB tables of one vocabulary, and the words it has encoded."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        # White space as Unicode defines it, whatever the library's \s is.
        self.words = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}")
                                   .replace(r"\S", r"\P{White_Space}")
                                   .replace(r"\s", r"\p{White_Space}")).findall
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[token[:i]], ranks[token[i:]], rank)
                  for token, rank in ranks.items() for i in range(1, len(token))
                  if token[:i] in ranks and token[i:] in ranks]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", first=first, second=second, merged=merged)
        # One character stands for one byte, so that text functions can join them.
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int32),
                    piece=[token.decode("latin-1") for token in ranks])
        self.known: dict[str, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        self.db.register("columns_in", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM columns_in")
        self.db.unregister("columns_in")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self.words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
        batch, held = [], 0
        for word in new:
            batch.append(word)
            held += len(word)
            if held > QUERY_BYTES:
                self._learn(batch)
                batch, held = [], 0
        self._learn(batch)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        """Merge the bytes of new words and remember their ids."""
        if not words:
            return
        encoded = [word.encode() for word in words]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(b) for b in encoded])
        token = self.byte_tokens[np.frombuffer(b"".join(encoded), np.uint8)]
        pos = np.arange(len(token), dtype=np.int32)
        while len(word):
            self._table("start", word=word, pos=pos, token=token)
            out = self.db.execute(MERGE_WORDS_SQL).fetchnumpy()
            step, word, pos, token = (np.asarray(out[c]) for c in ("step", "word", "pos", "token"))
            done = step < STEPS
            ids = token[done].astype("<u4").tobytes()
            found, starts = np.unique(word[done], return_index=True)
            ends = [*(starts[1:] * 4).tolist(), len(ids)] if len(found) else []
            for w, a, b in zip(found.tolist(), (starts * 4).tolist(), ends):
                self.known[words[w]] = ids[a:b]
            word, pos, token = word[~done], pos[~done], token[~done]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        counts = [len(b) // 4 for b in ids]
        token = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), counts),
            "pos": np.arange(len(token), dtype=np.int32), "token": token}))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        self.db.unregister("ids")
        return [found.get(i, "").encode("latin-1") for i in range(len(ids))]


_CODECS: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """This worker's codec of a broadcast vocabulary, kept from task to task."""
    if shared.id not in _CODECS:
        _CODECS.clear()
        _CODECS[shared.id] = Codec(*shared.value)
    return _CODECS[shared.id]


class _Vocabulary:
    """A broadcast vocabulary and a name for it that workers can compare."""

    def __init__(self, spark: SparkSession, path: str, pattern: str):
        ranks = read_ranks(path)
        ship_package(spark)
        self.shared = spark.sparkContext.broadcast((ranks, pattern))
        self.id = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()

    @property
    def value(self):
        return self.shared.value


def _texts(batch: pa.RecordBatch, column: str) -> list[str]:
    return [text or "" for text in batch.column(column).to_pylist()]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, an array of the ids of the whole text.

    ``vocabulary`` is the path of a rank file on the driver. A null or empty
    text has no ids. Strings that name special tokens are ordinary text.
    """
    name, = fresh(docs, "token_ids")
    schema = T.StructType([*docs.schema, T.StructField(name, T.ArrayType(T.IntegerType()))])
    shared = _Vocabulary(docs.sparkSession, vocabulary, pattern)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in text_chunks(batches, text, 2_000_000):
            ids = _codec(shared).encode(_texts(batch, text))
            offsets = np.cumsum([0, *(len(b) // 4 for b in ids)], dtype=np.int32)
            values = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns, arrays],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the ids stand for (null ids: none)."""
    name, = fresh(tokens, "decoded")
    schema = T.StructType([*tokens.schema, T.StructField(name, T.BinaryType())])
    shared = _Vocabulary(tokens.sparkSession, vocabulary, SPLIT_PATTERN)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                lists = [np.array(x or [], "<u4").tobytes() for x in batch.column(ids).to_pylist()]
                decoded = pa.array(_codec(shared).decode(lists), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded],
                                                 names=[*batch.schema.names, name])

    return tokens.mapInArrow(decode, schema)


def round_trip(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and return the size and digests of both."""
    shared = _Vocabulary(docs.sparkSession, vocabulary, SPLIT_PATTERN)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", 2_000_000):
            codec = _codec(shared)
            ids = codec.encode(_texts(batch, "text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(b) // 4 for b in ids], pa.int64()),
                pa.array([hashlib.sha256(b).hexdigest() for b in ids], pa.string()),
                pa.array([hashlib.sha256(b).hexdigest() for b in codec.decode(ids)], pa.string()),
            ], names=schema.names)

    return rows.mapInArrow(digests, schema)


def encode_documents(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return round_trip(read_table(spark, source, "documents"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
