"""Exact nearest vectors by inner product, with a pivot table to pass over the rest.

The distances from every vector to a set of pivots are computed once. For a query q
and a candidate x, each pivot p gives |d(q, p) - d(x, p)| <= d(q, x); the greatest of
these lower bounds, with both norms, limits the inner product from above. Candidates
are evaluated in order of that limit until none left can reach the best k.

Candidates lie in blocks that fit in a task, and the queries stream past each block,
so a task holds one block and one batch of queries, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starload.llm.common import WorkTables, read_table, ship_package
from starload.llm.fixed_point import fixed_vectors, pack, unpack

NEIGHBOURS = 5
#: Candidates of a block at most. Small tables have smaller blocks, for more tasks.
BLOCK_VECTORS = 262_144
PIVOTS = 24
#: Vectors, chosen by hash, that the pivots are picked from.
PIVOT_SAMPLE = 4096
#: Candidates that a query evaluates first; each further step takes four times as many.
FIRST_STEP = 64
#: Queries whose limits a task computes together, in candidates x queries.
LIMITS_AT_ONCE = 4_000_000


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points far from each other: the origin, then always the farthest from all."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and nearest.max(initial=0) > 0:
        pivots.append(sample[nearest.argmax()])
        nearest = np.minimum(nearest, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.array(pivots)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivots x points."""
    return np.stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])


def products(numbers: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits count as the nearest 64-bit integer."""
    largest = int(np.abs(numbers).max(initial=0)) * int(np.abs(query).max(initial=0)) * len(query)
    if largest < 2 ** 53:
        return (numbers.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    exact = numbers.astype(object) @ query.astype(object)
    return np.array([min(max(x, -2 ** 63), 2 ** 63 - 1) for x in exact], np.int64)


class Block:
    """Candidates of one length with their pivot table."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray, pivots: np.ndarray):
        self.ids, self.numbers, self.pivots = ids, numbers, pivots
        points = numbers.astype(np.float64)
        self.squares = (points ** 2).sum(axis=1)
        self.table = distances(points, pivots)

    def limits(self, queries: np.ndarray) -> np.ndarray:
        """The most that each inner product can be, queries x candidates."""
        points = queries.astype(np.float64)
        squares = (points ** 2).sum(axis=1)
        nearest = np.zeros((len(queries), len(self.ids)))
        for of_query, of_candidate in zip(distances(points, self.pivots), self.table):
            np.maximum(nearest, np.abs(of_query[:, None] - of_candidate), out=nearest)
        both = squares[:, None] + self.squares
        # The last term outweighs every rounding error above.
        return (both - nearest ** 2) / 2 + 1e-9 * both

    def search(self, query_id: int, query: np.ndarray, limits: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the best ``k`` that don't have the query's id."""
        left = np.flatnonzero(self.ids != query_id)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        step = FIRST_STEP
        while len(left):
            if len(left) > step:
                order = np.argpartition(-limits[left], step)
                now, left = left[order[:step]], left[order[step:]]
            else:
                now, left = left, left[:0]
            ids = np.r_[ids, self.ids[now]]
            scores = np.r_[scores, products(self.numbers[now], query)]
            best = np.lexsort((ids, ~scores))[:k]   # ~ turns the order like a minus, but can't overflow
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                # An equal product can still win by a smaller id.
                left = left[limits[left] >= scores[-1]]
            step *= 4
        return ids, scores


def _search_blocks(pivots: dict[int, np.ndarray], k: int):
    """Rows come sorted by block, a block's candidates before its queries."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, blocks = None, [], None

        def build() -> dict[int, Block]:
            out = {}
            for size in {size for _, sizes, _ in held for size in np.unique(sizes).tolist()}:
                ids, packed = [], []
                for i, sizes, rows in held:
                    at = np.flatnonzero(sizes == size)
                    ids.append(i[at])
                    packed += [rows[j] for j in at]
                out[size] = Block(np.concatenate(ids), unpack(packed, size),
                                  pivots.get(size, np.zeros((1, size))))
            return out

        for batch in batches:
            number, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(number)]):
                if start == end:
                    continue
                if number[start] != current:
                    current, held, blocks = number[start], [], None
                part = batch.slice(start, end - start)
                ids, sizes = part.column("vec_id").to_numpy(), part.column("size").to_numpy()
                packed = part.column("numbers").to_pylist()
                if not asks[start]:
                    held.append((ids, sizes, packed))
                    continue
                if blocks is None:
                    blocks, held = build(), []
                for size in np.unique(sizes).tolist():
                    if size in blocks:
                        at = np.flatnonzero(sizes == size)
                        yield from answer(blocks[size], ids[at], part.column("version").to_numpy()[at],
                                          unpack([packed[i] for i in at], size))

    def answer(block: Block, ids: np.ndarray, versions: np.ndarray, queries: np.ndarray
               ) -> Iterator[pa.RecordBatch]:
        together = max(1, LIMITS_AT_ONCE // len(block.ids))
        for start in range(0, len(ids), together):
            limits = block.limits(queries[start:start + together])
            part = slice(start, start + len(limits))
            best = [block.search(*row, k) for row in zip(ids[part].tolist(), queries[part], limits)]
            counts = [len(found) for found, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[part], counts)), pa.array(np.repeat(versions[part], counts)),
                 *[pa.array(np.concatenate(column)) for column in zip(*best)]],
                names=["query_id", "version", "vec_id", "score"])

    return search


def nearest_by_product(vectors: DataFrame, asks: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row for which ``asks`` is true, the
    ``k`` other rows with the greatest inner products, or all if there are fewer.

    Components are taken as floor(256 * component), so scores are whole numbers and
    exact. Equal scores rank by the smaller id. Rows without an id, and vectors that
    are null or empty or hold null, non-finite or huge components (beyond 64 bits in
    fixed point), take no part. Vectors are compared with those of their length.

    Rows with the query's id are never among its results. Other rows that repeat an
    id are candidates of their own; a query that is repeated with the same vector is
    answered once, one with another vector for each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "exact-search")
    rows = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.col(embedding).alias("embedding"))

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, numbers in fixed_vectors(batch.column("embedding")):
                if len(at):
                    part = batch.select(["vec_id", "asks"]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(at), numbers.shape[1], np.int32)),
                         pa.array(pack(numbers), pa.binary())],
                        names=["vec_id", "asks", "size", "numbers"])

    fixed = work.keep(rows.mapInArrow(convert, "vec_id long, asks boolean, size int, numbers binary"),
                      "fixed")
    count = fixed.count()
    blocks = math.ceil(count / min(BLOCK_VECTORS, 50 * math.sqrt(count))) if count else 1
    version = F.xxhash64("size", "numbers")
    sample: dict[int, list[bytes]] = {}
    for row in fixed.select("size", "numbers").orderBy(version).limit(PIVOT_SAMPLE).collect():
        sample.setdefault(row["size"], []).append(bytes(row["numbers"]))
    pivots = {size: choose_pivots(unpack(packed, size).astype(np.float64))
              for size, packed in sample.items()}

    columns = ("block", "asks", "vec_id", "version", "size", "numbers")
    candidates = fixed.withColumns({"asks": F.lit(False), "version": F.lit(0).cast("long"),
                                    "block": F.pmod(F.xxhash64("vec_id", "numbers"), F.lit(blocks))
                                    .cast("int")})
    queries = fixed.where("asks").withColumn("version", version) \
        .dropDuplicates(["vec_id", "version"]) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = candidates.select(*columns).union(queries.select(*columns)) \
        .repartition(blocks, "block").sortWithinPartitions("block", "asks") \
        .mapInArrow(_search_blocks(pivots, k), "query_id long, version long, vec_id long, score long")
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest embeddings by inner product of every 50th id."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_by_product(vectors, F.col("vec_id") % 50 == 0)
