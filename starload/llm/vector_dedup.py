"""Near-duplicate embeddings through a product-quantised inverted index.

Vectors are dealt into inverted lists by their nearest coarse centroid, and the
residual to it is stored as one code per subspace. A vector looks into several
lists, where look-up tables give its approximate cosine with every member; the
promising ones are compared exactly. The quantiser is trained on a bounded
sample, but every vector is indexed and every vector searches. Vectors of
different lengths have no cosine, so each length has a quantiser and lists of its own.

Equal vectors are one entry. A task returns each vector's number of links and
the smallest vector it is connected to there, never the pairs, so a large group
of near copies costs a row per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm.common import WorkTables, read_table, ship_package
from starload.llm.components import connected_components

MIN_COSINE = 0.9
#: Distinct vectors that the quantisers are trained on, chosen by hash: about so many in
#: all, shared evenly by the vector lengths that the table holds.
SAMPLE_VECTORS = 20_000
#: Vectors per inverted list on average, while there are fewer than MAX_LISTS lists.
LIST_VECTORS = 500
MAX_LISTS = 2048
SUBSPACES = 8
CODES = 256
#: Part of the sample's true links that the probed lists have to reach.
PROBED_LINKS = 0.995
MIN_PROBES = 4
#: Part of the pairs right at the smallest cosine that they have to reach.
PROBED_PAIRS = 0.96
#: Rows of either side that one task compares at most.
BLOCK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """``k`` centroids (fewer points: the points themselves)."""
    if len(points) <= k:
        return points.copy()
    centroids = points[np.random.default_rng(seed).choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = closest(points, centroids, 1)[:, 0]
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(nearest[order]) > 0])
        sums = np.add.reduceat(points[order], starts, axis=0)
        sizes = np.diff(np.r_[starts, len(points)])
        centroids[nearest[order][starts]] = sums / sizes[:, None]
    return centroids


def closest(points: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centroids of each point, nearest first."""
    out = np.empty((len(points), n), np.int32)
    half = (centroids ** 2).sum(1) / 2
    for start in range(0, len(points), 2048):
        distance = half - points[start:start + 2048] @ centroids.T
        part = np.argpartition(distance, n - 1, axis=1)[:, :n] if n < len(centroids) else \
            np.broadcast_to(np.arange(len(centroids)), distance.shape)
        order = np.argsort(np.take_along_axis(distance, part, 1), axis=1, kind="stable")
        out[start:start + 2048] = np.take_along_axis(part, order, 1)
    return out


def edge_depths(points: np.ndarray, home: np.ndarray, centroids: np.ndarray, min_cosine: float,
                queries: int = 2048) -> np.ndarray:
    """How many lists a vector or its partner has to probe to find the other, for
    pairs made with exactly the smallest cosine.

    The sample of a large table holds few such pairs or none. The vectors come from
    all lists alike; each partner lies in the direction of another vector.
    """
    order = np.argsort(home, kind="stable")
    starts = np.searchsorted(home[order], home[order])
    chosen = order[np.lexsort((home[order], np.arange(len(order)) - starts))][:queries]
    query = points[chosen]
    toward = points[np.random.default_rng(7).permutation(len(points))[:len(query)]]
    toward = toward - (toward * query).sum(1, keepdims=True) * query
    size = np.linalg.norm(toward, axis=1, keepdims=True)
    query, toward = query[size[:, 0] > 1e-6], (toward / np.maximum(size, 1e-6))[size[:, 0] > 1e-6]
    other = min_cosine * query + np.sqrt(1 - min_cosine ** 2) * toward
    mine, its = (closest(x, centroids, len(centroids)) for x in (query, other))
    return np.minimum((mine == its[:, :1]).argmax(1), (its == mine[:, :1]).argmax(1)) + 1


@dataclass
class Quantiser:
    """Coarse centroids, one codebook per subspace, and how many lists to probe."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    cuts: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, min_cosine: float = MIN_COSINE) -> Quantiser:
        points = unit(sample)
        # Vectors that the centroids were fitted to lie closer to them than others do.
        held = np.arange(len(points)) % 8 == 0 if len(points) > 1000 else np.zeros(len(points), bool)
        centroids = k_means(points[~held], lists)
        lists = len(centroids)
        ranked = closest(points, centroids, lists if lists <= 64 else 64)
        residuals = points - centroids[ranked[:, 0]]
        cuts = np.linspace(0, points.shape[1], min(SUBSPACES, points.shape[1]) + 1).astype(int)
        codebooks = [k_means(residuals[:, a:b], CODES) for a, b in zip(cuts, cuts[1:])]
        # How deep a vector has to look to find the list of each vector linked to it.
        depths = []
        for start in range(0, min(len(points), 4096), 1024):
            near = points[start:start + 1024] @ points.T >= min_cosine
            q, x = np.nonzero(near)
            found = ranked[start + q] == ranked[x, :1]
            depths.append(np.where(found.any(1), found.argmax(1) + 1, lists)[start + q != x])
        depths = np.concatenate(depths)
        probes = int(np.quantile(depths, PROBED_LINKS, method="higher")) if len(depths) else 1
        aside = held if held.any() else ~held
        edge = edge_depths(points[aside], ranked[aside, 0], centroids, min_cosine)
        if len(edge):
            probes = max(probes, int(np.quantile(edge, PROBED_PAIRS, method="higher")))
        return cls(centroids, codebooks, cuts, min(lists, max(MIN_PROBES, probes)))

    def encode(self, points: np.ndarray, home: np.ndarray) -> np.ndarray:
        residuals = points - self.centroids[home]
        return np.stack([closest(residuals[:, a:b], book, 1)[:, 0].astype(np.uint8)
                         for a, b, book in zip(self.cuts, self.cuts[1:], self.codebooks)], 1)

    def restore(self, codes: np.ndarray, home: np.ndarray) -> np.ndarray:
        return self.centroids[home] + np.concatenate(
            [book[codes[:, m]] for m, book in enumerate(self.codebooks)], 1)

    def approximate(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Inner products of the queries with a list's members, from tables."""
        out = np.repeat((queries @ self.centroids[home])[:, None], len(codes), 1)
        for m, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            out += (queries[:, a:b] @ self.codebooks[m].T)[:, codes[:, m]]
        return out


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of each link the same, smallest label."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        apart = labels[a] != labels[b]
        if not apart.any():
            return
        a, b, low = a[apart], b[apart], low[apart]
        for end in (a, b):
            np.minimum.at(labels, labels[end], low)
            np.minimum.at(labels, end, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _compare(shared, kind: str, min_cosine: float):
    """Compare a block of queries with a block of one inverted list."""
    def compare(members: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                          "root": pa.array([], pa.int64())})
        if not members.num_rows or not queries.num_rows:
            return empty
        quantiser = shared.value[members.column("size")[0].as_py()]
        read = lambda t, c, k: np.frombuffer(b"".join(t.column(c).to_pylist()), k) \
            .reshape(t.num_rows, -1)
        number = lambda t, c: t.column(c).to_numpy()
        member, query = unit(read(members, "vector", kind)), unit(read(queries, "vector", kind))
        codes, probed = read(members, "codes", np.uint8), read(members, "probes", np.int32)
        home, home_of_query = number(members, "list")[0], number(queries, "home")
        error = np.linalg.norm(member - quantiser.restore(codes, np.full(len(codes), home)), axis=1)
        # A near vector's table value falls short by about the squared error, give or
        # take its chance part across the other dimensions.
        least = min_cosine * (1 - error ** 2) - 0.3 * error
        names, place = np.unique(np.r_[number(members, "node"), number(queries, "node")],
                                 return_inverse=True)
        x_at, q_at = place[:len(member)], place[len(member):]
        x_copies, q_copies = number(members, "copies"), number(queries, "copies")
        links, labels = np.zeros(len(names), np.int64), np.arange(len(names))
        for start in range(0, len(query), 256):
            q, x = np.nonzero(quantiser.approximate(query[start:start + 256], codes, home) >= least)
            q += start
            other = q_at[q] != x_at[x]
            q, x = q[other], x[other]
            near = np.concatenate([
                np.einsum("ij,ij->i", query[q[i:i + 50_000]], member[x[i:i + 50_000]]) >= min_cosine
                for i in range(0, len(q), 50_000)] or [np.zeros(0, bool)])
            q, x = q[near], x[near]
            np.add.at(links, q_at[q], x_copies[x])
            # The member finds this query by itself only if it probes the query's list.
            alone = ~(probed[x] == home_of_query[q][:, None]).any(1)
            np.add.at(links, x_at[x[alone]], q_copies[q[alone]])
            _merge(labels, q_at[q], x_at[x])
        found = np.flatnonzero(links)
        return pa.table({"node": names[found], "links": links[found], "root": names[labels[found]]})

    return compare


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors that are null or zero, or hold null or non-finite components, are
    linked with nothing; others with vectors of their own length. Every link
    has a cosine of at least ``min_cosine`` in double precision; how many of
    the true links are found depends on the lists probed (PROBED_LINKS, PROBED_PAIRS). Rows
    that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "vectors")
    kind = "float64" if "double" in vectors.schema[embedding].dataType.simpleString() else "float32"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) != float("inf")))
    single = F.lit(0).cast("long")
    node = F.when(finite & F.exists("embedding", lambda v: v != 0), F.xxhash64("embedding"))
    named = work.keep(rows.select("vec_id", node.alias("node")), "named")
    distinct = work.keep(rows.withColumn("node", node).where("node IS NOT NULL").groupBy("node")
                         .agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
                         .withColumn("size", F.size("embedding")), "distinct")
    lengths = work.keep(distinct.groupBy("size").agg(F.count("*").alias("n"), F.min("node").alias("least")),
                        "lengths")
    count = {r["size"]: r["n"] for r in lengths.collect()}
    if not count:
        return rows.select("vec_id", single.alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    # Names are hashes, so those below a limit are a fair sample; each length has one at least.
    below = F.pmod("node", F.lit(1 << 40)) < F.lit((1 << 40) * SAMPLE_VECTORS / len(count)) / F.col("n")
    sample: dict[int, list] = {size: [] for size in count}
    for row in distinct.join(F.broadcast(lengths), "size").where(below | (F.col("node") == F.col("least"))) \
            .orderBy("node").select("size", "embedding").toLocalIterator():
        sample[row["size"]].append(row["embedding"])
    shared = spark.sparkContext.broadcast({
        size: Quantiser.fit(np.array(chosen, kind), max(1, min(MAX_LISTS, count[size] // LIST_VECTORS)),
                            min_cosine) for size, chosen in sample.items()})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = lambda a: pa.array([row.tobytes() for row in a], pa.binary())
        for mixed in batches:
            sizes = mixed.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                batch, quantiser = mixed.filter(pa.array(sizes == size)), shared.value[size]
                raw = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(kind)
                raw = raw.reshape(-1, size)
                points = unit(raw)
                probes = closest(points, quantiser.centroids, quantiser.probes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("size"), batch.column("node"), batch.column("copies"),
                     pa.array(probes[:, 0]), pa.array(list(probes), pa.list_(pa.int32())),
                     packed(probes), packed(quantiser.encode(points, probes[:, 0])), packed(raw)],
                    names=["size", "node", "copies", "home", "lists", "probes", "codes", "vector"])

    placed = work.keep(distinct.mapInArrow(
        place, "size int, node long, copies long, home int, lists array<int>, probes binary, codes binary, "
               "vector binary"), "placed")
    # Large lists are compared block by block. There is one row per list, at most MAX_LISTS
    # for each vector length.
    blocks = lambda n: F.ceil(F.count("*") / BLOCK).cast("int").alias(n)
    grid = placed.groupBy("size", F.col("home").alias("list")).agg(blocks("member_blocks")).join(
        placed.select("size", F.explode("lists").alias("list")).groupBy("size", "list")
        .agg(blocks("query_blocks")), ["size", "list"])
    grid = F.broadcast(work.keep(grid, "grid"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    members = placed.withColumn("list", F.col("home")).join(grid, ["size", "list"]) \
        .withColumn("m", own("member_blocks")).withColumn("q", every("query_blocks")) \
        .select("size", "list", "m", "q", "node", "copies", "probes", "codes", "vector")
    queries = placed.withColumn("list", F.explode("lists")).join(grid, ["size", "list"]) \
        .withColumn("q", own("query_blocks")).withColumn("m", every("member_blocks")) \
        .select(*[F.col(c).alias(c) for c in ("size", "list", "m", "q", "node", "copies", "home",
                                               "vector")])
    cell = ("size", "list", "m", "q")
    found = work.keep(members.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        _compare(shared, kind, min_cosine), "node long, links long, root long"), "found")
    groups = connected_components(found.select("node", "root")) \
        .withColumnRenamed("component", "name")
    linked = distinct.select("node", "copies") \
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left") \
        .join(groups, "node", "left") \
        .select("node", (F.col("copies") - 1 + F.coalesce("links", single)).alias("n_links"),
                F.coalesce("name", "node").alias("name"))
    linked = work.keep(linked, "linked")
    members_of = named.join(linked, "node", "left")
    smallest = work.keep(members_of.where("name IS NOT NULL").groupBy(F.col("name").alias("group"))
                         .agg(F.min("vec_id").alias("smallest")), "smallest")
    component = F.coalesce("smallest", "vec_id")
    return members_of.join(smallest, F.col("name") == F.col("group"), "left").select(
        "vec_id", F.coalesce("n_links", single).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def link_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding with its number of near copies and the group that it is in."""
    return link_vectors(read_table(spark, source, "embeddings"))
