"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is partitioned vertically: all n-grams have one global order (that of
their hashes), which is cut into fragments, and every document's set is cut
with it. Each fragment sees all documents' n-grams of its range at once. It
drops those that only one set holds, and counts the others. What is left of a
set decides by itself whether it can have a partner at all. For candidate pairs,
overlaps are counted fragment by fragment and summed per pair.

Equal sets are one row from the start. Candidates come in two steps, so that a
large group of near copies never becomes all of its pairs: first every set is
compared with the most central holder of each of its rare n-grams, then only
sets that are still in different components are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm.common import (WorkTables, read_table, release_memory, ship_package,
                                 text_chunks)
from starload.llm.components import connected_components

WORDS_PER_GRAM = 5
#: Two sets are linked when 100 * shared n-grams >= PERCENT * all their n-grams.
PERCENT = 80
#: Bytes of text whose n-grams one fragment holds on average.
FRAGMENT_BYTES = 12_000_000
#: Bits of a set's parity sketch.
SKETCH_BITS = 2_048
#: N-grams of a set per row when overlaps are counted.
SEGMENT_GRAMS = 4_096

SEGMENT_SCHEMA = "fragment int, sets binary, sizes binary, counts binary, grams binary"
SHARED_SCHEMA = "part int, sets binary, sizes binary, counts binary, grams binary, holders binary"
POSSIBLE_SCHEMA = ("set_key long, n_grams int, n_shared int, centrality double, "
                   "sketch binary, grams array<long>, rare array<long>")


class _WordHashes(dict):
    """Word to 64-bit hash, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def forget_words() -> None:
    """Words are remembered for one task."""
    _HASHES.clear()
    release_memory()


def gram_hashes(words: list[bytes], n: int = WORDS_PER_GRAM) -> np.ndarray:
    """The hash of every run of ``n`` words (of all of them, if there are fewer)."""
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = (grams ^ codes[i:len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return grams


def gram_set(text: str | None, n: int = WORDS_PER_GRAM) -> np.ndarray:
    """The sorted distinct hashes of a text's n-grams of words.

    Words are runs without ASCII white space, A-Z in lower case. A text of
    fewer than ``n`` words has its whole sequence as the only gram; one without
    words has none.
    """
    return np.unique(gram_hashes((text or "").encode().lower().split(), n))


def set_key(grams: np.ndarray) -> int:
    """A 64-bit name of a set; 0 for the empty set only."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) or 1 if len(grams) else 0


def _least_overlap(size):
    """The n-grams that a set of ``size`` has to share with any partner."""
    return -(-size * PERCENT // 100)


def _pack(batch_rows: list[tuple], names: list[str], first: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*batch_rows)) if batch_rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(columns[0]), first), *[pa.array(list(c), pa.binary()) for c in columns[1:]]],
        names=names)


def _distinct_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_grams, set_key) per row."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", 4_000_000):
            sets = [gram_set(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()),
                pa.array(np.array([set_key(s) for s in sets], np.uint64).view(np.int64))],
                names=["doc_id", "n_grams", "set_key"])
        forget_words()

    return docs.mapInArrow(measure, "doc_id long, n_grams int, set_key long")


def _segments(docs: DataFrame, fragments: int) -> DataFrame:
    """Each chunk's distinct sets, cut at the fragments' borders and packed."""
    names = ["fragment", "sets", "sizes", "counts", "grams"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", 4_000_000):
            sets = {}
            for text in batch.column("text"):
                grams = gram_set(text.as_py())
                sets[set_key(grams)] = grams
            sets.pop(0, None)
            if not sets:
                continue
            keys = np.fromiter(sets, np.uint64, len(sets))
            sizes = np.fromiter(map(len, sets.values()), np.int32, len(sets))
            grams = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(keys)), sizes)
            fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)) \
                .astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            grams, owner, fragment = grams[order], owner[order], fragment[order]
            edges = np.searchsorted(fragment, np.arange(fragments + 1))
            rows = []
            for f in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[f], edges[f + 1])
                here, counts = np.unique(owner[part], return_counts=True)
                rows.append((f, keys[here].tobytes(), sizes[here].tobytes(),
                             counts.astype(np.int32).tobytes(), grams[part].tobytes()))
            yield _pack(rows, names, pa.int32())
        forget_words()

    return docs.select("text").mapInArrow(cut, SEGMENT_SCHEMA)


def _columns(table: pa.Table, **kinds) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
            for c, kind in kinds.items()]


def _shared_grams(parts: int):
    """Per fragment: the n-grams that at least two sets hold, dealt by set."""
    def share(group: pa.Table) -> pa.Table:
        release_memory()
        keys, sizes, counts, grams = _columns(
            group, sets=np.uint64, sizes=np.int32, counts=np.int32, grams=np.uint64)
        # A set that several chunks sent counts once.
        _, first = np.unique(keys, return_index=True)
        once = np.zeros(len(keys), bool)
        once[first] = True
        owner = np.repeat(np.arange(len(keys)), counts)
        grams, owner = grams[once[owner]], owner[once[owner]]
        order = np.argsort(grams, kind="stable")
        starts = np.flatnonzero(np.r_[True, grams[order][1:] != grams[order][:-1]]) \
            if len(grams) else np.zeros(0, np.int64)
        holders = np.empty(len(grams), np.int32)
        runs = np.diff(np.r_[starts, len(grams)])
        holders[order] = np.repeat(runs, runs)
        kept = holders > 1
        grams, owner, holders = grams[kept], owner[kept], holders[kept]
        rows = []
        part = (keys[owner] % np.uint64(parts)).astype(np.int64)
        for p in np.unique(part).tolist():
            mine = part == p
            here, n = np.unique(owner[mine], return_counts=True)
            rows.append((p, keys[here].tobytes(), sizes[here].tobytes(),
                         n.astype(np.int32).tobytes(), grams[mine].tobytes(),
                         holders[mine].tobytes()))
        return pa.Table.from_batches([_pack(
            rows, ["part", "sets", "sizes", "counts", "grams", "holders"], pa.int32())])

    return share


def _possible_sets(group: pa.Table) -> pa.Table:
    """The sets of one part that share enough n-grams to have a partner.

    ``rare`` are the n-grams of which two partners must share one: the rarest
    first, as many as a partner may lack and one more, without those that no
    other set holds. ``centrality`` is how many sets hold the set's n-grams on
    average; in a group of edited copies the original has the most. ``sketch``
    says for each cell of a small table whether an odd number of n-grams fall
    into it, so two sketches differ in no more cells than the sets in n-grams.
    """
    release_memory()
    keys, sizes, counts, grams, holders = _columns(
        group, sets=np.uint64, sizes=np.int32, counts=np.int32, grams=np.uint64, holders=np.int32)
    owner = np.repeat(keys, counts)
    names, where = np.unique(keys, return_index=True)
    total = np.bincount(np.searchsorted(names, owner), minlength=len(names))
    least = _least_overlap(sizes[where].astype(np.int64))
    order = np.lexsort((grams, holders, owner))
    grams, edges = grams[order].view(np.int64), np.r_[0, np.cumsum(total)]
    held = np.bincount(np.searchsorted(names, owner), holders, len(names)) / sizes[where]
    rows = [(int(names[i].view(np.int64)), int(sizes[where[i]]), int(total[i]), float(held[i]),
             np.packbits(np.bincount(grams[edges[i]:edges[i + 1]] & SKETCH_BITS - 1,
                                     minlength=SKETCH_BITS) & 1).tobytes(),
             grams[edges[i]:edges[i + 1]],
             grams[edges[i]:edges[i] + total[i] - least[i] + 1])
            for i in np.flatnonzero(total >= least).tolist()]
    columns = list(zip(*rows)) if rows else [()] * 7
    lists = pa.list_(pa.int64())
    return pa.table({"set_key": pa.array(list(columns[0]), pa.int64()),
                     "n_grams": pa.array(list(columns[1]), pa.int32()),
                     "n_shared": pa.array(list(columns[2]), pa.int32()),
                     "centrality": pa.array(list(columns[3]), pa.float64()),
                     "sketch": pa.array(list(columns[4]), pa.binary()),
                     "grams": pa.array(list(columns[5]), lists),
                     "rare": pa.array(list(columns[6]), lists)})


def _matching(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough.

    Overlaps are counted per segment of the n-gram order and summed per pair.
    """
    left = segments.select(F.col("set_key").alias("a"), F.col("n_grams").alias("size_a"),
                           F.col("segment").alias("at"), F.col("grams").alias("grams_a"))
    right = segments.select(F.col("set_key").alias("b"), F.col("n_grams").alias("size_b"),
                            "segment", F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b"]).where("at = segment") \
        .select("a", "b", "size_a", "size_b",
                F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
    return partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared")) \
        .where(f"100 * shared >= {PERCENT} * (size_a + size_b - shared)").select("a", "b")


def _can_match(size_a, shared_a, size_b, shared_b):
    """Whether two sets match if they have in common all that others hold of the
    one that has less of it (columns or arrays)."""
    least = lambda shared: (100 + PERCENT) * shared >= PERCENT * (size_a + size_b)
    return least(shared_a) & least(shared_b)


def _cross_pairs(group: pa.Table) -> pa.Table:
    """Pairs of sets in different components that share one of the n-grams."""
    release_memory()
    gram, key, component = (group.column(c).to_numpy() for c in ("gram", "set_key", "component"))
    size, shared = (group.column(c).to_numpy().astype(np.int64) for c in ("n_grams", "n_shared"))
    names, first = np.unique(key, return_index=True)
    sketches = np.frombuffer(b"".join(group.column("sketch").take(pa.array(first)).to_pylist()),
                             np.uint64).reshape(len(names), -1)
    order = np.lexsort((component, gram))
    gram, key, component, size, shared = (x[order] for x in (gram, key, component, size, shared))
    edges = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1], True])
    found = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if component[start] == component[end - 1]:
            continue
        for i in range(start, end - 1):
            other = slice(np.searchsorted(component[start:end], component[i], "right") + start, end)
            near = _can_match(size[i], shared[i], size[other], shared[other])
            partners, alone = key[other][near], (size - shared)[other][near] + size[i] - shared[i]
            # N-grams that no other set holds differ for sure; the sketches bound the rest.
            differ = alone + np.bitwise_count(sketches[np.searchsorted(names, partners)]
                                              ^ sketches[np.searchsorted(names, key[i])]).sum(1)
            partners = partners[(100 + PERCENT) * differ
                                <= (100 - PERCENT) * (size[other][near] + size[i])]
            found.append(np.stack([np.minimum(partners, key[i]), np.maximum(partners, key[i])], 1))
        if len(found) > 1000:
            found = [np.unique(np.concatenate(found), axis=0)]
    pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def similar_sets(docs: DataFrame, fragment_bytes: int = FRAGMENT_BYTES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that can be reached by links, the row's
    own included. Null, empty and blank texts have an empty set, linked with
    nothing. A null id is never a component's name while another is there.
    """
    ship_package(docs.sparkSession)
    work = WorkTables(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(1, math.ceil(size / fragment_bytes))
    sets = work.keep(_distinct_sets(docs), "sets")
    possible = work.keep(
        _segments(docs, fragments).groupBy("fragment")
        .applyInArrow(_shared_grams(fragments), SHARED_SCHEMA)
        .groupBy("part").applyInArrow(_possible_sets, POSSIBLE_SCHEMA), "possible")
    # The n-gram order is cut again for the few sets left, by the top bits of the hash.
    largest = possible.agg(F.max("n_grams")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(largest / SEGMENT_GRAMS)))
    cut = F.shiftrightunsigned(F.col("gram"), 64 - bits).cast("int") if bits else F.lit(0)
    segments = possible.select("set_key", "n_grams", "grams", F.lit(0).alias("segment")) \
        if not bits else work.keep(
            possible.select("set_key", "n_grams", F.explode("grams").alias("gram"))
            .groupBy("set_key", "n_grams", cut.alias("segment"))
            .agg(F.collect_list("gram").alias("grams")), "segments")

    rare = possible.select("set_key", "n_grams", "n_shared", "centrality",
                           F.explode("rare").alias("gram"))
    hubs = work.keep(rare.groupBy("gram").agg(F.max(F.struct(
        "centrality", "set_key", "n_grams", "n_shared")).alias("hub"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "hubs")
    near = _can_match(F.col("n_grams"), F.col("n_shared"), F.col("hub.n_grams"), F.col("hub.n_shared"))
    first = work.keep(rare.join(hubs, "gram").where((F.col("hub.set_key") != F.col("set_key")) & near)
                      .select(F.least("hub.set_key", "set_key").alias("a"),
                              F.greatest("hub.set_key", "set_key").alias("b")).distinct(), "first")
    links = work.keep(_matching(first, segments), "links")
    groups = work.keep(connected_components(links), "groups")

    placed = rare.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left") \
        .withColumn("component", F.coalesce("component", "set_key"))
    mixed = work.keep(placed.groupBy("gram").agg(F.min("component").alias("one"),
                                                 F.max("component").alias("other"))
                      .where("one < other").select("gram"), "mixed")
    # Only sets that are left take their sketches along.
    rest = placed.join(mixed, "gram").join(possible.select("set_key", "sketch"), "set_key") \
        .withColumn("range", F.pmod(F.col("gram"), F.lit(fragments))).groupBy("range") \
        .applyInArrow(_cross_pairs, "a long, b long").distinct()
    second = work.keep(rest.join(first, ["a", "b"], "left_anti"), "second")
    more = work.keep(_matching(second, segments), "more")
    joined = work.keep(connected_components(links.union(more)), "joined")
    work.drop("possible", "hubs", "first", "links", "groups", "mixed", "second", "more",
              *["segments"] * bool(bits))

    named = sets.join(joined.withColumnRenamed("node", "set_key"), "set_key", "left") \
        .withColumn("component", F.coalesce("component", "set_key"))
    smallest = work.keep(named.where("n_grams > 0").groupBy(F.col("component").alias("name"))
                         .agg(F.min("doc_id").alias("smallest")), "smallest")
    return named.join(smallest, (F.col("component") == F.col("name")) & (F.col("n_grams") > 0), "left") \
        .select("doc_id", F.col("n_grams").cast("long").alias("n_shingles"),
                F.when(F.col("n_grams") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
                .alias("component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that are like a document with a smaller id.

    Of each group of linked documents the one with the smallest id stays. Rows
    without an id all stay.
    """
    found = similar_sets(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    gone = WorkTables(docs.sparkSession, "near-copies").keep(
        found.where("doc_id <> component_id").select(F.col("doc_id").alias("gone_id")).distinct(),
        "gone")
    return docs.join(gone, F.col(doc_id) == F.col("gone_id"), "left_anti")


def group_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the size of its n-gram set and its group of near copies."""
    return similar_sets(read_table(spark, source, "documents"))
