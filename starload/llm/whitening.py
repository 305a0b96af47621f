"""Whitening: embeddings as their leading principal components with unit variance.

The fit is exact where it can be: vectors become whole numbers, each distinct vector
counts once, and its sums are integers. Tasks add up the covariance of the centred
vectors; only that matrix, whose size depends on the vectors' length alone, reaches
the driver, which takes its leading eigenpairs by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm.common import WorkTables, read_table, ship_package
from starload.llm.fixed_point import fixed_vectors, pack, unpack
from starload.llm.spectrum import leading_eigenpairs

COMPONENTS = 4


@dataclass
class Fit:
    """The distinct vectors of one length: their number, sums and components."""

    n: int
    sums: list[int]
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        return numbers - np.array([total / self.n for total in self.sums])

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return self.centred(numbers) @ self.axes

    def deviation(self, numbers: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (n * x - sum)², exactly."""
        sums = np.array(self.sums, object)
        largest = self.n * int(np.abs(numbers).max()) + int(np.abs(sums).max())
        if len(sums) * largest ** 2 >= 2 ** 63:
            numbers = numbers.astype(object)
        else:
            sums = sums.astype(np.int64)
        return ((self.n * numbers - sums) ** 2).sum(axis=1)


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(size, numbers) of packed vectors, batch by batch and length by length."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        packed = batch.column("numbers").to_pylist()
        for size in np.unique(sizes).tolist():
            yield size, unpack([packed[i] for i in np.flatnonzero(sizes == size)], size)


def count_and_sums(distinct: DataFrame) -> dict[int, Fit]:
    """The number and the exact sums of the vectors of each length."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[int]] = {}
        for size, numbers in _matrices(batches):
            # Halves of 32 bits can't overflow their sums.
            high, low = (half.sum(axis=0).tolist() for half in (numbers >> 32, numbers & 0xFFFFFFFF))
            held = totals.setdefault(size, [0] * (size + 1))
            held[0] += len(numbers)
            for i, (a, b) in enumerate(zip(high, low), 1):
                held[i] += (a << 32) + b
        rows = [(size, i, str(total)) for size, held in totals.items() for i, total in enumerate(held)]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["size", "place", "total"]).astype(
            {"size": "int32", "place": "int32", "total": "str"}), preserve_index=False)

    rows = distinct.mapInArrow(add_up, "size int, place int, total string") \
        .groupBy("size", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals: dict[int, dict[int, int]] = {}
    for row in rows.collect():
        totals.setdefault(row["size"], {})[row["place"]] = int(row["total"])
    return {size: Fit(held[0], [held[i] for i in range(1, size + 1)]) for size, held in totals.items()}


def covariances(distinct: DataFrame, fits: dict[int, Fit],
                centred: Callable[[Fit, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length the covariance, over the distinct vectors, of what ``centred``
    makes of them."""
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: dict[int, np.ndarray] = {}
        for size, numbers in _matrices(batches):
            values = centred(fits[size], numbers)
            products[size] = products.get(size, 0) + values.T @ values
        for size, product in products.items():
            places = np.arange(len(product), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), size, np.int32)), pa.array(places),
                 pa.array(list(product), pa.list_(pa.float64()))], names=["size", "place", "line"])

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return lines.iloc[:1].assign(line=[np.sum(lines["line"].to_list(), axis=0)])

    schema = "size int, place int, line array<double>"
    rows = distinct.mapInArrow(multiply, schema).groupBy("size", "place").applyInPandas(add, schema)
    lines: dict[int, dict[int, list[float]]] = {}
    for row in rows.collect():
        lines.setdefault(row["size"], {})[row["place"]] = row["line"]
    return {size: np.array([held[i] for i in sorted(held)]) / fits[size].n
            for size, held in lines.items()}


def fit_components(distinct: DataFrame, components: int) -> dict[int, Fit]:
    fits = count_and_sums(distinct)
    for size, covariance in covariances(distinct, fits, Fit.centred).items():
        fit = fits[size]
        values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
        trace = covariance.trace()
        # Directions in which nothing varies can't be scaled to unit variance.
        varied = values > 1e-12 * trace
        fit.axes = vectors[:, varied] / np.sqrt(values[varied])
        fit.explained = np.where(varied, values / trace if trace else 0.0, 0.0)
    for size, covariance in covariances(distinct, fits, Fit.whitened).items():
        fits[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
    return fits


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id",
                   embedding: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each
    usable row and each of its leading components, numbered from 1.

    The components are fitted to the distinct vectors, ``n`` in number. ``deviation``
    is n² times the squared distance from their mean, exactly; ``explained`` the
    component's part of the variance; ``identity_error`` how far the covariance of the
    whitened distinct vectors is from the identity at most.

    Rows whose vector is null or empty, or holds null, non-finite or huge components
    (beyond 64 bits in fixed point), are left out. Vectors of each length have a fit of
    their own. A component without variance has a null ``whitened``. Repeated ids stay
    rows of their own, and other columns aren't read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "whitening")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, numbers in fixed_vectors(batch.column("embedding")):
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id").take(pa.array(at)),
                         pa.array(np.full(len(at), numbers.shape[1], np.int32)),
                         pa.array(pack(numbers), pa.binary())], names=["vec_id", "size", "numbers"])

    fixed = work.keep(rows.mapInArrow(convert, f"vec_id {id_type}, size int, numbers binary"), "fixed")
    distinct = work.keep(fixed.select("size", "numbers").distinct(), "distinct")
    fits = fit_components(distinct, components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                at, fit = np.flatnonzero(sizes == size), fits[size]
                part = batch.take(pa.array(at))
                numbers = unpack(part.column("numbers").to_pylist(), size)
                values = fit.whitened(numbers)
                listed = [row + [None] * (len(fit.explained) - len(row)) for row in values.tolist()]
                repeat = lambda value, kind: pa.array([value] * len(at), kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), repeat(fit.n, pa.int64()),
                     pa.array(map(str, fit.deviation(numbers).tolist()), pa.string()),
                     pa.array(listed, pa.list_(pa.float64())),
                     repeat(fit.explained.tolist(), pa.list_(pa.float64())),
                     repeat(fit.identity_error, pa.float64())],
                    names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    projected = fixed.mapInArrow(
        project, f"vec_id {id_type}, n long, deviation string, whitened array<double>, "
                 "explained array<double>, identity_error double")
    return projected.select(
        "vec_id", "n", F.col("deviation").cast("decimal(38,0)").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened",
        "col.explained", "identity_error")


def whiten_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The leading components of every embedding, scaled to unit variance; a deviation
    beyond 64 bits is null."""
    return whiten_vectors(read_table(spark, source, "embeddings")) \
        .withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
