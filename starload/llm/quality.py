"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a few dozen numbers counted over its whole text.
Each number is binned, and the score is the logistic of a sum of table entries:
one table per feature, and one per chosen pair of features. Shallow trees,
boosted in turn over the features, fill the tables, so the model can be read
entry by entry, and scoring is a look-up and an addition per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from starload.llm.common import fresh, read_table, ship_package, text_chunks

#: Labelled rows that the model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
#: Score from which a text counts as good.
THRESHOLD = 0.3

FEATURES = ("log_words", "mean_word_length", "distinct_words", "commonest_word", "distinct_lines",
            "words_per_line", "upper", "digits", "letters", "white_space", "sentence_marks",
            "symbols", "bars_and_brackets", "words_without_letters", "repeated_pairs")


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


_UPPER = _byte_class(bytes(range(65, 91)))
_DIGITS = _byte_class(bytes(range(48, 58)))
_LETTERS = _byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_SPACE = _byte_class(b" \t\n\r\x0b\x0c")
_MARKS = _byte_class(b".,;:?!'\"-")
_BARS = _byte_class(b"|<>[]{}()\\/")
_SYMBOLS = ~(_LETTERS | _DIGITS | _SPACE | _MARKS | _BARS)


def describe(text: str | None) -> list[float]:
    """The features of a text, in the order of FEATURES; zeros for an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = lambda members: float(counts[members].sum()) / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = codes[1:] * len(number) + codes[:-1]
    return [float(np.log1p(len(words))), (len(raw) - counts[_SPACE].sum()) / len(words),
            len(number) / len(words), float(np.bincount(codes).max()) / len(words),
            len(set(lines)) / len(lines), len(words) / len(lines), share(_UPPER), share(_DIGITS),
            share(_LETTERS), share(_SPACE), share(_MARKS), share(_SYMBOLS), share(_BARS),
            sum(not word.isalpha() and word.isascii() for word in words) / len(words),
            1 - len(np.unique(pairs)) / max(1, len(pairs))]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 0.5,
                 smooth: float = 0.5) -> np.ndarray:
    """Leaf values over a histogram of any dimension, as an array of its shape.

    Each split cuts one axis where the squared gradient over weight gains most;
    a side keeps at least ``least`` of the weight.
    """
    total_g, total_w = gradient.sum(), weight.sum()
    leaf = np.full(gradient.shape, total_g / (total_w + smooth))
    best, cut = total_g ** 2 / (total_w + smooth) + 1e-9, None
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(a for a in range(gradient.ndim) if a != axis)
        g = np.cumsum(gradient.sum(axis=others))[:-1]
        w = np.cumsum(weight.sum(axis=others))[:-1]
        gain = np.where((w >= least) & (total_w - w >= least),
                        g ** 2 / (w + smooth) + (total_g - g) ** 2 / (total_w - w + smooth), 0)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return leaf
    for side in (slice(None, cut[1]), slice(cut[1], None)):
        part = (slice(None),) * cut[0] + (side,)
        leaf[part] = shallow_tree(gradient[part], weight[part], depth - 1, least, smooth)
    return leaf


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature, and tables for some pairs of features."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1,
            bins: int = 48, pair_bins: int = 12, n_pairs: int = 10) -> AdditiveModel:
        """Boost the features' tables in turn, then those of the strongest pairs.

        With labels of one class only, every score is near that class.
        """
        cuts = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) if len(c) else
                          np.zeros(0) for c in x.T]
        model = cls(cuts(bins), pair_edges=cuts(pair_bins))
        positive = (y.sum() + 0.5) / (len(y) + 1)
        model.intercept = float(np.log(positive / (1 - positive)))
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        single = model._bins(x, model.edges)
        margin = np.full(len(y), model.intercept)

        def residual(bin_numbers, shape):
            p = 1 / (1 + np.exp(-margin))
            count = lambda v: np.bincount(bin_numbers, v, int(np.prod(shape))).reshape(shape)
            return count(y - p), count(p * (1 - p))

        for _ in range(rounds):
            for table, numbers in zip(model.tables, single):
                step = rate * shallow_tree(*residual(numbers, table.shape), depth=2)
                table += step
                margin += step[numbers]
        coarse = model._bins(x, model.pair_edges)
        shapes = {(i, j): (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)
                  for i in range(x.shape[1]) for j in range(i)}
        cells = {p: coarse[p[0]] * shape[1] + coarse[p[1]] for p, shape in shapes.items()}

        def strength(pair):
            """How much of what is still unexplained a tree over both features explains."""
            g, w = residual(cells[pair], shapes[pair])
            tree = shallow_tree(g, w, depth=2)
            return float((2 * g * tree - w * tree ** 2).sum())

        chosen = sorted(shapes, key=strength, reverse=True)[:n_pairs]
        model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
        for _ in range(rounds):
            for pair, table in model.pairs.items():
                step = rate * shallow_tree(*residual(cells[pair], table.shape), depth=2)
                table += step
                margin += step.ravel()[cells[pair]]
        return model

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        margin = np.full(len(x), self.intercept)
        for table, numbers in zip(self.tables, self._bins(x, self.edges)):
            margin += table[numbers]
        coarse = self._bins(x, self.pair_edges)
        for (i, j), table in self.pairs.items():
            margin += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-margin))


def _features(batch: pa.RecordBatch, text: str) -> np.ndarray:
    return np.array([describe(t.as_py()) for t in batch.column(text)],
                    np.float64).reshape(-1, len(FEATURES))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of all, by a hash of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on labelled documents that are not held out.

    At most ``sample_rows`` labelled ids are used, those with the smallest
    hashes. A document with several labels counts by its lowest; null labels
    and ids are left out.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & ~held_out(doc_id))
    sample = usable.groupBy(F.col(doc_id).alias("label_id")).agg(F.min(label).alias("label_value")) \
        .orderBy(F.xxhash64("label_id"), "label_id").limit(sample_rows)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"))
    schema = ", ".join(f"{name} double" for name in FEATURES) + ", doc_id long, label double"

    def describe_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            frame = pd.DataFrame(_features(batch, "text"), columns=list(FEATURES))
            frame["doc_id"] = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            frame["label"] = batch.column("label_value").to_numpy(
                zero_copy_only=False).astype(float)
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    found = rows.mapInArrow(describe_rows, schema).toPandas() \
        .sort_values(["doc_id", *FEATURES], ignore_index=True)
    return AdditiveModel.fit(found[list(FEATURES)].to_numpy(float),
                             (found["label"].to_numpy(float) > 0).astype(float))


def score_texts(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; null and empty texts get one too."""
    ship_package(docs.sparkSession)
    name, = fresh(docs, "score")
    schema = T.StructType([*docs.schema, T.StructField(name, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text):
            scores = shared.value.score(_features(batch, text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(score, schema)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    scored = score_texts(docs, train(docs, labels))
    return scored.where(F.col(scored.columns[-1]) >= threshold).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score, and whether the model could have seen its label."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scored = score_texts(docs, train(docs, read_table(spark, source, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
