"""Document fingerprints by winnowing.

A text is cut into words, every run of ``k`` words is hashed, and of each
window of ``w`` successive hashes the smallest is kept (the rightmost of equal
ones) with its position. Two texts that share ``w + k - 1`` words in a row are
then sure to share a fingerprint, while only about ``2 / (w + 1)`` of all
hashes are stored. Everything is a column expression on Spark's arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starload.llm.common import fresh, let, read_table

WORDS_PER_GRAM = 5
WINDOW = 8
#: A short run without white space, or one character of a long run.
WORD = r"(?<!\S)\S{1,16}(?!\S)|\S"
#: A kept hash holds 40 bits of hash, then 24 bits that fall as the position rises,
#: so that the smallest value is the rightmost of the smallest hashes.
POSITION_BITS = 24
POSITIONS = 2 ** POSITION_BITS


def _sliding(values: Column, width: int, combine) -> Column:
    """``combine`` over every ``width`` successive values, by doubling.

    The result has ``n - width + 1`` entries, or one if there are fewer than
    ``width`` values (it then covers them all), or none for an empty array.
    """
    def step(array: Column, shift: int) -> Column:
        return let(array, lambda a: F.zip_with(
            a, F.slice(a, shift + 1, F.greatest(F.size(a), F.lit(1))), combine))

    out, reach = values, 1
    while reach * 2 <= width:
        out, reach = step(out, reach), reach * 2
    if reach < width:
        out = step(out, width - reach)
    return let(out, lambda a: F.slice(a, 1, F.when(F.size(a) == 0, 0).otherwise(
        F.greatest(F.size(a) - (width - 1), F.lit(1)))))


def winnow(text: Column, k: int = WORDS_PER_GRAM, w: int = WINDOW) -> Column:
    """The selected hashes of a text, packed with their positions.

    Words are runs without white space. In a run of over 16 characters each
    character is a word, so text written without spaces has grams too, and they
    stay the same when something is put before it. A text of fewer than ``k``
    words has one gram, a null, empty or blank text none.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    grams = _sliding(hashes, k, lambda a, b: F.xxhash64(a, b))
    packed = F.transform(grams, lambda gram, i: gram.bitwiseAND(F.lit(-POSITIONS)).bitwiseOR(
        F.lit(POSITIONS - 1) - (i % F.lit(POSITIONS))))
    return F.array_distinct(_sliding(packed, w, lambda a, b: F.least(a, b)))


def gram_hashes(packed: Column) -> Column:
    """The distinct hashes of a packed fingerprint, without positions."""
    return F.array_distinct(F.transform(packed, lambda v: F.shiftright(v, POSITION_BITS)))


def gram_positions(packed: Column) -> Column:
    """The position of each selected gram: the number of words before it."""
    return F.transform(packed, lambda v: F.lit(POSITIONS - 1) - v.bitwiseAND(
        F.lit(POSITIONS - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two packed fingerprints' hashes, 0 to 1 (two empty ones: 1)."""
    return let(F.struct(gram_hashes(a).alias("a"), gram_hashes(b).alias("b")), _jaccard)


def _jaccard(pair: Column) -> Column:
    shared = F.size(F.array_intersect(pair["a"], pair["b"]))
    return let(F.struct(shared.alias("n"),
                        (F.size(pair["a"]) + F.size(pair["b"]) - shared).alias("all")),
               lambda s: F.when(s["all"] == 0, 1.0).otherwise(s["n"] / s["all"]))


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``: an array of (hash, position) per row."""
    name, = fresh(docs, "fingerprint")
    return docs.withColumn(name, let(winnow(F.col(text)), lambda v: F.arrays_zip(
        F.transform(v, lambda x: F.shiftright(x, POSITION_BITS)).alias("hash"),
        gram_positions(v).alias("position"))))


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   rows_per_range: int = 2000, max_ranges: int = 1000) -> DataFrame:
    """(doc_id, text, marks, next_text, next_marks) in descending order of id.

    The order is cut into ranges of ids. Each range also gets the first row of
    the range below, and the lowest range the first row of all, so every range
    finds its rows' successors by itself and no task sees the whole table. Rows
    that repeat an id follow each other in order of text; null ids come last.
    """
    rows, ranges = docs.select(F.col(doc_id).alias("doc_id"),
                               F.coalesce(F.col(text), F.lit("")).alias("text")), max_ranges
    top, count = rows.agg(F.max("doc_id"), F.count("*")).first()
    ranges = min(max_ranges, count // rows_per_range + 1)
    cuts = rows.agg(F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.5])).first()[0] or []
    cuts = sorted({c for c in cuts if c != top}) if ranges > 1 else []
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    here = F.size(F.filter(bounds, lambda c: c < F.col("doc_id")))
    place = lambda number, role: F.struct(number.cast("int").alias("range"),
                                          F.lit(role).alias("role"))
    # Role 0 is the row itself, 1 a copy that only serves as a successor, 2 the
    # copy that closes the circle after the last row.
    places = F.filter(F.array(
        place(here, 0),
        F.when(F.array_contains(bounds, F.col("doc_id")), place(here + 1, 1)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(top).cast("bigint")), place(F.lit(0), 2)),
    ), lambda p: p.isNotNull())
    placed = rows.withColumn("place", F.explode(places)) \
        .select("doc_id", "text", "place.range", "place.role") \
        .repartition("range").withColumn("marks", winnow(F.col("text")))
    order = Window.partitionBy("range").orderBy(
        F.col("role") == 2, F.col("doc_id").desc_nulls_last(), "text", "role")
    return placed.withColumn("next_text", F.lead("text").over(order)) \
        .withColumn("next_marks", F.lead("marks").over(order)) \
        .where("role = 0").drop("range", "role")


def winnow_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document and of its edited text.

    The edited text has its second half replaced by the beginning of the next
    document. ``near_edited`` says how much of the fingerprint survives that,
    ``near_next`` how like the next document's it is.
    """
    pairs = with_next_text(read_table(spark, source, "documents"))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = pairs.withColumn("n_chars", length.cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), length - half),
                           F.substring("next_text", F.lit(1), half)))
    marked = edited.withColumn("edited_marks", winnow(F.col("edited")))
    digest = lambda marks: F.md5(F.concat_ws(",", F.transform(marks, lambda v: v.cast("string"))))
    return marked.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("marks")).alias("fingerprint"),
        digest(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
