"""How far the word use of a language's sources differs, and by which terms.

Every source of a language gives each term a smoothed share of its words. Two
sources differ by the sum of |share - share| over all terms. Comparing each pair
of sources term by term would cost (terms x sources²), so the sum is split: what
two sources differ by if neither used any term, a correction for each term that one
of them uses, and a correction for each term that both use. The last part comes
from a frequent-pattern tree. A term is a row of its nonzero counts in order of
source, equal rows are one row with a multiplicity, and rows that begin alike share
the nodes of their common path, so each node settles with each of its ancestors once
for all terms below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starload.llm.common import WorkTables, read_table, ship_package

#: Documents of a language that a term has to occur in.
MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Shares are whole numbers, in parts of this.
UNIT = 1_000_000_000
#: Occurrences that each term of each source starts with.
SMOOTHING = 5
#: Pairs of sources whose corrections a task holds before it passes them on.
HELD_PAIRS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII that isn't a letter parts terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: The same report for DuckDB, term by term and pair by pair.
SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), '{UPPER}', '{LOWER}'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= {MIN_DOCUMENTS}),
counts AS (SELECT lang, source, term, count(*) AS c FROM words JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT g.lang, g.source, coalesce(sum(c), 0) AS n FROM groups g
           LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT t.lang, t.source, k.term, coalesce(c, 0) AS c,
         1 + ({UNIT}::HUGEINT * (coalesce(c, 0) + {SMOOTHING})) // (n + {SMOOTHING} * v)::HUGEINT AS p
  FROM totals t JOIN kept k USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)),
whole AS (
  SELECT lang, term, 1 + ({UNIT}::HUGEINT * (sum(c) + {SMOOTHING}))
         // ((SELECT sum(n) FROM totals t WHERE t.lang = s.lang) + {SMOOTHING} * any_value(v))::HUGEINT AS q
  FROM shares s JOIN sizes USING (lang) GROUP BY lang, term),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce((
    SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
    WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value
          FROM shares JOIN whole USING (lang, term) WHERE c > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part
                                        ORDER BY value DESC, encode(item)) AS rank
           FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked
WHERE part = 'pair' OR rank <= {TOP_TERMS}
"""


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    return F.expr(f"1L + (CAST({UNIT} AS DECIMAL(10,0)) * CAST({count} + {SMOOTHING} AS DECIMAL(20,0)))"
                  f" DIV nullif(CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20,0)), 0)")


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, uses, documents): how often a source uses each term, and
    in how many of its documents."""
    terms = F.array_remove(F.split(F.translate("text", UPPER, LOWER), BETWEEN_TERMS), "")
    # Every use of a term counts once, and its first use in a document once more for that.
    listed = documents.select("lang", "source", terms.alias("terms")).select(
        "lang", "source", F.explode(F.array(
            F.struct("terms", F.lit(0).alias("document")),
            F.struct(F.array_distinct("terms").alias("terms"), F.lit(1).alias("document"))))
        .alias("list"))
    return listed.select("lang", "source", "list.document", F.explode("list.terms").alias("term")) \
        .groupBy("lang", "source", "term").agg(F.sum(1 - F.col("document")).alias("uses"),
                                               F.sum("document").alias("documents"))


def shared_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources use, from sorted rows (lang, path, terms).

    A path lists (source, share, unused): the share of a term in a source that uses it,
    and of one that the source doesn't use. Sorted rows visit the tree depth first, so
    only the nodes from the root to the current row are held. A node is settled when
    the rows have left it, for all terms that passed through it.
    """
    path: list[tuple] = []
    below: list[int] = []
    sums: Counter = Counter()
    lang = None

    def leave(depth: int) -> None:
        while len(path) > depth:
            source, share, unused = path.pop()
            terms = below.pop()
            if below:
                below[-1] += terms
            for other, its_share, its_unused in path:
                sums[lang, other, source] += terms * (
                    abs(share - its_share) - abs(share - its_unused)
                    - abs(unused - its_share) + abs(unused - its_unused))

    def settled() -> pa.RecordBatch:
        rows = [(*pair, amount) for pair, amount in sums.items()]
        sums.clear()
        columns = list(zip(*rows)) if rows else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i == 3 else pa.string()) for i, c in enumerate(columns)],
            names=["lang", "source", "other", "amount"])

    for batch in batches:
        for row in batch.to_pylist():
            nodes = [tuple(item.values()) for item in row["path"]]
            common = 0
            if row["lang"] == lang:
                while common < min(len(path), len(nodes)) and path[common] == nodes[common]:
                    common += 1
            leave(common)
            lang = row["lang"]
            path += nodes[common:]
            below += [0] * (len(nodes) - common)
            below[-1] += row["terms"]
            if len(sums) > HELD_PAIRS:
                yield settled()
    leave(0)
    yield settled()


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair``: how far each other source (item) of the language is away. Part
    ``term``: the terms (item) that the source uses more than the language as a whole,
    the ``top_terms`` foremost. Terms are runs of letters and of non-ASCII characters,
    A-Z lower-cased, and count if at least ``min_documents`` documents of the language
    hold them. Ranks start at 1 with the largest value; equal ones follow the item.

    Null texts, languages and sources read as empty ones. A source without any counted
    term is compared like the others; without counted terms in the language all its
    sources are 0 apart. Repeated rows are documents of their own. Other columns than
    text, lang and source aren't read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "source-divergence")
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                              for c in ("text", "lang", "source")])
    counts = work.keep(term_counts(rows), "counts")
    kept = work.keep(counts.groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents).drop("documents"), "kept")
    used = counts.drop("documents").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    zero = F.lit(0).cast("long")
    groups = work.keep(
        rows.select("lang", "source").distinct().join(langs, "lang", "left")
        .join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("unused", F.coalesce(share("0", "total", "terms"), zero)), "groups")
    uses = work.keep(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("uses", "total", "terms").alias("share"), "unused",
        share("lang_uses", "lang_total", "terms").alias("lang_share")), "uses")

    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = uses.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value")) \
        .withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top_terms)

    other = groups.select("lang", F.col("source").alias("other"), F.col("unused").alias("its_unused"))
    apart = groups.join(other, "lang").where("source <> other")
    # What two sources differ by where neither uses a term, over all terms.
    unused = apart.select("lang", "source", "other",
                          (F.col("terms") * F.abs(F.col("unused") - F.col("its_unused"))).alias("amount"))
    # Terms that one of them uses, equal shares together.
    alone = uses.groupBy("lang", "source", "share", "unused").agg(F.count("*").alias("terms")) \
        .join(other, "lang").where("source <> other").groupBy("lang", "source", "other").agg(
            F.sum(F.col("terms") * (F.abs(F.col("share") - F.col("its_unused"))
                                    - F.abs(F.col("unused") - F.col("its_unused")))).alias("amount"))
    paths = uses.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "share", "unused"))).alias("path")) \
        .groupBy("lang", "path").agg(F.count("*").alias("terms"))
    # Two steps from the root are enough to deal out the tree, and small to sample.
    both = paths.repartitionByRange("lang", F.slice("path", 1, 2)).sortWithinPartitions("lang", "path") \
        .mapInArrow(shared_uses, "lang string, source string, other string, amount long")
    once = alone.union(both)
    pairs = unused.union(once).union(once.select("lang", "other", "source", "amount")) \
        .groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("amount").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value") \
        .withColumn("rank", F.row_number().over(window))
    return pairs.union(terms)


def divergence_report(spark: SparkSession, source: str) -> DataFrame:
    """How far the sources of the documents' languages differ, and by which terms."""
    return source_divergence(read_table(spark, source, "documents"))
