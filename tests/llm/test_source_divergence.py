"""Source divergence against the same report in SQL, term by term."""

import random

import duckdb
import pytest

from starload.llm import source_divergence as divergence


def expected(folder: str) -> set:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}')")
    return set(map(tuple, con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, folder):
    rows = divergence.divergence_report(spark, f"{data_root}/{folder}").collect()
    assert len(rows) > 100
    assert set(map(tuple, rows)) == expected(f"{data_root}/{folder}/documents.parquet")
    assert len(set(rows)) == len(rows)


def test_odd_documents(spark, tmp_path):
    """Null and empty cells, a language without counted terms, case and letters beyond
    ASCII, repeated rows, one very long text and a column named like a working one."""
    rng = random.Random(2)
    words = ["Straße", "ÉCOLE", "école", "the", "THE", "x1y", "naïve", "海😀", "end"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", None]),
             rng.choice(["a", "b", "é", None, "z"]), i) for i in range(300)]
    rows += [(None, "en", "silent", 0), ("rare words", "xx", "p", 1), ("", "xx", "q", 2), rows[0], rows[0],
             ("the end " * 100_000, "en", "a", 3)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "text string, lang string, source string, uses long").write.parquet(path)
    got = divergence.divergence_report(spark, str(tmp_path)).collect()
    assert set(map(tuple, got)) == expected(f"{path}/*.parquet")
    by_key = {(r["lang"], r["source"], r["item"]): r["value"] for r in got}
    assert by_key["xx", "p", "q"] == 0
    assert ("en", "silent", "a") in by_key and ("", "", "a") in by_key


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(empty).count() == 0
