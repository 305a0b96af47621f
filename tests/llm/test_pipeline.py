"""The corpus pipeline from documents to token ids, on rows made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def _tables(spark, folder):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("ri", "fo", "ma") for b in ("ver", "rest", "son") for c in ("", "s", "ly")]
    prose = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(n))
    rows = [(i, prose(rng.randrange(2, 9)), "en", f"s{i % 3}") for i in range(300)]
    rows = [(i, " ".join(w + "###" for w in t.upper().split()) if i % 10 == 0 else t, lang, source)
            for i, t, lang, source in rows]
    rows += [(1000 + i, rows[i][1].replace("river", "rivers", 1), "en", None) for i in range(1, 9)]
    rows += [(2000, None, None, None), (2001, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string") \
        .withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_each_stage_keeps_the_documents_columns_and_the_last_encodes(spark, tmp_path):
    folder = str(tmp_path)
    docs = kept = _tables(spark, folder)
    ids = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, kept, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns
    good = {i for i in range(300) if i % 10}
    assert good <= ids[0] and not ids[0] & set(range(0, 300, 10))
    assert ids[1] == ids[0]
    assert good <= ids[2]
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("n_tokens <> size(token_ids)").count() == 0
    assert 200 < encoded.count() < 420


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    docs = _tables(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
