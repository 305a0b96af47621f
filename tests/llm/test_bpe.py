"""Byte-level BPE against the tiktoken library, and back to the text."""

import random

import tiktoken

from starload.llm import bpe

# Made-up texts with what splits and merges unevenly.
TEXTS = ["", None, " ", "Hello world", "it's  they'll   we've\n\n\tend ", "a" * 3000, "=" * 999 + "x",
         "été Grüße 中文字符 😀😀 <|endoftext|>", "\x00\x1c\x1d\x85  x  y", "1234567 ½ ²",
         " ".join(["word"] * 500), "\r\n" * 40]


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rng = random.Random(1)
    noise = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x500)]))
                     for _ in range(rng.randrange(200))) for _ in range(60)]
    long_word = "".join(rng.choice("abcdefghij") for _ in range(2500))
    texts = [*TEXTS, *noise, long_word]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, decoded int")
    path = bpe.default_vocabulary()
    library = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=bpe.read_ranks(path))
    out = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(out) == len(texts)
    for row in out:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode_ordinary(text), repr(text[:50])
        assert bytes(row["_decoded"]) == text.encode()


def test_empty_table_and_null_ids(spark):
    path = bpe.default_vocabulary()
    assert bpe.encode_texts(spark.createDataFrame([], "text string"), path).count() == 0
    rows = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [bytes(r["decoded"]) for r in bpe.decode_ids(rows, path).collect()] == [b"", b""]
