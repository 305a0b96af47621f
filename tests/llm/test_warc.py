"""Web archives: round trip, revisits and records out of order."""

import gzip
import hashlib

from starload.llm import warc

BIG = "<p>a page that several addresses serve</p>\r\n\r\n" * 40


def _captures(spark, tmp_path, rows):
    pages = tmp_path / "pages"
    spark.createDataFrame(rows, "page_id long, url string, html string, digest int").write.parquet(str(pages))
    archives = str(tmp_path / "archives")
    warc.write_archives(spark.read.parquet(str(pages)), archives, date="2024-05-01T00:00:00Z")
    path = tmp_path / "records"
    warc.read_records(spark, archives).write.parquet(str(path))
    return warc.assemble_captures(spark.read.parquet(str(path))).collect()


def test_every_page_comes_back_whole(spark, tmp_path):
    rows = [(1, "http://a.example/x y", "<html>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 0),
            (2, None, None, 0), (3, "http://a.example/\r\nEvil: 1", "", 0), (4, "no address", "\r\n", 0),
            (5, "http://b.example/", BIG, 0), (6, "http://c.example/", BIG, 0), (9, "http://d.example", BIG, 0),
            (None, "http://e.example/", "z" * 400_000, 0), (7, "http://a.example/", "small", 0),
            (8, "http://a.example/", "small", 0)]
    got = {}
    for row in _captures(spark, tmp_path, rows):
        assert len(row["request"]) == len(row["metadata"]) == 1
        fields = dict(map(tuple, row["metadata"][0]["fields"]))
        got[fields.get("page-id")] = row, fields
    assert len(got) == len(rows)
    names = {row["response"]["record_id"]: page for page, (row, _) in got.items()}
    for page_id, _, html, _ in rows:
        row, fields = got[None if page_id is None else str(page_id)]
        response, payload = row["response"], (html or "").encode()
        assert response["payload_bytes"] == len(payload)
        assert response["payload_digest"] == hashlib.sha1(payload).hexdigest()
        if page_id in (5, 6):
            assert response["record_type"] == "revisit" and fields["revisit-of"] == "9"
            assert names[response["refers_to"]] == "9" and bytes(response["payload"]) == b""
        else:
            assert response["record_type"] == "response" and bytes(response["payload"]) == payload


def test_repeated_rows_are_captures_of_their_own(spark, tmp_path):
    rows = [(1, "http://a.example/", BIG, 0)] * 3
    kinds = sorted(r["response"]["record_type"] for r in _captures(spark, tmp_path, rows))
    assert kinds == ["response", "revisit", "revisit"]


def test_payloads_survive_another_cut_of_the_input(spark, tmp_path, monkeypatch):
    """Spark may split the same files differently each time it reads them."""
    setting = "spark.sql.files.minPartitionNum"
    keep, cuts = warc.WorkTables.keep, iter((1, 13, 5, 29, 3, 17))

    def keep_then_cut_anew(self, df, label):
        kept = keep(self, df, label)
        spark.conf.set(setting, str(next(cuts)))
        return kept

    monkeypatch.setattr(warc.WorkTables, "keep", keep_then_cut_anew)
    try:
        rows = [(i, "http://a.example/", f"{BIG}{i % 100}", 0) for i in range(300)]
        found = [r["response"] for r in _captures(spark, tmp_path, rows)]
    finally:
        spark.conf.unset(setting)
    held = {r["record_id"]: r["payload_digest"] for r in found if r["record_type"] == "response"}
    assert len(found) == 300 and len(held) == 100
    assert all(held[r["refers_to"]] == r["payload_digest"] for r in found if r["record_type"] == "revisit")


def test_no_pages(spark, tmp_path):
    assert _captures(spark, tmp_path, []) == []


def test_foreign_archive_with_the_response_naming_the_request(spark, tmp_path):
    def record(kind, name, block, *headers):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers,
                f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http"
    first = record("warcinfo", "i", b"software: test\r\n", "Content-Type: application/warc-fields") \
        + record("response", "r1", b"HTTP/1.1 200 OK\r\n\r\nbody\r\n", http, "WARC-Concurrent-To: <q1>")
    second = record("request", "q1", b"GET / HTTP/1.1\r\n\r\n", http) \
        + record("response", "r2", b"HTTP/1.1 200 OK\r\n\r\n", http)
    for name, records in (("a.warc.gz", first), ("b.warc.gz", second)):
        (tmp_path / name).write_bytes(gzip.compress(records))
    records = tmp_path / "records.parquet"
    warc.read_records(spark, str(tmp_path / "*.warc.gz")).write.parquet(str(records))
    rows = {r["response"]["record_id"]: r
            for r in warc.assemble_captures(spark.read.parquet(str(records))).collect()}
    assert rows["<r1>"]["request"][0]["record_id"] == "<q1>"
    assert bytes(rows["<r1>"]["response"]["payload"]) == b"body\r\n"
    assert rows["<r2>"]["request"] is None and rows["<r2>"]["metadata"] is None
