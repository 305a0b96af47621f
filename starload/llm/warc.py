"""Web archives: write pages as WARC records, read them back as captures.

A capture is a transaction of several records: the request, the response (or a
revisit, if an equal payload is stored elsewhere) and metadata. They stand
anywhere in the archives and name each other by ``WARC-Concurrent-To``. Reading
parses the records and joins them into one nested row per capture.

Archives are written and read by Spark's text source, with the blank lines that
end a record as the line separator. So they go to any storage that Spark
reaches, retried tasks leave nothing behind, and a reader holds one record at a
time, however long the archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.llm.common import WorkTables, read_table, ship_package

END = "\r\n\r\n"
#: Payloads from this many bytes are stored once and revisited by later copies.
MIN_REVISIT_BYTES = 1000

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, "
    "target_uri string, date string, http_head string, fields map<string,string>, "
    "payload_bytes long, payload_digest string, payload binary")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line ends in it are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
                      F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record(kind: Column, record_id: Column, date: str, uri: Column, content_type: str,
            block: Column, **headers: Column) -> Column:
    return F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", kind), _header("WARC-Record-ID", record_id),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", uri),
        *[_header("-".join(w.capitalize() for w in name.split("_")).replace("Warc", "WARC"), value)
          for name, value in headers.items()],
        _header("Content-Type", F.lit(content_type)),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", date: str | None = None) -> None:
    """Write a request, a response or revisit, and a metadata record per page.

    Of equal payloads of at least MIN_REVISIT_BYTES the page with the largest
    id holds the payload and the others revisit it; of rows that repeat that id
    one holds it. A null html is an empty payload. A null url or id is left out
    of the headers.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    work = WorkTables(pages.sparkSession, "warc")
    # Row numbers depend on how Spark cuts the input, so they are stored and never drawn twice.
    rows = work.keep(
        pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                     F.coalesce(F.col(html), F.lit("")).alias("html"),
                     F.monotonically_increasing_id().alias("row"))
        .withColumn("digest", F.sha1(F.col("html").cast("binary"))), "rows")
    originals = work.keep(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max(F.struct("page_id", "row")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select(F.col("digest").alias("original_digest"), "original"),
        "originals")

    def urn(kind: str, page: Column, row: Column) -> Column:
        name = F.md5(F.concat_ws("/", F.lit(kind), F.col("digest"), page.cast("string"),
                                 row.cast("string")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
            name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    linked = rows.join(originals, F.col("digest") == F.col("original_digest"), "left")
    revisit = F.col("original").isNotNull() & (F.col("original.row") != F.col("row"))
    uri, own = F.col("url"), (F.col("page_id"), F.col("row"))
    answer = urn("response", *own)
    host = F.regexp_extract(F.coalesce(uri, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)
    request = F.concat(F.lit("GET "), F.regexp_replace(F.coalesce(uri, F.lit("/")), r"\s", "%20"),
                       F.lit(" HTTP/1.1\r\n"), _header("Host", host), F.lit("\r\n"))
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.octet_length("html")), F.lit("\r\n"),
        F.when(revisit, F.lit("")).otherwise(F.col("html")))
    about = F.concat(_header("page-id", F.col("page_id")),
                     _header("revisit-of", F.when(revisit, F.col("original.page_id"))))
    records = F.array(
        _record(F.lit("request"), urn("request", *own), date, uri,
                "application/http; msgtype=request", request, warc_concurrent_to=answer),
        _record(F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), answer, date, uri,
                "application/http; msgtype=response", response,
                warc_payload_digest=F.concat(F.lit("sha1:"), F.col("digest")),
                warc_profile=F.when(revisit, F.lit(
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                warc_refers_to=F.when(revisit, urn("response", F.col("original.page_id"),
                                                   F.col("original.row")))),
        _record(F.lit("metadata"), urn("metadata", *own), date, uri, "application/warc-fields",
                about, warc_concurrent_to=answer))
    linked.select(F.explode(records).alias("record")).write \
        .option("lineSep", END).option("compression", "gzip").text(path)
    work.drop("rows", "originals")


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by name in lower case; of repeated names the first counts."""
    out: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            out.setdefault(name.strip().lower(), value.strip())
    return out


def _parse(header: dict[str, str], block: bytes, with_payload: bool) -> dict:
    """A record's row. The payload is what follows the HTTP head, if there is one."""
    kind, content = header.get("warc-type"), header.get("content-type", "")
    head, payload, fields = None, block, None
    if content.startswith("application/http"):
        raw, _, payload = block.partition(b"\r\n\r\n")
        head = raw.decode("utf-8", "replace")
    elif content.startswith("application/warc-fields"):
        fields = _fields(block)
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        stated = _fields((head or "").encode()).get("content-length", "")
        size = int(stated) if stated.isdigit() else None
        digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {"record_id": header.get("warc-record-id"), "record_type": kind,
            "concurrent_to": header.get("warc-concurrent-to"),
            "refers_to": header.get("warc-refers-to"), "target_uri": header.get("warc-target-uri"),
            "date": header.get("warc-date"), "http_head": head,
            "fields": None if fields is None else list(fields.items()), "payload_bytes": size,
            "payload_digest": digest, "payload": payload if with_payload else None}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed archives under ``path``.

    Each archive is read from start to end by one task. ``payload`` is null
    without ``with_payload``; size and SHA-1 digest are then still taken from
    the whole payload. A revisit has the size and digest that it states.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", END).text(path).select(
        F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("value"))
    kinds = pa.schema([
        *[(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to",
                                     "target_uri", "date", "http_head")],
        ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, held = None, bytearray()
        rows, size = [], 0
        for batch in batches:
            for name, value in zip(batch.column("archive"), batch.column("value")):
                if not name.equals(archive) if archive is not None else True:
                    archive, held = name, bytearray()
                held += value.as_py() + b"\r\n\r\n"
                while (record := _take(held)) is not None:
                    rows.append(_parse(*record, with_payload))
                    size += len(record[1]) if with_payload else 1000
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return lines.mapInArrow(parse, RECORD_SCHEMA)


def _take(held: bytearray) -> tuple[dict[str, str], bytes] | None:
    """Cut the first whole record off ``held``: its header and its block."""
    end = held.find(b"\r\n\r\n")
    if end < 0 or not held.strip():
        return None
    header = _fields(bytes(held[:end]))
    start, length = end + 4, int(header.get("content-length", 0))
    if len(held) < start + length + 4:
        return None
    block = bytes(held[start:start + length])
    del held[:start + length + 4]
    return header, block


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one nested row.

    A row has the response or revisit as ``response``, and the requests and
    metadata records that are concurrent to it as arrays (null if there are
    none), in order of record id. Either side may name the other. Records that
    belong to no response are left out. ``records`` is read three times, so it
    has to be a stored table.
    """
    keyed = records.withColumn("transaction", F.coalesce("concurrent_to", "record_id"))
    parts = lambda kind, *columns: keyed.where(F.col("record_type") == kind) \
        .groupBy("transaction").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(kind))
    responses = keyed.where(F.col("record_type").isin("response", "revisit")).select(
        "transaction", "target_uri", "date", F.struct(
            "record_id", "record_type", "refers_to", "http_head", "payload_bytes",
            "payload_digest", "payload").alias("response"))
    request = parts("request", "record_id", "http_head")
    # A map has no order, so the fields are sorted as a list of entries.
    metadata = parts("metadata", "record_id", F.map_entries("fields").alias("fields"))
    return responses.join(request, "transaction", "left").join(metadata, "transaction", "left")


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page, read the archives back, and list the captures."""
    work = WorkTables(spark, "archive-pages")
    path = work.path("archives")
    write_archives(read_table(spark, source, "pages"), path)
    records = work.keep(read_records(spark, path, with_payload=False), "records")
    work.drop("archives")
    about = F.map_from_entries(F.col("metadata")[0]["fields"])
    return assemble_captures(records).select(
        about["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        about["revisit-of"].cast("long").alias("refers_to"))
