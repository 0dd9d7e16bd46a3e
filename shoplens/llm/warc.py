"""WARC archives of web pages, and the transactions assembled from their records.

Every row is one capture, and every capture is three records: the request, the response (or a
revisit of an equal page with a larger id) and metadata. The request and the metadata name the response in
WARC-Concurrent-To, and reading joins the three through that identifier.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payload bytes that one archive file holds on average; readers take a file as a whole.
FILE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "date string, payload_bytes long, payload_digest string, payload binary, fields map<string, string>"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string's bytes in upper-case base32, as payload digests are written."""
    digits = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(kind: str, page: Column, copy: Column) -> Column:
    """The identifier of a capture's record: that of the ``copy``-th of the rows with key ``page``."""
    raw = F.md5(F.concat(F.lit(f"{kind} "), page, F.lit(" "), copy.cast("string")))
    parts = [F.substring(raw, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def record(headers: list[tuple[str, Column]], content: Column) -> Column:
    """One WARC record as text; a header whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, size), F.lit("\r\n\r\n"), content)


def write_archives(pages: DataFrame, folder: str, date: str, revisit_from: int = 0) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as one capture below ``folder``.

    The payload is the page in UTF-8, empty for a null one. Of the captures with equal
    payloads of at least ``revisit_from`` bytes, that with the largest ``page_id`` is a
    response and the others revisit it; smaller payloads are all responses. Rows without a
    ``page_id``, with a repeated one, or equal in everything are captures of their own. Other
    columns are left out, and an empty table gives archives without records. ``date`` is the
    time of capture in the form 2025-01-31T00:00:00Z. ``folder`` must not exist.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).alias("html"))
    named = F.to_json(F.struct("page_id", "url"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html"))).withColumn("key", F.md5(F.concat(named, F.col("digest"))))
    sized = pages.select("page_id", "key", "digest", F.octet_length("html").alias("size"))
    mean = sized.agg(F.avg("size").alias("mean")).first()["mean"] or 0
    repeated = sized.where(F.col("size") >= revisit_from).groupBy("digest").agg(
        F.max(F.struct("page_id", "key"))["key"].alias("first_key"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    # Found by digest on small rows, then joined by key, as the pages themselves are dealt out.
    revisits = sized.join(repeated, "digest").groupBy("key").agg(F.first("first_key").alias("first_key"))
    # Rows with one key are equal, so it does not matter which of them gets which number.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    captures = pages.withColumn("copy", copy).join(revisits, "key", "left")
    page_id, digest = F.col("page_id"), F.concat(F.lit("sha1:"), F.col("digest"))
    # A line break in a URL would end its header.
    uri = F.coalesce(F.regexp_replace("url", r"[\r\n]+", "%0A"), F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.col("key"))))
    revisit = F.col("first_key").isNotNull() & ((F.col("first_key") != F.col("key")) | (F.col("copy") > 1))
    key, copy = F.col("key"), F.col("copy")
    own = record_uri("response", key, copy)
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")),
    )
    records = F.array(
        record([
            ("WARC-Type", F.lit("request")), ("WARC-Record-ID", record_uri("request", key, copy)), *common,
            ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/http; msgtype=request")),
        ], F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n"))),
        record([
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", own), *common,
            ("WARC-Payload-Digest", digest),
            ("WARC-Refers-To", F.when(revisit, record_uri("response", F.col("first_key"), F.lit(1)))),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ], answer),
        record([
            ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", record_uri("metadata", key, copy)), *common,
            ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/warc-fields")),
        ], F.coalesce(F.concat(F.lit("page-id: "), page_id.cast("string"), F.lit("\r\n")), F.lit(""))),
    )
    per_file = max(1, int(FILE_BYTES / max(1.0, mean)))
    # Text lines that end as records do make each file a compressed WARC archive.
    captures.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", 3 * per_file
    ).option("compression", "gzip").text(folder)


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, compressed or not, as rows of RECORD_SCHEMA.

    Payload digests are computed anew.
    """
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, size = end + 4, int(headers["content-length"])
        block = content[start : start + size]
        if len(block) < size:
            raise ValueError(f"the record at byte {at} is cut off")
        at = start + size + 4
        kind, payload, n_bytes, digest, fields = headers["warc-type"], None, None, None, {}
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            declared = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            if kind == "response":
                n_bytes = len(payload)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            else:
                payload = None
                n_bytes = int(declared[1]) if declared else None
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        elif kind == "metadata":
            pairs = (line.partition(": ") for line in block.decode("utf-8").split("\r\n") if line)
            fields = {name: value for name, _, value in pairs}
        yield (
            headers["warc-record-id"], kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-date"), n_bytes, digest, payload, list(fields.items()),
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives below ``folder``, one row each."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary(), pa.map_(pa.string(), pa.string())]
    names = files.sparkSession.createDataFrame([], RECORD_SCHEMA).columns

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    held += 500 + len(row[8] or b"")
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return files.mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` and ``metadata`` around ``capture_id``.

    Records meet through the response that they are concurrent to. Where a capture lacks one
    of the three, its fields are null; a record that was archived twice counts once. Without a
    column ``payload`` in ``records``, the response has none and no payload is shuffled.
    """
    main = F.col("record_type").isin("response", "revisit")

    def of(kind: Column, name: str) -> Column:
        return F.max(F.when(kind, F.col(name))).alias(name)

    grouped = records.withColumn("capture_id", F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")))
    request, metadata = F.col("record_type") == "request", F.col("record_type") == "metadata"
    answer = ["record_type", "refers_to", "target_uri", "date", "payload_bytes", "payload_digest", "payload"]
    answer = [name for name in answer if name in records.columns]
    flat = grouped.groupBy("capture_id").agg(
        F.max(F.when(request, F.col("record_id"))).alias("request_id"),
        F.max(F.when(request, F.col("target_uri"))).alias("request_uri"),
        F.max(F.when(metadata, F.col("record_id"))).alias("metadata_id"),
        F.max(F.when(metadata, F.array_sort(F.map_entries("fields")))).alias("fields"),
        *(of(main, name) for name in answer),
    )
    return flat.select(
        "capture_id",
        F.struct(F.col("request_id").alias("record_id"), F.col("request_uri").alias("target_uri")).alias("request"),
        F.struct(*answer).alias("response"),
        F.struct(F.col("metadata_id").alias("record_id"), F.map_from_entries("fields").alias("fields")).alias("metadata"),
    )
