"""Write web captures as WARC archives and put their records together again.

A capture is three records: the request, the response (or a revisit record where
an earlier capture has the same payload) and metadata. Request and metadata name
the response in ``WARC-Concurrent-To``; reading joins them on it.

Spark writes and reads the archives, so they may lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
CAPTURED_AT = "1970-01-01T00:00:00Z"
CAPTURES_PER_FILE = 5_000
RECORDS_AT_ONCE, BYTES_AT_ONCE = 2_000, 8_000_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # those of Spark's conv()


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record(kind: str | Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    """A record without the blank lines that end it; NULL headers are left out."""
    lines = F.concat_ws(
        "\r\n", F.lit(VERSION), F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")), F.lit(f"WARC-Date: {CAPTURED_AT}"), *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(lines, F.lit("\r\n\r\n"), block)


def write_warc(captures: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Archive rows of ``capture_id`` (whole number), ``url`` and ``payload`` (text) in folder ``path``.

    Of captures with equal payloads of at least ``least_revisit_bytes``, the one with
    the smallest id holds the payload and the others refer to it. A missing
    payload is an empty one; control characters and spaces in a URL are escaped.
    """
    rows = captures.select(
        F.col("capture_id").cast("long").alias("capture_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    digest, size = base32_sha1(F.col("payload").cast("binary")), F.octet_length("payload")
    rows = rows.withColumns({"digest": digest, "size": size})
    first = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("capture_id").alias("first"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    rows = rows.join(first, "digest", "left")

    def name(column: str, kind: str) -> Column:
        return F.concat(F.lit("urn:capture:"), column, F.lit(":"), "digest", F.lit(f":{kind}"))

    revisit = F.col("first") < F.col("capture_id")
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    target = F.concat(F.lit("WARC-Target-URI: "), uri)
    together = F.concat(F.lit("WARC-Concurrent-To: <"), name("capture_id", "response"), F.lit(">"))
    headers = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n")
    records = F.array(
        _record("request", name("capture_id", "request"), [target, together], F.concat(
            F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(F.when(revisit, "revisit").otherwise("response"), name("capture_id", "response"), [
            target, F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
            F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), name("first", "response"), F.lit(">"))),
        ], F.concat(headers, F.when(revisit, "").otherwise(F.col("payload")))),
        _record("metadata", name("capture_id", "metadata"), [target, together], F.concat(
            F.lit("capture-id: "), "capture_id", F.lit("\r\npayload-length: "), "size")),
    )
    (rows.where("capture_id IS NOT NULL").select(F.explode(records)).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path))


def _parse(archive: io.BufferedIOBase):
    """Headers, and block, of each record in a WARC stream."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = {}
        while (line := archive.readline().strip()):
            key, _, value = line.partition(b":")
            headers[key.decode().lower()] = value.strip().decode("utf-8", "replace")
        size = int(headers["content-length"])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, block


RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, block binary")
_FIELDS = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest")


def _records(batches):
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.string()] * len(_FIELDS) + [pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            with gzip.open(io.BytesIO(content.as_py())) as archive:
                for headers, block in _parse(archive):
                    rows.append([*(headers.get(f) for f in _FIELDS), block])
                    held += len(block)
                    if len(rows) >= RECORDS_AT_ONCE or held >= BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed WARC files in a folder."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id`` with nested ``response``, ``request`` and ``metadata``.

    Request and metadata records join the response or revisit that they name as
    concurrent; a part that is missing is NULL. A record stored twice counts once.
    """
    def part(kind: str) -> DataFrame:
        found = records.where(F.col("record_type") == kind)
        return found.select(
            F.col("concurrent_to").alias("record_id"),
            F.struct("target_uri", "block").alias(kind)).dropDuplicates(["record_id"])

    responses = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", F.struct(
        "record_type", "refers_to", "target_uri", "payload_digest", _payload("block").alias("payload"),
    ).alias("response")).dropDuplicates(["record_id"])
    return responses.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")


def _payload(block: str) -> Column:
    """What follows the HTTP headers of a response block."""
    return F.expr(f"substring({block}, instr(cast({block} AS string), '\\r\\n\\r\\n') + 4)")
